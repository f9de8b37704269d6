"""Months in which a production unit made clearly more defective items than the factory usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.factory import load_complaints, load_invoices, sale_lines, unit_item_totals_by_month
from millrace.sources.files import read_table
from millrace.sources.sinks import materialize


def defect_alerts(totals: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Rows of monthly ``totals`` with more defects than chance explains.

    An item's usual rate is its defects per item made, over all units and months.  A month is
    reported when its defects lie at least ``deviations`` standard deviations above what this rate
    gives for the number made (counts of rare events: the deviation is the root of the expected
    number), so a small month needs a much worse rate than a large one.  Months without
    production and rows without a month are left out and don't count towards the usual rate.
    """
    made = totals.where("month is not null and produced_total > 0")
    usual = made.groupBy("items").agg((F.sum("discarded_total") / F.sum("produced_total")).alias("rate"))
    expected = F.col("rate") * F.col("produced_total")
    compared = made.join(usual, "items").where("rate > 0").withColumns(
        {"expected": expected, "above": (F.col("discarded_total") - expected) / F.sqrt(expected)}
    )
    return compared.where(F.col("above") >= deviations).select(
        "production_unit_id", "items", "month", "produced_total", "discarded_total",
        F.round("expected", 2).alias("expected_defects"), F.round("above", 2).alias("deviations"),
    )


def defect_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts over all dated production logs, with the complaints about what was made."""
    production = read_table(spark, data_dir, "dated_production_logs")
    totals = unit_item_totals_by_month(production, sale_lines(load_invoices(spark, data_dir)), load_complaints(spark, data_dir))
    # Used twice: for the usual rates and for the months themselves.
    return defect_alerts(materialize(totals, "monthly_totals"))
