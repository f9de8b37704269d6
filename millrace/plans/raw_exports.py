"""Loading the shop's raw export files, leniently or all or nothing.

The load balancer, the ratings service and the checkout write lines of text; the factory
writes tab files.  The lenient load keeps what it can read as typed tables and sets the rest
aside with its text.  The strict load refuses an export for a single bad row, so that no
report runs on half-read data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.maps import pair_value, record_pairs, record_texts
from millrace.operators.explode import ORDER_PRODUCT_FIELDS
from millrace.operators.records import refuse_bad_rows, refused_row
from millrace.plans import access_log, factory, orders, ratings
from millrace.sources.files import named_tables, read_lines, read_table, read_tsv
from millrace.sources.schemas import SCHEMAS
from millrace.sources.sinks import materialize, write_split


def _tab_file(name: str, fault: Callable[[], Column] | None = None) -> Callable[[SparkSession, str], DataFrame]:
    def read(spark: SparkSession, path: str) -> DataFrame:
        rows = read_tsv(spark, path, SCHEMAS[name])
        if fault is None:
            return rows
        # Rows that can be read but not unpacked keep their columns and are told apart by the reason.
        reason = F.when(F.col("accepted"), fault())
        return rows.withColumn("reason", reason).withColumn("accepted", F.col("accepted") & F.col("reason").isNull())

    return read


# Each export's reader: typed columns, ``accepted``, and what is known of rows not accepted.
READERS: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    "access_log": lambda spark, path: access_log.parse_lines(read_lines(spark, path)),
    "rating_lines": lambda spark, path: ratings.parse_rating_lines(read_lines(spark, path)),
    "order_json": lambda spark, path: orders.parse_export_lines(read_lines(spark, path)),
    "invoices": _tab_file("invoices", factory.invoice_fault),
    "complaints": _tab_file("complaints"),
    "production_logs": _tab_file("production_logs", factory.production_fault),
}


def intake(spark: SparkSession, files: Mapping[str, str], output: str) -> DataFrame:
    """Load raw export files, given by name (see ``READERS``) and path.

    Each is written under ``output/<name>`` as one typed table, accepted rows and those set
    aside in partitions of their own.  Returns per file ``source, rows_read, accepted,
    set_aside``.
    """
    reports = []
    for name, path in files.items():
        kept, aside = write_split(READERS[name](spark, path), "accepted", f"{output}/{name}")
        rows = kept.select(F.lit(1).alias("kept")).union(aside.select(F.lit(0).alias("kept")))
        reports.append(rows.agg(F.count("*").alias("rows_read"), F.coalesce(F.sum("kept"), F.lit(0)).alias("accepted")).select(
            F.lit(name).alias("source"), "rows_read", "accepted", (F.col("rows_read") - F.col("accepted")).alias("set_aside")
        ))
    return reduce(DataFrame.union, reports)


def _lacks_an_attribute(products: str) -> Column:
    """Whether some packed product record lacks one of the attributes."""
    lacks = lambda record: ~reduce(lambda a, b: a & b, [pair_value(record_pairs(record), key)[0] for key, *_ in ORDER_PRODUCT_FIELDS])
    return F.coalesce(F.exists(F.filter(record_texts(products), lambda r: r.isNotNull()), lacks), F.lit(False))


class Strict(NamedTuple):
    """An export to load all or nothing: its rows, when one of them is bad, and what names that row."""

    rows: DataFrame
    bad: Column
    row: Column


def load_strictly(exports: Mapping[str, Strict]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Load each export unless it has a bad row; returns the tables, and a bad row of each export refused.

    An export is read to its end, and written, before any of it can be used.
    """
    loaded, refused = {}, {}
    for name, export in exports.items():
        try:
            loaded[name] = materialize(refuse_bad_rows(*export), name)
        except PySparkException as error:
            row = refused_row(error)
            if row is None:
                raise
            refused[name] = row
    return loaded, refused


def strict_exports_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six exports all or nothing, and report each: ``source, loaded, rows_loaded, bad_row``.

    While the report is made, the loaded tables stand in SQL under their own names; a name
    that is taken already is an error.
    """
    table = lambda name: read_table(spark, data_dir, name)
    unread, line = ~F.col("accepted"), F.col("line")
    loaded, refused = load_strictly({
        "access_log": Strict(access_log.parse_lines(table("access_log")), unread, line),
        "rating_lines": Strict(ratings.parse_rating_lines(table("rating_lines")), unread, line),
        "order_json": Strict(
            orders.parse_export_lines(table("order_json"), all_text=True), unread | _lacks_an_attribute("list_of_product"), line
        ),
        "invoices": Strict(table("invoices"), factory.invoice_fault().isNotNull(), F.col("invoice_id")),
        "production_logs": Strict(table("production_logs"), factory.production_fault().isNotNull(), F.col("batch_id")),
        "members": Strict(table("members"), F.col("age").isNull(), F.col("id")),
    })
    report = [(name, False, 0, row) for name, row in refused.items()]
    with named_tables(spark, **loaded):
        report += [(name, True, spark.sql(f"SELECT count(*) FROM {name}").first()[0], None) for name in loaded]
    return spark.createDataFrame(report, "source string, loaded boolean, rows_loaded bigint, bad_row string")
