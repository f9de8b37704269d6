"""Factory quality: sales, customer complaints and production logs.

The factory makes three products (rock, paper, scissor).  Invoices pack the items sold
as ``{"item": qty, ...}``; production logs pack produced and QA-discarded counts the same
way, with discards listed by position (scissor, paper, rock).  A complaint names an
invoice and an item and marks the whole quantity of that invoice line defective; a
repeated complaint counts again.

Three reports come out of it:

1. defect rate per production unit and item: (QA discards + complained quantity) / produced
2. complaints per customer group, with the quantity of each item the group bought
3. QA detection rate per unit: QA discards / (QA discards + complained quantity)

Scale notes: complaints are matched to sales *after* both sides are aggregated to one
row per (invoice, item), so repeated invoice rows or complaints (even one invoice with a
third of all rows) never multiply rows in the join or pile onto one join task.  The
report tables are small (units x items, customer groups) and only they are gathered into
a single CSV file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.maps import count_entries, count_map, counts_valid
from millrace.functions.text import percent, prefix, real_date
from millrace.operators.explode import DISCARD_POSITIONS, explode_counts, explode_paired_counts
from millrace.operators.relational import pivot_sums, top_n, with_total
from millrace.operators.sketches import approx_distinct
from millrace.session import output_path
from millrace.sources.files import read_table
from millrace.sources.sinks import materialize, write_report

ITEMS = ("rock", "paper", "scissor")


# ---------------------------------------------------------------- inputs


def load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints")


def load_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "production_logs")


# ---------------------------------------------------------------- unpacking


def sale_lines(invoices: DataFrame) -> DataFrame:
    """One row per item entry of each invoice's summary (repeated invoice rows repeat it).

    Columns: invoice_id, customer_id, items, count, batch_id.
    """
    lines = explode_counts(invoices, "items_summary", keep=["invoice_id", "customer_id", "batch_id"])
    return lines.select("invoice_id", "customer_id", "items", "count", "batch_id")


def production_lines(production: DataFrame, by_position: bool = True) -> DataFrame:
    """One row per produced item of each log row, with its QA discard count.

    ``by_position=True`` reads the discard at the item's fixed position (scissor 0,
    paper 1, rock 2; other names 0); otherwise by the same item name (0 if absent).
    """
    return explode_paired_counts(
        production,
        "items_produced",
        "items_discarded",
        keep=["production_unit_id", "batch_id"],
        positions=DISCARD_POSITIONS if by_position else None,
    )


def invoice_item_maps(invoices: DataFrame) -> DataFrame:
    """Each invoice's summary as ``map<string,int>`` (last count of a repeated item wins)."""
    return invoices.select("invoice_id", count_map("items_summary").alias("items_map"))


def invoice_fault() -> Column:
    """Why an invoice's summary can't be unpacked: ``missing``, ``malformed``, or NULL if it can."""
    return F.when(F.col("items_summary").isNull(), F.lit("missing")).when(~counts_valid("items_summary"), F.lit("malformed"))


def invoice_quarantine(invoices: DataFrame) -> DataFrame:
    """Invoice rows whose summary is missing or unreadable, with the reason."""
    return invoices.select("invoice_id", "customer_id", "items_summary", "batch_id", invoice_fault().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def production_fault() -> Column:
    """Why a log row can't be unpacked: ``missing``, ``malformed``, ``short`` (of a discard position), or NULL if it can."""
    produced = count_entries("items_produced")
    discarded = count_entries("items_discarded")
    items = produced["item"]
    # 1-based discard position the produced items need: scissor 1, paper 2, rock 3.
    needed = F.greatest(
        F.when(F.array_contains(items, "rock"), 3),
        F.when(F.array_contains(items, "paper"), 2),
        F.when(F.array_contains(items, "scissor"), 1),
        F.lit(0),
    )
    return (
        F.when(F.col("items_produced").isNull() | F.col("items_discarded").isNull(), F.lit("missing"))
        .when(produced.isNull() | discarded.isNull(), F.lit("malformed"))
        .when(F.size(discarded) < needed, F.lit("short"))
    )


def production_quarantine(production: DataFrame) -> DataFrame:
    """Production rows whose maps are missing, unreadable, or too short for a discard position."""
    return production.select(
        "production_unit_id", "batch_id", "items_produced", "items_discarded", production_fault().alias("reason")
    ).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- matching complaints


def sales_by_invoice_item(lines: DataFrame) -> DataFrame:
    """Sale lines aggregated to (invoice_id, items, batch_id, customer_id): quantity and line count."""
    return lines.groupBy("invoice_id", "items", "batch_id", "customer_id").agg(
        F.sum("count").alias("qty"), F.count(F.lit(1)).alias("lines")
    )


def complaints_by_invoice_item(complaints: DataFrame) -> DataFrame:
    """Complaint rows per (invoice_id, defective_item); NULLs can never match, so they are dropped here."""
    return (
        complaints.where(F.col("invoice_id").isNotNull() & F.col("defective_item").isNotNull())
        .groupBy("invoice_id", "defective_item")
        .agg(F.count(F.lit(1)).alias("complaint_rows"))
    )


def matched_complaints(lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Every (complaint row, sale line) pair with equal invoice and item, in aggregated form.

    One row per (invoice_id, item, batch_id, customer_id) with ``pairs`` (number of such
    pairs) and ``qty`` (the quantity they mark defective).  Both sides are aggregated
    before the join, so the join input has one row per key on the complaint side.
    """
    sales = sales_by_invoice_item(lines)
    comp = complaints_by_invoice_item(complaints)
    joined = sales.join(
        comp,
        (sales["invoice_id"] == comp["invoice_id"]) & (sales["items"] == comp["defective_item"]),
        "inner",
    )
    return joined.select(
        sales["invoice_id"],
        sales["items"],
        sales["batch_id"],
        sales["customer_id"],
        (F.col("lines") * F.col("complaint_rows")).alias("pairs"),
        (F.col("qty") * F.col("complaint_rows")).alias("qty"),
    )


def batch_complaint_quantities(lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per (defective_item, batch_id): the sold quantity customers complained about."""
    m = matched_complaints(lines, complaints)
    return m.groupBy(F.col("items").alias("defective_item"), "batch_id").agg(
        F.sum("qty").cast("bigint").alias("complaints_count")
    )


def unit_batch_production(prod_lines: DataFrame) -> DataFrame:
    """Per (unit, batch, item): summed produced and QA-discarded counts."""
    return prod_lines.groupBy("production_unit_id", "batch_id", "items").agg(
        F.sum("produced_count").cast("bigint").alias("produced_counts"),
        F.sum("discarded_count").cast("bigint").alias("discarded_counts"),
    )


def unit_item_totals(prod_lines: DataFrame, lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per (unit, item): produced, QA-discarded and complained totals.

    A unit is charged the complaints of every distinct batch it logged for the item, so
    units sharing a batch are each charged all of it.
    """
    per_batch = unit_batch_production(prod_lines)
    complained = batch_complaint_quantities(lines, complaints).withColumnRenamed("defective_item", "items")
    joined = per_batch.join(complained, on=["batch_id", "items"], how="left")
    totals = joined.groupBy("production_unit_id", "items").agg(
        F.sum("produced_counts").cast("bigint").alias("produced_total"),
        F.sum("discarded_counts").cast("bigint").alias("discarded_by_qa"),
        F.coalesce(F.sum("complaints_count"), F.lit(0)).cast("bigint").alias("complaints_by_cust"),
    )
    return totals.withColumn("discarded_total", (F.col("discarded_by_qa") + F.col("complaints_by_cust")).cast("bigint"))


# ---------------------------------------------------------------- reports


def defect_rate(totals: DataFrame) -> DataFrame:
    """Report 1: per (unit, item), ``round(100 * (qa + complained) / produced, 2)``; NULL when produced is 0."""
    return totals.select(
        "production_unit_id", "items", percent(F.col("discarded_total"), F.col("produced_total")).alias("defect_percent")
    )


def qa_detection_rate(totals: DataFrame) -> DataFrame:
    """Report 3: per unit, the share of all defective items that QA caught before sale."""
    return totals.groupBy("production_unit_id").agg(
        percent(F.sum("discarded_by_qa"), F.sum("discarded_total")).alias("percent_detected_defects_by_qa")
    )


def customer_group(customer_id: str = "customer_id"):
    """The customer group: the first character of the customer id, exactly as stored."""
    return prefix(customer_id, 1)


def customer_group_items_bought(lines: DataFrame) -> DataFrame:
    """Per (customer group, item): total quantity bought.  NULL customer ids form the NULL group."""
    return lines.groupBy(customer_group().alias("customer_group"), "items").agg(
        F.sum("count").cast("bigint").alias("item_bought")
    )


def complaints_by_group(lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Report 2: per customer group with a matched complaint, the number of matched
    complaints (rows, not quantity) and the quantity of each item the group bought.

    Both halves start from the same per-(invoice, item) aggregate of the sale lines, so
    the invoices are unpacked once and the aggregate's shuffle is reused.
    """
    sales = sales_by_invoice_item(lines)
    comp = complaints_by_invoice_item(complaints)
    matched = sales.join(
        comp, (sales["invoice_id"] == comp["invoice_id"]) & (sales["items"] == comp["defective_item"]), "inner"
    )
    counts = (
        matched.where(F.col("customer_id").isNotNull())
        .groupBy(customer_group().alias("customer_group"))
        .agg(F.sum(F.col("lines") * F.col("complaint_rows")).cast("bigint").alias("number_of_complaints"))
    )
    return complaints_by_group_from_counts(counts, group_items_wide(sales))


def group_items_wide(sales: DataFrame) -> DataFrame:
    """Per customer group: rocks, paper and scissor bought, one column each (NULL if none),
    from sale lines or their per-(invoice, item) aggregate (column ``qty`` or ``count``)."""
    qty = "qty" if "qty" in sales.columns else "count"
    bought = sales.where(F.col("customer_id").isNotNull()).withColumn("customer_group", customer_group())
    return pivot_sums(
        bought,
        ["customer_group"],
        "items",
        ITEMS,
        qty,
        names={"rock": "rocks_bought", "paper": "paper_bought", "scissor": "scissor_bought"},
    )


def complaints_by_group_from_counts(counts: DataFrame, wide: DataFrame) -> DataFrame:
    """Join per-group complaint counts to the per-group items bought (inner: groups with complaints only)."""
    return counts.join(wide, on="customer_group", how="inner").select(
        "customer_group", "number_of_complaints", "rocks_bought", "paper_bought", "scissor_bought"
    )


def defect_rate_by_batch(prod_lines: DataFrame, lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per (batch, item): produced and QA sums over every unit's logs, the batch's complained
    quantity once, and the defect percentage."""
    per_batch = prod_lines.groupBy("batch_id", "items").agg(
        F.sum("produced_count").cast("bigint").alias("produced"),
        F.sum("discarded_count").cast("bigint").alias("qa"),
    )
    complained = batch_complaint_quantities(lines, complaints).withColumnRenamed("defective_item", "items")
    joined = per_batch.join(complained, on=["batch_id", "items"], how="left")
    c = F.coalesce(F.col("complaints_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id", "items", "produced", "qa", c.alias("complained"), percent(F.col("qa") + c, F.col("produced")).alias("defect_percent")
    )


def defect_rate_wide(report1: DataFrame) -> DataFrame:
    """Report 1 pivoted to one row per unit with a percentage column per item."""
    wide = report1.groupBy("production_unit_id").pivot("items", ["paper", "rock", "scissor"]).agg(F.first("defect_percent"))
    return wide.select(
        "production_unit_id",
        F.col("paper").cast("double").alias("paper_percent"),
        F.col("rock").cast("double").alias("rock_percent"),
        F.col("scissor").cast("double").alias("scissor_percent"),
    )


def top_defective_units(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` units with the highest overall defect percentage across items."""
    per_unit = totals.groupBy("production_unit_id").agg(
        F.sum("discarded_total").alias("_d"), F.sum("produced_total").alias("_p")
    ).where(F.col("_p") != 0)
    scored = per_unit.select("production_unit_id", percent(F.col("_d"), F.col("_p")).alias("defect_percent"))
    return top_n(scored, n, [F.col("defect_percent").desc_nulls_last(), F.col("production_unit_id").asc()])


def complaint_share_by_item(complaints: DataFrame) -> DataFrame:
    """Per complained-about item text (NULL included): complaints and their share of all complaints."""
    grouped = complaints.groupBy("defective_item").agg(F.count(F.lit(1)).alias("complaints"))
    return with_total(grouped, "complaints").select("defective_item", "complaints", percent("complaints", "total").alias("percentage"))


def unmatched_complaints(lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Complaints that match no sale line (NULL invoice or item never matches)."""
    keys = lines.select(F.col("invoice_id").alias("_inv"), F.col("items").alias("_item")).distinct()
    return complaints.join(
        keys, (complaints["invoice_id"] == keys["_inv"]) & (complaints["defective_item"] == keys["_item"]), "left_anti"
    )


def grain_counts(lines: DataFrame, prod_lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Row counts and distinct-row counts of the three datasets the reports are built on.

    Each dataset is grouped by all of its columns once (NULLs group together): the number
    of groups is the distinct-row count and the summed group sizes the row count.
    """
    out = None
    for name, df in (("sale_lines", lines), ("production_lines", prod_lines), ("complaints", complaints)):
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        part = per_row.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).select(F.lit(name).alias("dataset"), "row_count", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def sale_lines_preview(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` sale lines by invoice, item (byte order) and count."""
    return top_n(lines, n, [F.col("invoice_id").asc(), F.col("items").asc(), F.col("count").asc()])


# ---------------------------------------------------------------- jobs over a data folder


def _inputs(spark: SparkSession, data_dir: str):
    invoices = load_invoices(spark, data_dir)
    complaints = load_complaints(spark, data_dir)
    production = load_production(spark, data_dir)
    return invoices, complaints, production


def defect_rate_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report 1, written as one sorted CSV file (replacing earlier output), with the
    unreadable invoice rows set aside beside it.  Returns the written report."""
    out = output_dir or output_path(spark, "factory", "defect_rate")
    invoices, complaints, production = _inputs(spark, data_dir)
    invoice_quarantine(invoices).write.mode("overwrite").parquet(f"{out}/invoice_quarantine")
    totals = unit_item_totals(production_lines(production), sale_lines(invoices), complaints)
    return write_report(defect_rate(totals), f"{out}/report", order_by=["production_unit_id", "items"])


def complaints_by_group_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report 2, written as one CSV file sorted by group.  Returns the written report."""
    out = output_dir or output_path(spark, "factory", "complaints_by_group")
    invoices = load_invoices(spark, data_dir)
    complaints = load_complaints(spark, data_dir)
    # The report reads the sale lines twice (matching and items bought); unpack once.
    lines = materialize(sale_lines(invoices), "sale_lines")
    return write_report(complaints_by_group(lines, complaints), f"{out}/report", order_by=["customer_group"])


def qa_detection_rate_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report 3, written as one CSV file sorted by unit.  Returns the written report."""
    out = output_dir or output_path(spark, "factory", "qa_detection_rate")
    invoices, complaints, production = _inputs(spark, data_dir)
    totals = unit_item_totals(production_lines(production), sale_lines(invoices), complaints)
    return write_report(qa_detection_rate(totals), f"{out}/report", order_by=["production_unit_id"])


def quality_reports_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The factory program end to end.

    Invoices and production logs are unpacked once and written as tables (cutting the
    lineage, so a lost executor recomputes from those files and not from the raw
    text); the per-(unit, item) totals shared by reports 1 and 3 are written once too.
    All three reports are then written as CSV files.  Returns one row per report:
    its name, location and row count.
    """
    out = output_dir or output_path(spark, "factory", "quality_reports")
    invoices, complaints, production = _inputs(spark, data_dir)
    invoice_quarantine(invoices).write.mode("overwrite").parquet(f"{out}/staged/invoice_quarantine")
    sale_lines(invoices).write.mode("overwrite").parquet(f"{out}/staged/sale_lines")
    production_lines(production).write.mode("overwrite").parquet(f"{out}/staged/production_lines")
    lines = spark.read.parquet(f"{out}/staged/sale_lines")
    prod = spark.read.parquet(f"{out}/staged/production_lines")
    unit_item_totals(prod, lines, complaints).write.mode("overwrite").parquet(f"{out}/staged/unit_item_totals")
    totals = spark.read.parquet(f"{out}/staged/unit_item_totals")
    reports = {
        "defect_rate": write_report(defect_rate(totals), f"{out}/report1", ["production_unit_id", "items"]),
        "complaints_by_group": write_report(complaints_by_group(lines, complaints), f"{out}/report2", ["customer_group"]),
        "qa_detection_rate": write_report(qa_detection_rate(totals), f"{out}/report3", ["production_unit_id"]),
    }
    summary = None
    for i, (name, df) in enumerate(reports.items(), start=1):
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("report"), F.lit(f"{out}/report{i}").alias("path"), "rows"
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


def approx_distinct_customers_per_group(invoices: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per customer group (NULL customer ids left out), an estimate of its distinct
    customers from mergeable HLL sketches (see ``millrace.operators.sketches``)."""
    return (
        invoices.where(F.col("customer_id").isNotNull())
        .groupBy(customer_group().alias("customer_group"))
        .agg(approx_distinct(F.col("customer_id"), lg_k).alias("approx_customers"))
    )


def approx_distinct_customers_per_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per customer group."""
    return approx_distinct_customers_per_group(load_invoices(spark, data_dir))


def invoice_item_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices unpacked to one typed row per item and quantity."""
    return sale_lines(load_invoices(spark, data_dir))


def invoice_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows set aside because their item summary is missing or unreadable."""
    return invoice_quarantine(load_invoices(spark, data_dir))


def invoice_item_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's item summary as a typed map."""
    return invoice_item_maps(load_invoices(spark, data_dir))


def production_item_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production logs unpacked per produced item, discards read by position."""
    return production_lines(load_production(spark, data_dir), by_position=True)


def production_discards_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production logs unpacked per produced item, discards looked up by item name."""
    return production_lines(load_production(spark, data_dir), by_position=False)


def production_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production log rows set aside because a map is missing, unreadable or too short."""
    return production_quarantine(load_production(spark, data_dir))


def batch_complaint_quantities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complained-about sold quantity per batch and item."""
    return batch_complaint_quantities(sale_lines(load_invoices(spark, data_dir)), load_complaints(spark, data_dir))


def unit_item_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produced, QA-discarded and complained totals per unit and item."""
    invoices, complaints, production = _inputs(spark, data_dir)
    return unit_item_totals(production_lines(production), sale_lines(invoices), complaints)


def unit_batch_production_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produced and QA-discarded sums per unit, batch and item."""
    return unit_batch_production(production_lines(load_production(spark, data_dir)))


def unmatched_complaints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints that match no sold invoice line."""
    return unmatched_complaints(sale_lines(load_invoices(spark, data_dir)), load_complaints(spark, data_dir))


def customer_group_items_bought_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity bought per customer group and item."""
    return customer_group_items_bought(sale_lines(load_invoices(spark, data_dir)))


def defect_rate_by_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect percentage per batch and item."""
    invoices, complaints, production = _inputs(spark, data_dir)
    return defect_rate_by_batch(production_lines(production), sale_lines(invoices), complaints)


def defect_rate_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1 with one defect percentage column per item."""
    invoices, complaints, production = _inputs(spark, data_dir)
    totals = unit_item_totals(production_lines(production), sale_lines(invoices), complaints)
    return defect_rate_wide(defect_rate(totals))


def top_defective_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten units with the highest overall defect percentage."""
    invoices, complaints, production = _inputs(spark, data_dir)
    return top_defective_units(unit_item_totals(production_lines(production), sale_lines(invoices), complaints))


def complaint_share_by_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per item text and their share of all complaints."""
    return complaint_share_by_item(load_complaints(spark, data_dir))


def grain_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-row counts of sale lines, production lines and complaints."""
    invoices, complaints, production = _inputs(spark, data_dir)
    return grain_counts(sale_lines(invoices), production_lines(production), complaints)


def distinct_batch_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (batch, item) pairs on sold invoice lines."""
    return sale_lines(load_invoices(spark, data_dir)).select("batch_id", "items").distinct()


def sale_lines_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty sale lines in invoice and item order."""
    return sale_lines_preview(sale_lines(load_invoices(spark, data_dir)))


def unit_item_totals_by_month(production: DataFrame, lines: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per (unit, item, month of production): produced, QA-discarded and complained totals.

    A batch logged in two months is charged in full to each.  The month is NULL where
    ``produced_on`` is no real date.
    """
    dated = production.withColumn("month", F.date_format(real_date("produced_on"), "yyyy-MM"))
    unpacked = explode_paired_counts(
        dated, "items_produced", "items_discarded", keep=["production_unit_id", "batch_id", "month"], positions=DISCARD_POSITIONS
    )
    per_batch = unpacked.groupBy("production_unit_id", "batch_id", "items", "month").agg(
        F.sum("produced_count").alias("produced"), F.sum("discarded_count").alias("discarded")
    )
    complained = batch_complaint_quantities(lines, complaints).withColumnRenamed("defective_item", "items")
    totals = per_batch.join(complained, ["batch_id", "items"], "left").groupBy("production_unit_id", "items", "month").agg(
        F.sum("produced").cast("bigint").alias("produced_total"),
        F.sum("discarded").cast("bigint").alias("discarded_by_qa"),
        F.coalesce(F.sum("complaints_count"), F.lit(0)).cast("bigint").alias("complaints_by_cust"),
    )
    return totals.withColumn("discarded_total", F.col("discarded_by_qa") + F.col("complaints_by_cust"))


def unit_item_totals_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect trends: totals per unit, item and month."""
    production = read_table(spark, data_dir, "dated_production_logs")
    return unit_item_totals_by_month(production, sale_lines(load_invoices(spark, data_dir)), load_complaints(spark, data_dir))


__all__ = [
    "ITEMS",
    "batch_complaint_quantities",
    "complaint_share_by_item",
    "complaints_by_group",
    "customer_group_items_bought",
    "defect_rate",
    "defect_rate_by_batch",
    "defect_rate_wide",
    "grain_counts",
    "invoice_item_maps",
    "invoice_quarantine",
    "production_lines",
    "production_quarantine",
    "qa_detection_rate",
    "sale_lines",
    "sale_lines_preview",
    "top_defective_units",
    "unit_batch_production",
    "unit_item_totals",
    "unmatched_complaints",
]
