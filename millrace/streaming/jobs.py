"""Streaming jobs.

* Append jobs (``access_log_ingest``, ``order_lines_ingest``) write each micro-batch to
  its own ``batch=<id>`` folder with overwrite.  A batch that is replayed after a crash
  (Spark replays the same offsets from the checkpoint) replaces its own partial output,
  so every input line lands exactly once.  Accepted rows and the quarantine are written
  from the same micro-batch in one status-partitioned write, so each line is parsed
  once and nothing is cached; sources read at most ``FILES_PER_TRIGGER`` files per
  batch, so a backlog never becomes one unbounded batch.
* Maintained aggregates (``endpoint_share``, ``rating_histogram``,
  ``complaints_by_group``) keep their running counts in Spark's checkpointed state
  store and rewrite the small result table after every batch, so it is always complete.
  There is no event-time cut-off: late lines count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.text import field_at, percent, stem, url_resource
from millrace.operators.relational import with_total
from millrace.plans import access_log as logs
from millrace.plans import factory
from millrace.plans import orders
from millrace.plans import ratings
from millrace.session import fresh_path
from millrace.sources.files import read_table, table_path
from millrace.sources.schemas import SCHEMAS


# Files per micro-batch: a backlog is worked off in bounded batches instead of one batch
# holding everything that has arrived.
FILES_PER_TRIGGER = 256


def stream_source(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of rows from Parquet files arriving in ``source`` (a folder or glob)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---------------------------------------------------------------- append jobs

PARSED_LOG_SCHEMA = (
    "ts timestamp, client_ip string, client_port int, request_seconds double, backend_seconds double, "
    "response_seconds double, elb_status int, backend_status int, received_bytes bigint, sent_bytes bigint, "
    "method string, url string, protocol string"
)
ORDER_LINES_SCHEMA = (
    "session_id string, order_id string, product_id string, price double, trade_discount double, mrp double, "
    "size string, coupon_saving double, promotion_saving double, qty int"
)


def access_log_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True):
    """Turn arriving log lines into typed request records and keep lines too short to
    hold a request as a quarantine; read them with ``read_ingested_requests`` and
    ``read_ingested_quarantine``.

    Each micro-batch is parsed once and written in one pass, partitioned by status, to
    its own ``batch=<id>`` folder.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = logs.parse_lines(batch)
        status = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("quarantine"))
        parsed.withColumn("_status", status).drop("accepted").write.mode("overwrite").partitionBy("_status").parquet(
            f"{output}/batch={batch_id}"
        )

    lines = stream_source(spark, source, SCHEMAS["access_log"])
    return _run(lines.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def _read_ingested(spark: SparkSession, output: str, status: str, columns) -> DataFrame:
    schema = StructType.fromDDL(PARSED_LOG_SCHEMA + ", line string, batch bigint, _status string")
    return spark.read.schema(schema).parquet(output).where(F.col("_status") == status).select(*columns)


def read_ingested_requests(spark: SparkSession, output: str) -> DataFrame:
    """All typed request records written by ``access_log_ingest`` into ``output``."""
    return _read_ingested(spark, output, "accepted", logs.PARSED_COLUMNS)


def read_ingested_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """All lines ``access_log_ingest`` set aside as too short to hold a request."""
    return _read_ingested(spark, output, "quarantine", ["line"])


def order_lines_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True):
    """Unpack arriving export lines into product rows, keeping lines that are not JSON
    objects as a quarantine; read them with ``read_ingested_order_lines`` and
    ``read_ingested_order_quarantine``.

    One pass per micro-batch: a line that is not a JSON object has no product list, so
    the unpacker gives it exactly one (placeholder) row, which carries the line text
    into the quarantine part of the same status-partitioned write.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = orders.parse_export_lines(batch)
        rows = orders.order_lines(parsed, keep=["accepted", "line"])
        status = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("quarantine"))
        rows.select(
            *orders.LINE_COLUMNS, F.when(~F.col("accepted"), F.col("line")).alias("line"), status.alias("_status")
        ).write.mode("overwrite").partitionBy("_status").parquet(f"{output}/batch={batch_id}")

    lines = stream_source(spark, source, SCHEMAS["order_json"])
    return _run(lines.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def _read_order_output(spark: SparkSession, output: str, status: str, columns) -> DataFrame:
    schema = StructType.fromDDL(ORDER_LINES_SCHEMA + ", line string, batch bigint, _status string")
    return spark.read.schema(schema).parquet(output).where(F.col("_status") == status).select(*columns)


def read_ingested_order_lines(spark: SparkSession, output: str) -> DataFrame:
    """All product rows written by ``order_lines_ingest`` into ``output``."""
    return _read_order_output(spark, output, "accepted", orders.LINE_COLUMNS)


def read_ingested_order_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """All export lines ``order_lines_ingest`` set aside as not being JSON objects."""
    return _read_order_output(spark, output, "quarantine", ["line"])


# ---------------------------------------------------------------- maintained aggregates


def _write_result(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a new copy of the result beside the last one, then name it as complete."""
    df.write.mode("overwrite").parquet(f"{path}/copy={batch_id % 2}")
    newest = df.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).withColumnRenamed("id", "batch")
    newest.write.mode("overwrite").parquet(f"{path}/complete/{batch_id}")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete copy of a maintained result.

    The copy being written is another one, so a reader never finds the table empty or in
    part, also after a crash.  A copy is written over by the batch after the next.
    """
    newest = spark.read.schema("batch bigint").parquet(f"{path}/complete/*").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{path}/copy={newest % 2}")


def endpoint_share_maintained(spark: SparkSession, source: str, result: str, checkpoint: str, available_now: bool = True):
    """Keep the API traffic share per resource up to date as log lines arrive.

    State holds one count per resource plus one for all lines without a query string,
    so the total of all lines seen is the sum of the state.
    """
    lines = stream_source(spark, source, SCHEMAS["access_log"])
    url = field_at("value", " ", logs.URL_FIELD)
    counts = lines.groupBy(F.when(url.contains("?"), url_resource(url)).alias("resource")).agg(
        F.count(F.lit(1)).alias("count")
    )

    def each_batch(state: DataFrame, batch_id: int) -> None:
        state = state.persist()  # read twice: for the counts and for their total
        table = with_total(state, "count").where(F.col("resource").isNotNull()).select(
            "resource", stem("resource").alias("method"), "count", percent("count", "total").alias("percentage")
        )
        _write_result(table, result, batch_id)
        state.unpersist()

    return _run(counts.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint, available_now)


def rating_histogram_maintained(spark: SparkSession, source: str, result: str, checkpoint: str, available_now: bool = True):
    """Keep the ratings histogram (lines per rating text, NULL included) up to date."""
    lines = stream_source(spark, source, SCHEMAS["rating_lines"])
    counts = lines.groupBy(ratings.rating_text().alias("rating")).agg(F.count(F.lit(1)).alias("count"))

    def each_batch(state: DataFrame, batch_id: int) -> None:
        _write_result(state.select("rating", "count"), result, batch_id)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint, available_now)


def complaints_by_group_maintained(
    spark: SparkSession,
    invoices: DataFrame,
    source: str,
    result: str,
    checkpoint: str,
    staging: str,
    available_now: bool = True,
):
    """Keep report 2 up to date as complaints arrive, against a fixed invoice table.

    The invoices are unpacked and aggregated once (per invoice and item, and per
    customer group and item) and written to ``staging``; each micro-batch of complaints
    joins the small per-invoice table, and only per-group counts are kept in state.
    """
    per_invoice = factory.sales_by_invoice_item(factory.sale_lines(invoices))
    per_invoice.where(F.col("customer_id").isNotNull()).select(
        "invoice_id", "items", F.col("lines"), factory.customer_group().alias("customer_group")
    ).write.mode("overwrite").parquet(f"{staging}/sales")
    factory.group_items_wide(per_invoice).write.mode("overwrite").parquet(f"{staging}/bought")
    sales = spark.read.parquet(f"{staging}/sales")
    bought = spark.read.parquet(f"{staging}/bought")

    complaints = stream_source(spark, source, SCHEMAS["complaints"]).where(
        F.col("invoice_id").isNotNull() & F.col("defective_item").isNotNull()
    )
    matched = complaints.join(
        sales, (complaints["invoice_id"] == sales["invoice_id"]) & (complaints["defective_item"] == sales["items"]), "inner"
    )
    counts = matched.groupBy("customer_group").agg(F.sum("lines").alias("number_of_complaints"))

    def each_batch(state: DataFrame, batch_id: int) -> None:
        table = state.join(bought, on="customer_group", how="inner").select(
            "customer_group",
            F.col("number_of_complaints").cast("bigint").alias("number_of_complaints"),
            "rocks_bought",
            "paper_bought",
            "scissor_bought",
        )
        _write_result(table, result, batch_id)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint, available_now)


# ---------------------------------------------------------------- jobs over a data folder


def _table_glob(data_dir: str, name: str) -> str:
    # A glob over the table's own file(s): the streaming file source watches a pattern.
    path = table_path(data_dir, name)
    return path[:-1] + "[t]" if path.endswith("t") else path


def access_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log table through the ingest job into a fresh location; return the records."""
    run = fresh_path(spark, "streams", "access_log_ingest")
    access_log_ingest(spark, _table_glob(data_dir, "access_log"), f"{run}/out", f"{run}/checkpoint")
    return read_ingested_requests(spark, f"{run}/out")


def order_lines_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "streams", "order_lines")
    order_lines_ingest(spark, _table_glob(data_dir, "order_json"), f"{run}/out", f"{run}/checkpoint")
    return read_ingested_order_lines(spark, f"{run}/out")


def endpoint_share_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "streams", "endpoint_share")
    endpoint_share_maintained(spark, _table_glob(data_dir, "access_log"), f"{run}/result", f"{run}/checkpoint")
    return read_result(spark, f"{run}/result")


def rating_histogram_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "streams", "rating_histogram")
    rating_histogram_maintained(spark, _table_glob(data_dir, "rating_lines"), f"{run}/result", f"{run}/checkpoint")
    return read_result(spark, f"{run}/result")


def complaints_by_group_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_path(spark, "streams", "complaints_by_group")
    complaints_by_group_maintained(
        spark,
        read_table(spark, data_dir, "invoices"),
        _table_glob(data_dir, "complaints"),
        f"{run}/result",
        f"{run}/checkpoint",
        f"{run}/staging",
    )
    return read_result(spark, f"{run}/result")
