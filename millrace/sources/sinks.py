"""Sinks: single-file CSV reports and one-pass accepted/quarantine splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV options that keep text exactly: no trimming of leading or trailing spaces, NULL
# written as \N so it stays apart from the empty string (written as ""), and quoted
# fields may span lines.
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}
# On reading, a quoted empty field is the empty string.
_CSV_READ_OPTIONS = {**_CSV_TEXT_OPTIONS, "emptyValue": ""}


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column] = (), single_file: bool = True) -> DataFrame:
    """Write a report as CSV with a header, replacing earlier output, and return it read back.

    Reports are small summaries, so one file is cheap: the data is gathered into one
    partition only after all aggregation is done, and sorted *after* that gather so the
    file is really in order.  The returned DataFrame reads a staged copy, so it stays
    valid when a later run replaces the file; ``read_report`` reads the file itself.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    staged = materialize(out, "report")
    written = staged.coalesce(1) if single_file else staged
    written.write.mode("overwrite").options(**_CSV_TEXT_OPTIONS).csv(path)
    return staged


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A report written by ``write_report``, with its text and NULLs exactly as they were."""
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


STATUS_COL = "_status"
ACCEPTED = "accepted"
QUARANTINED = "quarantine"


def write_split(df: DataFrame, accepted: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows of ``df`` in one pass, and read both back.

    ``accepted`` names a boolean column of ``df``; rows where it is not true go to the
    quarantine part, and the column itself is not written.  Both parts are one table partitioned by status, written from a single scan,
    so the input is parsed once; later steps read the written table (partition pruning
    picks the part) instead of re-running the parse.
    """
    status = F.when(F.coalesce(F.col(accepted), F.lit(False)), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    data = df.withColumn(STATUS_COL, status).drop(accepted)
    data.write.mode("overwrite").partitionBy(STATUS_COL).parquet(path)
    schema = StructType([f for f in df.schema.fields if f.name != accepted] + [StructField(STATUS_COL, StringType())])
    written = df.sparkSession.read.schema(schema).parquet(path)
    ok = written.where(F.col(STATUS_COL) == ACCEPTED).drop(STATUS_COL)
    bad = written.where(F.col(STATUS_COL) == QUARANTINED).drop(STATUS_COL)
    return ok, bad


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Used where one intermediate result feeds several later steps: the plan above it is
    run once instead of once per consumer, and its lineage is cut, so a lost executor
    recomputes from the written files.  ``path`` defaults to a fresh folder under the
    session's shared checkpoint dir.
    """
    from millrace.session import fresh_path

    target = path or fresh_path(df.sparkSession, "work", name)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
