"""Readers for the shop's inputs.

Every reader returns a lazy DataFrame; nothing is collected.  Tables are read with a
declared schema so the scan prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.records import parse_json_lines
from millrace.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder holding one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a table of the shop with its declared schema."""
    declared = schema if schema is not None else SCHEMAS[name]
    return spark.read.schema(declared).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a column ``value``.  Works on plain text files and on
    Parquet tables that already hold one line per row."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema("value string").parquet(path)
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, col: str = "value") -> None:
    """Write a text column as plain text files, each value followed by a line feed."""
    df.select(F.col(col).alias("value")).write.text(path)


# Characters that can't stand in a tab file as they are; a backslash and the letter do instead.
_ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}
_NULL = "\\N"


def _escaped(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, letter in _ESCAPES.items():
        out = F.replace(out, F.lit(char), F.lit("\\" + letter))
    return F.coalesce(out, F.lit(_NULL))


def _unescaped(field: Column) -> Column:
    # A field holds no tab of its own, so one can stand for a backslash until the end.
    out = F.replace(field, F.lit("\\\\"), F.lit("\t"))
    out = F.replace(F.replace(out, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.translate(F.replace(out, F.lit("\\t"), F.lit("\\")), "\\\t", "\t\\")


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a table as tab-separated text without a header, one line per row.

    Text comes back exactly: tabs, line breaks and backslashes are written with a backslash,
    quotes and spaces as they are, NULL as ``\\N`` and the empty text as nothing.  As no row
    spans two lines, large files can be read in parts.
    """
    df.select(F.array_join(F.array(*[_escaped(F.col(f"`{c}`").cast("string")) for c in df.columns]), "\t").alias("value")).write.text(path)


def read_tsv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Tab-separated lines as ``write_tsv`` writes them, typed by a declared schema.

    Besides the schema's columns there are ``accepted`` and, for lines not accepted, ``line``
    with their text: lines with too few or too many fields, an unknown escape, or a field
    that isn't of its type.  A header line, if there is one, is data.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines = spark.read.option("lineSep", "\n").text(path)
    # The generator keeps the optimizer from splitting the line again for every column.
    split = lines.select(F.inline(F.array(F.struct("value", F.split("value", "\t").alias("_fields")))))
    columns, good = [], F.size("_fields") == len(declared)
    for i, column in enumerate(declared):
        field = F.get("_fields", F.lit(i))
        value = F.when(field != _NULL, _unescaped(field).try_cast(column.dataType))
        columns.append(value.alias(column.name))
        good &= (field == _NULL) | (field.rlike(r"^([^\\]|\\[\\tnr])*\z") & value.isNotNull())
    accepted = F.coalesce(good, F.lit(False))
    return split.select(*columns, accepted.alias("accepted"), F.when(~accepted, F.col("value")).alias("line"))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON Lines with declared fields; unreadable lines are kept (see ``parse_json_lines``)."""
    return parse_json_lines(read_lines(spark, path), schema)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType) -> DataFrame:
    """A small lookup table from literal rows (for parameters such as label maps)."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query over DataFrames by name.

    The names hold for this query only: temporary views of the session with the same names
    stand aside for it and are back afterwards, and nothing else stays behind.
    """
    own = {view.name: spark.table(view.name) for name in tables for view in spark.catalog.listTables(pattern=name) if view.isTemporary}
    for name in own:
        spark.catalog.dropTempView(name)
    try:
        with named_tables(spark, **tables):
            return spark.sql(query)
    finally:
        for name, view in own.items():
            view.createTempView(name)


@contextmanager
def named_tables(spark: SparkSession, **tables: DataFrame) -> Iterator[None]:
    """Make DataFrames available to SQL by name while the ``with`` block runs.

    A name that is already a view of the session is an error, and that view stays as it is.
    """
    made = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            made.append(name)
        yield
    finally:
        for name in made:
            spark.catalog.dropTempView(name)
