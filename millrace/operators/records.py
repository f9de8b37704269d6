"""Delimited text lines to typed records, and small projection/filter/sort helpers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from millrace.functions.text import to_number


def parse_records(df: DataFrame, col: str, sep: str, schema: str | StructType, errors: str = "null") -> DataFrame:
    """Split each line on a literal separator and type the fields by position.

    No header or quoting; extra fields are ignored.  A missing field is NULL; a field
    that does not parse as its type is NULL (``errors='null'``) or fails the job with a
    message naming the value (``errors='raise'``).  Rows are never dropped.
    """
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = F.split(F.col(col), re.escape(sep))
    cols = []
    for i, f in enumerate(st.fields):
        raw = F.get(fields, i)
        dtype = f.dataType.simpleString()
        typed = raw if dtype == "string" else to_number(raw, dtype, errors) if errors == "raise" else raw.try_cast(dtype)
        cols.append(typed.alias(f.name))
    return df.select(*cols)


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_lines(lines: DataFrame, schema: str, all_text: bool = False) -> DataFrame:
    """The declared fields of each line in ``value``, ``accepted`` (one complete JSON object), and ``line``, its text.

    The text is kept for lines not accepted, with ``all_text`` for every line.

    A JSON parser stops at the end of the first value and ignores what follows.  So the line
    is read as the first of two values in a list.  The second holds a hash of the line: text
    behind the line's own object breaks the list, makes it longer or hides the hash.
    """
    declared = StructType.fromDDL(schema)
    seal = F.xxhash64("value").cast("string")
    listed = F.concat(F.lit("["), F.col("value"), F.lit(',{"_seal":"'), seal, F.lit('"}]'))
    both = ArrayType(StructType([*declared.fields, StructField("_seal", StringType())]))
    parsed = F.struct(F.col("value"), seal.alias("_own"), F.from_json(listed, both, _STRICT_JSON).alias("_list"))
    # The parse sits behind a generator so that later filters on its fields cannot be
    # pushed below it and re-run the JSON parse once per referenced field.
    staged = lines.select(F.inline(F.array(parsed)))
    record = F.get("_list", F.lit(0))
    sealed = F.get("_list", F.lit(1))["_seal"] == F.col("_own")
    accepted = F.coalesce((F.size("_list") == 2) & record.isNotNull() & sealed, F.lit(False))
    return staged.select(
        *[record[f.name].alias(f.name) for f in declared.fields], accepted.alias("accepted"), F.when(~accepted | F.lit(all_text), F.col("value")).alias("line")
    )


def refuse_bad_rows(df: DataFrame, bad: Column, row: Column) -> DataFrame:
    """The table itself, but reading it fails at the first row for which ``bad`` holds.

    The error names that row by the text in ``row`` (see ``refused_row``).  The check is a
    filter, which is never pruned away, whatever columns are read.
    """
    refuse = F.raise_error(F.concat(F.lit(_REFUSED), F.coalesce(row.cast("string"), F.lit("NULL"))))
    return df.where(F.coalesce(F.when(bad, refuse.cast("boolean")), F.lit(True)))


_REFUSED = "bad row: "


def refused_row(error: Exception) -> str | None:
    """The row that ``refuse_bad_rows`` named, or None for any other error."""
    said = (error.getMessageParameters() or {}).get("errorMessage", "") if isinstance(error, PySparkException) else ""
    return said.removeprefix(_REFUSED) if said.startswith(_REFUSED) else None


def select_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick and rename columns: ``{new_name: existing_name}``; names may need no quoting."""
    return df.select(*[F.col(f"`{old}`").alias(new) for new, old in mapping.items()])


def select_exprs(df: DataFrame, exprs: Sequence[str], alias: str | None = None) -> DataFrame:
    """Project SQL expressions assembled at run time, optionally over a table alias."""
    return (df.alias(alias) if alias else df).selectExpr(*exprs)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (NULL is outside); pushed down to Parquet scans."""
    return df.where(F.col(col).between(lo, hi))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value equals one of ``values`` (NULL never does)."""
    return df.where(F.col(col).isin(*values))


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose value differs from ``value``; NULL rows are dropped too."""
    return df.where(F.col(col) != F.lit(value))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose text contains a literal substring."""
    return df.where(F.col(col).contains(text))


def sort_by_measure(df: DataFrame, measure: str, ascending: bool, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort by a measure (ascending or descending), ties broken by the given keys ascending."""
    first = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    return df.orderBy(first, *[F.col(t).asc_nulls_first() for t in tiebreak])


def sort_by_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort ascending on one or more columns or expressions."""
    return df.orderBy(*keys)
