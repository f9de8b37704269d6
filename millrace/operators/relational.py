"""Grouping, sharing, pivoting, distinct counting and top-n.

Every operator is a lazy DataFrame transformation; aggregations run partial on the map
side before their shuffle, and nothing is collected to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import percent


def value_counts(df: DataFrame, cols: Sequence[str | Column], count: str = "count") -> DataFrame:
    """Rows per distinct value (tuple) of ``cols``; NULL is a value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """A one-row table with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, cols: Sequence[str] | None = None, name: str = "distinct_rows") -> DataFrame:
    """Exact number of distinct tuples, counting tuples that hold NULLs (``count_distinct``
    would skip them)."""
    picked = df.select(*cols) if cols else df
    return picked.distinct().agg(F.count(F.lit(1)).alias(name))


def with_total(grouped: DataFrame, measure: str, keys: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Add the sum of ``measure`` over all rows, or over the rows with equal ``keys``, to each row.

    The sums are an aggregate of their own, so the rows are never gathered in one task as a
    window without a key would do.
    """
    if not keys:
        return grouped.withColumn(name, grouped.agg(F.sum(measure)).scalar())
    totals = grouped.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.sum(measure).alias(name))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return grouped.join(totals, same).drop(*[f"_{k}" for k in keys])


def share_of_total(
    df: DataFrame,
    key: Column,
    where: Column | None = None,
    key_name: str = "key",
    count: str = "count",
    share: str = "percentage",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Count per key, and that count as a percentage of *all* rows (per ``partition_by`` group).

    Rows failing ``where`` (or with a NULL key) are counted in the total but get no row of
    their own, so shares can sum to less than 100.  The total is taken from the counts.
    """
    k = key if where is None else F.when(where, key)
    grouped = df.groupBy(*partition_by, k.alias(key_name)).agg(F.count(F.lit(1)).alias(count))
    return with_total(grouped, count, partition_by, "_total").where(F.col(key_name).isNotNull()).select(
        *partition_by, key_name, count, percent(F.col(count), F.col("_total")).alias(share)
    )


def grouped_sums(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, str | Column]) -> DataFrame:
    """Sum each measure per group; ``measures`` maps output name to input column."""
    aggs = [F.sum(m).cast("bigint").alias(name) for name, m in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def ratio_of_sums(df: DataFrame, keys: Sequence[str], num: str | Column, den: str | Column, name: str) -> DataFrame:
    """Per group, ``round(100 * sum(num) / sum(den), 2)`` (a ratio of sums, not a mean of ratios)."""
    return df.groupBy(*keys).agg(percent(F.sum(num), F.sum(den)).alias(name))


def pivot_sums(
    df: DataFrame, keys: Sequence[str], on: str, values: Sequence[str], measure: str, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Long to wide: one column per listed value of ``on``, summing ``measure``.

    The values are given, so no extra job is run to discover them; empty cells are NULL.
    """
    wide = df.groupBy(*keys).pivot(on, list(values)).agg(F.sum(measure))
    if names:
        wide = wide.select(*keys, *[F.col(f"`{v}`").cast("bigint").alias(names.get(v, v)) for v in values])
    return wide


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a total order.

    Spark plans this as a per-partition top-n followed by a merge of at most ``n`` rows
    per partition, so no full sort of the input happens.
    """
    return df.orderBy(*order_by).limit(n)


def join_on_expr(left: DataFrame, right: DataFrame, left_key: Column, right_key: str, how: str = "inner") -> DataFrame:
    """Join where the left side's key is computed (e.g. a concatenation of columns)."""
    return left.join(right, left_key == right[right_key], how)


def join_chain(base: DataFrame, steps: Sequence[tuple[DataFrame, Column | str | Sequence[str], str]]) -> DataFrame:
    """Join a base table to several tables in turn: ``steps`` lists ``(table, condition,
    how)``.  Conditions may reference columns of any table joined so far (use
    ``DataFrame.alias`` and ``F.col("alias.column")`` to keep names apart)."""
    out = base
    for table, on, how in steps:
        out = out.join(table, on, how)
    return out


def join_left_fill(left: DataFrame, right: DataFrame, keys: Sequence[str], fill: Mapping[str, object]) -> DataFrame:
    """Left outer join on equal keys; the right side's measures missing for a left row
    (no match) are filled with the given defaults."""
    joined = left.join(right, list(keys), "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in joined.columns]
    )


def reaggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[str], name: str) -> DataFrame:
    """Sum a summary to a coarser grain and add the sums of several measures together."""
    total = None
    for m in measures:
        s = F.coalesce(F.sum(m), F.lit(0))
        total = s if total is None else total + s
    return df.groupBy(*keys).agg(total.cast("bigint").alias(name))


def aggregate_by_expr(df: DataFrame, key: Column, key_name: str, aggs: Sequence[Column]) -> DataFrame:
    """Group on a derived key (e.g. the first letter of an id) and aggregate."""
    return df.groupBy(key.alias(key_name)).agg(*aggs)


def count_over_join(joined: DataFrame, keys: Sequence[str], counted: str, name: str = "count") -> DataFrame:
    """Rows with a non-NULL ``counted`` column per group of an already joined table."""
    return joined.groupBy(*keys).agg(F.count(counted).alias(name))


def join_aggregates(coarse: DataFrame, fine: DataFrame, key: str) -> DataFrame:
    """Join two summaries of different grain, repeating the coarse measures on every
    fine row (inner: keys missing on either side drop out)."""
    return coarse.join(fine, key, "inner")
