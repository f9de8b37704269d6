"""Cumulative averages over a total order that scale past one task.

A plain ``Window.orderBy(...)`` without a partition puts every row in one task.  These
operators instead aggregate to a coarse, order-preserving key first, take the running
totals over that small table, and add the running totals *inside* each coarse group
back on.  Only aggregated tables are ever ordered globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType


def _fill_value(dtype):
    if isinstance(dtype, StringType):
        return ""
    if isinstance(dtype, BooleanType):
        return False
    if isinstance(dtype, NumericType):
        return 0
    if isinstance(dtype, DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype.simpleString())
    raise TypeError(f"unsupported ordering type {dtype}")


def null_first_key(df: DataFrame, col: str, prefix: str = "_k") -> tuple[DataFrame, list[str]]:
    """Encode a nullable ordering column as two non-null columns.

    ``(is_not_null, value_or_filler)`` sorts NULL first and compares equal exactly when
    the original values are equal or both NULL, so it can be used in plain equi-joins and
    windows without null-safe comparisons.
    """
    dtype = df.schema[col].dataType
    fill = _fill_value(dtype)
    fill_col = fill if isinstance(fill, Column) else F.lit(fill).cast(dtype)
    flag, val = f"{prefix}_{col}_nn", f"{prefix}_{col}_v"
    out = df.withColumn(flag, F.col(col).isNotNull()).withColumn(val, F.coalesce(F.col(col), fill_col))
    return out, [flag, val]


def null_first_keys(df: DataFrame, cols: list[str], prefix: str = "_k") -> tuple[DataFrame, list[list[str]]]:
    """``null_first_key`` for several columns in one projection (one plan step instead of
    two per column)."""
    extra, names = [], []
    for col in cols:
        dtype = df.schema[col].dataType
        fill = _fill_value(dtype)
        fill_col = fill if isinstance(fill, Column) else F.lit(fill).cast(dtype)
        flag, val = f"{prefix}_{col}_nn", f"{prefix}_{col}_v"
        extra += [F.col(col).isNotNull().alias(flag), F.coalesce(F.col(col), fill_col).alias(val)]
        names.append([flag, val])
    return df.select("*", *extra), names


def running_avg_range(df: DataFrame, value: str, order_key: str, out: str = "running_avg") -> DataFrame:
    """Cumulative mean of ``value`` over all rows whose ``order_key`` is <= this row's
    (RANGE frame: rows with equal keys share one result; NULL keys sort first).

    The running totals are taken over one row per distinct key, then joined back, so
    the raw rows are never gathered in one task.
    """
    keyed, k = null_first_key(df, order_key)
    per_key = keyed.groupBy(*k).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    w = Window.orderBy(*[F.col(c).asc() for c in k]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_key.select(*k, F.try_divide(F.sum("_s").over(w).cast("double"), F.sum("_c").over(w)).alias(out))
    return keyed.join(running, on=k, how="inner").drop(*k)


def running_avg_rows(
    df: DataFrame,
    value: str,
    order_cols: Sequence[str],
    part_col: str,
    out: str = "running_avg",
) -> DataFrame:
    """Cumulative mean of ``value`` row by row (ROWS frame) in the order of ``order_cols``
    (each ascending, NULLs first).

    Rows equal in every ordering column must be interchangeable copies and ``value``
    must be one of the ordering columns (or fixed by them).  ``part_col`` is a column
    fixed at the scan (such as ``spark_partition_id()`` of the input split) that spreads
    a large group of copies over many tasks.

    Plan: the running sum before each ordering level is taken over aggregated tables
    (one per level, each ordered within its parent level); the position of a copy within
    its group comes from a row number inside ``(group, part_col)`` plus the copies of
    the group in lower-numbered parts.  The raw rows are shuffled once, by
    ``(group, part_col)``.
    """
    keyed, levels = null_first_keys(df, list(order_cols))
    all_k = [c for lvl in levels for c in lvl]
    nn = F.col(value).isNotNull().cast("long")

    # Copies of each group per part: how many rows, and their value total.
    per_part = keyed.groupBy(*all_k, part_col).agg(
        F.count(F.lit(1)).alias("_m"), F.sum(F.col(value)).alias("_s"), F.sum(nn).alias("_c")
    )
    # Copies of the group in earlier parts.
    w_part = Window.partitionBy(*all_k).orderBy(part_col).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_before_part", F.coalesce(F.sum("_m").over(w_part), F.lit(0)))

    # Running totals before each level, over aggregated tables.
    prefix = None
    for depth in range(1, len(levels) + 1):
        parent = [c for lvl in levels[: depth - 1] for c in lvl]
        here = [c for lvl in levels[:depth] for c in lvl]
        agg = per_part.groupBy(*here).agg(F.sum("_s").alias("_ls"), F.sum("_c").alias("_lc"))
        w = (Window.partitionBy(*parent) if parent else Window.partitionBy()).orderBy(*levels[depth - 1]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        agg = agg.select(
            *here,
            F.coalesce(F.sum("_ls").over(w), F.lit(0)).alias(f"_ps{depth}"),
            F.coalesce(F.sum("_lc").over(w), F.lit(0)).alias(f"_pc{depth}"),
        )
        prefix = agg if prefix is None else agg.join(prefix, on=parent, how="inner")
    ps = sum(F.col(f"_ps{d}") for d in range(1, len(levels) + 1))
    pc = sum(F.col(f"_pc{d}") for d in range(1, len(levels) + 1))
    offsets = per_part.select(*all_k, part_col, "_before_part").join(
        prefix.select(*all_k, ps.alias("_ps"), pc.alias("_pc")), on=all_k, how="inner"
    )

    joined = keyed.join(offsets, on=[*all_k, part_col], how="inner")
    j = F.col("_before_part") + F.row_number().over(Window.partitionBy(*all_k, part_col).orderBy(F.lit(1)))
    v = F.col(value)
    run_sum = F.col("_ps") + F.when(v.isNotNull(), j * v).otherwise(F.lit(0))
    run_cnt = F.col("_pc") + F.when(v.isNotNull(), j).otherwise(F.lit(0))
    result = joined.withColumn(out, F.try_divide(run_sum.cast("double"), run_cnt))
    return result.drop(*all_k, part_col, "_before_part", "_ps", "_pc")
