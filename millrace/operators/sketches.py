"""Approximate distinct counting with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(c: Column, lg_k: int = 14) -> Column:
    """Aggregate: estimated number of distinct non-NULL values, as a double.

    Uses Apache DataSketches HLL sketches (``hll_sketch_agg``).  A sketch holds small
    sets as a list of hashed values, so small groups are counted practically exactly,
    and switches to 2^lg_k registers for large ones (relative standard error about
    ``1.04 / sqrt(2^lg_k)``, 0.8% for the default).  Sketches are merged partial-then-
    final like any aggregate, so a group with billions of rows costs at most a few
    kilobytes per task and never a set of its values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def distinct_sketch(c: Column, lg_k: int = 14) -> Column:
    """Aggregate: the serialized HLL sketch itself, for storing and merging later
    (``F.hll_union_agg``), e.g. to roll daily sketches up to a month."""
    return F.hll_sketch_agg(c, lg_k)
