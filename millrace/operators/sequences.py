"""Sequence analysis over ordered rows and over text.

* ``shortest_cover``: per key, the fewest consecutive rows holding every symbol the key
  has, without a quadratic search and without sorting a whole key in one task.
* ``collapse_runs``: delete runs of k equal characters over a bounded number of passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.windows import null_first_keys
from millrace.sources.sinks import materialize


def shortest_cover(
    df: DataFrame,
    key: str,
    order_cols: Sequence[Column],
    symbol: str,
    bucket: Column | None = None,
    out: str = "cover",
    staging: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Per ``key``, the length of the shortest run of consecutive rows (in the order of
    ``order_cols``, NULLs first) that holds every distinct ``symbol`` of that key (NULL
    is a symbol of its own).

    Rows are numbered inside each (key, bucket) and the buckets are stitched together
    through small per-bucket tables.  By default the buckets come from range
    partitioning on (key, ordering columns, scan position) into ``partitions`` parts
    (default: the session's shuffle partitions): Spark samples the range bounds, so a key
    with a third of all rows -- or a third of all rows being copies of one row -- is cut
    into many order-preserving buckets, each at most one partition's worth.  A caller may
    instead pass ``bucket``, an order-preserving function of the leading ordering column
    (for example the hour of a timestamp).

    Method: number the key's rows 1..n.  ``next(q)`` is the position of the following row
    with the same symbol (n + 1 if none) and ``first_all`` the latest first appearance of
    any symbol.  A cover starting at ``p`` ends at ``greatest(first_all, max next(q) for
    q < p)``; the answer is the least ``end - p + 1`` with ``end <= n``.

    The per-row pass is written once to ``staging`` (default: a fresh folder under the
    session's checkpoint dir) and every later step reads that compact table, so the input
    is scanned and sorted once and a lost executor recomputes from the written table.
    """
    if bucket is None:
        staged = df.select(F.col(key), F.col(symbol), *order_cols, F.monotonically_increasing_id().alias("_scan_pos"))
        order_names = staged.columns[2:]
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        staged = staged.repartitionByRange(n, F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order_names])
        base = staged.select(
            F.col(key).alias("_key"), F.spark_partition_id().alias("_bucket"), F.col(symbol).alias("_sym"), *order_names
        )
    else:
        base = df.select(F.col(key).alias("_key"), bucket.alias("_bucket"), F.col(symbol).alias("_sym"), *order_cols)
    order_names = base.columns[3:]
    base, (kk, bk, sk) = null_first_keys(base, ["_key", "_bucket", "_sym"])
    kb = [*kk, *bk]

    # 1. One pass per (key, bucket): local position, and the local position of the next
    #    row with the same symbol inside the bucket.
    w_local = Window.partitionBy(*kb).orderBy(*[F.col(c).asc_nulls_first() for c in order_names])
    local = base.select(*kk, *bk, *sk, F.row_number().over(w_local).alias("_lp"))
    local = local.select("*", F.lead("_lp").over(Window.partitionBy(*kb, *sk).orderBy("_lp")).alias("_next_lp"))
    local = materialize(local, "shortest_cover", staging)

    # 2. Per (key, symbol, bucket): rows, first local position, largest in-bucket next.
    #    Everything else is window arithmetic over this small table, partitioned by key
    #    once, so each window below needs no further exchange.
    s0 = local.groupBy(*kk, *sk, *bk).agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("_lp").alias("_min_lp"),
        F.max("_lp").alias("_max_lp"),
        F.max("_next_lp").alias("_mx"),
    )
    s0 = s0.repartition(*kk)
    w_kb = Window.partitionBy(*kb)
    w_kk = Window.partitionBy(*kk)
    w_ks = Window.partitionBy(*kk, *sk)
    upto_bucket = Window.partitionBy(*kk).orderBy(*bk).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    off = F.sum("_c").over(upto_bucket) - F.sum("_c").over(w_kb)
    s1 = s0.select("*", off.alias("_off"), F.sum("_c").over(w_kk).alias("_n"), (off + F.col("_min_lp")).alias("_first"))
    s2 = s1.select(
        "*",
        F.coalesce(F.lead("_first").over(w_ks.orderBy(*bk)), F.col("_n") + 1).alias("_next_first"),
        F.min("_first").over(w_ks).alias("_sym_first"),
    )
    # Largest next over a bucket: in-bucket links, or the symbol's first row in a later bucket.
    s3 = s2.select(
        "*",
        F.max("_sym_first").over(w_kk).alias("_first_all"),
        F.max(F.greatest(F.col("_off") + F.col("_mx"), F.col("_next_first"))).over(w_kb).alias("_bmax"),
    )
    # Max over earlier buckets only: over rows ordered by (bucket, symbol), the rows before a
    # bucket's first row are exactly the earlier buckets; the value is non-decreasing, so
    # the bucket's minimum is its first row's value.
    before = F.coalesce(
        F.max("_bmax").over(Window.partitionBy(*kk).orderBy(*bk, *sk).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    s4 = s3.select("*", before.alias("_before_row")).select("*", F.min("_before_row").over(w_kb).alias("_before_bucket"))

    # 3. Largest next(q) over the rows q before p inside the bucket, in local positions.
    #    A row's own link covers repeats inside the bucket; the link of a symbol's last row
    #    points into a later bucket and is added as an event row placed just after that
    #    row.  Event rows also carry the bucket's constants (offset, key size, latest first
    #    appearance, max over earlier buckets), so one exchange by (key, bucket) serves
    #    the running max and the constants alike, with no join back.
    consts = ["_off", "_n", "_first_all", "_before_bucket"]
    probes = local.select(
        *kb,
        F.col("_lp").cast("double").alias("_at"),
        F.col("_next_lp").cast("long").alias("_v"),
        *[F.lit(None).cast("long").alias(c) for c in consts],
    )
    events = s4.select(
        *kb,
        (F.col("_max_lp") + 0.5).alias("_at"),
        (F.col("_next_first") - F.col("_off")).cast("long").alias("_v"),
        *[F.col(c).cast("long").alias(c) for c in consts],
    )
    w_kb = Window.partitionBy(*kb)
    w_before = w_kb.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    runs = probes.unionByName(events).select(
        *kb,
        "_at",
        F.max("_v").over(w_before).alias("_run"),
        *[F.max(c).over(w_kb).alias(c) for c in consts],
    )
    rows = runs.where(F.col("_at") == F.floor("_at"))  # probe rows sit at whole positions

    # 4. Per row: the end of the shortest cover starting there; keep the best per key.
    pos = F.col("_off") + F.col("_at").cast("long")
    end = F.greatest(F.col("_first_all"), F.col("_before_bucket"), F.col("_off") + F.col("_run"))
    candidates = rows.select(*kk, end.alias("_end"), pos.alias("_pos"), "_n").where(F.col("_end") <= F.col("_n"))
    best = candidates.groupBy(*kk).agg(F.min(F.col("_end") - F.col("_pos") + 1).cast("int").alias(out))
    return best.select(F.when(F.col(kk[0]), F.col(kk[1])).alias(key), out)


def _shortest_cover_of(text: str) -> int:
    """Length of the shortest stretch of ``text`` with all its characters: one pass with two ends."""
    missing = len(set(text))
    held = dict.fromkeys(text, 0)
    best, start = len(text), 0
    for end, char in enumerate(text, 1):
        missing -= not held[char]
        held[char] += 1
        while not missing:
            best = min(best, end - start)
            first = text[start]
            held[first] -= 1
            missing += not held[first]
            start += 1
    return best


def shortest_cover_text(df: DataFrame, key: str, text: str, out: str = "cover") -> DataFrame:
    """Per row of ``df``, the length of the shortest substring of ``text`` holding every
    distinct character (code point) of the whole text; 0 for empty text, NULL for NULL.

    A text fits in a row, so it is scanned where it is read, without a shuffle.
    """

    def covers(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _shortest_cover_of(t) for t in texts.to_pylist()], pa.int32())

    covers.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return df.select(key, F.arrow_udf(covers, "int")(text).alias(out))


def collapse_runs(text: Column, k: int) -> Column:
    """Delete runs of ``k`` equal characters (Unicode code points).

    With ``c1..cd`` the distinct characters of the original text in order of first
    appearance, make ``d`` passes; each pass replaces, for each ``ci`` in turn, every
    non-overlapping occurrence of ``ci`` repeated ``k`` times (left to right) by nothing.
    Runs created by a deletion can go in a later step; runs left after ``d`` passes stay.
    Passes stop early once one changes nothing (every later pass would be the same), and
    a text with no run of ``k`` equal characters is returned as it is.  NULL gives NULL.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))

    def one_pass(s: Column) -> Column:
        return F.aggregate(chars, s, lambda acc, ch: F.replace(acc, F.repeat(ch, k), F.lit("")))

    start = F.struct(text.alias("s"), F.lit(None).cast("string").alias("prev"))
    passes = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(chars), F.lit(1))),
        start,
        lambda acc, _i: F.when(acc["s"] == acc["prev"], acc).otherwise(
            F.struct(one_pass(acc["s"]).alias("s"), acc["s"].alias("prev"))
        ),
        lambda acc: acc["s"],
    )
    run = "(?s)(.)" + "\\1" * (k - 1)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(~text.rlike(run), text).otherwise(passes)
