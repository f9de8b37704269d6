"""Table functions: one output row per entry of a packed collection.

These replace per-row parsing closures with ``explode`` over arrays built by
``millrace.functions``; the parent columns are carried along and the work stays in
the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.maps import count_entries, counts_valid, lookup_count, pair_value, parse_pairs, record_pairs, record_texts
from millrace.operators.records import refuse_bad_rows

# Position of each item's discard count in a production log's discarded map: the logs
# always list scissor, paper and rock in that order.
DISCARD_POSITIONS = {"scissor": 0, "paper": 1, "rock": 2}


def _readable(df: DataFrame, cols: Sequence[str], errors: str) -> DataFrame:
    """With ``errors='raise'`` a row with a missing or malformed map in ``cols`` fails the job, which names its map."""
    if errors not in ("null", "raise"):
        raise ValueError("errors must be 'null' or 'raise'")
    for col in cols if errors == "raise" else ():
        df = refuse_bad_rows(df, ~F.coalesce(counts_valid(col), F.lit(False)), F.col(col))
    return df


def explode_counts(
    df: DataFrame, col: str, keep: Sequence[str], item: str = "items", count: str = "count", errors: str = "null"
) -> DataFrame:
    """One row per ``item: count`` entry of an item-count map in ``col``.

    ``keep`` are parent columns copied to every row, in order; the entry's name and
    count follow them.  ``{}`` gives no rows.  NULL and malformed maps give none either, or
    with ``errors='raise'`` fail the job.
    """
    df = _readable(df, [col], errors)
    e = F.explode(count_entries(col)).alias("_e")
    return df.select(*keep, e).select(
        *keep, F.col("_e.item").alias(item), F.col("_e.count").alias(count)
    )


def explode_paired_counts(
    df: DataFrame,
    col: str,
    other: str,
    keep: Sequence[str],
    positions: Mapping[str, int] | None = None,
    item: str = "items",
    count: str = "produced_count",
    other_count: str = "discarded_count",
    errors: str = "null",
) -> DataFrame:
    """One row per entry of the map in ``col``, with the matching count from the map in ``other``.

    With ``positions`` the second count is read by position (see ``lookup_count``);
    without it, by the same item name.  Items found only in the second map are dropped.
    With ``errors='raise'`` a missing or malformed map fails the job.
    """
    df = _readable(df, [col, other], errors)
    staged = df.select(*keep, F.explode(count_entries(col)).alias("_e"), count_entries(other).alias("_o"))
    return staged.select(
        *keep,
        F.col("_e.item").alias(item),
        F.col("_e.count").alias(count),
        lookup_count(F.col("_e.item"), F.col("_o"), positions).alias(other_count),
    )


# Attributes of a packed order product, with their output column, type and default.
ORDER_PRODUCT_FIELDS: tuple[tuple[str, str, str, object], ...] = (
    ("ProductId", "product_id", "string", ""),
    ("Price", "price", "double", 0.0),
    ("TradeDiscount", "trade_discount", "double", 0.0),
    ("MRP", "mrp", "double", 0.0),
    ("Size", "size", "string", ""),
    ("CouponSaving", "coupon_saving", "double", 0.0),
    ("PromotionSaving", "promotion_saving", "double", 0.0),
    ("Quantity", "qty", "int", 0),
)


def explode_record_maps(df: DataFrame, col: str, keep: Sequence[str], position: str = "position", attributes: str = "attributes") -> DataFrame:
    """One row per ``{K=V,...}`` record of a packed list, with its 1-based position and
    its attributes as ``map<string,string>``.  NULL and ``[]`` lists give no rows."""
    return df.select(*keep, F.posexplode(record_texts(col)).alias("_pos", "_rec")).select(
        *keep,
        (F.col("_pos") + 1).alias(position),
        parse_pairs(F.col("_rec")).alias(attributes),
    )


def explode_records(
    df: DataFrame,
    col: str,
    keep: Sequence[str],
    fields: Sequence[tuple[str, str, str, object]] = ORDER_PRODUCT_FIELDS,
    strict: bool = False,
    null_row_defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """One typed row per ``{K=V,...}`` record of a packed list.

    ``fields`` lists ``(key, output column, type, default)``.  A missing key takes its
    default (or, with ``strict=True``, fails the job with an error naming the key); a
    present key whose value is empty or does not parse as the type gives NULL; unknown
    keys are ignored and a repeated key keeps its last value.

    A NULL or ``[]`` list gives one placeholder row whose columns are NULL except those
    named in ``null_row_defaults`` (by default the double columns, set to 0.0).
    """
    if null_row_defaults is None:
        null_row_defaults = {out: 0.0 for _, out, dtype, _ in fields if dtype == "double"}
    texts = record_texts(col)
    staged = df.select(*keep, F.explode_outer(F.when(F.size(texts) > 0, texts)).alias("_rec"))
    # Split each record once; the generator keeps the optimizer from inlining the split
    # into every one of the attribute columns below.
    staged = staged.select(
        *keep,
        F.inline(F.array(F.struct(F.col("_rec"), F.when(F.col("_rec").isNotNull(), record_pairs("_rec")).alias("_pairs")))),
    )
    rec = F.col("_rec")
    pairs = F.col("_pairs")
    if strict:
        missing = F.filter(
            F.array(*[F.when(~pair_value(pairs, k)[0], F.lit(k)) for k, _, _, _ in fields]), lambda k: k.isNotNull()
        )
        check = F.when(
            rec.isNotNull() & (F.size(missing) > 0),
            F.raise_error(F.concat(F.lit("product record lacks key "), F.get(missing, 0), F.lit(": {"), rec, F.lit("}"))),
        )
        # A filter is never pruned away, so the check runs whatever columns are used later.
        staged = staged.where(F.coalesce(check.cast("boolean"), F.lit(True)))
    # Two small projections instead of one large one: find each attribute's raw text,
    # then type it.  This keeps each generated method small enough to be JIT-compiled.
    raw_cols = []
    for i, (key, _, _, _) in enumerate(fields):
        present, raw = pair_value(pairs, key)
        raw_cols += [present.alias(f"_p{i}"), raw.alias(f"_r{i}")]
    staged = staged.select(*keep, rec.isNull().alias("_none"), *raw_cols)
    out_cols = []
    for i, (key, out, dtype, default) in enumerate(fields):
        raw = F.col(f"_r{i}")
        typed = F.when(raw == "", F.lit(None)).otherwise(raw if dtype == "string" else raw.try_cast(dtype))
        value = F.when(F.col("_none"), F.lit(null_row_defaults.get(out))).when(F.col(f"_p{i}"), typed).otherwise(F.lit(default))
        out_cols.append(value.cast(dtype).alias(out))
    return staged.select(*keep, *out_cols)


def explode_records_strict(
    df: DataFrame,
    col: str,
    keep: Sequence[str],
    fields: Sequence[tuple[str, str, str, object]] = ORDER_PRODUCT_FIELDS,
    null_row_defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """``explode_records`` that fails the job on the first record lacking any attribute."""
    return explode_records(df, col, keep, fields, strict=True, null_row_defaults=null_row_defaults)
