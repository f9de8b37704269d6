"""Packed collections inside text columns.

Two packings occur in the shop's exports:

* **item-count maps** such as ``{"scissor": 2, "paper": 3}`` (double or single quotes,
  any spacing, integer counts).  They are parsed with one strict regular expression, so
  a row either parses completely or is rejected as a whole; nothing is half-read.
* **``K=V`` record lists** such as ``[{ProductId=p1,Price=9.5},{ProductId=p2}]``, which
  are not JSON.  Records are split on ``},{`` and each record on ``,`` and ``=``.

All of it is expressed with regular-expression and higher-order array functions, so
rows never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import ColumnOrName, _col

# One entry of an item-count map: a double- or single-quoted name, a colon, an integer.
# The look-arounds let one group hold the name in either quote style.
_ENTRY = r"""["']((?<=")[^"]*(?=")|(?<=')[^']*(?='))["']\s*:\s*(-?\d+)"""
_ENTRY_SHAPE = r"""(?:"[^"]*"|'[^']*')\s*:\s*-?\d+"""
# A whole map: braces around zero or more comma-separated entries, any spacing.
COUNT_MAP_PATTERN = r"^\s*\{\s*(?:" + _ENTRY_SHAPE + r"\s*(?:,\s*" + _ENTRY_SHAPE + r"\s*)*)?\}\s*$"


def _names(x: Column) -> Column:
    return F.regexp_extract_all(x, F.lit(_ENTRY), 1)


def _counts(x: Column) -> Column:
    # Element-wise try_cast: a count beyond the int range becomes NULL.
    return F.regexp_extract_all(x, F.lit(_ENTRY), 2).try_cast("array<int>")


def counts_valid(c: ColumnOrName) -> Column:
    """True when the text is a complete item-count map (``{}`` included), False when it is
    malformed (including a count beyond the int range), NULL when it is NULL."""
    x = _col(c)
    counts = _counts(x)
    return x.rlike(COUNT_MAP_PATTERN) & (F.size(F.array_compact(counts)) == F.size(counts))


def count_entries(c: ColumnOrName) -> Column:
    """The entries of an item-count map as ``array<struct<item string, count int>>``, in
    the order written (duplicates kept).  ``{}`` gives an empty array; NULL or malformed
    text (such as a non-integer count, or one beyond the int range) gives NULL.

    Built from two regular-expression extractions zipped together, with no per-element
    lambda, so it stays cheap on large tables.
    """
    x = _col(c)
    return F.when(counts_valid(x), F.arrays_zip(_names(x).alias("item"), _counts(x).alias("count")))


def last_value_map(entries: Column, key: str, value: str) -> Column:
    """Build a map from an array of structs, keeping the *last* value of a repeated key.

    Spark's own map builders reject duplicate keys under the default settings, so the
    earlier duplicates are filtered out first.
    """
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda o: o[key] == e[key]),
    )
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e[key].alias("key"), e[value].alias("value"))))


def count_map(c: ColumnOrName) -> Column:
    """An item-count map as ``map<string,int>``; a repeated item keeps its last count.
    ``{}`` gives an empty map; NULL or malformed text gives NULL.  Only rows that
    actually repeat an item pay for the de-duplication."""
    x = _col(c)
    names = _names(x)
    unique = F.size(F.array_distinct(names)) == F.size(names)
    deduped = last_value_map(F.arrays_zip(names.alias("item"), _counts(x).alias("count")), "item", "count")
    return F.when(counts_valid(x), F.when(unique, F.map_from_arrays(names, _counts(x))).otherwise(deduped))


def entry_at(entries: Column, position: int) -> Column:
    """The count of the entry at a zero-based position; NULL when the map is too short."""
    return F.get(entries, position)["count"]


def lookup_count(item: ColumnOrName, other_entries: Column, positions: Mapping[str, int] | None = None) -> Column:
    """An item's count taken from a second map.

    With ``positions`` (item name to zero-based position), the count is read by position,
    whatever names the second map shows, and an item not listed gives 0; a map too short
    for the position gives NULL.  Without ``positions`` the count is the one stored under
    the same name (the last one if repeated), or 0 when that name is absent.
    """
    it = _col(item)
    if positions:
        out = None
        for name, pos in positions.items():
            branch = entry_at(other_entries, pos)
            out = F.when(it == F.lit(name), branch) if out is None else out.when(it == F.lit(name), branch)
        return out.otherwise(F.lit(0))
    names = other_entries["item"]
    from_end = F.array_position(F.reverse(names), it)
    last = F.get(other_entries, (F.size(names) - from_end).cast("int"))["count"]
    return F.when(from_end > 0, last).otherwise(F.lit(0))


def record_texts(list_col: ColumnOrName) -> Column:
    """Split a packed record list ``[{...},{...}]`` into the text inside each record's braces.

    ``[]`` gives an empty array and NULL gives NULL.
    """
    x = _col(list_col)
    inner = x.substr(F.lit(2), F.length(x) - 2)
    body = inner.substr(F.lit(2), F.length(inner) - 2)
    return F.when(x.isNull(), F.lit(None)).when(F.length(inner) == 0, F.array().cast("array<string>")).otherwise(
        F.split(body, r"\},\{")
    )


# One part of a ``K=V,K=V`` record, led by its comma: key, the ``=`` if present, and the
# value up to the next ``=`` or ``,``; the rest of the part (``=b`` in ``K=a=b``) is skipped.
_PAIR = r",([^,=]*)(=?)([^,=]*)[^,]*"


def record_pairs(record: ColumnOrName) -> Column:
    """The parts of a ``K=V,K=V`` record as a struct of three parallel arrays
    (``keys``, ``eq``, ``values``), from one regular expression per array.

    The record is read with a comma in front, so every part, empty ones included, starts
    with a comma and no match is ever empty: there is exactly one match per part, as
    with splitting on commas.
    """
    r = F.concat(F.lit(","), _col(record))
    return F.struct(
        F.regexp_extract_all(r, F.lit(_PAIR), 1).alias("keys"),
        F.regexp_extract_all(r, F.lit(_PAIR), 2).alias("eq"),
        F.regexp_extract_all(r, F.lit(_PAIR), 3).alias("values"),
    )


def pair_value(pairs: Column, key: str) -> tuple[Column, Column]:
    """``(present, value)`` of ``key`` in the output of ``record_pairs``.

    ``present`` is true when some part has exactly that key; ``value`` is the value of
    the *last* such part (NULL for a part without ``=``).  The last occurrence is found
    with ``array_position`` on the reversed key array, so no lambda runs per record.
    """
    from_end = F.array_position(F.reverse(pairs["keys"]), F.lit(key))
    present = from_end > 0
    idx = F.size(pairs["keys"]) - from_end  # zero-based index of the last occurrence
    value = F.when(present & (F.get(pairs["eq"], idx.cast("int")) == "="), F.get(pairs["values"], idx.cast("int")))
    return present, value


def parse_pairs(record: ColumnOrName) -> Column:
    """``K=V,K=V`` to ``map<string,string>``.

    A key is the text before the first ``=`` (case-sensitive, untrimmed) and its value
    the text up to the next ``=`` or the end, so ``K=a=b`` gives ``a`` and ``K=`` gives
    ``''``; a part without ``=`` maps its text to NULL.  A repeated key keeps its last
    value.
    """
    pairs = F.transform(
        F.split(_col(record), ","),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("key"),
            F.get(F.split(p, "="), 1).alias("value"),
        ),
    )
    return last_value_map(pairs, "key", "value")
