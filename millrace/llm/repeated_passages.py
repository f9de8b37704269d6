"""Exact removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes is judged in one task with all its copies.  To bring copies
together, each string is represented by the 64 bytes of it with the lowest hash (its
anchor), at the same place in every copy.  Consecutive strings mostly share an anchor, so
a document needs one row for some 170 bytes instead of one for each.

Stretches of strings that are equal as a whole are settled by counting them.  Where an anchor
has different surroundings, a suffix array over these finds the strings that repeat: copies
are aligned at their anchor, so it is built over blocks of 16 bytes, and the bytes beyond whole
blocks are compared for each start.  Positions and surroundings are matched by 64-bit hashes.

An anchor with very many different surroundings would not fit into one task.  Its strings are
dealt by where the anchor stands in them, in ranges of places: equal strings fall in one range,
and all strings of a range hold the same places around the anchor, so only surroundings with
equal bytes there have to meet.  Ranges are halved as long as a group is too large; a range of
one place holds copies of one string only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ragged_positions, slices_by_bytes
from millrace.llm.suffix_array import suffix_array
from millrace.sources.sinks import materialize

ANCHOR = 64
BLOCK = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_CHUNK = 1 << 20
_PLACE_BITS = np.uint64(24)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n-1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Hashes of any part of a byte array in constant time; equal parts have equal ones."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(int(_BASE), n)[:-1], out=self.sums[1:])
        self.back = _powers(pow(int(_BASE), -1, 1 << 64), n)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of string starts with one anchor: text, first and last start, anchor, and two hashes.

    The first hash is that of the anchor, the second that of all bytes of the stretch's
    strings and of the anchor's place in them.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, dtype=t) for t in (*[np.int64] * 4, np.uint64, np.uint64))
    hashes = _Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    # The place in the low bits makes the first of equal anchors the lowest, and names it.
    ranked = (anchors >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    lowest = _window_minimum(ranked, length - ANCHOR + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    starts = ragged_positions(begin, np.maximum(sizes - length + 1, 0))
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    anchor = lowest[starts].astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    low, high, owner, anchor = starts[first], starts[last], owner[first], anchor[first]
    around = _mixed(hashes.of(low, high + length) + (anchor - low).astype(np.uint64) * _BASE)
    return owner, low - begin[owner], high - begin[owner], anchor - begin[owner], anchors[anchor], around


def repeated_starts(parts: list[tuple[bytes, int]], length: int) -> list[np.ndarray]:
    """For each part, whether the string at each of its starts also starts elsewhere in the parts.

    A part is the bytes of consecutive strings and the place of their anchor.  Copies have
    their anchors at the same place.
    """
    blocks = (length - 1) // BLOCK  # whole blocks that a string holds wherever it starts
    shifts = np.array([place % BLOCK for _, place in parts])
    counts = np.array([(len(data) - shift) // BLOCK for (data, _), shift in zip(parts, shifts)])
    aligned = b"".join(data[s:s + BLOCK * n] for (data, _), s, n in zip(parts, shifts.tolist(), counts.tolist()))
    _, symbols = np.unique(np.frombuffer(aligned, dtype=f"V{BLOCK}").view(np.uint64).reshape(-1, 2), axis=0, return_inverse=True)
    # A lower number after each part ends its suffixes; matches across it don't count.
    ends = np.cumsum(counts + 1)
    text = np.zeros(int(ends[-1]), dtype=np.int64)
    inside = ragged_positions(ends - counts - 1, counts)
    text[inside] = symbols.ravel() + 1
    room = np.zeros(len(text), dtype=np.int64)
    room[inside] = np.repeat(ends - 1, counts) - inside
    order = np.array(suffix_array(text.tolist()), dtype=np.int64)
    order = order[room[order] >= blocks]
    # Neighbours in suffix order that agree in all whole blocks of a string are of one class.
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for k in range(blocks):
        same &= text[order[:-1] + k] == text[order[1:] + k]
    number = np.zeros(len(text), dtype=np.int64)
    number[order] = np.cumsum(np.concatenate([[True], ~same]))[:len(order)]

    sizes = np.array([len(data) - length + 1 for data, _ in parts])
    begin = np.cumsum([0] + [len(data) for data, _ in parts])
    part = np.repeat(np.arange(len(parts)), sizes)
    start = ragged_positions(np.zeros(len(parts), dtype=np.int64), sizes)
    lead = (shifts[part] - start) % BLOCK  # bytes before the first whole block
    middle = number[(ends - counts - 1)[part] + (start + lead - shifts[part]) // BLOCK].astype(np.uint64)
    hashes = _Hashes(np.frombuffer(b"".join(data for data, _ in parts), dtype=np.uint8))
    at = begin[part] + start
    rest = hashes.of(at, at + lead) * _MIX + hashes.of(at + lead + BLOCK * blocks, at + length)
    key = _mixed(_mixed(rest + lead.astype(np.uint64)) + middle * _BASE)
    _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
    return np.split(times[inverse] > 1, np.cumsum(sizes)[:-1])


def _signed(data: bytes, seed: int) -> int:
    """A 64-bit hash of some bytes as a signed number."""
    return xxhash.xxh3_64_intdigest(data, seed) - (1 << 63)


def _runs(repeated: np.ndarray) -> list[int]:
    """First and last position of each run of true values, one after another."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    edges[1::2] -= 1
    return edges.tolist()


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, most_surroundings: int = 1000) -> DataFrame:
    """Every document without the strings of ``length`` bytes that occur more than once.

    Returns ``<id_col>, n_bytes, kept, n_removed, n_spans``: the size of the UTF-8 text, the
    bytes left of it, and how many bytes went in how many runs.  A string counts as repeated
    when its bytes also start anywhere else, in the same document or another; copies may
    overlap, and all are judged on the whole input.  ``length`` is at least 128.  A null text
    counts as empty.  Ids are unique.

    Up to ``most_surroundings`` different surroundings are compared in one task; larger groups
    are divided first, by the bytes near the anchor.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = np.asarray(batch.column(0)), batch.column(1)
            for a, b in slices_by_bytes(column, _CHUNK):
                own = column.slice(a, b - a).to_pylist()
                # Very long texts go in pieces that overlap by a string but for one byte.
                pieces = [(i, k, t[k:k + 8 * _CHUNK + length - 1]) for i, t in enumerate(own)
                          for k in range(0, len(t) - length + 1, 8 * _CHUNK)]
                # A text in pieces is alone here; each piece goes by itself, so that places fit their bits.
                for some in [[p] for p in pieces] if len(own) == 1 else [pieces]:
                    owner, low, high, anchor, key, around = stretches([p[2] for p in some], length)
                    doc = np.array([p[0] for p in some], dtype=np.int64)[owner]
                    shift = np.array([p[1] for p in some], dtype=np.int64)[owner]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (key.view(np.int64), around.view(np.int64), ids[a + doc], low + shift, high + shift, anchor + shift)],
                        names=["key", "around", "id", "low", "high", "anchor"],
                    )

    every = materialize(
        texts.where(F.octet_length("text") >= length).mapInArrow(cut, "key long, around long, id long, low long, high long, anchor long"),
        "stretches",
    )
    # Most anchors occur once; only rows of the others go on.
    anchors = materialize(every.groupBy("key").count().where("count > 1").select("key"), "repeated_anchors")
    rows = materialize(every.join(anchors, "key"), "candidate_stretches")
    different = rows.groupBy("key", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "low", "high", "anchor")).alias("one"))
    shared = different.groupBy("key").count().where("count > 1").select("key")
    asked = (
        different.join(shared, "key").groupBy("one.id")
        .agg(F.collect_list(F.struct("key", "around", "one.low", "one.high", "one.anchor")).alias("parts"))
    )

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch.column(0), batch.column(1)):
                text, parts = text.as_py(), parts.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([p["key"] for p in parts], pa.int64()), pa.array([p["around"] for p in parts], pa.int64()),
                    pa.array([text[p["low"]:p["high"] + length] for p in parts], pa.binary()),
                    pa.array([p["anchor"] - p["low"] for p in parts], pa.int64()),
                ], names=["key", "around", "data", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes, int]] = []
        size = 0

        def results() -> pa.RecordBatch:
            repeated = repeated_starts([(data, place) for _, _, data, place in held], length)
            rows = [(key, around, _runs(r)) for (key, around, _, _), r in zip(held, repeated) if r.any()]
            columns = list(zip(*rows)) or [()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))], names=["key", "around", "runs"]
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > _CHUNK and row[0] != held[-1][0]:
                    yield results()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield results()

    def divide(width: int):
        """Cut surroundings into ranges of ``width`` places of the anchor; a group agrees in the bytes common to a range."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for data, place, root, root_around, start in zip(*(c.to_pylist() for c in batch.columns)):
                    least = place - (len(data) - length)
                    for near in range(least // width * width, place + 1, width):
                        first, last = place - min(near + width - 1, place), place - max(near, least)
                        part, own = data[first:last + length], place - first
                        common = data[place - near:place - near + length + 1 - width]
                        out.append((_signed(common, near), _signed(part, own), part, own, root, root_around, start + first))
                columns = list(zip(*out)) or [()] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                    names=["key", "around", "data", "place", "root", "root_around", "start"],
                )

        return run

    # Pieces of surroundings; root and start say where in which surrounding a piece was cut.
    pieces = materialize(
        texts.join(asked, "id").select("text", "parts").mapInArrow(surroundings, "key long, around long, data binary, place long")
        .select("*", F.col("key").alias("root"), F.col("around").alias("root_around"), F.lit(0).cast("long").alias("start")),
        "surroundings",
    )
    width = length - ANCHOR + 1
    partly = []
    while True:
        once = pieces.groupBy("key", "around").agg(F.count("*").alias("n"), F.octet_length(F.any_value("data")).alias("size"))
        many = materialize(once.groupBy("key").count().where(F.col("count") > most_surroundings).select("key"), "frequent_anchors")
        apart = pieces.dropDuplicates(["key", "around"])
        compared = (
            apart.join(many, "key", "left_anti").select("key", "around", "data", "place").repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "key long, around long, runs array<long>")
        )
        copies = once.where("n > 1").select("key", "around", F.array(F.lit(0).cast("long"), F.col("size").cast("long") - length).alias("runs"))
        partly.append(
            pieces.select("key", "around", "root", "root_around", "start").join(compared.union(copies), ["key", "around"])
            .select(F.col("root").alias("key"), F.col("root_around").alias("around"), F.transform("runs", lambda r: r + F.col("start")).alias("runs"))
        )
        if many.isEmpty():
            break
        width = -(-width // 2)
        pieces = materialize(
            apart.join(many, "key").select("data", "place", "root", "root_around", "start")
            .mapInArrow(divide(width), "key long, around long, data binary, place long, root long, root_around long, start long"),
            "divided_surroundings",
        )

    whole = different.where("n > 1").select("key", "around", F.array(F.lit(0).cast("long"), F.col("one.high") - F.col("one.low")).alias("runs"))
    # Written before the join, so that a stretch with very many copies can be split over tasks there.
    found = materialize(
        reduce(DataFrame.union, partly, whole).groupBy("key", "around").agg(F.flatten(F.collect_list("runs")).alias("runs")), "repeated_stretches"
    )
    placed = rows.join(found, ["key", "around"]).select("id", F.transform("runs", lambda r: r + F.col("low")).alias("runs"))
    runs = placed.groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return texts.join(runs, "id", "left").select(
        F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), _without(F.col("text"), F.col("runs"), length).alias("left")
    ).select(id_col, "n_bytes", "left.*")


def _without(text: Column, runs: Column, length: int) -> Column:
    """What is left of a text without the strings that start in ``runs`` (first and last start of each run)."""

    def run(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, own in zip(texts, runs):
            data, own = text.as_py() or b"", own.as_py() or []
            parts, at, n = [], 0, 0
            covered_to = -1
            for low, high in sorted(zip(own[::2], own[1::2])):
                if low > covered_to:
                    parts.append(data[at:low])
                    n += 1
                covered_to = at = max(covered_to, high + length)
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(n)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=["kept", "n_removed", "n_spans"]
        )

    run.__annotations__ = {"texts": pa.Array, "runs": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "kept binary, n_removed long, n_spans long")(text, runs)
