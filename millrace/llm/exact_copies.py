"""Exact copies among texts too many to shuffle whole.

Almost every text occurs once, so texts stay where they are until a copy is likely.  Each
part of the corpus sorts the fingerprints of its texts and sends every owner those in the
owner's range, as Golomb-coded differences of about a byte each.  An owner sees one range of
all fingerprints and answers each part with one bit per fingerprint: seen more than once, or
not.  Only texts with that bit set are shuffled and compared byte for byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import offsets_of, ragged_positions
from millrace.sources.sinks import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PART_ROWS = 1 << 20
_OWNER_ROWS = 4 << 20
_SPARE_BITS = 8  # one text in 2**8 is compared although it has no copy


def normalised(text: Column) -> Column:
    """Texts are equal when this is: ASCII letters in lower case, null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def golomb_encode(values: np.ndarray, low_bits: int) -> bytes:
    """Ascending numbers as differences: the quotient by ``2**low_bits`` in unary, then the rest in binary."""
    steps = np.diff(values, prepend=values.dtype.type(0)).astype(np.uint64)
    quotient = (steps >> np.uint64(low_bits)).astype(np.int64)
    ends = np.cumsum(quotient + 1 + low_bits)
    bits = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    bits[ragged_positions(ends - low_bits - 1 - quotient, quotient)] = 1
    for k in range(low_bits):
        bits[ends - 1 - k] = (steps >> np.uint64(k)) & np.uint64(1)
    return np.packbits(bits).tobytes()


def golomb_decode(data: bytes, count: int, low_bits: int) -> np.ndarray:
    """The ``count`` numbers that ``golomb_encode`` was given."""
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8))
    # A unary part ends at its first 0, and the next one starts behind the binary part.
    zeros = np.flatnonzero(bits == 0)
    following = np.searchsorted(zeros, zeros + low_bits + 1).tolist()
    chosen = [0] * count
    for k in range(1, count):
        chosen[k] = following[chosen[k - 1]]
    stops = zeros[chosen]
    quotient = stops - np.concatenate([[-1 - low_bits], stops[:-1]]) - low_bits - 1
    rest = np.zeros(count, dtype=np.uint64)
    for k in range(low_bits):
        rest = (rest << np.uint64(1)) | bits[stops + 1 + k]
    return np.cumsum((quotient.astype(np.uint64) << np.uint64(low_bits)) | rest)


def _send(owners: int, bits: int):
    """Fingerprints of each part of the corpus: one row for every owner, with the ids that stay behind."""

    def message(part: int, ids: np.ndarray, digests: np.ndarray) -> pa.RecordBatch:
        prints = digests >> np.uint64(64 - bits)
        order = np.argsort(prints, kind="stable")
        ids = ids[order]
        values, copies = np.unique(prints, return_counts=True)
        spare = max(0, bits - 32)
        owner = ((values >> np.uint64(spare)) * np.uint64(owners) >> np.uint64(bits - spare)).astype(np.int64)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        stop = np.append(first[1:], len(owner))
        ends = np.concatenate([[0], np.cumsum(copies)])
        blobs, low = [], []
        for a, b in zip(first.tolist(), stop.tolist()):
            own = values[a:b] - values[a]
            low.append(max(0, int(own[-1] // np.uint64(b - a)).bit_length() - 1))
            blobs.append(golomb_encode(own, low[-1]))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(first), part)), pa.array(owner[first]), pa.array(values[first].astype(np.int64)),
            pa.array(stop - first), pa.array(low, pa.int32()), pa.array(blobs, pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets_of(stop - first)), pa.array(copies)),
            pa.ListArray.from_arrays(pa.array(offsets_of(ends[stop] - ends[first])), pa.array(ids)),
        ], names=["part", "owner", "first", "prints", "low_bits", "coded", "copies", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, rows, part = [], [], 0, None
        for batch in batches:
            if part is None and batch.num_rows:
                part = batch.column(0)[0].as_py()
            ids.append(np.asarray(batch.column(1)))
            digests.append(np.asarray(batch.column(2)).view(np.uint64))
            rows += batch.num_rows
            if rows >= _PART_ROWS:
                yield message(part, np.concatenate(ids), np.concatenate(digests))
                ids, digests, rows, part = [], [], 0, None
        if rows:
            yield message(part, np.concatenate(ids), np.concatenate(digests))

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part's message the fingerprints that other parts have too, one bit each."""

    def answers(owner: int, messages: list[tuple]) -> pa.RecordBatch:
        parts, values = [], []
        for part, first, prints, low_bits, coded in messages:
            parts.append(part)
            values.append(golomb_decode(coded, prints, low_bits) + np.uint64(first))
        _, which, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        seen = np.split(times[which] > 1, np.cumsum([len(v) for v in values])[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int64()), pa.array(np.full(len(parts), owner)), pa.array([np.packbits(s).tobytes() for s in seen], pa.binary())],
            names=["part", "owner", "seen"],
        )

    current, held = None, []
    for batch in batches:
        for owner, *message in zip(*(c.to_pylist() for c in batch.columns)):
            if owner != current and held:
                yield answers(current, held)
                held = []
            current = owner
            held.append(message)
    if held:
        yield answers(current, held)


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids whose fingerprint occurs again, in their own part or another."""
    for batch in batches:
        for copies, ids, seen in zip(*batch.columns):
            copies = np.asarray(copies.values)
            again = np.unpackbits(np.frombuffer(seen.as_py(), dtype=np.uint8), count=len(copies)).astype(bool) | (copies > 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(ids.values)[np.repeat(again, copies)])], names=["id"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical with ASCII letters in lower case; null counts as
    empty.  The row with the largest id of each group stays.  Ids are integers; rows that
    share one id count separately and are kept or dropped together, and rows without an id
    are left out.  ``text_sha256`` is that of the text in lower case.

    A text with very many copies is sent once by each part and merged before it is shuffled.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("text"))
    known = materialize(rows.select("id", F.unhex(F.sha2("text", 256)).alias("digest")), "text_digests")
    total = known.count()
    # Bits so that few different texts share a fingerprint, and owners so that each holds a bounded range.
    bits = min(62, max(1, total).bit_length() + _SPARE_BITS)
    owners = max(1, math.ceil(total / _OWNER_ROWS))

    leading = F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("long")
    sent = materialize(
        known.select(F.monotonically_increasing_id().alias("part"), "id", leading.alias("digest")).mapInArrow(
            _send(owners, bits),
            "part long, owner long, first long, prints long, low_bits int, coded binary, copies array<long>, ids array<long>",
        ),
        "fingerprints",
    )
    answered = (
        sent.select("owner", "part", "first", "prints", "low_bits", "coded").repartition(owners, "owner").sortWithinPartitions("owner")
        .mapInArrow(_answer, "part long, owner long, seen binary")
    )
    suspects = sent.join(answered, ["part", "owner"]).select("copies", "ids", "seen").mapInArrow(_suspects, "id long").distinct()

    # Grouping by the text itself compares all bytes; copies in one task are merged before the shuffle.
    groups = (
        rows.join(suspects, "id", "left_semi").groupBy("text").agg(F.max("id").alias("keep"), F.count("*").alias("size")).where("size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep", "size")
    )
    keep = F.coalesce("keep", "id")
    return known.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
