"""Finding benchmark passages in documents, also where they were edited a little.

Texts are embedded by random walks (CGK): each step copies the current byte, and a random bit
drawn for the step and the byte decides whether the walk moves on.  After an edit the walks of
two texts soon meet again, so a small edit distance becomes a small Hamming distance.  The
bytes at a few random steps of a walk make a key: equal keys are likely for similar texts and
rare for others.

Walks start at places that the text itself marks, in documents and benchmark items alike, so
an item has many keys, each with its distance from the item's start.  A key found in a
document names a window as long as the item, and the exact edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ragged_positions, slices_by_bytes

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ITEM_BYTES = 8 << 20
_SHORTEST_ITEM = 64

# Each walk gives one key: the bytes at KEY_BYTES of its first STEPS steps, about two of which go by per byte of text.
WALKS = 2
STEPS = 64
KEY_BYTES = 12


def normalise(text: str | None) -> bytes:
    """UTF-8 with ASCII letters in lower case; positions stay those of the text's own bytes."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER)


def marked_places(data: np.ndarray) -> np.ndarray:
    """Where walks start: at about one byte in eight, picked by the four bytes from there on."""
    ahead = np.zeros(len(data), dtype=np.uint32)
    for k in range(4):
        ahead[:len(data) - k] += data[k:].astype(np.uint32) << np.uint32(8 * k)
    return np.flatnonzero((ahead * np.uint32(2654435761)) >> np.uint32(29) == 0)


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, ids: list[int], texts: list[bytes], edit_share: float):
        self.ids, self.texts = ids, texts
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.edits = (self.sizes * edit_share).astype(np.int64)
        rng = np.random.default_rng(11)
        self.moves = rng.integers(0, 2, size=(WALKS, STEPS, 256), dtype=np.int64)
        self.sampled = np.sort([rng.choice(STEPS, KEY_BYTES, replace=False) for _ in range(WALKS)], axis=1)
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts = np.cumsum(self.sizes) - self.sizes
        places = marked_places(data)
        item = np.searchsorted(starts, places, side="right") - 1
        keys, found, offsets = [], [], []
        for walk in range(WALKS):
            key, end = self._keys(data, places, walk)
            inside = end < starts[item] + self.sizes[item]
            keys.append(key[inside])
            found.append(item[inside])
            offsets.append((places - starts[item])[inside])
        key = np.concatenate(keys) if texts else np.zeros(0, dtype=np.uint64)
        order = np.argsort(key, kind="stable")
        self.keys = key[order]
        self.item = np.concatenate(found)[order] if texts else order
        self.offset = np.concatenate(offsets)[order] if texts else order
        self.bits = np.uint64(64 - max(16, (len(self.keys) * 64).bit_length()))
        self.filter = np.zeros(1 << int(64 - self.bits), dtype=bool)
        self.filter[(self.keys * _SPREAD) >> self.bits] = True

    def _keys(self, data: np.ndarray, places: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
        """The key of a walk from each place, and the last byte that went into it."""
        padded = np.concatenate([data, np.zeros(STEPS, dtype=np.uint8)])
        at, last = places.copy(), places
        key = np.full(len(places), walk, dtype=np.uint64)
        for step in range(int(self.sampled[walk, -1]) + 1):
            byte = padded[at]
            if step in self.sampled[walk]:
                key = (key ^ byte) * _SPREAD
                key ^= key >> np.uint64(32)
                last = at.copy()
            at += self.moves[walk, step][byte]
        return key, last

    def windows(self, data: bytes) -> list[tuple[int, int, int]]:
        """Likely occurrences as ``(first, last, item)``: an item starts near these places or between them."""
        view = np.frombuffer(data, dtype=np.uint8)
        places = marked_places(view)
        starts, items = [], []
        for walk in range(WALKS):
            keys, _ = self._keys(view, places, walk)
            hits = np.flatnonzero(self.filter[(keys * _SPREAD) >> self.bits])
            low, high = np.searchsorted(self.keys, keys[hits]), np.searchsorted(self.keys, keys[hits], side="right")
            known = ragged_positions(low, high - low)
            starts.append(np.repeat(places[hits], high - low) - self.offset[known])
            items.append(self.item[known])
        start, item = np.concatenate(starts), np.concatenate(items)
        order = np.lexsort([start, item])
        windows: list[tuple[int, int, int]] = []
        for own, which in zip(start[order].tolist(), item[order].tolist()):
            # The keys of one occurrence agree on its start but for the edits before them.
            if windows and windows[-1][2] == which and own - windows[-1][0] <= 2 * self.edits[which]:
                windows[-1] = (windows[-1][0], own, which)
            else:
                windows.append((own, own, which))
        return windows


def nearest_end(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to a part of ``text``, and where the first such part ends.

    Bit-parallel dynamic programming: one step per byte of text, all rows at once.
    """
    last, every = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    where: dict[int, int] = {}
    for i, byte in enumerate(pattern):
        where[byte] = where.get(byte, 0) | 1 << i
    up, down, distance = every, 0, len(pattern)
    best = (distance, 0)
    for end, byte in enumerate(text, 1):
        match = where.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & every, rise & diagonal & every
        if distance < best[0]:
            best = (distance, end)
    return best


def _verified(text: bytes, windows: list[tuple[int, int, int]], items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Real occurrences as ``item, start, end, edits``; those of one item don't overlap."""
    reached: dict[int, int] = {}
    for first, last, item in windows:
        pattern, edits = items.texts[item], int(items.edits[item])
        low = max(first - edits, reached.get(item, 0), 0)
        region = text[low:max(last, 0) + len(pattern) + 2 * edits]
        if len(region) < len(pattern) - edits:
            continue
        distance, end = nearest_end(pattern, region)
        if distance <= edits:
            _, size = nearest_end(pattern[::-1], region[:end][::-1])
            reached[item] = low + end
            yield item, low + end - size, low + end, distance


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", edit_share: float = 0.05,
) -> DataFrame:
    """Every occurrence of a benchmark item in a document: ``<id_col>, item_id, start, end, edits``.

    An occurrence differs from the item by at most ``edit_share`` of its bytes in insertions,
    deletions and replacements, upper and lower case of ASCII letters being equal; positions
    count characters, the end exclusive.  Whole documents are searched.  Of occurrences with
    the most edits allowed, spread evenly, over 99 in 100 are found.  Null texts and items
    shorter than 64 bytes, about ten words, match nothing.

    The items travel to the tasks in blocks of about 8 MB, one scan of the documents each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        F.octet_length("text") >= _SHORTEST_ITEM
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / _ITEM_BYTES))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        prepared = spark.sparkContext.broadcast(
            Items([r["item"] for r in rows], [normalise(r["text"]) for r in rows], edit_share)
        )
        part = texts.mapInArrow(_searcher(prepared), "id long, item_id long, start long, end long, edits long")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def _searcher(prepared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = prepared.value
        for batch in batches:
            rows = []
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for a, b in slices_by_bytes(texts, 1 << 20):
                own = [normalise(t) for t in texts.slice(a, b - a).to_pylist()]
                # One search over the slice; a zero byte between texts, and each text's bounds below.
                starts = np.cumsum([0] + [len(t) + 1 for t in own])
                by_text: dict[int, list[tuple[int, int, int]]] = {}
                for first, last, item in items.windows(b"\0".join(own)) if items.texts else ():
                    middle = first + int(items.sizes[item]) // 2
                    i = min(max(int(np.searchsorted(starts, middle, side="right")) - 1, 0), len(own) - 1)
                    by_text.setdefault(i, []).append((first - int(starts[i]), last - int(starts[i]), item))
                for i, windows in by_text.items():
                    for item, start, end, edits in _verified(own[i], windows, items):
                        characters = lambda n: len(own[i][:n].decode("utf-8", "ignore"))
                        rows.append((ids[a + i], items.ids[item], characters(start), characters(end), edits))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["id", "item_id", "start", "end", "edits"]
            )

    return search
