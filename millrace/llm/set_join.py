"""Documents whose word shingles are nearly the same: an exact Jaccard join.

MinHash keys only bring documents that may be related into one task; which of them link
is decided there on the whole sets, by an inverted index with two ways to skip work:

* the lists of a shingle are kept in blocks by the shingle's position in the sets (rarest
  shingles first), and blocks too far back to leave enough shingles in common are passed over;
* once a set is known to be very similar to an earlier one, the similarities computed for that
  one bound its own, by the triangle inequality, and settle most candidates without a look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrow import ragged_positions, slices_by_bytes
from millrace.llm.components import Forest, connected_components
from millrace.sources.sinks import materialize

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ROLL = np.uint64(0x9E3779B97F4A7C15)

# 40 keys of 5 minimum hashes: sets with 80 % in common share a key but for one case in 8 million, with 85 % in 10**10.
KEYS, ROWS = 40, 5


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and the size of each text's set."""
    if len(_word_hashes) > 100_000:
        _word_hashes.clear()
    words: list[bytes] = []
    ends = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        if text:
            words += text.encode("utf-8", "replace").translate(_LOWER).split()
        ends[i] = len(words)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    starts = np.concatenate([[0], ends[:-1]])
    counts = ends - starts
    shingles = np.maximum(counts - width + 1, (counts > 0).astype(np.int64))
    at = ragged_positions(starts, shingles)
    doc = np.repeat(np.arange(len(texts)), shingles)
    length = np.minimum(counts[doc], width)
    value = length.astype(np.uint64)
    for k in range(width):
        inside = length > k
        value[inside] = (value[inside] ^ hashes[at[inside] + k]) * _ROLL
        value ^= value >> np.uint64(31)
    order = np.lexsort([value, doc])
    value, doc = value[order], doc[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[new], np.bincount(doc[new], minlength=len(texts))


def shingle_count(text: Column, width: int = 4) -> Column:
    """Number of distinct shingles of each text."""

    def run(texts: pa.Array) -> pa.Array:
        sizes = [shingle_sets(texts.slice(a, b - a).to_pylist(), width)[1] for a, b in slices_by_bytes(texts, 1 << 20)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "long")(text)


def _keys(width: int):
    """Keys of each document, with a sketch of 16 minimum hashes at 4 bits each."""
    factors = np.random.default_rng(5).integers(1, 2**62, size=KEYS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = np.asarray(batch.column(0)), batch.column(1)
            for a, b in slices_by_bytes(texts, 1 << 20):
                values, sizes = shingle_sets(texts.slice(a, b - a).to_pylist(), width)
                docs = np.flatnonzero(sizes)
                if not len(docs):
                    continue
                starts = (np.cumsum(sizes) - sizes)[docs]
                least = np.empty((KEYS * ROWS, len(docs)), dtype=np.uint64)
                for k, factor in enumerate(factors):
                    mixed = values * factor
                    least[k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
                sketch = np.zeros(len(docs), dtype=np.uint64)
                for k in range(16):
                    sketch |= ((least[k] * _MIX) >> np.uint64(60)) << np.uint64(4 * k)
                keys = np.zeros((KEYS, len(docs)), dtype=np.uint64)
                for r in range(ROWS):
                    keys = (keys ^ least[r::ROWS]) * _ROLL + np.arange(KEYS, dtype=np.uint64)[:, None]
                    keys ^= keys >> np.uint64(29)
                keys, owner = keys.ravel(), np.tile(docs, KEYS)
                # Of documents with one key, the first stands for the key and the others link to it.
                _, first, group = np.unique(keys, return_index=True, return_inverse=True)
                lead = owner[first[group]]
                alone = lead == owner
                own_sketch = np.tile(sketch, KEYS)
                pairs = np.unique(np.stack([owner[~alone], lead[~alone]]), axis=1)
                by_doc = np.zeros(len(sizes), dtype=np.uint64)
                by_doc[docs] = sketch
                n = int(alone.sum())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([keys[alone], pairs[0].astype(np.uint64) * _ROLL + ids[a + pairs[0]].astype(np.uint64)]).view(np.int64)),
                    pa.array(np.concatenate([ids[a + owner[alone]], ids[a + pairs[0]]])),
                    pa.array(np.concatenate([own_sketch[alone], by_doc[pairs[0]]]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(n, np.int64), ids[a + pairs[1]]]), mask=np.arange(n + pairs.shape[1]) < n),
                    pa.array(np.concatenate([np.zeros(n, np.uint64), by_doc[pairs[1]]]).view(np.int64)),
                ], names=["key", "id", "sketch", "other", "other_sketch"])

    return run


def _alike(a: Column, b: Column, least: int = 4) -> Column:
    """True where two sketches agree in at least ``least`` of their 16 parts.

    Of unrelated sets one in a hundred does, of sets with 80 % in common all but one in 10 million.
    """
    x = a.bitwiseXOR(b)
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111))
    return F.bit_count(x) <= 16 - least


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position of a set reachable by links.

    Two sets link when 100 * intersection size >= ``percent`` * union size.  Sets hold distinct
    numbers; an empty set links with nothing.
    """
    if not sets:
        return np.zeros(0, dtype=np.int64)
    sizes = np.array([len(s) for s in sets])
    values, number, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), dtype=np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(values))
    ranked = [np.sort(part) for part in np.split(rank[number], np.cumsum(sizes)[:-1])]

    forest = Forest()
    lists: dict[int, dict[int, list[int]]] = {}  # shingle -> position -> sets
    same: dict[bytes, int] = {}
    similar = np.zeros((len(sets), len(sets)), dtype=np.float32)  # 0: not computed
    partners = np.zeros(len(sets), dtype=np.int64)
    present = np.zeros(len(values), dtype=bool)
    for x in np.argsort(sizes, kind="stable").tolist():
        size = int(sizes[x])
        if not size:
            continue
        twin = same.setdefault(ranked[x].tobytes(), x)
        if twin != x:
            forest.link(x, twin)
            continue
        # A set of equal or smaller size that links has its first common shingle this far in front.
        own_reach = size - -(-percent * size // 100) + 1
        other_reach = size - -(-2 * percent * size // (100 + percent))
        candidates: dict[int, None] = {}
        prefix = ranked[x][:own_reach].tolist()
        for shingle in prefix:
            for position, members in lists.get(shingle, {}).items():
                if position <= other_reach:
                    candidates.update(dict.fromkeys(members))
        close, away = None, 0.0
        present[ranked[x]] = True
        # Sets with many similar ones first: they settle the others.
        for y in sorted(candidates, key=lambda y: -partners[y]):
            if 100 * sizes[y] < percent * size or forest.find(x) == forest.find(y):
                continue
            if close is not None and similar[close, y] and 1 - similar[close, y] - away > 1 - percent / 100 + 1e-6:
                continue
            common = int(present[ranked[y]].sum())
            union = size + int(sizes[y]) - common
            similar[x, y] = similar[y, x] = common / union
            if 100 * common >= percent * union:
                forest.link(x, y)
                partners[[x, y]] += 1
                if close is None or 1 - common / union < away:
                    close, away = y, 1 - common / union
        present[ranked[x]] = False
        for position, shingle in enumerate(prefix):
            lists.setdefault(shingle, {}).setdefault(position, []).append(x)
    return np.array([forest.find(x) for x in range(len(sets))])


def _join_families(width: int, percent: int):
    """Links within each family; a task's rows are sorted by family."""

    def links(ids: list[int], texts: list[str]) -> Iterator[pa.RecordBatch]:
        sets = []
        for k in range(0, len(texts), 200):
            values, sizes = shingle_sets(texts[k:k + 200], width)
            sets += np.split(values, np.cumsum(sizes)[:-1])
        order = np.argsort(ids, kind="stable")
        ids = np.asarray(ids, dtype=np.int64)[order]
        root = linked_sets([sets[i] for i in order], percent)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, ids, texts = None, [], []
        for batch in batches:
            for own, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if own != family and ids:
                    yield from links(ids, texts)
                    ids, texts = [], []
                family = own
                ids.append(doc)
                texts.append(text.as_py())
        if ids:
            yield from links(ids, texts)

    return run


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, family_docs: int = 1500
) -> DataFrame:
    """``id, component`` of every document that links with another one.

    A document's set holds its distinct shingles of ``width`` words (ASCII letters in lower
    case, split at ASCII white space); a shorter document has one shingle, one without words
    none.  Two documents link when their sets have at least ``percent`` per cent in common
    (80 or more), and the component is the smallest id reachable by links.

    Related documents form families, and a family is joined in one task.  Families of more than
    ``family_docs`` documents are cut into parts, and every two parts meet in a task of their
    own, so a task's memory doesn't grow with the number of copies.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    keyed = texts.mapInArrow(_keys(width), "key long, id long, sketch long, other long, other_sketch long")
    before = Window.partitionBy("key").orderBy("sketch", "id")
    chained = keyed.select(
        "id", "sketch", "other", "other_sketch", F.lag("id").over(before).alias("last"), F.lag("sketch").over(before).alias("last_sketch")
    )
    pair = lambda b, sketch: F.when(
        F.col(b).isNotNull() & (F.col(b) != F.col("id")) & _alike(F.col("sketch"), F.col(sketch)), F.col(b)
    )
    related = chained.select(
        F.col("id").alias("a"), F.explode(F.array_compact(F.array(pair("other", "other_sketch"), pair("last", "last_sketch")))).alias("b")
    ).distinct()
    families = connected_components(related)

    # Of equal texts one stands for all; the others link to it and take no further part.
    same = F.sha2(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), 256)
    members = materialize(families.join(texts.select("id", same.alias("same")), "id"), "family_members")
    first = members.groupBy("component", "same").agg(F.min("id").alias("first"))
    copies = members.join(first, ["component", "same"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    families = first.select(F.col("first").alias("id"), "component")

    parts = families.groupBy("component").agg(F.ceil(F.count("*") / family_docs).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = families.join(parts, "component").select("id", "component", part.alias("own"), F.explode(others).alias("other"))
    placed = placed.select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("family"))
    # The list of family members grows with the corpus, so it is never broadcast.
    joined = (
        texts.join(placed.hint("merge"), "id").select("family", "id", "text").repartition("family").sortWithinPartitions("family")
        .mapInArrow(_join_families(width, percent), "a long, b long").where("a != b")
    )
    return connected_components(joined.union(copies))
