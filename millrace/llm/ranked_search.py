"""Ranked full-text search of many questions at once: the best documents by term weight.

A scan keeps of each document only the terms that some question holds.  Every part of the
corpus then ranks its own documents by the best position algorithm, and the parts' short lists
are merged.  In a part each term has an impact list: its documents by falling score.  The
lists of a question are read from the top; a document met in one list is looked up in the
others at once, which also shows where it stands there.  As long as all places of a list down
to some position are known, the score at that position bounds what unseen documents can get
from it.  The search ends when the sum of these bounds is below the last score in the short
list, so documents with equal scores are never missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrow import offsets_of, slices_by_bytes
from millrace.sources.sinks import materialize

_TERM_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
# Terms are runs of letters, digits and characters beyond ASCII; all other bytes part them.
_AS_TERMS = bytes(b if b in _TERM_BYTES else 32 for b in bytes(range(256)).lower())

_BLOCK_BYTES = 16 << 20  # text of the questions searched in one scan
_PART_POSTINGS = 2 << 20  # terms of documents ranked together
_FIRST_DEPTH = 16


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, with ASCII letters in lower case."""
    return (text or b"").translate(_AS_TERMS).split()


def _held_terms(vocabulary):
    """Of each document its id, its number of terms, and the numbers and counts of terms in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            for a, b in slices_by_bytes(batch.column(1)):
                sizes, held, times, counts = [], [], [], []
                for text in batch.column(1).slice(a, b - a):
                    words = terms(text.as_py())
                    found = Counter(words)
                    own = sorted((number[w], found[w]) for w in found.keys() & number.keys())
                    sizes.append(len(words))
                    counts.append(len(own))
                    held += [t for t, _ in own]
                    times += [n for _, n in own]
                offsets = pa.array(offsets_of(np.array(counts)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(held, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
                ], names=["id", "size", "terms", "times"])

    return run


class ImpactLists:
    """The documents of one part of the corpus, per term by falling score."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, docs: np.ndarray, held: np.ndarray, scores: np.ndarray):
        """``docs``, ``held`` and ``scores`` describe one term of one document each, in this order; ``ids`` ascend."""
        self.ids = ids
        self.span = int(held.max(initial=0)) + 1
        self.keys = docs * self.span + held  # ascending, for looking up a document in a term's list
        order = np.lexsort([docs, -scores, held])
        self.docs, self.scores, self.held = docs[order], scores[order], held[order]
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))

    def best(self, question: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for terms and their repeats, best first, equal scores by id."""
        asked = np.array([t for t in question if t < self.span], dtype=np.int64)
        start, stop = np.searchsorted(self.held, asked), np.searchsorted(self.held, asked, side="right")
        asked, start, stop = (x[stop > start] for x in (asked, start, stop))
        if not len(asked):
            return self.ids[:0], self.scores[:0]
        repeats = np.array([question[t] for t in asked.tolist()], dtype=np.int64)
        known = [np.zeros(n + 1, dtype=bool) for n in (stop - start).tolist()]  # places seen in each list; the last stays open
        met = np.zeros(len(self.ids), dtype=bool)
        docs, totals = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        read, depth = 0, _FIRST_DEPTH
        while True:
            new = np.unique(np.concatenate([self.docs[a + read:min(a + depth, b)] for a, b in zip(start.tolist(), stop.tolist())]))
            new = new[~met[new]]
            met[new] = True
            keys = new[:, None] * self.span + asked
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            there = self.keys[at] == keys
            place = self.place[at]
            docs.append(new)
            totals.append((np.where(there, self.scores[place], 0) * repeats).sum(axis=1))
            bound = 0
            for i, seen in enumerate(known):
                seen[place[there[:, i], i] - start[i]] = True
                best_position = int(np.argmin(seen))  # places before it are all known
                if best_position < len(seen) - 1:
                    # Unseen documents stand behind the last known place.
                    bound += int(repeats[i] * self.scores[start[i] + max(best_position - 1, 0)])
            total = np.concatenate(totals)
            enough = len(total) >= k and bound < np.partition(total, len(total) - k)[len(total) - k]
            if enough or depth >= int((stop - start).max()):
                doc = np.concatenate(docs)
                first = np.lexsort([doc, -total])[:k]
                first = first[total[first] > 0]
                return self.ids[doc[first]], total[first]
            read, depth = depth, 2 * depth


def _ranker(questions, weights: np.ndarray, documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def ranked() -> pa.RecordBatch:
            part = pa.Table.from_batches(held).combine_chunks().sort_by("id")
            ids, sizes = np.asarray(part["id"]), np.asarray(part["size"])
            lists, times = part["terms"].combine_chunks(), np.asarray(part["times"].combine_chunks().flatten())
            counts = np.diff(np.asarray(lists.offsets))
            term = np.asarray(lists.flatten()).astype(np.int64)
            # A long document counts a term for less: by its length against the average one, in hundredths.
            longer = 100 - 75 + 75 * sizes * documents // length
            score = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(longer, counts)))
            lists = ImpactLists(ids, sizes, np.repeat(np.arange(len(ids)), counts), term, score)
            rows = [(item, *lists.best(question, k)) for item, question in questions.value]
            return pa.RecordBatch.from_arrays([
                pa.array(np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]), pa.int64()),
                pa.array(np.concatenate([r[1] for r in rows]), pa.int64()), pa.array(np.concatenate([r[2] for r in rows]), pa.int64()),
            ], names=["item", "id", "score"])

        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size > _PART_POSTINGS:
                yield ranked()
                held, size = [], 0
        if held and questions.value:
            yield ranked()

    return run


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for the text of each item: ``<item_col>, rank, <id_col>, score``.

    Terms are runs of ASCII letters (in lower case), digits and characters beyond ASCII.  A
    document scores for each term of the item, repeats included: more for a term that few
    documents hold and that is frequent in this one, less in a long document; all in whole
    numbers, so that a score doesn't depend on the order of additions.  Documents with equal
    scores rank by id, those without a score never.

    Null texts hold no terms.  Rows without an id are left out; equal rows of items count once,
    and of several texts of one item id the first in binary order is searched.

    The items travel to the tasks in blocks of some 16 MB of text, one scan of the documents each.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    asked = asked.groupBy("item").agg(F.min("text").alias("text")).where("text is not null")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    blocks = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / _BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        questions = [(r["item"], Counter(terms(r["text"].encode("utf-8")))) for r in rows]
        number = {term: i for i, term in enumerate(sorted({t for _, q in questions for t in q}))}
        part = _search_block(spark, texts, questions, number, k)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"
    )


def _search_block(spark, texts: DataFrame, questions: list[tuple[int, Counter]], number: dict[bytes, int], k: int) -> DataFrame:
    held = materialize(
        texts.mapInArrow(_held_terms(spark.sparkContext.broadcast(number)), "id long, size long, terms array<int>, times array<long>"), "held_terms"
    )
    documents, length = held.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(number), dtype=np.int64)
    # One count for each term of the block.
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
    numbered = [(item, {number[t]: n for t, n in q.items()}) for item, q in questions]
    ranker = _ranker(spark.sparkContext.broadcast(numbered), weights, documents, max(length, 1), k)
    return held.where("size(terms) > 0").mapInArrow(ranker, "item long, id long, score long")
