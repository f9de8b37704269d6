"""Scoring text with a language model: prediction by partial matching over bytes.

ASCII letters count as lower case.  Every byte of a text, and its end, is predicted from the five bytes before it, whatever they
are: contexts run across words and lines.  A context that has not seen the byte escapes to the
next shorter one, with an estimate from the number of different bytes it has seen; those bytes
are excluded from then on.  A text's score adds up the code lengths of all its bytes.

A byte's probability depends on nothing but the six bytes that end with it (its gram), so each
distinct gram is scored once.  Grams are kept in a partitioned table that grows with the corpus.
All that contexts of three to five bytes need lies in the grams with the same three bytes
before the last, which meet in one task.  Shorter contexts have at most 2**24 nodes, and every
task gets those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ragged_positions, slices_by_bytes

ORDER = 5
SHARED_ORDERS = 3  # contexts of 0, 1 and 2 bytes
SYMBOLS = 256

# UTF-8 never has this byte; it ends a text and stands before its first byte.
_MARK = b"\xff"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TEACHES = np.uint64(1 << 63)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def grams_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte and end of the texts, the predicted byte lowest, and how many each text has."""
    texts = [(t or b"").translate(_LOWER) for t in texts]
    data = _MARK * 7 + b"".join(t + _MARK * ORDER for t in texts)
    # The eight bytes up to each position as one number.
    ending = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    steps = sizes + ORDER - 1
    return ending[ragged_positions(np.cumsum(steps) - steps, sizes)].astype(np.uint64) & _mask(ORDER + 1), sizes


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions in a sorted table, -1 for keys it doesn't have."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class Level:
    """Contexts of ``order`` bytes and the bytes seen after them, from grams and their counts."""

    def __init__(self, order: int, grams: np.ndarray, counts: np.ndarray, shorter: Level | None):
        self.mask = _mask(order + 1)
        self.nodes, at = np.unique(grams & self.mask, return_inverse=True)
        self.counts = np.bincount(at, weights=counts, minlength=len(self.nodes))
        self.contexts, group = np.unique(self.nodes >> np.uint64(8), return_inverse=True)
        self.total = np.bincount(group, weights=self.counts)
        self.different = np.bincount(group).astype(np.float64)
        # What the bytes seen in a context count for in the next shorter one, where they are excluded.
        below = shorter.counts[_find(shorter.nodes, self.nodes & shorter.mask)] if shorter else np.zeros(len(self.nodes))
        self.excluded = np.bincount(group, weights=below)


def add_levels(levels: list[Level], grams: np.ndarray, counts: np.ndarray, orders: int) -> list[Level]:
    """``levels`` and the longer contexts up to ``orders`` levels in all."""
    levels = list(levels)
    for order in range(len(levels), orders):
        levels.append(Level(order, grams, counts, levels[-1] if levels else None))
    return levels


def log10_of(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log probability of the last byte of each gram."""
    n = len(grams)
    result, left = np.zeros(n), np.arange(n)
    gone, gone_different = np.zeros(n), np.zeros(n)
    for level in reversed(levels):
        own = grams[left] & level.mask
        context = _find(level.contexts, own >> np.uint64(8))
        rows, own, context = left[context >= 0], own[context >= 0], context[context >= 0]
        node = _find(level.nodes, own)
        total = level.total[context] - gone[rows]
        different = level.different[context] - gone_different[rows]
        hit = node >= 0
        result[rows[hit]] += np.log10(level.counts[node[hit]] / (total + different)[hit])
        escape = ~hit & (different > 0)
        result[rows[escape]] += np.log10(different[escape] / (total + different)[escape])
        gone[rows], gone_different[rows] = level.excluded[context], level.different[context]
        found = np.zeros(n, dtype=bool)
        found[rows[hit]] = True
        left = left[~found[left]]
    result[left] -= np.log10(np.maximum(SYMBOLS - gone_different[left], 1.0))
    return result


class Scores:
    """Scores of some grams, found by hash and, where two share a slot, by search."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.scores = grams[order], scores[order]
        self.shift = np.uint64(64 - max(4, (4 * len(grams)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), dtype=np.int32)
        self.slots[(self.grams * _SPREAD) >> self.shift] = np.arange(len(grams))

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Positions of grams, -1 for those without a score here."""
        if not len(self.grams):
            return np.full(len(grams), -1)
        at = self.slots[(grams * _SPREAD) >> self.shift].astype(np.int64)
        other = np.flatnonzero(self.grams[at] != grams)
        at[other] = _find(self.grams, grams[other])
        return at


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram, n, uses``: every gram of ``text``, how often teaching documents have it, and how often all do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, teaches = batch.column(0).cast(pa.binary()), np.asarray(batch.column(1).to_pylist(), dtype=bool)
            for a, b in slices_by_bytes(texts):
                grams, sizes = grams_of(texts.slice(a, b - a).to_pylist())
                grams |= np.repeat(teaches[a:b].astype(np.uint64) * _TEACHES, sizes)
                grams, uses = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((grams & ~_TEACHES).view(np.int64)), pa.array(np.where(grams & _TEACHES, uses, 0)), pa.array(uses)],
                    names=["gram", "n", "uses"],
                )

    return (
        docs.select("text", F.coalesce("teaches", F.lit(False)).alias("teaches")).mapInArrow(count, "gram long, n long, uses long")
        .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    )


def score_grams(counts: DataFrame) -> DataFrame:
    """``gram, uses, score`` of all grams in ``counts``, by those that teaching documents have."""
    last = lambda n_bytes: F.col("gram").bitwiseAND(F.lit(int(_mask(n_bytes))))
    short = counts.where("n > 0").groupBy(last(SHARED_ORDERS).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast(
        add_levels([], np.asarray(short["gram"]).astype(np.uint64), np.asarray(short["n"]), SHARED_ORDERS)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(grams: np.ndarray, n: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
            levels = add_levels(shared.value, grams[n > 0], n[n > 0], ORDER + 1)
            return pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(uses), pa.array(log10_of(levels, grams))], names=["gram", "uses", "score"]
            )

        held, size = [], 0
        for batch in batches:
            held.append([np.asarray(batch.column(0)).view(np.uint64), np.asarray(batch.column(1)), np.asarray(batch.column(2))])
            size += batch.num_rows
            if size > 500_000:
                columns = [np.concatenate(c) for c in zip(*held)]
                # Grams with the last three bytes of context go on together, so the last such group waits.
                group = columns[0] >> np.uint64(8) & _mask(SHARED_ORDERS)
                ready = int(np.argmax(group == group[-1]))
                if ready:
                    yield scored(*[c[:ready] for c in columns])
                held, size = [[c[ready:] for c in columns]], 0
        if held:
            yield scored(*[np.concatenate(c) for c in zip(*held)])

    group = F.shiftright(last(SHARED_ORDERS + 1), 8)
    return (
        counts.withColumn("context", group).repartition("context").sortWithinPartitions("context").select("gram", "n", "uses")
        .mapInArrow(score, "gram long, uses long, score double")
    )


def byte_scores(docs: DataFrame, frequent_grams: int) -> DataFrame:
    """``id, score``: parts of the score of each document, to be added up."""
    from millrace.sources.sinks import materialize

    counts = materialize(gram_counts(docs), "gram_counts")
    scored = materialize(score_grams(counts), "gram_scores")
    least = (scored.agg(F.sum("uses")).first()[0] or 0) / frequent_grams
    often = scored.where(F.col("uses") > least).select("gram", "score").toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(
        Scores(np.asarray(often["gram"]).astype(np.uint64), np.asarray(often["score"]).astype(np.float64))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            ids, texts = np.asarray(batch.column(0)), batch.column(1).cast(pa.binary())
            for a, b in slices_by_bytes(texts, 1 << 20):
                grams, sizes = grams_of(texts.slice(a, b - a).to_pylist())
                doc, at = np.repeat(np.arange(a, b), sizes), known.find(grams)
                hit = at >= 0
                sums = np.bincount(doc[hit] - a, weights=known.scores[at[hit]], minlength=b - a)
                # The document's own row has a number that no gram has.
                own = ids[a:b] | np.int64(1 << 62)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids[a:b], ids[doc[~hit]]])), pa.array(np.concatenate([own, grams[~hit].view(np.int64)])),
                    pa.array(np.concatenate([sums, np.zeros(len(grams) - int(hit.sum()))])),
                ], names=["id", "gram", "sum"])

    rows = docs.select("id", "text").mapInArrow(look_up, "id long, gram long, sum double")
    return rows.join(scored.where(F.col("uses") <= least).select("gram", "score"), "gram", "left").select(
        "id", (F.col("sum") + F.coalesce("score", F.lit(0.0))).alias("score")
    )


def word_counts(docs: DataFrame, text_col: str, teaches_col: str) -> DataFrame:
    """``word, n``: every word of ``docs`` and how often the teaching documents use it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()
        for batch in batches:
            for text, teaches in zip(batch.column(0), batch.column(1)):
                words = words_of(text.as_py())
                words.append(b"\n")
                if teaches.as_py():
                    counts.update(words)
                else:
                    others.update(words)
                if len(counts) + len(others) > 400_000:
                    yield packed(counts, others)
                    counts, others = Counter(), set()
        yield packed(counts, others)

    def packed(counts: Counter[bytes], others: set[bytes]) -> pa.RecordBatch:
        others = others - counts.keys()
        words = pa.array([*counts, *others], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array([*counts.values(), *[0] * len(others)], pa.int64())], names=["word", "n"])

    return (
        docs.select(text_col, F.coalesce(F.col(teaches_col), F.lit(False)).alias("_teaches"))
        .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )


def score_documents(
    docs: DataFrame, teaches: Column, id_col: str = "doc_id", text_col: str = "text", frequent_words: int = 1 << 19,
    frequent_grams: int = 1 << 21,
) -> DataFrame:
    """Score every document with a model learned from those for which ``teaches`` is true.

    Returns ``<id_col>, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are the
    words and one end; ``n_known`` of them occur in the teaching documents, which have
    ``train_tokens`` in all.  ``base_score`` is the log10 probability of the tokens by their
    counts alone (add-one smoothing), ``score`` that of all bytes of the text and its end by the
    byte model.  A null text counts as empty; without teaching documents every byte is equally
    likely.

    Words that make up at least one in ``frequent_words`` tokens, so at most that many, are
    looked up in the tasks that read the text; only the others are shuffled to their counts.
    The same goes for the byte model's grams and ``frequent_grams``.
    """
    from millrace.sources.sinks import materialize

    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), teaches.alias("teaches"))
    counts = materialize(word_counts(texts, "text", "teaches"), "word_counts")
    total, different = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scored = counts.select("word", "n", F.log10(F.col("n") + 1).alias("base"))
    frequent = spark.sparkContext.broadcast({
        r.word.encode(): (int(r.n > 0), r.base) for r in scored.where(F.col("n") > total / frequent_words).collect()
    })

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = frequent.value
        for batch in batches:
            ids, words, numbers = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = Counter(words_of(text.as_py()))
                tokens[b"\n"] = 1
                known, base, n = 0, 0.0, 0
                for word, times in tokens.items():
                    n += times
                    value = values.get(word)
                    if value is None:
                        ids.append(doc)
                        words.append(word)
                        numbers.append((0, times, 0, 0.0))
                    else:
                        known += times * value[0]
                        base += times * value[1]
                # The document's own row: no word holds a line break, so it meets no count.
                ids.append(doc)
                words.append(b"\n%d" % doc)
                numbers.append((n, 0, known, base))
            columns = list(zip(*numbers)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(words, pa.binary()).cast(pa.string()), *map(pa.array, columns, kinds)],
                names=["id", "word", "n_tokens", "times", "known", "base_sum"],
            )

    rows = texts.select("id", "text").mapInArrow(
        look_up, "id long, word string, n_tokens long, times long, known long, base_sum double"
    )
    by_word = rows.join(scored.where(F.col("n") <= total / frequent_words), "word", "left").select(
        "id", "n_tokens", (F.col("known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("base_sum") + F.coalesce(F.col("times") * F.col("base"), F.lit(0.0))).alias("base"), F.lit(0.0).alias("score"),
    )
    by_byte = byte_scores(texts, frequent_grams).select(
        "id", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base"), "score"
    )
    return (
        by_word.union(by_byte).groupBy("id").agg(*[F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base", "score")])
        .select(
            F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"), "score",
        )
    )
