"""Quality scores: held-out accuracy on made-up good and bad texts, and odd inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from millrace.llm.quality import FEATURES, fit, score, statistics

SCHEMA = "doc_id long, text string, label int, features string"
WORDS = "river stone quiet morning people walk along market bread warm light window letter garden travel story".split()


def _texts(seed: int, n: int) -> list[tuple]:
    """Sentences (label 1) and deliberately corrupted texts (label 0), made up for the test."""
    rng = random.Random(seed)
    sentence = lambda: " ".join(rng.choices(WORDS, k=rng.randint(5, 12))).capitalize() + "."
    good = [" ".join(sentence() for _ in range(rng.randint(2, 9))) for _ in range(n)]
    bad = ["\n".join(rng.choice(["CLICK $$$ HERE!!", "#### 0000", "buy buy buy"]) for _ in range(rng.randint(3, 20))) for _ in range(n)]
    return [(i, text, int(i < n), "x") for i, text in enumerate(good + bad)]


def _described(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).select("doc_id", "label", statistics(F.col("text")).alias("features"))


def test_held_out_texts(spark):
    model = fit(_described(spark, [*_texts(1, 40), (900, "no label", None, "x")]))
    rows = _described(spark, _texts(2, 40)).select("label", score(spark, F.col("features"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == bool(r.label) for r in rows) >= 0.95 * len(rows)


def test_odd_texts_and_few_labels(spark):
    odd = _described(spark, [(0, None, None, "x"), (1, "", None, "x"), (2, "word " * 100_000, None, "x")])
    assert all(len(r.features) == len(FEATURES) for r in odd.collect())
    scores = lambda model: [r.score for r in odd.select(score(spark, F.col("features"), model).alias("score")).collect()]
    assert scores(fit(_described(spark, []))) == [0.5] * 3
    assert scores(fit(_described(spark, [(0, "one good text", 1, "x")]))) == [1.0] * 3
    assert all(0 <= s <= 1 for s in scores(fit(_described(spark, _texts(3, 1)))))
