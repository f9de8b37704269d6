"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from millrace.llm import ranked_search
from millrace.llm.ranked_search import search


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute(docs: dict[int, str | None], items: dict[int, str | None], k: int) -> set[tuple]:
    held = {i: split(t) for i, t in docs.items()}
    held = {i: t for i, t in held.items() if t}
    n, length = len(held), sum(map(len, held.values()))
    counted = {i: Counter(t) for i, t in held.items()}
    df = Counter(term for c in counted.values() for term in c)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, words in held.items():
            m = 100 - 75 + 75 * len(words) * n // length
            score = 0
            for term in split(text):
                tf = counted[doc][term]
                if tf:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def sample(seed: int, n: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    word = lambda: "%s%d" % (rng.choice(["w", "W", "é", "中"]), int(rng.paretovariate(0.7)) % 90)
    return {i: rng.choice([" ", "-", "\0", ", "]).join(word() for _ in range(rng.choice([1, 5, 30, 200]))) for i in range(n)}


def test_equals_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "_PART_POSTINGS", 1500)
    docs = sample(1, 400)
    # Equal texts tie; one text is long, one has no terms.
    docs |= {400 + i: docs[3] for i in range(30)} | {500: None, 501: "", 502: "... !", 503: "w1 w2 " * 20_000}
    items = sample(2, 25) | {90: None, 91: "nowhere", 92: "w1 w1 w1 W2", 93: ""}
    got = search(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute(docs, items, 10)


def test_reads_only_the_top_of_long_lists():
    import numpy as np

    n = 50_000
    scores = np.arange(n)[::-1].repeat(2) * 10 + 10
    lists = ranked_search.ImpactLists(np.arange(n), np.ones(n), np.arange(n).repeat(2), np.tile([0, 1], n), scores)
    looked_up = []
    real = np.searchsorted

    def counted(a, v, **kwargs):
        looked_up.append(np.size(v))
        return real(a, v, **kwargs)

    np.searchsorted, before = counted, np.searchsorted
    try:
        ids, best = lists.best({0: 1, 1: 2}, 10)
    finally:
        np.searchsorted = before
    assert ids.tolist() == list(range(10)) and best[0] == 3 * scores[0]
    assert sum(looked_up) < 100


def test_odd_tables(spark):
    schema = "doc_id long, text string, score string, rank int, terms string"
    item_schema = "item_id int, text string, id string"
    none, no_items = spark.createDataFrame([], schema), spark.createDataFrame([], item_schema)
    docs = spark.createDataFrame([(1, "a b", "x", 1, "y"), (None, "a", "x", 1, "y"), (2, None, None, None, None)], schema)
    items = spark.createDataFrame([(1, "b", "x"), (1, "b", "x"), (None, "a", "x"), (2, None, None)], item_schema)
    assert search(none, items).collect() == [] and search(docs, no_items).collect() == []
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in search(docs, items).collect()] == [(1, 1, 1)]
