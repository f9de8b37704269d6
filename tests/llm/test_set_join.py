"""The set join and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from millrace.llm.components import Forest, connected_components
from millrace.llm.set_join import linked_sets, shingle_count, similar_documents


def shingles(text: str | None, width: int) -> frozenset:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def brute(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    forest = Forest()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                forest.link(a, b)
    return {a: forest.find(a) for a in sets}


def family(rng: random.Random, n_words: int, copies: int, most_edits: int) -> list[str]:
    word = lambda: "w%d" % rng.randrange(5000)
    text = [word() for _ in range(n_words)]
    out = []
    for _ in range(copies):
        own = list(text)
        for _ in range(rng.randint(0, most_edits)):
            own[rng.randrange(len(own))] = word()
        out.append(" ".join(own))
    return out


def test_linked_sets_match_brute_force():
    rng = random.Random(4)
    for n_words, edits in ((30, 2), (120, 6), (8, 1), (300, 12)):
        texts = family(rng, n_words, 60, edits) + family(rng, n_words, 10, edits) + ["", "a b"]
        sets = {i: shingles(t, 4) for i, t in enumerate(texts)}
        numbers: dict = {}
        arrays = [np.array([numbers.setdefault(s, len(numbers)) for s in sorted(x)], dtype=np.int64) for x in sets.values()]
        want = brute(sets, 85)
        assert linked_sets(arrays, 85).tolist() == [want[i] for i in range(len(texts))]


def test_components_of_a_long_path(spark):
    ids = list(range(500))
    random.Random(1).shuffle(ids)
    links = [*zip(ids[:-1], ids[1:]), (1000, 1001), (1001, 1002), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {i: 0 for i in ids} | {1000: 1000, 1001: 1000, 1002: 1000}


def test_documents(spark):
    rng = random.Random(5)
    texts = [t for n in (3, 12, 60, 200) for t in family(rng, n, 40, max(1, n // 40))] + family(rng, 5000, 3, 60)
    texts += [None, "", " \t ", "One two", "one  TWO", "é É", "É É"] + [texts[100]] * 60
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component long").repartition(5)
    want = brute({i: shingles(t, 4) for i, t in enumerate(texts)}, 85)
    for family_docs in (4000, 30):
        found = {r.id: r.component for r in similar_documents(docs, width=4, percent=85, family_docs=family_docs).collect()}
        assert {i: found.get(i, i) for i in want} == want
    sizes = {r.doc_id: r.n for r in docs.select("doc_id", shingle_count(F.col("text")).alias("n")).collect()}
    assert sizes == {i: len(shingles(t, 4)) for i, t in enumerate(texts)}
    assert similar_documents(docs.limit(0)).count() == 0
