"""Suffix sorting and the removal of repeated strings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from millrace.llm.repeated_passages import remove_repeated
from millrace.llm.suffix_array import suffix_array


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(2000):
        text = [rng.randint(0, rng.choice([0, 1, 3, 9])) for _ in range(rng.randint(0, 20))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(texts: dict[int, bytes], length: int) -> dict[int, tuple[bytes, int, int]]:
    times = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if times[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = (kept, len(t) - len(kept), spans)
    return out


def test_removal(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(["ti", "on", "er", "thé", "in", "sh"]) + rng.choice("abcdefgh") * rng.randint(0, 3) for _ in range(n))
    shared = [words(n) for n in (20, 28, 40, 60, 300)]
    texts = [words(rng.choice([3, 60, 400])) for _ in range(60)]
    for i in range(0, 60, 2):
        for passage in rng.sample(shared, 2):
            at = rng.randrange(len(texts[i]))
            texts[i] = texts[i][:at] + passage[rng.randrange(20):] + texts[i][at:]
    near = texts[2] + words(100)
    texts += [texts[4]] * 10 + [near[:k] + "X" + near[k:] for k in range(50, len(near), 97)]
    texts += ["a" * 700, "ab" * 300, "x" * 128, "x" * 127, "q" * 129, "", None, texts[7] + texts[7]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(6)
    want = brute({i: (t or "").encode() for i, t in enumerate(texts)}, 128)
    for most in (5000, 3):  # anchors compared in one task, or most of them divided down to single strings
        found = remove_repeated(docs, length=128, most_surroundings=most)
        got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()}
        assert {i for i in want if got[i] != want[i]} == set()
    assert remove_repeated(docs.limit(0)).count() == 0


def test_passage_far_into_a_long_text(spark):
    rng = np.random.default_rng(2)
    letters = lambda n: (rng.integers(97, 123, n, dtype=np.uint8)).tobytes().decode()
    passage = letters(3000)
    docs = spark.createDataFrame([(1, letters(17 << 20) + "." + passage + "."), (2, "-" + passage + "-")], "doc_id long, text string")
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated(docs).collect()} == {1: (3000, 1), 2: (3000, 1)}
