"""The byte model is a probability, learns, and its counts agree with brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.language_model import ORDER, add_levels, grams_of, log10_of, score_documents, words_of


def brute(teaching: list[bytes], text: bytes) -> float:
    """Code length of a text, byte by byte, from dictionaries of all contexts."""
    seen: dict[bytes, Counter] = {}
    for t in teaching:
        t = b"\xff" * ORDER + t + b"\xff"
        for i in range(ORDER, len(t)):
            for k in range(ORDER + 1):
                seen.setdefault(t[i - k:i], Counter())[t[i]] += 1
    result, text = 0.0, b"\xff" * ORDER + text + b"\xff"
    for i in range(ORDER, len(text)):
        excluded: set[int] = set()
        for k in range(ORDER, -1, -1):
            after = {s: n for s, n in seen.get(text[i - k:i], {}).items() if s not in excluded}
            whole = sum(after.values()) + len(after)
            if text[i] in after:
                result += math.log10(after[text[i]] / whole)
                break
            if after:
                result += math.log10(len(after) / whole)
            excluded |= after.keys()
        else:
            result -= math.log10(256 - len(excluded))
    return result


def test_probabilities_of_all_bytes_add_up_to_one():
    grams, _ = grams_of([b"the then thesis", b"other a\n", b"", b"thesistation"])
    levels = add_levels([], grams, np.ones(len(grams)), ORDER + 1)
    for before in (b"\xff" * 5, b"\xff\xff\xffth", b"n the", b"hesis", b"vwxyz", b"sta t"):
        context = np.uint64(int.from_bytes(before, "big") << 8)
        assert (10 ** log10_of(levels, context + np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1.0, abs=1e-9), before


def test_scores_and_counts(spark):
    texts = {
        1: "The cat sat on THE mat", 2: "the cat\tsat\n\nagain", 3: None, 4: "", 5: "the dog sat é É", 6: "zebra the \x00 xx",
        7: "the cat sat " * 40,
    }
    held = {5, 6}
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, score double")
    teaches = ~F.col("doc_id").isin(*held)
    tokens = {i: words_of(t) + [b"\n"] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    n, v = sum(counts.values()), len(counts)
    data = {i: (t or "").encode().lower() for i, t in texts.items()}  # of bytes, only A-Z
    for frequent in (1 << 19, 4):  # all words and grams looked up in place, or most of them by a join
        rows = {r.doc_id: r for r in score_documents(docs, teaches, frequent_words=frequent, frequent_grams=frequent).collect()}
        assert set(rows) == set(texts)
        for i, words in tokens.items():
            r = rows[i]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
            assert r.score == pytest.approx(brute([t for j, t in data.items() if j not in held], data[i]))
        assert rows[7].score / rows[7].n_tokens > rows[6].score / rows[6].n_tokens


def test_no_teaching_documents(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_documents(docs, F.lit(False)).collect()}
    assert rows[1].score == pytest.approx(-3 * math.log10(256)) and rows[2].base_score == 0.0
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_count_in_a_large_corpus(spark):
    rng = np.random.default_rng(3)
    letters = lambda n: bytes(rng.choice(np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8), n)).decode()
    rare = letters(200)
    corpus = [" ".join(letters(9) for _ in range(5000)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate([*corpus, rare]), (100, rare[:-1])], "doc_id long, text string")
    row = score_documents(docs, F.col("doc_id") < 100).where("doc_id = 100").first()
    # Most contexts of the passage were seen once, with one next byte: half of the probability is its.
    assert row.score / 200 > -0.6
