"""Run collapsing and shortest cover against brute force on small built inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.sequences import collapse_runs, shortest_cover


def brute_collapse(text, k):
    if text is None:
        return None
    chars = list(dict.fromkeys(text))
    for _ in range(len(chars)):
        for ch in chars:
            text = text.replace(ch * k, "")
    return text


def brute_cover(symbols):
    want = set(symbols)
    best = None
    for i in range(len(symbols)):
        seen = set()
        for j in range(i, len(symbols)):
            seen.add(symbols[j])
            if seen == want:
                best = j - i + 1 if best is None else min(best, j - i + 1)
                break
    return best


@pytest.mark.parametrize("text,k,want", [
    ("xyyzzzy", 3, "x"), ("xxxx", 3, "x"), ("xxyy", 3, "xxyy"), ("xyxyxyyxyxyx", 2, "xyxxyx"),
    ("", 3, ""), (None, 3, None), ("aaa😀😀😀b", 3, "b"),
])
def test_collapse_examples(spark, text, k, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(collapse_runs(F.col("t"), k).alias("c")).first().c == want


def test_collapse_random_against_brute_force(spark):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("aab😀c") for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for k in (2, 3):
        got = {r.i: r.c for r in df.select("i", collapse_runs(F.col("t"), k).alias("c")).collect()}
        assert all(got[i] == brute_collapse(t, k) for i, t in enumerate(texts))


def test_shortest_cover_random_against_brute_force(spark):
    rnd = random.Random(5)
    rows, expected = [], {}
    for key in [None, 1, 2, 3, 4, 5, 6]:
        n = rnd.randint(1, 60) if key != 1 else 400  # key 1 is hot
        seq = []
        for pos in range(n):
            sym = rnd.choice(["a", "b", "c", None, "a"]) if key != 6 else "z"
            hour = pos // 17  # several buckets per key
            rows.append((key, hour, pos, sym))
            seq.append(sym)
        expected[key] = brute_cover(seq)
    df = spark.createDataFrame(rows, "k bigint, hour int, pos int, sym string").repartition(4)
    got = shortest_cover(df, key="k", order_cols=[F.col("hour"), F.col("pos")], symbol="sym", bucket=F.col("hour"))
    assert {r.k: r.cover for r in got.collect()} == expected
    # range-partition buckets: the hot key is cut into several order-preserving parts
    adaptive = shortest_cover(df, key="k", order_cols=[F.col("hour"), F.col("pos")], symbol="sym", partitions=7)
    assert {r.k: r.cover for r in adaptive.collect()} == expected


def test_shortest_cover_with_a_hot_group_of_copies(spark):
    # key 1 holds long runs of identical rows; they must still be split and counted exactly
    rows = [(1, 0, "a")] * 500 + [(1, 1, "b")] + [(1, 2, "a")] * 300 + [(1, 3, "c")] + [(2, 0, "x"), (2, 1, "y")]
    df = spark.createDataFrame(rows, "k int, t int, sym string")
    got = shortest_cover(df, key="k", order_cols=[F.col("t")], symbol="sym", partitions=9)
    want = {k: brute_cover([r[2] for r in rows if r[0] == k]) for k in (1, 2)}
    assert want == {1: 302, 2: 2}
    assert {r.k: r.cover for r in got.collect()} == want


def test_shortest_cover_text_against_brute_force(spark):
    from millrace.operators.sequences import shortest_cover_text

    rnd = random.Random(9)
    texts = ["xxyzzw", "xxxx", "", None, "a😀b😀a", "ab" * 3000 + "c"]
    texts += ["".join(rnd.choice("abcd😀") for _ in range(rnd.randint(1, 80))) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    got = {r.id: r.cover for r in shortest_cover_text(df, "id", "t").collect()}
    for i, t in enumerate(texts):
        want = None if t is None else (0 if t == "" else brute_cover(list(t)))
        assert got[i] == want, (i, t)
