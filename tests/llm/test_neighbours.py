"""Nearest neighbours: exact scores and ties, and recall against brute force."""

from __future__ import annotations

import numpy as np

from millrace.llm.neighbours import Hashing, nearest


def brute(vectors: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[int]]:
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    return {
        q: sorted((i for i in unit if i != q), key=lambda i: (-round(float(unit[i] @ unit[q]), 12), i))[:k]
        for q in queries
    }


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(1500, 16)))}
    for i in range(400, 900):  # a third of all rows are copies of one vector
        vectors[i] = vectors[400]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, score string")
    queries = list(range(0, 1500, 20))
    got: dict[int, list] = {}
    for r in nearest(df.where("vec_id % 20 = 0"), df, hashing=Hashing(part_rows=100)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    want = brute(vectors, queries, 5)
    assert set(got) == set(queries) and all([r.rank for r in rows] == [1, 2, 3, 4, 5] for rows in got.values())
    hits = sum(len({r.vec_id for r in got[q]} & set(want[q])) for q in queries)
    assert hits >= 0.9 * 5 * len(queries)
    assert [r.vec_id for r in got[500]] == [400, 401, 402, 403, 404]
    for rows in got.values():
        for r in rows:
            a, b = np.array(vectors[r.query_id]), np.array(vectors[r.vec_id])
            assert abs(r.score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_unusable_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id) for r in nearest(df, df).orderBy("query_id", "rank").collect() if r.query_id == 0]
    assert got == [(0, 1, 2), (0, 2, 1), (0, 3, 8)]
    assert nearest(df.where("vec_id = 4"), df).count() == 0
    assert nearest(df.limit(0), df.limit(0)).count() == 0
