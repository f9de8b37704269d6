"""Relational helpers: share of total, joins with fill, re-aggregation, pivots, counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.operators import relational as rel


def test_share_of_total_counts_filtered_rows_in_total(spark):
    df = spark.createDataFrame([("a?",), ("a?",), ("b?",), ("c",), (None,)], "u string")
    got = {r.key: (r["count"], r.percentage) for r in rel.share_of_total(df, F.col("u"), where=F.col("u").contains("?")).collect()}
    assert got == {"a?": (2, 40.0), "b?": (1, 20.0)}


def test_joins_fill_and_reaggregate(spark):
    per_batch = spark.createDataFrame([("U1", "B1", 10, 1), ("U1", "B2", 5, 0), ("U2", "B1", 7, 2)], "u string, b string, p long, q long")
    complained = spark.createDataFrame([("B1", 4)], "b string, c long")
    filled = rel.join_left_fill(per_batch, complained, ["b"], {"c": 0})
    assert sorted((r.u, r.b, r.c) for r in filled.collect()) == [("U1", "B1", 4), ("U1", "B2", 0), ("U2", "B1", 4)]
    totals = {r.u: r.bad for r in rel.reaggregate(filled, ["u"], ["q", "c"], "bad").collect()}
    assert totals == {"U1": 5, "U2": 6}
    coarse = spark.createDataFrame([("U1", 99)], "u string, x long")
    assert rel.join_aggregates(coarse, filled, "u").count() == 2


def test_chain_expr_group_pivot_distinct(spark):
    a = spark.createDataFrame([(1, "k1"), (2, "k2"), (3, None)], "id int, k string").alias("a")
    b = spark.createDataFrame([("k1", "x"), ("k1", "y")], "k string, v string").alias("b")
    c = spark.createDataFrame([("x", 1)], "v string, w int").alias("c")
    chained = rel.join_chain(a, [(b, F.col("a.k") == F.col("b.k"), "inner"), (c, F.col("b.v") == F.col("c.v"), "inner")])
    assert chained.count() == 1
    df = spark.createDataFrame([("a1", "rock", 2), ("a2", "paper", 3), ("b1", "rock", 1), (None, "rock", 5)], "cid string, item string, n int")
    by_letter = rel.aggregate_by_expr(df, F.substring("cid", 1, 1), "g", [F.sum("n").alias("n")])
    assert {r.g: r.n for r in by_letter.collect()} == {"a": 5, "b": 1, None: 5}
    wide = rel.pivot_sums(df, ["cid"], "item", ["rock", "paper", "scissor"], "n", names={"rock": "rocks"})
    row = wide.where("cid = 'a1'").first()
    assert (row.rocks, row.paper, row.scissor) == (2, None, None)
    dup = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert rel.distinct_count(dup).first().distinct_rows == 2
    assert rel.row_count(dup).first().row_count == 3
    assert {r.a: r["count"] for r in rel.count_over_join(dup, ["a"], "b").collect()} == {1: 0, 2: 1}
    assert [r.n for r in rel.top_n(df, 2, [F.col("n").desc()]).collect()] == [5, 3]
