"""Running averages: hand-built ties, seeded random data against a plain window, plan shape."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.windows import running_avg_range, running_avg_rows
from millrace.plans import site_traffic as s


def test_range_and_rows_on_tied_days(spark):
    users = spark.createDataFrame(
        [(1, "a", 30, 1, "user"), (2, "b", 40, 2, "guest"), (3, "c", 50, 3, "admin")],
        "id bigint, name string, age int, num_friends int, user_type string",
    )
    visits = spark.createDataFrame(
        [(1, "2024-01-01", 10), (1, "2024-01-02", 20), (2, "2024-01-02", 60), (3, "2024-01-01", 99)],
        "user_id bigint, visited_on string, time_spent int",
    ).withColumn("_split", F.spark_partition_id())
    rng = sorted(map(tuple, s.running_time_on_site_range(users, visits).collect()))
    assert rng == [("2024-01-01", 10.0), ("2024-01-02", 30.0), ("2024-01-02", 30.0)]
    rows = sorted(map(tuple, s.running_time_on_site_rows(users, visits).collect()))
    assert rows == [(1, "2024-01-01", 10, 10.0), (1, "2024-01-02", 20, 15.0), (2, "2024-01-02", 60, 30.0)]


def _random_visits(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    days = [None] + [f"2024-01-{d:02d}" for d in range(1, 29)]
    rows = []
    for _ in range(n):
        user = rnd.choice([None, 1, 1, 1, 1, 2, 3, 4, 5])  # user 1 is hot
        t = rnd.choice([None, 0, 5, 10, 10, 30, 60])
        rows.append((user, rnd.choice(days), t))
    rows += rows[:500]  # repeated visits
    return spark.createDataFrame(rows, "user_id bigint, visited_on string, time_spent int").repartition(5)


def test_rows_matches_plain_window_with_nulls_and_copies(spark):
    v = _random_visits(spark).withColumn("_split", F.spark_partition_id())
    got = running_avg_rows(v, "time_spent", ["visited_on", "user_id", "time_spent"], part_col="_split")
    w = Window.orderBy(
        F.col("visited_on").asc_nulls_first(), F.col("user_id").asc_nulls_first(), F.col("time_spent").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = v.select("visited_on", "user_id", "time_spent", F.avg("time_spent").over(w).alias("running_avg"))
    norm = lambda rows: sorted((r.visited_on or "", r.user_id or -1, -1 if r.time_spent is None else r.time_spent,
                                None if r.running_avg is None else round(r.running_avg, 9)) for r in rows)
    assert norm(got.collect()) == norm(want.collect())


def test_range_matches_plain_window(spark):
    v = _random_visits(spark, seed=11)
    got = running_avg_range(v, "time_spent", "visited_on")
    w = Window.orderBy(F.col("visited_on").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = v.select("visited_on", F.avg("time_spent").over(w).alias("running_avg"))
    norm = lambda rows: sorted((r.visited_on or "", None if r.running_avg is None else round(r.running_avg, 9)) for r in rows)
    assert norm(got.select("visited_on", "running_avg").collect()) == norm(want.collect())


def test_no_single_partition_exchange_of_raw_rows(spark):
    v = _random_visits(spark, n=200).withColumn("_split", F.spark_partition_id())
    out = running_avg_rows(v, "time_spent", ["visited_on", "user_id", "time_spent"], part_col="_split")
    plan = _plan_text(out)
    # The raw rows are hash partitioned by (group, split); no window runs without a partition key
    # over them.  Only the small per-day table is ordered globally.
    assert "hashpartitioning(_k_visited_on_nn" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _plan_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
