"""Similar and recommended movies."""

from __future__ import annotations

import os

import pytest

from millrace.plans import recommendations as r
from millrace.plans import recommendations_sql as q
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_equal_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duck(path, ["rating_lines"])
    assert_same(r.similar_movies_job(spark, path), con, q.SIMILAR_MOVIES_SQL, ["movie_id", "rank", "similar_movie_id", "similarity", "shared_users"])
    assert_same(r.recommended_movies_job(spark, path), con, q.RECOMMENDED_MOVIES_SQL, ["user_id", "rank", "movie_id", "score"])


def test_very_active_users_count_in_full(spark):
    rows = [(1, m, 1 + m % 5) for m in range(120)] + [(u, m, 1 + (u * m) % 5) for u in range(2, 12) for m in range(0, 120, u)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    whole, split = r.similar_movies(ratings), r.similar_movies(ratings, most_together=9)
    assert rows_of_spark(split) == rows_of_spark(whole) and whole.count() == 1200
