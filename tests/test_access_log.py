"""Access-log jobs on hand-built lines, and against reference SQL on the odd tables."""

from __future__ import annotations

import os

import pytest

from millrace.plans import access_log as a
from millrace.plans import access_log_sql as q
from millrace.plans import ratings as r
from millrace.plans import ratings_sql as rq
from tests.oracle import assert_same, duck


def _line(url: str, ts: str = "2026-01-01T00:00:00.000000Z") -> str:
    # a made-up load-balancer log line for the test
    return f'{ts} lb 192.0.2.1:1 192.0.2.2:80 0.1 0.1 0.1 200 200 0 57 "GET {url} HTTP/1.1" "agent x" ciph TLSv1.2'


@pytest.fixture()
def lines(spark):
    urls = (
        ["http://example.com/v1/search.json?q=a"] * 3
        + ["http://example.com/v2/cart.json?id=7"] * 2
        + ["http://example.com/v1/search.xml?q=b"]
        + ["http://example.com/health"] * 2
    )
    rows = [(_line(u),) for u in urls] + [("truncated line",), ('2026-01-02T00:00:00.000000Z lb 1.2.3.4:5 - 0 0 0 400 - 0 0 "- - - "',)]
    return spark.createDataFrame(rows, "value string")


def test_endpoint_share_counts_every_line_in_total(lines):
    got = {row.resource: (row.method, row["count"], row.percentage) for row in a.endpoint_share(lines).collect()}
    assert got == {
        "search.json": ("search", 3, 30.0),
        "cart.json": ("cart", 2, 20.0),
        "search.xml": ("search", 1, 10.0),
    }


def test_parse_sets_aside_short_lines_and_nulls_dashes(lines):
    parsed = a.parse_access_log(lines).collect()
    assert len(parsed) == 9
    malformed = [p for p in parsed if p.url is None]
    assert len(malformed) == 1 and malformed[0].method is None and malformed[0].protocol is None
    assert malformed[0].backend_status is None and malformed[0].client_ip == "1.2.3.4"
    assert [row.line for row in a.short_lines(lines).collect()] == ["truncated line"]


def test_status_verbs_and_clients(lines):
    status = {row.status: row["count"] for row in a.status_code_counts(lines).collect()}
    assert status == {"200": 8, "400": 1, None: 1}
    verbs = {row.verb: row["count"] for row in a.http_method_counts(lines).collect()}
    assert verbs == {"GET": 8, None: 2}
    bare = lines.sparkSession.createDataFrame([('t lb c b 0 0 0 200 200 0 0 " /x HTTP/1.1"',)], "value string")
    assert [tuple(r) for r in a.http_method_counts(bare).collect()] == [("", 1, 100.0)]
    top = a.top_clients(lines).collect()
    assert (top[0].client_ip, top[0].requests) == ("192.0.2.1", 8)


CHECKS = [
    ("parse_access_log_job", "PARSE_ACCESS_LOG_SQL"),
    ("url_resources_job", "URL_RESOURCES_SQL"),
    ("endpoint_share_job", "ENDPOINT_SHARE_SQL"),
    ("endpoint_share_by_day_job", "ENDPOINT_SHARE_BY_DAY_SQL"),
    ("http_method_counts_job", "HTTP_METHOD_COUNTS_SQL"),
    ("top_clients_job", "TOP_CLIENTS_SQL"),
    ("shortest_cover_client_resources_job", "SHORTEST_COVER_CLIENT_RESOURCES_SQL"),
    ("endpoint_error_rates_job", "ENDPOINT_ERROR_RATES_SQL"),
]


@pytest.mark.parametrize("job,sql", CHECKS)
def test_matches_reference_sql_on_odd_tables(spark, data_root, job, sql):
    d = os.path.join(data_root, "odd")
    assert_same(getattr(a, job)(spark, d), duck(d, ["access_log"]), getattr(q, sql))


def test_approx_clients_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {row.resource: row.approx_clients for row in a.approx_distinct_clients_per_resource_job(spark, d).collect()}
    exact = dict(duck(d, ["access_log"]).execute(q.APPROX_DISTINCT_CLIENTS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_ratings_text_histogram_and_typed_records(spark):
    rows = ["1\t10\t4\t1700000000", "2\t10\t4\t1700000001", "3\t11\t3.5\t1700000002", "", "user\tmovie\trating\tts",
            "4\t12\t\t1700000003", "5 12 4 1700000004", "6\t12"]
    lines = spark.createDataFrame([(x,) for x in rows], "value string")
    hist = {row.rating: row["count"] for row in r.rating_histogram(lines).collect()}
    assert hist == {"4": 2, "3.5": 1, "rating": 1, "": 1, None: 3}
    typed = r.parse_rating_records(lines).collect()
    assert [(t.user_id, t.movie_id, t.rating) for t in typed] == [(1, 10, 4), (2, 10, 4)]


@pytest.mark.parametrize("job,sql", [
    ("rating_histogram_job", "RATING_HISTOGRAM_SQL"),
    ("parse_rating_records_job", "PARSE_RATING_RECORDS_SQL"),
    ("movie_rating_counts_job", "MOVIE_RATING_COUNTS_SQL"),
])
def test_ratings_match_reference_sql(spark, data_root, job, sql):
    d = os.path.join(data_root, "odd")
    assert_same(getattr(r, job)(spark, d), duck(d, ["rating_lines"]), getattr(rq, sql))


def test_latency_percentiles_close_to_exact(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {row.resource: row for row in a.endpoint_latency_percentiles_job(spark, d).collect()}
    con = duck(d, ["access_log"])
    exact = con.execute(f"""
        WITH p AS ({q.PARSE_ACCESS_LOG_SQL}),
        t AS (SELECT string_split(split_part(url, '?', 1), '/')[-1] AS resource,
                     request_seconds + backend_seconds + response_seconds AS s
              FROM p WHERE url IS NOT NULL AND request_seconds >= 0 AND backend_seconds >= 0 AND response_seconds >= 0)
        SELECT resource, count(*), quantile_disc(s, 0.49), quantile_disc(s, 0.51), quantile_disc(s, 0.94),
               quantile_disc(s, 0.96) FROM t GROUP BY resource""").fetchall()
    assert set(got) == {row[0] for row in exact}
    for resource, n, lo50, hi50, lo95, hi95 in exact:
        g = got[resource]
        assert g.requests == n
        if n >= 100:
            assert lo50 <= g.p50_seconds <= hi50 and lo95 <= g.p95_seconds <= hi95


def test_movie_rating_summary(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {row.movie_id: row for row in r.movie_rating_summary_job(spark, d).collect()}
    exact = duck(d, ["rating_lines"]).execute(
        f"SELECT movie_id, count(*), avg(rating), count(DISTINCT user_id) FROM ({rq.PARSE_RATING_RECORDS_SQL}) GROUP BY movie_id"
    ).fetchall()
    assert set(got) == {row[0] for row in exact}
    for movie, n, mean, users in exact:
        assert got[movie].ratings == n and abs(got[movie].mean_rating - mean) < 1e-9
        assert abs(got[movie].approx_users - users) <= 0.05 * users
