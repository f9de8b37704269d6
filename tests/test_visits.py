"""Sessions, buying steps and returning members."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from millrace.plans import visits, visits_sql
from tests.oracle import assert_same, duck

COLUMNS = {
    "client_sessions": ["client_ip", "started_at", "ended_at", "requests", "resources", "sent_bytes"],
    "checkout_funnel": ["month", "step", "resource", "clients", "percent_of_first"],
    "visit_retention": ["cohort_month", "months_later", "active_members", "retention_percent"],
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", COLUMNS)
def test_jobs_equal_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duck(path, ["access_log", "members", "site_visits"])
    assert_same(getattr(visits, f"{name}_job")(spark, path), con, getattr(visits_sql, f"{name.upper()}_SQL"), COLUMNS[name])


def test_sessions_cross_slots_and_keep_exact_gaps(spark):
    start = dt.datetime(2026, 1, 31, 23, 59)
    rng = random.Random(3)
    at = [0.0]
    for _ in range(400):
        at.append(at[-1] + rng.choice([0, 1, 1799.999999, 1800, 1800.000001, 4000]))
    rows = [("hot", start + dt.timedelta(seconds=s), "/r%d?x" % (i % 7), 1) for i, s in enumerate(at)] + [("b", start, None, None), (None, start, "/a", 1)]
    rng.shuffle(rows)
    requests = spark.createDataFrame(rows, "client_ip string, ts timestamp, url string, sent_bytes bigint")
    got = sorted((r.requests, (r.ended_at - r.started_at).total_seconds()) for r in visits.client_sessions(requests).where("client_ip = 'hot'").collect())
    want, own = [], [at[0]]
    for a, b in zip(at, at[1:]):
        if round((b - a) * 1e6) > 1800 * 10**6:
            want.append((len(own), own[-1] - own[0]))
            own = []
        own.append(b)
    want.append((len(own), own[-1] - own[0]))
    assert [n for n, _ in got] == [n for n, _ in sorted(want)] and len(got) > 50
    alone = visits.client_sessions(requests).where("client_ip = 'b'").first()
    assert (alone.requests, alone.resources, alone.sent_bytes) == (1, 0, 0)


def test_months_without_visits_have_no_row(spark):
    members = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    days = [(1, "2025-12-31"), (1, "2026-03-01"), (1, "2026-03-09"), (2, "2025-12-01"), (3, "2026-02-30"), (3, None), (9, "2026-01-01")]
    found = visits.visit_retention(members, spark.createDataFrame(days, "user_id bigint, visited_on string"))
    assert sorted(map(tuple, found.collect())) == [("2025-12", 0, 2, 100.0), ("2025-12", 3, 1, 50.0)]
