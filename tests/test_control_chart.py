"""Alerts on months with too many defects."""

from __future__ import annotations

import os

import pytest

from millrace.plans.control_chart import defect_alerts, defect_alerts_job
from millrace.plans.control_chart_sql import DEFECT_ALERTS_SQL
from tests.oracle import assert_same, duck

COLUMNS = ["production_unit_id", "items", "month", "produced_total", "discarded_total", "expected_defects", "deviations"]
SCHEMA = "production_unit_id string, items string, month string, produced_total bigint, discarded_total bigint"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_equals_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duck(path, ["invoices", "complaints", "dated_production_logs"])
    assert_same(defect_alerts_job(spark, path), con, DEFECT_ALERTS_SQL, COLUMNS)


def test_a_small_month_needs_a_worse_rate(spark):
    usual = [("P1", "rock", f"20{y}-{m:02}", 10_000, 100) for y in range(10, 26) for m in range(1, 13)]
    odd = [
        ("P2", "rock", "2026-01", 10_000, 140),  # 1.4 % of many
        ("P2", "rock", "2026-02", 100, 2),  # 2 % of few
        ("P2", "rock", "2026-03", 0, 50), ("P2", "rock", None, 10, 10), ("P2", "rock", "2026-04", 10_000, None),
        ("P2", "paper", "2026-01", 10, 0), (None, "rock", "2026-05", 100, 20),
    ]
    found = defect_alerts(spark.createDataFrame(usual + odd, SCHEMA)).collect()
    assert {(r.production_unit_id, r.month) for r in found} == {("P2", "2026-01"), (None, "2026-05")}
    assert defect_alerts(spark.createDataFrame([], SCHEMA)).count() == 0
