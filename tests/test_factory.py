"""Factory reports on a hand-built example, and against reference SQL on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.operators.explode import explode_counts, explode_paired_counts
from millrace.operators.records import refused_row
from millrace.plans import factory as f
from millrace.plans import factory_sql as q
from tests.oracle import assert_same, duck

# made-up invoices, production logs and complaints for the tests
INVOICES = [
    (1, "a01", '{"scissor": 2, "paper": 3, "rock": 5}', "B1"),
    (2, "a02", '{"paper": 4}', "B2"),
    (3, "b01", '{"rock": 6}', "B1"),
    (4, "c01", '{"paper": 1, "scissor": 1}', "B2"),
]
PRODUCTION = [
    ("P1", "B1", '{"scissor": 10, "paper": 20, "rock": 40}', '{"scissor": 1, "paper": 2, "rock": 4}'),
    ("P2", "B2", '{"scissor": 10, "paper": 30, "rock": 0}', '{"scissor": 0, "paper": 3, "rock": 0}'),
    ("P3", "B3", '{"scissor": 5, "paper": 5, "rock": 5}', '{"scissor": 0, "paper": 0, "rock": 0}'),
]
COMPLAINTS = [(1, "rock"), (1, "rock"), (2, "paper"), (3, "rock"), (3, "paper")]


@pytest.fixture()
def tables(spark):
    inv = spark.createDataFrame(INVOICES, "invoice_id bigint, customer_id string, items_summary string, batch_id string")
    prod = spark.createDataFrame(
        PRODUCTION, "production_unit_id string, batch_id string, items_produced string, items_discarded string"
    )
    comp = spark.createDataFrame(COMPLAINTS, "invoice_id bigint, defective_item string")
    return inv, prod, comp


def test_unpacking_grain(tables):
    inv, prod, _ = tables
    assert f.sale_lines(inv).count() == 7
    assert f.production_lines(prod).count() == 9


def test_report_1_defect_rate(tables):
    inv, prod, comp = tables
    totals = f.unit_item_totals(f.production_lines(prod), f.sale_lines(inv), comp)
    got = {(r.production_unit_id, r.items): r.defect_percent for r in f.defect_rate(totals).collect()}
    assert got == {
        ("P1", "paper"): 10.0, ("P1", "rock"): 50.0, ("P1", "scissor"): 10.0,
        ("P2", "paper"): 23.33, ("P2", "rock"): None, ("P2", "scissor"): 0.0,
        ("P3", "paper"): 0.0, ("P3", "rock"): 0.0, ("P3", "scissor"): 0.0,
    }


def test_report_2_counts_rows_not_quantity(tables):
    inv, _, comp = tables
    got = {tuple(r) for r in f.complaints_by_group(f.sale_lines(inv), comp).collect()}
    assert got == {("a", 3, 5, 7, 2), ("b", 1, 6, None, None)}


def test_report_3_detection_rate(tables):
    inv, prod, comp = tables
    totals = f.unit_item_totals(f.production_lines(prod), f.sale_lines(inv), comp)
    got = {r.production_unit_id: r.percent_detected_defects_by_qa for r in f.qa_detection_rate(totals).collect()}
    assert got == {"P1": 30.43, "P2": 42.86, "P3": None}


def test_repeated_complaint_and_shared_batch_are_charged(spark, tables):
    inv, prod, comp = tables
    # a second unit logging batch B1 is charged all of B1's complaints too
    extra = spark.createDataFrame(
        [("P9", "B1", '{"rock": 10}', '{"scissor": 0, "paper": 0, "rock": 1}')], prod.schema
    )
    totals = f.unit_item_totals(f.production_lines(prod.unionByName(extra)), f.sale_lines(inv), comp)
    p9 = totals.where("production_unit_id = 'P9'").first()
    assert (p9.complaints_by_cust, p9.discarded_total) == (16, 17)


def test_unmatched_and_quarantine(spark, tables):
    inv, _, comp = tables
    bad = spark.createDataFrame(
        [(5, "d01", "{'rock': x}", "B1"), (6, None, None, "B2"), (7, "e01", "{}", "B1")], inv.schema
    )
    assert {tuple(r) for r in f.unmatched_complaints(f.sale_lines(inv), comp).collect()} == {(3, "paper")}
    reasons = {r.invoice_id: r.reason for r in f.invoice_quarantine(inv.unionByName(bad)).collect()}
    assert reasons == {5: "malformed", 6: "missing"}


def test_report_file_round_trip(spark, tables, scratch_dir):
    inv, _, comp = tables
    # a group made of a leading space must survive the CSV file unchanged
    odd = spark.createDataFrame([(8, " x1", '{"rock": 2}', "B1")], inv.schema)
    comp2 = comp.unionByName(spark.createDataFrame([(8, "rock")], comp.schema))
    report = f.complaints_by_group(f.sale_lines(inv.unionByName(odd)), comp2)
    from millrace.sources.sinks import write_report

    back = write_report(report, os.path.join(scratch_dir, "r2"), order_by=["customer_group"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    files = [n for n in os.listdir(os.path.join(scratch_dir, "r2")) if n.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch_dir, "r2", files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("customer_group,")
    assert [ln.split(",")[0] for ln in lines[1:]] == sorted(ln.split(",")[0] for ln in lines[1:])


CHECKS = [
    ("invoice_item_lines_job", "INVOICE_ITEM_LINES_SQL"),
    ("invoice_quarantine_job", "INVOICE_QUARANTINE_SQL"),
    ("production_item_lines_job", "PRODUCTION_ITEM_LINES_SQL"),
    ("production_discards_by_key_job", "PRODUCTION_DISCARDS_BY_KEY_SQL"),
    ("unit_item_totals_job", "UNIT_ITEM_TOTALS_SQL"),
    ("defect_rate_job", "DEFECT_RATE_SQL"),
    ("complaints_by_group_job", "COMPLAINTS_BY_GROUP_SQL"),
    ("qa_detection_rate_job", "QA_DETECTION_RATE_SQL"),
    ("defect_rate_by_batch_job", "DEFECT_RATE_BY_BATCH_SQL"),
    ("defect_rate_wide_job", "DEFECT_RATE_WIDE_SQL"),
    ("unmatched_complaints_job", "UNMATCHED_COMPLAINTS_SQL"),
    ("grain_counts_job", "GRAIN_COUNTS_SQL"),
    ("invoice_item_maps_job", "INVOICE_ITEM_MAPS_SQL"),
    ("production_quarantine_job", "PRODUCTION_QUARANTINE_SQL"),
    ("customer_group_items_bought_job", "CUSTOMER_GROUP_ITEMS_BOUGHT_SQL"),
]


@pytest.mark.parametrize("job,sql", CHECKS)
def test_matches_reference_sql_on_odd_tables(spark, data_root, job, sql):
    d = os.path.join(data_root, "odd")
    assert_same(getattr(f, job)(spark, d), duck(d, ["invoices", "complaints", "production_logs"]), getattr(q, sql))


def test_malformed_maps_are_skipped_or_refused(spark):
    rows = [(1, '{"rock": 2}', '{"rock": 1}'), (2, '{"rock": x}', "{}"), (3, None, "{}"), (4, "{}", "[]")]
    maps = spark.createDataFrame(rows, "n int, a string, b string")
    assert [tuple(r) for r in explode_counts(maps, "a", ["n"]).collect()] == [(1, "rock", 2)]
    assert [tuple(r) for r in explode_paired_counts(maps, "a", "b", ["n"]).collect()] == [(1, "rock", 2, 1)]
    good = maps.where("n = 1")
    assert explode_counts(good, "a", ["n"], errors="raise").count() == explode_paired_counts(good, "a", "b", ["n"], errors="raise").count() == 1
    # Counting needs none of the parsed columns, and the check runs all the same.
    for n, named in ((2, "x}"), (3, "NULL")):
        with pytest.raises(PySparkException) as refused:
            explode_counts(maps.where(F.col("n") == n), "a", ["n"], errors="raise").count()
        assert refused_row(refused.value).endswith(named)
    with pytest.raises(PySparkException, match="bad row"):
        explode_paired_counts(maps.where("n = 4"), "a", "b", ["n"], errors="raise").count()
