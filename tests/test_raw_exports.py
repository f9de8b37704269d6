"""Raw export files: lenient and strict loading.  All rows are made up for the tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from millrace.plans import raw_exports
from millrace.sources import files
from millrace.sources.schemas import SCHEMAS

LOG = '2026-01-01T00:00:00.000000Z lb 1.2.3.4:5 6.7.8.9:10 0.1 0.2 0.3 200 200 1 2 "GET /a?b HTTP/1.1" "x y" c t'
PRODUCT = "ProductId=p,Price=1,TradeDiscount=0,MRP=1,Size=S,CouponSaving=0,PromotionSaving=0,Quantity=1"
GOOD = {
    "access_log": [(LOG,), (LOG,)],
    "rating_lines": [("1\t2\t3\t4",)],
    "order_json": [(json.dumps({"OrderId": "o", "ListOfProduct": f"[{{{PRODUCT}}}]"}),), ('{"ListOfProduct":"[]"}',), ("{}",)],
    "invoices": [(1, 'a\t"', '{"rock": 1}', None), (None, "", "{}", "")],
    "complaints": [(1, "ro\nck"), (None, None)],
    "production_logs": [("P1", "b", '{"rock": 1}', '{"scissor": 0, "paper": 0, "rock": 0}')],
    "members": [(1, "n", 30, 0, "user")],
}
BAD = {
    "access_log": ("- - -",),
    "rating_lines": ("1\t2\t\t4",),
    "order_json": ('{"OrderId":',),
    "invoices": (7, "a", "{'rock': x}", None),
    "production_logs": ("P1", "b7", '{"rock": 1}', '{"scissor": 0}'),
    "members": (7, "n", None, 0, "user"),
}


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_intake_counts_and_keeps_all_rows(spark, scratch_dir):
    paths = {name: os.path.join(scratch_dir, "raw", name) for name in raw_exports.READERS}
    for name, path in paths.items():
        rows = [] if name == "rating_lines" else GOOD[name] + [BAD[name]] * 2 if name in BAD else GOOD[name]
        write = files.write_lines if SCHEMAS[name] == "value string" else files.write_tsv
        write(_frame(spark, name, rows), path)
    report = {r.source: tuple(r)[1:] for r in raw_exports.intake(spark, paths, os.path.join(scratch_dir, "out")).collect()}
    assert report == {
        "access_log": (4, 2, 2), "rating_lines": (0, 0, 0), "order_json": (5, 3, 2), "invoices": (4, 2, 2), "complaints": (2, 2, 0),
        "production_logs": (3, 1, 2),
    }
    kept = spark.read.parquet(os.path.join(scratch_dir, "out", "invoices"))
    columns = ["invoice_id", "customer_id", "items_summary", "batch_id"]
    assert {tuple(r) for r in kept.where("_status = 'accepted'").select(columns).collect()} == set(GOOD["invoices"])
    assert [r.reason for r in kept.where("_status = 'quarantine'").collect()] == ["malformed"] * 2
    aside = spark.read.parquet(os.path.join(scratch_dir, "out", "order_json")).where("_status = 'quarantine'")
    assert [r.line for r in aside.collect()] == [BAD["order_json"][0]] * 2


def _load(spark, folder, tables):
    for name, rows in tables.items():
        _frame(spark, name, rows).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return {r.source: tuple(r)[1:] for r in raw_exports.strict_exports_load_job(spark, folder).collect()}


def test_strict_load_takes_all_rows_or_names_a_bad_one(spark, scratch_dir):
    own = {name: rows for name, rows in GOOD.items() if name != "complaints"}
    before = {t.name for t in spark.catalog.listTables()}
    good = _load(spark, os.path.join(scratch_dir, "good"), own | {"members": []})
    assert good == {name: (True, 0 if name == "members" else len(rows), None) for name, rows in own.items()}
    bad = _load(spark, os.path.join(scratch_dir, "bad"), {name: rows + [BAD[name]] for name, rows in own.items()})
    named = {"invoices": "7", "production_logs": "b7", "members": "7"}
    assert bad == {name: (False, 0, named.get(name, BAD[name][0])) for name in own}
    assert {t.name for t in spark.catalog.listTables()} == before
    # An order that lacks one attribute is named by its whole line.
    line = json.dumps({"OrderId": "o", "ListOfProduct": f"[{{{PRODUCT}}},{{ProductId=q}}]"})
    loaded, refused = raw_exports.load_strictly({
        "order_json": raw_exports.Strict(
            raw_exports.orders.parse_export_lines(_frame(spark, "order_json", [(line,)]), all_text=True),
            raw_exports._lacks_an_attribute("list_of_product"), F.col("line"),
        )
    })
    assert (loaded, refused) == ({}, {"order_json": line})
