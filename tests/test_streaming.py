"""Streaming jobs: stop, add files, resume; the outputs equal the batch jobs over all input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from millrace.plans import access_log as a
from millrace.plans import factory as f
from millrace.plans import ratings as r
from millrace.streaming import jobs as sj
from tests.oracle import rows_of_spark


def _land_in_two_parts(df, landing):
    """Write about half of the lines into the landing folder; return the other half."""
    first = df.where(F.xxhash64("value") % 2 == 0)
    first.coalesce(2).write.parquet(os.path.join(landing, "a"))
    return df.where(F.xxhash64("value") % 2 != 0)


def test_ingest_and_share_resume_without_loss_or_repeats(spark, data_root, scratch_dir):
    lines = a.load_access_log(spark, os.path.join(data_root, "odd"))
    landing = os.path.join(scratch_dir, "landing")
    rest = _land_in_two_parts(lines, landing)
    source = os.path.join(landing, "*", "*.parquet")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    share, share_ck = os.path.join(scratch_dir, "share"), os.path.join(scratch_dir, "share_ck")
    sj.access_log_ingest(spark, source, out, ck)
    sj.endpoint_share_maintained(spark, source, share, share_ck)
    first_count = sj.read_ingested_requests(spark, out).count()
    assert 0 < first_count < a.parse_access_log(lines).count()
    rest.coalesce(2).write.parquet(os.path.join(landing, "b"))
    for _ in range(2):  # the second run finds nothing new and must change nothing
        sj.access_log_ingest(spark, source, out, ck)
        sj.endpoint_share_maintained(spark, source, share, share_ck)
        got = sj.read_ingested_requests(spark, out)
        assert rows_of_spark(got) == rows_of_spark(a.parse_access_log(lines))
        assert rows_of_spark(sj.read_result(spark, share)) == rows_of_spark(a.endpoint_share(lines))
    quarantine = sj.read_ingested_quarantine(spark, out)
    assert rows_of_spark(quarantine) == rows_of_spark(a.short_lines(lines))


def test_complaints_stream_resumes(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "odd")
    invoices = f.load_invoices(spark, d)
    complaints = f.load_complaints(spark, d)
    landing = os.path.join(scratch_dir, "complaints")
    complaints.where(F.col("invoice_id") % 2 == 0).write.parquet(os.path.join(landing, "a"))
    source = os.path.join(landing, "*", "*.parquet")
    paths = [os.path.join(scratch_dir, n) for n in ("result", "ck", "staging")]
    sj.complaints_by_group_maintained(spark, invoices, source, *paths)
    complaints.where(~(F.col("invoice_id") % 2 == 0) | F.col("invoice_id").isNull()).write.parquet(os.path.join(landing, "b"))
    sj.complaints_by_group_maintained(spark, invoices, source, *paths)
    want = f.complaints_by_group(f.sale_lines(invoices), complaints)
    assert rows_of_spark(sj.read_result(spark, paths[0])) == rows_of_spark(want)
