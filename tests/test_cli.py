"""The command-line runner resolves jobs by module and function name."""

from __future__ import annotations

import os

from millrace.__main__ import main, resolve
from millrace.plans import factory
from millrace.streaming import jobs


def test_resolve():
    assert resolve("factory.defect_rate_job") is factory.defect_rate_job
    assert resolve("streaming.jobs.endpoint_share_stream_job") is jobs.endpoint_share_stream_job


def test_run_and_save(spark, tiny_dir, scratch_dir):
    target = os.path.join(scratch_dir, "hist")
    main(["ratings.rating_histogram_job", tiny_dir, "--save", target])
    assert spark.read.parquet(target).count() > 0
