"""Where jobs keep outputs: the session's shared checkpoint dir, or a configured folder."""

from __future__ import annotations

import os

from millrace.session import OUTPUT_DIR_CONF, checkpoint_dir, fresh_path, output_path, output_root


def test_outputs_follow_the_session(spark, scratch_dir):
    shared = checkpoint_dir(spark)
    assert shared and output_root(spark).startswith(shared)
    spark.conf.set(OUTPUT_DIR_CONF, scratch_dir)
    try:
        assert output_path(spark, "reports", "x") == f"{scratch_dir}/reports/x"
        a, b = fresh_path(spark, "work"), fresh_path(spark, "work")
        assert a != b and a.startswith(f"{scratch_dir}/work/")
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)


def test_output_root_is_the_same_in_every_application(spark):
    # Two applications given the same checkpoint folder get different random children of
    # it from Spark; the report location must not depend on them.
    in_use = spark.sparkContext.getCheckpointDir()
    shared = checkpoint_dir(spark)
    assert os.path.dirname(in_use.rstrip("/")) == shared


def test_uri_scheme_is_kept(spark, scratch_dir):
    spark.conf.set(OUTPUT_DIR_CONF, f"file://{scratch_dir}/")
    try:
        path = fresh_path(spark, "work")
        assert path.startswith(f"file://{scratch_dir}/work/")
        spark.range(3).write.parquet(path)
        assert spark.read.parquet(path).count() == 3
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert checkpoint_dir(spark).startswith("file:")
