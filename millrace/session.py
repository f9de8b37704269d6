"""Session-level helpers: where jobs keep shared state and outputs.

Jobs that cut lineage, write reports or keep streaming checkpoints need a folder every
executor can reach.  On a cluster that folder is the one named in
``spark.checkpoint.dir``; it is read from the session and never invented.  Only a
local session without that setting (tests, a laptop) gets a fresh private folder.

Paths keep the URI scheme they were configured with (``file:``, ``hdfs:``, ``s3a:``), so
a shared mount never turns into a path on the cluster's default file system.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.millrace.outputDir"

# Spark adds a child folder with a random name to the folder given to setCheckpointDir.
_RANDOM_CHILD = re.compile(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/?$")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, the same in every application.

    Uses the folder configured for the cluster.  When none is set and the session runs
    in local mode, a new private folder is made and registered; a non-local session
    without the setting is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    in_use = sc.getCheckpointDir()
    if in_use:
        return _RANDOM_CHILD.sub("", in_use)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="millrace-checkpoints-")
    sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.millrace.outputDir`` or a folder under the checkpoint dir."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/millrace-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable output location for a named job, e.g. ``output_path(spark, "reports", "defect_rate")``."""
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the output root (one per run)."""
    return "/".join([output_root(spark), *parts, uuid.uuid4().hex])
