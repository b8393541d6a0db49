"""Session-level helpers: where a job may write its scratch and run folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this must be configured (HDFS, object store, shared mount).
    In local mode all executors run in one process on one machine, so when the
    setting is absent a fresh local folder is created and registered as the
    checkpoint directory; outside local mode a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="billfold-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing output path for one run of ``job``."""
    return f"{shared_dir(spark)}/billfold-runs/{job}-{uuid.uuid4().hex}"
