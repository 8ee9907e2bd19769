"""Session helpers: a local session for tests and the shared work folder for jobs.

Jobs that materialise intermediate results (checkpoints, staging tables, streaming
progress, saved models) write under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage; the
library only falls back to a fresh local folder when Spark runs in local mode and
nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "markwell") -> SparkSession:
    """A local session configured the way the tests and benchmarks run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).  When
    nothing is set and the master is local, a fresh local folder is created and
    registered; on a cluster an unset folder is an error, because a machine-local
    path would not survive the loss of an executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # sessions without a local SparkContext (Spark Connect) only expose the setting
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running markwell jobs")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running markwell jobs")
    local = tempfile.mkdtemp(prefix="markwell-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work folder (not created yet)."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def tables_dir(spark: SparkSession) -> str:
    """Folder for tables that outlive a run: ``spark.markwell.tables.dir``, which must be
    shared storage on a cluster, or ``tables`` under the work folder where it is unset."""
    return (spark.conf.get("spark.markwell.tables.dir", None) or f"{work_dir(spark).rstrip('/')}/tables").rstrip("/")


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")
