"""Exactly-once running results for streaming aggregates without a transactional table.

An update-mode streaming aggregate emits, per micro-batch, the new value of every key
that changed.  ``changelog_writer`` stores each batch under its own ``batch_id``
folder with overwrite semantics, so a batch replayed after a failure replaces its own
output instead of adding to it.  ``current_values`` reads the changelog and keeps the
value from the latest batch per key: the running result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.session import table_path


def snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}__snapshots"


def changelog_writer(path: str, keys: Sequence[str] | None = None,
                     compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each micro-batch's changed rows go to ``batch_id=<id>``.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also writes the
    current value of every key as a snapshot (``<path>__snapshots/upto=<id>``), so
    reading the running result touches one snapshot plus the batches after it instead of
    the whole history.  Both writes overwrite by batch id, so a replayed batch is
    idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            current = current_values(batch.sparkSession, path, keys)
            current.write.mode("overwrite").parquet(f"{snapshot_root(path)}/upto={batch_id}")
    return write


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, int] | tuple[None, None]:
    try:
        snaps = spark.read.parquet(snapshot_root(path))
    except AnalysisException:
        return None, None
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    return snaps.where(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto)), upto


def current_values(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The running result: per key, the value from the latest batch (or snapshot)."""
    log = spark.read.parquet(path)
    snap, upto = _latest_snapshot(spark, path)
    if snap is not None:
        log = log.where(F.col("batch_id") > upto).unionByName(snap.select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def stream_source(base_dir: str, name: str) -> str:
    """Source path that lets a file stream read a table stored as one Parquet file or a
    folder: the file stream source needs a folder or a glob, not a bare file path."""
    return f"{table_path(base_dir, name)}*"
