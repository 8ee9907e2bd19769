"""Running node hours per day and workspace over a stream of delivered telemetry.

Records are de-duplicated on their full content, however late they come or come again:
there is no watermark, so no record is dropped as late and no key is forgotten.  The
state holds one key per distinct record; keep it on disk with the RocksDB state store
provider when records are many.  The aggregate runs in update mode and each micro-batch's changed totals go
to a changelog; progress lives in the checkpoint folder, so a restart resumes from the
last committed batch without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.operators.usage import RECORD, WORKSPACE
from markwell.session import fresh_dir
from markwell.sources.tables import SCHEMAS
from markwell.streaming.changelog import changelog_writer, current_values, stream_source

KEYS = ["usage_date", "workspace_id"]


def daily_hours_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct records per (date, workspace)."""
    valid = stream.where(F.col("metadata").isNotNull() & F.col(WORKSPACE).isNotNull())
    distinct = valid.select(*RECORD).dropDuplicates(RECORD)
    return distinct.groupBy(F.col("date").alias("usage_date"), F.col(WORKSPACE).alias("workspace_id")).agg(
        F.sum("nodeHours").alias("node_hours"), F.count(F.lit(1)).alias("records"))


def run_daily_hours(spark: SparkSession, source: str, checkpoint: str, output: str,
                    max_files_per_trigger: int | None = None,
                    compact_every: int | None = 20) -> DataFrame:
    """Process every file available under ``source`` (Parquet deliveries in arrival
    order), continuing from ``checkpoint``; returns the running result."""
    reader = spark.readStream.schema(SCHEMAS["workload_usage"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (daily_hours_stream(reader.parquet(source))
             .writeStream.outputMode("update")
             .foreachBatch(changelog_writer(output, KEYS, compact_every))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_values(spark, output, KEYS)


def streaming_daily_workspace_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the delivered telemetry table through the running aggregate."""
    run = fresh_dir(spark, "daily_hours_stream")
    return run_daily_hours(spark, stream_source(base_dir, "workload_usage"), f"{run}/checkpoint", f"{run}/result")


STREAMING_DAILY_WORKSPACE_HOURS_SQL = """
WITH rec AS (
  SELECT DISTINCT date, nodeHours, workloadType, metadata FROM workload_usage
  WHERE metadata IS NOT NULL AND metadata.workloadMetadata.workspaceId IS NOT NULL)
SELECT date AS usage_date, metadata.workloadMetadata.workspaceId AS workspace_id,
       sum(nodeHours) AS node_hours, count(*) AS records
FROM rec GROUP BY 1, 2
"""
