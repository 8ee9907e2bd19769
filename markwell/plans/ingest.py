"""Usage ingest: delivered telemetry to a clean, de-duplicated, day-partitioned table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markwell.operators.spreading import spread, spread_by
from markwell.operators.usage import CLUSTER, IS_SPOT, NODE_TYPE, RECORD, SHARD, VERSION, WORKSPACE
from markwell.sources.catalog import replace_table
from markwell.sources.tables import read_table

RECORDS_PER_TASK = 500_000  # a task that de-duplicates or writes holds as many records, some 300 bytes each
ROUNDING = 1e-9  # relative difference below which two sums of hours are equal


def rejection_reason() -> Column:
    """Why a record is invalid (NULL when valid)."""
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    return (F.when(~F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | day.isNull(), F.lit("invalid date"))
            .when(F.col("metadata").isNull(), F.lit("missing metadata"))
            .when(F.col(WORKSPACE).isNull(), F.lit("missing workspace id"))
            .when(F.col("nodeHours").isNull(), F.lit("missing node hours"))
            .when(F.col("nodeHours") < 0, F.lit("negative node hours")))


def deduplicated_records(raw: DataFrame) -> DataFrame:
    """One row per record (date, nodeHours, workloadType, metadata) with its earliest
    delivery time.

    The number of tasks follows from the number of rows.  Copies of a record meet in one task,
    which keeps one of them; a table small enough for one task is combined before the shuffle."""
    return spread(raw, RECORDS_PER_TASK, *RECORD).groupBy(*RECORD).agg(F.min("received_at").alias("received_at"))


def flatten(records: DataFrame) -> DataFrame:
    return records.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("usage_date"), F.col("nodeHours").alias("node_hours"),
        F.col("workloadType").alias("workload_type"), F.col(WORKSPACE).alias("workspace_id"),
        F.col(CLUSTER).alias("cluster_id"), F.col(IS_SPOT).alias("is_spot"), F.col(VERSION).alias("spark_version"),
        F.col(NODE_TYPE).alias("node_type"), F.col(SHARD).alias("shard_name"), "received_at")


def ingest_usage(raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """De-duplicate records, split valid from invalid, and replace the usage table
    (partitioned by day, a busy day split across writers, each with about as many records)
    and the quarantine, both named catalog tables.

    The new rows are written beside the old ones, and each table switches to them in one
    step.  A run that stops before that leaves the old table as it was, and running again
    gives the same one.  Returns the usage table read back."""
    # both outputs read the de-duplicated records; keeping them on disk (not in memory)
    # spares a second dedup shuffle without pressing on executor memory
    records = deduplicated_records(raw).withColumn("reason", rejection_reason()).persist(StorageLevel.DISK_ONLY)
    try:
        replace_table(records.where(F.col("reason").isNotNull()).select(*RECORD, "received_at", "reason"), quarantine)
        valid = flatten(records.where(F.col("reason").isNull()))
        return replace_table(spread_by(valid, RECORDS_PER_TASK, "usage_date"), table, partition_by=["usage_date"])
    finally:
        records.unpersist()


def late_deliveries(raw: DataFrame, days: int) -> DataFrame:
    """Per delivery day, the records delivered that day, those more than ``days`` days after
    their usage date, and the node hours of these.  A record counts at its first delivery;
    records without a real calendar day are skipped."""
    records = deduplicated_records(raw).where(F.coalesce(rejection_reason(), F.lit("")) != "invalid date")
    delivered = F.to_date("received_at")
    late = F.date_diff(delivered, F.try_to_date(F.col("date"), "yyyy-MM-dd")) > days
    return records.groupBy(delivered.alias("delivery_date")).agg(
        F.count("*").alias("records"), F.count_if(late).alias("late_records"),
        F.coalesce(F.sum(F.when(late, F.col("nodeHours"))), F.lit(0.0)).alias("late_node_hours"))


def late_delivery_report(spark: SparkSession, base_dir: str, days: int = 1) -> DataFrame:
    """Late telemetry per delivery day, to watch the feed."""
    return late_deliveries(read_table(spark, base_dir, "workload_usage"), days)


_DAY_SQL = """CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"""
LATE_DELIVERY_REPORT_SQL = f"""
WITH rec AS (
  SELECT {_DAY_SQL} AS day, nodeHours, CAST(min(received_at) AS DATE) AS delivery_date
  FROM workload_usage GROUP BY date, nodeHours, workloadType, metadata)
SELECT delivery_date, count(*) AS records, count(*) FILTER (WHERE delivery_date - day > 1) AS late_records,
       coalesce(sum(nodeHours) FILTER (WHERE delivery_date - day > 1), 0) AS late_node_hours
FROM rec WHERE day IS NOT NULL GROUP BY 1
"""


def workspace_preferences(usage: DataFrame) -> DataFrame:
    """What each workspace prefers by node hours: kind of work and node type.

    Hours are added as decimals, so that neither the order of the rows nor rounding
    decides a tie.  Equal kinds give NULL, equal node types the first by code point.
    """
    hours, kind = F.col("node_hours").cast("decimal(38,12)"), F.lower("workload_type")
    total = lambda c: F.sum(c).cast("decimal(38,12)")
    of_kind = lambda name: F.coalesce(total(F.when(kind == name, hours)), F.lit(0).cast("decimal(38,12)"))
    per_type = usage.groupBy("workspace_id", "node_type").agg(
        total(hours).alias("hours"), of_kind("interactive").alias("interactive"), of_kind("automated").alias("automated"))
    first = F.when(F.col("node_type").isNotNull(), F.struct((-F.col("hours")).alias("less"), "node_type"))
    summed = per_type.groupBy("workspace_id").agg(
        total("hours").alias("hours"), total("interactive").alias("interactive"),
        total("automated").alias("automated"), F.min(first).alias("top"))
    preferred = (F.when(F.col("interactive") > F.col("automated"), "interactive")
                 .when(F.col("interactive") < F.col("automated"), "automated"))
    return summed.select(
        "workspace_id", F.col("hours").cast("double").alias("node_hours"),
        F.col("interactive").cast("double").alias("interactive_hours"),
        F.col("automated").cast("double").alias("automated_hours"), preferred.alias("preferred_workload"),
        F.col("top.node_type").alias("preferred_node_type"), (-F.col("top.less")).cast("double").alias("node_type_hours"))


def customer_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preferred work and node type of every customer workspace, over valid records."""
    records = deduplicated_records(read_table(spark, base_dir, "workload_usage"))
    return workspace_preferences(flatten(records.where(rejection_reason().isNull())))


def daily_spikes(usage: DataFrame, days: int, factor: float, digits: int) -> DataFrame:
    """Node hours of each workspace and day beside its daily mean over the ``days`` days before.

    Days without records count as 0.  ``usual_hours`` and ``spike`` are NULL on days that fewer
    than ``days`` days of history precede.  Hours are added as decimals, so that the order of
    the rows never decides a spike.  Only one row per workspace and day meets the window.
    """
    hours = F.sum(F.col("node_hours").cast("decimal(38,12)")).cast("decimal(38,12)")
    daily = usage.groupBy("workspace_id", "usage_date").agg(hours.alias("_hours"))
    workspace, day = Window.partitionBy("workspace_id"), F.unix_date("usage_date")
    before = F.sum("_hours").over(workspace.orderBy(day).rangeBetween(-days, -1)).cast("double")
    has_history = F.date_diff("usage_date", F.min("usage_date").over(workspace)) >= days
    usual = F.when(has_history, F.coalesce(before, F.lit(0.0)) / days)
    return (daily.select("workspace_id", "usage_date", F.round("_hours", digits).cast("double").alias("node_hours"),
                         usual.alias("usual_hours"))
            .withColumn("spike", F.col("node_hours") > F.col("usual_hours") * factor * (1 + ROUNDING)))


def usage_spikes(spark: SparkSession, base_dir: str, days: int = 28, factor: float = 2.0, digits: int = 2) -> DataFrame:
    """Days on which a customer workspace used far more than usual, to catch runaway clusters."""
    records = deduplicated_records(read_table(spark, base_dir, "workload_usage"))
    return daily_spikes(flatten(records.where(rejection_reason().isNull())), days, factor, digits)


def usage_ingest(spark: SparkSession, base_dir: str, table: str = "markwell_usage") -> DataFrame:
    """Load the delivered telemetry into the usage table, replacing what an earlier run left."""
    return ingest_usage(read_table(spark, base_dir, "workload_usage"), table, f"{table}_quarantine")


USAGE_INGEST_SQL = """
WITH rec AS (
  SELECT date, nodeHours, workloadType, metadata, min(received_at) AS received_at
  FROM workload_usage GROUP BY date, nodeHours, workloadType, metadata)
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS usage_date, nodeHours AS node_hours,
       workloadType AS workload_type, metadata.workloadMetadata.workspaceId AS workspace_id,
       metadata.workloadMetadata.clusterId AS cluster_id, metadata.clusterMetadata.containerIsSpot AS is_spot,
       metadata.runtimeMetadata.sparkVersion AS spark_version, metadata.clusterMetadata.nodeType AS node_type,
       metadata.workloadMetadata.shardName AS shard_name, received_at
FROM rec
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND metadata IS NOT NULL AND metadata.workloadMetadata.workspaceId IS NOT NULL
  AND nodeHours IS NOT NULL AND nodeHours >= 0
"""

CUSTOMER_PREFERENCES_SQL = f"""
WITH u AS ({USAGE_INGEST_SQL}),
h AS (SELECT *, CAST(node_hours AS DECIMAL(38,12)) AS hours FROM u),
w AS (SELECT workspace_id, sum(hours) AS node_hours,
             coalesce(sum(hours) FILTER (WHERE lower(workload_type) = 'interactive'), 0) AS interactive_hours,
             coalesce(sum(hours) FILTER (WHERE lower(workload_type) = 'automated'), 0) AS automated_hours
      FROM h GROUP BY 1),
t AS (SELECT workspace_id, node_type, sum(hours) AS type_hours FROM h WHERE node_type IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY type_hours DESC, node_type) = 1)
SELECT w.workspace_id, CAST(w.node_hours AS DOUBLE) AS node_hours,
       CAST(interactive_hours AS DOUBLE) AS interactive_hours, CAST(automated_hours AS DOUBLE) AS automated_hours,
       CASE WHEN interactive_hours > automated_hours THEN 'interactive'
            WHEN interactive_hours < automated_hours THEN 'automated' END AS preferred_workload,
       t.node_type AS preferred_node_type, CAST(t.type_hours AS DOUBLE) AS node_type_hours
FROM w LEFT JOIN t ON t.workspace_id = w.workspace_id
"""

USAGE_SPIKES_SQL = f"""
WITH u AS ({USAGE_INGEST_SQL}),
d AS (SELECT workspace_id, usage_date, sum(CAST(node_hours AS DECIMAL(38,12))) AS hours FROM u GROUP BY 1, 2),
w AS (SELECT a.workspace_id, a.usage_date, CAST(round(a.hours, 2) AS DOUBLE) AS node_hours,
             CASE WHEN a.usage_date - (SELECT min(usage_date) FROM d f WHERE f.workspace_id = a.workspace_id) >= 28
                  THEN CAST(coalesce(sum(b.hours), 0) AS DOUBLE) / 28 END AS usual_hours
      FROM d a LEFT JOIN d b ON b.workspace_id = a.workspace_id AND b.usage_date BETWEEN a.usage_date - 28 AND a.usage_date - 1
      GROUP BY a.workspace_id, a.usage_date, a.hours)
SELECT *, node_hours > 2 * usual_hours * (1 + 1e-9) AS spike FROM w
"""
