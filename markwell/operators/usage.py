"""Usage-telemetry analytics over the nested daily workload records.

Every function takes the nested ``workloads`` DataFrame (``date``, ``nodeHours``,
``workloadType``, ``metadata.{clusterMetadata,runtimeMetadata,workloadMetadata}``,
``received_at``) and returns a DataFrame.  Nested leaves are addressed by path so
Parquet scans prune to the leaves used; every grouping is a hash aggregate with a
map-side partial step, so a hot workspace or cluster is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwell.functions.ids import exact_integer, integer_magnitude
from markwell.operators.ranking import positions

WORKSPACE = "metadata.workloadMetadata.workspaceId"
CLUSTER = "metadata.workloadMetadata.clusterId"
SHARD = "metadata.workloadMetadata.shardName"
IS_SPOT = "metadata.clusterMetadata.containerIsSpot"
NODE_TYPE = "metadata.clusterMetadata.nodeType"
VERSION = "metadata.runtimeMetadata.sparkVersion"
RECORD = ["date", "nodeHours", "workloadType", "metadata"]
USAGE_LEAVES = {
    "usage_date": "date", "node_hours": "nodeHours", "workload_type": "workloadType",
    "is_spot": IS_SPOT, "node_type": NODE_TYPE, "spark_version": VERSION, "workspace_id": WORKSPACE,
    "cluster_id": CLUSTER, "shard_name": SHARD, "received_at": "received_at",
}


def project_nested(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select struct leaves by dotted path under new flat names."""
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def spot_counts() -> list[Column]:
    """Spot, on-demand and total row counts; a NULL flag counts only in the total."""
    return [
        F.count_if(F.col(IS_SPOT)).alias("spot_rows"),
        F.count_if(~F.col(IS_SPOT)).alias("on_demand_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ]


def workspace_ids(w: DataFrame) -> DataFrame:
    """Every distinct workspace id with its position under numeric, text and magnitude order.

    Positions are exact global ranks over the distinct ids (no floating point, no
    single-partition window); ids that are not integers take no numeric position.
    """
    ids = (w.select(F.col(WORKSPACE).alias("workspace_id")).where(F.col("workspace_id").isNotNull())
           .distinct()
           .withColumn("_num", exact_integer(F.col("workspace_id")))
           .withColumn("_mag", integer_magnitude(F.col("_num"))))
    numeric = positions(ids.where(F.col("_num").isNotNull()).select("workspace_id", "_num"),
                        [F.col("_num"), F.col("workspace_id")], "numeric_pos")
    text = positions(ids.select("workspace_id"), [F.col("workspace_id")], "text_pos")
    magnitude = positions(ids.where(F.col("_num").isNotNull()).select("workspace_id", "_mag", "_num"),
                          [F.col("_mag"), F.col("_num"), F.col("workspace_id")], "magnitude_pos")
    return (text.join(numeric.select("workspace_id", "numeric_pos"), "workspace_id", "left")
            .join(magnitude.select("workspace_id", "magnitude_pos"), "workspace_id", "left")
            .select("workspace_id", F.col("numeric_pos").cast("int"), F.col("text_pos").cast("int"),
                    F.col("magnitude_pos").cast("int")))


def workspace_row_counts(w: DataFrame) -> DataFrame:
    """Rows per workspace (NULL id or metadata as one group), ranked largest first."""
    counts = w.groupBy(F.col(WORKSPACE).alias("workspace_id")).agg(F.count(F.lit(1)).alias("row_count"))
    ranked = positions(counts, [F.col("row_count").desc(), F.col("workspace_id").asc_nulls_last()], "count_rank")
    return ranked.select("workspace_id", "row_count", F.col("count_rank").cast("int"))


def reconcile_counts(w: DataFrame) -> DataFrame:
    """Sum per-workspace counts back up and compare with the table's row count."""
    per_key = w.groupBy(F.col(WORKSPACE)).agg(F.count(F.lit(1)).alias("n"))
    summed = per_key.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("summed_rows"))
    total = w.agg(F.count(F.lit(1)).alias("table_rows"))
    return summed.select("groups", F.coalesce("summed_rows", F.lit(0)).alias("summed_rows"),
                         total.select("table_rows").scalar().alias("table_rows")).select(
        "groups", "summed_rows", "table_rows", (F.col("summed_rows") == F.col("table_rows")).alias("matches"))


def count_clusters(w: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL cluster ids."""
    return w.agg(F.count_distinct(F.col(CLUSTER)).alias("n_clusters"))


def approx_clusters_per_workspace(w: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clusters per workspace (relative std. error ``rsd``)."""
    return (w.where(F.col(WORKSPACE).isNotNull())
            .groupBy(F.col(WORKSPACE).alias("workspace_id"))
            .agg(F.approx_count_distinct(F.col(CLUSTER), rsd).cast("double").alias("approx_clusters")))


def daily_hours(w: DataFrame, workspace_id: str, digits: int | None = None) -> DataFrame:
    """Node hours per date for one workspace, rounded to ``digits`` decimal digits if given."""
    hours = F.sum("nodeHours")
    return (w.where(F.col(WORKSPACE) == F.lit(workspace_id))
            .groupBy(F.col("date").alias("usage_date"))
            .agg((hours if digits is None else F.round(hours, digits)).alias("node_hours")))


def interactive_hours_by_version(w: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Interactive node hours per runtime version and date."""
    kind = F.lower(F.col("workloadType")) if ignore_case else F.col("workloadType")
    return (w.where(kind == F.lit("interactive"))
            .groupBy(F.col(VERSION).alias("spark_version"), F.col("date").alias("usage_date"))
            .agg(F.sum("nodeHours").alias("node_hours")))


def mixed_clusters(w: DataFrame) -> DataFrame:
    """Clusters with at least one spot row and one on-demand row (NULL flags ignored)."""
    return (w.where(F.col(CLUSTER).isNotNull())
            .groupBy(F.col(CLUSTER).alias("cluster_id"))
            .agg(*spot_counts()[:2])
            .where((F.col("spot_rows") > 0) & (F.col("on_demand_rows") > 0)))


NODE_TYPE_COUNTS_SQL = """
SELECT CASE WHEN metadata.clusterMetadata.containerIsSpot THEN 'spot'
            WHEN NOT metadata.clusterMetadata.containerIsSpot THEN 'on-demand'
            ELSE 'unknown' END AS node_type,
       count(*) AS node_count
FROM {view}
WHERE metadata.workloadMetadata.clusterId = :cluster_id
GROUP BY 1
"""


def node_type_counts(w: DataFrame, cluster_id: str) -> DataFrame:
    """Rows of one cluster per node type; the id is a bound parameter, never spliced."""
    spark = w.sparkSession
    return spark.sql(NODE_TYPE_COUNTS_SQL.format(view="{w}"), args={"cluster_id": cluster_id}, w=w)


def spot_split(w: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spot, on-demand and total rows per cluster, or per date and cluster."""
    names = {"date": "usage_date", CLUSTER: "cluster_id"}
    cols = [F.col(k).alias(names.get(k, k.split(".")[-1])) for k in keys]
    return w.where(F.col(CLUSTER).isNotNull()).groupBy(*cols).agg(*spot_counts())


def top_clusters(w: DataFrame, k: int) -> DataFrame:
    """The ``k`` clusters with the most rows (ties by id): a bounded top-k."""
    return (w.where(F.col(CLUSTER).isNotNull()).groupBy(F.col(CLUSTER).alias("cluster_id"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "cluster_id").limit(k)
            .select("cluster_id"))


def cluster_summary(w: DataFrame, clusters: DataFrame | Sequence[str]) -> DataFrame:
    """Spot and on-demand counts with distinct active days for the listed clusters.

    ``clusters`` is a list of ids or a one-column DataFrame of ids of bounded size (it
    is broadcast to a semi-join, so the usage rows are never shuffled to filter them).
    """
    spark = w.sparkSession
    if not isinstance(clusters, DataFrame):
        clusters = spark.createDataFrame([(c,) for c in clusters], "cluster_id string")
    listed = F.broadcast(clusters.select("cluster_id").distinct())
    rows = w.withColumn("cluster_id", F.col(CLUSTER)).join(listed, "cluster_id", "left_semi")
    return rows.groupBy("cluster_id").agg(
        F.count_if(F.col(IS_SPOT)).alias("spot_rows"),
        F.count_if(~F.col(IS_SPOT)).alias("on_demand_rows"),
        F.count_distinct("date").alias("active_days"))


def multi_day_clusters(w: DataFrame) -> DataFrame:
    """(cluster, workload type) pairs seen on at least two distinct dates."""
    return (w.where(F.col(CLUSTER).isNotNull())
            .groupBy(F.col(CLUSTER).alias("cluster_id"), F.col("workloadType").alias("workload_type"))
            .agg(F.count_distinct("date").alias("active_days"))
            .where(F.col("active_days") >= 2))
