"""Point geometry per row: distances, midpoints, distance maps and a precision audit.

All expressions are built-ins inside whole-stage code generation; nothing shuffles
except the final one-row audit aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwell.functions import geometry as G


def with_points(df: DataFrame) -> DataFrame:
    """Add ``point1``, ``point2`` structs from ``x1, y1, x2, y2`` and their ``mid_point``."""
    p1 = G.point(F.col("x1"), F.col("y1"))
    p2 = G.point(F.col("x2"), F.col("y2"))
    return df.withColumns({"point1": p1, "point2": p2}).withColumn(
        "mid_point", G.midpoint(F.col("point1"), F.col("point2")))


def point_distances(df: DataFrame) -> DataFrame:
    pts = with_points(df)
    return pts.select("point_id", G.distance(F.col("point1"), F.col("point2")).alias("distance"))


def point_midpoints(df: DataFrame) -> DataFrame:
    pts = with_points(df)
    return pts.select("point_id", F.col("mid_point.mid_x").alias("mid_x"), F.col("mid_point.mid_y").alias("mid_y"))


def midpoint_distance_map(df: DataFrame) -> DataFrame:
    """Add ``distances``: a map from endpoint name to its distance from the midpoint."""
    pts = with_points(df)
    mid = G.as_point(F.col("mid_point"))
    return pts.withColumn("distances", F.create_map(
        F.lit("point1"), G.distance(F.col("point1"), mid),
        F.lit("point2"), G.distance(F.col("point2"), mid)))


def midpoint_distances(df: DataFrame) -> DataFrame:
    """Each endpoint's distance to the midpoint, read back from the map by name."""
    m = midpoint_distance_map(df)
    return m.select("point_id", F.element_at("distances", F.lit("point1")).alias("dist_point1"),
                    F.element_at("distances", F.lit("point2")).alias("dist_point2"))


def precision_audit(df: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Rows where the half distances differ, or do not add up to the whole, beyond ``tol``."""
    complete = df.where(F.col("x1").isNotNull() & F.col("y1").isNotNull()
                        & F.col("x2").isNotNull() & F.col("y2").isNotNull())
    m = midpoint_distance_map(complete)
    d1 = F.element_at("distances", F.lit("point1"))
    d2 = F.element_at("distances", F.lit("point2"))
    whole = G.distance(F.col("point1"), F.col("point2"))
    half_gap = F.abs(d1 - d2)
    sum_gap = F.abs(d1 + d2 - whole)
    return m.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(half_gap > tol).alias("half_mismatch"),
        F.count_if(sum_gap > tol).alias("sum_mismatch"),
        F.coalesce(F.max(half_gap), F.lit(0.0)).alias("max_half_gap"),
        F.coalesce(F.max(sum_gap), F.lit(0.0)).alias("max_sum_gap"))
