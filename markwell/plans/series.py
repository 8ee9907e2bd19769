"""Jobs over ``series_points``: group means, skew labels, geometry, scaling and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markwell.operators import geometry as GEO
from markwell.operators import series as SER
from markwell.operators import stats as ST
from markwell.sources.tables import double_columns, read_table


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series_points")


def group_mean_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.group_mean_difference(points(spark, base_dir), "grp", "value1", "value2")


GROUP_MEAN_DIFFERENCE_SQL = """
SELECT grp, avg(value1) AS mean_value1, avg(value2) AS mean_value2, abs(avg(value1) - avg(value2)) AS abs_diff
FROM series_points GROUP BY grp
"""


def classify_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    df = points(spark, base_dir)
    return ST.classify_skew(df, double_columns(df))


SERIES_DOUBLES = ["value1", "value2", "x1", "y1", "x2", "y2"]

CLASSIFY_SKEW_SQL = "SELECT column_name, n, skewness, CASE WHEN skewness > 1e-9 THEN 'Right Tailed' " \
    "WHEN skewness < -1e-9 THEN 'Left Tailed' WHEN skewness IS NOT NULL THEN 'Evenly Distributed' END AS label " \
    "FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, "
        f"CASE WHEN avg(({c} - m) * ({c} - m)) > 0 "
        f"THEN avg(({c} - m) * ({c} - m) * ({c} - m)) / pow(avg(({c} - m) * ({c} - m)), 1.5) END AS skewness "
        f"FROM series_points, (SELECT avg({c}) AS m FROM series_points) s"
        for c in SERIES_DOUBLES) + ") t"


def point_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return GEO.point_distances(points(spark, base_dir))


POINT_DISTANCES_SQL = """
SELECT point_id, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS distance FROM series_points
"""


def point_midpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return GEO.point_midpoints(points(spark, base_dir))


POINT_MIDPOINTS_SQL = """
SELECT point_id, (x1 + x2) / 2 AS mid_x, (y1 + y2) / 2 AS mid_y FROM series_points
"""


def midpoint_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return GEO.midpoint_distances(points(spark, base_dir))


MIDPOINT_DISTANCES_SQL = """
SELECT point_id,
       sqrt(((x1 + x2) / 2 - x1) * ((x1 + x2) / 2 - x1) + ((y1 + y2) / 2 - y1) * ((y1 + y2) / 2 - y1)) AS dist_point1,
       sqrt(((x1 + x2) / 2 - x2) * ((x1 + x2) / 2 - x2) + ((y1 + y2) / 2 - y2) * ((y1 + y2) / 2 - y2)) AS dist_point2
FROM series_points
"""


def precision_audit(spark: SparkSession, base_dir: str, tol: float = 1e-6) -> DataFrame:
    return GEO.precision_audit(points(spark, base_dir), tol)


PRECISION_AUDIT_SQL = """
WITH d AS (
  SELECT sqrt(((x1 + x2) / 2 - x1) * ((x1 + x2) / 2 - x1) + ((y1 + y2) / 2 - y1) * ((y1 + y2) / 2 - y1)) AS d1,
         sqrt(((x1 + x2) / 2 - x2) * ((x1 + x2) / 2 - x2) + ((y1 + y2) / 2 - y2) * ((y1 + y2) / 2 - y2)) AS d2,
         sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS whole
  FROM series_points
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL)
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE abs(d1 - d2) > 1e-6) AS half_mismatch,
       count(*) FILTER (WHERE abs(d1 + d2 - whole) > 1e-6) AS sum_mismatch,
       coalesce(max(abs(d1 - d2)), 0) AS max_half_gap,
       coalesce(max(abs(d1 + d2 - whole)), 0) AS max_sum_gap
FROM d
"""


def scale_by_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    df = points(spark, base_dir)
    return ST.scale_by_stddev(df, double_columns(df), keep=["point_id"])


SCALE_BY_STDDEV_SQL = "SELECT point_id, " + ", ".join(
    f"{c} / NULLIF((SELECT stddev_samp({c}) FROM series_points), 0) AS {c}_std" for c in SERIES_DOUBLES
) + " FROM series_points"


def running_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return SER.running_fold(points(spark, base_dir), key="grp", order="point_id", value="value1")


RUNNING_FOLD_SQL = """
WITH RECURSIVE r AS (
  SELECT point_id, grp, value1, row_number() OVER (PARTITION BY grp ORDER BY point_id) AS step
  FROM series_points WHERE grp IS NOT NULL AND value1 IS NOT NULL),
f(point_id, grp, step, acc) AS (
  SELECT point_id, grp, step, CAST(2 AS DOUBLE) + (CAST(2 AS DOUBLE) + value1) / CAST(2 AS DOUBLE)
  FROM r WHERE step = 1
  UNION ALL
  SELECT r.point_id, r.grp, r.step, f.acc + (f.acc + r.value1) / f.acc
  FROM f JOIN r ON r.grp = f.grp AND r.step = f.step + 1)
SELECT point_id, grp, step, acc FROM f
"""


def shaped_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six shaped columns per series, one series per group of ``series_points``."""
    return SER.shaped_series(points(spark, base_dir), key="grp", order="point_id")
