"""Global row numbers and running sums without a single-partition window.

Rows are range-partitioned and sorted, then written to the shared checkpoint folder, so
that a row's partition and place in it never change again.  One small row per partition
(and group) gives the offsets that turn local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwell.session import work_dir

_PLACE_BITS = 33  # monotonically_increasing_id keeps the place within a partition in these bits


def _sorted_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    work_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    number = F.monotonically_increasing_id()
    return (ranged.withColumn("_part", F.shiftright(number, _PLACE_BITS))
            .withColumn("_place", number.bitwiseAND((1 << _PLACE_BITS) - 1)))


def number_rows(df: DataFrame, order: Sequence[Column], out_col: str) -> tuple[DataFrame, int]:
    """Add ``out_col``, the 0-based number of each row in ``order``; also return the row count.

    Rows that are equal in ``order`` get consecutive numbers.
    """
    placed = _sorted_parts(df, order)
    counts = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    total, offsets = 0, []
    for part, count in counts:
        offsets.append((part, total))
        total += count
    before = df.sparkSession.createDataFrame(offsets, "_part long, _before long")
    numbered = (placed.join(F.broadcast(before), "_part")  # one row per partition
                .withColumn(out_col, F.col("_before") + F.col("_place")))
    return numbered.drop("_part", "_place", "_before"), total


def running_sums(df: DataFrame, group: str, order: Sequence[Column], value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the earlier rows of the same ``group``.

    A group of any size is spread over many tasks: a window sums within one sorted
    partition, and the sums of the group's earlier partitions are added.  NULL is a group.
    """
    placed = _sorted_parts(df, [F.col(group).asc_nulls_last(), *order])
    local = Window.partitionBy("_part", group).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_part", group).agg(F.sum(value).alias("_sum"))
               .select(F.col("_part").alias("_p"), F.col(group).alias("_g"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    summed = placed.withColumn(out_col, F.coalesce(F.sum(value).over(local), F.lit(0)))
    return (summed.join(carried, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn(out_col, F.col(out_col) + F.col("_before"))
            .drop("_part", "_place", "_p", "_g", "_before"))
