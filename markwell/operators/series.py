"""Ordered recurrences and generated series.

``running_fold`` evaluates a non-associative left fold (each step depends on the
previous result through a division, so no parallel prefix exists) for many groups at
once: rows are hash-partitioned by group and sorted within partitions, and one pass
per partition streams the sorted Arrow batches, carrying the accumulator across batch
boundaries.  Memory stays at one batch however long a group is; the work of one group
is sequential by nature and runs in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markwell.operators.ranking import running_totals


def growth_step(acc: float, value: float) -> float:
    """acc + (acc + value) / acc, with the infinity or NaN of double arithmetic when acc is 0."""
    if acc == 0:
        return math.copysign(math.inf, acc) * value
    return acc + (acc + value) / acc


def running_fold(df: DataFrame, key: str, order: str, value: str, seed: float = 2.0,
                 step: Callable[[float, float], float] = growth_step,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Every prefix of ``acc_k = step(acc_(k-1), value_k)`` from ``seed`` per ``key``, in
    ``order``; rows with a NULL key or value are left out.  Returns ``keep`` columns,
    ``order``, ``key``, ``step`` (1-based) and ``acc`` (NULL where it is undefined)."""
    cols = list(dict.fromkeys([*keep, order, key, value]))
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(*cols)
    ordered = rows.repartition(F.col(key)).sortWithinPartitions(key, order)
    out_fields = [f for f in ordered.schema.fields if f.name in dict.fromkeys([*keep, order, key])]
    schema = T.StructType(out_fields + [T.StructField("step", T.LongType()), T.StructField("acc", T.DoubleType())])
    out_names = [f.name for f in out_fields]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, n = object(), seed, 0
        for pdf in batches:
            keys = pdf[key].tolist()
            vals = pdf[value].astype("float64").tolist()
            steps, accs = [], []
            for k, v in zip(keys, vals):
                if k != current:
                    current, acc, n = k, seed, 0
                acc = step(acc, v)
                n += 1
                steps.append(n)
                accs.append(acc)
            out = pdf[out_names].copy()
            out["step"] = pd.Series(steps, index=pdf.index, dtype="int64")
            out["acc"] = pd.Series(accs, index=pdf.index, dtype="float64")
            yield out

    return ordered.mapInPandas(fold, schema)


def shaped_series(points: DataFrame, key: str, order: str) -> DataFrame:
    """Per series (group of ``points``), six columns of differing skew for y = 1..n, their
    copies scaled by the series' sample standard deviation, and a coordinate view.

    ``y`` is each point's exact position in its series (distributed running count);
    ``value3`` is the growth fold over y from 2; ``value4`` and ``value6`` are the fixed
    point 1 + 1/y of their recurrence (times -10 ascending, and over descending y);
    ``value5`` cycles 0, 5, ..., 20.
    """
    rows = points.where(F.col(key).isNotNull()).select(key, order)
    pos = running_totals(rows, [F.col(key), F.col(order)], out_col="y", group_col=key)
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    y = F.col("y")
    base = (pos.join(F.broadcast(sizes), key)
            .select(key, order, "n", y.alias("value1"), (F.col("n") + 1 - y).alias("value2"),
                    (F.lit(-10.0) * (F.lit(1.0) + F.lit(1.0) / y)).alias("value4"),
                    (F.pmod(y - 1, F.lit(5)) * 5).alias("value5"),
                    (F.lit(1.0) + F.lit(1.0) / (F.col("n") + 1 - y)).alias("value6")))
    folded = running_fold(base.withColumn("_y", F.col("value1").cast("double")), key, order, "_y")
    shaped = base.join(folded.select(key, order, F.col("acc").alias("value3")), [key, order])
    values = ["value1", "value2", "value3", "value4", "value5", "value6"]
    sd = shaped.groupBy(key).agg(*[F.stddev_samp(v).alias(f"{v}__sd") for v in values])
    scaled = shaped.join(F.broadcast(sd), key).select(
        key, order, *values, *[F.try_divide(F.col(v), F.col(f"{v}__sd")).alias(f"{v}_std") for v in values])
    return scaled.select("*", F.col("value2_std").alias("x1"), F.col("value3_std").alias("x2"),
                         F.col("value4_std").alias("y1"), F.col("value6_std").alias("y2"))


def sequence_table(spark, n: int, start: float = 0, step: float = 1, mode: str = "ascending",
                   seed: int = 42, name: str = "value") -> DataFrame:
    """``n`` values ``start + i * step`` from ``spark.range``: ascending, descending, or in a
    seeded hash order ('shuffled') that does not depend on partitioning."""
    i = F.col("id")
    if mode == "ascending":
        idx = i
    elif mode == "descending":
        idx = F.lit(n - 1) - i
    elif mode == "shuffled":
        idx = i
    else:
        raise ValueError(f"mode must be ascending, descending or shuffled, not {mode!r}")
    row_no = F.xxhash64(F.lit(seed), i) if mode == "shuffled" else i
    return spark.range(n).select(row_no.alias("row_no"), (F.lit(start) + idx * F.lit(step)).alias(name))


def cyclic_values(spark, n: int, start: int = 0, step: int = 5, k: int = 5, name: str = "value") -> DataFrame:
    """``n`` rows cycling through ``k`` evenly spaced integers ``start + (i mod k) * step``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return spark.range(n).select(F.col("id").alias("row_no"),
                                 (F.lit(start) + F.pmod(F.col("id"), F.lit(k)) * F.lit(step)).alias(name))


def group_key(j: Column) -> Column:
    """Key number j as text: 'a'..'z', then 'a0'..'z0', 'a1', ..."""
    letter = F.char(F.lit(97) + F.pmod(j, F.lit(26)))
    return F.when(j < 26, letter).otherwise(F.concat(letter, (F.floor(j / 26) - 1).cast("string")))


def grouped_table(spark, n: int, k: int) -> DataFrame:
    """``n`` rows cycling ``k`` keys beside ``value1 = 1 + 5 i`` and ``value2 = 0.1 (n - 1 - i)``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    i = F.col("id")
    return spark.range(n).select(group_key(F.pmod(i, F.lit(k))).alias("group"),
                                 (F.lit(1) + F.lit(5) * i).cast("double").alias("value1"),
                                 (F.lit(0.1) * (F.lit(n - 1) - i)).alias("value2"))
