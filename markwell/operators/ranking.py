"""Ordering operators: per-group top-k, one row per key, and global running totals.

``running_totals`` is the building block for anything that needs a position in a
global order (exact quantiles, rank-based normality statistics, ordered id lists)
without funnelling the data through one task: the rows are range-partitioned on the
order, each partition is sorted and checkpointed so partition ids are stable, one
pass summarises every partition's boundary groups (a handful of numbers per
partition), and a second pass adds the carried offsets to per-partition running sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markwell.session import work_dir

_NULL_KEY = "\x00<null>"


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", with_ties: bool = False) -> DataFrame:
    """At most ``k`` rows per key in ``order`` (``row_number``), or every row whose
    ``rank`` is at most ``k`` when ``with_ties``.

    Filtering directly on the rank lets Spark place a partial group limit before the
    shuffle, so a hot key ships at most ``k`` rows (or its tied rows) per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if with_ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row whose ``order`` values (compared left to right, as a
    struct) are smallest; negate a numeric value to prefer the largest.

    Uses ``min_by`` over a struct of the row, a hash aggregate with map-side partial
    aggregation, so a key holding a large share of rows is reduced before the shuffle
    instead of being sorted in one task as a window would.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.min_by(row, ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def _summaries(group_col: str | None, weight_col: str | None):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        first_key = last_key = None
        w_first = w_last = 0.0
        single = True
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_col].fillna(_NULL_KEY).astype(str) if group_col else pd.Series([""] * len(pdf))
            weights = pdf[weight_col].astype("float64") if weight_col else pd.Series(1.0, index=pdf.index)
            keys = keys.reset_index(drop=True)
            weights = weights.reset_index(drop=True)
            run = (keys != keys.shift()).cumsum()
            sums = weights.groupby(run).sum()
            run_keys = keys.groupby(run).first()
            for rk, rw in zip(run_keys.tolist(), sums.tolist()):
                if not seen:
                    first_key, w_first, last_key, w_last, seen = rk, rw, rk, rw, True
                elif rk == last_key:
                    w_last += rw
                    if single:
                        w_first += rw
                else:
                    single = False
                    last_key, w_last = rk, rw
        if seen:
            yield pd.DataFrame({"pid": [pid], "first_key": [first_key], "last_key": [last_key],
                                "w_first": [w_first], "w_last": [w_last], "single": [single]})
    return summarise


def _offsets(rows: list) -> dict[int, tuple[str, float]]:
    carried_key, carried = None, 0.0
    out: dict[int, tuple[str, float]] = {}
    for r in sorted(rows, key=lambda r: r["pid"]):
        offset = carried if r["first_key"] == carried_key else 0.0
        out[r["pid"]] = (r["first_key"], offset)
        if r["single"]:
            carried_key, carried = r["first_key"], offset + r["w_first"]
        else:
            carried_key, carried = r["last_key"], r["w_last"]
    return out


def running_totals(df: DataFrame, order: Sequence[Column], out_col: str = "running",
                   group_col: str | None = None, weight_col: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the running sum of ``weight_col`` (1 per row when None) over the
    global order ``order``, restarting for each value of ``group_col``.

    ``order`` must start with ``group_col`` when one is given, and should be a total
    order (ties get consecutive totals in an arbitrary but fixed order).  The result is
    exact and computed without any single-partition window: one range shuffle, one
    reliable checkpoint and two narrow passes.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)

    summary_schema = T.StructType([
        T.StructField("pid", T.IntegerType()), T.StructField("first_key", T.StringType()),
        T.StructField("last_key", T.StringType()), T.StructField("w_first", T.DoubleType()),
        T.StructField("w_last", T.DoubleType()), T.StructField("single", T.BooleanType()),
    ])
    summary = ranged.mapInPandas(_summaries(group_col, weight_col), summary_schema).collect()
    offsets = _offsets([r.asDict() for r in summary])

    is_integral = weight_col is None or isinstance(df.schema[weight_col].dataType,
                                                   (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    out_type = T.LongType() if is_integral else T.DoubleType()
    out_schema = T.StructType(ranged.schema.fields + [T.StructField(out_col, out_type)])

    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        first_key, offset = offsets.get(pid, (None, 0.0))
        current_key, current = first_key, offset
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{out_col: pd.Series([], dtype="int64" if is_integral else "float64")})
                continue
            idx = pdf.index
            keys = (pdf[group_col].fillna(_NULL_KEY).astype(str) if group_col
                    else pd.Series([""] * len(pdf), index=idx))
            weights = pdf[weight_col].astype("float64") if weight_col else pd.Series(1.0, index=idx)
            run = (keys != keys.shift()).cumsum()
            if keys.iloc[0] != current_key:
                current = 0.0
            within = weights.groupby(run).cumsum()
            first_run = run == run.iloc[0]
            totals = within + first_run.astype("float64") * current
            last_run = run == run.iloc[-1]
            current_key = keys.iloc[-1]
            current = float(totals[last_run].iloc[-1])
            if is_integral:
                totals = totals.round().astype("int64")
            yield pdf.assign(**{out_col: totals.values})

    return ranged.mapInPandas(accumulate, out_schema)


def positions(df: DataFrame, order: Sequence[Column], out_col: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the global order ``order`` (row-number semantics)."""
    return running_totals(df, order, out_col=out_col, partitions=partitions)
