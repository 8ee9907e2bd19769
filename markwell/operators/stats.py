"""Column statistics over wide tables, computed in single aggregation passes.

Global statistics (standard deviations, minima and maxima) are attached to rows as
scalar subqueries, which Spark evaluates once and inlines, so no cross join or
single-partition window is involved.  Exact order statistics use the distributed
running totals of ``markwell.operators.ranking`` over value counts, so ties and hot
values are collapsed before anything is ordered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwell.functions import normal
from markwell.operators.ranking import running_totals


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows, dropping NULL values."""
    return (df.unpivot(list(ids), list(cols), "column_name", "value")
            .where(F.col("value").isNotNull()))


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def group_mean_difference(df: DataFrame, key: str, a: str, b: str) -> DataFrame:
    """|mean(a) - mean(b)| per group in one aggregation (NULL key is one group)."""
    return (df.groupBy(key)
            .agg(F.avg(a).alias(f"mean_{a}"), F.avg(b).alias(f"mean_{b}"))
            .withColumn("abs_diff", F.abs(F.col(f"mean_{a}") - F.col(f"mean_{b}"))))


def classify_skew(df: DataFrame, cols: Sequence[str], tol: float = 1e-9) -> DataFrame:
    """Population skewness of each column and a tail label by its sign."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.var_pop(c).alias(f"{c}__m2"), F.skewness(c).alias(f"{c}__sk")]
    wide = df.agg(*aggs)
    long = wide.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.when(F.col(f"{c}__m2") > 0, F.col(f"{c}__sk")).alias("skewness"))
        for c in cols]))
    sk = F.col("skewness")
    label = (F.when(sk > tol, "Right Tailed").when(sk < -tol, "Left Tailed")
             .when(sk.isNotNull(), "Evenly Distributed"))
    return long.withColumn("label", label)


def scale_by_stddev(df: DataFrame, cols: Sequence[str], keep: Sequence[str], suffix: str = "_std") -> DataFrame:
    """Each column divided by its sample standard deviation over the whole table (no
    centring); NULL when the deviation is 0 or undefined."""
    stats = df.agg(*[F.stddev_samp(c).alias(c) for c in cols])
    scaled = [F.try_divide(F.col(c), stats.select(c).scalar()).alias(f"{c}{suffix}") for c in cols]
    return df.select(*keep, *scaled)


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, mean, sample stddev, min, max, as one aggregation reshaped to long."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    return wide.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"))
        for c in cols]))


def value_counts_in_order(long: DataFrame) -> DataFrame:
    """Distinct ``(column_name, value)`` with their count and the running count ``cum``
    in value order within each column (exact, distributed)."""
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return running_totals(counts, [F.col("column_name"), F.col("value")], out_col="cum",
                          group_col="column_name", weight_col="cnt")


def exact_quantiles(long: DataFrame, n_per_column: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p (n - 1)`` (0-based).

    ``n_per_column`` gives ``(column_name, n)``.  Returns one row per column with one
    column per entry of ``probs``.
    """
    ordered = value_counts_in_order(long)
    targets = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        targets.append(F.struct(F.lit(name).alias("q"), pos.alias("pos"),
                                (F.floor(pos) + 1).alias("r_lo"), (F.ceil(pos) + 1).alias("r_hi")))
    wanted = n_per_column.where(F.col("n") > 0).select("column_name", _rows(targets))
    picks = wanted.select("column_name", "q", "pos", F.col("r_lo").alias("r"), F.lit("lo").alias("end")).unionByName(
        wanted.select("column_name", "q", "pos", F.col("r_hi").alias("r"), F.lit("hi").alias("end")))
    hit = ordered.join(F.broadcast(picks), (ordered.column_name == picks.column_name)
                       & (ordered.cum - ordered.cnt < picks.r) & (picks.r <= ordered.cum))
    by_q = (hit.groupBy(picks.column_name, "q", "pos")
            .agg(F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("v_lo"),
                 F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("v_hi")))
    frac = F.col("pos") - F.floor("pos")
    quant = by_q.select("column_name", "q", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac).alias("v"))
    return quant.groupBy("column_name").pivot("q", list(probs)).agg(F.first("v"))


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def profile_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min, exact interpolated quartiles and max per column."""
    moments = column_moments(df, cols)
    quartiles = exact_quantiles(to_long(df, cols), moments.select("column_name", "n"), QUARTILES)
    return (moments.join(quartiles, "column_name", "left")
            .select("column_name", "n", "mean", "stddev", "min", "q1", "median", "q3", "max"))


def profile_numeric_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As ``profile_numeric`` with quartiles from the Greenwald-Khanna sketch
    (rank error at most ``n / accuracy``), all in one aggregation pass."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    return wide.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__q")[0].alias("q1"), F.col(f"{c}__q")[1].alias("median"),
                 F.col(f"{c}__q")[2].alias("q3"), F.col(f"{c}__max").alias("max"))
        for c in cols]))


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram of each column between its min and max; the max falls in the
    last bin, empty bins are kept, a constant column has a single bin."""
    ranges = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols])
    ranges = ranges.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__lo").alias("lo"), F.col(f"{c}__hi").alias("hi"))
        for c in cols])).where(F.col("lo").isNotNull())
    long = to_long(df, cols)
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("value")
    b = F.lit(bins)
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor(b * (v - lo) / (hi - lo)) + 1, b)).cast("int")
    counts = (long.join(F.broadcast(ranges), "column_name")
              .groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select("column_name", "lo", "hi",
                         F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                                   .otherwise(F.sequence(F.lit(1), b))).alias("bin"))
    width = (hi - lo) / b
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def _pair_corr(a: str, b: str) -> tuple[Column, Column]:
    n = F.regr_count(F.col(b), F.col(a))
    r = F.try_divide(F.regr_sxy(F.col(b), F.col(a)),
                     F.sqrt(F.regr_sxx(F.col(b), F.col(a)) * F.regr_syy(F.col(b), F.col(a))))
    return n, F.abs(r)


_CO_MOMENTS = ("n", "base_a", "base_b", "mean_a", "mean_b", "aa", "bb", "ab", "low_a", "low_b", "high_a", "high_b", "odd")


def co_moments(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Centred co-moments of every pair of columns (a, b), a before b, over rows where both are known.

    One row per entry of ``_CO_MOMENTS``, one column per pair.  ``aa``, ``bb`` and ``ab`` are sums
    of squares and products around the pair's own means, which are given as their distance from
    a base nearby, so that a large mean costs no digits.  ``odd`` counts NaN and infinite values.
    ``values`` may hold anything where ``known`` is False.
    """
    odd = known & ~np.isfinite(values)
    mask, usable = known.astype(float), known & ~odd
    centre = np.divide(np.where(usable, values, 0).sum(axis=0), np.maximum(usable.sum(axis=0), 1))
    moved = np.where(usable, values - centre, 0)
    count, sums, squares = mask.T @ mask, moved.T @ mask, (moved ** 2).T @ mask
    means = sums / np.maximum(count, 1)
    own, products = squares - sums * means, moved.T @ moved - sums * means.T
    low, high = (np.stack([pick(np.where(usable & known[:, [b]], values, none), axis=0, initial=none)
                           for b in range(values.shape[1])], axis=1)
                 for pick, none in ((np.min, np.inf), (np.max, -np.inf)))
    strange = odd.astype(float).T @ mask
    at = np.triu_indices(values.shape[1], 1)
    to = at[::-1]
    return np.stack([count[at], centre[at[0]], centre[at[1]], means[at], means[to], own[at], own[to], products[at], low[at], low[to], high[at], high[to],
                     strange[at] + strange[to]])


def merge_co_moments(parts: np.ndarray) -> np.ndarray:
    """Co-moments of all rows together, from those of separate parts (first axis)."""
    n, base_a, base_b, mean_a, mean_b, aa, bb, ab, low_a, low_b, high_a, high_b, odd = np.moveaxis(parts, 1, 0)
    total, largest = n.sum(axis=0), n.argmax(axis=0)[None]
    bases = [np.take_along_axis(base, largest, axis=0) for base in (base_a, base_b)]
    far_a, far_b = base_a - bases[0] + mean_a, base_b - bases[1] + mean_b
    both_a, both_b = ((n * far).sum(axis=0) / np.maximum(total, 1) for far in (far_a, far_b))
    off_a, off_b = far_a - both_a, far_b - both_b
    return np.stack([total, bases[0][0], bases[1][0], both_a, both_b, (aa + n * off_a ** 2).sum(axis=0),
                     (bb + n * off_b ** 2).sum(axis=0), (ab + n * off_a * off_b).sum(axis=0), low_a.min(axis=0),
                     low_b.min(axis=0), high_a.max(axis=0), high_b.max(axis=0), odd.sum(axis=0)])


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """|Pearson correlation| and pair count of every pair (a, b), a before b, over rows
    where both are non-NULL.

    The rows are read once.  Each task keeps one matrix of co-moments however many rows it
    reads, and the tasks' matrices are merged pair by pair.  The correlation is NULL where
    a column has fewer than two different numbers, and else NaN where a value is NaN or infinite.
    """
    pairs = list(combinations(range(len(cols)), 2))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = co_moments(np.zeros((0, len(cols))), np.zeros((0, len(cols)), dtype=bool))
        for batch in batches:
            known = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            own = co_moments(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1), known)
            total = merge_co_moments(np.stack([total, own]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pairs)), pa.int32()), *map(pa.array, total)],
                                         names=["pair", *_CO_MOMENTS])

    def correlate(parts: pa.Table) -> pa.Table:
        merged = merge_co_moments(np.stack([parts[m].to_numpy() for m in _CO_MOMENTS], axis=1)[:, :, None])
        n, _, _, _, _, aa, bb, ab, low_a, low_b, high_a, high_b, odd = merged[:, 0].tolist()
        a, b = pairs[parts["pair"][0].as_py()]
        varied = low_a < high_a and low_b < high_b
        corr = (float("nan") if odd else abs(ab) / (aa * bb) ** 0.5) if varied else None
        return pa.table([[cols[a]], [cols[b]], pa.array([a], pa.int32()), [int(n)], pa.array([corr], pa.float64())],
                        names=["col_a", "col_b", "pos_a", "n", "abs_corr"])

    summaries = df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(
        summarise, ", ".join(["pair int", *[f"{m} double" for m in _CO_MOMENTS]]))
    return summaries.groupBy("pair").applyInArrow(
        correlate, "col_a string, col_b string, pos_a int, n long, abs_corr double")


def redundant_features(pairs: DataFrame, threshold: float) -> DataFrame:
    """Per feature b, the earliest feature a with |corr(a, b)| > threshold."""
    strong = pairs.where(F.col("abs_corr") > threshold)
    picked = strong.groupBy(F.col("col_b").alias("feature")).agg(
        F.min_by(F.struct("col_a", "abs_corr"), F.col("pos_a")).alias("m"))
    return picked.select("feature", F.col("m.col_a").alias("correlated_with"), F.col("m.abs_corr").alias("abs_corr"))


def label_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """|corr(feature, label)| per feature, ranked strongest first (ties by name, NULL last).
    One value per feature is left after the aggregation, so an array sort ranks them."""
    aggs = []
    for f in features:
        _, r = _pair_corr(f, label)
        aggs.append(r.alias(f))
    wide = df.agg(*aggs)
    order = F.sort_array(F.array(*[
        F.struct(F.col(f).isNull().alias("unknown"), (-F.col(f)).alias("strength"), F.lit(f).alias("feature"),
                 F.col(f).alias("abs_corr")) for f in features]))
    return wide.select(F.posexplode(order).alias("pos", "f")).select(
        "f.feature", "f.abs_corr", (F.col("pos") + 1).alias("corr_rank"))


def _moments_of(values: DataFrame, col: str) -> DataFrame:
    return values.agg(F.count(col).alias("n"), F.avg(col).alias("m"), F.stddev_samp(col).alias("s"))


def _ordered_standardised(values: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    v = values.where(F.col(col).isNotNull()).select(F.col(col).alias("value"), F.lit("r").alias("column_name"))
    moments = _moments_of(v, "value")
    ordered = value_counts_in_order(v)
    n = moments.select("n").scalar()
    z = (F.col("value") - moments.select("m").scalar()) / moments.select("s").scalar()
    return ordered.withColumn("z", z).withColumn("n_total", n), moments


def lilliefors(values: DataFrame, col: str) -> DataFrame:
    """Kolmogorov-Smirnov distance to the normal with fitted mean and sample deviation
    (Lilliefors statistic) with the 5% critical value 0.886 / sqrt(n)."""
    ordered, moments = _ordered_standardised(values, col)
    f = normal.cdf(F.col("z"))
    n = F.col("n_total")
    gap = F.greatest(F.col("cum") / n - f, f - (F.col("cum") - F.col("cnt")) / n)
    stat = ordered.withColumn("gap", gap).agg(F.max("gap").alias("statistic"))
    out = moments.select("n", stat.select("statistic").scalar().alias("statistic"))
    crit = F.lit(0.886) / F.sqrt(F.col("n"))
    return out.select("n", "statistic", crit.alias("critical_value"),
                      (F.col("statistic") > crit).alias("not_normal"))


def anderson_darling(values: DataFrame, col: str) -> DataFrame:
    """Anderson-Darling statistic against the normal with fitted mean and sample
    deviation, and the 5% critical value 0.787 / (1 + 4/n - 25/n^2) rounded to 3 places.

    Tied values are summed in closed form: ranks ``a..b`` contribute
    ``sum(2i-1) ln F + sum(2n+1-2i) ln(1-F)``.
    """
    ordered, moments = _ordered_standardised(values, col)
    n = F.col("n_total")
    c = F.col("cnt")
    b = F.col("cum")
    a = b - c + 1
    term = ((a + b) * c - c) * normal.log_cdf(F.col("z")) + ((2 * n + 1) * c - (a + b) * c) * normal.log_upper_tail(F.col("z"))
    total = ordered.withColumn("term", term).agg(F.sum("term").alias("s"))
    nn = F.col("n").cast("double")
    statistic = -nn - total.select("s").scalar() / nn
    crit = F.round(F.lit(0.787) / (F.lit(1.0) + F.lit(4.0) / nn - F.lit(25.0) / (nn * nn)), 3)
    out = moments.select("n", statistic.alias("statistic"), crit.alias("critical_value"))
    return out.withColumn("not_normal", F.col("statistic") > F.col("critical_value"))

