"""Jobs over ``rental_listings``: column statistics, correlations, least squares,
normality tests, splits, encoding and price models."""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.operators import ml as ML
from markwell.operators import stats as ST
from markwell.session import fresh_dir, tables_dir
from markwell.sources.tables import double_columns, read_table

LISTING_DOUBLES = ["accommodates", "bathrooms", "bedrooms", "beds", "minimum_nights", "number_of_reviews",
                   "review_scores_rating", "review_scores_accuracy", "review_scores_rating_na", "latitude",
                   "longitude", "price"]
FEATURE_DOUBLES = [c for c in LISTING_DOUBLES if c != "price"]


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_listings")


def _doubles(df: DataFrame) -> list[str]:
    return double_columns(df)


def _features(df: DataFrame) -> list[str]:
    return double_columns(df, exclude=("price",))


# ---------------------------------------------------------------- statistics

def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listings(spark, base_dir)
    return ST.profile_numeric(df, _doubles(df))


PROFILE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM rental_listings"
    for c in LISTING_DOUBLES)


def profile_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listings(spark, base_dir)
    return ST.profile_numeric_approx(df, _doubles(df))


def histograms(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    df = listings(spark, base_dir)
    return ST.histograms(df, _doubles(df), bins)


HISTOGRAMS_SQL = f"""
WITH long AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT {', '.join(LISTING_DOUBLES)} FROM rental_listings)
    ON {', '.join(LISTING_DOUBLES)} INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM long GROUP BY 1),
b AS (SELECT column_name, lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE generate_series(1, 30) END) AS bin FROM r),
c AS (
  SELECT l.column_name,
         CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor(30 * (l.value - r.lo) / (r.hi - r.lo)) + 1, 30) END AS bin,
         count(*) AS cnt
  FROM long l JOIN r ON l.column_name = r.column_name GROUP BY 1, 2)
SELECT b.column_name, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (b.bin - 1) * ((hi - lo) / 30) END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + b.bin * ((hi - lo) / 30) END AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM b LEFT JOIN c ON b.column_name = c.column_name AND b.bin = c.bin
"""


def correlation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listings(spark, base_dir)
    return ST.correlation_pairs(df, _doubles(df)).drop("pos_a")


def _pair_sql(a: str, b: str, pos: int | None = None) -> str:
    extra = f", {pos} AS pos_a" if pos is not None else ""
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b{extra}, regr_count({b}, {a}) AS n, "
            f"abs(regr_sxy({b}, {a}) / NULLIF(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0)) AS abs_corr "
            f"FROM rental_listings")


CORRELATION_PAIRS_SQL = " UNION ALL ".join(
    _pair_sql(a, b) for i, a in enumerate(LISTING_DOUBLES) for b in LISTING_DOUBLES[i + 1:])


def redundant_features(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    df = listings(spark, base_dir)
    return ST.redundant_features(ST.correlation_pairs(df, _features(df)), threshold)


REDUNDANT_FEATURES_SQL = f"""
WITH p AS ({' UNION ALL '.join(_pair_sql(a, b, i) for i, a in enumerate(FEATURE_DOUBLES) for b in FEATURE_DOUBLES[i + 1:])})
SELECT col_b AS feature, arg_min(col_a, pos_a) AS correlated_with, arg_min(abs_corr, pos_a) AS abs_corr
FROM p WHERE abs_corr > 0.95 GROUP BY col_b
"""


def label_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listings(spark, base_dir)
    return ST.label_correlations(df, _features(df), "price")


LABEL_CORRELATIONS_SQL = f"""
WITH c AS ({' UNION ALL '.join(
    f"SELECT '{f}' AS feature, abs(regr_sxy(price, {f}) / NULLIF(sqrt(regr_sxx(price, {f}) * regr_syy(price, {f})), 0)) AS abs_corr FROM rental_listings"
    for f in FEATURE_DOUBLES)})
SELECT feature, abs_corr,
       CAST(row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, feature) AS INTEGER) AS corr_rank
FROM c
"""


def ols_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    df = listings(spark, base_dir)
    return ML.ols_fit(df, _features(df), "price", "listing_id")


def normality_lilliefors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.lilliefors(ols_residuals(spark, base_dir), "residual")


def normality_anderson(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.anderson_darling(ols_residuals(spark, base_dir), "residual")


# ---------------------------------------------------------------- splits and encoding

def train_test_split(spark: SparkSession, base_dir: str, seed: int = ML.SEED, test_weight: float = 0.2) -> DataFrame:
    return listings(spark, base_dir).select("listing_id", ML.hashed_split("listing_id", seed, test_weight).alias("split"))


def with_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings(spark, base_dir).withColumn("split", ML.modulo_split("listing_id"))


def baseline_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    return ML.baseline_rmse(with_split(spark, base_dir))


BASELINE_RMSE_SQL = """
WITH s AS (SELECT price, CASE WHEN listing_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
           FROM rental_listings WHERE price IS NOT NULL),
m AS (SELECT avg(price) AS train_mean FROM s WHERE split = 'train')
SELECT (SELECT count(*) FROM s WHERE split = 'train') AS train_rows,
       (SELECT count(*) FROM s WHERE split = 'test') AS test_rows,
       (SELECT train_mean FROM m) AS train_mean,
       (SELECT sqrt(avg((price - (SELECT train_mean FROM m)) * (price - (SELECT train_mean FROM m))))
        FROM s WHERE split = 'test') AS baseline_rmse
"""


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    train = with_split(spark, base_dir).where(F.col("split") == "train")
    return ML.index_categories(train, ML.CATEGORICAL).select("column_name", "value", "freq", "idx")


_CATS = ", ".join(ML.CATEGORICAL)
_INDEX_SQL = f"""
  SELECT column_name, value, count(*) AS freq,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx
  FROM (UNPIVOT (SELECT {_CATS} FROM rental_listings WHERE listing_id % 5 <> 0)
        ON {_CATS} INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL
  GROUP BY column_name, value"""

INDEX_CATEGORIES_SQL = _INDEX_SQL


def _indexed_rows_sql(select: str) -> str:
    joins = " ".join(
        f"JOIN ix AS i{k} ON i{k}.column_name = '{c}' AND i{k}.value = l.{c} "
        f"JOIN sizes AS s{k} ON s{k}.column_name = '{c}'"
        for k, c in enumerate(ML.CATEGORICAL))
    return (f"WITH ix AS ({_INDEX_SQL}), sizes AS (SELECT column_name, count(*) AS k FROM ix GROUP BY 1) "
            f"SELECT {select} FROM rental_listings l {joins}")


def _indicator_sql(k: int) -> str:
    return f"list_transform(range(s{k}.k - 1), lambda x: CASE WHEN x = i{k}.idx THEN 1.0 ELSE 0.0 END)"


def _encoded(spark: SparkSession, base_dir: str):
    df = with_split(spark, base_dir)
    features = _features(df)
    model = ML.fit_encoding(df.where(F.col("split") == "train"), ML.CATEGORICAL, features)
    return df, features, model


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator vector (last category dropped) of each listing's six categories."""
    df, _, model = _encoded(spark, base_dir)
    indexer, encoder = model.stages[0], model.stages[1]
    encoded = encoder.transform(indexer.transform(df))
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__idx").cast("int").alias("idx"),
                      vector_to_array(F.col(f"{c}__ohe")).alias("indicator")) for c in ML.CATEGORICAL]
    return encoded.select("listing_id", F.inline(F.array(*parts)))


ONE_HOT_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + _indexed_rows_sql(
        f"l.listing_id, '{c}' AS column_name, i{k}.idx AS idx, {_indicator_sql(k)} AS indicator") + ")"
    for k, c in enumerate(ML.CATEGORICAL))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature array per listing: category indicators, then the other doubles."""
    df, _, model = _encoded(spark, base_dir)
    return ML.features_as_array(model.transform(df)).select("listing_id", "features", "price", "split")


ASSEMBLE_FEATURES_SQL = _indexed_rows_sql(
    "l.listing_id, list_concat(" + ", ".join(_indicator_sql(k) for k in range(len(ML.CATEGORICAL)))
    + ", [" + ", ".join(f"l.{c}" for c in FEATURE_DOUBLES) + "]) AS features, l.price, "
    "CASE WHEN l.listing_id % 5 = 0 THEN 'test' ELSE 'train' END AS split") + " WHERE " + " AND ".join(
    f"l.{c} IS NOT NULL" for c in FEATURE_DOUBLES)


# ---------------------------------------------------------------- models

def _fit(spark: SparkSession, base_dir: str, algorithm: str):
    df = with_split(spark, base_dir)
    features = _features(df)
    model = ML.fit_pipeline(df.where(F.col("split") == "train"), ML.CATEGORICAL, features, algorithm)
    return df, features, model


def _predict_test(df: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(df.where(F.col("split") == "test")).select("listing_id", "price", "prediction")


def fit_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _, model = _fit(spark, base_dir, "decision_tree")
    return _predict_test(df, model)


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _, model = _fit(spark, base_dir, "random_forest")
    return _predict_test(df, model)


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _, model = _fit(spark, base_dir, "gradient_boosting")
    return _predict_test(df, model)


def listing_price_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the three learners on encoded training rows (encoding fitted once, encoded
    rows persisted for the three fits), score the test rows, compare with the mean
    baseline over the same test rows."""
    df, features, encoding = _encoded(spark, base_dir)
    encoded = ML.spread_encoded(encoding.transform(df).select("listing_id", "price", "split", "features")).persist()
    train = encoded.where(F.col("split") == "train")
    test = encoded.where(F.col("split") == "test")
    train_mean = df.where((F.col("split") == "train") & F.col("price").isNotNull()).agg(F.avg("price")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("price") - F.lit(train_mean)) ** 2))).first()[0]
    def fit_and_score(algorithm: str) -> tuple[str, float, float, bool]:
        score = ML.rmse(ML.learner(algorithm).fit(train).transform(test))
        return algorithm, float(score), float(baseline), bool(score < baseline)

    # the three fits are independent Spark jobs; submitting them from separate threads lets
    # the scheduler run them side by side on the cluster
    with ThreadPoolExecutor(max_workers=len(ML.ALGORITHMS)) as pool:
        rows = list(pool.map(fit_and_score, ML.ALGORITHMS))
    encoded.unpersist()
    return spark.createDataFrame(rows, "algorithm string, test_rmse double, baseline_rmse double, kept boolean")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest importances per input column, indicator slots summed per category."""
    _, features, model = _fit(spark, base_dir, "random_forest")
    importances = model.stages[-1].featureImportances.toArray()
    owners = ML.slot_owners(model, ML.CATEGORICAL, features)
    totals: dict[str, float] = {c: 0.0 for c in [*ML.CATEGORICAL, *features]}
    for owner, value in zip(owners, importances):
        totals[owner] += float(value)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(name, value, rank) for rank, (name, value) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, importance_rank int")


def cross_validate(spark: SparkSession, base_dir: str, depths: tuple[int, ...] = (2, 5, 8), folds: int = 2) -> DataFrame:
    df, _, encoding = _encoded(spark, base_dir)
    train = ML.spread_encoded(encoding.transform(df.where(F.col("split") == "train")).select("features", "price"))
    results = ML.cross_validate_tree(train, depths, folds)
    best = min(results, key=lambda r: (r[1], r[0]))
    rows = [(d, m, (d, m) == best) for d, m in results]
    return spark.createDataFrame(rows, "max_depth int, avg_rmse double, best boolean")


def suggested_prices(spark: SparkSession, base_dir: str, factor: float = 5.0) -> DataFrame:
    """A nightly price for every listing from what other listings cost; prices more than
    ``factor`` times above or below it are marked as suspected entry errors."""
    df = listings(spark, base_dir)
    ratio = F.col("price") / F.col("suggested_price")
    suspect = F.coalesce((ratio > factor) | (ratio < 1 / factor), F.lit(False))
    return ML.cross_fitted_prices(df, ML.CATEGORICAL, _features(df), "listing_id").select(
        "listing_id", "price", "suggested_price", ratio.alias("price_ratio"), suspect.alias("suspect"))


def record_run(spark: SparkSession, base_dir: str, run_table: str = "markwell_model_runs") -> DataFrame:
    """Save the fitted random-forest pipeline (encoding included), reload it, check the
    reloaded model predicts identically on every test row, and append a run record."""
    df, _, model = _fit(spark, base_dir, "random_forest")
    model_path = fresh_dir(spark, "model")
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    test = df.where(F.col("split") == "test")
    original = model.transform(test).select("listing_id", F.col("prediction").alias("p1"))
    again = reloaded.transform(test).select("listing_id", F.col("prediction").alias("p2"))
    check = original.join(again, "listing_id", "full_outer").agg(
        F.count_if(~F.col("p1").eqNullSafe(F.col("p2"))).alias("diff"))
    matches = check.first()["diff"] == 0
    test_rmse = ML.rmse(model.transform(test))
    forest = model.stages[-1]
    params = ", ".join(f"{p.name}={v}" for p, v in sorted(forest.extractParamMap().items(), key=lambda kv: kv[0].name)
                       if p.name in {"numTrees", "maxDepth", "maxBins", "minInstancesPerNode", "subsamplingRate",
                                     "featureSubsetStrategy", "impurity", "seed"})
    run_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    record = spark.createDataFrame(
        [(run_id, "random_forest", params, float(test_rmse), model_path, bool(matches))],
        "run_id string, algorithm string, params string, test_rmse double, model_path string, reload_matches boolean")
    if spark.catalog.tableExists(run_table):
        record.write.mode("append").insertInto(run_table)
    else:
        location = f"{tables_dir(spark)}/{run_table}"
        record.write.mode("append").option("path", location).saveAsTable(run_table)
    return spark.table(run_table).where(F.col("run_id") == run_id)
