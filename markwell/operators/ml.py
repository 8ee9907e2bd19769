"""Listing-price modelling with Spark ML: split, encode, fit, evaluate, explain, track.

Encoding is a ``Pipeline`` of ``StringIndexer`` (frequency order, ties alphabetical,
rows with NULL or unseen categories skipped), ``OneHotEncoder`` (last category
dropped) and ``VectorAssembler`` (rows with a NULL double skipped), fitted on training
rows only.  Learners run on the assembled vectors; encoded inputs that several fits
reuse are persisted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwell.operators.ranking import running_totals
from markwell.operators.spreading import partitions_for, spread

CATEGORICAL = ["neighbourhood_cleansed", "property_type", "room_type", "bed_type", "cancellation_policy",
               "host_is_superhost"]
LABEL = "price"
SEED = 12345
#: Tree learners keep every slot of every row, zeros too, as 4 bytes and read them at each level.
SLOTS_PER_TASK = 16_000_000


def modulo_split(id_col: str = "listing_id", test_every: int = 5) -> Column:
    """'test' when ``id % test_every == 0`` else 'train': an exact, key-derived split."""
    return F.when(F.pmod(F.col(id_col), F.lit(test_every)) == 0, F.lit("test")).otherwise(F.lit("train"))


def hashed_split(id_col: str, seed: int = SEED, test_weight: float = 0.2) -> Column:
    """'test' for a ``test_weight`` share of keys, decided by a seeded hash of the key
    alone, so the split is the same on every run and under any partitioning."""
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return F.when(unit < F.lit(test_weight), F.lit("test")).otherwise(F.lit("train"))


def encoding_stages(categorical: Sequence[str], numeric: Sequence[str], features: str = "features") -> list:
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="skip",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
        VectorAssembler(inputCols=ohe + list(numeric), outputCol=features, handleInvalid="skip"),
    ]


def fit_encoding(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> PipelineModel:
    return Pipeline(stages=encoding_stages(categorical, numeric)).fit(train)


def rows_per_task(encoded: DataFrame, features: str = "features") -> int:
    """Rows of ``encoded`` that one task of a tree learner should hold."""
    return max(1, SLOTS_PER_TASK // max(1, encoded.schema[features].metadata["ml_attr"]["num_attrs"]))


def spread_encoded(encoded: DataFrame) -> DataFrame:
    """``encoded`` in partitions that a tree learner can hold, however few files it came from."""
    return spread(encoded, rows_per_task(encoded))


def learner(algorithm: str, label: str = LABEL, seed: int = SEED):
    if algorithm == "decision_tree":
        return DecisionTreeRegressor(labelCol=label, featuresCol="features", seed=seed)
    if algorithm == "random_forest":
        return RandomForestRegressor(labelCol=label, featuresCol="features", seed=seed)
    if algorithm == "gradient_boosting":
        return GBTRegressor(labelCol=label, featuresCol="features", maxIter=20, seed=seed)
    raise ValueError(f"unknown algorithm {algorithm!r}")


ALGORITHMS = ["decision_tree", "random_forest", "gradient_boosting"]


def fit_pipeline(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], algorithm: str,
                 label: str = LABEL) -> PipelineModel:
    """Encoding stages and one learner as a single saveable pipeline."""
    encoding = fit_encoding(train, categorical, numeric)
    encoded = spread_encoded(encoding.transform(train).select("features", label))
    return PipelineModel([*encoding.stages, learner(algorithm, label).fit(encoded)])


def rmse(predictions: DataFrame, label: str = LABEL) -> float:
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse").evaluate(predictions)


def baseline_rmse(df: DataFrame, split: str = "split", label: str = LABEL) -> DataFrame:
    """Train/test sizes, the training mean, and the RMSE of predicting it on test rows."""
    rows = df.where(F.col(label).isNotNull())
    is_train = F.col(split) == "train"
    mean = rows.agg(F.avg(F.when(is_train, F.col(label))).alias("m")).select("m").scalar()
    err = F.col(label) - mean
    return rows.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(F.col(split) == "test").alias("test_rows"),
        F.avg(F.when(is_train, F.col(label))).alias("train_mean"),
        F.sqrt(F.avg(F.when(F.col(split) == "test", err * err))).alias("baseline_rmse"))


def index_categories(train: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Per categorical column and distinct non-NULL training value: its frequency and its
    0-based index by frequency descending, ties by value (the ``StringIndexer`` order).

    Positions come from distributed running totals over the vocabulary, so a column with
    a very large vocabulary is not ranked in one task."""
    long = (train.unpivot([], list(categorical), "column_name", "value").where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    ranked = running_totals(counts, [F.col("column_name"), F.col("freq").desc(), F.col("value")],
                            out_col="pos", group_col="column_name")
    return ranked.select("column_name", "value", "freq", (F.col("pos") - 1).cast("int").alias("idx"))


def features_as_array(encoded: DataFrame, features: str = "features") -> DataFrame:
    return encoded.withColumn(features, vector_to_array(F.col(features)))


def slot_owners(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """Input column owning each slot of the assembled vector (indicator slots of a
    category belong to that category)."""
    ohe = next(s for s in model.stages if hasattr(s, "categorySizes"))
    owners: list[str] = []
    for col, size in zip(categorical, ohe.categorySizes):
        owners += [col] * (size - 1)
    return owners + list(numeric)


def ols_fit(df: DataFrame, features: Sequence[str], label: str, id_col: str) -> DataFrame:
    """Ordinary least squares with intercept on rows where the label and all features are
    non-NULL; returns ``(id, fitted, residual)`` per used row.  The normal-equation
    solver aggregates the Gram matrix in one distributed pass."""
    used = df.where(F.col(label).isNotNull())
    for f in features:
        used = used.where(F.col(f).isNotNull())
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(used.select(id_col, label, *features))
    model = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=0.0,
                             standardization=False, fitIntercept=True, maxIter=500, tol=1e-12).fit(assembled)
    pred = model.transform(assembled)
    return pred.select(id_col, F.col("prediction").alias("fitted"), (F.col(label) - F.col("prediction")).alias("residual"))


def cross_validate_tree(train: DataFrame, depths: Sequence[int], folds: int = 2, label: str = LABEL,
                        seed: int = SEED) -> list[tuple[int, float]]:
    """k-fold cross-validated RMSE of a regression tree for each maximum depth."""
    if not depths:
        raise ValueError("cross-validation needs a non-empty parameter grid")
    tree = DecisionTreeRegressor(labelCol=label, featuresCol="features", seed=seed)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, numFolds=folds, seed=seed,
                        evaluator=RegressionEvaluator(labelCol=label, metricName="rmse"))
    model = cv.fit(train)
    return [(pm[tree.maxDepth], float(m)) for pm, m in zip(grid, model.avgMetrics)]


def cross_fitted_prices(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], id_col: str,
                        label: str = LABEL, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Add ``suggested_price`` to every row, from a forest that never saw the row's own price.

    A hash of ``id_col`` deals the rows into folds, and each fold's prices come from a model
    fitted on the others.  The forest learns the logarithm, so a few absurd prices move it
    little and every suggestion is positive.  NULL and unseen categories are a category of
    their own and missing numbers a value of their own, so no row is left out.  Training rows
    are put in order first, which makes reruns agree.  NULL only where no other fold has a price.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(folds))
    filled = df.select(id_col, label, fold.alias("_fold"), *categorical, *[
        F.nanvl(F.coalesce(c, F.lit(-1.0)), F.lit(-1.0)).alias(c) for c in numeric]).withColumn("_log", F.log(label))
    parts = []
    for k in range(folds):
        rows = filled.where(F.col("_fold") == k)
        train = filled.where((F.col("_fold") != k) & (F.col(label) > 0) & (F.col(label) < float("inf")))
        if train.isEmpty():
            parts.append(rows.withColumn("prediction", F.lit(None).cast("double")))
            continue
        stages = encoding_stages(categorical, numeric)
        stages[0].setHandleInvalid("keep")
        encoding = Pipeline(stages=stages).fit(train)
        forest = RandomForestRegressor(labelCol="_log", maxDepth=8, numTrees=30, seed=seed)
        tasks = partitions_for(train, rows_per_task(encoding.transform(train)))
        ranged = train.repartitionByRange(tasks, id_col) if tasks > 1 else train.repartitionByRange(id_col)
        ordered = encoding.transform(ranged.sortWithinPartitions(id_col, label))
        parts.append(forest.fit(ordered).transform(encoding.transform(rows)))
    both = [p.select(id_col, label, F.exp("prediction").alias("suggested_price")) for p in parts]
    return reduce(DataFrame.unionByName, both)
