"""Series statistics, geometry, listing statistics and encodings against expected-result SQL,
and brute-force or invariant checks where SQL cannot state the result."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from markwell.operators import ml as ML
from markwell.operators import stats as ST
from markwell.operators.ranking import running_totals
from markwell.plans import listings as L
from markwell.plans import series as S
from tests.conftest import assert_matches_sql, duck

CASES = [
    (S.group_mean_difference, S.GROUP_MEAN_DIFFERENCE_SQL),
    (S.classify_skew, S.CLASSIFY_SKEW_SQL),
    (S.point_distances, S.POINT_DISTANCES_SQL),
    (S.point_midpoints, S.POINT_MIDPOINTS_SQL),
    (S.midpoint_distances, S.MIDPOINT_DISTANCES_SQL),
    (S.precision_audit, S.PRECISION_AUDIT_SQL),
    (S.scale_by_stddev, S.SCALE_BY_STDDEV_SQL),
    (S.running_fold, S.RUNNING_FOLD_SQL),
    (L.profile_numeric, L.PROFILE_NUMERIC_SQL),
    (L.histograms, L.HISTOGRAMS_SQL),
    (L.correlation_pairs, L.CORRELATION_PAIRS_SQL),
    (L.redundant_features, L.REDUNDANT_FEATURES_SQL),
    (L.label_correlations, L.LABEL_CORRELATIONS_SQL),
    (L.baseline_rmse, L.BASELINE_RMSE_SQL),
    (L.index_categories, L.INDEX_CATEGORIES_SQL),
    (L.one_hot, L.ONE_HOT_SQL),
    (L.assemble_features, L.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_running_totals_against_sorted_cumsum(spark):
    # small made-up values with ties, NULL groups and a hot value
    rows = [("a", 1.0), ("a", 1.0), ("a", 3.0), ("b", 2.0), (None, 5.0), ("a", 1.0), ("b", -1.0)] + [("c", 7.0)] * 50
    df = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    got = running_totals(df, [F.col("g").asc_nulls_first(), F.col("v")], "cum", group_col="g", weight_col="c",
                         partitions=5).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        acc = 0
        for v in sorted({r[1] for r in rows if r[0] == g}):
            acc += sum(1 for r in rows if r[0] == g and r[1] == v)
            expected[(g, v)] = acc
    assert {(r.g, r.v): r.cum for r in got} == expected


def test_profile_numeric_approx_ranks_within_one_percent(spark, sf_dir):
    got = {r.column_name: r for r in L.profile_numeric_approx(spark, sf_dir).collect()}
    con = duck(sf_dir)
    for c in L.LISTING_DOUBLES:
        values = sorted(v for (v,) in con.sql(f"SELECT {c} FROM rental_listings WHERE {c} IS NOT NULL").fetchall())
        n = len(values)
        assert got[c].n == n
        for p, q in ((0.25, got[c].q1), (0.5, got[c].median), (0.75, got[c].q3)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, (c, q)
            target = p * (n - 1)
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n) + 1


def _residuals(spark, base_dir):
    return np.array([r.residual for r in L.ols_residuals(spark, base_dir).collect()])


def test_ols_residuals_agree_with_numpy(spark, sf_dir):
    con = duck(sf_dir)
    feats = L.FEATURE_DOUBLES
    data = np.array(con.sql(f"SELECT {', '.join(feats)}, price, listing_id FROM rental_listings "
                            f"WHERE price IS NOT NULL AND " + " AND ".join(f"{f} IS NOT NULL" for f in feats)
                            + " ORDER BY listing_id").fetchall(), dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, :-2]])
    beta, *_ = np.linalg.lstsq(x, data[:, -2], rcond=None)
    expected = data[:, -2] - x @ beta
    got = {r.listing_id: r.residual for r in L.ols_residuals(spark, sf_dir).collect()}
    ours = np.array([got[int(i)] for i in data[:, -1]])
    assert np.allclose(ours, expected, rtol=1e-6, atol=1e-6 * np.abs(data[:, -2]).max())
    assert abs(ours.sum()) < 1e-6 * np.abs(data[:, -2]).sum()


def _phi(z):
    return 0.5 * math.erfc(-z / math.sqrt(2))


def test_normality_statistics_match_brute_force(spark, sf_dir):
    r = np.sort(_residuals(spark, sf_dir))
    n = len(r)
    m, s = r.mean(), r.std(ddof=1)
    f = np.array([_phi((x - m) / s) for x in r])
    i = np.arange(1, n + 1)
    d = max(np.max(i / n - f), np.max(f - (i - 1) / n))
    lil = L.normality_lilliefors(spark, sf_dir).first()
    assert lil.n == n and math.isclose(lil.statistic, d, rel_tol=1e-9)
    assert math.isclose(lil.critical_value, 0.886 / math.sqrt(n))
    z = (r - m) / s
    logf = np.array([math.log(_phi(v)) for v in z])
    log1f = np.array([math.log(0.5 * math.erfc(v / math.sqrt(2))) for v in z])
    a2 = -n - np.sum((2 * i - 1) * (logf + log1f[::-1])) / n
    ad = L.normality_anderson(spark, sf_dir).first()
    assert ad.n == n and math.isclose(ad.statistic, a2, rel_tol=1e-9)
    assert ad.critical_value == round(0.787 / (1 + 4 / n - 25 / n ** 2), 3)
    assert ad.not_normal == (ad.statistic > ad.critical_value)


def test_hashed_split_is_stable_and_near_target(spark, sf_dir):
    a = {r.listing_id: r.split for r in L.train_test_split(spark, sf_dir).collect()}
    b = {r.listing_id: r.split for r in L.train_test_split(spark, sf_dir).repartition(7).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for v in a.values() if v == "test") / n
    assert abs(share - 0.2) <= max(0.01, 3 / math.sqrt(n))


def test_string_indexer_order_matches_index_table(spark, sf_dir):
    table = {(r.column_name, r.value): r.idx for r in L.index_categories(spark, sf_dir).collect()}
    df = L.with_split(spark, sf_dir)
    model = ML.fit_encoding(df.where(F.col("split") == "train"), ML.CATEGORICAL, L.FEATURE_DOUBLES)
    for col, labels in zip(ML.CATEGORICAL, model.stages[0].labelsArray):
        assert [table[(col, v)] for v in labels] == list(range(len(labels)))


@pytest.mark.parametrize("job", [L.fit_decision_tree, L.fit_random_forest, L.fit_boosted_trees])
def test_models_beat_baseline(spark, sf_dir, job):
    preds = job(spark, sf_dir)
    rows = preds.collect()
    features = {r.listing_id for r in L.assemble_features(spark, sf_dir).where("split = 'test'").collect()}
    assert {r.listing_id for r in rows} == features and len(rows) == len(features)
    assert all(math.isfinite(r.prediction) for r in rows)
    base = L.baseline_rmse(spark, sf_dir).first()
    err = math.sqrt(sum((r.price - r.prediction) ** 2 for r in rows) / len(rows))
    if base.train_rows >= 500:
        assert err < base.baseline_rmse


def test_price_models_feature_importance_and_cv(spark, sf_dir):
    models = {r.algorithm: r for r in L.listing_price_models(spark, sf_dir).collect()}
    assert set(models) == set(ML.ALGORITHMS)
    assert all(r.kept for r in models.values())
    imp = L.feature_importance(spark, sf_dir).collect()
    assert len(imp) == len(ML.CATEGORICAL) + len(L.FEATURE_DOUBLES)
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9 and min(r.importance for r in imp) >= 0
    cv = L.cross_validate(spark, sf_dir).collect()
    assert sorted(r.max_depth for r in cv) == [2, 5, 8]
    assert sum(r.best for r in cv) == 1
    best = [r for r in cv if r.best][0]
    assert best.avg_rmse == min(r.avg_rmse for r in cv) and all(math.isfinite(r.avg_rmse) for r in cv)


def test_record_run_reloads_identically(spark, sf_dir):
    run = L.record_run(spark, sf_dir).first()
    assert run.reload_matches and run.algorithm == "random_forest"
    assert os.path.isdir(run.model_path.replace("file:", ""))
    preds = L.fit_random_forest(spark, sf_dir).collect()
    err = math.sqrt(sum((r.price - r.prediction) ** 2 for r in preds) / len(preds))
    assert math.isclose(run.test_rmse, err, rel_tol=1e-9)


def test_shaped_series_columns(spark, sf_dir):
    df = S.shaped_series(spark, sf_dir)
    rows = df.where("grp = 'a'").orderBy("point_id").collect()
    n = len(rows)
    assert [r.value1 for r in rows] == list(range(1, n + 1))
    assert [r.value2 for r in rows] == list(range(n, 0, -1))
    acc = 2.0
    for r in rows:
        acc = acc + (acc + r.value1) / acc
        assert r.value3 == acc
    assert {r.value5 for r in rows} <= {0, 5, 10, 15, 20}


def test_skew_labels_on_built_rows(spark):
    # made-up columns: right-skewed, left-skewed, symmetric, constant, empty
    rows = [(1.0, 9.0, 1.0, 4.0, None), (2.0, 8.0, 2.0, 4.0, None), (9.0, 1.0, 3.0, 4.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    got = {r.column_name: r.label for r in ST.classify_skew(df, ["a", "b", "c", "d", "e"]).collect()}
    assert got == {"a": "Right Tailed", "b": "Left Tailed", "c": "Evenly Distributed", "d": None, "e": None}
