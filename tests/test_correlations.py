"""Pairwise correlations against a direct computation on columns that are hard to sum."""

import math

import numpy as np
import pytest

from markwell.operators.stats import co_moments, correlation_pairs, merge_co_moments

COLUMNS = ["plain", "linked", "far", "holes", "constant", "once", "wild", "nothing"]


def make_rows(n=5000):
    draw = np.random.default_rng(4)
    plain = draw.normal(0, 1, n)
    far = 1e9 + plain + draw.normal(0, 1, n)  # varies little around a large mean
    rows = []
    for i in range(n):
        # "once" differs only where "holes" is NULL, so it is constant for that pair
        rows.append((float(plain[i]), float(3 * plain[i] + draw.normal()), float(far[i]), None if i % 3 else float(plain[i] ** 2),
                     7.1, 0.1 if i % 3 == 0 else float(i), float("nan") if i == 17 else float(i), None))
    return rows


def direct(a, b):
    both = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
    if len(both) < 2 or len({x for x, _ in both}) == 1 or len({y for _, y in both}) == 1:
        return len(both), None
    x, y = (np.array(v, dtype=np.longdouble) for v in zip(*both))
    x, y = x - x.mean(), y - y.mean()
    return len(both), float(abs((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum())))


def test_pairs_match_a_direct_computation(spark):
    rows = make_rows()
    columns = list(zip(*rows))
    got = {(r.col_a, r.col_b): r for r in correlation_pairs(
        spark.createDataFrame(rows, ", ".join(f"{c} double" for c in COLUMNS)).repartition(7), COLUMNS).collect()}
    assert len(got) == 28
    for i, a in enumerate(COLUMNS):
        for j in range(i + 1, len(COLUMNS)):
            n, expected = direct(columns[i], columns[j])
            r = got[a, COLUMNS[j]]
            assert (r.n, r.pos_a) == (n, i)
            if expected is None or math.isnan(expected):
                assert r.abs_corr is None if expected is None else math.isnan(r.abs_corr), (a, COLUMNS[j])
            else:
                assert r.abs_corr == pytest.approx(expected, rel=1e-9, abs=1e-9), (a, COLUMNS[j])


def test_parts_merge_to_the_whole():
    draw = np.random.default_rng(1)
    values, known = draw.normal(1e6, 1, (1000, 4)), draw.random((1000, 4)) < 0.7
    parts = [co_moments(values[a:b], known[a:b]) for a, b in [(0, 1), (1, 400), (400, 400), (400, 1000)]]
    merged, whole = merge_co_moments(np.stack(parts)), co_moments(values, known)
    assert merged[1] + merged[3] == pytest.approx(whole[1] + whole[3], rel=1e-12)
    assert merged[[0, *range(5, 13)]] == pytest.approx(whole[[0, *range(5, 13)]], rel=1e-9)


def test_an_empty_table_has_no_correlation(spark):
    empty = spark.createDataFrame([], "a double, b double")
    assert [(r.n, r.abs_corr) for r in correlation_pairs(empty, ["a", "b"]).collect()] in ([(0, None)], [])
