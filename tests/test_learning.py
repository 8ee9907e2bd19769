"""Copied lines, learned grades, suggested prices, spikes and the choice between raters."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from markwell.operators import evaluation as EV
from markwell.operators.ml import CATEGORICAL, cross_fitted_prices
from markwell.plans import ingest, judging, listings, notebooks
from markwell.sources.tables import read_table
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("job, sql", [(judging.judge_choice, judging.JUDGE_CHOICE_SQL),
                                      (ingest.usage_spikes, ingest.USAGE_SPIKES_SQL)], ids=["judge_choice", "usage_spikes"])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, folder), sql, folder)


def test_copied_code_matches_plain_python(spark, sf_dir):
    lines, owner = defaultdict(set), {}
    for row in notebooks.submissions(spark, sf_dir).where("cells is not null").collect():
        owner[row.submission_id] = row.candidate
        for cell in row.cells:
            if cell.cell_type == "code":
                lines[row.submission_id] |= {"".join(line.lower().split()) for line in cell.source.split("\n")} - {""}
    holders = defaultdict(set)
    for submission, own in lines.items():
        for line in own:
            holders[line].add(owner[submission])
    for limit in (2, 5):
        rare = {line for line, who in holders.items() if 2 <= len(who) <= limit}
        expected = {}
        for a, b in combinations(sorted(lines), 2):
            shared = len(lines[a] & lines[b] & rare)
            if shared and owner[a] != owner[b]:
                expected[a, b] = (shared, shared / min(len(lines[a]), len(lines[b])))
        found = judging.copied_code(spark, sf_dir, limit).collect()
        assert {(r.submission_a, r.submission_b): (r.shared_lines, r.share) for r in found} == expected
        assert len(found) == len(expected) > 0
        assert all("".join(r.example.lower().split()) in lines[r.submission_a] & lines[r.submission_b] & rare for r in found)


def test_learned_grades_agree_with_graders(spark, data_root_dir):
    graded = judging.learned_grades(spark, f"{data_root_dir}/sf0.1").where("human_score is not null")
    right = F.coalesce((F.col("human_score") == F.col("predicted_score")).cast("double"), F.lit(0.0))
    n, share = graded.agg(F.count("*"), F.avg(right)).first()
    assert n >= 500 and share >= 0.9


def test_own_labels_never_reach_a_prediction(spark):
    # made-up answers: candidate a has two equal ones, and the others share one sign
    answers = spark.createDataFrame(
        [(1, "a", ["x", "any"]), (2, "a", ["x", "any"]), (3, "b", ["x", "any"]), (4, "c", ["x", "any"]),
         (5, "d", ["x", "any"]), (6, "e", [None, "any"])], "submission_id long, candidate string, signs array<string>"
    ).selectExpr("*", "'i' AS item_id", "array(0D, 1D, 2D) AS level_scores")

    def predict(own):
        labels = [(1, own), (2, own), (3, 2.0), (4, 2.0), (5, 1.0), (6, 9.0)]
        rows = EV.learned_grades(answers, spark.createDataFrame(labels, "submission_id long, human_score double")
                                 .withColumn("item_id", F.lit("i"))).collect()
        return {r.submission_id: r.predicted_score for r in rows}

    low, none = predict(0.0), predict(None)
    assert low == {1: 2.0, 2: 2.0, 3: 0.0, 4: 0.0, 5: 0.0, 6: 0.0}
    assert none == {1: 2.0, 2: 2.0, 3: 1.0, 4: 1.0, 5: 2.0, 6: 2.0}


def test_suggested_prices_find_entry_errors(spark, sf_dir):
    found = listings.suggested_prices(spark, sf_dir).toPandas()
    error, spread = (found.price - found.suggested_price).abs().median(), (found.price - found.price.median()).abs().median()
    wrong = found.price == 10_000
    assert len(found) == read_table(spark, sf_dir, "rental_listings").count() and (found.suggested_price > 0).all()
    assert error <= 0.75 * spread and found.suspect[wrong].mean() >= 0.9 and found.suspect[~wrong].mean() <= 0.01


def test_a_price_never_reaches_its_own_suggestion(spark, small_dir):
    df = read_table(spark, small_dir, "rental_listings")
    target = df.agg(F.min("listing_id")).first()[0]
    changed = df.withColumn("price", F.when(F.col("listing_id") == target, 1e6).otherwise(F.col("price")))
    price = lambda rows: cross_fitted_prices(rows, CATEGORICAL, ["accommodates", "bedrooms"], "listing_id").where(
        F.col("listing_id") == target).first().suggested_price
    assert price(df) == price(changed)


def test_better_prompt_wins_and_equal_ones_stay_open(spark):
    # made-up scores of three prompts: "good" is right in 80 of 100 submissions, "same" as well, "weak" in 20
    rows = [(item, i, name, float(i % 10 < hits), 1.0) for item, names in
            {"p": {"good": 8, "weak": 2}, "q": {"good": 8, "same": 8, "weak": 2}, "r": {"good": 8}}.items()
            for name, hits in names.items() for i in range(100)]
    ranked = EV.rank_variants(spark.createDataFrame(
        rows, "item_id string, submission_id long, variant string, score double, human_score double")).collect()
    assert {(r.item_id, r.variant): (r.best, r.decided) for r in ranked} == {
        ("p", "good"): (True, True), ("p", "weak"): (False, True), ("q", "good"): (True, False),
        ("q", "same"): (False, False), ("q", "weak"): (False, True), ("r", "good"): (True, True)}
    lead = {(r.item_id, r.variant): (r.lead_low, r.lead_high) for r in ranked}
    assert 0.4 < lead["p", "weak"][0] < 0.6 < lead["p", "weak"][1] < 0.8 and lead["q", "same"] == (0.0, 0.0)
