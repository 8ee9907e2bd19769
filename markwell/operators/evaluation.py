"""Judge evaluation: clean raw judgements, pick current human labels, align the two,
and measure agreement, stability and cost per judge model.

Every de-duplication is a hash aggregate picking one whole row per key with
``max_by``/``min_by`` over an ordering struct (map-side partial aggregation, no
window over a possibly hot key).  The rubric is a small fixed table joined by
broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwell.functions.text import norm_key, ntz_micros, parse_decimal
from markwell.operators.enrich import join_small

BOOTSTRAP_DRAWS = 2000
TASK_KEY = ["submission_id", "item_id", "model", "iteration"]


def _pick(df: DataFrame, keys: list[str], chooser, ordering: Column) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(chooser(F.struct(*others), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def rubric_levels(rubric: DataFrame) -> DataFrame:
    """(item_id, section, scored, level_scores, top_score) per rubric item."""
    return rubric.select(
        "item_id", "section", "scored",
        F.transform("levels", lambda l: l["score"]).alias("level_scores"),
        F.array_max(F.transform("levels", lambda l: l["score"])).alias("top_score"))


def clean_judgements(judgements: DataFrame, rubric: DataFrame) -> DataFrame:
    """One row per grading task (latest ``judged_at``, ties by larger ``judgement_id``),
    with the score parsed, an on-scale flag against the item's levels and a failure flag."""
    keyed = judgements.select("judgement_id", "submission_id", norm_key(F.col("item_id")).alias("item_id"), "model",
                              "iteration", "score_text", "code_snippet", "reasoning", "error", "judged_at")
    latest = _pick(keyed, TASK_KEY, F.max_by, F.struct("judged_at", "judgement_id"))
    scored = latest.withColumn("score", parse_decimal(F.col("score_text")))
    levels = rubric_levels(rubric).select("item_id", "level_scores")
    joined = join_small(scored, levels, "item_id", "left")
    on_scale = F.when(F.col("score").isNotNull() & F.col("level_scores").isNotNull(),
                      F.array_contains("level_scores", F.col("score")))
    return joined.select("judgement_id", "submission_id", "item_id", "model", "iteration", "score",
                         on_scale.alias("on_scale"), F.col("error").isNotNull().alias("failed"),
                         "code_snippet", "reasoning")


def scored_only(clean: DataFrame, rubric: DataFrame) -> DataFrame:
    """Clean judgements of items that have a score scale."""
    scored = rubric.where(F.col("levels").isNotNull()).select("item_id")
    return clean.join(F.broadcast(scored), "item_id", "left_semi")


def current_human_scores(human: DataFrame) -> DataFrame:
    """One label per (submission, item): the latest ``graded_at``, ties by grader ascending."""
    keyed = human.withColumn("item_id", norm_key(F.col("item_id")))
    ordering = F.struct((-ntz_micros(F.col("graded_at"))).alias("t"), F.col("grader"), F.col("human_score"))
    return _pick(keyed, ["submission_id", "item_id"], F.min_by, ordering).select(
        "submission_id", "item_id", "human_score", "grader", "graded_at")


def align_scores(clean_scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer match of judgements and labels on (submission, item); gaps on either side
    stay visible.  Carries ``code_snippet`` and ``reasoning`` for review."""
    j = clean_scored.select("submission_id", "item_id", "model", "iteration", "score", "code_snippet",
                            "reasoning", F.lit(True).alias("has_judgement"))
    h = labels.select("submission_id", "item_id", "human_score", F.lit(True).alias("has_label"))
    joined = j.join(h, ["submission_id", "item_id"], "full_outer")
    return joined.select("submission_id", "item_id", "model", "iteration", "score", "human_score",
                         F.coalesce("has_label", F.lit(False)).alias("has_label"),
                         F.coalesce("has_judgement", F.lit(False)).alias("has_judgement"),
                         "code_snippet", "reasoning")


def score_mismatches(aligned: DataFrame) -> DataFrame:
    """Judgements whose score differs from the label (two NULLs count as equal)."""
    both = aligned.where(F.col("has_label") & F.col("has_judgement"))
    return both.where(~F.col("score").eqNullSafe(F.col("human_score"))).select(
        "submission_id", "item_id", "model", "iteration", F.col("score").alias("predicted_score"),
        "human_score", "code_snippet", "reasoning")


def _pairs_with_section(aligned: DataFrame, rubric: DataFrame) -> DataFrame:
    pairs = aligned.where(F.col("score").isNotNull() & F.col("human_score").isNotNull())
    return join_small(pairs, rubric.select("item_id", "section"), "item_id", "inner")


def exact_match_rate(aligned: DataFrame, rubric: DataFrame) -> DataFrame:
    pairs = _pairs_with_section(aligned, rubric)
    return (pairs.groupBy("model", "section")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("score") == F.col("human_score")).alias("matches"))
            .withColumn("match_rate", F.col("matches") / F.col("pairs")))


def score_rmse(aligned: DataFrame, rubric: DataFrame) -> DataFrame:
    pairs = _pairs_with_section(aligned, rubric)
    diff = F.col("score") - F.col("human_score")
    return pairs.groupBy("model", "section").agg(
        F.count(F.lit(1)).alias("pairs"), F.sqrt(F.avg(diff * diff)).alias("rmse"))


def repeat_consistency(clean_scored: DataFrame) -> DataFrame:
    """Per (submission, item, model): how many runs, how many scored, how many distinct
    scores, their range and most frequent value, and whether all runs agree."""
    s = F.col("score")
    out = clean_scored.groupBy("submission_id", "item_id", "model").agg(
        F.count(F.lit(1)).alias("runs"), F.count(s).alias("scored_runs"),
        F.count_distinct(s).alias("distinct_scores"), F.min(s).alias("min_score"), F.max(s).alias("max_score"),
        F.mode(s, deterministic=True).alias("modal_score"))
    return out.withColumn("consistent", (F.col("distinct_scores") <= 1) & (F.col("scored_runs") == F.col("runs")))


def compare_judges(judgements: DataFrame, clean_scored: DataFrame, aligned: DataFrame, rubric: DataFrame) -> DataFrame:
    """Per model: task volume, failures, off-scale scores, mean call time (raw rows,
    retries included) and agreement with labels."""
    volume = clean_scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("failed")).alias("failed"),
        F.count_if(~F.col("on_scale")).alias("off_scale"))
    scored_items = rubric.where(F.col("levels").isNotNull()).select("item_id")
    raw = judgements.withColumn("item_id", norm_key(F.col("item_id"))).join(F.broadcast(scored_items), "item_id",
                                                                            "left_semi")
    speed = raw.groupBy("model").agg(F.avg("elapsed_s").alias("mean_elapsed_s"))
    pairs = aligned.where(F.col("score").isNotNull() & F.col("human_score").isNotNull())
    diff = F.col("score") - F.col("human_score")
    agree = pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg((F.col("score") == F.col("human_score")).cast("double")).alias("match_rate"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"))
    return (volume.join(speed, "model", "left").join(agree, "model", "left")
            .select("model", "tasks", "failed", "off_scale", "mean_elapsed_s",
                    F.coalesce("pairs", F.lit(0)).alias("pairs"), "match_rate", "rmse"))


def target_scores(rubric: DataFrame) -> DataFrame:
    """(item_id, score) for every scored item at its top level and at 0."""
    levels = rubric_levels(rubric.where(F.col("levels").isNotNull()))
    return levels.select("item_id", F.explode(F.array(F.col("top_score"), F.lit(0.0))).alias("score")).distinct()


def match_target_scores(clean: DataFrame, targets: DataFrame) -> DataFrame:
    """Judgements whose (item, score) is a listed target; repeated targets add nothing."""
    listed = targets.select("item_id", F.col("score").cast("double").alias("score")).distinct()
    hit = join_small(clean.where(F.col("score").isNotNull()), listed, ["item_id", "score"], "left_semi")
    return hit.select("judgement_id", "submission_id", "item_id", "model", "iteration", "score", "code_snippet")


def add_evidence_check(rows: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add ``evidence_ok`` and ``final_score`` to judged rows (``submission_id``,
    ``score``, ``code_snippet``): the snippet has a non-blank line and every non-blank
    line (spaces trimmed) occurs verbatim in the submission's full context; the final
    score is the score when the evidence holds or the score is 0, else 0."""
    joined = rows.join(contexts.select("submission_id", F.col("full_context").alias("_ctx")), "submission_id", "left")
    lines = F.filter(F.transform(F.split(F.coalesce(F.col("code_snippet"), F.lit("")), "\n"), lambda l: F.trim(l)),
                     lambda l: l != "")
    ok = (F.size(lines) > 0) & F.col("_ctx").isNotNull() & F.forall(lines, lambda l: F.contains(F.col("_ctx"), l))
    ok = F.coalesce(ok, F.lit(False))
    final = F.when(F.col("score").isNull(), F.lit(None).cast("double")).when(
        ok | (F.col("score") == 0), F.col("score")).otherwise(F.lit(0.0))
    return joined.withColumn("evidence_ok", ok).withColumn("final_score", final).drop("_ctx")


def verify_evidence(clean_scored: DataFrame, contexts: DataFrame) -> DataFrame:
    """Evidence check of every scored judgement with a non-NULL score."""
    rows = add_evidence_check(clean_scored.where(F.col("score").isNotNull()), contexts)
    return rows.select("judgement_id", "submission_id", "item_id", "evidence_ok", "final_score")


def few_shot_bank(clean_scored: DataFrame, labels: DataFrame, targets: DataFrame, contexts: DataFrame) -> DataFrame:
    """Per item and target score, the agreeing, evidence-backed judgement with the
    smallest (submission_id, model, iteration); at most one row per (item, score)."""
    cand = (add_evidence_check(clean_scored.where(F.col("score").isNotNull()), contexts).where(F.col("evidence_ok"))
            .join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"])
            .where(F.col("final_score") == F.col("human_score"))
            .withColumn("score", F.col("final_score")))
    wanted = join_small(cand, targets.select("item_id", "score"), ["item_id", "score"], "left_semi")
    picked = _pick(wanted.select("item_id", "score", "submission_id", "model", "iteration", "code_snippet"),
                   ["item_id", "score"], F.min_by, F.struct("submission_id", "model", "iteration"))
    return picked.join(contexts.select("submission_id", F.col("code_context").alias("context")),
                       "submission_id", "left").select(
        "item_id", "score", "submission_id", "model", "iteration", "code_snippet", "context")


def training_set(clean_scored: DataFrame, members: DataFrame, contexts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every successful scored judgement with candidate, section, code context and the
    current human label (NULL when unlabelled); submissions without context drop out."""
    ok = clean_scored.where(F.col("score").isNotNull() & ~F.col("failed"))
    who = members.select("submission_id", "candidate", norm_key(F.col("section")).alias("section"))
    return (ok.join(who, "submission_id")
            .join(contexts.select("submission_id", F.col("code_context").alias("context")), "submission_id")
            .join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"], "left")
            .select("submission_id", "candidate", "section", "item_id", "model", "iteration", "score",
                    "code_snippet", "reasoning", "context", "human_score"))


def grading_cost(judgements: DataFrame, rubric: DataFrame) -> DataFrame:
    """Per judge model and section: calls made (raw rows, retries included), failed calls,
    retries (calls beyond the first per task), and total and mean call seconds."""
    raw = judgements.withColumn("item_id", norm_key(F.col("item_id")))
    per_task = raw.groupBy("submission_id", "item_id", "model", "iteration").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.sum("elapsed_s").alias("seconds"))
    with_section = join_small(per_task, rubric.select("item_id", "section"), "item_id", "inner")
    return with_section.groupBy("model", "section").agg(
        F.sum("calls").alias("calls"), F.sum("failed").alias("failed"),
        F.sum(F.col("calls") - 1).alias("retries"), F.sum("seconds").alias("total_seconds"),
        (F.sum("seconds") / F.sum("calls")).alias("mean_seconds"))


def label_drift(human: DataFrame, labels: DataFrame) -> DataFrame:
    """Per grader and month of grading: labels given, their mean score, and the share of
    them that are still the current label of their (submission, item)."""
    keyed = human.withColumn("item_id", norm_key(F.col("item_id")))
    current = labels.select(F.col("submission_id").alias("_s"), F.col("item_id").alias("_i"),
                            F.col("grader").alias("_g"), F.col("graded_at").alias("_t"), F.lit(True).alias("_current"))
    joined = keyed.join(current, (F.col("submission_id") == F.col("_s")) & (F.col("item_id") == F.col("_i"))
                        & (F.col("grader") == F.col("_g")) & (F.col("graded_at") == F.col("_t")), "left")
    return joined.groupBy("grader", F.date_format("graded_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("labels"), F.avg("human_score").alias("mean_score"),
        F.avg(F.coalesce(F.col("_current"), F.lit(False)).cast("double")).alias("current_share"))


def judge_calibration(aligned: DataFrame) -> DataFrame:
    """Confusion of judge scores against human labels per model and item: one row per
    (model, item, judge score, human score) with the number of pairs and the pair's share
    of that human level's pairs."""
    pairs = aligned.where(F.col("score").isNotNull() & F.col("human_score").isNotNull())
    cells = pairs.groupBy("model", "item_id", F.col("score").alias("judge_score"), "human_score").agg(
        F.count(F.lit(1)).alias("pairs"))
    level_totals = pairs.groupBy("model", "item_id", "human_score").agg(F.count(F.lit(1)).alias("_level_pairs"))
    return (cells.join(level_totals, ["model", "item_id", "human_score"])
            .select("model", "item_id", "judge_score", "human_score", "pairs",
                    (F.col("pairs") / F.col("_level_pairs")).alias("share_of_level")))


def grader_consistency(human: DataFrame, labels: DataFrame) -> DataFrame:
    """Per grader, over (submission, item) keys that were graded more than once: labels
    given, how many equal the key's current label, and that share.  Each label is
    compared with its key's current label (one row per label, no pairs of graders)."""
    keyed = human.withColumn("item_id", norm_key(F.col("item_id")))
    regraded = keyed.groupBy("submission_id", "item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    current = labels.select(F.col("submission_id").alias("_s"), F.col("item_id").alias("_i"),
                            F.col("human_score").alias("_current"))
    rows = (keyed.join(regraded.select("submission_id", "item_id"), ["submission_id", "item_id"], "left_semi")
            .join(current, (F.col("submission_id") == F.col("_s")) & (F.col("item_id") == F.col("_i"))))
    same = F.col("human_score").eqNullSafe(F.col("_current"))
    return rows.groupBy("grader").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(same).alias("equal_to_current"),
        F.avg(same.cast("double")).alias("consistency"))


def submission_items(roster: DataFrame, rubric: DataFrame) -> DataFrame:
    """One row per submission and scored item of its section, with the item's ``top_score``."""
    items = rubric_levels(rubric.where(F.col("levels").isNotNull())).select(
        norm_key(F.col("item_id")).alias("item_id"), norm_key(F.col("section")).alias("section"), "top_score")
    who = roster.select("submission_id", "candidate", norm_key(F.col("section")).alias("section"))
    return join_small(who, items, "section")


def usable_scores(clean: DataFrame, contexts: DataFrame) -> DataFrame:
    """Per submission and item, the on-scale scores left after the evidence check, over all
    judges and repeats: their number, range and most frequent value (ties to the smallest)."""
    final = F.col("final_score")
    return add_evidence_check(clean.where("on_scale"), contexts).groupBy("submission_id", "item_id").agg(
        F.count(final).alias("usable_scores"), F.min(final).alias("min_score"), F.max(final).alias("max_score"),
        F.mode(final, deterministic=True).alias("agreed_score"))


def _graded_items(items: DataFrame, labels: DataFrame, usable: DataFrame) -> DataFrame:
    key = ["submission_id", "item_id"]
    return items.join(labels.select(*key, "human_score"), key, "left").join(usable, key, "left")


def final_grades(items: DataFrame, labels: DataFrame, usable: DataFrame) -> DataFrame:
    """Grade of each submission: human labels first, then what the judges agree on; items
    with neither stay open and add nothing."""
    human, judged = F.col("human_score").isNotNull(), F.col("agreed_score").isNotNull()
    grade = F.coalesce("human_score", "agreed_score", F.lit(0.0))
    return _graded_items(items, labels, usable).groupBy("submission_id", "candidate", "section").agg(
        F.sum(grade).alias("score"), F.sum("top_score").alias("max_score"), F.count_if(human).alias("human_items"),
        F.count_if(~human & judged).alias("judge_items"), F.count_if(~human & ~judged).alias("open_items"))


def review_queue(items: DataFrame, labels: DataFrame, usable: DataFrame) -> DataFrame:
    """Unlabelled items on which the judges disagree or gave no usable score; ``spread`` is
    the range of their scores as a share of the item's highest level."""
    unsettled = F.col("usable_scores").isNull() | (F.col("min_score") < F.col("max_score"))
    return _graded_items(items, labels, usable).where(F.col("human_score").isNull() & unsettled).select(
        "submission_id", "item_id", F.coalesce("usable_scores", F.lit(0)).alias("usable_scores"), "min_score",
        "max_score", F.try_divide(F.col("max_score") - F.col("min_score"), F.col("top_score")).alias("spread"))


def item_difficulty(rubric: DataFrame, labels: DataFrame, clean: DataFrame) -> DataFrame:
    """Per item, human level and judge model: how many labelled submissions reach the level,
    and the judge's mean absolute error on the item."""
    given = labels.where(F.col("human_score").isNotNull()).select("submission_id", "item_id", "human_score")
    listed = rubric_levels(rubric.where(F.col("levels").isNotNull())).select(
        norm_key(F.col("item_id")).alias("item_id"), F.explode("level_scores").alias("human_score"))
    at_level = given.groupBy("item_id", "human_score").agg(F.count("*").alias("at_level"))
    levels = (listed.withColumn("at_level", F.lit(0).cast("long"))
              .unionByName(at_level.join(listed.select("item_id").distinct(), "item_id", "left_semi"))
              .groupBy("item_id", "human_score").agg(F.sum("at_level").alias("at_level")))
    labelled = levels.groupBy("item_id").agg(F.sum("at_level").alias("labelled"))
    models = clean.agg(F.collect_set("model")).scalar()
    grid = levels.join(labelled, "item_id").withColumn("_models", models).withColumn("model", F.explode("_models"))
    errors = (clean.where(F.col("score").isNotNull()).join(given, ["submission_id", "item_id"])
              .groupBy("item_id", "model").agg(
                  F.count("*").alias("pairs"), F.avg(F.abs(F.col("score") - F.col("human_score"))).alias("mean_abs_error")))
    return grid.join(errors, ["item_id", "model"], "left").select(
        "item_id", "human_score", "model", "labelled", F.try_divide("at_level", "labelled").alias("share"),
        F.coalesce("pairs", F.lit(0)).alias("pairs"), "mean_abs_error")


def paired_differences(agreement: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Differences in ``agreement`` between every two raters of the same thing.

    ``keys`` name the thing.  One row per key and pair of values of ``name``, the smaller by
    code point as ``first``: ``difference`` is its agreement minus that of ``second``.  A key
    collects one value per rater, of which there are few.
    """
    rated = agreement.groupBy(*keys).agg(F.collect_list(F.struct(F.col(name).alias("who"), "agreement")).alias("_by"))
    pairs = F.flatten(F.transform("_by", lambda a: F.transform(
        F.filter("_by", lambda b: a["who"] < b["who"]), lambda b: F.struct(
            a["who"].alias("first"), b["who"].alias("second"), (a["agreement"] - b["agreement"]).alias("difference")))))
    return rated.select(*keys, F.inline(pairs))


def judge_choice(aligned: DataFrame, rubric: DataFrame) -> DataFrame:
    """Per section and two judge models, how much more often the first agrees with the human
    graders, with a 95% interval over submissions.

    ``better`` names a model only where the interval leaves out 0.  Repeats are averaged per
    item and items per submission, so every submission weighs the same.
    """
    same = (F.col("score") == F.col("human_score")).cast("double")
    agreement = (_pairs_with_section(aligned, rubric).groupBy("section", "submission_id", "item_id", "model")
                 .agg(F.avg(same).alias("agreement")))
    per_submission = (paired_differences(agreement, ["section", "submission_id", "item_id"], "model")
                      .groupBy("section", F.col("first").alias("model_a"), F.col("second").alias("model_b"), "submission_id")
                      .agg(F.avg("difference").alias("d")))
    exact = lambda c: F.when(F.abs(c) < 1e-12, 0.0).otherwise(c)  # rounding must not make a winner
    mean, margin = F.col("_mean"), F.col("_margin")
    return (per_submission.groupBy("section", "model_a", "model_b")
            .agg(F.count(F.lit(1)).alias("submissions"), F.avg("d").alias("_mean"),
                 (1.96 * F.stddev_samp("d") / F.sqrt(F.count(F.lit(1)))).alias("_margin"))
            .select("section", "model_a", "model_b", "submissions", exact(mean).alias("difference"),
                    exact(mean - margin).alias("low"), exact(mean + margin).alias("high"))
            .withColumn("better", F.when(F.col("low") > 0, F.col("model_a")).when(F.col("high") < 0, F.col("model_b"))))


def learned_grades(answers: DataFrame, labels: DataFrame, min_votes: int = 3) -> DataFrame:
    """Predict the score of every row of ``answers`` from the labels of other candidates.

    ``answers`` has ``submission_id``, ``candidate``, ``item_id``, ``level_scores`` and
    ``signs``: descriptions of the answer, the most exact first and one that fits all answers
    last; NULL signs are skipped.  The first sign that ``min_votes`` labelled answers of other
    candidates share decides by their most frequent score, ties to the lower one; the last
    sign needs one.  A candidate's own labels are taken out of the counts, so they never
    reach the candidate's predictions.  ``predicted_score`` is NULL without any label of others.
    """
    signed = answers.select("submission_id", "candidate", "item_id", "level_scores", (F.size("signs") - 1).alias("_last"),
                            F.posexplode("signs").alias("_at", "_sign")).where(F.col("_sign").isNotNull())
    key, score = ["item_id", "_at", "_sign"], F.col("human_score")
    own = (signed.join(labels.where(score.isNotNull()).select("submission_id", "item_id", "human_score"),
                       ["submission_id", "item_id"])
           .where(F.array_contains("level_scores", score))
           .groupBy(*key, "candidate", "human_score").agg(F.count(F.lit(1)).alias("n")))
    counted = lambda df, by, name: df.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("human_score", "n"))).alias(name))
    votes = counted(own.groupBy(*key, "human_score").agg(F.sum("n").alias("n")), key, "_all")
    met = signed.join(votes, key).join(counted(own, [*key, "candidate"], "_own"), [*key, "candidate"], "left")
    others = F.transform(F.map_entries("_all"), lambda e: F.struct(
        (e["value"] - F.coalesce(F.try_element_at("_own", e["key"]), F.lit(0))).alias("n"), (-e["key"]).alias("less")))
    total = F.aggregate("_others", F.lit(0).cast("long"), lambda a, e: a + e["n"])
    enough = total >= F.when(F.col("_at") == F.col("_last"), 1).otherwise(min_votes)
    best = (met.withColumn("_others", others).where(enough).groupBy("submission_id", "item_id")
            .agg(F.min_by(F.array_max("_others")["less"], "_at").alias("_less")))
    return (answers.select("submission_id", "item_id").join(best, ["submission_id", "item_id"], "left")
            .join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"], "left")
            .select("submission_id", "item_id", "human_score", (F.lit(0.0) - F.col("_less")).alias("predicted_score")))


def _match_interval(wins: pd.Series, losses: pd.Series, pairs: pd.Series) -> pd.DataFrame:
    """95% bootstrap interval of (wins - losses) / pairs, one row at a time.

    A paired difference of match or no match is 1, 0 or -1, so drawing submissions again is
    the same as drawing these three counts."""
    rows = []
    for won, lost, n in zip(wins, losses, pairs):
        drawn = np.random.default_rng(0).multinomial(n, [won / n, lost / n, (n - won - lost) / n], BOOTSTRAP_DRAWS)
        rows.append(np.quantile((drawn[:, 0] - drawn[:, 1]) / n, [0.025, 0.975]))
    return pd.DataFrame(rows, columns=["low", "high"])


def rank_variants(pairs: DataFrame) -> DataFrame:
    """Rate prompt variants per item on labelled submissions, and say whether the best is settled.

    ``pairs`` has ``item_id``, ``submission_id``, ``variant``, ``score`` and ``human_score``, one
    row per variant that judged the submission.  ``best`` has the highest match rate, ties by
    lower RMSE, then name.  ``lead_low`` and ``lead_high`` bound the best variant's lead over
    each other one on the same submissions (bootstrap, 95%).  ``decided`` is true where that
    lead is above 0; for the best itself, where it leads all others.
    """
    diff, match = F.col("score") - F.col("human_score"), F.coalesce((F.col("score") == F.col("human_score")).cast("double"), F.lit(0.0))
    rated = pairs.groupBy("item_id", "variant").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(match).alias("match_rate"), F.sqrt(F.avg(diff * diff)).alias("rmse"))
    item = Window.partitionBy("item_id")
    order = [F.col("match_rate").desc(), F.col("rmse").asc_nulls_last(), F.col("variant")]
    ranked = (rated.withColumn("best", F.row_number().over(item.orderBy(*order)) == 1)
              .withColumn("_leader", F.first("variant").over(item.orderBy(*order))))
    met = paired_differences(pairs.select("item_id", "submission_id", "variant", match.alias("agreement")),
                             ["item_id", "submission_id"], "variant").groupBy("item_id", "first", "second").agg(
        F.count_if(F.col("difference") > 0).alias("up"), F.count_if(F.col("difference") < 0).alias("down"),
        F.count(F.lit(1)).alias("n"))
    either = met.select("item_id", F.inline(F.array(
        F.struct(F.col("first").alias("_leader"), F.col("second").alias("variant"), F.col("up").alias("wins"), F.col("down").alias("losses"), "n"),
        F.struct(F.col("second").alias("_leader"), F.col("first").alias("variant"), F.col("down").alias("wins"), F.col("up").alias("losses"), "n"))))
    interval = F.pandas_udf(_match_interval, "low double, high double")
    leads = (either.join(ranked.select("item_id", "_leader", "variant"), ["item_id", "_leader", "variant"])
             .select("item_id", "variant", interval("wins", "losses", "n").alias("_lead")))
    ahead = F.coalesce(F.col("_lead.low") > 0, F.lit(False))
    return ranked.join(leads, ["item_id", "variant"], "left").select(
        "item_id", "variant", "pairs", "match_rate", "rmse", "best", F.col("_lead.low").alias("lead_low"),
        F.col("_lead.high").alias("lead_high"),
        F.when(F.col("best"), F.bool_and(F.col("best") | ahead).over(item)).otherwise(ahead).alias("decided"))
