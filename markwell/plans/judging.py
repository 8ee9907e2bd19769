"""Judge-evaluation and curation jobs over ``judgements``, ``human_scores`` and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.functions.text import norm_key
from markwell.operators import evaluation as EV
from markwell.operators import rubric_rules as RR
from markwell.operators.copying import code_lines, shared_rare_lines
from markwell.operators.enrich import join_small
from markwell.operators.ranking import one_row_per_key
from markwell.plans.notebooks import submissions
from markwell.session import fresh_dir
from markwell.sources import catalog as CAT
from markwell.sources import notebooks as NB
from markwell.sources.tables import read_table


def _rubric(spark, base_dir):
    return read_table(spark, base_dir, "rubric_items")


def _clean(spark, base_dir):
    return EV.clean_judgements(read_table(spark, base_dir, "judgements"), _rubric(spark, base_dir))


def _clean_scored(spark, base_dir):
    return EV.scored_only(_clean(spark, base_dir), _rubric(spark, base_dir))


def _labels(spark, base_dir):
    return EV.current_human_scores(read_table(spark, base_dir, "human_scores"))


def _aligned(spark, base_dir):
    return EV.align_scores(_clean_scored(spark, base_dir), _labels(spark, base_dir))


def _contexts(spark, base_dir):
    return NB.contexts(submissions(spark, base_dir))


def clean_judgements(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir)


_CLEAN_CTE = r"""
j AS (SELECT *, lower(trim(item_id)) AS item_norm FROM judgements),
latest AS (SELECT * FROM j QUALIFY row_number() OVER (
             PARTITION BY submission_id, item_norm, model, iteration
             ORDER BY judged_at DESC, judgement_id DESC) = 1),
clean AS (
  SELECT l.judgement_id, l.submission_id, l.item_norm AS item_id, l.model, l.iteration,
         CASE WHEN regexp_full_match(trim(l.score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(l.score_text) AS DOUBLE) END AS score,
         l.error IS NOT NULL AS failed, l.code_snippet, l.reasoning, l.elapsed_s,
         r.levels
  FROM latest l LEFT JOIN rubric_items r ON r.item_id = l.item_norm),
clean_flagged AS (
  SELECT *, CASE WHEN score IS NULL OR levels IS NULL THEN NULL
                 ELSE list_contains(list_transform(levels, lambda v: v.score), score) END AS on_scale
  FROM clean),
scored AS (SELECT * FROM clean_flagged WHERE levels IS NOT NULL),
human AS (
  SELECT submission_id, lower(trim(item_id)) AS item_id, human_score, grader, graded_at FROM human_scores
  QUALIFY row_number() OVER (PARTITION BY submission_id, lower(trim(item_id))
                             ORDER BY graded_at DESC, grader ASC, human_score ASC NULLS FIRST) = 1),
aligned AS (
  SELECT coalesce(s.submission_id, h.submission_id) AS submission_id, coalesce(s.item_id, h.item_id) AS item_id,
         s.model, s.iteration, s.score, h.human_score,
         h.submission_id IS NOT NULL AS has_label, s.submission_id IS NOT NULL AS has_judgement,
         s.code_snippet, s.reasoning
  FROM scored s FULL OUTER JOIN human h ON s.submission_id = h.submission_id AND s.item_id = h.item_id)
"""

CLEAN_JUDGEMENTS_SQL = "WITH " + _CLEAN_CTE + """
SELECT judgement_id, submission_id, item_id, model, iteration, score, on_scale, failed, code_snippet, reasoning
FROM clean_flagged
"""


def current_human_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _labels(spark, base_dir)


CURRENT_HUMAN_SCORES_SQL = "WITH " + _CLEAN_CTE + "SELECT * FROM human"


def align_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _aligned(spark, base_dir).drop("code_snippet", "reasoning")


ALIGN_SCORES_SQL = "WITH " + _CLEAN_CTE + """
SELECT submission_id, item_id, model, iteration, score, human_score, has_label, has_judgement FROM aligned
"""


def score_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mismatching judgements, saved as a Parquet table for review and read back."""
    path = fresh_dir(spark, "score_mismatches")
    EV.score_mismatches(_aligned(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SCORE_MISMATCHES_SQL = "WITH " + _CLEAN_CTE + """
SELECT submission_id, item_id, model, iteration, score AS predicted_score, human_score, code_snippet, reasoning
FROM aligned WHERE has_label AND has_judgement AND score IS DISTINCT FROM human_score
"""


def exact_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.exact_match_rate(_aligned(spark, base_dir), _rubric(spark, base_dir))


EXACT_MATCH_RATE_SQL = "WITH " + _CLEAN_CTE + """
SELECT a.model, r.section, count(*) AS pairs, count(*) FILTER (WHERE a.score = a.human_score) AS matches,
       (count(*) FILTER (WHERE a.score = a.human_score)) / count(*) AS match_rate
FROM aligned a JOIN rubric_items r ON r.item_id = a.item_id
WHERE a.score IS NOT NULL AND a.human_score IS NOT NULL
GROUP BY 1, 2
"""


def score_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.score_rmse(_aligned(spark, base_dir), _rubric(spark, base_dir))


SCORE_RMSE_SQL = "WITH " + _CLEAN_CTE + """
SELECT a.model, r.section, count(*) AS pairs, sqrt(avg((a.score - a.human_score) * (a.score - a.human_score))) AS rmse
FROM aligned a JOIN rubric_items r ON r.item_id = a.item_id
WHERE a.score IS NOT NULL AND a.human_score IS NOT NULL
GROUP BY 1, 2
"""


def repeat_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.repeat_consistency(_clean_scored(spark, base_dir))


REPEAT_CONSISTENCY_SQL = "WITH " + _CLEAN_CTE + """,
modes AS (
  SELECT submission_id, item_id, model, score AS modal_score FROM (
    SELECT submission_id, item_id, model, score, count(*) AS c FROM scored WHERE score IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY submission_id, item_id, model ORDER BY c DESC, score ASC) = 1)
SELECT s.submission_id, s.item_id, s.model, count(*) AS runs, count(s.score) AS scored_runs,
       count(DISTINCT s.score) AS distinct_scores, min(s.score) AS min_score, max(s.score) AS max_score,
       any_value(m.modal_score) AS modal_score,
       count(DISTINCT s.score) <= 1 AND count(s.score) = count(*) AS consistent
FROM scored s LEFT JOIN modes m ON s.submission_id = m.submission_id AND s.item_id = m.item_id AND s.model = m.model
GROUP BY 1, 2, 3
"""


def compare_judges(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.compare_judges(read_table(spark, base_dir, "judgements"), _clean_scored(spark, base_dir),
                             _aligned(spark, base_dir), _rubric(spark, base_dir))


COMPARE_JUDGES_SQL = "WITH " + _CLEAN_CTE + """,
vol AS (SELECT model, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed,
               count(*) FILTER (WHERE NOT on_scale) AS off_scale FROM scored GROUP BY 1),
speed AS (SELECT j.model, avg(j.elapsed_s) AS mean_elapsed_s FROM judgements j
          WHERE lower(trim(j.item_id)) IN (SELECT item_id FROM rubric_items WHERE levels IS NOT NULL) GROUP BY 1),
agree AS (SELECT model, count(*) AS pairs, avg(CASE WHEN score = human_score THEN 1.0 ELSE 0.0 END) AS match_rate,
                 sqrt(avg((score - human_score) * (score - human_score))) AS rmse
          FROM aligned WHERE score IS NOT NULL AND human_score IS NOT NULL GROUP BY 1)
SELECT v.model, v.tasks, v.failed, v.off_scale, s.mean_elapsed_s, coalesce(a.pairs, 0) AS pairs, a.match_rate, a.rmse
FROM vol v LEFT JOIN speed s ON v.model = s.model LEFT JOIN agree a ON v.model = a.model
"""


def match_target_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.match_target_scores(_clean(spark, base_dir), EV.target_scores(_rubric(spark, base_dir)))


MATCH_TARGET_SCORES_SQL = "WITH " + _CLEAN_CTE + """,
targets AS (
  SELECT DISTINCT item_id, unnest([list_max(list_transform(levels, lambda v: v.score)), 0.0]) AS score
  FROM rubric_items WHERE levels IS NOT NULL)
SELECT judgement_id, submission_id, item_id, model, iteration, score, code_snippet
FROM clean_flagged c WHERE EXISTS (SELECT 1 FROM targets t WHERE t.item_id = c.item_id AND t.score = c.score)
"""


def verify_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.verify_evidence(_clean_scored(spark, base_dir), _contexts(spark, base_dir))


def few_shot_bank(spark: SparkSession, base_dir: str, table: str = "markwell_few_shot_bank") -> DataFrame:
    """Curate the bank and replace its catalog table; returns the table read back."""
    rubric = _rubric(spark, base_dir)
    clean = _clean_scored(spark, base_dir)
    contexts = _contexts(spark, base_dir)
    bank = EV.few_shot_bank(clean, _labels(spark, base_dir), EV.target_scores(rubric), contexts)
    return CAT.replace_table(bank, table)


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.training_set(_clean_scored(spark, base_dir), read_table(spark, base_dir, "roster"),
                           _contexts(spark, base_dir), _labels(spark, base_dir))


def training_set(spark: SparkSession, base_dir: str, table: str = "markwell_training_set") -> DataFrame:
    """Append this run's training rows to the catalog table (widening it when new
    columns arrive, replacing earlier rows of every submission on the roster)."""
    rows, roster = training_rows(spark, base_dir), read_table(spark, base_dir, "roster")
    written = CAT.append_evolving(rows, table, replace_keys=["submission_id"], covered=roster)
    return written.join(roster, "submission_id", "left_semi").select(*rows.columns)


def training_pairs(spark: SparkSession, base_dir: str, section: str = "sql", item_id: str = "sql_4") -> DataFrame:
    rows = training_rows(spark, base_dir)
    return rows.where((F.col("section") == section) & (F.col("item_id") == item_id)).select(
        "submission_id", "model", "iteration", "code_snippet", "score")


def reduced_training_table(spark: SparkSession, base_dir: str, table: str = "markwell_training_reduced") -> DataFrame:
    """Materialise distinct (score, snippet, candidate, section) rows as a table, then
    rewrite that table in place with one row per (candidate, section)."""
    view = f"{table}__source"
    training_rows(spark, base_dir).createOrReplaceTempView(view)
    CAT.create_table_as(spark, table, f"SELECT DISTINCT score, code_snippet, candidate, section FROM {view}")
    reduced = CAT.rewrite_table(spark, table, lambda df: one_row_per_key(
        df, ["candidate", "section"], [-F.col("score"), F.col("code_snippet")]))
    return reduced.select("candidate", "section", "score", "code_snippet")


def grading_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.grading_cost(read_table(spark, base_dir, "judgements"), _rubric(spark, base_dir))


GRADING_COST_SQL = """
WITH t AS (
  SELECT submission_id, lower(trim(item_id)) AS item_id, model, iteration, count(*) AS calls,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed, sum(elapsed_s) AS seconds
  FROM judgements GROUP BY 1, 2, 3, 4)
SELECT t.model, r.section, sum(calls) AS calls, sum(failed) AS failed, sum(calls - 1) AS retries,
       sum(seconds) AS total_seconds, sum(seconds) / sum(calls) AS mean_seconds
FROM t JOIN rubric_items r ON r.item_id = t.item_id
GROUP BY 1, 2
"""


def label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    human = read_table(spark, base_dir, "human_scores")
    return EV.label_drift(human, EV.current_human_scores(human))


LABEL_DRIFT_SQL = "WITH " + _CLEAN_CTE + """
SELECT h.grader, strftime(h.graded_at, '%Y-%m') AS month, count(*) AS labels, avg(h.human_score) AS mean_score,
       avg(CASE WHEN c.submission_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS current_share
FROM human_scores h
LEFT JOIN human c ON c.submission_id = h.submission_id AND c.item_id = lower(trim(h.item_id))
                 AND c.grader = h.grader AND c.graded_at = h.graded_at
GROUP BY 1, 2
"""


def judge_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.judge_calibration(_aligned(spark, base_dir))


JUDGE_CALIBRATION_SQL = "WITH " + _CLEAN_CTE + """,
p AS (SELECT model, item_id, score, human_score FROM aligned WHERE score IS NOT NULL AND human_score IS NOT NULL)
SELECT model, item_id, score AS judge_score, human_score, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY model, item_id, human_score) AS share_of_level
FROM p GROUP BY model, item_id, score, human_score
"""


def grader_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    human = read_table(spark, base_dir, "human_scores")
    return EV.grader_consistency(human, EV.current_human_scores(human))


GRADER_CONSISTENCY_SQL = "WITH " + _CLEAN_CTE + """,
k AS (SELECT submission_id, lower(trim(item_id)) AS item_id, grader, human_score FROM human_scores),
regraded AS (SELECT submission_id, item_id FROM k GROUP BY 1, 2 HAVING count(*) > 1)
SELECT k.grader, count(*) AS labels,
       count(*) FILTER (WHERE k.human_score IS NOT DISTINCT FROM h.human_score) AS equal_to_current,
       avg(CASE WHEN k.human_score IS NOT DISTINCT FROM h.human_score THEN 1.0 ELSE 0.0 END) AS consistency
FROM k JOIN regraded r ON k.submission_id = r.submission_id AND k.item_id = r.item_id
JOIN human h ON h.submission_id = k.submission_id AND h.item_id = k.item_id
GROUP BY k.grader
"""


def _submission_items(spark, base_dir):
    return EV.submission_items(read_table(spark, base_dir, "roster"), _rubric(spark, base_dir))


def _usable(spark, base_dir):
    return EV.usable_scores(_clean(spark, base_dir), _contexts(spark, base_dir))


def final_grades(spark: SparkSession, base_dir: str, table: str = "markwell_final_grades") -> DataFrame:
    """Settle every submission's grade and replace the table of grades; returns it read back."""
    grades = EV.final_grades(_submission_items(spark, base_dir), _labels(spark, base_dir), _usable(spark, base_dir))
    return CAT.replace_table(grades, table)


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission items that a human grader should look at next."""
    return EV.review_queue(_submission_items(spark, base_dir), _labels(spark, base_dir), _usable(spark, base_dir))


def item_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items hard for candidates beside items hard for judges."""
    return EV.item_difficulty(_rubric(spark, base_dir), _labels(spark, base_dir), _clean(spark, base_dir))


ITEM_DIFFICULTY_SQL = "WITH " + _CLEAN_CTE + """,
given AS (SELECT submission_id, item_id, human_score FROM human WHERE human_score IS NOT NULL),
items AS (SELECT lower(trim(item_id)) AS item_id, levels FROM rubric_items WHERE levels IS NOT NULL),
levels AS (SELECT item_id, unnest(list_transform(levels, lambda v: v.score)) AS human_score FROM items
           UNION SELECT item_id, human_score FROM given WHERE item_id IN (SELECT item_id FROM items)),
models AS (SELECT DISTINCT model FROM judgements),
err AS (SELECT c.item_id, c.model, count(*) AS pairs, avg(abs(c.score - g.human_score)) AS mean_abs_error
        FROM clean c JOIN given g ON c.submission_id = g.submission_id AND c.item_id = g.item_id
        WHERE c.score IS NOT NULL GROUP BY 1, 2),
n AS (SELECT item_id, count(*) AS labelled FROM given GROUP BY 1),
reached AS (SELECT item_id, human_score, count(*) AS at_level FROM given GROUP BY 1, 2)
SELECT l.item_id, l.human_score, m.model, coalesce(n.labelled, 0) AS labelled,
       CASE WHEN n.labelled > 0 THEN coalesce(a.at_level, 0) / n.labelled END AS share,
       coalesce(e.pairs, 0) AS pairs, e.mean_abs_error
FROM levels l CROSS JOIN models m LEFT JOIN n ON n.item_id = l.item_id
LEFT JOIN reached a ON a.item_id = l.item_id AND a.human_score = l.human_score
LEFT JOIN err e ON e.item_id = l.item_id AND e.model = m.model
"""


def judge_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one judge model agrees with the graders more than another, beyond chance."""
    return EV.judge_choice(_aligned(spark, base_dir), _rubric(spark, base_dir))


JUDGE_CHOICE_SQL = "WITH " + _CLEAN_CTE + """,
agreement AS (
  SELECT r.section, a.submission_id, a.item_id, a.model, avg(CAST(a.score = a.human_score AS INTEGER)) AS share
  FROM aligned a JOIN rubric_items r ON r.item_id = a.item_id
  WHERE a.score IS NOT NULL AND a.human_score IS NOT NULL GROUP BY ALL),
d AS (
  SELECT a.section, a.model AS model_a, b.model AS model_b, a.submission_id, avg(a.share - b.share) AS d
  FROM agreement a JOIN agreement b ON a.section = b.section AND a.submission_id = b.submission_id
                                   AND a.item_id = b.item_id AND a.model < b.model GROUP BY ALL),
m AS (SELECT section, model_a, model_b, count(*) AS submissions, avg(d) AS mean,
             CASE WHEN count(*) > 1 THEN 1.96 * stddev_samp(d) / sqrt(count(*)) END AS margin
      FROM d GROUP BY ALL),
i AS (SELECT section, model_a, model_b, submissions, CASE WHEN abs(mean) < 1e-12 THEN 0 ELSE mean END AS difference,
             CASE WHEN abs(mean - margin) < 1e-12 THEN 0 ELSE mean - margin END AS low,
             CASE WHEN abs(mean + margin) < 1e-12 THEN 0 ELSE mean + margin END AS high FROM m)
SELECT *, CASE WHEN low > 0 THEN model_a WHEN high < 0 THEN model_b END AS better FROM i
"""


def copied_code(spark: SparkSession, base_dir: str, max_candidates: int = 5) -> DataFrame:
    """Submissions of different candidates that share code lines hardly anyone else wrote."""
    path = fresh_dir(spark, "code_lines")
    code_lines(submissions(spark, base_dir)).write.parquet(path)
    return shared_rare_lines(spark.read.parquet(path), max_candidates)


def _answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submission's answer to every scored item of its section, with its ``signs``: the
    code under the item's question, what the offline rules find in it, and the item itself."""
    plain = lambda source: F.regexp_replace(F.lower(source), r"(?m)(--|#).*$|\s+", "")
    subs = submissions(spark, base_dir).where(F.size("cells") > 0).withColumn("_code", F.transform(
        F.filter(NB.question_of_cells(F.col("cells")), lambda c: c["cell_type"] == "code"),
        lambda c: F.struct(c["question"].alias("question"), plain(c["source"]).alias("code"))))
    items = _rubric(spark, base_dir).where(F.col("levels").isNotNull()).select(
        norm_key(F.col("item_id")).alias("item_id"), norm_key(F.col("section")).alias("section"), "item_no",
        F.transform("levels", lambda v: v["score"]).alias("level_scores"))
    own = F.filter("_code", lambda c: c["question"] == F.col("item_no"))
    answer = F.array_join(F.transform(own, lambda c: c["code"]), "")
    asked = join_small(subs.select("submission_id", "candidate", "section", "_code"), items, "section").select(
        "submission_id", "candidate", "item_id", "level_scores", F.when(answer != "", F.sha2(answer, 256)).alias("_exact"))
    rules = RR.grade_sections(subs, ("sql", "optimization", "ml")).select(
        "submission_id", "item_id", F.concat(F.lit("rules "), F.col("score")).alias("_rules"))
    return asked.join(rules, ["submission_id", "item_id"], "left").select(
        "submission_id", "item_id", "candidate", "level_scores", F.array("_exact", "_rules", F.lit("any")).alias("signs"))


def learned_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade every submission from its own text the way human graders scored other candidates."""
    path = fresh_dir(spark, "answers")
    _answers(spark, base_dir).write.parquet(path)
    return EV.learned_grades(spark.read.parquet(path), _labels(spark, base_dir))
