"""Grading jobs: tasks, resume lists, offline rule grading, prompts, the judge batch and
the end-to-end and prompt-selection runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.functions.text import norm_key, parse_decimal
from markwell.operators import evaluation as EV
from markwell.operators import grading as GR
from markwell.operators import rubric_rules as RR
from markwell.plans.notebooks import submissions
from markwell.session import fresh_dir
from markwell.sources import notebooks as NB
from markwell.sources.tables import read_table

MODELS = GR.DEFAULT_MODELS


def _rubric(spark, base_dir):
    return read_table(spark, base_dir, "rubric_items")


def grading_tasks(spark: SparkSession, base_dir: str, models: Mapping[str, int] = MODELS) -> DataFrame:
    return GR.grading_tasks(read_table(spark, base_dir, "roster"), _rubric(spark, base_dir), models)


GRADING_TASKS_SQL = """
WITH m(model, n) AS (VALUES ('judge-alpha-70', 3), ('judge-beta-400', 1))
SELECT r.submission_id, i.item_id, m.model, CAST(g.iteration AS INTEGER) AS iteration
FROM roster r
JOIN rubric_items i ON lower(trim(r.section)) = i.section AND i.scored
CROSS JOIN m
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, m.n)) AS iteration) g
"""


def pending_grading_tasks(spark: SparkSession, base_dir: str, models: Mapping[str, int] = MODELS) -> DataFrame:
    return GR.pending_tasks(grading_tasks(spark, base_dir, models), read_table(spark, base_dir, "judgements"))


PENDING_GRADING_TASKS_SQL = GRADING_TASKS_SQL.replace("SELECT r.submission_id", "SELECT * FROM (SELECT r.submission_id") + """) t
WHERE NOT EXISTS (
  SELECT 1 FROM judgements j
  WHERE j.submission_id = t.submission_id AND lower(j.item_id) = lower(t.item_id)
    AND j.model = t.model AND j.iteration = t.iteration AND j.error IS NULL)
"""


def resume_grading(spark: SparkSession, tasks: DataFrame, results_dir: str,
                   judge_factory: Callable, rubric: DataFrame, contexts: DataFrame, slices: int = 8) -> DataFrame:
    """Grade the tasks that have no successful result under ``results_dir`` yet and
    append them there; returns all results.

    ``contexts`` holds each submission's text and cells.  Submissions are graded in ``slices`` parts, each committed to a
    folder of its own, so a run that stops keeps its finished parts, leaves no partial
    rows, and a rerun grades only what is still missing.
    """
    try:
        done = spark.read.parquet(results_dir)
    except AnalysisException:
        done = None
    todo = tasks if done is None else GR.pending_tasks(tasks, done)
    for part in range(slices):
        own = todo.where(F.pmod(F.xxhash64("submission_id"), F.lit(slices)) == part)
        judged = GR.judge_submissions(GR.submission_batches(own, rubric, contexts), judge_factory)
        judged.write.mode("append").parquet(f"{results_dir}/run={uuid.uuid4().hex[:12]}")
    return spark.read.parquet(results_dir)


def _rule_grades(spark: SparkSession, base_dir: str, section: str, include_unscored: bool = False) -> DataFrame:
    subs = submissions(spark, base_dir).where(F.col("section") == section)
    return RR.grade_cells(subs, section, include_unscored)


def grade_sql_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_grades(spark, base_dir, "sql")


def grade_optimization_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_grades(spark, base_dir, "optimization")


def grade_ml_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_grades(spark, base_dir, "ml")


def extract_snippets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The answering code cell of each SQL submission for the unscored extraction items."""
    graded = _rule_grades(spark, base_dir, "sql", include_unscored=True)
    return graded.where(F.col("item_id").startswith("ext_")).select(
        "submission_id", "item_id", "code_snippet", F.col("explanation").alias("question_matched"))


def _judge(spark: SparkSession, base_dir: str, tasks: DataFrame, judge_factory: Callable | None) -> DataFrame:
    """The judge's answers to ``tasks``, each submission sent to it once."""
    contexts = NB.contexts(submissions(spark, base_dir), keep_cells=True)
    return GR.judge_submissions(GR.submission_batches(tasks, _rubric(spark, base_dir), contexts),
                                judge_factory or GR.rule_judge_factory())


def render_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request text of every grading task."""
    contexts = NB.contexts(submissions(spark, base_dir))
    return GR.render_prompts(grading_tasks(spark, base_dir), _rubric(spark, base_dir), contexts).select(
        *GR.TASK_KEY, "prompt")


def attach_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks with the stored few-shot examples of their item (never their own), one row
    per (task, example); a task without examples keeps one row with NULL example columns."""
    from markwell.plans.judging import few_shot_bank
    bank = few_shot_bank(spark, base_dir)
    tasks = grading_tasks(spark, base_dir)
    with_ex = GR.attach_examples(tasks, bank, NB.contexts(submissions(spark, base_dir)))
    flat = with_ex.select(*GR.TASK_KEY, F.posexplode_outer("examples").alias("pos", "ex"))
    return flat.select(*GR.TASK_KEY, (F.col("pos") + 1).cast("int").alias("example_no"),
                       F.col("ex.submission_id").alias("example_submission_id"),
                       F.col("ex.score").alias("example_score"), F.col("ex.code_snippet").alias("example_snippet"))


def judge_batch(spark: SparkSession, base_dir: str, judge_factory: Callable | None = None) -> DataFrame:
    """Judge every grading task with a pluggable judge (offline rule judge by default)."""
    return _judge(spark, base_dir, grading_tasks(spark, base_dir), judge_factory)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the work folder and read it back, so costly upstream
    work (judge calls) is not repeated by later branches or retries of the plan."""
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _tag(judged: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    rubric = _rubric(spark, base_dir)
    members = read_table(spark, base_dir, "roster").select(
        "submission_id", "candidate", norm_key(F.col("section")).alias("section"))
    levels = EV.rubric_levels(rubric).select("item_id", "level_scores")
    contexts = NB.contexts(submissions(spark, base_dir))
    parsed = judged.withColumn("score", parse_decimal(F.col("score_text"))).join(F.broadcast(levels), "item_id", "left")
    parsed = parsed.withColumn("on_scale", F.when(F.col("score").isNotNull(),
                                                  F.array_contains("level_scores", F.col("score"))))
    checked = EV.add_evidence_check(parsed, contexts)
    return (checked.join(members, "submission_id", "left")
            .select("submission_id", "candidate", "section", "item_id", "model", "iteration", "score", "on_scale",
                    "evidence_ok", "final_score", "code_snippet", "explanation", "reasoning", "error", "elapsed_s"))


def grade_submissions(spark: SparkSession, base_dir: str, judge_factory: Callable | None = None) -> DataFrame:
    """End to end: files -> cells -> contexts -> tasks -> prompts -> judge -> parsed,
    on-scale and evidence-checked judgements tagged with candidate and section.  The
    judge's answers are written once before anything else reads them."""
    judged = materialise(judge_batch(spark, base_dir, judge_factory), "judged")
    return _tag(judged, spark, base_dir)


def _agreement(graded: DataFrame, labels: DataFrame, round_name: str) -> DataFrame:
    pairs = graded.join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"])
    pairs = pairs.where(F.col("final_score").isNotNull() & F.col("human_score").isNotNull())
    diff = F.col("final_score") - F.col("human_score")
    return pairs.groupBy("model", "section").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg((F.col("final_score") == F.col("human_score")).cast("double")).alias("match_rate"),
        F.sqrt(F.avg(diff * diff)).alias("rmse")).withColumn("round", F.lit(round_name))


def regrade_with_examples(spark: SparkSession, base_dir: str, judge_factory: Callable | None = None) -> DataFrame:
    """Grade, curate a bank from the first round's agreeing judgements, regrade with the
    examples in the prompts, and compare both rounds with the human labels."""
    factory = judge_factory or GR.rule_judge_factory()
    labels = EV.current_human_scores(read_table(spark, base_dir, "human_scores"))
    first = materialise(grade_submissions(spark, base_dir, factory), "graded_first_round")
    contexts = NB.contexts(submissions(spark, base_dir))
    agreeing = (first.join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"])
                .where(F.col("evidence_ok") & (F.col("final_score") == F.col("human_score"))))
    bank = (agreeing.select("item_id", F.col("final_score").alias("score"), "submission_id", "code_snippet")
            .join(contexts.select("submission_id"), "submission_id"))
    tasks = grading_tasks(spark, base_dir)
    second = _tag(materialise(_judge(spark, base_dir, GR.attach_examples(tasks, bank, contexts), factory), "judged_with_examples"),
                  spark, base_dir)
    return _agreement(first, labels, "without_examples").unionByName(_agreement(second, labels, "with_examples"))


PROMPT_VARIANTS = {
    "code_only": ("code_context", GR.INSTRUCTIONS),
    "code_and_markdown": ("full_context", GR.INSTRUCTIONS + " Markdown cells are part of the submission."),
}


def select_prompt(spark: SparkSession, base_dir: str, judge_factory: Callable | None = None,
                  variants: Mapping[str, tuple[str, str]] = PROMPT_VARIANTS) -> DataFrame:
    """Score each prompt variant on the labelled tasks and keep the best per item
    (highest exact-match rate, ties by lower RMSE, then variant name), with a paired
    interval that tells a better prompt from a lucky one."""
    factory = judge_factory or GR.rule_judge_factory()
    labels = EV.current_human_scores(read_table(spark, base_dir, "human_scores"))
    tasks = (grading_tasks(spark, base_dir, {"judge-alpha-70": 1})
             .join(labels.where(F.col("human_score").isNotNull()).select("submission_id", "item_id"),
                   ["submission_id", "item_id"], "left_semi"))
    contexts = NB.contexts(submissions(spark, base_dir), keep_cells=True)
    scored = None
    for name, (context_col, instructions) in variants.items():
        batches = GR.submission_batches(tasks, _rubric(spark, base_dir), contexts, context_col, instructions)
        if context_col != "full_context":
            batches = batches.withColumn("cells", F.filter("cells", lambda c: c["cell_type"] == "code"))
        judged = materialise(GR.judge_submissions(batches, factory), f"judged_{name}")
        one = judged.withColumn("variant", F.lit(name)).withColumn("score", parse_decimal(F.col("score_text")))
        scored = one if scored is None else scored.unionByName(one)
    return EV.rank_variants(scored.join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"]))


def annotate_text(spark: SparkSession, base_dir: str, annotator_factory: Callable | None = None) -> DataFrame:
    """Label every document ``high`` or ``low`` quality with a pluggable annotator and put
    the human quality label beside it for comparison."""
    from markwell.operators.annotate import TextQualityAnnotator, annotate

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select(
        "doc_id", F.col("quality").cast("int").alias("human_quality"))
    factory = annotator_factory or (lambda: TextQualityAnnotator())
    out = annotate(docs, ["doc_id"], factory, labels=["high", "low"])
    human_label = F.when(F.col("human_quality") == 1, "high").when(F.col("human_quality") == 0, "low")
    return (out.join(labels, "doc_id", "left")
            .withColumn("agrees", F.when(human_label.isNotNull() & F.col("label").isNotNull(),
                                         F.col("label") == human_label)))


def ask_submissions(spark: SparkSession, base_dir: str,
                    questions: Sequence[str] = ("Which workspace id are the daily node hours for?",),
                    judge_factory: Callable | None = None) -> DataFrame:
    """Short answers to free questions, taken from each submission's own text."""
    from markwell.operators.annotate import answer_questions, compared_value

    contexts = NB.contexts(submissions(spark, base_dir))
    return answer_questions(contexts, "submission_id", "full_context", questions, judge_factory or (lambda: compared_value))


SECTIONS = ("sql", "optimization", "ml")


def ablation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade every answer-ablated variant and check the ablation property: blanking the
    answer to question k gives item k a zero and leaves every other item unchanged."""
    subs = submissions(spark, base_dir)
    original = RR.grade_sections(subs, SECTIONS).select("submission_id", "item_id", F.col("score").alias("original_score"))
    variants = NB.ablation_variants(subs)
    ablated = RR.grade_sections(variants, SECTIONS, keys=("submission_id", "ablated_question"))
    items = _rubric(spark, base_dir).where(F.col("scored")).select("item_id", "section", "item_no")
    joined = (ablated.join(original, ["submission_id", "item_id"])
              .join(F.broadcast(items), ["item_id", "section"]))
    target = F.col("item_no") == F.col("ablated_question")
    return joined.groupBy("submission_id", "section", "ablated_question").agg(
        F.max(F.when(target, F.col("item_id"))).alias("item_id"),
        F.max(F.when(target, F.col("original_score"))).alias("original_score"),
        F.max(F.when(target, F.col("score"))).alias("ablated_score"),
        F.coalesce(F.max(F.when(target, F.col("score") == 0)), F.lit(False)).alias("zeroed"),
        F.coalesce(F.bool_and(F.when(~target, F.col("score") == F.col("original_score"))), F.lit(True))
         .alias("others_unchanged"))


def section_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offline rule score per submission summed over its section's items, beside the
    section's maximum and the share reached."""
    graded = RR.grade_sections(submissions(spark, base_dir), SECTIONS, keys=("submission_id", "candidate"))
    tops = EV.rubric_levels(_rubric(spark, base_dir).where(F.col("scored"))).groupBy("section").agg(
        F.sum("top_score").alias("max_score"))
    totals = graded.groupBy("submission_id", "candidate", "section").agg(F.sum("score").alias("total_score"))
    return (totals.join(F.broadcast(tops), "section")
            .select("candidate", "section", "submission_id", "total_score", "max_score",
                    (F.col("total_score") / F.col("max_score")).alias("share")))


def candidate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review sheet per candidate: every rubric item of each submission with the offline
    rule score, the current human label (NULL when unlabelled), whether they agree, and the
    evidence snippet a reviewer checks before signing off."""
    graded = RR.grade_sections(submissions(spark, base_dir), SECTIONS, keys=("submission_id", "candidate"))
    labels = EV.current_human_scores(read_table(spark, base_dir, "human_scores"))
    return (graded
            .join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"], "left")
            .select("candidate", "section", "submission_id", "item_id", F.col("score").alias("rule_score"),
                    "human_score",
                    F.when(F.col("human_score").isNotNull(), F.col("score") == F.col("human_score")).alias("agrees"),
                    "code_snippet"))


def cohort_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of the offline rule score share per exam cohort (trimmed,
    lower-cased; NULL is its own cohort) and section: submissions, mean, min, max and
    quartiles (within 0.1% rank error), to compare sittings."""
    totals = section_totals(spark, base_dir)
    cohorts = read_table(spark, base_dir, "roster").select(
        "submission_id", norm_key(F.col("cohort")).alias("cohort"))
    share = F.col("share")
    return (totals.join(cohorts, "submission_id")
            .groupBy("cohort", "section")
            .agg(F.count(F.lit(1)).alias("submissions"), F.avg(share).alias("mean_share"),
                 F.min(share).alias("min_share"), F.max(share).alias("max_share"),
                 F.percentile_approx(share, [0.25, 0.5, 0.75], 1000).alias("_q"))
            .select("cohort", "section", "submissions", "mean_share", "min_share",
                    F.col("_q")[0].alias("q1_share"), F.col("_q")[1].alias("median_share"),
                    F.col("_q")[2].alias("q3_share"), "max_share"))
