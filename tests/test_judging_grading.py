"""Judge evaluation against expected-result SQL; curation, rule grading and the judge batch
against invariants and small built inputs."""

import random

import pytest
from pyspark.sql import functions as F

from markwell.operators import grading as GR
from markwell.operators import rubric_rules as RR
from markwell.plans import grading as PG
from markwell.plans import judging as PJ
from markwell.plans import notebooks as PN
from markwell.sources import notebooks as NB
from tests.conftest import assert_matches_sql

CASES = [
    (PJ.clean_judgements, PJ.CLEAN_JUDGEMENTS_SQL),
    (PJ.current_human_scores, PJ.CURRENT_HUMAN_SCORES_SQL),
    (PJ.align_scores, PJ.ALIGN_SCORES_SQL),
    (PJ.score_mismatches, PJ.SCORE_MISMATCHES_SQL),
    (PJ.exact_match_rate, PJ.EXACT_MATCH_RATE_SQL),
    (PJ.score_rmse, PJ.SCORE_RMSE_SQL),
    (PJ.repeat_consistency, PJ.REPEAT_CONSISTENCY_SQL),
    (PJ.compare_judges, PJ.COMPARE_JUDGES_SQL),
    (PJ.match_target_scores, PJ.MATCH_TARGET_SCORES_SQL),
    (PJ.grading_cost, PJ.GRADING_COST_SQL),
    (PJ.label_drift, PJ.LABEL_DRIFT_SQL),
    (PJ.judge_calibration, PJ.JUDGE_CALIBRATION_SQL),
    (PJ.grader_consistency, PJ.GRADER_CONSISTENCY_SQL),
    (PG.grading_tasks, PG.GRADING_TASKS_SQL),
    (PG.pending_grading_tasks, PG.PENDING_GRADING_TASKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_verify_evidence_rules(spark, sf_dir):
    rows = PJ.verify_evidence(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r.final_score is not None
        if not r.evidence_ok:
            assert r.final_score == 0.0


def test_evidence_check_on_built_rows(spark):
    from markwell.operators import evaluation as EV
    # made-up judge answers: verbatim, invented, empty, and a zero without evidence
    clean = spark.createDataFrame(
        [(1, 10, "sql_3", "m", 1, 15.0, "  SELECT count(DISTINCT id)\n\n FROM t  "),
         (2, 10, "sql_4", "m", 1, 15.0, "SELECT something invented"),
         (3, 10, "sql_5", "m", 1, 15.0, "   \n  "),
         (4, 10, "sql_6", "m", 1, 0.0, None),
         (5, 11, "sql_3", "m", 1, 15.0, "SELECT 1")],
        "judgement_id long, submission_id long, item_id string, model string, iteration int, score double, "
        "code_snippet string")
    ctx = spark.createDataFrame([(10, "SELECT count(DISTINCT id)\nFROM t;")], "submission_id long, full_context string")
    got = {r.judgement_id: (r.evidence_ok, r.final_score) for r in EV.verify_evidence(clean, ctx).collect()}
    assert got == {1: (True, 15.0), 2: (False, 0.0), 3: (False, 0.0), 4: (False, 0.0), 5: (False, 0.0)}


def test_few_shot_bank_replaces_catalog_table(spark, sf_dir):
    bank = PJ.few_shot_bank(spark, sf_dir)
    rows = bank.collect()
    best = {}  # the first agreeing judgement with evidence, by (submission, model, repeat)
    clean = {r.judgement_id: r for r in PJ.clean_judgements(spark, sf_dir).collect()}
    human = {(r.submission_id, r.item_id): r.human_score for r in PJ.current_human_scores(spark, sf_dir).collect()}
    for r in PJ.verify_evidence(spark, sf_dir).where("evidence_ok").collect():
        if human.get((r.submission_id, r.item_id)) == r.final_score:
            own = clean[r.judgement_id]
            best.setdefault((r.item_id, r.final_score), []).append((r.submission_id, own.model, own.iteration))
    assert rows and len({(r.item_id, r.score) for r in rows}) == len(rows)
    assert all((r.submission_id, r.model, r.iteration) == min(best[r.item_id, r.score]) for r in rows)
    again = PJ.few_shot_bank(spark, sf_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert spark.table("markwell_few_shot_bank").count() == len(rows)


def test_rule_grades_agree_with_human_labels(spark, data_root_dir):
    report = PG.candidate_report(spark, f"{data_root_dir}/sf0.1").where("human_score IS NOT NULL")
    agreement = {r.section: (r.n, r.share) for r in report.groupBy("section").agg(
        F.count("*").alias("n"), F.avg(F.col("agrees").cast("double")).alias("share")).collect()}
    assert set(agreement) == set(PG.SECTIONS)
    assert all(n >= 50 and share >= 0.9 for n, share in agreement.values()), agreement


def test_sections_graded_together_equal_each_alone(spark, sf_dir):
    together = PG.RR.grade_sections(PN.submissions(spark, sf_dir), PG.SECTIONS)
    for job, section in ((PG.grade_sql_rules, "sql"), (PG.grade_optimization_rules, "optimization"), (PG.grade_ml_rules, "ml")):
        own = together.where(F.col("section") == section).drop("section")
        assert sorted(map(str, own.collect())) == sorted(map(str, job(spark, sf_dir).drop("reasoning").collect()))


def test_reduced_training_table_one_row_per_pair(spark, sf_dir):
    reduced = PJ.reduced_training_table(spark, sf_dir).collect()
    pairs = [(r.candidate, r.section) for r in reduced]
    assert len(pairs) == len(set(pairs))
    distinct = PJ.training_rows(spark, sf_dir).select("candidate", "section").distinct().count()
    assert len(pairs) == distinct


def test_training_pairs_filter(spark, sf_dir):
    pairs = PJ.training_pairs(spark, sf_dir)
    assert pairs.columns == ["submission_id", "model", "iteration", "code_snippet", "score"]


def test_rule_grades_one_row_per_item(spark, sf_dir):
    for job, n_items in ((PG.grade_sql_rules, 6), (PG.grade_optimization_rules, 8), (PG.grade_ml_rules, 5)):
        df = job(spark, sf_dir)
        counts = df.groupBy("submission_id").count().collect()
        assert counts and all(r["count"] == n_items for r in counts)


def test_rules_on_built_cells_spark_and_python_agree(spark):
    cells = [
        ("markdown", "### Question 1"),
        ("code", "CREATE OR REPLACE TEMP VIEW workloads USING json OPTIONS (path '/x');\nDESCRIBE workloads;"),
        ("markdown", "### Question 2"),
        ("code", "SELECT DISTINCT metadata.workloadMetadata.workspaceId FROM workloads ORDER BY 1;"),
        ("markdown", "### Question 3"),
        ("code", "-- SELECT count(DISTINCT clusterId) FROM workloads"),
        ("markdown", "### Question 4"),
        ("code", "SELECT date, sum(nodeHours) FROM workloads WHERE metadata.workloadMetadata.workspaceId = '1' "
                 "GROUP BY date;"),
        ("markdown", "### Question 5"),
        ("code", "SELECT count(DISTINCT metadata.workloadMetadata.clusterId) FROM workloads;"),
    ]
    df = spark.createDataFrame([(1, [(i, t, s) for i, (t, s) in enumerate(cells)])],
                               "submission_id long, cells array<struct<cell_no:int, cell_type:string, source:string>>")
    got = {r.item_id: r.score for r in RR.grade_cells(df, "sql").collect()}
    assert got == {"sql_1": 15.0, "sql_2": 15.0, "sql_3": 0.0, "sql_4": 12.0, "sql_5": 0.0, "sql_6": 0.0}
    for item, score in got.items():
        assert RR.grade_text(item, cells)[0] == score


def test_judge_batch_records_failures(spark, sf_dir):
    def flaky():
        def judge(task):
            if task["iteration"] == 2:
                raise TimeoutError("judge did not answer")
            return {"score": 1, "code_snippet": "x", "explanation": "e", "reasoning": "r"}
        return judge
    tasks = PG.grading_tasks(spark, sf_dir)
    out = GR.judge_batch(tasks, flaky, keep=GR.TASK_KEY).collect()
    assert len(out) == tasks.count()
    failed = [r for r in out if r.error]
    assert failed and all(r.iteration == 2 and r.score_text is None for r in failed)
    assert all(r.elapsed_s >= 0 for r in out)


def test_resume_grading_writes_each_task_once(spark, sf_dir, tmp_path):
    tasks = PG.grading_tasks(spark, sf_dir)
    contexts = NB.contexts(PN.submissions(spark, sf_dir), keep_cells=True)
    inputs = PG._rubric(spark, sf_dir), contexts
    results = str(tmp_path / "results")

    def stop_early():
        def judge(task):
            if task["submission_id"] % 2 == 0:
                raise RuntimeError("service unavailable")
            return {"score": 0, "code_snippet": "", "explanation": "", "reasoning": ""}
        return judge

    first = PG.resume_grading(spark, tasks, results, stop_early, *inputs)
    ok_first = first.where("error IS NULL").count()
    assert 0 < ok_first < tasks.count()
    second = PG.resume_grading(spark, tasks, results, GR.rule_judge_factory(), *inputs)
    good = second.where("error IS NULL")
    assert good.count() == good.select(*GR.TASK_KEY).distinct().count()
    assert good.select(*GR.TASK_KEY).distinct().count() == tasks.join(contexts, "submission_id", "left_semi").count()


def test_grade_submissions_end_to_end(spark, sf_dir):
    out = PG.grade_submissions(spark, sf_dir)
    tasks = PG.grading_tasks(spark, sf_dir).join(PN.notebook_context(spark, sf_dir).select("submission_id"),
                                                 "submission_id", "left_semi")
    assert out.count() == tasks.count()
    ok = out.where("error IS NULL")
    assert ok.where("score IS NULL").count() == 0
    assert ok.where("NOT on_scale").count() == 0


def test_prompts_examples_and_selection(spark, sf_dir):
    prompts = PG.render_prompts(spark, sf_dir).collect()
    assert prompts and all("Question: " in r.prompt and "Submission:" in r.prompt for r in prompts)
    ex = PG.attach_examples(spark, sf_dir).collect()
    assert ex and all(r.submission_id != r.example_submission_id for r in ex)
    assert len({(r.submission_id, r.item_id, r.model, r.iteration) for r in ex}) == PG.grading_tasks(spark, sf_dir).count()
    sel = PG.select_prompt(spark, sf_dir).collect()
    best = {}
    for r in sel:
        best[r.item_id] = best.get(r.item_id, 0) + int(r.best)
    assert best and all(v == 1 for v in best.values())


def test_extract_snippets_and_regrade(spark, sf_dir):
    snippets = PG.extract_snippets(spark, sf_dir).collect()
    assert {r.item_id for r in snippets} <= {"ext_1", "ext_2"}
    rounds = PG.regrade_with_examples(spark, sf_dir).collect()
    assert {r["round"] for r in rounds} == {"without_examples", "with_examples"}


def test_a_submission_travels_to_the_judge_once(spark, sf_dir):
    contexts = NB.contexts(PN.submissions(spark, sf_dir), keep_cells=True)
    tasks, rubric = PG.grading_tasks(spark, sf_dir), PG._rubric(spark, sf_dir)
    batches = GR.submission_batches(tasks, rubric, contexts).checkpoint()
    assert batches.count() == batches.select("submission_id").distinct().count() == contexts.count()

    def echo():
        return lambda task: {"score": len(task["cells"]), "code_snippet": task["prompt"]}

    one = GR.judge_submissions(batches, echo).drop("elapsed_s").collect()
    many = GR.judge_submissions(batches, echo, partitions=3, calls_in_flight=4).drop("elapsed_s").collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
    prompts = {tuple(r)[:4]: r.prompt for r in PG.render_prompts(spark, sf_dir).collect()}
    assert {tuple(r)[:4]: r.code_snippet for r in one} == prompts


def test_examples_are_the_closest_of_every_level(spark):
    draw = random.Random(2)
    code = lambda: " ".join(draw.choices(["select", "from", "where", "count", "join", "sum", "x1", "Y"], k=4))
    bank = [("a", i, draw.choice([0.0, 5.0, 10.0]), code()) for i in range(30)] + [("b", 3, 5.0, None)]
    texts = {i: code() + " " + code() for i in range(8)} | {8: None}
    tasks = [(i, item, "m", n) for i in [*texts, 40] for item in ("a", "b", "c") for n in (1, 2)]
    names = lambda text: set((text or "").lower().split())

    def closest(submission, item):
        found = []
        for score in sorted({s for own, _, s, _ in bank if own == item}, reverse=True):
            own, held = names(texts.get(submission)), [e for e in bank if e[0] == item and e[2] == score and e[1] != submission]
            share = lambda e: len(own & names(e[3])) / max(1, len(own | names(e[3])))
            found += [min(held, key=lambda e: (-share(e), e[1]))[1:]] if held else []
        return found

    got = GR.attach_examples(spark.createDataFrame(tasks, "submission_id long, item_id string, model string, iteration int"),
                             spark.createDataFrame(bank, "item_id string, submission_id long, score double, code_snippet string"),
                             spark.createDataFrame(list(texts.items()), "submission_id long, code_context string"), choices=30)
    rows = got.collect()
    assert len(rows) == len(tasks)
    for r in rows:
        assert [tuple(e) for e in r.examples or []] == closest(r.submission_id, r.item_id)
        assert (r.examples is None) == (r.item_id == "c")
