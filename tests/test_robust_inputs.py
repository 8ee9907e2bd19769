"""Inputs that are valid but unusual must not fail a job or change its totals.

All rows are made up for the tests."""

import json
import math

import pytest
from pyspark.sql import functions as F

from markwell.functions.text import parse_decimal
from markwell.operators.enrich import fits_broadcast
from markwell.operators.grading import grading_tasks, judge_batch, rule_judge_factory
from markwell.operators.series import running_fold
from markwell.plans.grading import resume_grading
from markwell.sources.notebooks import parse_files, question_of_cells
from markwell.sources.tables import SCHEMAS
from markwell.streaming.usage_hours import run_daily_hours


def notebook(*sources, output=""):
    return json.dumps({"cells": [{"cell_type": "code", "source": s, "outputs": [{"text": output}]} for s in sources]})


def test_unusual_notebooks_keep_their_cells(spark):
    files = {
        "plain": notebook("a", ["b\n", "c"], "[1, 2]"),
        "newline": "\n\t" + notebook("a"),
        "large output": notebook("a", output="x" * 21_000_000),
        "blank lines": "# banner\n" + "\n" * 20_000 + "a\n" + "\n" * 20_000,
        "heading": "# banner\n# MAGIC %md\n# MAGIC Question 99999999999\n# COMMAND ----------\na",
        "cut": notebook("a", "b")[:-20],
    }
    rows = spark.createDataFrame([(p, c, None, 0, None) for p, c in files.items()], SCHEMAS["notebook_files"])
    parsed = parse_files(rows).withColumn("tagged", question_of_cells(F.col("cells")))
    got = {r.path: r for r in parsed.collect()}
    cells = {p: None if r.cells is None else [c.source for c in r.cells] for p, r in got.items()}
    assert cells == {"plain": ["a", "b\nc", "[1, 2]"], "newline": ["a"], "large output": ["a"], "blank lines": ["a"],
                     "heading": ["Question 99999999999", "a"], "cut": None}
    assert got["cut"].problem == "bad_json"
    assert [c.question for c in got["heading"].tagged] == [None, None]


def test_long_prompts_are_graded(spark):
    task = spark.createDataFrame([(1, "sql_1", "m", 1, "x" * 200_000, [("code", "SELECT 1")])],
                                 "submission_id long, item_id string, model string, iteration int, prompt string, "
                                 "cells array<struct<cell_type:string,source:string>>")
    row = judge_batch(task, rule_judge_factory(), keep=["submission_id"]).first()
    assert row.error is None and row.score_text is not None


def test_a_stopped_run_keeps_its_finished_slices(spark, tmp_path):
    key = "submission_id long, item_id string, model string, iteration int"
    tasks = spark.createDataFrame([(i, "sql_1", "m", 1) for i in range(40)], key)
    calls = spark.sparkContext.accumulator(0)

    def judge():
        def call(task):
            calls.add(1)
            return {"score": 1}
        return call

    def stopping():
        raise KeyError("the judge's service is gone")

    rubric = spark.createDataFrame([("sql_1", "?", [(1.0, "right")])], "item_id string, question string, "
                                   "levels array<struct<score:double,criterion:string>>")
    contexts = tasks.selectExpr("submission_id", "'a' AS code_context", "array('a') AS cells")
    inputs, path = (rubric, contexts), str(tmp_path / "results")
    half = tasks.where("submission_id < 20")
    resume_grading(spark, half, path, judge, *inputs, slices=2)
    with pytest.raises(Exception):
        resume_grading(spark, tasks, path, stopping, *inputs, slices=2)
    assert resume_grading(spark, tasks, path, judge, *inputs, slices=2).count() == 40
    assert calls.value == 40


def test_small_departures(spark):
    texts = spark.createDataFrame([("15",), ("15\n",), (" 7.5 ",)], "t string")
    assert [r[0] for r in texts.select(parse_decimal(F.col("t"))).collect()] == [15.0, None, 7.5]
    members = spark.createDataFrame([(1, "sql")], "submission_id long, section string")
    rubric = spark.createDataFrame([("sql_1", "sql", True)], "item_id string, section string, scored boolean")
    assert [(r.model, r.iteration) for r in grading_tasks(members, rubric, {"a": 0, "b": 1}).collect()] == [("b", 1)]
    series = spark.createDataFrame([("g", 1, -6.0), ("g", 2, 1.0), ("g", 3, 1.0)], "k string, n int, v double")
    accs = [r.acc for r in running_fold(series, "k", "n", "v").orderBy("n").collect()]
    assert accs[0] == 0 and accs[1] == math.inf and accs[2] is None


def test_broadcast_bound_is_in_bytes(spark):
    wide = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert fits_broadcast(wide, 20_000) and not fits_broadcast(wide, 5_000)


def test_stream_counts_very_late_records_once(spark, tmp_path):
    def deliver(name, *rows):
        data = [(d, h, "interactive", ((True, "n"), ("v",), (w, "c", "s")), None) for d, h, w in rows]
        table = spark.createDataFrame(data, SCHEMAS["workload_usage"])
        late = F.to_timestamp(F.lit("2026-12-01" if name == "new" else "2026-01-02")).cast("timestamp_ntz")
        table.withColumn("received_at", late).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        return run_daily_hours(spark, str(tmp_path / "in"), str(tmp_path / "progress"), str(tmp_path / "out"))

    deliver("old", ("2026-01-01", 1.0, "w"))
    deliver("new", ("2026-01-01", 1.0, "w"), ("2026-11-30", 2.0, "w"))
    result = deliver("old", ("2026-01-01", 4.0, "w"), ("2026-11-30", 2.0, "w"))
    assert {(r.usage_date, r.node_hours, r.records) for r in result.collect()} == {
        ("2026-01-01", 5.0, 2), ("2026-11-30", 2.0, 1)}


def test_a_million_blank_lines_inside_a_cell_parse_in_seconds(spark):
    import time
    from markwell.sources.notebooks import strip_blank_lines
    inside = "a  " + "\n" * 1_000_000 + "b"
    cases = [(inside, inside), (" \n\n a\n \nb \t\n \r\n ", " a\n \nb \t"), ("a\r\n\n", "a\r"), (" \n ", ""), ("x", "x"), ("\nx ", "x ")]
    start = time.monotonic()
    got = spark.createDataFrame(cases, "source string, expected string").select(
        strip_blank_lines(F.col("source")).alias("got"), "expected").collect()
    assert [r.got for r in got] == [r.expected for r in got] and time.monotonic() - start < 30
