"""Grading tasks, prompts and the pluggable judge.

A grading task is one (submission, rubric item of its section, judge model, repeat).
Tasks are generated with array explodes (no cross join), examples are attached by a
broadcast join on the item, and the judge runs in ``mapInArrow`` with one client per task
partition, which gets each submission once with all its tasks.  A failed call becomes a
row with ``error`` set, never a failed job.  Because a Spark task can be retried and a
lazy plan re-evaluated, finished judgements are written once and a restart grades only
the tasks an anti-join finds missing.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from markwell.functions.text import norm_key
from markwell.operators import rubric_rules as RR
from markwell.operators.enrich import join_small
from markwell.operators.ranking import one_row_per_key, top_k_per_group

DEFAULT_MODELS = {"judge-alpha-70": 3, "judge-beta-400": 1}
TASK_KEY = ["submission_id", "item_id", "model", "iteration"]

INSTRUCTIONS = (
    "You are grading one answer of a data-engineering exam notebook against a rubric item. "
    "Read the submission, decide which level of the scale the answer reaches, and quote the "
    "exact lines of the submission that justify the score. If no code answers the question, "
    "the score is 0 and the snippet is empty. Question text and comments never earn points. "
    "Reply with a score from the scale, the verbatim snippet, a one-sentence explanation and "
    "your reasoning."
)


def grading_tasks(members: DataFrame, rubric: DataFrame, models: Mapping[str, int] = DEFAULT_MODELS) -> DataFrame:
    """One task per (submission, scored item of its section, model, repeat 1..n)."""
    items = rubric.where(F.col("scored")).select("item_id", "section")
    subs = members.select("submission_id", norm_key(F.col("section")).alias("section"))
    per_item = join_small(subs, items, "section", "inner")
    model_list = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(int(n)).alias("n")) for m, n in models.items()])
    return (per_item.select("submission_id", "item_id", F.explode(model_list).alias("m")).where(F.col("m.n") >= 1)
            .select("submission_id", "item_id", F.col("m.model").alias("model"),
                    F.explode(F.sequence(F.lit(1), F.col("m.n"))).alias("iteration")))


def pending_tasks(tasks: DataFrame, judgements: DataFrame) -> DataFrame:
    """Tasks without a successful judgement (same submission, model and iteration, item
    equal ignoring case, ``error`` NULL).  Repeats and retries change nothing."""
    done = (judgements.where(F.col("error").isNull())
            .select("submission_id", F.lower(F.col("item_id")).alias("_item"), "model", "iteration"))
    keyed = tasks.withColumn("_item", F.lower(F.col("item_id")))
    return keyed.join(done, ["submission_id", "_item", "model", "iteration"], "left_anti").select(*tasks.columns)


def _names(code: Column) -> Column:
    """Hashes of the distinct names and numbers in a piece of code."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.lower(code), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)),
                                        lambda name: F.xxhash64(name)))


def attach_examples(tasks: DataFrame, bank: DataFrame, texts: DataFrame, choices: int = 16) -> DataFrame:
    """Add ``examples``: for every score that the bank holds for the task's item, the stored
    example closest to the task's submission, highest score first.

    Closeness is the share of names that the example's snippet and the submission's
    ``code_context`` in ``texts`` have in common (Jaccard), and ties go to the smaller
    submission id.  An example never comes from the task's own submission.  ``examples`` is
    NULL when the item has no stored example.  Of a large bank, each item and score offers
    ``choices`` + 1 examples, picked by the hash of their submission, so the bank can be broadcast.
    """
    per_submission = one_row_per_key(bank.select("item_id", "submission_id", "score", "code_snippet"),
                                     ["item_id", "submission_id"], [-F.col("score"), F.col("code_snippet")])
    offered = top_k_per_group(per_submission, ["item_id", "score"], [F.xxhash64("submission_id"), F.col("submission_id")], choices + 1)
    per_item = offered.groupBy("item_id").agg(F.collect_list(F.struct(
        "score", "submission_id", "code_snippet", _names(F.coalesce("code_snippet", F.lit(""))).alias("names"))).alias("_stored"))
    answered = join_small(tasks.select("submission_id", "item_id").distinct(), per_item, "item_id").join(
        texts.select("submission_id", _names(F.coalesce("code_context", F.lit(""))).alias("_own")), "submission_id", "left")

    def rated(example: Column) -> Column:
        shared = F.size(F.array_intersect(example["names"], F.coalesce("_own", F.array().cast("array<bigint>"))))
        every = F.size(example["names"]) + F.coalesce(F.size("_own"), F.lit(0)) - shared
        return F.struct((-example["score"]).alias("order"), F.coalesce(-F.try_divide(shared, every), F.lit(0.0)).alias("far"),
                        example["submission_id"].alias("submission_id"), example["score"].alias("score"),
                        example["code_snippet"].alias("code_snippet"))

    others = F.filter("_stored", lambda e: e["submission_id"] != F.col("submission_id"))
    near = answered.withColumn("_near", F.array_sort(F.transform(others, rated)))
    closest = F.filter("_near", lambda e, i: (i == 0) | (F.get("_near", i - 1)["order"] != e["order"]))
    chosen = near.select("submission_id", "item_id", F.transform(closest, lambda e: F.struct(
        e["submission_id"].alias("submission_id"), e["score"].alias("score"), e["code_snippet"].alias("code_snippet"))).alias("examples"))
    return tasks.join(chosen, ["submission_id", "item_id"], "left").select(*tasks.columns, "examples")


def task_requests(tasks: DataFrame, rubric: DataFrame, instructions: str = INSTRUCTIONS) -> DataFrame:
    """Add ``request``: a task's prompt without the submission (instructions, question, scale, examples)."""
    scale = F.array_join(F.transform("levels", lambda l: F.concat(
        F.format_number(l["score"], 1), F.lit(": "), l["criterion"])), "\n")
    items = rubric.select("item_id", "question", scale.alias("scale"))
    rows = join_small(tasks, items, "item_id", "inner")
    if "examples" in tasks.columns:
        examples = F.coalesce(F.array_join(F.transform("examples", lambda e: F.concat(
            F.lit("Example scored "), F.format_number(e["score"], 1), F.lit(":\n"),
            F.coalesce(e["code_snippet"], F.lit("")))), "\n\n"), F.lit(""))
    else:
        examples = F.lit("")
    return rows.withColumn("request", F.concat_ws(
        "\n\n", F.lit(instructions), F.concat(F.lit("Question: "), F.col("question")),
        F.concat(F.lit("Scale:\n"), F.col("scale")),
        F.when(F.length(examples) > 0, F.concat(F.lit("Examples:\n"), examples))))


SUBMISSION_HEAD = "\n\nSubmission:\n"


def render_prompts(tasks: DataFrame, rubric: DataFrame, contexts: DataFrame,
                   context_col: str = "code_context", instructions: str = INSTRUCTIONS) -> DataFrame:
    """Request text per task: instructions, question, score scale, examples, submission.

    Every row holds the whole submission; to call a judge, use ``judge_submissions``."""
    ctx = contexts.select("submission_id", F.col(context_col).alias("context"))
    rows = task_requests(tasks, rubric, instructions).join(ctx, "submission_id", "inner")
    return rows.withColumn("prompt", F.concat("request", F.lit(SUBMISSION_HEAD), "context"))


def submission_batches(tasks: DataFrame, rubric: DataFrame, contexts: DataFrame,
                       context_col: str = "code_context", instructions: str = INSTRUCTIONS) -> DataFrame:
    """One row per submission: its text and cells once, and the list of its ``tasks``.

    A submission has a few dozen tasks (items x models x repeats), each a short request."""
    per_task = F.struct("item_id", "model", "iteration", "request")
    asked = task_requests(tasks, rubric, instructions).groupBy("submission_id").agg(F.collect_list(per_task).alias("tasks"))
    return asked.join(contexts.select("submission_id", F.col(context_col).alias("context"), "cells"), "submission_id")


RESPONSE_FIELDS = [
    T.StructField("score_text", T.StringType()), T.StructField("code_snippet", T.StringType()),
    T.StructField("explanation", T.StringType()), T.StructField("reasoning", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("elapsed_s", T.DoubleType()),
]

Judge = Callable[[Mapping[str, object]], Mapping[str, object]]


def _call_judge(judge: Judge, row: Mapping[str, object]) -> tuple:
    start = time.perf_counter()
    try:
        resp = judge(row)
        texts = [resp.get(name) for name in ("score", "code_snippet", "explanation", "reasoning")]
        values = (*[None if text is None else str(text) for text in texts], None)
    except Exception as exc:
        values = (None, None, None, None, f"{type(exc).__name__}: {exc}")
    return values + (time.perf_counter() - start,)


def _answered(judge: Judge, tasks: Iterable[dict], calls_in_flight: int) -> Iterator[tuple[dict, tuple]]:
    """Each task with its answer, in order.  Tasks are made as the judge gets to them, since each
    holds a whole prompt."""
    if calls_in_flight == 1:
        for task in tasks:
            yield task, _call_judge(judge, task)
        return
    with ThreadPoolExecutor(max_workers=calls_in_flight) as pool:
        waiting = deque()
        for task in tasks:
            waiting.append((task, pool.submit(_call_judge, judge, task)))
            if len(waiting) >= 2 * calls_in_flight:
                first, answer = waiting.popleft()
                yield first, answer.result()
        for task, answer in waiting:
            yield task, answer.result()


ANSWERS_PER_BATCH = 1000
ROWS_AT_ONCE = 20  # each may hold a whole submission, which takes several times its size in Python


def _answer_rows(source: DataFrame, judge_factory: Callable[[], Judge], keep: list[T.StructField],
                 tasks_of: Callable[[dict], Iterable[dict]], calls_in_flight: int) -> DataFrame:
    """The judge's answers to all tasks of all rows of ``source``, beside the ``keep`` columns."""
    out_schema = T.StructType([*keep, *RESPONSE_FIELDS])

    types = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        tasks = (task for part in parts for row in part.to_pylist() for task in tasks_of(row))
        rows = ([task[f.name] for f in keep] + list(answer)
                for task, answer in _answered(judge_factory(), tasks, calls_in_flight))
        for some in batched(rows, ANSWERS_PER_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), types)], schema=types)

    return source.mapInArrow(run, out_schema)


def judge_batch(tasks: DataFrame, judge_factory: Callable[[], Judge], keep: list[str],
                partitions: int | None = None, calls_in_flight: int = 1) -> DataFrame:
    """Call the judge once per task row.

    ``judge_factory`` runs once per partition and returns a callable taking the task row
    (a dict) and returning ``score``, ``code_snippet``, ``explanation`` and ``reasoning``.
    Exceptions are caught per task and reported in ``error``; ``elapsed_s`` is the wall
    time of the call.  ``partitions`` spreads tasks over more Spark tasks when calls are
    slow; ``calls_in_flight`` caps concurrent calls within one Spark task (for I/O-bound
    judges; the judge must then be thread-safe).  Output order follows input order.
    """
    source = tasks.repartition(partitions) if partitions else tasks
    return _answer_rows(source, judge_factory, [source.schema[c] for c in keep], lambda row: [row], calls_in_flight)


def judge_submissions(batches: DataFrame, judge_factory: Callable[[], Judge], partitions: int | None = None,
                      calls_in_flight: int = 1) -> DataFrame:
    """As ``judge_batch`` for the rows of ``submission_batches``; returns a row per task.

    The prompts are put together where the judge runs, so a submission's text travels once
    however many tasks it has."""
    source = batches.repartition(partitions) if partitions else batches

    def tasks_of(row: dict) -> Iterator[dict]:
        shared = {"submission_id": row["submission_id"], "cells": row["cells"]}
        for task in row["tasks"]:
            yield {**shared, **task, "prompt": f"{task['request']}{SUBMISSION_HEAD}{row['context']}"}

    own = batches.schema["tasks"].dataType.elementType
    keep = [batches.schema["submission_id"], *(own[c] for c in TASK_KEY[1:])]
    return _answer_rows(source, judge_factory, keep, tasks_of, calls_in_flight)


class RuleJudge:
    """Offline judge: applies the rule table to the cells behind a task.

    Reads ``item_id`` and ``cells`` (``(cell_type, source)`` pairs) from the task row.
    """

    def __call__(self, task: Mapping[str, object]) -> Mapping[str, object]:
        given = task.get("cells")
        cells = [] if given is None else [(c["cell_type"], c["source"]) for c in given]
        score, snippet, criterion = RR.grade_text(str(task["item_id"]), cells)
        return {"score": score if score % 1 else int(score), "code_snippet": snippet or "",
                "explanation": criterion, "reasoning": f"offline rules for {task['item_id']}: {criterion}"}


def rule_judge_factory() -> Callable[[], Judge]:
    return RuleJudge
