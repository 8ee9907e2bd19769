"""Grades, reports, intake of submitted files and free questions."""

from collections import Counter, defaultdict

import pytest

from markwell.operators.annotate import answer_questions, compared_value
from markwell.plans import grading, judging
from markwell.sources.intake import match_submissions
from markwell.sources.tables import SCHEMAS, read_table


def test_grades_and_review_queue_match_plain_python(spark, sf_dir):
    rows = lambda df: [r.asDict(recursive=True) for r in df.collect()]
    on_scale = {r["judgement_id"] for r in rows(judging.clean_judgements(spark, sf_dir)) if r["on_scale"]}
    usable = defaultdict(list)
    for r in rows(judging.verify_evidence(spark, sf_dir)):
        if r["judgement_id"] in on_scale:
            usable[r["submission_id"], r["item_id"]].append(r["final_score"])
    labels = {(r["submission_id"], r["item_id"]): r["human_score"]
              for r in rows(judging.current_human_scores(spark, sf_dir))}
    grades, queue = {}, {}
    for who in rows(read_table(spark, sf_dir, "roster")):
        grade = [0.0, 0.0, 0, 0, 0]
        for item in rows(read_table(spark, sf_dir, "rubric_items")):
            if item["levels"] is None or item["section"] != who["section"].strip().lower():
                continue
            key, top = (who["submission_id"], item["item_id"]), max(level["score"] for level in item["levels"])
            label, scores = labels.get(key), usable[who["submission_id"], item["item_id"]]
            counts = Counter(scores)
            agreed = min(counts, key=lambda s: (-counts[s], s)) if scores else None
            grade[0] += label if label is not None else agreed or 0.0
            grade[1] += top
            grade[2 if label is not None else 3 if scores else 4] += 1
            if label is None and len(counts) != 1:
                low, high = min(scores, default=None), max(scores, default=None)
                queue[key] = (len(scores), low, high, (high - low) / top if scores else None)
        if grade[1]:
            grades[who["submission_id"]] = tuple(grade)
    found = judging.final_grades(spark, sf_dir).collect()
    assert {r[0]: tuple(r[3:]) for r in found} == grades and len(found) == len(grades)
    found = judging.review_queue(spark, sf_dir).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == queue and len(found) == len(queue)


def test_intake_reads_files_of_any_name(spark, tmp_path):
    # file names and texts made up for the test
    texts = {"/a/one.sql": "x\r\n \n", "/a/_two 100%.py": "", "/.b/é.v1.ipynb": "﻿ß\n" * 50_000, "/a/extra": "?", "/a/b c/d/.e": "!", "/top": ""}
    for path, text in texts.items():
        (tmp_path / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path[1:]).write_bytes(text.encode())
    stems = ["/a/one", "/a/_two 100%", "/.b/é.v1", "/a/ONE", "/a/one"]
    roster = spark.createDataFrame([(i, "c", " SQL ", s, None, None) for i, s in enumerate(stems)], SCHEMAS["roster"])
    found = {(r.path, r.submission_id, r.section, r.status): r.content
             for r in match_submissions(spark, str(tmp_path), roster).collect()}
    assert found == {
        ("/a/one.sql", 0, "sql", "received"): texts["/a/one.sql"],
        ("/a/one.sql", 4, "sql", "received"): texts["/a/one.sql"],
        ("/a/_two 100%.py", 1, "sql", "received"): "",
        ("/.b/é.v1.ipynb", 2, "sql", "received"): texts["/.b/é.v1.ipynb"],
        (None, 3, "sql", "missing"): None,
        ("/a/extra", None, None, "unlisted"): "?",
        ("/a/b c/d/.e", None, None, "unlisted"): "!",
        ("/top", None, None, "unlisted"): ""}


def test_answers_come_from_the_text(spark):
    def judge(question, context):
        if context == "fails":
            raise ValueError("no reply")
        return {"quote?": "b c", "invent?": "nowhere"}.get(question, "")

    texts = spark.createDataFrame([(1, "a b c"), (2, "fails"), (3, None)], "id long, text string")
    found = answer_questions(texts, "id", "text", ["quote?", "invent?", "quote?", "blank?"], lambda: judge).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "quote?", "b c", None), (1, "invent?", None, None), (1, "blank?", None, None),
        *[(2, q, None, "no reply") for q in ("quote?", "invent?", "blank?")]], key=str)


def test_compared_value_is_found_in_code(spark, sf_dir):
    ask = "Which workspace id are the hours for?"
    assert compared_value(ask, "WHERE m.workspaceId = '-42' GROUP BY") == "-42"
    assert compared_value(ask, 'df.filter(col("workspace_id") == "7")') == "7"
    assert compared_value(ask, "SELECT workspaceId FROM t") is None
    answers = grading.ask_submissions(spark, sf_dir)
    assert answers.where("answer is not null").count() > 0 and answers.where("error is not null").count() == 0
