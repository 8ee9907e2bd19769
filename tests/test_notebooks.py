"""Notebook parsing: the three formats give the same cells; broken files are quarantined."""

import base64
import json

from pyspark.sql import functions as F

from markwell.plans import notebooks as PN
from markwell.sources import notebooks as NB

# Made-up notebook content in the three supported formats, all describing the same cells.
CELLS = [
    ("markdown", "# Challenge\n\nIntro text"),
    ("code", "SELECT 1;"),
    ("markdown", "### Question 1\n\nMake a view."),
    ("code", "CREATE VIEW v AS SELECT * FROM t;\nDESCRIBE v;"),
    ("markdown", "### Question 2"),
    ("code", "SELECT DISTINCT a\nFROM v;"),
    ("code", "-- scratch"),
]


def as_json(cells, list_source=True):
    nb = {"nbformat": 4, "cells": [
        {"cell_type": t, "metadata": {},
         "source": [line + "\n" for line in s.split("\n")[:-1]] + [s.split("\n")[-1]] if list_source else s}
        for t, s in cells]}
    return json.dumps(nb, indent=1)


def as_commented(cells):
    parts = []
    for t, s in cells:
        if t == "markdown":
            parts.append("-- MAGIC %md\n" + "\n".join("-- MAGIC " + line if line else "-- MAGIC" for line in s.split("\n")))
        else:
            parts.append("-- DBTITLE 1,Answer\n" + s)
    return "-- notebook source\n" + "\n\n-- COMMAND ----------\n\n".join(parts) + "\n"


def as_percent(cells):
    parts = []
    for t, s in cells:
        body = "\n".join("# " + line for line in s.split("\n")) if t == "markdown" else s
        parts.append(f"# %% [{t}]\n{body}\n")
    return "\n".join(parts)


def files_df(spark, rows):
    return spark.createDataFrame(rows, "path string, content string, encoding string, size_bytes bigint, "
                                       "modified_at timestamp_ntz")


def roster_df(spark, rows):
    return spark.createDataFrame(rows, "submission_id bigint, candidate string, section string, path string, "
                                       "cohort string, submitted_at timestamp_ntz")


def build(spark):
    contents = {
        1: ("/e/sql/a/n1.ipynb", as_json(CELLS), None),
        2: ("/e/sql/a/n2.ipynb", base64.b64encode(as_json(CELLS, list_source=False).encode()).decode(), "base64"),
        3: ("/e/sql/b/n3.sql", as_commented(CELLS), None),
        4: ("/e/sql/c/n4.py", as_percent(CELLS), None),
        5: ("/e/sql/d/n5.sql", "", None),
        6: ("/e/sql/d/n6.ipynb", '{"nbformat": 4, "cells": [', None),
        7: ("/e/sql/d/n7.ipynb", "%%% not base64 %%%", "base64"),
    }
    files = files_df(spark, [(p, c, e, len(c), None) for p, c, e in contents.values()]
                     + [("/e/unsorted/x.py", "# stray", None, 7, None)])
    roster = roster_df(spark, [(k, f"cand{k}", " SQL", p.rsplit(".", 1)[0], None, None) for k, (p, _, _) in contents.items()]
                       + [(99, "nobody", "sql", "/e/sql/missing/file", None, None)])
    return NB.submissions_with_cells(files, roster)


def test_three_formats_give_the_same_cells(spark):
    subs = build(spark)
    cells = NB.explode_cells(subs).collect()
    by_sub = {}
    for r in cells:
        by_sub.setdefault(r.submission_id, []).append((r.cell_no, r.cell_type, r.source))
    expected = [(i, t, s) for i, (t, s) in enumerate(CELLS)]
    for sid in (1, 2, 3, 4):
        assert sorted(by_sub[sid]) == expected, sid
    assert set(by_sub) == {1, 2, 3, 4}


def test_unreadable_files_are_quarantined_with_reasons(spark):
    q = {r.submission_id: r.reason for r in NB.quarantine(build(spark)).collect()}
    assert q == {5: "empty", 6: "bad_json", 7: "bad_base64"}


def test_contexts_join_code_and_markdown_in_order(spark):
    ctx = {r.submission_id: r for r in NB.contexts(build(spark)).collect()}
    code = "\n".join(s for t, s in CELLS if t == "code")
    full = "\n".join(s for _, s in CELLS)
    assert ctx[3].code_context == code and ctx[3].full_context == full
    assert set(ctx) == {1, 2, 3, 4}


def test_ablation_blanks_only_the_question_code(spark):
    rows = NB.ablations(build(spark)).where(F.col("submission_id") == 3).collect()
    variants = {}
    for r in rows:
        variants.setdefault(r.ablated_question, {})[r.cell_no] = r.source
    assert set(variants) == {1, 2}
    assert variants[1][3] == "" and variants[1][5] == CELLS[5][1] and variants[1][1] == CELLS[1][1]
    assert variants[2][5] == "" and variants[2][6] == "" and variants[2][3] == CELLS[3][1]
    assert variants[2][4] == CELLS[4][1]


def test_corpus_parses_and_writes_tables(spark, sf_dir):
    cells = PN.notebook_cells(spark, sf_dir)
    assert cells.columns == ["submission_id", "cell_no", "cell_type", "source"]
    assert cells.count() > 0
    keys = cells.groupBy("submission_id", "cell_no").count().where("count > 1").count()
    assert keys == 0
    ctx = PN.notebook_context(spark, sf_dir)
    assert ctx.count() == cells.select("submission_id").distinct().count()
    abl = PN.ablate_answers(spark, sf_dir)
    assert abl.where("ablated_question IS NULL").count() == 0


def test_ablation_check_and_section_totals(spark, sf_dir):
    from markwell.plans import grading as PG
    rows = PG.ablation_check(spark, sf_dir).collect()
    assert rows
    for r in rows:
        if r.item_id is not None and r.original_score is not None:
            assert r.zeroed == (r.ablated_score == 0)
    totals = PG.section_totals(spark, sf_dir).collect()
    assert totals and all(0 <= r.share <= 1 for r in totals)


def test_ablation_property_for_sql_and_ml(spark, sf_dir):
    from markwell.plans import grading as PG
    rows = PG.ablation_check(spark, sf_dir).where("item_id IS NOT NULL AND section IN ('sql', 'ml')").collect()
    assert rows
    assert all(r.zeroed and r.others_unchanged for r in rows)


def test_candidate_report_covers_every_item(spark, sf_dir):
    from markwell.plans import grading as PG
    rows = PG.candidate_report(spark, sf_dir).collect()
    per_sub = {}
    for r in rows:
        per_sub.setdefault((r.submission_id, r.section), set()).add(r.item_id)
    sizes = {"sql": 6, "optimization": 8, "ml": 5}
    assert per_sub and all(len(items) == sizes[sec] for (_, sec), items in per_sub.items())
    assert all((r.agrees is None) == (r.human_score is None) for r in rows)


def test_cohort_scores(spark, sf_dir):
    from markwell.plans import grading as PG
    rows = PG.cohort_scores(spark, sf_dir).collect()
    assert rows and sum(r.submissions for r in rows) == PG.section_totals(spark, sf_dir).count()
    for r in rows:
        assert r.min_share <= r.q1_share <= r.median_share <= r.q3_share <= r.max_share
        assert r.cohort is None or r.cohort == r.cohort.strip().lower()
