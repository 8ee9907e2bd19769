"""Edge cases on small inputs built here: empty tables, 19-digit ids at the 64-bit
limits, ties, NULL flags, a key holding a third of all rows, and judge answers that are
off-scale or not numbers."""

import random

from pyspark.sql import functions as F

from markwell.operators import evaluation as EV
from markwell.operators import usage as U
from markwell.operators.ranking import one_row_per_key, positions, running_totals, top_k_per_group
from markwell.sources.tables import SCHEMAS

def usage_rows(spark, rows):
    """Made-up usage records: (date, hours, type, workspace, cluster, spot)."""
    data = [(d, h, t, None if ws == "NOMETA" else ((spot, "n"), ("v1",), (ws, cl, "s")), None)
            for d, h, t, ws, cl, spot in rows]
    return spark.createDataFrame(data, SCHEMAS["workload_usage"])


def test_empty_usage_table(spark):
    empty = spark.createDataFrame([], SCHEMAS["workload_usage"])
    assert U.workspace_ids(empty).count() == 0
    assert U.workspace_row_counts(empty).count() == 0
    r = U.reconcile_counts(empty).first()
    assert (r.groups, r.summed_rows, r.table_rows, r.matches) == (0, 0, 0, True)
    assert U.count_clusters(empty).first().n_clusters == 0
    assert U.mixed_clusters(empty).count() == 0


def test_extreme_ids_keep_exact_order(spark):
    ids = ["9223372036854775807", "9223372036854775806", "-9223372036854775808", "-9223372036854775807",
           "12", "-12", "007", "x1", "99999999999999999999"]
    df = usage_rows(spark, [("2026-01-01", 1.0, "interactive", i, "c", True) for i in ids])
    got = {r.workspace_id: r for r in U.workspace_ids(df).collect()}
    numeric = sorted((int(i), i) for i in ids if i.lstrip("-").isdigit() and -2 ** 63 <= int(i) < 2 ** 63)
    assert [got[i].numeric_pos for _, i in numeric] == list(range(1, len(numeric) + 1))
    assert got["x1"].numeric_pos is None and got["99999999999999999999"].numeric_pos is None
    mag = sorted(numeric, key=lambda t: (abs(t[0]), t[0], t[1]))
    assert [got[i].magnitude_pos for _, i in mag] == list(range(1, len(mag) + 1))
    assert [got[i].text_pos for i in sorted(ids)] == list(range(1, len(ids) + 1))


def test_null_flags_and_null_metadata(spark):
    df = usage_rows(spark, [("2026-01-01", 1.0, "x", "w", "c", True), ("2026-01-01", 1.0, "x", "w", "c", None),
                            ("2026-01-02", 1.0, "x", "w", "c", False), ("2026-01-02", 2.0, "x", "NOMETA", None, None)])
    split = U.spot_split(df, [U.CLUSTER]).collect()
    assert [(r.spot_rows, r.on_demand_rows, r.total_rows) for r in split] == [(1, 1, 3)]
    counts = {r.workspace_id: r.row_count for r in U.workspace_row_counts(df).collect()}
    assert counts == {"w": 3, None: 1}


def test_positions_with_ties_and_one_partition(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, 2, 2, 5]], "v int")
    got = sorted((r.v, r.pos) for r in positions(df, [F.col("v")], partitions=1).collect())
    assert [p for _, p in got] == [1, 2, 3, 4, 5]
    empty = spark.createDataFrame([], "v int")
    assert running_totals(empty, [F.col("v")], partitions=4).count() == 0


def test_off_scale_and_unparsable_scores(spark):
    rubric = spark.createDataFrame(
        [("sql_3", "sql", 3, "q", [(15.0, "yes"), (0.0, "no")], True), ("ext_1", "sql", 7, "q", None, False)],
        SCHEMAS["rubric_items"])
    # made-up judge answers: on scale, off scale, text with units, NaN, blank, unscored item, failed call
    rows = [(1, 1, "sql_3", "m", 1, " 15 ", None), (2, 1, "sql_3", "m", 2, "14", None),
            (3, 1, "SQL_3", "m", 3, "15 points", None), (4, 1, "sql_3", "m", 4, "NaN", None),
            (5, 1, "sql_3", "m", 5, "", None), (6, 1, "ext_1", "m", 1, None, None),
            (7, 1, "sql_3", "m", 6, None, "timeout")]
    j = spark.createDataFrame(
        [(jid, sid, item, model, it, text, "s", "e", "r", err, 1.0, None) for jid, sid, item, model, it, text, err in rows],
        SCHEMAS["judgements"])
    got = {r.judgement_id: (r.item_id, r.score, r.on_scale, r.failed) for r in EV.clean_judgements(j, rubric).collect()}
    assert got == {1: ("sql_3", 15.0, True, False), 2: ("sql_3", 14.0, False, False),
                   3: ("sql_3", None, None, False), 4: ("sql_3", None, None, False),
                   5: ("sql_3", None, None, False), 6: ("ext_1", None, None, False),
                   7: ("sql_3", None, None, True)}


def test_retries_keep_latest_row(spark):
    rubric = spark.createDataFrame([("sql_3", "sql", 3, "q", [(15.0, "yes"), (0.0, "no")], True)],
                                   SCHEMAS["rubric_items"])
    t = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    j = spark.createDataFrame(
        [(1, 1, "sql_3", "m", 1, "0", None), (2, 1, "sql_3", "m", 1, "15", None), (3, 1, "sql_3", "m", 1, "0", None)],
        "judgement_id long, submission_id long, item_id string, model string, iteration int, score_text string, "
        "error string")
    j = (j.withColumn("judged_at", F.when(F.col("judgement_id") == 3, t).otherwise(t + F.expr("INTERVAL 1 DAY")))
         .withColumn("code_snippet", F.lit(None).cast("string")).withColumn("explanation", F.lit(None).cast("string"))
         .withColumn("reasoning", F.lit(None).cast("string")).withColumn("elapsed_s", F.lit(1.0)))
    got = EV.clean_judgements(j, rubric).collect()
    assert len(got) == 1 and got[0].judgement_id == 2 and got[0].score == 15.0


def test_hot_key_top_k_and_dedup_match_brute_force(spark):
    rng = random.Random(7)
    # made-up rows: key 1 holds a third of all rows, with repeated dates
    rows = [(1 if i % 3 == 0 else rng.randint(2, 200), rng.randint(0, 50), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k long, d int, id long").repartition(6)
    got = {(r.k, r.id) for r in top_k_per_group(df, ["k"], [F.col("d").desc(), F.col("id")], 2).collect()}
    expected = set()
    for k in {r[0] for r in rows}:
        best = sorted([r for r in rows if r[0] == k], key=lambda r: (-r[1], r[2]))[:2]
        expected |= {(k, r[2]) for r in best}
    assert got == expected
    picked = {r.k: r.id for r in one_row_per_key(df, ["k"], [-F.col("d"), F.col("id")]).collect()}
    assert picked == {k: min((r for r in rows if r[0] == k), key=lambda r: (-r[1], r[2]))[2] for k in picked}
    assert len(picked) == len({r[0] for r in rows})
