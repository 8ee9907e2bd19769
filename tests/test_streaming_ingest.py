"""Usage ingest, the two streaming aggregates (multi-batch, late copies, restart) and
table annotation."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from markwell.plans import grading as PG
from markwell.plans import ingest as PI
from markwell.sources.tables import SCHEMAS
from markwell.streaming import agreement as SA
from markwell.streaming import usage_hours as SU
from tests.conftest import assert_matches_sql, duck, rows_equal


def test_usage_ingest_matches_sql(spark, sf_dir):
    assert_matches_sql(PI.usage_ingest(spark, sf_dir), PI.USAGE_INGEST_SQL, sf_dir)


def test_usage_ingest_on_odd_rows_and_rerun(spark, odd_dir):
    raw = spark.read.schema(SCHEMAS["workload_usage"]).parquet(os.path.join(odd_dir, "workload_usage.parquet"))
    table, quarantine = "t_usage", "t_usage_quarantine"
    first = PI.ingest_usage(raw, table, quarantine).collect()
    again = PI.ingest_usage(raw, table, quarantine).collect()
    ok, msg = rows_equal(first, again)
    assert ok, msg
    expected = duck(odd_dir).sql(PI.USAGE_INGEST_SQL).fetchall()
    ok, msg = rows_equal(first, expected)
    assert ok, msg
    assert spark.table(table).count() == len(first)
    q = spark.table(quarantine)
    assert q.where("reason IS NULL").count() == 0


def test_usage_ingest_quarantine_reasons(spark):
    meta = {"clusterMetadata": {"containerIsSpot": True, "nodeType": "n"}, "runtimeMetadata": {"sparkVersion": "v"},
            "workloadMetadata": {"workspaceId": "1", "clusterId": "c", "shardName": "s"}}
    no_ws = {**meta, "workloadMetadata": {"workspaceId": None, "clusterId": "c", "shardName": "s"}}
    # made-up deliveries: one good record delivered twice, and one record per rejection reason
    rows = [("2026-01-02", 1.0, "interactive", meta, "2026-01-03 00:00:00"),
            ("2026-01-02", 1.0, "interactive", meta, "2026-01-20 00:00:00"),
            ("2026-02-30", 1.0, "interactive", meta, "2026-03-01 00:00:00"),
            ("2026-01-05", 1.0, "interactive", None, "2026-01-06 00:00:00"),
            ("2026-01-05", 2.0, "interactive", no_ws, "2026-01-06 00:00:00"),
            ("2026-01-05", None, "interactive", meta, "2026-01-06 00:00:00"),
            ("2026-01-05", -1.0, "interactive", meta, "2026-01-06 00:00:00")]
    df = spark.createDataFrame(rows, SCHEMAS["workload_usage"].simpleString().replace("received_at:timestamp_ntz",
                                                                                      "received_at:string"))
    df = df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    out = PI.ingest_usage(df, "t_reasons", "t_reasons_quarantine").collect()
    assert len(out) == 1 and str(out[0].received_at) == "2026-01-03 00:00:00"
    reasons = sorted(r.reason for r in spark.table("t_reasons_quarantine").collect())
    assert reasons == ["invalid date", "missing metadata", "missing node hours", "missing workspace id",
                       "negative node hours"]


def _deliver(spark, base_dir, landing, slices, n_slices=6):
    """Write the given slices of the table (in arrival order) as delivery files."""
    src = spark.read.parquet(os.path.join(base_dir, "workload_usage.parquet"))
    ranked = src.withColumn("_slice", F.ntile(n_slices).over(Window.orderBy("received_at")))
    for i in slices:
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(landing, f"delivery_{i:03d}"))


def test_streaming_hours_matches_sql(spark, sf_dir):
    assert_matches_sql(SU.streaming_daily_workspace_hours(spark, sf_dir), SU.STREAMING_DAILY_WORKSPACE_HOURS_SQL,
                       sf_dir)


def test_streaming_hours_restart_from_checkpoint(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    _deliver(spark, small_dir, landing, [1, 2, 3])
    SU.run_daily_hours(spark, landing + "/*", ckpt, out, max_files_per_trigger=1, compact_every=2)
    _deliver(spark, small_dir, landing, [4, 5, 6])
    result = SU.run_daily_hours(spark, landing + "/*", ckpt, out, max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(out + "__snapshots")
    expected = duck(small_dir).sql(SU.STREAMING_DAILY_WORKSPACE_HOURS_SQL).fetchall()
    got = result.select("usage_date", "workspace_id", "node_hours", "records").collect()
    ok, msg = rows_equal(got, expected)
    assert ok, msg


def test_judge_agreement_stream_matches_sql(spark, sf_dir):
    assert_matches_sql(SA.streaming_judge_agreement(spark, sf_dir), SA.STREAMING_JUDGE_AGREEMENT_SQL, sf_dir)


def test_judge_agreement_stream_retry_arrives_later(spark, sf_dir, tmp_path):
    src = spark.read.parquet(os.path.join(sf_dir, "judgements.parquet"))
    landing = str(tmp_path / "j")
    early = src.where(F.col("judged_at") < F.lit("2026-04-01").cast("timestamp_ntz"))
    late = src.where(F.col("judged_at") >= F.lit("2026-04-01").cast("timestamp_ntz"))
    early.coalesce(1).write.parquet(os.path.join(landing, "a"))
    ckpt, out = str(tmp_path / "ck"), str(tmp_path / "tasks")
    SA.run_judge_agreement(spark, landing + "/*", sf_dir, ckpt, out)
    late.coalesce(1).write.parquet(os.path.join(landing, "b"))
    result = SA.run_judge_agreement(spark, landing + "/*", sf_dir, ckpt, out)
    expected = duck(sf_dir).sql(SA.STREAMING_JUDGE_AGREEMENT_SQL).fetchall()
    ok, msg = rows_equal(result.collect(), expected)
    assert ok, msg


def test_annotate_text_closed_set(spark, small_dir):
    rows = PG.annotate_text(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert (r.label in ("high", "low")) != (r.error is not None)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_annotator_errors_are_recorded(spark):
    from markwell.operators.annotate import annotate
    # made-up rows: the second answer falls outside the closed set, the third fails
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string")

    def factory():
        def judge(row):
            if row["text"] is None:
                raise ValueError("empty")
            return ("high", 0.9) if row["text"] == "a" else ("maybe", 0.5)
        return judge
    got = {r.doc_id: (r.label, r.error is not None) for r in annotate(df, ["doc_id"], factory, ["high", "low"]).collect()}
    assert got == {1: ("high", False), 2: (None, True), 3: (None, True)}


def test_annotator_held_out_accuracy(spark, data_root_dir):
    # the thresholds were chosen on sf0.01; sf0.1 is held out
    rows = PG.annotate_text(spark, os.path.join(data_root_dir, "sf0.1")).where("human_quality IS NOT NULL").collect()
    accuracy = sum(1 for r in rows if r.agrees) / len(rows)
    assert accuracy >= 0.95
