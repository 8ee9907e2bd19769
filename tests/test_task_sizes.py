"""One task's share of the work stays the same however large a table is."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from markwell.operators import grading as GR
from markwell.operators import ml as ML
from markwell.plans import ingest, listings
from markwell.sources.tables import SCHEMAS


@pytest.fixture
def usage(spark, tmp_path):
    """2,000 records, each delivered twice, in one file of a table folder."""
    rows = spark.range(4000).select(
        F.format_string("2024-01-%02d", F.col("id") % 2000 % 28 + 1).alias("date"), (F.col("id") % 2000).cast("double").alias("nodeHours"),
        F.lit("interactive").alias("workloadType"),
        F.from_json(F.lit('{"clusterMetadata":{"nodeType":"n1"},"workloadMetadata":{"workspaceId":"7"}}'),
                    SCHEMAS["workload_usage"]["metadata"].dataType).alias("metadata"),
        F.expr("timestamp_ntz'2024-02-01' + make_interval(0, 0, 0, CAST(id DIV 2000 AS INT))").alias("received_at"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/workload_usage.parquet")
    return str(tmp_path)


def shuffled_into(df) -> list[int]:
    """Numbers of partitions that the plan deals rows into by whole records."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(date#\d+, nodeHours#\d+, workloadType#\d+, metadata#\d+, (\d+)\)", plan)]


def test_late_deliveries_are_counted_in_tasks_of_bounded_size(spark, usage, monkeypatch):
    monkeypatch.setattr(ingest, "RECORDS_PER_TASK", 100)
    report = ingest.late_delivery_report(spark, usage)
    assert shuffled_into(report) == [40]
    assert [(r.records, r.late_records) for r in report.collect()] == [(2000, 2000)]


def test_usage_is_loaded_in_tasks_of_bounded_size(spark, usage, monkeypatch):
    monkeypatch.setattr(ingest, "RECORDS_PER_TASK", 100)
    raw = ingest.read_table(spark, usage, "workload_usage")
    held = ingest.deduplicated_records(raw).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held <= 100
    assert ingest.usage_ingest(spark, usage, "usage_in_small_tasks").count() == 2000


def test_a_busy_day_is_written_in_tasks_of_bounded_size(spark, usage, monkeypatch):
    monkeypatch.setattr(ingest, "RECORDS_PER_TASK", 100)
    raw = ingest.read_table(spark, usage, "workload_usage").withColumn("date", F.lit("2024-01-01"))
    table = ingest.ingest_usage(raw, "usage_of_a_busy_day", "usage_of_a_busy_day_quarantine")
    rows = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 2000 and max(rows) < 200


def test_preferences_come_from_tasks_of_bounded_size(spark, usage, monkeypatch):
    monkeypatch.setattr(ingest, "RECORDS_PER_TASK", 100)
    preferences = ingest.customer_preferences(spark, usage)
    assert shuffled_into(preferences) == [40]
    assert [(r.workspace_id, r.node_hours) for r in preferences.collect()] == [("7", 1999000.0)]


def test_spikes_come_from_tasks_of_bounded_size(spark, usage, monkeypatch):
    monkeypatch.setattr(ingest, "RECORDS_PER_TASK", 100)
    spikes = ingest.usage_spikes(spark, usage)
    assert shuffled_into(spikes) == [40]
    assert sum(r.node_hours for r in spikes.collect()) == 1999000.0


def rows_per_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tree_learners_get_rows_in_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ML, "SLOTS_PER_TASK", 2000)
    seen, fit = [], ML.GBTRegressor.fit
    monkeypatch.setattr(ML.GBTRegressor, "fit", lambda self, df: seen.append(rows_per_partition(df)) or fit(self, df))
    df = listings.with_split(spark, small_dir)
    train = df.where("split = 'train'")
    model = ML.fit_pipeline(train, ML.CATEGORICAL, listings._features(df), "gradient_boosting")
    assert max(seen) < train.count() / 4
    assert model.transform(df.where("split = 'test'")).where("isnan(prediction)").count() == 0


def test_all_price_models_share_rows_in_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ML, "SLOTS_PER_TASK", 2000)
    seen, fit = [], ML.DecisionTreeRegressor.fit
    monkeypatch.setattr(ML.DecisionTreeRegressor, "fit", lambda self, df: seen.append(rows_per_partition(df)) or fit(self, df))
    assert listings.listing_price_models(spark, small_dir).count() == 3
    assert max(seen) < listings.with_split(spark, small_dir).where("split = 'train'").count() / 4


@pytest.mark.parametrize("calls_in_flight", [1, 3])
def test_prompts_are_made_one_after_the_other(spark, calls_in_flight):
    def factory():
        import tracemalloc
        tracemalloc.start()
        return lambda task: {"score": tracemalloc.get_traced_memory()[1] >> 20}

    # a made-up submission of 1 MB with 200 tasks
    batches = spark.range(1).select(
        F.col("id").alias("submission_id"), F.repeat(F.lit("x"), 1 << 20).alias("context"),
        F.expr("array(named_struct('cell_type', 'code', 'source', 'x'))").alias("cells"),
        F.expr("transform(sequence(1, 200), i -> named_struct('item_id', 'a', 'model', 'm', 'iteration', i, 'request', 'r'))").alias("tasks"))
    answers = GR.judge_submissions(batches, factory, calls_in_flight=calls_in_flight).collect()
    assert [a.iteration for a in answers] == list(range(1, 201))
    assert max(int(a.score_text) for a in answers) < 40


def test_few_submissions_are_held_at_once(spark):
    def factory():
        import tracemalloc
        tracemalloc.start()
        return lambda task: {"score": tracemalloc.get_traced_memory()[1] >> 20}

    # made-up submissions of 500 cells
    batches = spark.range(400).coalesce(1).select(
        F.col("id").alias("submission_id"), F.lit("x").alias("context"),
        F.expr("transform(sequence(1, 500), i -> named_struct('cell_type', 'code', 'source', concat('select ', id, ' + ', i)))").alias("cells"),
        F.expr("array(named_struct('item_id', 'a', 'model', 'm', 'iteration', 1, 'request', 'r'))").alias("tasks"))
    answers = GR.judge_submissions(batches, factory).collect()
    assert [a.submission_id for a in answers] == list(range(400))
    assert max(int(a.score_text) for a in answers) < 20
