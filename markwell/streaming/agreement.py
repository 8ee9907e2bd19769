"""Judge agreement with human labels over a stream of judgements.

The latest judgement of each grading task is kept by a streaming aggregate
(``max_by`` on judged time, then judgement id) in update mode, so a retry that arrives
later replaces the task's earlier row; each micro-batch's changed tasks go to a
changelog.  Agreement per model is computed from the current task rows joined to the
current human labels.  Progress is checkpointed, so a restart neither loses nor
double-counts tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.functions.text import norm_key, parse_decimal
from markwell.operators.evaluation import current_human_scores
from markwell.session import fresh_dir
from markwell.sources.tables import SCHEMAS, read_table
from markwell.streaming.changelog import changelog_writer, current_values, stream_source

TASK = ["submission_id", "item_id", "model", "iteration"]


def latest_task_rows(stream: DataFrame) -> DataFrame:
    keyed = stream.withColumn("item_id", norm_key(F.col("item_id")))
    latest = keyed.groupBy(*TASK).agg(F.max_by(F.struct("judged_at", "judgement_id", "score_text"),
                                               F.struct("judged_at", "judgement_id")).alias("_v"))
    return latest.select(*TASK, F.col("_v.judged_at").alias("judged_at"),
                         F.col("_v.judgement_id").alias("judgement_id"), F.col("_v.score_text").alias("score_text"))


def run_latest_tasks(spark: SparkSession, source: str, checkpoint: str, output: str,
                     max_files_per_trigger: int | None = None, compact_every: int | None = 20) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["judgements"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (latest_task_rows(reader.parquet(source)).writeStream.outputMode("update")
             .foreachBatch(changelog_writer(output, TASK, compact_every)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_values(spark, output, TASK)


def agreement_per_model(tasks: DataFrame, rubric: DataFrame, labels: DataFrame) -> DataFrame:
    scored_items = rubric.where(F.col("levels").isNotNull()).select("item_id")
    rows = (tasks.join(F.broadcast(scored_items), "item_id", "left_semi")
            .withColumn("score", parse_decimal(F.col("score_text")))
            .join(labels.select("submission_id", "item_id", "human_score"), ["submission_id", "item_id"], "left"))
    labelled = F.col("score").isNotNull() & F.col("human_score").isNotNull()
    out = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & (F.col("score") == F.col("human_score"))).alias("matches"))
    return out.withColumn("match_rate", F.try_divide(F.col("matches"), F.col("labelled")).cast("double"))


def run_judge_agreement(spark: SparkSession, source: str, base_dir: str, checkpoint: str, output: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    tasks = run_latest_tasks(spark, source, checkpoint, output, max_files_per_trigger)
    labels = current_human_scores(read_table(spark, base_dir, "human_scores"))
    return agreement_per_model(tasks, read_table(spark, base_dir, "rubric_items"), labels)


def streaming_judge_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "judge_agreement_stream")
    return run_judge_agreement(spark, stream_source(base_dir, "judgements"), base_dir, f"{run}/checkpoint",
                               f"{run}/tasks")


STREAMING_JUDGE_AGREEMENT_SQL = r"""
WITH latest AS (
  SELECT submission_id, lower(trim(item_id)) AS item_id, model, iteration, score_text FROM judgements
  QUALIFY row_number() OVER (PARTITION BY submission_id, lower(trim(item_id)), model, iteration
                             ORDER BY judged_at DESC, judgement_id DESC) = 1),
scored AS (
  SELECT l.*, CASE WHEN regexp_full_match(trim(score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN CAST(trim(score_text) AS DOUBLE) END AS score
  FROM latest l WHERE item_id IN (SELECT item_id FROM rubric_items WHERE levels IS NOT NULL)),
human AS (
  SELECT submission_id, lower(trim(item_id)) AS item_id, human_score FROM human_scores
  QUALIFY row_number() OVER (PARTITION BY submission_id, lower(trim(item_id))
                             ORDER BY graded_at DESC, grader ASC, human_score ASC NULLS FIRST) = 1)
SELECT s.model, count(*) AS tasks,
       count(*) FILTER (WHERE s.score IS NOT NULL AND h.human_score IS NOT NULL) AS labelled,
       count(*) FILTER (WHERE s.score = h.human_score) AS matches,
       CAST(count(*) FILTER (WHERE s.score = h.human_score) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE s.score IS NOT NULL AND h.human_score IS NOT NULL), 0) AS match_rate
FROM scored s LEFT JOIN human h ON s.submission_id = h.submission_id AND s.item_id = h.item_id
GROUP BY s.model
"""
