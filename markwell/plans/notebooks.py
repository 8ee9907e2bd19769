"""Notebook corpus jobs: cells, contexts and answer-ablated variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markwell.session import fresh_dir
from markwell.sources import notebooks as NB
from markwell.sources.tables import read_table


def submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster-matched notebook files with their parsed cell arrays."""
    return NB.submissions_with_cells(read_table(spark, base_dir, "notebook_files"), read_table(spark, base_dir, "roster"))


def write_cells(subs: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the cells table and the quarantine of unreadable files under ``out_dir``."""
    cells_path, quarantine_path = f"{out_dir}/cells", f"{out_dir}/quarantine"
    NB.explode_cells(subs).write.mode("overwrite").parquet(cells_path)
    NB.quarantine(subs).write.mode("overwrite").parquet(quarantine_path)
    return cells_path, quarantine_path


def notebook_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every submitted notebook into ordered cells; write the cells table and the
    quarantine of unreadable files, and return the cells table."""
    cells_path, _ = write_cells(submissions(spark, base_dir), fresh_dir(spark, "notebook_cells"))
    return spark.read.parquet(cells_path)


def notebook_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return NB.contexts(submissions(spark, base_dir))


def ablate_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return NB.ablations(submissions(spark, base_dir))
