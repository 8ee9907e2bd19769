"""Submitted files in a folder, matched to the roster.

Spark's file sources skip names that begin with ``_`` or ``.``, and submissions may have
any name.  So the folder is listed here, matched by path alone, and each file is read in
the task that needs it; texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.functions.text import norm_key
from markwell.sources.notebooks import file_stem


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (path or URI) and the folder's path in it."""
    store, path = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))
    return store, path.rstrip("/")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` of every file at any depth, from the folder down, with a leading ``/``.

    The names right below the folder pass through Spark's driver.  Everything further down
    is listed by tasks, one folder of the first level at a time.
    """
    store, base = open_folder(folder)
    first = store.get_file_info(fs.FileSelector(base))

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                waiting = [base + path]
                while waiting:  # one folder's names in memory at a time
                    found = store.get_file_info(fs.FileSelector(waiting.pop()))
                    waiting += [f.path for f in found if f.type == fs.FileType.Directory]
                    yield pa.RecordBatch.from_pydict({"path": pa.array([f.path[len(base):] for f in found if f.is_file], pa.string())})

    names = lambda kind: spark.createDataFrame([(f.path[len(base):],) for f in first if f.type == kind], "path string")
    folders = names(fs.FileType.Directory)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return names(fs.FileType.File).unionByName(folders.repartition(parts).mapInArrow(below, "path string"))


def with_content(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``content``: the whole file at ``path`` as text, unchanged; NULL without a path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                text = None
                if path is not None:
                    with store.open_input_stream(base + path, compression=None) as file:
                        text = file.read().decode("utf-8", "replace")
                own = batch.slice(i, 1)  # one file at a time in memory
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array([text], pa.string())],
                                                 names=[*own.schema.names, "content"])

    schema = rows.withColumn("content", F.lit(None).cast("string")).schema
    # a fixed number of parts: small rows would otherwise be merged into a single reader
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts).mapInArrow(run, schema)


def match_submissions(spark: SparkSession, folder: str, roster: DataFrame) -> DataFrame:
    """Every file and every roster row, matched where the roster's path is the file's without
    its extension; ``status`` is ``received``, ``unlisted`` (no roster row) or ``missing``."""
    files = list_files(spark, folder).withColumn("_stem", file_stem(F.col("path")))
    members = roster.select("submission_id", "candidate", norm_key(F.col("section")).alias("section"),
                            F.col("path").alias("_stem"))
    status = (F.when(F.col("path").isNull(), "missing").when(F.col("submission_id").isNull(), "unlisted")
              .otherwise("received"))
    matched = files.join(members, "_stem", "full_outer").withColumn("status", status).drop("_stem")
    return with_content(matched, folder).select("path", "submission_id", "candidate", "section", "content", "status")
