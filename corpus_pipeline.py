"""Prepares a training corpus from the ``documents`` table, stage by stage.

Each stage works on all that the one before kept and is written as Parquet before the
next one starts, so a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from markwell.llm.exact_dedup import drop_duplicates
from markwell.llm.mixing import mix_documents
from markwell.llm.packing import pack_documents
from markwell.llm.quality import apply_quality_rules, trusted_documents
from markwell.llm.simhash import drop_near_duplicates
from markwell.session import fresh_dir
from markwell.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs, trusted_documents(spark, sf_dir)).where("_quality.kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them."""
    return mix_documents(docs, position="position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed in training order into sequences of at most 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order="position")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``sf_dir``; every stage's table is kept
    under the work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
