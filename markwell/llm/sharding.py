"""Reproducible shuffle into shards: a Feistel permutation of global row numbers.

Rows are numbered in id order.  A keyed Feistel network permutes the numbers of the
smallest even-bit domain that holds them; numbers that leave the range walk the cycle
until they are back.  The permuted number gives shard and slot by arithmetic alone, so
any row's place can be computed, and inverted, without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.ordering import number_rows
from markwell.sources.tables import read_table

_ROUNDS = 4


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A round function: multiply-xorshift hash of one half under a round key."""
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The permuted place of each number in ``range(count)``; a bijection for every seed."""
    bits = np.uint64(max(1, ((max(count, 2) - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << bits) - np.uint64(1)
    keys = [(seed * 0x9E3779B97F4A7C15 + (r + 1) * 0xD1B54A32D192ED03) % 2 ** 64 for r in range(_ROUNDS)]
    out = np.asarray(numbers, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> bits, out[walking] & low
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mixed(left, key) & low), left
            else:
                left, right = right, left ^ (_mixed(right, key) & low)
        out[walking] = (left << bits) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``: a shuffle of all rows into ``shards``.

    Shard sizes differ by at most one row and slots run from 0 without a gap.  Rows equal
    in ``order`` are interchangeable, NULLs come first, and an empty table stays empty.
    Columns of ``rows`` with these names are replaced.
    """
    numbered, count = number_rows(rows, [F.col(c) for c in order], "row_number")

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    return (numbered.withColumn("_place", place("row_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}")).drop("_place"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document; the row counts of shards differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
