"""Exact deduplication against a minimal perfect hash index of digests seen before.

Texts are equal when they are identical after every run of ASCII white space becomes one
space.  The index of an earlier load is a table of shards.  Each holds a minimal perfect
hash function and one slot per distinct digest: the digest itself, the row number of
the document that stays, and the group's size.  A later load looks its distinct digests up; a match
counts only if all bytes of the digest agree.  Digests that are not in the index form
groups of their own.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.ordering import number_rows
from markwell.llm.rows import pick_rows, row_key
from markwell.session import work_dir
from markwell.sources.tables import read_table

_DIGEST_BYTES = 32
_SHARD_ROWS = 200_000
_GROUP = "digest binary, winner long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white space runs collapsed; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "), 256))


class PerfectHash:
    """Minimal perfect hash over distinct digests: level after level, the digests that land
    alone in a bit array take its bit, and the rest go on to the next level.  A slot is the
    rank of its bit among all levels."""

    def __init__(self, digests: np.ndarray):
        self._levels: list[np.ndarray] = []
        left = np.arange(len(digests))
        while len(left):
            if len(self._levels) == 64:
                raise ValueError("digests must be distinct")
            places = self._places(digests[left], len(self._levels), 2 * len(left) + 1)
            alone = np.bincount(places, minlength=2 * len(left) + 1) == 1
            self._levels.append(alone)
            left = left[~alone[places]]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        """A hash of the whole digest and the level, so that digests meet on one level by chance only."""
        mixed = np.full(len(digests), level + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for word in digests.view("<u8").T:
            mixed = (mixed ^ word) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            mixed ^= mixed >> np.uint64(29)
        return (mixed % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 or an arbitrary slot for digests that are not members."""
        out = np.full(len(digests), -1, dtype=np.int64)
        left, before = np.arange(len(digests)), 0
        for level, alone in enumerate(self._levels):
            places = self._places(digests[left], level, len(alone))
            hit = alone[places]
            out[left[hit]] = before + np.cumsum(alone)[places[hit]] - 1
            left, before = left[~hit], before + int(alone.sum())
        return out


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, _DIGEST_BYTES)


def _build(groups: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(groups["digest"])
    function = PerfectHash(digests)
    order = np.argsort(function.slots(digests))
    return pd.DataFrame({
        "shard": groups["shard"].iloc[:1], "function": [pickle.dumps(function)], "digests": [digests[order].tobytes()],
        "winners": [groups["winner"].to_numpy()[order].astype("<i8").tobytes()],
        "sizes": [groups["group_size"].to_numpy()[order].astype("<i8").tobytes()]})


def _merge(index: pd.DataFrame, load: pd.DataFrame) -> pd.DataFrame:
    """All groups of one shard after the load: slots with their new copies, and new digests."""
    new = load[["digest", "winner", "group_size"]]
    if index.empty:
        return new
    entry = index.iloc[0]
    digests = np.frombuffer(entry["digests"], np.uint8).reshape(-1, _DIGEST_BYTES)
    winners, sizes = (np.frombuffer(entry[c], "<i8").copy() for c in ("winners", "sizes"))
    if len(new):
        keys = _matrix(new["digest"])
        slots = pickle.loads(entry["function"]).slots(keys)
        member = (slots >= 0) & (digests[slots] == keys).all(axis=1)
        at = slots[member]
        sizes[at] += new["group_size"].to_numpy()[member]
        winners[at] = np.minimum(winners[at], new["winner"].to_numpy()[member])
        new = new[~member]
    old = pd.DataFrame({"digest": [d.tobytes() for d in digests], "winner": winners, "group_size": sizes})
    return pd.concat([old, new], ignore_index=True)


def _groups(rows: DataFrame, shards: int) -> DataFrame:
    """One row per distinct digest, combined before the shuffle, with its shard."""
    return (rows.groupBy("digest").agg(F.min("row_number").alias("winner"), F.count("*").alias("group_size"))
            .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")))


def build_index(rows: DataFrame, shards: int) -> DataFrame:
    """Index of the distinct ``digest`` of ``rows``, one row per shard; can be saved as a table.

    Of equal digests the row with the smallest ``row_number`` wins.  Use enough ``shards``
    for one shard's digests (48 bytes each) to fit in a task.
    """
    return _groups(rows, shards).groupBy("shard").applyInPandas(
        _build, "shard int, function binary, digests binary, winners binary, sizes binary")


def look_up(rows: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``digest``, ``winner`` and ``group_size`` of all groups: the index's and the new ones."""
    return index.groupBy("shard").cogroup(_groups(rows, shards).groupBy("shard")).applyInPandas(_merge, _GROUP)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs``.

    Rows are numbered by id, NULLs last.  The first half is the earlier load, from which
    the index is built; the second half is looked up in it.  Of equal texts, the row with
    the smallest id stays, and exactly one if ids repeat.  An empty table gives an empty
    result; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    rows, count = number_rows(rows, [F.col("doc_id").asc_nulls_last(), F.col("digest")], "row_number")
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // _SHARD_ROWS))
    earlier = F.col("row_number") < count // 2
    groups = look_up(rows.where(~earlier), build_index(rows.where(earlier), shards), shards)
    winners = rows.select(F.col("row_number").alias("winner"), F.col("doc_id").alias("keep_id"))
    return (rows.join(groups.join(winners, "winner"), "digest")
            .select("doc_id", "digest", "keep_id", "group_size", (F.col("row_number") == F.col("winner")).alias("kept")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns as they are."""
    kept = duplicate_groups(docs).where("kept").select(*row_key(F.col("digest")))
    return pick_rows(docs, kept, text_digest(F.col("text")))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return duplicate_groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
