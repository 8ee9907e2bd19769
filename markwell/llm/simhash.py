"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, one majority vote each over the hashes of a text's word
shingles.  Fingerprints at most ``max_distance`` bits apart are linked.  The search cuts
each fingerprint into two halves: of two linked fingerprints, either the first halves
differ by at most half the distance or the second halves by less than that.  So every
fingerprint looks up a small Hamming ball around each half in a table of halves, and the
whole distance of each match is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.components import connected_components
from markwell.llm.rows import pick_rows, row_key
from markwell.session import work_dir
from markwell.sources.tables import read_table

_HALVES = (range(0, 32), range(32, 64))
_VOTES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text; 0 when it has no word.

    Letters A-Z are lower-cased.  Words are runs of anything but ASCII white space.  A
    text with fewer words than a shingle is a single shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[s:e], seed) for s, e in zip(starts, ends[-count:].tolist())), "<u8", count)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, _VOTES_AT_ONCE):
        block = hashes[at:at + _VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def _fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return run(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _ball(bits: range, radius: int) -> list[int]:
    """Every way to flip at most ``radius`` of ``bits``, as 64-bit masks."""
    return [_signed(sum(1 << b for b in flipped)) for r in range(radius + 1) for flipped in combinations(bits, r)]


def link_fingerprints(prints: DataFrame, max_distance: int = 2, crowded: int = 32) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fp`` at most ``max_distance`` bits apart.

    A half that more than ``crowded`` fingerprints share would give pairs in the square
    of their number.  Fingerprints that look up such a half meet instead at the points
    half the distance away: two are linked exactly if they share such a point, and a
    point has no more visitors than its ball has members.  Nothing is capped or dropped.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    radius = max_distance // 2
    half = [_signed(sum(1 << b for b in bits)) for bits in _HALVES]
    table = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("half"), F.col("fp").bitwiseAND(half[i]).alias("key")) for i in (0, 1)])).alias("k"))
    table = table.select(F.col("k.half").alias("half"), F.col("k.key").alias("key"), F.col("fp").alias("match"))
    flips = [(0, flip) for flip in _ball(_HALVES[0], radius)]
    flips += [(1, flip) for flip in _ball(_HALVES[1], radius - 1)] if radius else []
    lookups = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("half"), F.col("fp").bitwiseAND(half[i]).bitwiseXOR(F.lit(flip)).alias("key"))
        for i, flip in flips])).alias("k")).select("fp", "k.half", "k.key")

    crowds = table.groupBy("half", "key").count().where(F.col("count") > crowded).select("half", "key").checkpoint()
    distance = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
    sparse = (lookups.join(table.join(crowds, ["half", "key"], "left_anti"), ["half", "key"])
              .where((F.col("fp") < F.col("match")) & (distance("fp", "match") <= max_distance))
              .select(F.col("fp").alias("a"), F.col("match").alias("b")))
    points = F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(flip)) for flip in _ball(range(64), radius)]))
    dense = (lookups.join(crowds, ["half", "key"], "left_semi").select("fp").distinct()
             .select("fp", points.alias("point"))
             .groupBy("point").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("met")).where(F.size("met") > 1)
             .select("a", F.explode("met").alias("b"))
             .where((F.col("a") != F.col("b")) & (distance("a", "b") <= max_distance)))
    return sparse.unionByName(dense)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``text_key``, ``fp``, ``root`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included, and
    NULL only if no row of the group has an id.  NULL and blank texts have fingerprint 0
    and link like any other; repeated rows are all returned; an empty table gives an
    empty result; other columns are ignored.  ``text_key`` is a 64-bit hash of the text,
    ``root`` the group's smallest fingerprint.
    """
    work_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       _fingerprints(F.col("text"), shingle_words).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(link_fingerprints(prints.select("fp"), max_distance))
    rooted = (prints.join(parts.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("component", "fp")).drop("component"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("fp", "root", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    Ties between rows with the same id go to the smaller text hash, then to any one of
    the equal rows.  All columns are kept as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    smallest = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = groups.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_key"), smallest).alias("kept"))
    return pick_rows(docs, first.select("kept.*").select(*row_key(F.col("text_key"))), F.xxhash64("text"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
