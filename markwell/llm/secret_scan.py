"""Secret scan with corpus-wide ownership of each candidate.

Patterns find assignments, access keys and hex strings in every text, and further long
mixed tokens as candidates.  How many owners (sources) and repositories (distinct texts)
hold the same candidate tells an example that everybody copies from a credential that looks
live.  Everything runs in built-in expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markwell.session import work_dir
from markwell.sources.tables import read_table

#: Kind, pattern (Java), group that holds the value, least characters of the value.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long tokens with both digits and letters: secrets unless they are copied examples.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}"


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``source``, ``kind``, ``order``, ``start``, ``end`` and ``value``.

    Spans count code points, with the end exclusive.  Splitting a text by a pattern gives
    the gaps between its matches, so the lengths of gaps and matches add up to the spans.
    Repeated rows with equal ids, sources and texts give one set of spans.
    """
    kinds = (*PATTERNS, ("live", TOKEN, 0, 20))
    some = docs.where(reduce(or_, [F.rlike("text", F.lit(pattern)) for _, pattern, _, _ in kinds]))
    found = F.explode(F.array(*[F.struct(
        F.lit(kind).alias("kind"), F.lit(i).alias("order"), F.lit(least).alias("least"),
        F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                     F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"),
                     F.split("text", pattern, -1).alias("gap")).alias("matches"))
        for i, (kind, pattern, group, least) in enumerate(kinds)]))
    each = (some.select("doc_id", "source", F.xxhash64("text").alias("text_key"), found.alias("f"))
            .select("doc_id", "source", "text_key", "f.kind", "f.order", "f.least", F.posexplode("f.matches").alias("i", "m"))
            .where(F.col("m.match").isNotNull())
            .select("doc_id", "source", "text_key", "kind", "order", "least", "i", F.col("m.value").alias("value"),
                    F.length("m.gap").alias("gap"), F.length("m.match").alias("size")).distinct())
    so_far = Window.partitionBy("doc_id", "source", "text_key", "order").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return (each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
            .where(F.length("value") >= F.col("least")).drop("least", "i", "gap", "size"))


def judge_ownership(candidates: DataFrame, example_owners: int = 3) -> DataFrame:
    """Add ``owners``, ``repositories`` and ``example`` to each candidate by its value.

    A value is a copied example if at least ``example_owners`` owners hold it, each in a
    text of its own: copies of one text are one repository, which belongs to the first of
    their sources.  Counts are combined before the shuffle, so a value that is everywhere
    costs no more than others.
    """
    value = F.sha2("value", 256)
    held = candidates.withColumn("value_hash", value)
    use = (held.groupBy("value_hash", "text_key").agg(F.min("source").alias("source"))
           .groupBy("value_hash", "source").agg(F.count("*").alias("n"))
           .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    return held.join(use, "value_hash").withColumn("example", F.col("owners") >= example_owners)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` for every row of ``docs``: its spans in order of start.

    Each has ``start``, ``order``, ``end``, ``kind``, ``owners``, ``repositories`` and
    ``example``.  Pattern matches always count; long mixed tokens count unless they are
    copied examples or a pattern match covers them.  NULL and empty texts have none;
    repeated rows get the same spans; an empty table stays empty.
    """
    work_dir(docs.sparkSession)
    # ownership counts and spans both read the candidates, and texts are searched only once
    judged = judge_ownership(find_candidates(docs).checkpoint())
    span = F.struct("start", "order", "end", "kind", "owners", "repositories", "example")
    extra = F.col("order") == len(PATTERNS)
    spans = (judged.where(~extra | ~F.col("example"))
             .groupBy("doc_id", "source", "text_key").agg(F.array_sort(F.collect_list(span)).alias("all")))
    base = F.filter("all", lambda s: s["order"] < len(PATTERNS))
    covered = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    spans = (spans.withColumn("base", base)
             .withColumn("found", F.filter("all", lambda s: (s["order"] < len(PATTERNS)) | ~covered(s)))
             .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "text_key", "found"))
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("_key"))
    return rows.join(spans, rows["doc_id"].eqNullSafe(F.col("_id")) & rows["source"].eqNullSafe(F.col("_source"))
                     & (F.col("_key") == F.col("text_key")), "left").select("doc_id", "found")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    joined = lambda spans: F.coalesce(F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))
    count = lambda kind: F.coalesce(F.size(F.filter("found", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    base = F.filter("found", lambda s: s["order"] < len(PATTERNS))
    counts = [F.when(F.col("found").isNull(), 0).otherwise(count(kind)).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex", "live")]
    examples = F.coalesce(F.size(F.filter("found", lambda s: s["example"])), F.lit(0))
    return found.select("doc_id", *counts[:3], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("found").alias("spans"), counts[3],
                        F.greatest(examples, F.lit(0)).cast("long").alias("n_examples"))
