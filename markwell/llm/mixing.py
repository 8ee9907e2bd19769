"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight schedule over training time.  Its integral is the source's
weight in the mix and gives the number of words to take.  A source offers its documents
in a shuffled order, again and again if need be; the word at which a document starts is a
demand, and inverting the source's cumulative demand gives the time at which training
reaches it.  Sorting by that time lays out the mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.ordering import running_sums
from markwell.llm.rows import pick_rows, row_key
from markwell.session import work_dir
from markwell.sources.tables import read_table

#: Weights at evenly spaced times from the start (0) to the end (1) of training.
Schedule = Sequence[float]
_SOURCES = "source string, source_size long, target double, steps array<struct<since double, time double, " \
           "length double, rise double, speed double>>"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mean_weight(schedule: Schedule) -> float:
    """Integral over training time of a schedule that is linear between its points."""
    return sum(a + b for a, b in zip(schedule, schedule[1:])) / (2 * (len(schedule) - 1))


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Shares of the total size by weight, none above ``max_repeats`` times its own size.

    What a capped source leaves over is shared again by weight among the others.
    """
    out = [0.0] * len(sizes)
    open_, rest = [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        for i in full or open_:
            out[i] = float(max_repeats * sizes[i] if full else weights[i] * unit)
            rest -= out[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def _steps(schedule: Schedule) -> list[tuple[float, ...]]:
    """Pieces of the cumulative demand, normalised to 1: demand and time at the start,
    length, and the weight's slope and value there."""
    length, mean, since, out = 1 / (len(schedule) - 1), mean_weight(schedule), 0.0, []
    for i, (a, b) in enumerate(zip(schedule, schedule[1:])):
        out.append((since, i * length, length, (b - a) / length / mean, a / mean))
        since += (a + b) * length / 2 / mean
    return out


def _time(demand: Column) -> Column:
    """Inverse of the cumulative demand: solves rise/2 x^2 + speed x = demand - since."""
    step = F.element_at(F.filter("steps", lambda s: s["since"] <= demand), -1)
    rest = demand - step["since"]
    root = F.sqrt(F.greatest(step["speed"] * step["speed"] + 2 * step["rise"] * rest, F.lit(0.0)))
    x = F.when(rest <= 0, 0.0).otherwise(2 * rest / (step["speed"] + root))
    return step["time"] + F.least(x, step["length"])


def plan_mix(sizes: DataFrame, schedule_of: Callable[[int], Schedule], max_repeats: int = 3,
             seed: int = 0) -> DataFrame:
    """Plan the mix of the rows of ``sizes`` (``source``, ``size`` and a unique-ish ``doc_id``).

    Adds ``source_size``, ``target`` and ``draws``: an array of (``position`` in training
    from 0 to 1, ``words`` taken), one for each time the document is used.  The words
    taken from a source are its target, rounded down; the last document drawn may be cut.
    ``schedule_of`` gives the schedule of the n-th source by code point, NULL last.
    Rows without words are never drawn.  Repeated rows count as documents of their own.
    One row per source passes through the driver, so sources must be few (thousands).
    """
    spark = sizes.sparkSession
    work_dir(spark)
    sizes = sizes.checkpoint()
    total = F.sum("size").alias("n")
    sources = sorted(((r["source"] is None, r["source"] or "", r["n"]) for r in
                      sizes.groupBy("source").agg(total).collect()))
    schedules = [schedule_of(i) for i in range(len(sources))]
    goal = targets([n for *_, n in sources], [mean_weight(s) for s in schedules], max_repeats)
    per_source = spark.createDataFrame(
        [(None if null else name, n, t, _steps(s)) for (null, name, n), t, s in zip(sources, goal, schedules)], _SOURCES)

    shuffled = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    offered = running_sums(sizes, "source", shuffled, "size", "_offset").withColumnRenamed("source", "_source")
    joined = offered.join(F.broadcast(per_source), F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    limit = F.floor("target")

    def draw(repeat: Column) -> Column:
        start = F.col("_offset") + repeat * F.col("source_size")
        words = F.greatest(F.least(limit - start, F.col("size")), F.lit(0))
        return F.struct(_time(start / limit).alias("position"), words.cast("long").alias("words"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), draw), lambda d: d["words"] > 0)
    return joined.withColumn("draws", draws).drop("_offset", "steps")


#: A 5:2:1 mix: the heavy sources fade out, the middle ones stay, the light ones come in late.
CURRICULUM = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def curriculum(rank: int) -> Schedule:
    return CURRICULUM[rank % len(CURRICULUM)]


def mix_documents(docs: DataFrame, schedule_of: Callable[[int], Schedule] = curriculum,
                  position: str | None = None) -> DataFrame:
    """``docs`` as the mix takes them: repeated, left out, and sorted by training position.

    ``position`` names a column to add for it, which keeps the order in a saved table.
    Whole texts are laid out, so a draw that takes less than half of a text is left out.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_text"))
    drawn = (plan_mix(sizes, schedule_of).withColumn("draw", F.explode("draws"))
             .where(2 * F.col("draw.words") >= F.col("size"))
             .select(*row_key(F.col("_text")), F.col("draw.position").alias("_position")))
    laid = pick_rows(docs, drawn, F.xxhash64("text"))
    return laid.repartitionByRange("_position").sortWithinPartitions("_position", "doc_id").select(
        *docs.columns, *([F.col("_position").alias(position)] if position else []))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix takes from every document, in the order of first use."""
    sizes = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return plan_mix(sizes, curriculum).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.array_min(F.col("draws.position")).alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id")
