"""Packing token sequences with minimum bin slack.

Texts are cut into full windows and one remainder each.  How many remainders have each
length is all that a packing plan needs, and there are fewer lengths than tokens in a
window.  The plan takes the longest open remainder, finds by a subset-sum bitset the
lengths that fill the window closest to its capacity, and repeats that pattern while the
counts last.  The pieces, numbered in order of length, then find their place in the plan.

Texts that come in a training order are packed range by range of that order, each range
with a plan of its own, so that the sequences keep it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from markwell.llm.ordering import number_rows, running_sums
from markwell.llm.tokens import read_specification, text_encoder
from markwell.session import work_dir
from markwell.sources.tables import read_table

_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("ids", pa.binary())])
_TEXTS_AT_ONCE = 500
#: Pieces in a range of the training order: enough to fill windows well, and at most 16 MB of ids.
_RANGE_PIECES = 4096


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int, order: str | None = None) -> DataFrame:
    """Pieces of at most ``window`` tokens of every text, each text followed by ``end_id``.

    ``ids`` are little-endian unsigned 32-bit integers.  A NULL text is empty, so it has
    only the end id.  Repeated rows give repeated pieces.  Pieces keep the column ``order``.
    """
    kept = [order] if order else []
    specification = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(specification.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part, rows = batch.slice(at, _TEXTS_AT_ONCE), []
                schema = pa.schema([*_PIECE, *(part.schema.field(c) for c in kept)])
                for doc_id, text, *place in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", *kept))):
                    ids = encoder.encode(text or "") + end
                    rows += [(doc_id, start // 4, min(window, (len(ids) - start) // 4), len(ids) // 4,
                              ids[start:start + 4 * window], *place) for start in range(0, len(ids), 4 * window)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    columns = ["doc_id long, start long, length long, doc_tokens long, ids binary",
               *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)]
    return docs.select("doc_id", "text", *kept).mapInArrow(run, ", ".join(columns))


def fill_window(counts: dict[int, int], window: int) -> dict[int, int]:
    """The multiset of lengths that holds the longest one and fills ``window`` best.

    Bit s of the bitset after each step says whether some choice so far sums to s; the
    bitsets are walked back to count how often each length is used.
    """
    longest = max(counts)
    room, steps, reached = window - longest, [], 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << length * times) & ((2 << room) - 1)
            left, times = left - times, 2 * times
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def plan_windows(counts: dict[int, int], window: int) -> pd.DataFrame:
    """Runs of equal pieces and where they go; pieces are numbered in order of length.

    Piece ``first`` + i goes to sequence ``sequence`` + i // ``each``, at ``offset`` +
    (i % ``each``) * ``length``.
    """
    left = {n: c for n, c in counts.items() if c}
    first = dict(zip(sorted(left), np.cumsum([0, *[left[n] for n in sorted(left)]]).tolist()))
    runs, sequence = [], 0
    while left:
        used = fill_window(left, window)
        times, offset = min(left[n] // each for n, each in used.items()), 0
        for length, each in used.items():
            runs.append((first[length], each, sequence, offset, length))
            first[length] += each * times
            left[length] -= each * times
            offset += each * length
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(runs, columns=["first", "each", "sequence", "offset", "length"]).sort_values("first")


def _places(plan: dict[str, np.ndarray], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences and offsets of pieces by their numbers in order of length."""
    run = np.searchsorted(plan["first"], numbers, side="right") - 1
    nth, each = numbers - plan["first"][run], plan["each"][run]
    return plan["sequence"][run] + nth // each, plan["offset"][run] + nth % each * plan["length"][run]


def place_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    Every piece gets exactly one place; offsets of a sequence run from 0 without a gap.
    An empty table stays empty.  Only the counts per length reach the driver.
    """
    order = [F.col(c) for c in ("length", "doc_id", "start")]
    numbered, _ = number_rows(pieces, order, "_number")
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    plan = {c: v.to_numpy() for c, v in plan_windows(counts, window).items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(numbers: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), _places(plan, numbers.to_numpy()))))

    placed = numbered.withColumn("_place", place("_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_range(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences, from 0, and offsets of pieces given in training order.

    Sequences are numbered by the mean place of their pieces in that order.
    """
    values, counts = np.unique(lengths, return_counts=True)
    plan = {c: v.to_numpy() for c, v in plan_windows(dict(zip(values.tolist(), counts.tolist())), window).items()}
    numbers = np.empty(len(lengths), np.int64)
    numbers[np.argsort(lengths, kind="stable")] = np.arange(len(lengths))
    sequences, offsets = _places(plan, numbers)
    means = np.bincount(sequences, weights=np.arange(len(lengths))) / np.bincount(sequences)
    return np.argsort(np.argsort(means, kind="stable"))[sequences], offsets


def place_in_order(pieces: DataFrame, window: int, order: str, range_pieces: int = _RANGE_PIECES) -> DataFrame:
    """As ``place_pieces``, with the sequences numbered along the column ``order``.

    Every ``range_pieces`` consecutive pieces share windows only with each other.
    """
    columns = pieces.columns
    numbered, _ = number_rows(pieces, [F.col(c) for c in (order, "doc_id", "start", "length")], "_number")
    ranged = numbered.withColumn("_range", F.floor(F.col("_number") / range_pieces))

    def count(lengths: pd.DataFrame) -> pd.DataFrame:
        sequences, _ = pack_range(np.repeat(lengths["length"], lengths["count"]).to_numpy(), window)
        return pd.DataFrame({"_of": lengths["_range"][:1], "_sequences": sequences.max() + 1, "_all": 0})

    used = (ranged.groupBy("_range", "length").count().groupBy("_range")
            .applyInPandas(count, "_of long, _sequences long, _all int"))
    before = running_sums(used, "_all", [F.col("_of")], "_sequences", "_earlier").select("_of", "_earlier")

    def place(part: pa.Table) -> pa.Table:
        part = part.sort_by("_number")
        sequences, offsets = pack_range(part["length"].to_numpy(), window)
        return (part.select(columns)
                .append_column("sequence_id", pa.array(sequences + part["_earlier"].to_numpy(), pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranged.join(before, F.col("_range") == F.col("_of")).groupBy("_range").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, window: int = 1024,
                   order: str | None = None) -> DataFrame:
    """The pieces of all texts with their token ids and their places in packed sequences.

    With ``order``, a column of ``docs``, the sequences follow it from the first to the last.
    """
    pieces = cut_pieces(docs, tokenizer_path, end_id, window, order)
    return place_in_order(pieces, window, order) if order else place_pieces(pieces, window)


def document_packing(spark: SparkSession, base_dir: str, window: int = 1024) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_pieces(read_table(spark, base_dir, "documents"), tokenizer, 0, window)
    work_dir(spark)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return place_pieces(digests, window).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
