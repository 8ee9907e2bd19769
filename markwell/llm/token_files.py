"""Token ids in Arrow files of equal-length sequences.

Texts are encoded in id order and run on through fixed-length sequences, so that row i of
a file is tokens i * length to (i + 1) * length.  Ids and masks are fixed-size lists: a
reader maps the file into memory and takes any sequence without copying or parsing.
``real`` marks tokens that are not padding (only the last sequence of a file has any),
``last`` the last token of each document; ``doc_ids`` names the documents that end there.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.tokens import read_specification, text_encoder
from markwell.session import fresh_dir
from markwell.sources.tables import read_table

_ROWS_AT_ONCE = 1024
_DOCUMENT = ["doc_id", "start", "n_tokens", "ids_crc32"]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _schema(length: int, vocabulary: int) -> pa.Schema:
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("real", pa.list_(pa.bool_(), length)),
                      ("last", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64()))])


class _SequenceWriter:
    """Collects documents and writes a record batch whenever enough sequences are full."""

    def __init__(self, writer: pa.ipc.RecordBatchFileWriter, schema: pa.Schema, length: int):
        self._writer, self._schema, self._length = writer, schema, length
        self._ids, self._ends, self._names, self._held = [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._ids.append(ids)
        self._held += len(ids)
        self._ends.append(self._held - 1)
        self._names.append(doc_id)
        if self._held >= _ROWS_AT_ONCE * self._length:
            self._write(self._held // self._length)

    def finish(self) -> None:
        if self._held:
            self._write(-(-self._held // self._length))

    def _write(self, rows: int) -> None:
        size, ids = rows * self._length, np.concatenate(self._ids)
        full = np.zeros(size, dtype=self._schema.field("ids").type.value_type.to_pandas_dtype())
        full[:self._held] = ids[:size]
        ends = np.array(self._ends, dtype=np.int64)
        done = int(np.searchsorted(ends, size))
        last = np.zeros(size, dtype=bool)
        last[ends[:done]] = True
        offsets = np.searchsorted(ends[:done], np.arange(rows + 1) * self._length)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length)
                 for x in (full, np.arange(size) < self._held, last)]
        names = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self._names[:done], pa.int64()))
        self._writer.write_batch(pa.record_batch([*lists, names], schema=self._schema))
        self._ids, self._names = [ids[size:]], self._names[done:]
        self._ends, self._held = (ends[done:] - size).tolist(), max(0, self._held - size)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, length: int = 1024) -> DataFrame:
    """Encode all texts, each followed by ``end_id``, and write one file per partition.

    Returns ``file``, its ``part`` in id order and its number of ``tokens``.  A NULL text
    is empty; rows with equal ids are ordered by text; NULL ids come first.  A task writes
    under a name of its own and renames the finished file, so a repeated task does no harm.
    ``folder`` must be a path or URI that every executor reaches.
    """
    spark = docs.sparkSession
    specification = spark.sparkContext.broadcast(read_specification(tokenizer_path))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, tokens = text_encoder(specification.value), TaskContext.get().partitionId(), 0
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{part:06d}.arrow"
        own = f"{base}/.{name}.{uuid.uuid4().hex}"
        schema = _schema(length, encoder.vocabulary_size)
        with store.open_output_stream(own) as out, pa.ipc.new_file(out, schema) as file:
            writer = _SequenceWriter(file, schema, length)
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.append(np.frombuffer(encoder.encode(text or ""), "<u4"), np.uint32(end_id))
                    writer.add(doc_id, ids)
                    tokens += len(ids)
            writer.finish()
        store.move(own, f"{base}/{name}")
        yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{name}", "tokens": tokens}])

    return ordered.mapInArrow(run, "part long, file string, tokens long").checkpoint()


def _documents(file: pa.ipc.RecordBatchFileReader, start: int) -> Iterator[tuple]:
    """(doc_id, start, tokens, crc32) of each document of a file."""
    size, crc = 0, 0
    for i in range(file.num_record_batches):
        batch = file.get_batch(i)
        ids, real, last = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "real", "last"))
        ids, at = ids[real].astype("<u4"), 0
        for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), np.flatnonzero(last).tolist()):
            size, crc = size + end + 1 - at, zlib.crc32(ids[at:end + 1], crc)
            yield doc_id, start, size, crc
            start, at, size, crc = start + size, end + 1, 0, 0
        size, crc = size + len(ids) - at, zlib.crc32(ids[at:], crc)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    ``start`` counts the tokens of all documents before, over all files.  One row per file
    passes through the driver to add up the files' tokens.
    """
    spark, before, starts = files.sparkSession, 0, []
    for row in sorted(files.collect(), key=lambda r: r["part"]):
        starts.append((row["file"], before))
        before += row["tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                store, name = _open(path)
                source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
                with source, pa.ipc.open_file(source) as file:
                    rows = list(_documents(file, start))
                columns = list(zip(*rows)) or [()] * len(_DOCUMENT)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_DOCUMENT)

    each = spark.createDataFrame(starts, "file string, start long").repartition(max(1, len(starts)))
    return each.mapInArrow(run, ", ".join(f"{c} long" for c in _DOCUMENT))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files under the work folder and report what they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, base_dir, "documents"), fresh_dir(spark, "token_files"), tokenizer, 2)
    return read_token_files(files)
