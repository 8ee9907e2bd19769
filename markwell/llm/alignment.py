"""Alignment of the tokens of two tokenizers, with corpus-wide counts of aligned ids.

No token of either tokenizer goes on from a word into the space behind it, so a text falls
into windows of a word or so, with the same tokens as in the whole text.  Most windows of a
corpus repeat, so their ids are remembered.  Every byte at which tokens of both end closes a
group.  Its last two tokens are linked.

Linked tokens end in the same bytes, so one is a suffix of the other.  That bounds the
number of different links by the lengths of all tokens of both vocabularies, whatever the
size of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import unpack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.tokens import Memory, PieceEncoder, TextEncoder, read_specification, windows_of
from markwell.session import work_dir
from markwell.sources.tables import read_table

_KNOWN = 300_000
_KNOWN_PARTS = 100_000
_TEXTS_AT_ONCE = 200
_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("groups", pa.string()), ("links", pa.binary())])


def possible_links(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs of ids that can end together, sorted, as ``a * 2^32 + b``."""
    def suffixes(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(others):
            ids.setdefault(token, []).append(i)
        for i, token in enumerate(tokens):
            for at in range(len(token)):
                for other in ids.get(token[at:], ()):
                    yield i, other

    pairs = {(a << 32) + b for a, b in suffixes(a_tokens, b_tokens)}
    pairs |= {(a << 32) + b for b, a in suffixes(b_tokens, a_tokens)}
    return np.array(sorted(pairs), dtype=np.int64)


def _joined(tokens: list[bytes], ids: bytes) -> bytes:
    return b"".join(map(tokens.__getitem__, unpack(f"<{len(ids) // 4}I", ids)))


def _written(tokens: list[bytes]) -> np.ndarray:
    """Every id as eight characters that end in a comma, with zero bytes before it."""
    return np.array([f"{i},".encode().rjust(8, b"\0") for i in range(len(tokens))], "S8").view("<u8")


class Aligner(Memory):
    """Aligns texts, and remembers the ids of common windows."""

    def __init__(self, specification: str, model: bytes):
        super().__init__(_KNOWN)
        self._a, self._b = TextEncoder(specification, plain=True, known=_KNOWN_PARTS), PieceEncoder(model, known=0)
        self._bytes = self._a.token_bytes(), self._b.token_bytes()
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in self._bytes]
        self._written = [_written(tokens) for tokens in self._bytes]
        self.links = possible_links(*self._bytes)

    def align(self, text: str | None) -> tuple[int, int, int, str, bytes]:
        """Numbers of tokens of both and of groups, the groups as text, and the links.

        A group reads ``a1,a2|b1``, and groups are separated by ``;``.  Links are numbers of
        ``possible_links`` as little-endian 32-bit integers.  NULL and empty texts, and texts
        that the tokens of either tokenizer don't give back, have no tokens.
        """
        if not text:
            return 0, 0, 0, "", b""
        self.trim()
        expected = f" {text}"
        *sides, same = zip(*map(self.__getitem__, windows_of(expected)))
        ids = [b"".join(side) for side in sides]
        if not all(same) and any(_joined(t, own) != expected.encode() for t, own in zip(self._bytes, ids)):
            return 0, 0, 0, "", b""
        a, b = (np.frombuffer(own, "<u4") for own in ids)
        a_ends, b_ends = (np.cumsum(sizes[own]) for sizes, own in zip(self._sizes, (a, b)))
        shared = np.zeros((2, a_ends[-1] + 1), dtype=bool)
        shared[0, a_ends] = shared[1, b_ends] = True
        last_a, last_b = np.flatnonzero(shared[1, a_ends]), np.flatnonzero(shared[0, b_ends])
        links = np.searchsorted(self.links, (a[last_a].astype(np.int64) << 32) + b[last_b])
        # a group's tokens of A stand behind all tokens of the groups before, and those of B behind them
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, n_b)
        groups = np.empty(len(a) + len(b), "<u8")
        groups[place_a], groups[place_b] = self._written[0][a], self._written[1][b]
        signs = groups.view(np.uint8)[7::8]
        signs[place_a[last_a]], signs[place_b[last_b]] = ord("|"), ord(";")
        return (len(a), len(b), len(links), groups.tobytes().translate(None, b"\0")[:-1].decode(),
                links.astype("<i4").tobytes())

    def find(self, window: str) -> tuple[bytes, bytes, bool]:
        """The ids of A and of B, and whether both give the window back."""
        ids = self._a.encode(window), self._b.find(window)
        return *ids, all(_joined(t, own) == window.encode() for t, own in zip(self._bytes, ids))


@lru_cache(maxsize=1)
def _aligner(specification: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept between tasks."""
    return Aligner(specification, model)


def _read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def align_texts(docs: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every row of ``docs``.

    A is a byte-level BPE file of the tokenizers library, B a sentencepiece model.  Both get
    the text with a space before it, and take the strings of special tokens as plain text.
    ``Aligner.align`` says what the columns hold, also for NULL, empty and odd texts.
    Repeated rows are all returned; an empty table stays empty; other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((read_specification(byte_bpe_path), _read_model(piece_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, _TEXTS_AT_ONCE).columns)
                columns = [doc_ids, *zip(*map(aligner.align, texts))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ALIGNED)], schema=_ALIGNED)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def count_links(aligned: DataFrame) -> pd.Series:
    """How often each link occurs in all of ``aligned``, by the link's number.

    Each task adds up its own links first, and at most as many rows as there are possible
    links reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column("links").to_pylist()), "<i4")
            more = np.bincount(links, minlength=len(seen))
            more[:len(seen)] += seen
            seen = more
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["link", "n"])

    counts = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    return counts.toPandas().set_index("link")["n"].astype("int64")


def rate_links(aligned: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to the rows of ``align_texts``, without ``links``.

    A link's count is the number of links in the corpus that join the same two ids.
    ``n_best`` says how many of a text's links have the highest count of their B id, ties
    included, and ``count_sum`` adds up all their counts.  Save ``aligned`` first: it is read twice.
    """
    links = Aligner(read_specification(byte_bpe_path), _read_model(piece_path)).links
    found = count_links(aligned)
    counts = np.zeros(len(links), dtype=np.int64)
    counts[found.index.to_numpy(dtype=np.int64)] = found.to_numpy()
    of = links & 0xFFFFFFFF
    highest = np.zeros(int(of.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, of, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[of]))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count, best = shared.value
        for texts in batches:
            own = [np.frombuffer(links, "<i4") for links in texts]
            yield pd.DataFrame([(len(n), np.count_nonzero(best[n]), count[n].sum()) for n in own],
                               columns=["n_links", "n_best", "count_sum"])

    return aligned.withColumn("_rated", rate("links")).select(*[c for c in aligned.columns if c != "links"], "_rated.*")


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    work_dir(spark)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_texts(read_table(spark, base_dir, "documents"), *files)
    saved = aligned.withColumn("groups_sha256", digest).drop("groups").checkpoint()
    return rate_links(saved, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
