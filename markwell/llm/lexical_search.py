"""Ranked lexical search with hashed max-sketches.

A term that a document holds adds an impact to the document's score, more for a term that
is frequent there and rare elsewhere.  A document's impacts are folded into a sketch of a
fixed number of coordinates: terms are hashed to coordinates, and each keeps the greatest
impact.  What a batch of items reads from the sketches is never less than the true scores.
So documents are scored exactly in descending order of this bound, and an item is done as
soon as the bound falls below its worst hit so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heapreplace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.operators.ranking import top_k_per_group
from markwell.sources.tables import read_table

#: Letters and digits of ASCII in lower case, everything beyond ASCII as it is, the rest as spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_COORDINATES = 4096
_TEXTS_AT_ONCE = 1024
_TERMS_AT_ONCE = 500_000
_KNOWN_TERMS = 1_000_000


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case; any character beyond ASCII belongs to a run."""
    return text.encode().translate(_FOLD).split() if text else []


def term_impact(count: int | np.ndarray, norm: int | np.ndarray) -> int | np.ndarray:
    """What ``count`` occurrences of a term are worth in a document with the length norm ``norm``."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


@dataclass
class Searcher:
    """The items' terms with their weights, and the corpus figures that scores depend on."""

    items: list[tuple[int | None, dict[bytes, int]]]
    documents: int
    terms: int
    hits: int

    def __post_init__(self):
        used = sorted({crc32(t) % _COORDINATES for _, weights in self.items for t in weights})
        self._row = {coordinate: i for i, coordinate in enumerate(used)}  # nothing reads the others
        self._reads = []
        for _, weights in self.items:
            sums = Counter()
            for term, weight in weights.items():
                sums[self._row[crc32(term) % _COORDINATES]] += weight
            self._reads.append((np.array(list(sums), dtype=np.int64), np.array(list(sums.values()), dtype=np.int64)))
        self._known: dict[bytes, int] = {}
        self.best: list[list[tuple]] = [[] for _ in self.items]

    def _sketch(self, texts: list[Counter], norms: list[int]) -> np.ndarray:
        """Greatest impact by coordinate (row) and text (column)."""
        if len(self._known) > _KNOWN_TERMS:
            self._known.clear()
        for term in set().union(*texts).difference(self._known):
            self._known[term] = self._row.get(crc32(term) % _COORDINATES, len(self._row))
        sizes = [len(t) for t in texts]
        rows = np.fromiter((self._known[term] for t in texts for term in t), np.int64, sum(sizes))
        counts = np.fromiter((n for t in texts for n in t.values()), np.int64, sum(sizes))
        sketch = np.zeros((len(self._row) + 1, len(texts)), dtype=np.int64)
        np.maximum.at(sketch, (rows, np.repeat(np.arange(len(texts)), sizes)),
                      term_impact(counts, np.repeat(np.array(norms, dtype=np.int64), sizes)))
        return sketch

    def add(self, doc_ids: list[int | None], texts: list[Counter]) -> None:
        """Let some more documents compete for the best places of every item."""
        norms = [75 + 25 * t.total() * self.documents // self.terms for t in texts]
        sketch = self._sketch(texts, norms)
        for (_, weights), (rows, sums), best in zip(self.items, self._reads, self.best):
            bounds = sums @ sketch[rows]
            least = best[0][0] if len(best) == self.hits else 1
            open_ = np.flatnonzero(bounds >= least)
            for at in open_[np.argsort(-bounds[open_], kind="stable")].tolist():
                if len(best) == self.hits and bounds[at] < best[0][0]:
                    break
                own, doc_id = texts[at], doc_ids[at]
                score = sum(weights[t] * term_impact(own[t], norms[at]) for t in weights.keys() & own.keys())
                hit = score, doc_id is not None, -(doc_id or 0)
                if score and len(best) < self.hits:
                    heappush(best, hit)
                elif score and hit > best[0]:
                    heapreplace(best, hit)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[Counter]]]:
    """Ids and counted terms of about a thousand texts at a time, or of fewer long ones."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = Counter(terms_of(text))
            if own:
                ids.append(doc_id)
                texts.append(own)
                held += len(own)
            if len(texts) == _TEXTS_AT_ONCE or held >= _TERMS_AT_ONCE:
                yield ids, texts
                ids, texts, held = [], [], 0
    if texts:
        yield ids, texts


def _corpus_figures(docs: DataFrame, terms: list[bytes]) -> list[int]:
    """In how many documents each of ``terms`` occurs; then the number of documents with a
    term, and of all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents, total = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                own = terms_of(text)
                seen.update(number.keys() & own)
                documents, total = documents + bool(own), total + len(own)
        counts = {number[t]: n for t, n in seen.items()} | {len(number): documents, len(number) + 1: total}
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (counts, counts.values())],
                                         names=["figure", "n"])

    number = {t: i for i, t in enumerate(terms)}
    found = docs.select("text").mapInArrow(run, "figure long, n long").groupBy("figure").agg(F.sum("n").alias("n"))
    figures = {r["figure"]: r["n"] for r in found.collect()}
    return [figures.get(i, 0) for i in range(len(terms) + 2)]


def _search_block(docs: DataFrame, items: list[tuple[int | None, Counter]], hits: int) -> DataFrame:
    terms = sorted(set().union(*(own for _, own in items)))
    *held, documents, total = _corpus_figures(docs, terms)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in zip(terms, held)}
    weighted = [(item_id, {t: n * weight[t] for t, n in own.items()}) for item_id, own in items]
    shared = docs.sparkSession.sparkContext.broadcast(weighted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(shared.value, documents, total, hits)
        for doc_ids, texts in _blocks(batches):
            searcher.add(doc_ids, texts)
        rows = [(number, item_id, -negative if known else None, score)
                for number, ((item_id, _), best) in enumerate(zip(searcher.items, searcher.best))
                for score, known, negative in best]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 4],
                                         names=["item", "item_id", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(run, "item long, item_id long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return top_k_per_group(found, ["item"], order, hits).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, hits: int = 20, items_at_once: int = 2000) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best ``hits`` documents of every item.

    Ranks run from 1 without ties; of equal scores the smaller ``doc_id`` comes first, NULL
    last.  Only documents that share a term with the item are hits.  Repeated documents are
    hits of their own; repeated items are searched once, and items of the same id but with
    other texts separately.  NULL and empty texts hold no term.  Other columns are ignored.

    Items are searched in blocks of about ``items_at_once``, which pass through the driver;
    each block reads all documents.  A task sends at most ``hits`` rows for each item.
    """
    asked = items.select("item_id", "text").distinct()
    blocks = max(1, -(-asked.count() // items_at_once))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search_block(docs, [(r["item_id"], Counter(terms_of(r["text"]))) for r in rows], hits)
        found = found.unionByName(part) if found else part
    return found


def document_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
