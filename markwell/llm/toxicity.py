"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings, hashed.  Besides a weight, every term has a short
vector; the product of two vectors is the weight of the two terms together.  So an insult
can weigh more next to the mention of a group than either does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.language import held_out
from markwell.llm.words import blocks, spaced_bytes
from markwell.sources.tables import read_table

_BITS = 20
_BEGINNINGS = (4, 5, 6)
_STEP = np.uint64(0x100000001B3)


def hash_terms(words: list[str]) -> np.ndarray:
    """Buckets of each word (row): the whole word and its first 4, 5 and 6 bytes."""
    data, spaces = spaced_bytes(words)
    starts, ends = spaces[:-1] + 1, spaces[1:]
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data.astype(np.uint64) * powers[place])])
    terms = [sums[ends] - sums[starts]]
    terms += [sums[np.minimum(starts + n, ends)] - sums[starts] + np.uint64(n) for n in _BEGINNINGS]
    mixed = np.stack(terms, axis=1) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """Bias, weights and vectors of the chosen terms; a text has a term or has it not."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def fit(self, row: np.ndarray, term: np.ndarray, labels: np.ndarray, steps: int = 100, rate: float = 0.05,
            decay: float = 1e-4) -> FactorizationMachine:
        """Minimise the logistic loss with Adam.

        Text ``row[i]`` has the term with the place ``term[i]`` in ``terms``.
        """
        values = [np.array([self.bias]), self.weights, self.vectors]
        first, second = [[np.zeros_like(v) for v in values] for _ in range(2)]

        def add_up(place: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
            return np.stack([np.bincount(place, column, size) for column in amounts.T], axis=1).astype(np.float32)

        for step in range(1, steps + 1):
            sums = add_up(row, values[2][term], len(labels))
            own = values[1] - (values[2] ** 2).sum(axis=1) / 2
            raw = values[0] + np.bincount(row, own[term], len(labels)) + (sums ** 2).sum(axis=1) / 2
            error = ((_sigmoid(raw) - labels) / len(labels)).astype(np.float32)
            of_term = np.bincount(term, error[row], len(own)).astype(np.float32)
            slopes = [np.array([error.sum()]), of_term + decay * values[1],
                      add_up(term, (error[:, None] * sums)[row], len(own)) + (decay - of_term[:, None]) * values[2]]
            for v, g, m, s in zip(values, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        self.bias, self.weights, self.vectors = float(values[0][0]), values[1], values[2]
        return self

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic; a text without known terms gets the bias."""
        place = np.full(1 << _BITS, -1, dtype=np.int32)
        place[self.terms] = np.arange(len(self.terms))
        found = []
        for words, owners in blocks(texts):
            known = place[hash_terms(words)]
            row, column = np.nonzero(known >= 0)
            found.append(np.unique(owners[row] * len(self.terms) + known[row, column]))
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        raw = np.full(len(texts), self.bias)
        if len(pairs):
            text, term = np.divmod(pairs, len(self.terms))
            first = np.flatnonzero(np.diff(text, prepend=-1))
            sums = np.add.reduceat(self.vectors[term], first, axis=0)
            squares = np.add.reduceat(self.vectors[term] ** 2, first, axis=0)
            raw[text[first]] += np.add.reduceat(self.weights[term], first) + (sums ** 2 - squares).sum(axis=1) / 2
        return _sigmoid(raw)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn_toxicity(docs: DataFrame, max_rows: int = 20_000, min_texts: int = 3, min_dependence: float = 23.9,
                   factors: int = 8, labels: DataFrame | None = None) -> FactorizationMachine:
    """Fit the model on ``text`` and ``toxic`` of at most ``max_rows`` labelled rows.

    ``toxic`` is a column of ``docs``, or of ``labels``, which are joined by ``doc_id``.  Only the
    texts of the rows taken are ever shuffled.

    The rows with the smallest id hashes are taken, equal ones once, and every term that occurs in ``min_texts`` of
    them and depends on the label: chance gives a chi-squared of 23.9 to one term in a
    million.  Only these terms reach the driver.  Rows without a label are ignored; without
    any labelled row every score is 0.5.
    """
    keyed = docs.withColumn("key", F.xxhash64("text"))
    labelled = keyed if labels is None else keyed.select("doc_id", "key").join(labels.select("doc_id", "toxic"), "doc_id")
    own = ["doc_id", "key", "toxic"]
    chosen = (labelled.where("toxic in (0, 1)").select("doc_id", "key", F.col("toxic").cast("int")).distinct()
              .orderBy(F.xxhash64("doc_id"), *own).limit(max_rows))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
            for words, owners in blocks(batch.column("text").to_pylist()):
                terms = hash_terms(words)
                edges = np.append(np.flatnonzero(np.diff(owners, prepend=-1)), len(owners))
                for a, b in zip(edges, edges[1:]):
                    found[owners[a]].append(np.unique(terms[a:b]))
            lists = [np.unique(np.concatenate(f)).tolist() if f else [] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(lists, pa.list_(pa.int32()))],
                                             names=["toxic", "terms"])

    # at most max_rows keys
    sample = (keyed.select("doc_id", "key", "text").join(F.broadcast(chosen), ["doc_id", "key"])
              .dropDuplicates(own).select("toxic", "text").mapInArrow(terms_of, "toxic int, terms array<int>").checkpoint())
    size = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = size["n"], size["toxic"] or 0
    counts = (sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count("*").cast("double").alias("n"), F.sum("toxic").cast("double").alias("t")).where(F.col("n") >= min_texts))
    gap = F.col("t") * n - F.col("n") * toxic
    others = F.lit(max(1, toxic * (n - toxic))) * F.col("n") * F.greatest(n - F.col("n"), F.lit(1))
    telling = counts.where(gap * gap * n >= min_dependence * others)
    terms = np.array(sorted(r["term"] for r in telling.select("term").collect()), dtype=np.int64)
    start = np.random.default_rng(0).normal(0, 0.05, (len(terms), factors)).astype(np.float32)
    model = FactorizationMachine(terms, 0.0, np.zeros(len(terms), np.float32), start)
    if not n:
        return model

    @F.pandas_udf("array<int>")
    def places(texts: pd.Series) -> pd.Series:
        return texts.map(lambda own: np.flatnonzero(np.isin(terms, own)))

    texts = sample.select("toxic", places("terms").alias("places")).toPandas()
    row = np.repeat(np.arange(n), texts["places"].map(len))
    return model.fit(row, np.concatenate([*texts["places"]]).astype(np.int64), texts["toxic"].to_numpy(np.float32))


def score_toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score from 0 to 1 of a text column; NULL and empty texts get the score of no term."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))
    return score(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.where(~held_out(5, 0)), labels=labels)
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), score_toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
