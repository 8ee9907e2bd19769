"""Language identification: script ranges, word scores, and Viterbi over the words.

The script of a word leaves the languages that are written in it.  Byte trigrams score
the word for each of these.  Viterbi with a penalty for each switch then labels the words,
so that a text in several languages falls into spans, and a single odd word does not.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.llm.words import lower_words, spaced_bytes
from markwell.sources.tables import read_table

#: First code points of blocks by script; a script lasts until the next one begins.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"),
)
_STARTS, _NAMES = zip(*SCRIPTS)
_KNOWN = sorted(set(_NAMES))
_BUCKETS = 1 << 16
_WORDS_AT_ONCE = 100_000
_PARTS = 1_000_000
_NOT_WRITTEN = -50.0
UNKNOWN = "und"


def _scripts(words: list[str]) -> np.ndarray:
    of = {c: _KNOWN.index(_NAMES[bisect_right(_STARTS, ord(c)) - 1]) for c in {w[0] for w in words}}
    return np.array([of[w[0]] for w in words], dtype=np.int64)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at each byte; ``_BUCKETS`` where it spans two words."""
    wide = data.astype(np.uint32)
    packed = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)
    return np.where(data[1:-1] == 32, _BUCKETS, packed >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram bucket by language, and the scripts of each language."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Score of each word (row) in each language (column)."""
        parts = []
        for at in range(0, len(words), _WORDS_AT_ONCE):
            part = words[at:at + _WORDS_AT_ONCE]
            data, spaces = spaced_bytes(part)
            scores = np.add.reduceat(self.weights[_trigrams(data)], spaces[:-1], axis=0)
            written = self.written[_scripts(part)]
            parts.append(np.where(written | ~written.any(axis=1, keepdims=True), scores, _NOT_WRITTEN))
        return np.concatenate(parts)


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word when every switch costs ``penalty`` (Viterbi).

    One language throughout is the optimum if no run of words gains more than half the
    penalty elsewhere; only other texts need the walk over their words.
    """
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(np.vstack([np.zeros_like(gains[:1]), gains[:-1]]), axis=0), 0)
    if (gains - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    rows = scores.tolist()
    total, came = rows[0], []
    for row in rows[1:]:
        top = max(total)
        source, floor = total.index(top), top - penalty
        came.append([source if t < floor else k for k, t in enumerate(total)])
        total = [(t if t >= floor else floor) + s for t, s in zip(total, row)]
    labels = [total.index(max(total))]
    for back in reversed(came):
        labels.append(back[labels[-1]])
    return np.array(labels[::-1])


def label_spans(text: str | None, model: LanguageModel, penalty: float) -> list[tuple[str, int]]:
    """(language, number of words) of each span of a text; none without a letter."""
    words = lower_words(text)
    if not words or not model.languages:
        return []
    labels = label_words(model.score_words(words), penalty)
    edges = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
    return [(model.languages[labels[a]], int(b - a)) for a, b in zip(edges, edges[1:])]


def learn_languages(labelled: DataFrame, rows_per_language: int = 3000, prior: float = 0.5) -> LanguageModel:
    """Fit the model on ``text`` and ``lang`` of about ``rows_per_language`` rows a language.

    Rows are chosen by the hash of their id, in the share that gives this number.  Their
    trigrams are counted on the executors; one row per language reaches the driver.  Rows
    without text or language are ignored.  Without any row the model knows no language.
    """
    rows = labelled.where("text is not null and lang is not null")
    # one row per language
    shares = rows.groupBy("lang").agg((F.lit(_PARTS * rows_per_language) / F.count("*")).alias("_share"))
    sample = (rows.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(_PARTS)) < F.col("_share"))
              .select("lang", "text"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        seen, scripts = np.zeros(_BUCKETS + 1, dtype=np.int64), np.zeros(len(_KNOWN), dtype=np.int64)
        for words in filter(None, map(lower_words, group["text"])):
            seen += np.bincount(_trigrams(spaced_bytes(words)[0]), minlength=_BUCKETS + 1)
            scripts += np.bincount(_scripts(words), minlength=len(_KNOWN))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "seen": [seen[:-1].tobytes()], "scripts": [scripts.tobytes()]})

    counts = sample.groupBy("lang").applyInPandas(count, "lang string, seen binary, scripts binary")
    found = sorted(counts.collect(), key=lambda r: r["lang"])
    if not found:
        return LanguageModel([], np.zeros((_BUCKETS + 1, 0), np.float32), np.zeros((len(_KNOWN), 0), bool))
    seen = np.array([np.frombuffer(r["seen"], np.int64) for r in found]).T + prior
    likely = np.log(seen / seen.sum(axis=0))
    weights = np.vstack([likely - likely.mean(axis=1, keepdims=True), np.zeros((1, len(found)))]).astype(np.float32)
    scripts = np.array([np.frombuffer(r["scripts"], np.int64) for r in found]).T
    return LanguageModel([r["lang"] for r in found], weights, scripts > 0.01 * scripts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Add ``spans`` (``lang``, ``words``), ``lang_pred`` and ``score`` to every row of ``docs``.

    ``lang_pred`` has the most words, ties going to the first by name; ``score`` is its
    share of them.  Texts that are NULL or have no letter are ``und`` with score 0.  Columns
    of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("spans array<struct<lang:string,words:long>>, lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                spans, words = label_spans(text, shared.value, penalty), {}
                for lang, n in spans:
                    words[lang] = words.get(lang, 0) + n
                top = min(words, key=lambda lang: (-words[lang], lang), default=UNKNOWN)
                score = words[top] / sum(words.values()) if words else 0.0
                rows.append(([{"lang": lang, "words": n} for lang, n in spans], top, score))
            yield pd.DataFrame(rows, columns=["spans", "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("spans", "lang_pred", "score")]
    return docs.withColumn("_found", identify("text")).select(*kept, "_found.*")


def held_out(divisor: int, remainder: int) -> Column:
    """Rows kept from training, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out(4, 2)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "spans")
