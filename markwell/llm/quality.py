"""Quality rules: text statistics, and a hashed n-gram likelihood ratio to trusted text.

Two sorts of n-grams are hashed into buckets.  Pieces of up to four characters, which cover
every word from its first character to its last, show how words are spelled.  Pairs of
neighbouring word endings show how they follow each other.  Two multinomials are fitted
over the buckets: one to trusted documents, one to the whole corpus.  A document's mean
log-likelihood ratio per n-gram tells whether it looks more like the trusted text than like
the average; every document below a fixed bound goes.  Everything runs in built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markwell.sources.tables import read_table

WORD = r"[^ \t-\r]+"
_BUCKETS = 1 << 16
_ENDING = 3
_PIECE = r"[^ \t-\r]{1,4}[ \t-\r]?"
#: Counts added to every bucket, so that rare n-grams weigh little.
_PRIOR = 2.0
_REPEAT_WORDS = 8
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once a row, also where a filter is pushed down."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _words() -> Column:
    return F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array())


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(_BUCKETS)).cast("int")


def _ngrams(words: Column) -> Column:
    """Bucket of each piece of a word, and of each pair of neighbouring word endings, the
    text's two ends included."""
    pieces = F.transform(F.coalesce(F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0)), F.array()), lambda p: _bucket(p))
    pairs = _let(F.transform(words, lambda w: F.substring(w, -_ENDING, _ENDING)), lambda endings: F.zip_with(
        F.concat(F.array(F.lit("")), endings), endings, lambda a, b: _bucket(a, b)))
    return F.concat(pairs, pieces)


def ngram_weights(docs: DataFrame, trusted: DataFrame, max_trusted: int = 50_000) -> DataFrame:
    """One row with ``weights``: each bucket's log ratio of trusted to corpus frequency.

    ``trusted`` lists ``doc_id``s, of which the ``max_trusted`` with the smallest hashes are
    used.  All documents are counted; only bucket totals are shuffled.  Without any
    trusted text all weights are 0.
    """
    ids = trusted.select(F.col("doc_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(max_trusted)
    marked = (docs.select("doc_id", "text")
              .join(F.broadcast(ids.withColumn("_trusted", F.lit(1))), F.col("doc_id") == F.col("_id"), "left"))
    ngrams = marked.select("_trusted", F.explode(_ngrams(_words())).alias("bucket"))
    counts = ngrams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("_trusted").alias("t"))
    every = docs.sparkSession.range(_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    table = F.sort_array(F.collect_list(F.struct("bucket", "n", "t")))
    totals = (every.join(counts, "bucket", "left").fillna(0, ["n", "t"])
              .agg(table.alias("table"), F.sum("n").alias("n"), F.sum("t").alias("t")))
    scale = F.col("n") / F.col("t")  # the prior has the same share of either count
    ratio = F.transform("table", lambda b: F.log((b["t"] + _PRIOR) * scale / (b["n"] + _PRIOR * scale)))
    return totals.select(F.when(F.col("t") > 0, ratio).otherwise(F.array_repeat(F.lit(0.0), _BUCKETS)).alias("weights"))


def _windows(words: Column) -> Column:
    """Hash of each 8-word window, in order."""
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) >= _REPEAT_WORDS,
        F.transform(F.sequence(F.lit(1), F.size(hashes) - (_REPEAT_WORDS - 1)),
                    lambda i: F.xxhash64(F.slice(hashes, i, _REPEAT_WORDS)))).otherwise(F.array().cast("array<bigint>")))


def _covered(starts: Column) -> Column:
    """Words covered by the windows that begin at the sorted ``starts``."""
    state = F.struct(F.lit(0).alias("n"), F.lit(-_REPEAT_WORDS).alias("last"))
    return F.aggregate(starts, state, lambda s, i: F.struct(
        (s["n"] + F.least(i - s["last"], F.lit(_REPEAT_WORDS))).alias("n"), i.alias("last")), lambda s: s["n"])


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more: equal windows are neighbours in hash order."""
    def starts(placed: Column) -> Column:
        equal = lambda w, i: F.coalesce(F.get(placed, i)["hash"] == w["hash"], F.lit(False))
        repeated = F.filter(placed, lambda w, i: equal(w, i - 1) | equal(w, i + 1))
        return F.sort_array(F.transform(repeated, lambda w: w["start"]))

    place = lambda windows: F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    return _let(_windows(words), lambda windows: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        _covered(_let(place(windows), starts))).otherwise(0))


def _measures(ratio: Callable[[Column], Column], min_ratio: float) -> Column:
    """All statistics of a text and the verdict on it, as one struct."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    measured = _let(_words(), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        ratio(words).alias("ratio")))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        return F.struct(*[m[c].alias(c) for c in _STATISTICS], failed.alias("base_failed"), m["ratio"].alias("ratio"),
                        (~failed & (m["ratio"] >= min_ratio)).alias("kept"))
    return _let(measured, judged)


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, min_ratio: float = -0.05) -> DataFrame:
    """``docs`` with a struct ``_quality`` of text statistics, ``base_failed``, ``ratio``, ``kept``.

    Words are runs of anything but ASCII white space.  ``n_symbols`` counts ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words``
    words in an 8-word window that occurs at least twice in the text.  Base rules reject
    texts under 20 words and texts of which over 30% repeat.  The others are kept if their
    mean log ratio per n-gram is at least ``min_ratio``.  NULL and empty texts
    fail; repeated rows are all returned; an empty table stays empty.
    """
    def ratio(words: Column) -> Column:
        return _let(_ngrams(words), lambda ngrams: F.aggregate(
            ngrams, F.lit(0.0), lambda total, b: total + F.get("_weights", b)) / F.size(ngrams))

    weighted = docs.withColumn("_weights", ngram_weights(docs, trusted).scalar())
    return weighted.withColumn("_quality", _measures(ratio, min_ratio)).drop("_weights")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that reviewers marked as good."""
    return read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, trusted_documents(spark, base_dir)).select("doc_id", "_quality.*")
