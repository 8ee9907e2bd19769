"""Personal data: identifiers found by pattern, and terms that give them away.

Patterns find e-mail and IP addresses, card and phone numbers.  These are the protected
entities.  A name or a nickname that keeps appearing next to one of them reveals it even
where the identifier itself is masked.  How strongly it does is a matter of information:
P(entity | term), estimated from the texts of the whole corpus that hold both, says how many
bits a reader who knows the term still lacks to know the entity.  Terms that leave too few
are generalised, and those that leave almost none are removed, wherever they occur.

Everything runs in built-in expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markwell.operators.enrich import join_small
from markwell.session import work_dir
from markwell.sources.tables import read_table

#: Kinds and patterns (Java).  A match may begin right behind the one before it, or where no
#: character of its first run stands before it; possessive runs keep the search linear.
PATTERNS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)
TERM = r"[\p{L}\p{N}]+"
_OCTETS = r"(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
_NEAR_CHARS = 200
#: Largest list of terms or text keys that is sent to every executor; longer ones are joined by a shuffle.
_BROADCAST_BYTES = 64 << 20
_BLOCK_CHARS = 4096
_ROW = ["doc_id", "text_key"]


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def find_identifiers(docs: DataFrame, near_terms: int = 5) -> DataFrame:
    """``doc_id``, ``text_key``, ``order``, ``kind``, ``start``, ``end``, ``entity`` and ``near``.

    Spans count code points, with the end exclusive.  Matches that fail their kind's check
    are left out, and the search goes on behind them.  ``entity`` is equal for equal
    identifiers however they are written, ``near`` holds up to ``near_terms`` terms on either
    side.  Repeated rows with equal ids and texts give one set of spans.
    """
    some = docs.where(reduce(or_, [F.rlike("text", F.lit(pattern)) for _, pattern in PATTERNS]))
    found = F.explode(F.array(*[F.struct(
        F.lit(i).alias("order"), F.lit(kind).alias("kind"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("matches"), F.split("text", pattern, -1).alias("gaps"))
        for i, (kind, pattern) in enumerate(PATTERNS)]))
    gaps = F.col("f.gaps")
    each = (some.select("doc_id", F.xxhash64("text").alias("text_key"), found.alias("f")).where(F.size("f.matches") > 0)
            .select(*_ROW, "f.order", "f.kind",
                    F.posexplode(F.arrays_zip(F.col("f.matches").alias("match"), gaps.alias("before"),
                                              F.slice(gaps, 2, F.size(gaps)).alias("after"))).alias("i", "m"))
            .where(F.col("m.match").isNotNull()))
    terms = lambda part: F.regexp_extract_all(F.lower(part), F.lit(TERM), F.lit(0))
    before = F.slice(F.reverse(terms(F.right("m.before", F.lit(_NEAR_CHARS)))), 1, near_terms)
    after = F.slice(terms(F.left("m.after", F.lit(_NEAR_CHARS))), 1, near_terms)
    each = each.select(*_ROW, "order", "kind", "i", F.col("m.match").alias("match"), F.length("m.before").alias("gap"),
                       F.length("m.match").alias("size"), F.array_union(before, after).alias("near")).dropDuplicates(
                           [*_ROW, "order", "i"])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy(*_ROW, "order").orderBy("i"))
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.length(digits)
    valid = (F.when(F.col("kind") == "ip", F.rlike("match", F.lit(f"^{_OCTETS}$")))
             .when(F.col("kind") == "card", F.when(count.between(14, 19), _passes_luhn(digits)).otherwise(False))
             .when(F.col("kind") == "phone", count.between(10, 15)).otherwise(True))
    name = F.when(F.col("kind").isin("card", "phone"), digits).otherwise(F.lower("match"))
    return (each.withColumn("end", end).where(valid)
            .select(*_ROW, "order", "kind", (F.col("end") - F.col("size")).alias("start"), "end",
                    F.xxhash64("kind", name).alias("entity"), "near"))


def _term_uses(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``text_key`` and ``term`` for every text that holds one of ``terms``."""
    own = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    words = docs.select(F.xxhash64("text").alias("text_key"), F.explode(own).alias("term"))
    return join_small(words, terms, "term", "left_semi", _BROADCAST_BYTES).distinct()


def revealing_terms(identifiers: DataFrame, docs: DataFrame, max_missing: float = 1.0, removed_below: float = 0.15,
                    min_gain: float = 5.0, min_contexts: int = 3) -> tuple[DataFrame, DataFrame]:
    """Terms that reveal an entity, and the texts that hold a term near one.

    The first has ``term``, ``missing`` and ``removed``.  ``missing`` is -log2 P(entity | term)
    for the entity that the term reveals most; ``removed`` says that it is at most
    ``removed_below``, and terms above ``max_missing`` are not listed.  The term must also add
    at least ``min_gain`` bits to what a reader without it knows about the entity, so what
    stands next to a publicly known address is left alone.  And it must stand near the entity
    in ``min_contexts`` different surroundings, so a passage that is copied many times is no
    evidence.  Equal texts count once.
    """
    near = identifiers.select("text_key", "entity", F.xxhash64(F.array_sort("near")).alias("context"),
                              F.explode("near").alias("term"))
    pairs = (near.groupBy("entity", "term")
             .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("text_key").alias("together"))
             .where(F.col("contexts") >= min_contexts).checkpoint())
    uses = _term_uses(docs, pairs.select("term").distinct()).checkpoint()
    of_term = uses.groupBy("term").agg(F.count("*").alias("texts"))
    of_entity = identifiers.groupBy("entity").agg(F.count_distinct("text_key").alias("known"))
    corpus = docs.agg(F.count("*")).scalar()
    share = F.col("together") / F.col("texts")
    rated = (pairs.join(of_term, "term").join(of_entity, "entity")
             .withColumn("missing", -F.log2(share))
             .where((F.col("missing") <= max_missing) & (F.log2(share * corpus / F.col("known")) >= min_gain)))
    terms = (rated.groupBy("term").agg(F.min("missing").alias("missing"))
             .withColumn("removed", F.col("missing") <= removed_below))
    return terms, uses


def _term_spans(docs: DataFrame, terms: DataFrame, uses: DataFrame) -> DataFrame:
    """Spans of revealing terms, as ``find_identifiers`` gives them; texts without any are not searched."""
    order = F.when(F.col("removed"), len(PATTERNS) + 1).otherwise(len(PATTERNS))
    kind = F.when(F.col("removed"), "removed").otherwise("general")
    keys = uses.join(terms, "term", "left_semi").select("text_key").distinct()
    gaps = F.split("text", TERM, -1)
    words = F.posexplode(F.arrays_zip(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)).alias("word"), gaps.alias("gap")))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    so_far = Window.partitionBy(*_ROW).orderBy("i")
    own = (join_small(keyed, keys, "text_key", "left_semi", _BROADCAST_BYTES).dropDuplicates(_ROW)
           .select(*_ROW, words.alias("i", "w")).where(F.col("w.word").isNotNull())
           .select(*_ROW, "i", F.lower("w.word").alias("term"), F.length("w.word").alias("size"), F.length("w.gap").alias("gap"))
           .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)))
    return own.join(terms, "term").select(*_ROW, order.alias("order"), kind.alias("kind"),
                                          (F.col("end") - F.col("size")).alias("start"), "end")


def find_personal_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``doc_id``, ``text_key`` and ``found`` for every row of ``docs``: its spans by start, then kind.

    Each has ``start``, ``order``, ``end`` and ``kind``: an identifier of ``PATTERNS``, or a
    term that reveals one, ``general`` or ``removed``, unless an identifier covers it.
    ``thresholds`` are those of ``revealing_terms``.  NULL and empty texts have no spans;
    repeated rows get the same ones; an empty table stays empty; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    identifiers = find_identifiers(docs).checkpoint()
    terms, uses = revealing_terms(identifiers, docs, **thresholds)
    span = F.struct("start", "order", "end", "kind")
    spans = (identifiers.select(*_ROW, "order", "kind", "start", "end")
             .unionByName(_term_spans(docs, terms.checkpoint(), uses))
             .groupBy(*_ROW).agg(F.array_sort(F.collect_list(span)).alias("all")))
    base = F.filter("all", lambda s: s["order"] < len(PATTERNS))
    covered = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    spans = (spans.withColumn("base", base)
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                     F.filter("all", lambda s: (s["order"] < len(PATTERNS)) | ~covered(s)).alias("found")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return (rows.join(spans, rows["doc_id"].eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("text_key")), "left")
            .select(*_ROW, F.coalesce("found", F.array()).alias("found")))


def sanitise_texts(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with the personal data of ``find_personal_data`` taken out of ``text``.

    Identifiers give way to their kind, such as ``[email]``, terms that reveal one to ``[name]``,
    and those that reveal it outright to nothing.  Where spans overlap, the first one's
    replacement stands for all.  Other columns and all other texts stay as they are.

    Texts are rebuilt in blocks, so a text with very many spans takes no more time for each.
    """
    found = find_personal_data(docs, **thresholds).where(F.size("found") > 0).dropDuplicates(_ROW).checkpoint()
    touched = F.explode(F.sequence(F.floor(F.col("s.start") / _BLOCK_CHARS), F.floor((F.col("s.end") - 1) / _BLOCK_CHARS)))
    spans = (found.select("text_key", F.explode("found").alias("s")).select("text_key", "s", touched.alias("block")).distinct()
             .groupBy("text_key", "block").agg(F.array_sort(F.collect_list("s")).alias("spans")))
    texts = join_small(docs.select("text", F.xxhash64("text").alias("text_key")), found.select("text_key").distinct(),
                       "text_key", "left_semi", _BROADCAST_BYTES).dropDuplicates(["text_key"])
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), F.lit(0))
    blocks = texts.select("text_key", F.posexplode(parts).alias("block", "part")).join(spans, ["text_key", "block"], "left")

    def mask(state: Column, span: Column) -> Column:
        """The block's text up to the end of the span; ``at`` is how far the block has been copied."""
        start, end = (span[c] - F.col("block") * _BLOCK_CHARS for c in ("start", "end"))
        sign = (F.when(span["kind"] == "removed", "").when(span["kind"] == "general", "[name]")
                .otherwise(F.concat(F.lit("["), span["kind"], F.lit("]"))))
        copied = F.concat(state["done"], F.substring(F.col("part"), state["at"] + 1, (start - state["at"]).cast("int")), sign)
        return F.struct(F.when(start >= state["at"], copied).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], end).cast("int").alias("at"))

    masked = F.aggregate("spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")), mask,
                         lambda state: F.concat(state["done"], F.substring(F.col("part"), state["at"] + 1, F.lit(_BLOCK_CHARS))))
    pieces = F.array_sort(F.collect_list(F.struct("block", F.coalesce(masked, "part").alias("part"))))
    clean = (blocks.groupBy(F.col("text_key").alias("_key"))
             .agg(F.array_join(F.transform(pieces, lambda p: p["part"]), "").alias("_clean")))
    text = F.coalesce("_clean", "text").alias("text")
    return (docs.join(clean, F.xxhash64("text") == F.col("_key"), "left")
            .select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns]))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in (*(kind for kind, _ in PATTERNS), "general", "removed")]
    base = F.filter("found", lambda s: s["order"] < len(PATTERNS))
    return found.select("doc_id", *counts[:4], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("found").alias("spans"), *counts[4:])
