"""Quality rules, secret scan, language and toxicity on small tables built here."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from markwell.llm.language import identify_languages, label_words, learn_languages
from markwell.llm.quality import apply_quality_rules
from markwell.llm.secret_scan import scan_secrets
from markwell.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, lang string, kept string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, sources=None, langs=None):
    rows = [(i, t, (sources or {}).get(i, "s"), (langs or {}).get(i), "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_quality_statistics_and_verdict(spark):
    draw = random.Random(1)
    good = [" ".join(draw.choice(["walking", "table", "green", "under", "houses"]) for _ in range(40)) for _ in range(60)]
    bad = [" ".join(draw.choice(["x%%%", "y&&&", "z$$$"]) for _ in range(40)) for _ in range(10)]
    odd = [None, "", " \n ", "a\n\nb\na\n \na ", "one two three four five six seven eight " * 3, "x " * 20_000, "ä|ö\x1c ü"]
    docs = table(spark, good + bad + odd + good[:1])
    trusted = spark.createDataFrame([(i,) for i in [*range(50), 3, None]], "doc_id long")
    got = {r.doc_id: r for r in apply_quality_rules(docs, trusted).collect()}
    for i, text in enumerate(good + bad + odd):
        assert tuple(got[i]._quality)[:5] == brute_statistics(text), text
    assert all(got[i]._quality.kept for i, t in enumerate(good) if not got[i]._quality.base_failed)
    assert not any(got[60 + i]._quality.kept for i in range(10 + len(odd)))
    assert apply_quality_rules(docs.limit(0), trusted).count() == 0
    assert apply_quality_rules(docs, trusted.limit(0)).where("_quality.ratio <> 0").count() == 0


def test_made_up_stems_with_ordinary_endings_are_rejected(spark):
    draw = random.Random(6)
    stems, endings = ["walk", "paint", "garden", "report", "answer", "open", "number", "color"], ["ing", "ed", "ers"]
    say = lambda stem: " ".join(stem() + draw.choice(endings) for _ in range(60))
    good = [say(lambda: draw.choice(stems)) for _ in range(200)]
    junk = [say(lambda: "".join(draw.choices("qxzjkvw", k=6))) for _ in range(30)]  # made up for the test
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    got = {r.doc_id: r._quality for r in apply_quality_rules(table(spark, good + junk), trusted).collect()}
    assert all(got[i].kept for i in range(200))
    assert not any(got[i].kept or got[i].base_failed for i in range(200, 230))


def brute_secrets(text):
    kinds = [("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(kinds)
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secret_spans_and_ownership(spark):
    # all credentials here are made up for the test
    own, copied = "Zx81kq72LmP0aa93Vb55Qw", "Example0key0for0docs0A1"
    texts = [None, "", 'é PASSWORD = "hunter22" and token:ab token=abcdef', "AKIA" + "A1" * 8 + " AKIASHORT " + "0f" * 12,
             f"see {own}", f"see {copied}", f"use {copied}", f"try {copied}", "secret=api: token: abcdefgh", "x " * 30_000
             + "api_key=abcdefg", "secret=token: abcdefgh", "to\u212aen=abcdefgh 'Api-Key': \"abc.def=\" apikey = AKIA" + "Z9" * 9]
    docs = table(spark, [*texts, texts[2]], sources={5: "a", 6: "b", 7: "c"})
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found or []] for r in scan_secrets(docs).collect()}
    assert len(got) == len(texts) + 1 and got[0] == got[1] == []
    assert got[2] == got[len(texts)] == [("assign", 2, 22), ("assign", 37, 49)]
    assert got[3] == [("access", 0, 20), ("hex", 31, 55)]
    assert got[4] == [("live", 4, 4 + len(own))]
    assert got[5] == got[6] == got[7] == []
    # a match with a short value is dropped, and the search goes on behind it
    assert got[8] == [("assign", 12, 27)] and got[10] == [] and got[9] == [("assign", 60_000, 60_015)]
    for i, text in enumerate(texts):
        assert [span for span in got[i] if span[0] != "live"] == brute_secrets(text or ""), text
    assert scan_secrets(docs.limit(0)).count() == 0


def test_tokens_with_a_long_run_of_one_sort_are_found(spark):
    # all credentials here are made up for the test
    tokens = ["Ab" * 40 + "7", "12+" * 30 + "x", "Ab" * 50_000 + "7", "Ab" * 40, "12" * 12]
    got = {r.doc_id: r.found for r in scan_secrets(table(spark, [f"see {t}" for t in tokens])).collect()}
    assert [[(s.kind, s.start, s.end) for s in got[i] or [] if s.kind == "live"] for i in range(len(tokens))] \
        == [[("live", 4, 4 + len(t))] for t in tokens[:3]] + [[], []]


def test_copies_of_a_text_do_not_make_its_credential_an_example(spark):
    # all credentials here are made up for the test
    shared, reposted, reused = "Qm27xLw90Tz4Rb81Ks63Yv", "Hd55nPc38Jf7Ug02Wa19Ex", "Vt64bNk17Sy3Mo98Ci20Gz"
    texts = [f"see {shared}", f"use {shared}", *[f"see {reposted}"] * 4, f"see {reused}", f"use {reused}", *[f"try {reused}"] * 3]
    docs = table(spark, texts, sources=dict(enumerate("ababcdaaabc")))
    got = {r.doc_id: r.found for r in scan_secrets(docs).collect()}
    counts = [(2, 2)] * 2 + [(1, 1)] * 4 + [(1, 3)] * 5
    assert [[(s.kind, s.start, s.owners, s.repositories, s.example) for s in got[i] or []] for i in range(len(texts))] \
        == [[("live", 4, *n, False)] for n in counts]


def test_viterbi_matches_brute_force():
    draw = np.random.default_rng(2)
    for _ in range(30):
        scores, penalty = draw.normal(0, 3, (7, 3)), 4.0
        def total(labels):
            return scores[np.arange(7), labels].sum() - penalty * np.count_nonzero(np.diff(labels))
        best = max(total(np.array(np.unravel_index(i, (3,) * 7))) for i in range(3 ** 7))
        assert total(label_words(scores, penalty)) == pytest.approx(best)


def test_languages_and_mixed_spans(spark):
    draw = random.Random(4)
    words = {"en": ["the", "house", "with", "nothing", "should"], "de": ["schön", "nicht", "über", "zwischen", "auch"],
             "ru": ["дом", "который", "вместе"]}
    say = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    langs = [lang for lang in words for _ in range(20)]
    docs = table(spark, [say(lang, 30) for lang in langs], langs=dict(enumerate(langs)))
    model = learn_languages(docs)
    mixed = table(spark, [say("en", 40) + " " + say("de", 60), say("ru", 5), None, "", "123 !?", "日本", say("de", 30_000), "½ ² Ⅷ", "½x"])
    got = {r.doc_id: r for r in identify_languages(mixed.select("doc_id", "text"), model).collect()}
    assert [(s.lang, s.words) for s in got[0].spans] == [("en", 40), ("de", 60)] and got[0].score == 0.6
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 6, 7)] == ["de", "ru", "und", "und", "und", "de", "und"]
    assert got[8].lang_pred != "und"
    clashing = identify_languages(mixed.withColumn("lang_pred", F.lit("x")), model)  # "score" is in the table as well
    assert clashing.columns == ["doc_id", "text", "source", "lang", "kept", "spans", "lang_pred", "score"]
    assert {r.doc_id: r.score for r in clashing.collect()} == {i: r.score for i, r in got.items()}
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(mixed.select("doc_id", "text"), nothing).collect()} == {"und"}


def test_toxicity_learns_pairs_of_terms(spark):
    # made-up placeholders: an insult and a group are toxic only together
    draw = random.Random(5)
    def text(i):
        own = [w for w, on in (("insultword", i & 1), ("groupname", i & 2)) if on]
        own += draw.choices([f"plain{n}" for n in range(50)], k=20)
        return " ".join(draw.sample(own, len(own)))
    labelled = spark.createDataFrame([(i, text(i), int(i % 4 == 3)) for i in range(800)]
                                     + [(900, None, None), (901, None, 0)], "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled)
    fresh = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(200, None), (201, ""), (202, text(3) + " plain1" * 150_000)],
                                  "doc_id long, text string")
    got = {r.doc_id: r.score for r in fresh.select("doc_id", score_toxicity(F.col("text"), model).alias("score")).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 3) for i in range(200)]) > 0.95
    assert got[200] == got[201] < 0.5 < got[202]
    none = learn_toxicity(labelled.limit(0))
    assert {r.score for r in fresh.select(score_toxicity(F.col("text"), none).alias("score")).collect()} == {0.5}


def test_toxicity_shuffles_no_text_to_find_its_label(spark, tmp_path, monkeypatch):
    texts = [f"plain{i % 7} {'insultword' if i % 2 else 'table'}" for i in range(300)]  # a made-up insult
    spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 1) for i in range(300)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().explainString(formatted)) or checkpoint(df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = document_toxicity(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all(r.predicted == r.doc_id % 2 for r in scored) and len(scored) == 300
    shuffled = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert shuffled and not any("text#" in line for line in shuffled)
