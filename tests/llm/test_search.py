"""Ranked search against a brute-force score of every document for every item."""

import math
import random
import re
from collections import Counter

from markwell.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, hits):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, own) for doc_id, own in held if own]
    n_docs, length = len(held), sum(own.total() for _, own in held)
    holds = Counter(t for _, own in held for t in own)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, own in held:
            m = 100 - 25 + (25 * own.total() * n_docs) // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holds[t] + 1)))
                        * ((1000000000 * own[t]) // (1000 * own[t] + 12 * m)) for t in terms(text) if t in own)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored, key=str_last)[:hits], 1)]
    return sorted(out, key=str)


def str_last(hit):
    return hit[0], hit[1], hit[2] or 0


def test_hits_match_brute_force(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Äpfel", "ÄPFEL", "naïve", "X1", "日本"]
    say = lambda n: " ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, say(draw.choice([3, 20, 80]))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "?! \n"), (403, say(30_000)), (None, say(20)), (5, say(20)), (404, "w3,w3;W3")]
    docs += [(500 + i, "equal words w3") for i in range(30)]  # ties
    items = [(i, say(draw.choice([1, 5, 30]))) for i in range(12)] + [(20, "w3 w3 w3"), (21, None), (22, "unheardof"), (23, "")]
    docs_df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank int")
    items_df = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    expected = brute(docs, items, 20)
    for parts, at_once in ((1, 100), (5, 4)):
        got = search_documents(docs_df.repartition(parts), items_df, items_at_once=at_once)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == expected
    assert search_documents(docs_df.limit(0), items_df).count() == 0
    assert search_documents(docs_df, items_df.limit(0)).count() == 0
