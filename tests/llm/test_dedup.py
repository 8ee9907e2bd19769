"""Exact and near deduplication against brute force on small, odd tables."""

import random
import re

import numpy as np
import pytest
import xxhash

from markwell.llm.components import connected_components
from markwell.llm.exact_dedup import PerfectHash, drop_duplicates, duplicate_groups
from markwell.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicate_groups

SCHEMA = "doc_id long, text string, fp string, digest int, winner string, size string, component string"
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: NULLs, blanks, a long text, repeated rows and ids, clashing column names."""
    texts = [(1, "a b  c"), (2, "a b\tc"), (3, " a b c"), (4, None), (5, ""), (6, "  "), (7, "Ä ö ü"), (8, LONG),
             (9, LONG + " end"), (9, "other text with the same id"), (10, "a b c"), (10, "a b c"), (None, "a b c"),
             (None, "only here")]
    return spark.createDataFrame([(i, t, "x", 1, "x", "x", "x") for i, t in texts], SCHEMA).repartition(3)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_exact_groups_match_brute_force(odd):
    rows = odd.select("doc_id", "text").collect()
    same = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    expected = {}
    for r in rows:
        expected.setdefault(same(r.text), []).append(r.doc_id)
    got = duplicate_groups(odd).collect()
    assert len(got) == len(rows)
    sizes = sorted((len(ids), min((i for i in ids if i is not None), default=None) or -1) for ids in expected.values())
    assert sizes == sorted((r.group_size, r.keep_id or -1) for r in got if r.kept)
    kept = drop_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(same(r.text) for r in kept.collect()) == sorted(expected)


def test_perfect_hash_is_minimal_and_checks_members():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), dtype=np.uint8)
    function = PerfectHash(digests[:4000])
    assert sorted(function.slots(digests[:4000])) == list(range(4000))
    assert function.slots(digests[4000:]).max() < 4000


def test_perfect_hash_separates_digests_with_related_words():
    related = np.array([[0, 0, 0, 0], [5, 5, 1, 1], [10, 10, 2, 2], [0, 0, 0, 1], [1, 0, 0, 0]], dtype="<u8").view(np.uint8)
    assert sorted(PerfectHash(related).slots(related)) == list(range(5))
    draw = np.random.default_rng(2)
    for _ in range(3000):
        digests = draw.integers(0, 256, (400, 32), dtype=np.uint8)
        assert len(set(PerfectHash(digests).slots(digests))) == 400


def test_near_groups_match_brute_force(odd):
    rows = odd.select("doc_id", "text").collect()
    prints = {r.text: brute_fingerprint(r.text) for r in rows}
    root = components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[root[prints[r.text]]] = min(first.get(root[prints[r.text]], r.doc_id), r.doc_id)
    got = near_duplicate_groups(odd).collect()
    assert sorted((r.doc_id or -1, r.fp % 2 ** 64, r.component_id or -1) for r in got) == sorted(
        (r.doc_id or -1, prints[r.text], first.get(root[prints[r.text]], -1)) for r in rows)
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(set(root.values()))


@pytest.mark.parametrize("crowded", [0, 2, 1000])
def test_links_connect_all_near_fingerprints(spark, crowded):
    draw = random.Random(3)
    prints = {0, 2 ** 64 - 1}
    for base in (draw.getrandbits(64) for _ in range(12)):
        for _ in range(12):
            base ^= sum(1 << draw.randrange(64) for _ in range(draw.choice([1, 2, 3])))
            prints.add(base % 2 ** 64)
    signed = lambda x: x - 2 ** 64 if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    links = link_fingerprints(table, crowded=crowded)
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = components(sorted(map(signed, prints)), lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 2)
    assert {n: got.get(n, n) for n in expected} == expected


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 301)}


def test_empty_tables(spark, odd):
    empty = spark.createDataFrame([], odd.schema)
    assert drop_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
