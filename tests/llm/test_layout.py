"""Sharding, mixing, packing and token files: exact round trips and laws of the layout."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from markwell.llm.mixing import curriculum, mix_documents, plan_mix, targets
from markwell.llm.packing import cut_pieces, fill_window, pack_documents, place_in_order
from markwell.llm.sharding import assign_shards, permute
from markwell.llm.token_files import read_token_files, write_token_files
from markwell.llm.tokens import TextEncoder, read_specification

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "# a\n\n  b\t\tc ", "don't  stop", "ä ö   x", "<|endoftext|> is text", "\x1c a \x1f b",
         "word " * 5000, "1234 abc!?\r\n x", "日本語 テスト", "same", "same"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(BPE)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows with a hot source, NULLs, repeated rows and a clashing column."""
    rows = [(i, t, "hot" if i % 3 else [None, "b"][i % 2], 1) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, f"w{i} " * (1 + i % 40), "hot", 1) for i in range(300)] + [(11, "same", "hot", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)


def test_ids_equal_the_whole_text_encoding(tokenizer):
    encoder = TextEncoder(read_specification(BPE))
    for text in filter(None, [*TEXTS, "a b " * 400_000]):
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == expected == encoder.encode(text)


def test_permutation_is_a_bijection_and_inverts():
    for count in (1, 2, 3, 16, 17, 1000, 4097):
        placed = permute(np.arange(count), count, seed=5)
        assert sorted(placed) == list(range(count))
        assert (permute(placed, count, seed=5, inverse=True) == np.arange(count)).all()


def test_shards_are_even_and_gapless(spark, docs):
    got = assign_shards(docs.select("doc_id", "text"), ["doc_id", "text"], 7)
    places = {}
    for r in got.collect():
        places.setdefault(r.shard, []).append(r.slot)
    assert sorted(places) == list(range(7))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    again = assign_shards(docs.repartition(9).select("doc_id", "text"), ["doc_id", "text"], 7)
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
    assert assign_shards(spark.createDataFrame([], "doc_id long"), ["doc_id"], 7).count() == 0


def test_targets_share_out_what_capped_sources_leave():
    assert targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert targets([0, 0], [5, 2], 3) == [0, 0]


def test_mix_takes_the_target_and_repeats_texts(spark, docs):
    sizes = docs.selectExpr("doc_id", "source", "CAST(coalesce(regexp_count(text, '[^ \\\\t-\\\\r]+'), 0) AS LONG) AS size")
    by_source = {}
    for r in plan_mix(sizes, curriculum).collect():
        taken = sum(d.words for d in r.draws)
        assert taken <= 3 * r.size and all(0 <= d.position <= 1 for d in r.draws)
        total = by_source.setdefault(r.source, [0, 0, r.target, r.source_size])
        total[0] += taken
        total[1] += r.size
    for taken, size, target, source_size in by_source.values():
        assert size == source_size and target - 1 < taken <= target + 1e-6
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_documents(spark.createDataFrame([], docs.schema)).count() == 0


def test_window_is_filled_as_well_as_possible():
    assert sum(n * c for n, c in fill_window({700: 1, 200: 1, 130: 5, 60: 1}, 1024).items()) == 1020
    assert fill_window({512: 3}, 1024) == {512: 2}


def test_packed_pieces_give_back_every_text(spark, docs, tokenizer):
    got = pack_documents(docs, BPE).collect()
    texts, sequences = {}, {}
    for r in sorted(got, key=lambda r: r.start):
        assert r.length == len(r.ids) // 4
        if r.doc_id != 11:
            texts[r.doc_id] = texts.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.where("doc_id <> 11").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert texts[r.doc_id] == np.array(ids, "<u4").tobytes()
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert sorted(sequences) == list(range(len(sequences)))
    assert pack_documents(spark.createDataFrame([], docs.schema), BPE).count() == 0


def test_sequences_follow_the_training_order(spark, docs):
    mixed = mix_documents(docs, position="position").checkpoint()
    assert mixed.columns == [*docs.columns, "position"]
    pieces = cut_pieces(mixed, BPE, 0, 1024, "position")
    got = place_in_order(pieces, 1024, "position", range_pieces=50).collect()
    key = lambda r: (r.position, r.doc_id, r.start, r.length, bytes(r.ids))
    assert sorted(map(key, got)) == sorted(map(key, pieces.collect())) and len(got) > 150
    ranges, sequences = {}, {}
    for i, r in enumerate(sorted(got, key=key)):
        ranges.setdefault(i // 50, set()).add(r.sequence_id)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    # every range fills sequences of its own, and they come one after the other without a gap
    assert [n for i in sorted(ranges) for n in sorted(ranges[i])] == list(range(len(sequences)))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    whole = pack_documents(mixed.repartition(3), BPE, order="position")
    assert whole.columns[-3:] == ["position", "sequence_id", "offset"] and whole.count() == len(got)
    assert pack_documents(mixed.limit(0), BPE, order="position").count() == 0


def test_token_files_give_back_every_text(spark, docs, tokenizer, tmp_path):
    rows = docs.where("doc_id <> 11")
    got = read_token_files(write_token_files(rows, str(tmp_path / "a"), BPE, end_id=2, length=64)).collect()
    at, found = 0, {r.doc_id: r for r in got}
    assert len(found) == len(got) == rows.count()
    for r in rows.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[r.doc_id][1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    empty = spark.createDataFrame([], docs.schema)
    assert read_token_files(write_token_files(empty, str(tmp_path / "b"), BPE, end_id=2)).count() == 0
