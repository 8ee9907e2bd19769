"""Token alignment against a brute-force comparison of whole texts with unmodified tokenizers."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from markwell.llm.alignment import Aligner, align_texts, document_alignment, rate_links
from markwell.llm.tokens import PieceEncoder, read_specification

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "  two  spaces ", "Hello world, naïve 1234\t x\n\n", "<|endoftext|> <s> <0x41>", "no ▁ mark",
         "日本語 テスト 🙂🙂", "é ½ \xa0　 y", "same text", "same text", "x" * 3000, "word and " * 4000, "tail "]


def byte_letters():
    """The byte behind each character of a byte-level vocabulary, found by decoding every one."""
    decode, found = decoders.ByteLevel().decode, {chr(b): b for b in range(0xC0, 0x100)}
    for c in map(chr, [*range(0x21, 0xC0), *range(0x100, 0x144)]):
        alone, behind = decode([c]), decode(["\xc3", c])  # bytes from 0x80 on need a lead byte
        if len(alone) == 1 and alone != "\ufffd":
            found[c] = ord(alone)
        elif len(behind) == 1 and behind != "\ufffd":
            found[c] = behind.encode()[1]
    return found


LETTERS = byte_letters()


def brute(text, a_model, b_model):
    """(A ids, B ids, groups) from the token ends of the whole text."""
    if not text:
        return [], [], []
    spaced = f" {text}".encode()
    a_ids, b_ids = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)
    a = [bytes(LETTERS[c] for c in a_model.id_to_token(i)) for i in a_ids]
    b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
         for i in b_ids for p in [b_model.id_to_piece(i)]]
    if b"".join(a) != spaced or b"".join(b) != spaced:
        return [], [], []
    a_ends, b_ends = list(accumulate(map(len, a))), list(accumulate(map(len, b)))
    groups, at, bt = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        ai, bi = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a_ids[at:ai], b_ids[bt:bi]))
        at, bt = ai, bi
    return a_ids, b_ids, groups


def test_alignment_matches_brute_force(spark):
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    expected = [brute(t, a_model, b_model) for t in TEXTS]
    assert [i for i, e in enumerate(expected) if not e[0]] == [0, 1, 6]
    counts = Counter((a[-1], b[-1]) for _, _, groups in expected for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)

    saved = align_texts(docs.repartition(3), *FILES).checkpoint()
    got = {r.doc_id: r for r in rate_links(saved, *FILES).collect()}
    assert len(got) == len(TEXTS)
    for i, (a_ids, b_ids, groups) in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        joined = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert got[i][1:] == (len(a_ids), len(b_ids), len(groups), joined, len(links),
                              sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)), TEXTS[i]
    assert rate_links(align_texts(docs.limit(0), *FILES), *FILES).count() == 0


def test_a_repeated_word_is_encoded_once(monkeypatch):
    asked, find = [], PieceEncoder.find
    monkeypatch.setattr(PieceEncoder, "find", lambda self, text: asked.append(text) or find(self, text))
    with open(FILES[1], "rb") as f:
        aligner = Aligner(read_specification(FILES[0]), f.read())
    first = aligner.align("some words and \n some  words and \n some")
    assert sorted(asked) == [" \n some", "  words", " and", " some", " words"]
    assert aligner.align("some words and \n some  words and \n some") == first and len(asked) == 5


def test_documents_report_hashed_groups(spark, tmp_path):
    texts = ["plain words", None, "plain words again"]
    rows = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_alignment(spark, str(tmp_path)).collect()}
    groups = {r.doc_id: r.groups for r in align_texts(rows, *FILES).collect()}
    assert got[1] == (1, 0, 0, 0, 0, 0, 0, "")
    assert all(got[i].groups_sha256 == hashlib.sha256(groups[i].encode()).hexdigest() for i in (0, 2))
