"""Token ids of whole texts with a byte-level BPE tokenizer file or a sentencepiece model.

A tokenizer never merges across the boundary between a word and the white space before
its leading space, so a text can be cut there and each piece encoded once.  Most words
of a corpus repeat, which makes this several times faster than encoding every text anew,
with the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE = r"\t-\r \x85\xa0  -     　"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PIECES = re.compile(rf" ?[{_LATIN}]++(?!\w)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_LATIN_PIECE = re.compile(rf" ?[{_LATIN}]+")
_CUT = re.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
_BLOCK_CHARS = 1_000_000
_KNOWN_PIECES = 750_000
_LONGEST_KNOWN = 64
_SPACED_WORDS = re.compile(r" *[^ ]+| +")
_PIECE_SPACE = "\u2581"
_WINDOWS = re.compile(rf"(?: *[^ ]+| +)(?:(?<=[{_SPACE}]) +[^ ]*)*")


def _blocks(text: str) -> Iterator[str]:
    """Parts of about a million characters, cut only where pieces are cut anyway."""
    at = 0
    while len(text) - at > _BLOCK_CHARS and (cut := _CUT.search(text, at + _BLOCK_CHARS)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def windows_of(text: str) -> list[str]:
    """Parts of ``text`` that both kinds of tokenizer encode as they do within it: cut before
    every space that follows anything but white space."""
    return _WINDOWS.findall(text)


class Memory(dict):
    """Remembers what ``find`` returned for up to twice ``size`` short keys.

    When ``size`` keys are new, those that were not asked for since the last time go.
    """

    def __init__(self, size: int):
        super().__init__()
        self._size, self._before = size, {}

    def find(self, key):
        raise NotImplementedError

    def is_short(self, key) -> bool:
        return len(key) <= _LONGEST_KNOWN

    def trim(self) -> None:
        if len(self) > self._size:
            self._before = dict(self)
            self.clear()

    def __missing__(self, key):
        found = self._before.get(key) or self.find(key)
        if self.is_short(key):
            self[key] = found
        return found


class TextEncoder(Memory):
    """Encodes texts, and remembers the ids of common pieces.

    The string of an added token, such as the end of a text, gives that token's id wherever
    it stands in a text, as with the tokenizer itself.  With ``plain`` the strings of special
    tokens are ordinary text.
    """

    def __init__(self, specification: str, plain: bool = False, known: int = _KNOWN_PIECES):
        super().__init__(known)
        self._tokenizer = Tokenizer.from_str(specification)
        self._tokenizer.encode_special_tokens = plain
        added = self._tokenizer.get_added_tokens_decoder()
        self._added = {t.content: pack("<I", i) for i, t in added.items() if not (plain and t.special)}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if longest_first else lambda t: [t]
        self._model, split = self._tokenizer.model, self._tokenizer.pre_tokenizer.pre_tokenize_str
        # how the tokenizer writes the UTF-8 bytes of a Latin word, by way of Latin-1
        self._written = {b: split(chr(b))[0][0][-1] for b in range(192)}
        self._written |= {b: split(bytes([b, 128]).decode())[0][0][0] for b in range(0xC3, 0xCA)}

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(self._added.get(part) or b"".join(map(self._encode_block, _blocks(part)))
                        for part in self._split(text))

    def _encode_block(self, text: str) -> bytes:
        self.trim()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))

    def find(self, piece: str) -> bytes:
        if piece[1:].isalpha() and _LATIN_PIECE.fullmatch(piece):  # a single word for the tokenizer
            written = piece.encode().decode("latin-1").translate(self._written)
            ids = [token.id for token in self._model.tokenize(written)]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def token_bytes(self) -> list[bytes]:
        """The UTF-8 bytes that each id stands for."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # written as they are
        others = [b for b in range(256) if b not in printable]  # written as the characters from U+0100 on
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        added = self._tokenizer.get_added_tokens_decoder()
        return [added[i].content.encode() if i in added else bytes(map(byte_of.get, self._tokenizer.id_to_token(i)))
                for i in range(self.vocabulary_size)]


class PieceEncoder(Memory):
    """Encodes texts with a sentencepiece model, and remembers the ids of common words.

    Pieces of such a model never go on from a word into the spaces behind it, so each run of
    spaces with its word is encoded once.  The space that the model puts before a text must
    be in the text already.
    """

    def __init__(self, model: bytes, known: int = _KNOWN_PIECES):
        super().__init__(known)
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(_PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in self._pieces):
            raise ValueError("the model has pieces that go on from a word into a space")
        self._lead = len(self._model.encode("a"))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        self.trim()
        return b"".join(map(self.__getitem__, _SPACED_WORDS.findall(text)))

    def find(self, word: str) -> bytes:
        ids = self._model.encode("a" + word)[self._lead:]  # after a letter the model adds no space
        return pack(f"<{len(ids)}I", *ids)

    def token_bytes(self) -> list[bytes]:
        """The UTF-8 bytes that each id stands for."""
        return [bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace(_PIECE_SPACE, " ").encode()
                for i, piece in enumerate(self._pieces)]


@lru_cache(maxsize=1)
def text_encoder(specification: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(specification)


def read_specification(tokenizer_path: str) -> str:
    """The tokenizer file's text, which jobs send to the workers (a few megabytes)."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()
