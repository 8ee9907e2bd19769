"""Letter runs of many texts as arrays, for models that score every word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_LETTERS = re.compile(r"[^\W\d_]+")
_WORDS_AT_ONCE = 100_000


def lower_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; signs such as ½ or Ⅷ count as none."""
    words = _LETTERS.findall(text.lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    return [part for word in words for part in "".join(c if c.isalpha() else " " for c in word).split()]


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of many texts, about 100,000 at a time, however long or short the texts are.

    Yields the words and the number of each word's text.
    """
    words: list[str] = []
    owners: list[np.ndarray] = []
    for n, text in enumerate(texts):
        own = lower_words(text)
        for at in range(0, len(own), _WORDS_AT_ONCE):
            part = own[at:at + _WORDS_AT_ONCE]
            words += part
            owners.append(np.full(len(part), n))
            if len(words) >= _WORDS_AT_ONCE:
                yield words, np.concatenate(owners)
                words, owners = [], []
    if words:
        yield words, np.concatenate(owners)


def spaced_bytes(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words as UTF-8 bytes with a space before, between and after them, and the
    positions of all spaces."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode("utf-8", "replace"), dtype=np.uint8)
    return data, np.flatnonzero(data == 32)
