"""Word hashes and word n-grams of single texts, for use inside tasks."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh3_64_intdigest

WORD = re.compile(r"\w+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED = 150_000


class Codes(dict):
    """``code(word)`` per word, remembered for a bounded number of words."""

    def __init__(self, code=xxh3_64_intdigest):
        self.code = code

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.code(word)
        return found

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over the others."""
    h = (h ^ (h >> np.uint64(31))) * FACTOR
    return h ^ (h >> np.uint64(29))


def windows(codes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive codes."""
    if len(codes) < n:
        return codes[:0]
    h = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        h = h * FACTOR + codes[k : len(codes) - n + 1 + k]
    return mixed(h)


def ngrams(text: str, n: int, codes: Codes) -> np.ndarray:
    """The sorted set of word n-gram hashes of a text.

    Words are lower-cased runs of letters and digits.  A text shorter than
    ``n`` words is one n-gram; a text without words is one n-gram of its own
    characters, so that equal texts always have equal sets.
    """
    words = WORD.findall(text.lower())
    if not words:
        return np.array([xxh3_64_intdigest(text.strip())], np.uint64)
    return np.unique(windows(codes.of(words), min(n, len(words))))
