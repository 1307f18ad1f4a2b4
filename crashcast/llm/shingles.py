"""Sets of word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from crashcast.llm import hashing

WORDS = 5


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of every text, in order of the texts, each set sorted ascending.

    A text with fewer words than a shingle has one shingle, its whole word
    sequence; a text without words, or a null one, has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    for a, b in hashing.passes(raw):
        found = hashing.words(raw[a:b])
        word, first = found.hash, found.first
        rolled = np.zeros(max(len(word) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled = rolled * hashing.BASE + word[k : k + len(rolled)]
        rolled = hashing.mix(rolled)
        for i in range(b - a):
            start, n = first[i], first[i + 1] - first[i]
            if n >= words:
                yield np.unique(rolled[start : start + n - words + 1])
            elif n:
                short = np.array([n], np.uint64)
                for k in range(start, start + n):
                    short = short * hashing.BASE + word[k]
                yield hashing.mix(short)
            else:
                yield np.zeros(0, np.uint64)
