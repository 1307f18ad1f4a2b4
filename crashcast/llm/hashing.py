"""Vectorised hashing of words and byte ranges, for use inside Spark tasks.

A text's bytes get a running polynomial hash (64-bit, wrapping); the hash of
any range is then one subtraction and one multiplication, so all words or all
windows of many texts are hashed with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Largest number of bytes hashed in one pass; a single longer text is still hashed whole.
PASS_BYTES = 250_000

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for i below n, kept between calls."""
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        table = _powers[name] = np.multiply.accumulate(table)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix values of the polynomial hash; one more entry than ``data`` has bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_table("up", BASE, len(data)), out=out[1:])
    return out


def range_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
    down = _power_table("down", BASE_INVERSE, len(running))
    return mix((running[end] - running[start]) * down[start])


def passes(texts: list[bytes], most: int = PASS_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``most`` bytes each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


@dataclass
class Words:
    """The words of several texts: text i has words first[i] to first[i + 1], word k is data[start[k]:end[k]]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def words(texts: list[bytes]) -> Words:
    """Splits texts at ASCII white space, with A-Z lower-cased, and hashes every word."""
    data = LOWER[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    space = SPACE[data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.searchsorted(start, np.concatenate([[0], np.cumsum(lengths)]) + 1)
    return Words(data, start, end, first, range_hash(running_hash(data), start, end))


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (sizes[i] of them) for all i, one after another."""
    upto = np.cumsum(sizes)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(first - upto + sizes, sizes)
