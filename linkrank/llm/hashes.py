"""Hashes of words and word sequences, computed over whole Arrow columns at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[[9, 10, 11, 12, 13, 32]] = 0  # white space
LOWER_BYTES = BYTES.copy()
LOWER_BYTES[65:91] = BYTES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), 1 << 64))])
    return found[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array, most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column with about ``most`` bytes each, or one longer text."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between white space, and the number of words per text.

    ``lower`` reads A-Z as a-z. Null and empty texts have no words.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or ends[0] == ends[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    value = (LOWER_BYTES if lower else BYTES)[text]
    starts = value != 0
    inner = np.append(False, starts[:-1])
    inner[ends[:-1][ends[:-1] < len(text)]] = False  # a word ends with its text
    starts = np.flatnonzero(starts & ~inner)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    value *= powers(BASE, len(text))
    hashes = np.add.reduceat(value, starts) * powers(INVERSE, len(text))[starts]
    return mix(hashes), np.diff(np.searchsorted(starts, ends))


def hash_sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each ``length`` neighbouring words."""
    n = max(0, len(words) - length + 1)
    found = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(BASE, length)):
        found += words[i : i + n] * factor
    return mix(found)
