"""Words of whole Arrow string columns, cut without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z


def word_bytes(separators: str) -> np.ndarray:
    """A table of all byte values: False for the ASCII characters in ``separators``."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators.encode("ascii"), np.uint8)] = False
    return table


# Everything in ASCII but letters; bytes beyond ASCII belong to words.
LETTERS = word_bytes("".join(c for c in map(chr, range(128)) if not c.isalpha()))

# Everything but spaces and line breaks.
CHUNKS = word_bytes(" \n")


def word_strings(texts: pa.Array, inner: np.ndarray, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` as one string array, and the number of words per text.

    A word is a longest run of bytes that ``inner`` marks; ``lower`` turns A-Z into a-z.
    Null and empty texts have no words.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or ends[0] == ends[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = inner[text]
    borders = inside[1:] != inside[:-1]
    joints = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(text))] - 1
    met = joints[inside[joints] & inside[joints + 1]]  # a word ends with its text
    borders[met] = True
    starts = np.flatnonzero(np.append(inside[0], borders & inside[1:]))
    stops = np.flatnonzero(np.append(borders & inside[:-1], inside[-1])) + 1
    # Without the separators, each word begins where the one before it ends.
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    kept = text[inside]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[kept] if lower else kept)]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers), np.diff(np.searchsorted(starts, ends))


def slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each slice, one slice after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def tokenizer_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of ``texts`` between spaces and line breaks, and their number per text.

    A-Z become a-z, which changes no token of a vocabulary in lower case and leaves fewer
    different pieces. Only where special tokens may stand, written like <|end|>, all stays.
    """
    special = pc.any(pc.match_substring(texts, "<|")).as_py()
    return word_strings(texts, CHUNKS, lower=not special)
