"""Hashes of words and word n-grams, computed for whole Arrow text columns at once.

A word is a run of bytes of one class; a byte above 0x7F (any part of a
non-ASCII character) always belongs to a word.  Hashes are 64 bits wide and
depend only on the bytes, so every task of a cluster gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text hashed in one go; the arrays for it take about 40 times as much memory.
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM_FACTORS = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_class(separators: bytes) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words between white space.
SPACED = _byte_class(b" \t\n\v\f\r")
#: Words of letters and digits; every other ASCII character separates.
ALPHANUMERIC = _byte_class(bytes(c for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, b)])) for b in (_BASE, inverse))


def slices(text: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about SLICE_BYTES together; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(text):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield start, stop
        start = stop


def word_hashes(text: pa.Array, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with A-Z lower-cased, in order, and each text's first index among them.

    The second array has one entry more than there are texts.  A null text has no words.
    """
    text = pc.fill_null(text.cast(pa.large_string()), "")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(text) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    in_word = inside[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # whether a text begins at this byte
    cut[offsets] = True
    starts = np.flatnonzero(in_word & (cut[:-1] | np.concatenate([[True], ~in_word[:-1]])))
    ends = np.flatnonzero(in_word & (cut[1:] | np.concatenate([~in_word[1:], [True]]))) + 1

    powers, inverses = _powers(max(SLICE_BYTES, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words that lie in one text, in order, and each text's first index among them."""
    lengths = np.maximum(np.diff(first) - (n - 1), 0)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], lengths)
    total = np.full(len(at), n, np.uint64)
    for k in range(n):
        total += words[at + k] * _GRAM_FACTORS[k]
    return mix(total), begins
