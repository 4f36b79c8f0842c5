"""A minimal perfect hash index: distinct integer keys to the numbers 0 to n-1, without storing the keys.

Each level is a row of bits.  A key that alone hashes to a bit of its level is
placed there; keys that share a bit move on to the next level.  A key's number
is the count of set bits before its own.  A stored fingerprint per key tells
foreign keys apart, wrongly accepting one in four billion.
"""

from __future__ import annotations

import numpy as np

from roadwatch.llm.words import mix

#: Bits per key at each level; more bits place more keys at once.
BITS_PER_KEY = 2


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """The index of distinct keys, as arrays ready to be stored."""
    sizes, bits, rest = [], [np.empty(0, np.uint64)], keys
    while len(rest):
        size = -(-len(rest) * BITS_PER_KEY // 64) * 64
        at = (_hash(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        rest = rest[~alone[at]]
    bits = np.concatenate(bits)
    index = {
        "sizes": np.array(sizes, np.int64),
        "bits": bits,
        "before": np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]),
    }
    number = _numbers(index, keys)
    index["fingerprints"], index["values"] = np.empty(len(keys), np.uint32), np.empty(len(keys), np.int64)
    index["fingerprints"][number], index["values"][number] = _fingerprint(keys), values
    return index


def _numbers(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's number, or -1 where no level holds it."""
    found, rest, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"]):
        at = _hash(keys[rest], level) % np.uint64(size)
        word, bit = start + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        row = index["bits"][word]
        here = (row >> bit) & np.uint64(1) == 1
        below = row & ((np.uint64(1) << bit) - np.uint64(1))
        found[rest[here]] = (index["before"][word] + np.bitwise_count(below))[here]
        rest, start = rest[~here], start + size // 64
    return found


def find(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The value of each key, or -1 for a key that was not indexed."""
    number = _numbers(index, keys)
    if not len(index["values"]):
        return number
    known = (number >= 0) & (index["fingerprints"][number] == _fingerprint(keys))
    return np.where(known, index["values"][number], -1)
