"""A k-d tree over the letter counts of words, to find words that differ by one letter.

A replaced letter changes two counts by one, an inserted or deleted letter one
count.  So the words within one edit of a word lie within a distance of two of
its counts, and a search passes over every part of the tree whose box of counts
lies farther away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Counts kept of a word: its letters, with accented ones added to others.  That brings words closer, never farther apart.
BINS = 32


def letter_matrix(words: list[bytes]) -> np.ndarray:
    """The letters of words of one length, given in Latin-1, one word a row."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter occurs in each word."""
    lengths = np.array([len(w) for w in words], np.int64)
    cells = np.repeat(np.arange(len(words)) * BINS, lengths) + (np.frombuffer(b"".join(words), np.uint8) & (BINS - 1))
    return np.bincount(cells, minlength=len(words) * BINS).reshape(-1, BINS).astype(np.int32)


class LetterTree:
    """Divides words by the count of one letter at a time, until few share a leaf."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        self.leaves = 0
        self.root = self._grown(counts, leaf_size)

    def _grown(self, counts: np.ndarray, leaf_size: int) -> tuple | int:
        """(letter, most, below, above): words with at most so many of the letter are below.  A number is a leaf."""
        if len(counts) > leaf_size:
            middle = np.sort(counts, axis=0)[len(counts) // 2]
            options = [(abs(2 * int((counts[:, b] <= most).sum()) - len(counts)), b, int(most))
                       for b in range(BINS) for most in (middle[b] - 1, middle[b])]
            uneven, letter, most = min(options)
            if uneven < len(counts):
                below = counts[:, letter] <= most
                return letter, most, self._grown(counts[below], leaf_size), self._grown(counts[~below], leaf_size)
        self.leaves += 1
        return self.leaves - 1

    def within(self, counts: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf, with the rows whose counts lie at most so far from the leaf's box; with distance 0, each row's own leaf."""
        least, most = np.zeros(BINS, np.int64), np.full(BINS, np.iinfo(np.int32).max, np.int64)
        waiting = [(self.root, least, most, np.arange(len(counts)), np.zeros(len(counts), np.int64))]
        while waiting:
            node, least, most, rows, far = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, border, below, above = node
            here = counts[rows, letter]
            before = np.maximum(np.maximum(least[letter] - here, here - most[letter]), 0)
            for child, low, high in ((below, least[letter], border), (above, border + 1, most[letter])):
                there = far - before + np.maximum(np.maximum(low - here, here - high), 0)
                near, child_least, child_most = there <= distance, least.copy(), most.copy()
                child_least[letter], child_most[letter] = low, high
                waiting.append((child, child_least, child_most, rows[near], there[near]))


def one_edit_apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each row of x becomes each row of y by one replaced, inserted or deleted letter; both are letter matrices."""
    if x.shape[1] == y.shape[1]:
        return (x[:, None] != y[None]).sum(axis=2) == 1
    if x.shape[1] > y.shape[1]:
        return one_edit_apart(y, x).T
    head = np.logical_and.accumulate(x[:, None] == y[None, :, :-1], axis=2).sum(axis=2)
    tail = np.logical_and.accumulate((x[:, None] == y[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return head + tail >= x.shape[1]
