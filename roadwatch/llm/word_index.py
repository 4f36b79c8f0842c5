"""An FM-index over the words of many texts, to enumerate their phrases with counts.

The index is the Burrows-Wheeler transform of the sequence of word numbers: for
all places in the order of what follows them, the word before.  A second one, of
the reversed sequence, holds the word after each place.  All places of a phrase
are one range in either order, and the words found there extend it to the left or
right; so phrases grow word by word, each with its exact number of occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Number of the mark between pieces of text; no phrase reaches across it.
BREAK = 0


def transform(sequence: np.ndarray, longest: int) -> np.ndarray:
    """For every place, in the order of the next words (so many at least), the word before it."""
    rank, span = sequence.astype(np.int64), 1
    while span < longest:
        pairs = rank * (rank.max(initial=0) + 1) + np.roll(rank, -span)
        order = np.argsort(pairs)
        new = np.concatenate([[False], np.diff(pairs[order]) != 0])[: len(order)]
        rank[order] = np.cumsum(new)
        span *= 2
    return np.roll(sequence, 1)[np.argsort(rank)].astype(np.int32)


@dataclass
class Phrases:
    """Phrases of one length: their words, their ranges in both orders, and how often they occur."""

    words: np.ndarray
    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    def chosen(self, which: np.ndarray | slice) -> Phrases:
        return Phrases(self.words[which], self.left[which], self.right[which], self.count[which])


class WordIndex:
    """Finds all extensions of phrases at once, for phrases of up to so many words."""

    def __init__(self, sequence: np.ndarray, longest: int):
        self.sequence, self.longest = sequence, longest
        self.counts = np.bincount(sequence)
        self.sorted = np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def before(self) -> np.ndarray:
        """For each place in the order of what follows, where the place one word before it stands."""
        return self._steps(transform(self.sequence, self.longest))

    @cached_property
    def after(self) -> np.ndarray:
        """The same for the reversed sequence."""
        return self._steps(transform(self.sequence[::-1], self.longest))

    @staticmethod
    def _steps(words: np.ndarray) -> np.ndarray:
        # The places of equal words keep their sequence.
        steps = np.empty(len(words), np.int64)
        steps[np.sort(words.astype(np.int64) << 32 | np.arange(len(words))) & 0xFFFFFFFF] = np.arange(len(words))
        return steps

    def single_words(self) -> Phrases:
        words = np.flatnonzero(self.counts[1:]) + 1
        first = np.cumsum(self.counts) - self.counts
        return Phrases(words[:, None], first[words], first[words], self.counts[words])

    def extended(self, phrases: Phrases, to_left: bool) -> Phrases:
        """Every phrase with each word that stands before it (or after it), in a fixed order."""
        steps = self.before if to_left else self.after
        here, there = (phrases.left, phrases.right) if to_left else (phrases.right, phrases.left)
        begin = np.cumsum(phrases.count) - phrases.count
        places = np.arange(phrases.count.sum()) + np.repeat(here - begin, phrases.count)
        # Steps ascend with the word that they lead to, so this sorts by phrase and word.
        keys = np.sort(np.repeat(np.arange(len(here)), phrases.count) << 32 | steps[places])
        phrase, step = keys >> 32, keys & 0xFFFFFFFF
        word = self.sorted[step]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(phrase) != 0) | (np.diff(word) != 0)])[: len(keys)])
        count = np.diff(np.append(first, len(keys)))
        first, count = first[word[first] != BREAK], count[word[first] != BREAK]
        parent, word = phrase[first], word[first][:, None]
        words = np.hstack([word, phrases.words[parent]] if to_left else [phrases.words[parent], word])
        new_here, new_there = step[first], there[parent] + first - begin[parent]
        return Phrases(words, *((new_here, new_there) if to_left else (new_there, new_here)), count)
