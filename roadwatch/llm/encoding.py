"""Byte-level BPE encoding of many texts, with each distinct word encoded once.

Such a tokenizer never merges across a single space that stands between two
other characters: the space opens the next word.  Nor does it merge a single
line break with its neighbours.  A text can therefore be cut there, and the
encodings of its words joined, with exactly the ids that the whole text gives.  Words repeat, so a bounded table of encoded words saves most
of the work.  Tokenizers of any other make encode the whole text.
"""

from __future__ import annotations

import gc
import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Distinct words kept by one worker process, about 250 bytes each.
MAX_WORDS = 600_000
#: New words encoded in one call.
WORDS_AT_ONCE = 2000

#: A word of Latin letters, which the tokenizer never splits before merging, after a line break or not, and the sign that may end it.
_LATIN_WORD = re.compile(r"((\n?)[A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")
_ADJACENT_SPACES = re.compile(r"\s\s")
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one past 0xFF."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()
_SPACE = _BYTE_LETTERS[ord(" ")]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent along with the tasks that use it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _opens_words_with_spaces(spec: dict) -> bool:
    split = spec.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(spec.get(k) for k in ("normalizer", "post_processor", "truncation", "padding"))
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )


class Encoder:
    """Encodes texts to ids."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        spec = json.loads(spec)
        self.by_word = _opens_words_with_spaces(spec)
        self.mark = next(((t["content"], t["id"]) for t in spec["added_tokens"]), None)
        self.signs = dict(zip(["", "\n", ",", "."], self._encode_apart(["", "\n", ",", "."])))
        self.words: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """The text cut before each space that opens a word, without that space, and before line breaks if no white space adjoins."""
        if not self.by_word:
            return [text]
        if _ADJACENT_SPACES.search(text):
            return _SPACE_BETWEEN_WORDS.split(text)
        return text.replace("\n", " \n").split(" ")

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        merge, others = self.tokenizer.model.tokenize, []
        for word in words.difference(self.words):
            latin = self.by_word and _LATIN_WORD.fullmatch(word)
            if not latin:
                others.append(word)
                continue
            body, line, sign = latin.groups()
            ids = self.words.get(body)
            if ids is None:
                letters = body[len(line) :]
                letters = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
                merged = merge(letters if line else _SPACE + letters)
                ids = self.words[body] = self.signs[line] + np.array([t.id for t in merged], "<u4").tobytes()
            if sign:
                self.words[word] = ids + self.signs[sign]
        for i in range(0, len(others), WORDS_AT_ONCE):
            part = others[i : i + WORDS_AT_ONCE]
            self.words.update(zip(part, self._encode_apart([w if w[:1] == "\n" else " " + w for w in part])))

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        """Each short text's ids; one call encodes them all, kept apart by a token that is never merged."""
        if self.mark and not any(self.mark[0] in t for t in texts):
            joined = self.tokenizer.encode(self.mark[0].join(texts), add_special_tokens=False)
            ids = np.array(joined.ids, "<u4")
            marks = (np.flatnonzero(ids == self.mark[1]) * 4).tolist()
            raw = ids.tobytes()
            return [raw[a:b] for a, b in zip([0, *(m + 4 for m in marks)], [*marks, len(raw)])]
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self._pieces(t) for t in texts]
        self._learn(set(chain.from_iterable(p[1:] for p in cut)))
        opening = self.tokenizer.encode_batch_fast([p[0] for p in cut], add_special_tokens=False)
        find = self.words.__getitem__
        return [np.array(e.ids, "<u4").tobytes() + b"".join(map(find, p[1:])) for e, p in zip(opening, cut)]


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder per worker process and tokenizer."""
    gc.set_threshold(100_000, 50, 100)  # long lists of words, without cycles, would be searched for cycles all the time
    return Encoder(spec)
