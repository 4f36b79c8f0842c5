"""Texts as pieces of a SentencePiece vocabulary, by the best total score, and back.

An Aho-Corasick automaton over the vocabulary reads a text once.  At each
character it names all pieces that end there, and each may improve the best
score of that position.  The vocabulary's pieces never run on from a word into
the next space, so words are cut apart first, and each distinct one is solved once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: By how much an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words kept by one worker process.
MAX_WORDS = 300_000
#: Texts encoded in one go.
TEXTS_AT_ONCE = 500


class PieceModel:
    """Encodes and decodes texts with the pieces and scores of a SentencePiece model."""

    def __init__(self, model: bytes):
        given = SentencePieceProcessor(model_proto=model)
        self.pieces = [given.id_to_piece(i) for i in range(given.vocab_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if given.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = given.unk_id()
        usable = [i for i in range(len(self.pieces)) if not (given.is_byte(i) or given.is_control(i) or given.is_unknown(i))]
        scores = {i: given.get_score(i) for i in usable}
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), scores[i], i))
        self.automaton.make_automaton()
        # A cut before a space is safe if no piece has a space after another character.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", self.pieces[i]) for i in usable)
        self.encoded = [p.replace(SPACE, " ").encode() for p in self.pieces]
        self.words: dict[str, bytes] = {}

    def best(self, text: str) -> list[int]:
        """The ids of the segmentation with the highest sum of scores; of equal ones, that with the longest last piece."""
        n = len(text)
        score, back = [0.0] + [-np.inf] * n, [(0, self.unknown)] * (n + 1)
        at = 0  # positions up to here are settled
        for end, (length, value, piece) in chain(self.automaton.iter(text), [(n, (0, 0.0, 0))]):
            while at < end:  # a character that ends no piece, or only pieces seen by now
                at += 1
                if score[at - 1] + self.unknown_score > score[at]:
                    score[at], back[at] = score[at - 1] + self.unknown_score, (at - 1, self.unknown)
            if length and score[end + 1 - length] + value > score[end + 1]:
                score[end + 1], back[end + 1] = score[end + 1 - length] + value, (end + 1 - length, piece)
        ids, end = [], n
        while end:
            start, piece = back[end]
            if piece == self.unknown and self.bytes:
                ids.extend(self.bytes[b] for b in reversed(text[start:end].encode("utf-8", "replace")))
            else:
                ids.append(piece)
            end = start
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a space is put before the text, as the vocabulary expects."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        cut = [re.findall(f"{SPACE}+[^{SPACE}]*", t) if self.by_word else [t] for t in marked]
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        for word in set(chain.from_iterable(cut)).difference(self.words):
            self.words[word] = np.array(self.best(word), "<u4").tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text that was encoded; unknown pieces of a vocabulary without bytes read as U+FFFD."""
        parts = []
        for i in np.frombuffer(ids, "<u4").tolist():
            byte = self.byte_of.get(i)
            parts.append(bytes([byte]) if byte is not None else "�".encode() if i == self.unknown else self.encoded[i])
        return b"".join(parts).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model per worker process and vocabulary."""
    return PieceModel(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, ids) for every row: the best-scoring pieces of the text; none for a null or empty one.

    model is the path of a SentencePiece model file whose normalizer leaves texts as they are.
    """
    proto = _read(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                encoded = piece_model(proto).encode([t or "" for t in part.column(1).to_pylist()])
                ids = pa.array([np.frombuffer(e, "<i4") for e in encoded], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], ["doc_id", "text", "ids"])

    given = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return given.mapInArrow(encode, "doc_id bigint, text string, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """encoded, as encode_pieces returns it, with the text that its ids stand for as decoded."""
    proto = _read(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [piece_model(proto).decode(i.values.to_numpy().astype("<u4").tobytes()) if len(i) else "" for i in ids]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")
