"""The language of documents, by a string kernel over the letter sequences that texts share.

Two texts are as similar as the number of different sequences of one to four
letters that both hold, divided by the geometric mean of how many each holds (a
blended spectrum kernel on presence).  A few labelled texts serve as landmarks,
and ridge regression on the similarities to these gives each language a score
(the Nystroem form of kernel ridge regression, one language against the rest).
As similarities are products of presence vectors, a batch of texts is scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.shared import written
from roadwatch.llm.words import slices

#: Labelled documents learned from, and how many of them are landmarks; each language gets an equal part of both.
TRAINING_DOCUMENTS, LANDMARKS = 4000, 256
#: Longest sequences, and the weight of the ridge penalty.
LONGEST, PENALTY = 4, 0.1
#: Landmarks that have to share a sequence for it to count.
LEAST_SHARED = 2
#: Texts scored by one matrix product.
BATCH = 128
#: The language of texts without a letter.
UNKNOWN = "und"

#: Bytes as 64 symbols: 0 for all ASCII but letters, 1 to 26 for these in either case, the others for parts of other characters.
_SYMBOLS = np.array([b & 31 if b < 128 and chr(b).isalpha() else 0 if b < 128 else 27 + b % 37 for b in range(256)], np.int32)
_FIRST_CODES = np.cumsum([0] + [64**n for n in range(1, LONGEST + 1)])


def sequence_codes(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of sequence, the code of every sequence in the texts and the number of its text."""
    text = text.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    symbols = _SYMBOLS[np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    row = np.repeat(np.arange(len(text)), np.diff(offsets))
    codes = np.zeros(len(symbols), np.int32)
    for n in range(1, LONGEST + 1):
        if len(symbols) < n:
            return
        codes = codes[: len(symbols) - n + 1] * 64 + symbols[n - 1 :]
        inside = row[: len(codes)] == row[n - 1 :]
        yield codes[inside] + np.int32(_FIRST_CODES[n - 1]), row[: len(codes)][inside]


@dataclass
class LanguageModel:
    """The sequences that count, and what the presence of each adds to the score of each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def scorer(self):
        """A function that gives the scores of texts, a row for each text and a column for each language."""
        column = np.full(_FIRST_CODES[-1], len(self.codes), np.int32)  # one column more, for all other sequences
        column[self.codes] = np.arange(len(self.codes))

        def scores(text: pa.Array) -> np.ndarray:
            present = np.zeros((len(text), len(self.codes) + 1), np.float32)
            for codes, row in sequence_codes(text):
                present[row, column[codes]] = 1
            return _normed(present[:, :-1]) @ self.weights

        return scores


def _normed(present: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, so that their products are normalised similarities."""
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def _sample(docs: DataFrame, key: str, text: str, lang: str) -> tuple[list[str], list[np.ndarray]]:
    """The languages and sets of sequences of the training documents, the ones with the smallest hashes of each language."""
    keys = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang")).where("lang is not null")
    sizes = keys.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).withColumn("wanted", F.ceil(TRAINING_DOCUMENTS / F.count(F.lit(1)).over(Window.partitionBy())))
    # Hashes below this share of their range belong to about twice as many documents as wanted.
    place = F.shiftrightunsigned(F.xxhash64("key"), 1) / F.lit(2.0**63)
    few = keys.join(F.broadcast(sizes), "lang").withColumn("place", place).where(F.col("place") * F.col("size") <= 2 * F.col("wanted") + 100)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "key")))
    chosen = written(ranked.where(F.col("rank") <= F.col("wanted")).select("key").distinct(), "training-documents")
    texts = docs.where(F.col(lang).isNotNull()).join(F.broadcast(chosen), docs[key] == chosen["key"], "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.concatenate([c for c, _ in sequence_codes(one)] or [np.empty(0, np.int32)]))
                     for one in (batch.column(1)[i : i + 1] for i in range(batch.num_rows))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["lang", "codes"])

    with_letters = texts.where(F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    found = with_letters.mapInArrow(sets, "lang string, codes array<int>").toPandas()
    return found["lang"].tolist(), found["codes"].tolist()


def fit_language(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of all languages in docs; rows with a null key or language, or without a letter, are left out.

    It learns from a bounded sample (TRAINING_DOCUMENTS).
    """
    langs, sets = _sample(docs, key, text, lang)
    languages = sorted(set(langs))
    of = {name: [i for i, x in enumerate(langs) if x == name] for name in languages}
    landmarks = [i for name in languages for i in of[name][: max(1, LANDMARKS // len(languages))]]
    codes, shared = np.unique(np.concatenate([sets[i] for i in landmarks] or [np.empty(0, np.int32)]), return_counts=True)
    codes = codes[shared >= min(LEAST_SHARED, len(landmarks))]

    def presence(rows: list[int]) -> np.ndarray:
        present = np.zeros((len(rows), len(codes)), np.float32)
        for row, i in enumerate(rows):
            present[row] = np.isin(codes, sets[i], assume_unique=True)
        return _normed(present)

    known = presence(landmarks)
    within = (known @ known.T).astype(np.float64)
    normal, target = PENALTY * within, np.zeros((len(landmarks), len(languages)))
    for k, name in enumerate(languages):  # documents of all languages weigh the same together
        for at in range(0, len(of[name]), BATCH):
            similar = (presence(of[name][at : at + BATCH]) @ known.T).astype(np.float64)
            normal += similar.T @ similar / len(of[name])
            target[:, k] += similar.sum(axis=0) / len(of[name])
    weights = np.linalg.lstsq(normal + 1e-9 * np.eye(len(landmarks)), target, rcond=None)[0] if landmarks else target
    return LanguageModel(languages, codes, (known.T @ weights).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row: the language whose score is highest, and that score within 0 and 1.

    Whole texts are judged.  A text that is null or has no letter is of no
    language ("und", score 0), and so are all texts if the model knows none.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.scorer()
        for batch in batches:
            text = batch.column(1)
            parts = [text[at : min(at + BATCH, stop)] for start, stop in slices(text) for at in range(start, stop, BATCH)]
            found = np.concatenate([scores(part) for part in parts] or [np.empty((0, len(model.languages)))])
            known = text.is_valid().to_numpy(zero_copy_only=False)
            langs = np.where(known, np.array(model.languages, object)[found.argmax(axis=1)], UNKNOWN)
            score = np.where(known, found.max(axis=1).clip(0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    given = docs.select(F.col(key).alias("doc_id"), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    if not model.languages:
        return given.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return given.mapInArrow(predict, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
