"""Toxic passages of documents, and a calibrated score for the whole text.

Each word carries the log-odds of appearing in toxic rather than clean text,
learned with a Dirichlet prior so that rare words prove little.  Every maximal
stretch of text whose log-odds add up is found in one pass.  Chance alone also
brings toxic words together in long texts, so the best stretch is judged by how
rarely clean text of that length reaches its sum (an extreme-value
distribution).  A logistic curve turns this into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.shared import written
from roadwatch.llm.words import slices

#: Labelled documents of each class learned from, the ones with the smallest hash of their id.
TRAINING_DOCUMENTS = 10_000
#: The prior counts as this many documents with each word in either class, and as this many more words, spread as in the whole sample.
PRIOR_DOCUMENTS, PRIOR_WORDS = 0.5, 2_000
#: Standard errors by which a word's log-odds must differ from zero.
TELLING = 3.0
#: Cost of each other word in a passage.
STEP = 0.05
#: A passage counts as found when clean text of the same length holds one as strong this rarely.
SIGNIFICANT = 0.01

_TO_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

Segment = tuple[int, int, float]  # first word, last word, sum of its scores


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


def best_segments(positions: list[int], scores: list[float], step: float) -> list[Segment]:
    """All maximal-scoring segments of a text in which the words at positions have scores and every other word costs step.

    Linear in the number of scored words: each candidate remembers the last one
    before it that began lower, and the search for a partner jumps along these.
    """
    found: list[list] = []  # first, last, sum before, sum after, index of the last earlier segment that began lower
    total, after = 0.0, 0
    for position, score in zip(positions, scores):
        total -= step * (position - after)
        before, total, after = total, total + score, position + 1
        if score <= 0:
            continue
        segment = [position, position, before, total, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= segment[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= segment[3]:
                segment[4] = j
                found.append(segment)
                break
            segment = [found[j][0], segment[1], found[j][2], segment[3], -1]
            del found[j:]
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the distribution of the best sum in clean text, and the curve from rarity to probability."""

    words: dict[bytes, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def segments(self, words: list[bytes]) -> list[Segment]:
        hits = [(i, s) for i, s in enumerate(map(self.words.get, words)) if s is not None]
        return best_segments([i for i, _ in hits], [s for _, s in hits], STEP)

    def surprise(self, total: float, n_words: int) -> float:
        """-ln of the chance that clean text of this length holds a segment with this sum."""
        expected = self.scale * max(n_words, 1) * math.exp(-self.decay * total)
        return -math.log(max(-math.expm1(-expected), 1e-300))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * math.log1p(evidence) + self.shift))))


def _decay(seen: list[tuple[float, float]]) -> float:
    """The rate at which larger sums become rarer in clean text: the positive root of E[exp(rate * score)] = 1.

    seen lists the scores and their shares among the words of clean text.
    """
    other = max(0.0, 1 - sum(p for _, p in seen))
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = other * math.exp(-rate * STEP) + sum(p * math.exp(min(rate * s, 600)) for s, p in seen)
        low, high = (low, rate) if mean > 1 else (rate, high)
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift by Newton steps, with both classes weighing the same as one pseudo-case each."""
    x, y = np.append(x, [0.0, x.max(initial=0.0) + 1]), np.append(y, [0.0, 1.0])
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        weights += np.clip(np.linalg.solve(slope, design.T @ (y - p) - 1e-3 * weights), -5, 5)
    return max(float(weights[0]), 0.0), float(weights[1])


def _telling_words(sample: DataFrame) -> DataFrame:
    """(word, odds, share): log-odds of the words that tell the classes apart, and their share of clean text.

    A word counts once a document, however often one text repeats it, and copies of a text count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for label, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(set(words.split()))
            seen = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.binary()), *(pa.array([c[w] for w in seen], pa.int64()) for c in counts)], ["word", "clean", "toxic"]
            )

    counts = sample.mapInArrow(count, "word binary, clean bigint, toxic bigint").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = written(counts, "word-counts")
    n = counts.agg(*[F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(1)).alias(c) for c in ("clean", "toxic")]).first()
    prior = PRIOR_DOCUMENTS + (F.col("clean") + F.col("toxic")) * (PRIOR_WORDS / (n["clean"] + n["toxic"]))
    x, y = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(x / (n["toxic"] + PRIOR_WORDS - x)) - F.log(y / (n["clean"] + PRIOR_WORDS - y))
    telling = counts.select("word", odds.alias("odds"), F.sqrt(1 / x + 1 / y).alias("error"), (F.col("clean") / n["clean"]).alias("share"))
    return telling.where(F.abs("odds") > TELLING * F.col("error"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from the labelled documents, at most TRAINING_DOCUMENTS of each class.

    labels holds key and a label of 0 or 1; other labels are ignored.  Without
    labelled documents of both classes, the model knows no word.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64(key), key).limit(TRAINING_DOCUMENTS) for k in (0, 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [b" ".join(words_of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["label", "words"])

    sample = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), key).select("label", "_text")
    sample = written(sample.mapInArrow(cut, "label int, words binary").distinct(), "labelled-words")
    telling = _telling_words(sample).collect()
    model = ToxicityModel({bytes(r["word"]): r["odds"] for r in telling})
    model.decay = _decay([(r["odds"], r["share"]) for r in telling])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w.split() for w in batch.column(1).to_pylist()]
            best = [max((s for _, _, s in model.segments(w)), default=0.0) for w in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(best, pa.float64())], ["label", "n", "best"])

    seen = sample.mapInArrow(measure, "label int, n bigint, best double").toPandas()
    clean = seen[seen["label"] == 0]
    if len(clean):
        model.scale = len(clean) / max(float((clean["n"].clip(lower=1) * np.exp(-model.decay * clean["best"])).sum()), 1e-9)
    evidence = [model.surprise(best, n) for best, n in zip(seen["best"], seen["n"])]
    model.slope, model.shift = _logistic(np.log1p(np.array(evidence, float)), seen["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """docs with score, the probability that the text is toxic, and passages, its significant passages.

    A passage is given by its first and last word (runs of letters and digits,
    counted from 0) and its sum of log-odds.  A null text counts as empty, and an
    empty text gets the score of a text in which nothing stands out.  Columns of
    these names that docs already has are replaced.
    """
    docs = docs.drop("score", "passages")
    at, limit = docs.columns.index(text), -math.log(SIGNIFICANT)
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("sum", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time, so that the words of a whole batch never lie in memory together.
        for batch in (whole.slice(start, stop - start) for whole in batches for start, stop in slices(whole.column(at))):
            scores, passages = [], []
            for content in batch.column(at).to_pylist():
                words = words_of(content)
                segments = model.segments(words)
                best = max((s for _, _, s in segments), default=0.0)
                scores.append(model.probability(model.surprise(best, len(words))))
                found = [(a, b, s) for a, b, s in segments if model.surprise(s, len(words)) >= limit]
                passages.append([{"first_word": a, "last_word": b, "sum": s} for a, b, s in found])
            columns = [*batch.columns, pa.array(scores, pa.float64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "score", "passages"])

    added = T.StructType.fromDDL("score double, passages array<struct<first_word: bigint, last_word: bigint, sum: double>>")
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added.fields]))
