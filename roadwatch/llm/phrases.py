"""Collocations: phrases whose words stand together far more often than apart.

The texts are split into shards, each with an FM-index over its words, built in
memory from the stored sequence of word numbers.  The indexes first count all
pairs of words, by fingerprints that take little room.  A longer phrase can only be
frequent if its parts are, so each shard gets back which of its phrases are frequent
over all shards and extends only these by another word.  In the end they are counted
by their text, so the sums over all shards are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.shared import written
from roadwatch.llm.word_index import BREAK, Phrases, WordIndex
from roadwatch.llm.words import mix, slices, word_hashes

#: Words of a phrase at most, occurrences at least, and phrases reported for each language.
LONGEST, LEAST_COUNT, REPORTED = 4, 30, 2000
#: A phrase is part of a longer one if that has at least this percentage of its occurrences.
PART_OF_PERCENT = 80
#: Scores are fractions of this number.
SCALE = 2_000_000
#: Bytes of text in a shard; building its index takes about 20 times as much memory.
SHARD_BYTES = 12 << 20
NO_LANGUAGE = "und"

#: Bytes that part words, and those that end a piece of text.
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = 1
_KINDS[list(b".,;:!?\n\v\f\r")] = 2


def _pieces(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts with A-Z in lower case, and the number of the piece that each stands in."""
    text = text.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    data = data + np.uint8(32) * ((data >= ord("A")) & (data <= ord("Z")))
    kinds = _KINDS[data]
    inside, border = kinds == 0, np.zeros(len(data) + 1, bool)
    border[offsets - offsets[0]] = True
    starts = np.flatnonzero(inside & (border[:-1] | np.concatenate([[True], ~inside[:-1]])[: len(data)]))
    ends = np.flatnonzero(inside & (border[1:] | np.concatenate([~inside[1:], [True]])[: len(data)])) + 1
    piece = (np.cumsum(kinds == 2) + np.cumsum(border[:-1]))[starts]
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places.tobytes()), pa.py_buffer(data[inside].tobytes()))
    return words, piece


def _numbered(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A shard's different words, how often each occurs, and the sequence of their numbers from 1, with a BREAK before each piece."""
    parts = [_pieces(text[start:stop]) for start, stop in slices(text)]
    coded = pa.concat_arrays([words for words, _ in parts]).dictionary_encode()
    codes = coded.indices.to_numpy() + 1
    begins = np.concatenate([np.diff(piece, prepend=-1) != 0 for _, piece in parts])
    sequence = np.insert(codes, np.flatnonzero(begins), BREAK).astype(np.int32)
    counts = np.bincount(codes, minlength=len(coded.dictionary) + 1)[1:]
    return coded.dictionary, counts, sequence


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about SHARD_BYTES; a longer text makes a longer table."""
    waiting, size = [], 0
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            waiting.append(batch.slice(start, stop - start))
            size += waiting[-1].column(1).nbytes
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _as_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _shards(docs: DataFrame) -> DataFrame:
    """(shard, lang, words, counts, sequence): parts of the texts of each language, in numbered words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for table in _portions(batches):
            for lang in pc.unique(table.column(0)).to_pylist():
                texts = table.filter(pc.equal(table.column(0), lang)).column(1)
                words, counts, sequence = _numbered(pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]))
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([lang]), _as_list(words.cast(pa.string())), _as_list(pa.array(counts)),
                     pa.array([zstandard.compress(sequence.tobytes())], pa.binary())],
                    ["shard", "lang", "words", "counts", "sequence"],
                )

    return docs.mapInArrow(build, "shard bigint, lang string, words array<string>, counts array<bigint>, sequence binary")


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array, WordIndex]]:
    """Each shard's row, its words, and its index, one after another."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield row, row["words"].values, WordIndex(np.frombuffer(zstandard.decompress(row["sequence"].as_buffer()), np.int32), LONGEST)


def _marks(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Fingerprints of phrases, given by the hashes of their words.

    They have 40 bits.  Where two phrases share one, both may seem frequent, which costs time but changes no count.
    """
    mark = np.zeros(len(words), np.uint64)
    for column in words.T:
        mark = mix(mark + hashes[column])
    return (mark >> np.uint64(24)).astype(np.int64)


def _candidates(row: dict, words: pa.Array, index: WordIndex, size: int) -> Iterator[tuple[Phrases, np.ndarray]]:
    """The phrases of a shard, from pairs to so many words, that may be frequent, with their fingerprints.

    The row's column frequent has the fingerprints of all shorter phrases that are.
    """
    lang = np.uint64(zlib.crc32(row["lang"].as_py().encode()))
    hashes = np.append(np.uint64(0), word_hashes(words)[0]) + lang
    frequent = np.sort(row["frequent"].values.to_numpy()) if size > 2 else None
    phrases = index.single_words()
    for length in range(2, size + 1):
        phrases = index.extended(phrases, to_left=length % 2 == 0)
        if length > 2:
            parts = [_marks(part, hashes) for part in (phrases.words[:, :-1], phrases.words[:, 1:])]
            phrases = phrases.chosen(np.isin(parts[0], frequent) & np.isin(parts[1], frequent))
        marks = _marks(phrases.words, hashes)
        if length < size:
            known = np.isin(marks, frequent)
            phrases, marks = phrases.chosen(known), marks[known]
        yield phrases, marks


def _counted(shards: DataFrame, size: int) -> DataFrame:
    """(mark, shard, n): fingerprints of the phrases of so many words in each shard, and their occurrences there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, index in _indexes(batches):
            *_, (phrases, marks) = _candidates(row, words, index, size)
            for at in range(0, len(marks), 1 << 16):
                some = marks[at : at + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.repeat(row["shard"], len(some)), pa.array(phrases.count[at : at + len(some)])], ["mark", "shard", "n"]
                )

    return shards.drop("counts").mapInArrow(count, "mark bigint, shard bigint, n bigint")


def _texts(words: pa.Array, phrases: Phrases) -> pa.Array:
    return pc.binary_join_element_wise(*[words.take(pa.array(column - 1)) for column in phrases.words.T], " ")


def _named(shards: DataFrame) -> DataFrame:
    """(lang, phrase, n): the text of each shard's phrases that may be frequent, and their occurrences there."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, index in _indexes(batches):
            for phrases, _ in _candidates(row, words, index, LONGEST):
                for at in range(0, len(phrases.count), 1 << 16):
                    some = phrases.chosen(slice(at, at + (1 << 16)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(row["lang"], len(some.count)), _texts(words, some), pa.array(some.count)], ["lang", "phrase", "n"]
                    )

    return shards.drop("counts").mapInArrow(name, "lang string, phrase string, n bigint")


def _with_frequent(shards: DataFrame, known: DataFrame | None) -> DataFrame:
    """The shards, each with the fingerprints of its phrases that are known to be frequent; no more than it has words."""
    if known is None:
        return shards
    return shards.join(known.groupBy("shard").agg(F.collect_list("mark").alias("frequent")), "shard")


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, f) for all frequent phrases of one to LONGEST words, and (lang, n), the number of all words."""
    given = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text")).where(F.length("text") > 0)
    shards = written(_shards(given), "word-shards")
    known = None
    for size in range(2, LONGEST):
        total = _counted(_with_frequent(shards, known), size).withColumn("f", F.sum("n").over(Window.partitionBy("mark")))
        found = written(total.where(F.col("f") >= least_count).select("shard", "mark"), "frequent-phrases")
        known = found if known is None else known.unionByName(found)
    longer = _named(_with_frequent(shards, known))
    words = shards.select("lang", F.inline(F.arrays_zip(F.col("words").alias("phrase"), F.col("counts").alias("n"))))
    counted = words.unionByName(longer).groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least_count)
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    all_words = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, x: total + x)).alias("n"))
    return written(counted.select("lang", "phrase", size.alias("size"), "f"), "phrases"), all_words


def _head(phrase: str, words: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, reported: int = REPORTED, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that hold together best.

    Words stand between spaces and tabs, with A-Z in lower case; phrases have two
    to four words and don't reach across punctuation or line ends.  a counts the
    phrase.  It is cut in two where its parts, with counts l and r, make the score
    a / (l + r) lowest, in two-millionths rounded down.  n counts all words of the
    language.  Phrases that mostly occur inside a longer one are left out.  Of
    equal scores the more frequent phrase ranks first, then the smaller one.  Null
    and empty texts have no words; a null language counts as "und".
    """
    counts, all_words = phrase_counts(docs, least_count, text, lang)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))

    longer = phrases.where("size > 2").select(
        "lang", F.explode(F.array(_head("phrase", F.col("size") - 1), _head("phrase", 1 - F.col("size")))).alias("phrase"), "a"
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    part_of = 100 * F.col("longer").cast("decimal(19,0)") >= PART_OF_PERCENT * F.col("a").cast("decimal(19,0)")
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(part_of, F.lit(False)))

    cuts = alone.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _head("phrase", F.col("k")), "rest": _head("phrase", F.col("k") - F.col("size"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", wide["a"] * F.lit(SCALE), wide["l"] + wide["r"])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return ranked.join(all_words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
