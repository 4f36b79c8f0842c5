"""Spelling variants: rare words one letter away from a much more frequent one.

The words are spread over tasks by the upper part of a k-d tree over their
letter counts.  Each word is sent to the parts that may hold words one edit away,
once for each length that such a word can have.  There a tree over the part's own
words finds the few that have nearly the same letters, and their order decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.letter_tree import LetterTree, letter_counts, letter_matrix, one_edit_apart
from roadwatch.llm.shared import written

#: Letters of a word, all of which Latin-1 has.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: How many times as frequent the usual form of a variant is.
TIMES_AS_FREQUENT = 5
#: Words of a part of the upper tree, and words drawn to grow it from; the tree holds three numbers for each part.
PART_WORDS, DRAWN_WORDS = 4000, 20_000
LEAF_WORDS = 32


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with one row for each word of each text, in a column word: a run of letters, with A-Z in lower case.

    A null text has no words.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*kept, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _upper_tree(words: DataFrame) -> LetterTree:
    drawn = words.select("word").orderBy(F.xxhash64("word"), "word").limit(DRAWN_WORDS).toPandas()["word"]
    parts = words.count() / PART_WORDS
    return LetterTree(letter_counts([w.encode("latin-1") for w in drawn]), max(1, int(len(drawn) / max(parts, 1))))


def _visits(words: DataFrame) -> DataFrame:
    """(length, part, home, word, n): each word in its own part, home, and in those with words that may be one edit away."""
    tree = _upper_tree(words)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            given = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            counts, lengths = letter_counts(given), np.array([len(w) for w in given], np.int32)
            for home, change, distance in ((True, 0, 0), (False, 0, 2), (False, -1, 1), (False, 1, 1)):
                for part, rows in tree.within(counts, distance):
                    same = np.full(len(rows), part, np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lengths[rows] + np.int32(change)), pa.array(same), pa.array([home] * len(rows)), *batch.take(pa.array(rows)).columns],
                        ["length", "part", "home", "word", "n"],
                    )

    return words.mapInArrow(visit, "length int, part int, home boolean, word string, n bigint")


def _near_words(table: pa.Table) -> pa.Table:
    """(word, near, near_n) for the visitors of a part and its own words one edit away."""
    home = table.column("home").to_numpy()
    own, guests = table.filter(pa.array(home)), table.filter(pa.array(~home))
    found = []
    if own.num_rows:
        residents = [w.encode("latin-1") for w in own.column("word").to_pylist()]
        tree, letters = LetterTree(counts := letter_counts(residents), LEAF_WORDS), letter_matrix(residents)
        members = dict(tree.within(counts, 0))
        visitors = [w.encode("latin-1") for w in guests.column("word").to_pylist()]
        lengths = np.array([len(w) for w in visitors], np.int64)
        for length in np.unique(lengths):
            here = np.flatnonzero(lengths == length)
            some = [visitors[i] for i in here]
            other, distance = letter_matrix(some), 2 if length == letters.shape[1] else 1
            for leaf, rows in tree.within(letter_counts(some), distance):
                for at in np.array_split(rows, -(-len(rows) // 1024)):
                    x, y = np.nonzero(one_edit_apart(other[at], letters[members[leaf]]))
                    found.append((here[at[x]], members[leaf][y]))
    guest, near = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1))
    near = own.take(pa.array(near))
    return pa.table({"word": guests.column("word").take(pa.array(guest)), "near": near.column("word"), "near_n": near.column("n")})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word that forms lead to.  Each pass doubles the steps taken."""
    steps = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = steps.join(onward, "root", "left")
        steps = written(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(
    words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word among the given ones, whose column word may repeat.

    Words of at least so many letters and occurrences (n) take part.  Two of them
    are near each other if one replaced, inserted or deleted letter turns one into
    the other.  form is the most frequent near word (of equally frequent ones the
    smallest), if it is at least so many times as frequent; otherwise null.  root
    is where forms end: the word itself if it has none.  Null words and those
    with characters outside Latin-1 are left out.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    counted = written(counted.where(~F.col("word").rlike(r"[^\x00-ÿ]")), "frequent-words")
    near = _visits(counted).groupBy("length", "part").applyInArrow(_near_words, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    judged = counted.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    judged = written(judged, "spelling-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
