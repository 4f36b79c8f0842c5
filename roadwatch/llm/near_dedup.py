"""Near-duplicate documents by the similarity of their sets of word shingles.

Documents are compared through a forest of random trees.  At each node of a
tree, the documents divide by one minwise shingle, the first of their set in a
random order, so two documents stay together with a probability equal to their
similarity.  A branch ends when few documents share it, and those are compared
exhaustively.  Independent trees repeat this until a pair at the threshold is
missed with negligible probability.

Comparing all pairs of a large family of near copies would take time with the
square of its size, although it is one group after a few links.  So the members
of a node are first compared with the node's first member only.  All other
pairs are compared where these links leave the two documents in different groups.
Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.shared import written
from roadwatch.llm.words import gram_hashes, mix, slices, word_hashes

#: Minwise shingles by which similarities are estimated, and the most trees: each divides by one of them at its first level.
ORDERS = 64
#: Fewest trees, and the most levels at which a branch ends however many documents share it.  Most branches end at the
#: first; there, the trees miss no pair with similarity 0.8 in 10**22.
TREES, LEVELS = 32, 10
#: Share of the pairs at the threshold that the trees may miss within a large family of near copies, where branches go
#: down all levels.
MISSED = 0.001
#: Members up to which a branch ends.
SMALL_NODE = 12
#: Document ids (8 bytes each) up to which they are sent to every task, so that the texts need no shuffle.
MOST_SENT_IDS = 1_000_000

_SEEDS = np.random.default_rng(30).integers(0, 1 << 63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_SEEDS = np.random.default_rng(31).integers(0, 1 << 31, (LEVELS - 1) * ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _forest(percent: int) -> tuple[int, int]:
    """The trees and levels that miss no more than MISSED, as each level of each tree has a random order of its own."""
    similarity = min(max(percent / 100, 0.01), 0.99)
    levels = int(np.log(1 - MISSED ** (1 / ORDERS)) / np.log(similarity))
    levels = min(max(levels, 1), LEVELS)
    trees = int(np.ceil(np.log(MISSED) / np.log(1 - similarity**levels)))
    return min(max(trees, TREES), ORDERS), levels


def _shingle_sets(text: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; all words of a shorter text are one shingle."""
    for start, stop in slices(text):
        words, first = word_hashes(text[start:stop])
        grams, begin = gram_hashes(words, first, shingle)
        for i in range(stop - start):
            if begin[i] < begin[i + 1]:
                yield np.unique(grams[begin[i] : begin[i + 1]])
            else:
                n = int(first[i + 1] - first[i])
                yield gram_hashes(words[first[i] : first[i + 1]], np.array([0, n]), n)[0] if n else words[:0]


def _minwise(shingles: np.ndarray) -> np.ndarray:
    least = np.full(ORDERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        keys = _SEEDS[:, None] * (shingles[i : i + 1024] >> np.uint64(1))
        keys ^= keys >> np.uint64(32)
        np.minimum(least, keys.min(axis=1), out=least)
    return least


def _lower(shingles: np.ndarray, orders: int) -> bytes:
    """A byte of the minwise shingle in each order of the lower levels; a node's few branches need no more."""
    half = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(orders, np.iinfo(np.uint32).max)
    for i in range(0, len(half), 256):
        np.minimum(least, (_LOWER_SEEDS[:orders, None] * half[i : i + 256]).min(axis=1), out=least)
    return (least ^ least >> np.uint32(16)).astype(np.uint8).tobytes()


def _signatures(docs: DataFrame, shingle: int, trees: int, levels: int) -> DataFrame:
    """Per document: the size of its set and, unless that is empty, a 128-bit fingerprint of it and its minwise shingles.

    minwise has those of the trees' first level, lower a byte for each tree of each further level.
    sketch has the last byte of each minwise shingle, to estimate similarities by.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, minwise, lower, sketches = [], [], [], [], []
            for s in _shingle_sets(batch.column(1), shingle):
                sizes.append(len(s))
                mark = np.array([mix(s).sum(), mix(s ^ _SEEDS[0]).sum()], "<u8")
                marks.append(mark.tobytes() if len(s) else None)
                least = _minwise(s) if len(s) else None
                minwise.append(least[:trees].view(np.int64) if len(s) else None)
                lower.append(_lower(s, (levels - 1) * trees) if len(s) else None)
                sketches.append(least.astype(np.uint8).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(minwise, pa.list_(pa.int64())), pa.array(lower, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc", "n", "set_id", "minwise", "lower", "sketch"],
            )

    return docs.mapInArrow(sign, "doc bigint, n bigint, set_id binary, minwise array<bigint>, lower binary, sketch binary")


def _sent(ids: DataFrame) -> DataFrame:
    """The ids, to be sent to every task if they are few enough, else joined by a shuffle."""
    ids = written(ids, "ids")
    return F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids


def _branches(sets: DataFrame, trees: int, levels: int) -> DataFrame:
    """(node, doc, hub) for the nodes at which branches end."""
    rows = sets.select("doc", F.posexplode("minwise").alias("tree", "least")).select(F.xxhash64("tree", "least").alias("node"), "tree", "doc")
    ended, shared = [], None
    for level in range(1, levels + 1):
        # A table of its own, so that the join may split a node with very many documents.
        size = written(rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "nodes")
        rows = written(rows.join(size, "node"), "branches")
        shared = shared or written(rows.groupBy("doc").agg(F.sum(F.log("size")).cast("float").alias("shared")), "shared")
        small = F.col("size") <= (SMALL_NODE if level < levels else 1 << 62)
        ended.append(rows.where(small).select("node", "doc"))
        large = rows.where(~small).select("node", "tree", "doc")
        if level == levels or large.isEmpty():
            break
        sets = written(sets.select("doc", "lower").join(_sent(large.select("doc").distinct()), "doc", "left_semi"), "left")
        here = sets.select("doc", F.substring("lower", (level - 1) * trees + 1, trees).alias("least"))
        least = F.substr("least", F.col("tree") + 1, F.lit(1))
        rows = large.join(here, "doc").select(F.xxhash64("node", least).alias("node"), "tree", "doc")
    out = ended[0]
    for more in ended[1:]:
        out = out.unionByName(more)
    most = out.join(shared, "doc").groupBy("node").agg(F.max(F.struct("shared", (-F.col("doc")).alias("doc"))).alias("most"))
    hubs = written(most.select("node", (-F.col("most.doc")).alias("hub")), "hubs")
    return written(out.join(hubs, "node"), "branches")


def _compared(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(a, b, linked, low, high) for the pairs (a, b) of documents: whether they are similar, and bounds of their distance.

    The share of equal minwise shingles rules out pairs far below the threshold
    (by five standard deviations); full sets decide on the others.
    """
    enough = int(ORDERS * (percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / ORDERS) ** 0.5))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, ORDERS) for k in (2, 3))
            equal = pa.array((x == y).sum(axis=1), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], equal], ["a", "b", "equal"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(*(map(_unpacked, batch.column(k)) for k in (2, 3)))
            both = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
            linked = pa.array([100 * n >= percent * (total - n) for n, total in both], pa.bool_())
            distance = pa.array([1 - n / (total - n) for n, total in both], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], linked, distance, distance], ["a", "b", "linked", "low", "high"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in _shingle_sets(batch.column(1), shingle)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["doc", "shingles"])

    def beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs.select("a", "b", f"{column}_a", f"{column}_b")

    pairs = written(beside(pairs.distinct(), sets, "sketch").mapInArrow(estimate, "a bigint, b bigint, equal bigint"), "pairs")
    close = pairs.where(F.col("equal") >= enough)
    asked = _sent(close.select(F.col("a").alias("doc")).union(close.select("b")).distinct())
    packed = written(docs.join(asked, "doc", "left_semi").mapInArrow(pack, "doc bigint, shingles binary"), "sets")
    exact = beside(close, packed, "shingles").mapInArrow(measure, "a bigint, b bigint, linked boolean, low double, high double")
    far, slack = 1 - F.col("equal") / ORDERS, 5 * 0.5 / ORDERS**0.5
    return exact.unionByName(pairs.where(F.col("equal") < enough).select(
        "a", "b", F.lit(False).alias("linked"), (far - slack).alias("low"), (far + slack).alias("high")
    ))


def _unpacked(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint64)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row: the group of near copies it belongs to.

    Words stand between white space, with A-Z in lower case.  Two documents are
    linked when their sets of shingles share at least percent of their union; a
    group is what links reach.  component_id is the smallest doc_id of the group,
    and that document is kept.  A document without words has no shingles and no
    links.  A row without a doc_id is kept, in no group.  Rows that repeat a
    doc_id are one document, similar to all that any of its texts is similar to.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    trees, levels = _forest(percent)
    signed = written(_signatures(docs, shingle, trees, levels), "signatures")
    first = signed.where("set_id is not null and doc is not null").groupBy("set_id").agg(F.min("doc").alias("rep"))
    sets = written(signed.join(first, ["set_id"]).where("doc = rep").select("doc", "minwise", "lower", "sketch").dropDuplicates(["doc"]), "sets")

    branches = _branches(sets, trees, levels)
    to_hub = [F.least("hub", "doc").alias("a"), F.greatest("hub", "doc").alias("b")]
    compared = written(_compared(branches.where("doc <> hub").select(*to_hub), sets, docs, shingle, percent), "compared")
    groups = written(connected_components(compared.where("linked").select("a", "b")), "groups")

    grouped = branches.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    grouped = grouped.select("node", "doc", F.coalesce("component", "doc").alias("component"), *to_hub)
    mixed = grouped.groupBy("node").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    grouped = grouped.join(written(mixed.select("node"), "mixed"), "node", "left_semi").join(compared, ["a", "b"], "left")
    none = F.lit(0.0)  # the hub's distance to itself
    grouped = written(grouped.select("node", "doc", "component", F.coalesce("low", none).alias("low"), F.coalesce("high", none).alias("high")), "mixed")
    x, y = grouped.alias("x"), grouped.alias("y")
    reach = F.greatest(F.col("x.low") - F.col("y.high"), F.col("y.low") - F.col("x.high"))
    possible = (F.col("x.node") == F.col("y.node")) & (F.col("x.component") < F.col("y.component")) & (reach <= 1 - percent / 100 + 1e-9)
    apart = x.join(y, possible).select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
    more = _compared(apart, sets, docs, shingle, percent).where("linked").select("a", "b")

    same_set = signed.join(first, "set_id").where("doc <> rep").select(F.col("rep").alias("a"), F.col("doc").alias("b"))
    stars = groups.where("node <> component").select(F.col("component").alias("a"), F.col("node").alias("b"))
    final = connected_components(stars.unionByName(more).unionByName(same_set)).withColumnRenamed("node", "doc")
    return signed.join(final, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"),
        F.coalesce(F.col("doc") == F.coalesce("component", "doc"), F.lit(True)).alias("kept"),
    )
