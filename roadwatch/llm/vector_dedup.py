"""Near-duplicate embeddings by the order of their nearest reference vectors.

A sample of the vectors serves as pivots, of which no two lie close together: a
large group of near copies would otherwise bring many pivots of its own, and the
nearest of these differ from member to member.  Every vector is described by its
nearest pivots and entered in the list of each.  Vectors that lie close together
have nearly the same description, so two vectors are compared where they share
a list and enough pivots; their cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.shared import written

#: Nearest pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 8, 2
#: Aimed-at vectors a list, and the most pivots drawn from the table to reach it; they are sent to every task.
LIST_LENGTH, MAX_PIVOTS = 256, 4096
#: Vectors compared with each other in one go; longer lists are compared block by block.
BLOCK = 1000


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """The pivots but those within twice the angle of a link, at most 60 degrees, from an earlier one."""
    kept, closest = [], max(2 * threshold**2 - 1, 0.5)
    while len(pivots):
        kept.append(pivots[0].copy())  # a view would keep all pivots of its pass in memory
        pivots = pivots[1:][pivots[1:] @ pivots[0] < closest]
    return np.array(kept)


def _described(vectors: DataFrame, nearest: int, threshold: float) -> DataFrame:
    """Adds the numbers of each vector's nearest pivots, ascending by distance."""
    wanted = min(MAX_PIVOTS, max(4 * nearest, vectors.count() * nearest // LIST_LENGTH))
    drawn = vectors.orderBy(F.xxhash64("vec"), "vec").limit(wanted).select("vector").toPandas()["vector"]
    pivots = {n: _spread(_unit(pa.array([v for v in drawn if len(v) == n])), threshold) for n in {len(v) for v in drawn}}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(2)], np.int64)
            near = [[0]] * len(batch)  # one list for all vectors of a length that no pivot has
            for n in set(np.unique(sizes).tolist()) & set(pivots):
                rows = np.flatnonzero(sizes == n)
                for at in np.array_split(rows, -(-len(rows) // BLOCK)):
                    cosines = _unit(batch.column(2).take(pa.array(at))) @ pivots[n].T
                    best = np.argsort(-cosines, axis=1, kind="stable")[:, :nearest]
                    for row, pivot in zip(at.tolist(), best.tolist()):
                        near[row] = pivot
            yield batch.append_column("near", pa.array(near, pa.list_(pa.int32())))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(describe, f"{fields}, near array<int>")


def _links(table: pa.Table, threshold: float, shared: int) -> pa.Table:
    """For one pair of blocks of one list: each vector's number of links, copies counted, and a vector its links lead to.

    A pair is compared in the list of the smallest pivot that the two share.
    """
    table = table.sort_by("vec")
    pivot, block, other = (table.column(c)[0].as_py() for c in ("pivot", "low", "high"))
    vec, copies = table.column("vec").to_numpy(), table.column("copies").to_numpy()
    near = table.column("near").combine_chunks()
    rows, entries = np.repeat(np.arange(len(vec)), near.value_lengths().to_numpy()), near.flatten().to_numpy()
    pivots, at = np.unique(entries, return_inverse=True)
    marks = np.zeros((len(vec), len(pivots)), np.float32)
    marks[rows, at] = 1
    smaller = marks[:, pivots < pivot]
    linked = smaller @ smaller.T == 0
    if linked.any():  # in a dense group, the first list that all members share has all pairs
        unit = _unit(table.column("vector").combine_chunks())
        linked &= unit @ unit.T >= threshold
        linked &= marks @ marks.T >= min(shared, int(near.value_lengths().to_numpy().min()))
    if block != other:
        side = table.column("block").to_numpy() == block
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)

    root = np.arange(len(vec))
    x, y = np.nonzero(linked)
    while True:
        lower = root.copy()
        np.minimum.at(lower, x, root[y])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    some = linked.any(axis=1)
    return pa.table({"vec": vec[some], "n_links": (linked @ copies)[some].astype(np.int64), "root": vec[root][some]})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, nearest: int = NEAREST, shared: int = SHARED,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: its links to vectors of the same label, and its group.

    Two vectors are linked when their labels are equal, neither null, and their
    cosine in double precision is at least threshold.  component_id is the
    smallest vec_id that links lead to, and that vector is kept.  A vector that is
    null, empty, all zero or holds a null or non-finite number has no links; nor have
    vectors of different lengths with each other.  Equal vectors are compared
    with the others once.  A row without a vec_id is kept, in no group.
    """
    given = vectors.select(
        F.col(key).cast("long").alias("vec"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = given.where(F.col("vec").isNotNull() & F.col("label").isNotNull() & sound)
    distinct = written(valid.groupBy("label", "vector").agg(F.min("vec").alias("vec"), F.count(F.lit(1)).alias("copies")), "vectors")
    distinct = distinct.select("vec", "label", "vector", "copies")

    entries = _described(distinct, nearest, threshold).withColumn("pivot", F.explode("near")).withColumn("length", F.size("vector"))
    entries = written(entries, "pivot-lists")
    in_list = ["label", "length", "pivot"]
    blocks = entries.groupBy(in_list).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    entries = entries.join(blocks.where("n > 1"), in_list).withColumn("block", F.pmod(F.xxhash64("vec"), "blocks").cast("int"))
    entries = entries.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    entries = entries.select(
        *in_list, F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "vec", "copies", "vector", "near"
    )
    found = entries.groupBy(*in_list, "low", "high").applyInArrow(
        lambda table: _links(table, threshold, shared), "vec bigint, n_links bigint, root bigint"
    )
    found = written(found, "vector-links")

    groups = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    counts = found.groupBy(F.col("vec").alias("rep")).agg(F.sum("n_links").alias("others"))
    reps = distinct.withColumnRenamed("vec", "rep").join(counts, "rep", "left").join(groups, "rep", "left")
    member = valid.join(reps, ["label", "vector"]).select(
        "vec", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")
    )
    return given.select("vec").join(member.dropDuplicates(["vec"]), "vec", "left").select(
        F.col("vec").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"),
        F.coalesce(F.col("vec") == F.coalesce("component", "vec"), F.lit(True)).alias("kept"),
    )
