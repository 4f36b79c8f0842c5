"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node that links lead to.

    Each pass hangs all neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones.  The number of passes grows with the
    logarithm of a component's size.  A node with very many links is counted
    down by partial minima, and its rows join like those of any skewed key.
    """
    links = written(_larger_first(links), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = _larger_first(hung)
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        down = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(_larger_first(down.unionByName(least.withColumnRenamed("least", "b"))), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _larger_first(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller; links of a node with itself go."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
