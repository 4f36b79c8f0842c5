"""How many partitions a stream keeps its state in."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"

# Fewest partitions that state is dealt over, unless the session asks for less.
LEAST_PARTITIONS = 8


@contextmanager
def one_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams first started inside keep their state in about one partition per core.

    Every micro-batch loads and commits each state partition, which takes a good
    part of a second however few rows it holds.  A micro-batch is bounded, so it
    needs no more partitions than there are cores.  A stream that resumes from a
    checkpoint keeps the number that it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(before), max(spark.sparkContext.defaultParallelism, LEAST_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)
