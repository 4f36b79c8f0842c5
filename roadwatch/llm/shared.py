"""Folders and intermediate tables that every executor of a cluster can reach."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path below the session's checkpoint folder.

    A local session without one gets a temporary folder; on a cluster, where
    no machine sees another's folders, spark.checkpoint.dir has to be set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="roadwatch-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, computed once and read back from shared storage."""
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
