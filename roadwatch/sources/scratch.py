"""Shared working folders for outputs and stream state.

Stream checkpoints, staged replays and result files written on a user's
behalf go below the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage every executor can reach.  Each call
takes a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session names none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/roadwatch-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from a new folder on shared storage.

    Loops that refine a table cut its plan this way: a lost executor costs no more than the current step.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
