"""Keyed result tables kept current by a stream, and counters grown by a stream.

Spark's file sinks only append.  A table that is updated in place (one row
per vehicle, one counter per expressway-hour) is kept here as a log of
micro-batches: ``foreachBatch`` writes each batch's rows into its own
``batch_id=N`` folder, overwriting that folder if the batch is replayed after
a restart, so a replay never doubles a row.  Readers see the current table:
per key, the row of the newest batch (update-mode aggregations emit the full
new row of every changed key), or for counters, the sum over all batches.
Compaction of old batches is a plain batch job over the same view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def _batch_writer(path: str, transform=None):
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{base}/{BATCH_COL}={batch_id}")

    return write


def start_batch_log(
    df: DataFrame, path: str, checkpoint: str, name: str, output_mode: str = "update",
    available_now: bool = True, processing_time: str | None = None, transform=None,
) -> StreamingQuery:
    """Write every micro-batch of ``df`` to ``path/batch_id=N``, idempotently, checkpointed in ``checkpoint``.

    ``transform``, if given, is a batch function applied to each micro-batch
    before it is written (for example, counting the batch's rows per key).
    """
    w = (
        df.writeStream.queryName(name)
        .foreachBatch(_batch_writer(path, transform))
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if processing_time is not None:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_keyed_table(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a batch log: for each key, its row from the newest batch.

    One aggregation on the keys: ``max_by`` keeps the row with the largest
    batch id, computed map-side before the shuffle.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    g = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row"))
    return g.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def read_counter_table(spark: SparkSession, paths: str | Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The current counters of batch logs of increments: per key, the sum of every batch's counts.

    Several logs with the same columns (one per stream feeding the counters)
    are read together and summed as one.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    logs = [spark.read.parquet(p) for p in paths]
    log = logs[0]
    for other in logs[1:]:
        log = log.unionByName(other)
    counts = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    return log.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
