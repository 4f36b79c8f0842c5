"""The traffic-fines job as a continuous stream with three CSV sinks.

One report stream feeds the three enforcement results, each written by its
own append-mode streaming query into a folder of headerless CSV part files
with its own checkpoint.  The file sink commits every micro-batch in its
metadata log, so a query stopped at any point and started again with the same
output and checkpoint locations resumes from the last committed batch: no
row is lost, written twice or retracted, and window and session state is
restored from the checkpoint.

Run it as ``python -m roadwatch.streaming.job INPUT OUTPUT CHECKPOINTS``,
where INPUT is a folder that report Parquet files land in, or with ``--text``
a folder that raw feed text files land in.  The folder's content is taken as the
whole input: once it is used up, every open session and window is closed and
emitted, so the three sinks hold what the batch job gives.  With ``--every`` the
job runs on and waits for more, and with ``--keep-open`` it stops but leaves open
sessions and windows to the next run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.enforcement import tag_results
from roadwatch.schema import ACCIDENT, AVG_SPEED_FINE, SPEED_FINE
from roadwatch.sources.sinks import csv_ready, path_exists, read_csv_result
from roadwatch.streaming.queries import DEFAULT_DELAY, stream_accidents, stream_avg_speed_fines, stream_speed_fines
from roadwatch.streaming.replay import MARKER_TIMES, REPLAY_SCHEMA, marker_rows, read_report_replay
from roadwatch.streaming.sources import read_feed_text, read_report_files
from roadwatch.streaming.state import one_partition_per_core

# Sink names: one output folder and one checkpoint folder each.
SPEED_SINK = "speedfines"
AVG_SINK = "avgspeedfines"
ACCIDENTS_SINK = "accidents"

# Folders beside the sinks' checkpoints: the markers that end the input, and a sign that all is emitted.
END, FINISHED = "end-of-input", "finished"

SINK_SCHEMAS = {SPEED_SINK: SPEED_FINE, AVG_SINK: AVG_SPEED_FINE, ACCIDENTS_SINK: ACCIDENT}


def branches(stream: DataFrame, delay: str = DEFAULT_DELAY) -> dict[str, DataFrame]:
    """The three streaming results of one report stream, by sink name."""
    return {
        SPEED_SINK: stream_speed_fines(stream),
        AVG_SINK: stream_avg_speed_fines(stream, delay),
        ACCIDENTS_SINK: stream_accidents(stream, delay),
    }


def start_csv_sink(
    df: DataFrame, output: str, checkpoint: str, name: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start an append-mode CSV sink for ``df`` into ``output/name``, checkpointed in ``checkpoint/name``."""
    w = (
        csv_ready(df)
        .writeStream.queryName(name)
        .format("csv")
        .option("header", "false")
        .option("path", f"{output.rstrip('/')}/{name}")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        .outputMode("append")
    )
    if processing_time is not None:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_traffic_fines_stream(
    stream: DataFrame, output: str, checkpoint: str, delay: str = DEFAULT_DELAY,
    available_now: bool = True, processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the three sinks of the job; returns the running queries."""
    return [
        start_csv_sink(df, output, checkpoint, name, available_now, processing_time)
        for name, df in branches(stream, delay).items()
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to end; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def read_sinks(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of the three sinks, tagged and null-padded as the batch job's result.

    Reading a sink folder through its metadata log sees only committed
    batches, never the files of a batch that was cut off mid-write.
    """
    base = output.rstrip("/")
    parts = {name: read_csv_result(spark, f"{base}/{name}", schema) for name, schema in SINK_SCHEMAS.items()}
    return tag_results(parts[SPEED_SINK], parts[AVG_SINK], parts[ACCIDENTS_SINK])


def with_end(stream: DataFrame, checkpoint: str) -> DataFrame:
    """The stream, followed by the end-of-input markers once :func:`close_input` has placed them below ``checkpoint``.

    They take one micro-batch each: the first moves the watermark past every
    session and window, and the batch of the second emits these.
    """
    spark, folder = stream.sparkSession, f"{checkpoint.rstrip('/')}/{END}"
    marker_rows(spark, 0).limit(0).write.mode("ignore").parquet(folder)
    return stream.select(REPLAY_SCHEMA.names).unionByName(read_report_replay(spark, folder, files_per_batch=1))


def close_input(spark: SparkSession, checkpoint: str) -> None:
    """Place the end-of-input markers; more of them than needed do no harm."""
    for time_s in MARKER_TIMES:
        marker_rows(spark, time_s).coalesce(1).write.mode("append").parquet(f"{checkpoint.rstrip('/')}/{END}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Speed fines, average-speed fines and accidents from a report stream.")
    parser.add_argument("input", help="folder that report Parquet files (or, with --text, feed text files) land in")
    parser.add_argument("output", help="folder for the speedfines, avgspeedfines and accidents sinks")
    parser.add_argument("checkpoint", help="folder for the three sinks' checkpoints")
    parser.add_argument("--delay", default=DEFAULT_DELAY, help="watermark delay, e.g. '30 seconds'")
    parser.add_argument("--every", default=None, help="run continuously with this trigger interval")
    parser.add_argument("--text", action="store_true", help="the input holds raw feed text; a malformed line stops the job")
    parser.add_argument("--keep-open", action="store_true", help="more input will follow in a later run: leave open sessions and windows open")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("traffic-fines-stream").getOrCreate()
    read = read_feed_text if args.text else read_report_files

    finished = f"{args.checkpoint.rstrip('/')}/{FINISHED}"
    if path_exists(spark, finished):
        print("the input of these checkpoints has ended; take new folders for more", file=sys.stderr)
        return 1

    def run() -> None:
        stream = with_end(read(spark, args.input), args.checkpoint)
        with one_partition_per_core(spark):
            running = start_traffic_fines_stream(stream, args.output, args.checkpoint, args.delay, processing_time=args.every)
        await_all(running)

    run()
    if not args.every and not args.keep_open:
        close_input(spark, args.checkpoint)
        run()
        spark.range(0).write.parquet(finished)
    return 0


if __name__ == "__main__":
    sys.exit(main())
