"""Replaying a landed report table through the streaming jobs, in arrival order.

A backfill runs the same streaming code as live operation: the table is
written into a staging folder, each arrival slice in Parquet files of its own,
and read back with the file stream source, which takes files in the order of
their modification times, oldest slice first.  All slices are written at once,
so staging costs one count and one pass over the data whatever its size.
A large table is staged faster with :func:`stage_bulk_replay`, which needs
neither a count nor a shuffle, where the watermark delay covers a whole slice.

A bounded input has an end, which a stream does not see.  Two end-of-input
markers close it: rows flagged ``end_marker`` with an event time far beyond
the data.  The first is staged after the last slice and moves the watermark
past every real window and session once its micro-batch ends; the second is
added by :func:`close_report_replay` after the stream has consumed the rest,
and the micro-batch that reads it closes them all.  The markers pass the
branch filters and move event time but never reach a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.columns import floor_div, micros_of
from roadwatch.schema import POSITION_REPORT
from roadwatch.streaming.state import one_partition_per_core

END_MARKER = "end_marker"

# Event times of the two end-of-input markers, in seconds: far beyond any run day, yet
# within the range pandas timestamps can hold (they reach the grouped-state functions).
MARKER_TIMES = (4 * 10**9, 5 * 10**9)

# A marker is a valid stopped report inside the default enforcement zone, so
# that every branch filter lets it through.
MARKER_FIELDS = {"vid": -1, "spd": 0, "xway": 0, "lane": 1, "dir": 0, "seg": 54, "pos": 54 * 1609}

# Most rows of a staged file, roughly.
FILE_ROWS = 4_000_000

# Seconds of arrivals in a slice.
SLICE_S = 3600

# Files that a task of a bulk replay writes at once, enough for the hours of a day.  Spark sorts the rows of further slices.
OPEN_FILES = 32

# Most slices and bytes of a bulk replay in one micro-batch, roughly.
BATCH_SLICES, BATCH_BYTES = 4, 256 << 20

REPLAY_SCHEMA = T.StructType(
    [*POSITION_REPORT.fields, T.StructField("arrived", T.TimestampNTZType()), T.StructField(END_MARKER, T.BooleanType())]
)


def marker_rows(spark: SparkSession, time_s: int) -> DataFrame:
    """One end-of-input marker with this event time."""
    row = {"time": time_s, **MARKER_FIELDS}
    return spark.createDataFrame(
        [tuple(row[f.name] for f in POSITION_REPORT.fields) + (None, True)], REPLAY_SCHEMA
    ).withColumn("arrived", F.lit("2999-01-01 00:00:00").cast("timestamp_ntz"))


def _unmarked(reports: DataFrame) -> DataFrame:
    """The reports in the columns of a replay."""
    return reports.select(
        *[F.col(f.name).cast(f.dataType) for f in POSITION_REPORT.fields],
        F.col("arrived").cast("timestamp_ntz").alias("arrived"),
        F.lit(False).alias(END_MARKER),
    )


def stage_report_replay(reports: DataFrame, folder: str, slice_s: int = SLICE_S) -> int:
    """Write ``reports`` into ``folder`` as arrival slices followed by the first marker.

    Returns the number of slices written.
    """
    spark, r = reports.sparkSession, _unmarked(reports)
    # Within a slice, each file covers an equal part of the time.
    into_slice = F.col("_micros") - F.col("_slice") * F.lit(slice_s * 1_000_000)
    slices = _write_in_slice_order(r, "arrived", slice_s, F.floor(into_slice * F.col("_files") / F.lit(slice_s * 1_000_000)), folder)
    marker_rows(spark, MARKER_TIMES[0]).coalesce(1).write.mode("append").parquet(folder)
    return slices


def stage_bulk_replay(reports: DataFrame, folder: str, slice_s: int = SLICE_S) -> int:
    """Write ``reports`` into ``folder`` as arrival slices followed by the first marker, in one pass without a shuffle.

    Each task writes its part of a slice into a file of its own, in the slice's
    folder.  A micro-batch may end within a slice, whose reports come in any
    order, so the watermark delay has to cover that.  Returns the number of files to
    read per micro-batch.
    """
    spark, most = reports.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    sliced = _unmarked(reports).withColumn("slice", floor_div(micros_of("arrived"), slice_s * 1_000_000)).where("slice is not null")
    before = spark.conf.get(most)
    spark.conf.set(most, OPEN_FILES)
    try:
        sliced.write.mode("append").partitionBy("slice").option("parquet.block.size", 8 << 20).parquet(folder)
    finally:
        spark.conf.set(most, before)
    fs, path = _file_system(spark, folder)
    slices = [s.getPath() for s in fs.listStatus(path) if s.isDirectory()]
    slices.sort(key=lambda p: int(p.getName().removeprefix("slice=")))
    files = [f for p in slices for f in fs.listStatus(p)]
    _stamp_in_order(fs, files)
    marker_rows(spark, MARKER_TIMES[0]).coalesce(1).write.mode("append").parquet(folder)
    size = sum(f.getLen() for f in files)
    return max(1, min(len(files) * BATCH_SLICES // max(len(slices), 1), len(files) * BATCH_BYTES // max(size, 1)))


def close_report_replay(spark: SparkSession, folder: str) -> None:
    """Add the second end-of-input marker, once the stream has consumed everything before it."""
    marker_rows(spark, MARKER_TIMES[1]).coalesce(1).write.mode("append").parquet(folder)


def stage_line_replay(lines: DataFrame, folder: str, slice_s: int = SLICE_S) -> int:
    """Write feed lines into ``folder`` in landing order, each file's lines in one Parquet file."""
    return _write_in_slice_order(lines, "landed", slice_s, F.pmod(F.hash("source_file"), F.col("_files")), folder)


def _write_in_slice_order(r: DataFrame, time: str, slice_s: int, place: Column, folder: str) -> int:
    """Write ``r`` into ``folder``, every slice of ``time`` into Parquet files of its own; returns the number of slices.

    A slice has one file for each FILE_ROWS rows.  ``place`` says which of its
    ``_files`` files, from 0, takes a row.  The number of files, and so of
    micro-batches, follows the rows and the hours covered, not the cluster's settings.
    """
    spark = r.sparkSession
    sliced = r.withColumn("_micros", micros_of(time)).withColumn("_slice", floor_div("_micros", slice_s * 1_000_000))
    counts = sliced.where("_slice is not null").groupBy("_slice").count().orderBy("_slice").collect()
    files, slices = 0, []
    for s, n in counts:
        slices.append((s, files, -(-n // FILE_ROWS)))
        files += slices[-1][2]
    numbered = spark.createDataFrame(slices, "_slice bigint, _first bigint, _files bigint")
    file = (F.col("_first") + place).cast("int")
    placed = sliced.join(F.broadcast(numbered), "_slice").withColumn("_file", file).repartitionById(max(files, 1), "_file")
    # Small row groups, so that several tasks can share a file.
    placed.select(r.columns).write.mode("append").option("parquet.block.size", 8 << 20).parquet(folder)
    # Part numbers follow the slices and the files within them.
    fs, path = _file_system(spark, folder)
    parts = [f for f in fs.listStatus(path) if f.getPath().getName().startswith("part-")]
    _stamp_in_order(fs, sorted(parts, key=lambda f: f.getPath().getName()))
    return len(slices)


def _file_system(spark: SparkSession, folder: str) -> tuple:
    """The Hadoop file system of a folder, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _stamp_in_order(fs, files: list) -> None:
    """Give the files ascending modification times, by which a stream orders them, before those of files still to come."""
    first = min((f.getModificationTime() for f in files), default=0) - len(files)
    for i, f in enumerate(files):
        fs.setTimes(f.getPath(), first + i, -1)


def read_report_replay(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    """The staged reports as a stream, a few files per micro-batch, in the order written."""
    return (
        spark.readStream.schema(REPLAY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_bulk_replay(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The reports staged by :func:`stage_bulk_replay` as a stream, slice after slice."""
    return (
        spark.readStream.schema(REPLAY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_line_replay(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 8) -> DataFrame:
    """The staged feed lines as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_to_end(spark: SparkSession, folder: str, start) -> None:
    """Run streaming queries over a staged bounded input until every window and session is closed.

    ``start`` starts the queries (with an available-now trigger) and returns
    them.  They run once over everything staged, including the first marker;
    the second marker is then added and a second run reads it, closing what
    the first left open.  Both runs resume from the queries' checkpoints.
    """
    _run(spark, start)
    close_report_replay(spark, folder)
    _run(spark, start)


def _run(spark: SparkSession, start) -> None:
    with one_partition_per_core(spark):
        running = start()
    for q in running:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
