"""Live inputs of the streaming job: report Parquet files or raw feed text landing in a folder.

Raw feed text is judged line by line with the batch job's rules.  A stream
cannot reject a whole file after part of it has been used, so, as the
command-line job does with its input, a malformed line fails the query: the
typed fields are guarded by ``raise_error``, which fires in the task that
reads the line and stops the query before that micro-batch commits.  The
query can then be restarted from its checkpoint once the file is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS
from roadwatch.sources.feed import judge_lines
from roadwatch.streaming.replay import END_MARKER, read_report_replay


def read_report_files(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    """Report Parquet files as they land in ``folder``, oldest first; they hold no end-of-input markers."""
    reports = read_report_replay(spark, folder, files_per_batch)
    return reports.withColumn(END_MARKER, F.coalesce(END_MARKER, F.lit(False)))


def read_feed_text(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Feed text files as they land in ``folder``, as typed reports; a malformed line fails the query.

    Columns: the eight report fields, ``arrived`` (the micro-batch's time) and
    ``end_marker`` (always false), as the streaming queries expect.
    """
    lines = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
        .select(F.input_file_name().alias("source_file"), F.col("value").alias("line"))
    )
    judged = judge_lines(lines)
    failure = F.raise_error(F.concat(
        F.lit("malformed line in "), F.col("source_file"), F.lit(": "), F.col("reason"), F.lit(": "), F.col("line")
    ))
    return judged.select(
        *[F.when(F.col("valid"), F.col(name)).otherwise(failure).alias(name) for name in REPORT_FIELDS],
        F.current_timestamp().cast("timestamp_ntz").alias("arrived"),
        F.lit(False).alias(END_MARKER),
    )
