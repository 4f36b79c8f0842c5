"""Fines and alerts kept right while raw feed files land, across file borders.

The feed arrives as whole files, in any order, some of them twice.  A session or
an accident window can begin in one file and end in another, and a late file can
undo a fine that was right before it came.  So results are kept per vehicle: each
micro-batch finds the vehicles that its files change, applies the rules to all
reports of these, and replaces their rows.  Other vehicles are not touched.

Everything lies in one folder, as logs with a sub-folder for each micro-batch that
a repeated batch overwrites:

- ``files``: each file applied, with its first bad line if it was rejected;
- ``reports``: the reports of accepted files that some rule needs;
- ``speedfines``, ``avgspeedfines``, ``accidents``: rows of the changed vehicles;
- ``vehicles``: the changed vehicles.  It is written last, and a vehicle's rows
  count only in the newest batch that lists it, so readers never see half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.accidents import accidents
from roadwatch.operators.enforcement import relevant_reports, tag_results
from roadwatch.operators.sessions import avg_speed_fines
from roadwatch.operators.speed import speed_fines
from roadwatch.schema import ACCIDENT, AVG_SPEED_FINE, POSITION_REPORT, REPORT_FIELDS, SPEED_FINE
from roadwatch.sources.feed import accepted_file_reports, file_ingest_summary, logical_file
from roadwatch.streaming.tables import BATCH_COL

RULES = {"speedfines": speed_fines, "avgspeedfines": avg_speed_fines, "accidents": accidents}

_FILES = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("landed", T.TimestampType()),
    T.StructField("first_bad_line", T.LongType()), T.StructField("n_bad", T.LongType()),
])
LOGS = {
    "files": _FILES,
    "reports": T.StructType([T.StructField("source_file", T.StringType()), *POSITION_REPORT.fields]),
    "vehicles": T.StructType([POSITION_REPORT["vid"]]),
    "speedfines": SPEED_FINE, "avgspeedfines": AVG_SPEED_FINE, "accidents": ACCIDENT,
}


def _log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All batches of a log; an unused log is empty."""
    schema = T.StructType([*LOGS[name].fields, T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def create_landed_tables(spark: SparkSession, root: str) -> None:
    """Create the empty logs below ``root``; existing ones stay as they are."""
    for name, schema in LOGS.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}/{BATCH_COL}=-1")


def counting_files(files: DataFrame) -> DataFrame:
    """The accepted files that count: of the copies of one file, the one that landed first (ties by name)."""
    copies = files.where(F.col("first_bad_line").isNull()).groupBy(logical_file().alias("_logical"))
    return copies.agg(F.min(F.struct("landed", "source_file")).alias("_first")).select("_first.source_file")


def apply_landed_files(lines: DataFrame, root: str, batch_id: int) -> None:
    """Take in the whole feed files of one micro-batch and bring the three result tables up to date.

    ``lines`` has source_file, line_no, line and landed.  A file with a malformed
    line is rejected as a whole and recorded.  Files applied before are ignored.
    """
    spark = lines.sparkSession

    def write(df: DataFrame, name: str) -> None:
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in LOGS[name].fields])
        typed.write.mode("overwrite").parquet(f"{root}/{name}/{BATCH_COL}={batch_id}")

    def before(name: str) -> DataFrame:
        return _log(spark, root, name).where(F.col(BATCH_COL) < batch_id)

    known = before("files").select("source_file")
    new = lines.dropDuplicates(["source_file", "line_no"]).join(known, "source_file", "left_anti").persist()
    try:
        write(file_ingest_summary(new), "files")
        write(relevant_reports(accepted_file_reports(new)), "reports")
    finally:
        new.unpersist()

    up_to_now = F.col(BATCH_COL) <= batch_id
    counting = counting_files(_log(spark, root, "files").where(up_to_now))
    counted = counting_files(before("files"))
    came_or_went = counting.join(counted, "source_file", "left_anti").union(counted.join(counting, "source_file", "left_anti"))
    reports = _log(spark, root, "reports").where(up_to_now)
    changed = reports.join(came_or_went, "source_file", "left_semi").select("vid").distinct().persist()
    current = reports.join(changed, "vid", "left_semi").join(counting, "source_file", "left_semi").select(*REPORT_FIELDS).persist()
    try:
        for name, rule in RULES.items():
            write(rule(current), name)
        write(changed, "vehicles")
    finally:
        current.unpersist()
        changed.unpersist()


def start_landed_feed(stream: DataFrame, root: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Apply a stream of whole feed files as they land: once over all that is there, or at an interval."""
    create_landed_tables(stream.sparkSession, root)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        stream.writeStream.queryName("landed-feed")
        .foreachBatch(lambda lines, batch_id: apply_landed_files(lines, root, batch_id))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_landed_fines(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of the three results, tagged and null-padded as the batch job's."""
    newest = _log(spark, root, "vehicles").groupBy("vid").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return tag_results(*[_log(spark, root, name).join(newest, ["vid", BATCH_COL], "left_semi").drop(BATCH_COL) for name in RULES])


def rejected_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Each rejected file with its first bad line and its number of bad lines."""
    return _log(spark, root, "files").where(F.col("first_bad_line").isNotNull()).drop(BATCH_COL)
