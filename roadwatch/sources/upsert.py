"""A persistent report table merged from accepted feed files.

The table holds one row per distinct report (all eight fields), with the
first file that delivered it, when that file landed, and the set of files
holding it.  Merging is a grouped aggregation keyed by the eight fields over
the current table and the new files' reports: ``min`` of (landed, file) and
the union of file sets are associative, commutative and idempotent, so
applying a file again, or files in another order, leaves the table unchanged.

Each merge writes a new numbered version of the table under its folder and
records the rejected files of the batch next to it; readers take the latest
version.  No version is modified in place, so a failed merge leaves the
previous one intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS
from roadwatch.sources.feed import accepted_file_reports, rejected_files

VERSION_PREFIX = "version="
REJECTED = "rejected_files"


def _state(reports: DataFrame) -> DataFrame:
    """Merge rows of (eight fields, landed, source_file) or of an earlier table into the table."""
    return reports.groupBy(*REPORT_FIELDS).agg(
        F.min(F.struct("first_landed", "first_file")).alias("_first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("files")))).alias("files"),
    ).select(
        *REPORT_FIELDS, F.col("_first.first_landed").alias("first_landed"),
        F.col("_first.first_file").alias("first_file"), "files",
    )


def _file_rows(lines: DataFrame) -> DataFrame:
    r = accepted_file_reports(lines, extra=("landed",))
    return r.select(
        *REPORT_FIELDS, F.col("landed").alias("first_landed"), F.col("source_file").alias("first_file"),
        F.array("source_file").alias("files"),
    )


def merged_report_table(lines: DataFrame) -> DataFrame:
    """The report table after merging every accepted file of ``lines``.

    Columns: the eight fields, first_landed, first_file, n_files.
    """
    t = _state(_file_rows(lines))
    return t.select(*REPORT_FIELDS, "first_landed", "first_file", F.size("files").cast("long").alias("n_files"))


def _versions(spark: SparkSession, table: str, finished: bool = True) -> list[int]:
    """Version numbers in ascending order; a merge that was cut off leaves an unfinished one."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for s in fs.listStatus(path):
        name = s.getPath().getName()
        if name.startswith(VERSION_PREFIX) and (
            not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
        ):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def read_report_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest version of the table, or None before the first merge."""
    v = _versions(spark, table)
    if not v:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/{VERSION_PREFIX}{v[-1]:06d}")


def upsert_report_files(spark: SparkSession, table: str, lines: DataFrame) -> int:
    """Merge the accepted files of ``lines`` into the table; returns the new version number.

    Rejected files of the batch, with their first bad line, are appended to
    the table's rejected-file log, unless an earlier merge has logged them.
    """
    current = read_report_table(spark, table)
    new = _file_rows(lines)
    merged = _state(new if current is None else current.unionByName(new))
    v = (_versions(spark, table, finished=False) or [0])[-1] + 1
    merged.write.mode("error").parquet(f"{table.rstrip('/')}/{VERSION_PREFIX}{v:06d}")
    log = f"{table.rstrip('/')}/{REJECTED}"
    rejected = rejected_files(lines).withColumn("version", F.lit(v))
    if current is not None:
        rejected = rejected.join(spark.read.parquet(log).select("source_file"), "source_file", "left_anti")
    rejected.write.mode("append").parquet(log)
    return v


def report_table_view(table: DataFrame) -> DataFrame:
    """The table's public columns: the eight fields, first_landed, first_file, n_files."""
    return table.select(*REPORT_FIELDS, "first_landed", "first_file", F.size("files").cast("long").alias("n_files"))
