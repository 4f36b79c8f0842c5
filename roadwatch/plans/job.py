"""The traffic-fines job: one report input, three enforcement results, three outputs.

``traffic_fines`` is the job's plan as one tagged DataFrame.  ``run_batch``
is the command-line job: it reads one input path of feed text, validates
every line before anything is written, and writes ``speedfines.csv``,
``avgspeedfines.csv`` and ``accidents.csv`` into the output folder, all from
one read of the input.  ``traffic_fines_per_file`` runs the same job independently
for every landed feed file, as one distributed plan keyed by ``source_file``.

Run it as ``python -m roadwatch.plans.job INPUT OUTPUT``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.accidents import accidents
from roadwatch.operators.enforcement import relevant_reports, tag_results
from roadwatch.operators.sessions import avg_speed_fines
from roadwatch.operators.speed import SPEED_FINE_COLUMNS, speed_fines, speeding_reports
from roadwatch.schema import (
    ACCIDENT,
    ACCIDENTS_FILE,
    AVG_SPEED_FINE,
    AVG_SPEED_FINES_FILE,
    REPORT_FIELDS,
    SPEED_FINE,
    SPEED_FINES_FILE,
)
from roadwatch.sources.feed import judge_lines, read_feed_text
from roadwatch.sources.sinks import read_csv_result, write_csv_file, write_csv_folder


class MalformedInput(ValueError):
    """The input holds a line the strict parser rejects; nothing was written."""


def traffic_fines(reports: DataFrame) -> DataFrame:
    """The three results over one report table, tagged and null-padded to one schema."""
    return tag_results(speed_fines(reports), avg_speed_fines(reports), accidents(reports))


def write_results(reports: DataFrame, output: str, single_files: bool = True) -> None:
    """Write the three results under ``output``, replacing earlier output.

    The input is read once: the few rows that some rule needs are kept for all
    three.  ``single_files`` gives the fixed-name files; otherwise each result is
    a folder of part files written in parallel, which scales with the data.
    """
    relevant = relevant_reports(reports).select(*REPORT_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    results = (
        (SPEED_FINES_FILE, speed_fines(relevant)),
        (AVG_SPEED_FINES_FILE, avg_speed_fines(relevant)),
        (ACCIDENTS_FILE, accidents(relevant)),
    )
    try:
        for name, df in results:
            if single_files:
                write_csv_file(df, output, name)
            else:
                write_csv_folder(df, f"{output.rstrip('/')}/{name}")
    finally:
        relevant.unpersist()


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """The three written results, tagged and null-padded to one schema."""
    files = ((SPEED_FINES_FILE, SPEED_FINE), (AVG_SPEED_FINES_FILE, AVG_SPEED_FINE), (ACCIDENTS_FILE, ACCIDENT))
    return tag_results(*[read_csv_result(spark, f"{output.rstrip('/')}/{name}", schema) for name, schema in files])


def reject_malformed(judged: DataFrame) -> None:
    """Raise :class:`MalformedInput` if any judged line is malformed: one aggregate, run before anything is written."""
    bad = judged.where(~F.col("valid")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("source_file", "line")).alias("first")
    ).first()
    if bad["n"]:
        first = bad["first"]
        raise MalformedInput(f"{bad['n']} malformed line(s); first in {first['source_file']}: {first['line']!r}")


def run_batch(spark: SparkSession, input_path: str, output_path: str, single_files: bool = True) -> None:
    """The job on a path of feed text: validate everything, then write the three results.

    The judged lines are kept meanwhile, so the check and the results share one read of the input.
    """
    judged = judge_lines(read_feed_text(spark, input_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reject_malformed(judged)
        write_results(judged.select(*REPORT_FIELDS), output_path, single_files)
    finally:
        judged.unpersist()


def traffic_fines_per_file(lines: DataFrame) -> DataFrame:
    """The job run on every landed file alone, as one plan.

    A file with a malformed line gives one row with result 'failed' and its
    first bad line; an accepted file gives its three results, computed with
    ``source_file`` as an extra key so that files never combine.
    """
    judged = judge_lines(lines)
    verdict = judged.groupBy("source_file").agg(
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("bad_line")
    )
    ok = verdict.where(F.col("bad_line").isNull()).select("source_file")
    reports = judged.join(ok, "source_file", "left_semi").select("source_file", *REPORT_FIELDS)
    keys = ("source_file", "vid")
    tagged = tag_results(
        speeding_reports(reports).select("source_file", *SPEED_FINE_COLUMNS),
        avg_speed_fines(reports, keys=keys),
        accidents(reports, keys=keys),
        keys=("source_file",),
    ).withColumn("bad_line", F.lit(None).cast("long"))
    failed = verdict.where(F.col("bad_line").isNotNull()).select(
        "source_file",
        F.lit("failed").alias("result"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("time1", "bigint"), ("time2", "bigint"), ("vid", "int"), ("xway", "int"), ("seg", "int"),
            ("dir", "int"), ("spd", "bigint"), ("pos", "bigint"), ("avg_spd", "double"))],
        "bad_line",
    )
    cols = ["source_file", "result", "time1", "time2", "vid", "xway", "seg", "dir", "spd", "pos", "avg_spd", "bad_line"]
    return tagged.select(*cols).unionByName(failed.select(*cols))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Speed fines, average-speed fines and accidents from a report feed.")
    parser.add_argument("input", help="file or folder of report feed text")
    parser.add_argument("output", help="folder for speedfines.csv, avgspeedfines.csv and accidents.csv")
    parser.add_argument("--part-files", action="store_true", help="write each result as a folder of part files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("traffic-fines").getOrCreate()
    try:
        run_batch(spark, args.input, args.output, single_files=not args.part_files)
    except MalformedInput as e:
        print(f"rejected: {e}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
