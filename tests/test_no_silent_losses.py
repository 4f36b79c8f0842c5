"""Cases in which rows could be lost or altered without an error."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from roadwatch.functions.columns import floor_div
from roadwatch.operators.accidents import accidents
from roadwatch.operators.speed import speed_fines
from roadwatch.schema import ACCIDENT, SPEED_FINE
from roadwatch.sources import upsert
from roadwatch.sources.feed import judge_lines
from roadwatch.sources.sinks import read_csv_result, write_csv_file
from roadwatch.streaming.job import ACCIDENTS_SINK, SPEED_SINK, main

from tests.conftest import data_dir, reports_df, rows_of

STOPS = "\n".join(f"{t},{{vid}},0,1,1,0,10,16100" for t in range(0, 120, 30))
CLOSING = "100000,99,0,9,1,0,54,86886"


def _run_job(*batches):
    """Run the streaming command over report Parquet files that land one after another."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for reports in batches:
        reports.coalesce(1).write.mode("append").parquet(f"{root}/in")
        assert main([f"{root}/in", f"{root}/out", f"{root}/checkpoints", "--delay", "30 seconds", "--keep-open"]) == 0
    return f"{root}/out"


def test_landed_report_files_give_all_speed_fines(spark):
    reports = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "vehicle_reports.parquet"))
    found = read_csv_result(spark, f"{_run_job(reports)}/{SPEED_SINK}", SPEED_FINE)
    assert rows_of(found) == rows_of(speed_fines(reports)) != []


def test_vehicles_with_negative_ids_get_alerts_from_the_stream(spark):
    reports = reports_df(spark, STOPS.format(vid=-7) + "\n" + STOPS.format(vid=7))
    out = _run_job(reports, reports_df(spark, CLOSING), reports_df(spark, CLOSING))
    found = read_csv_result(spark, f"{out}/{ACCIDENTS_SINK}", ACCIDENT)
    assert rows_of(found) == rows_of(accidents(reports)) and {r.vid for r in found.collect()} == {-7, 7}


def test_a_late_report_counts_while_its_window_is_open(spark):
    rows = STOPS.format(vid=7).split("\n")
    ahead = "119,8,0,2,1,0,10,16100"  # the delay of 30 s has passed for the first reports, but not their windows
    out = _run_job(reports_df(spark, ahead), reports_df(spark, "\n".join(rows)), reports_df(spark, CLOSING), reports_df(spark, CLOSING))
    found = read_csv_result(spark, f"{out}/{ACCIDENTS_SINK}", ACCIDENT)
    assert (0, 90, 7) in {(r.time1, r.time2, r.vid) for r in found.collect()}


def test_a_result_file_is_whole_whatever_the_session_limits(spark):
    fines = speed_fines(reports_df(spark, "\n".join(f"{t},1,99,0,1,0,3,5000" for t in range(25))))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        path = write_csv_file(fines, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fines.csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert read_csv_result(spark, path, SPEED_FINE).count() == 25


def test_line_ends_inside_a_field_are_malformed(spark):
    lines = spark.createDataFrame(
        [(f"1,2,3,4,5,6,7,8{end}", "f", i) for i, end in enumerate(["", "\r", "\u2028", ",\r"])], "line string, source_file string, line_no long"
    )
    judged = judge_lines(lines).orderBy("line_no").select("valid", "reason").collect()
    assert [tuple(r) for r in judged] == [(True, None), (False, "not_integer"), (False, "not_integer"), (True, None)]


def test_floor_division_is_exact_to_the_ends_of_64_bits(spark):
    values = [-(1 << 63), -(1 << 63) + 1, -61, -60, -1, 0, 59, 60, (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", floor_div(F.col("v"), 60).alias("q")).collect()
    assert [r.q for r in rows] == [v // 60 for v in values]


def test_merge_goes_on_after_one_was_cut_off(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    lines = spark.createDataFrame(
        [("a", 1, "1,2,3,4,5,6,7,8"), ("b", 1, "not a report")], "source_file string, line_no long, line string"
    ).withColumn("landed", F.timestamp_seconds(F.lit(0)).cast("timestamp_ntz"))
    assert upsert.upsert_report_files(spark, table, lines) == 1
    os.makedirs(f"{table}/{upsert.VERSION_PREFIX}{2:06d}")
    assert upsert.upsert_report_files(spark, table, lines) == 3
    assert upsert.read_report_table(spark, table).count() == 1
    assert spark.read.parquet(f"{table}/{upsert.REJECTED}").count() == 1
