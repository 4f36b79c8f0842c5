"""The cost of streaming made-up reports: how many groups and partitions the rules keep state in, and how many files a replay has."""

from __future__ import annotations

import glob

import pytest
from roadwatch.streaming.queries import stream_avg_speed_fines, stream_segment_speed_stats
from roadwatch.streaming.replay import read_report_replay, run_to_end, stage_report_replay
from roadwatch.streaming.state import LEAST_PARTITIONS
from tests.conftest import reports_df


def state_rows(spark, folder, build):
    """Most state rows of a run over 300 vehicles that each stop once."""
    stopped = "\n".join(f"{1000 + vid},{vid},0,0,1,0,54,86900" for vid in range(300))
    stage_report_replay(reports_df(spark, stopped), f"{folder}/in")
    found = build(read_report_replay(spark, f"{folder}/in", files_per_batch=1), "1 hour")
    q = found.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    return max(op["numRowsTotal"] for p in q.recentProgress for op in p["stateOperators"])


def test_vehicles_of_a_segment_share_its_row(spark, tmp_path):
    """300 vehicles in one segment within six minutes, and the end-of-input marker."""
    assert 0 < state_rows(spark, tmp_path, stream_segment_speed_stats) <= 7


def test_a_slice_has_one_file_whatever_the_shuffle(spark, tmp_path):
    """More shuffle partitions must not mean more files, and so more micro-batches."""
    reports = reports_df(spark, "\n".join(f"{1000 + k},{k},50,0,1,0,54,86900" for k in range(200)), arrived_step_s=36)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert stage_report_replay(reports, f"{tmp_path}/in") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(glob.glob(f"{tmp_path}/in/part-*.parquet")) == 3  # two slices and the end-of-input marker
    assert spark.read.parquet(f"{tmp_path}/in").where("not end_marker").count() == 200


def test_state_has_few_partitions_whatever_the_shuffle(spark, tmp_path):
    """More shuffle partitions must not mean more state partitions: each costs time in every micro-batch."""
    reports = reports_df(spark, "\n".join(f"{1000 + k},7,70,0,1,0,54,{86900 + 40 * k}" for k in range(5)))
    stage_report_replay(reports, f"{tmp_path}/in")
    runs = []

    def start():
        fines = stream_avg_speed_fines(read_report_replay(spark, f"{tmp_path}/in"))
        sink = fines.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck")
        runs.append(sink.trigger(availableNow=True).start())
        return runs[-1:]

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        run_to_end(spark, f"{tmp_path}/in", start)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = {op["numShufflePartitions"] for q in runs for p in q.recentProgress for op in p["stateOperators"]}
    assert partitions == {max(LEAST_PARTITIONS, spark.sparkContext.defaultParallelism)}
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
