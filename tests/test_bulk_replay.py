"""Replays that are staged in one pass, each task writing its part of every hour."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadwatch.operators.quality import covering_delay
from roadwatch.operators.sessions import avg_speed_fines
from roadwatch.schema import POSITION_REPORT
from roadwatch.streaming.queries import stream_avg_speed_fines
from roadwatch.streaming.replay import SLICE_S, read_bulk_replay, run_to_end, stage_bulk_replay
from tests.conftest import rows_of

HOURS, PARTITIONS = 3, 2


def _reports(spark):
    """Vehicles that drive through the zone in each hour, their reports dealt over all partitions in any order."""
    n = F.col("id")
    hour, vid, step = n % HOURS, F.floor(n / HOURS) % 40, F.floor(n / (HOURS * 40))
    time = hour * SLICE_S + vid * 60 + step * 30
    columns = {"time": time, "vid": vid + 1, "spd": F.lit(70), "xway": F.lit(0), "lane": F.lit(2), "dir": F.lit(0),
               "seg": 52 + step, "pos": (52 + step) * 1609}
    typed = [columns[f.name].cast(f.dataType).alias(f.name) for f in POSITION_REPORT.fields]
    reports = spark.range(HOURS * 40 * 5).select(*typed, F.timestamp_seconds(time + 1_772_409_600).alias("arrived"))
    return reports.repartition(PARTITIONS, F.rand(7))


def test_slices_are_read_in_order_and_no_report_is_late(spark, tmp_path):
    reports = _reports(spark).localCheckpoint()
    folder = f"{tmp_path}/in"
    per_batch = stage_bulk_replay(reports, folder)
    assert per_batch == 4 * PARTITIONS
    delay = f"{covering_delay(reports, SLICE_S) + 1} seconds"
    seen = []

    def start():
        # One file for each micro-batch, so that each of them ends within an hour.
        replay = read_bulk_replay(spark, folder, files_per_batch=1)
        hours = replay.where("not end_marker").select(F.expr("time div 3600").alias("hour"))
        note = lambda batch, _: seen.append({r.hour for r in batch.distinct().collect()})
        fines = stream_avg_speed_fines(replay, delay)
        return [
            hours.writeStream.foreachBatch(note).option("checkpointLocation", f"{tmp_path}/ck1").trigger(availableNow=True).start(),
            fines.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck2")
            .trigger(availableNow=True).start(),
        ]

    run_to_end(spark, folder, start)
    assert [h for h in seen if h] == [{h} for h in range(HOURS) for _ in range(PARTITIONS)]
    expected = rows_of(avg_speed_fines(reports))
    assert len(expected) == HOURS * 40
    assert rows_of(spark.read.parquet(f"{tmp_path}/out"), avg_speed_fines(reports).columns) == expected
