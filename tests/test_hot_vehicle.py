"""Sessions found in blocks of time: the same as in one piece, whatever the blocks and however large a time."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.accidents import accident_incidents
from roadwatch.operators.sessions import vehicle_trips, zone_session_summary
from roadwatch.plans.job import traffic_fines_per_file
from tests.conftest import reports_df

HUGE = 9_223_372_036_854_775_000


def feed(seed=1):
    r = random.Random(seed)
    rows = [f"{r.randrange(-500, 3000)},{r.randrange(3)},{r.randrange(0, 99)},0,2,0,{r.randrange(51, 58)},{r.randrange(99999)}" for _ in range(200)]
    return rows + [f"{HUGE},1,95,0,2,0,53,1", f"{-HUGE},1,95,0,2,0,53,1", f"{HUGE - 60},1,95,0,2,0,53,500"]


def plain_sessions(rows, gap=60):
    by_vid = {}
    for row in rows:
        time, vid, *_ = map(int, row.split(","))
        by_vid.setdefault(vid, []).append(time)
    found = []
    for vid, times in by_vid.items():
        times.sort()
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > gap:
                found.append((vid, times[start], times[i - 1], i - start))
                start = i
    return sorted(found)


@pytest.mark.parametrize("block_s", [1, 7, 60, 3600])
def test_blocks_do_not_change_sessions(spark, block_s):
    rows = feed()
    trips = vehicle_trips(reports_df(spark, "\n".join(rows)), block_s=block_s)
    assert sorted(tuple(r) for r in trips.select("vid", "time1", "time2", "n_reports").collect()) == plain_sessions(rows)
    in_zone = [row for row in rows if 52 <= int(row.split(",")[6]) <= 56]
    zone = zone_session_summary(reports_df(spark, "\n".join(rows)), block_s=block_s)
    assert sorted(tuple(r) for r in zone.select("vid", "time1", "time2", "n_reports").collect()) == plain_sessions(in_zone)


def test_reports_are_dealt_by_block_before_sessions_merge(spark):
    plan = vehicle_trips(reports_df(spark, "\n".join(feed())))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and "_block" in exchanges[1] and "_block" not in exchanges[0]


def test_a_huge_time_harms_no_other_file(spark):
    lines = [("a.csv", i, line) for i, line in enumerate(["0,7,80,1,2,0,52,83668", "60,7,80,1,2,0,54,86900"], 1)]
    lines += [("b.csv", 1, f"{HUGE},7,95,1,2,0,54,86900"), ("b.csv", 2, f"{HUGE},8,0,1,2,0,54,86900")]
    found = traffic_fines_per_file(spark.createDataFrame(lines, "source_file string, line_no long, line string"))
    assert sorted((r.source_file, r.result, r.time1) for r in found.collect()) == [("a.csv", "avgspeedfines", 0), ("b.csv", "speedfines", HUGE)]
    stops = [f"{HUGE - 90 + 30 * i},1,0,0,1,0,3,5000" for i in range(4)]
    assert [r.n_alerts for r in accident_incidents(reports_df(spark, "\n".join(stops))).collect()]


def tasks_of(df, vid):
    """Partitions that hold the rows of a vehicle once they are dealt out as in a large table."""
    session, large = df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: session.conf.get(k) for k in large}
    try:
        for k, v in large.items():
            session.conf.set(k, v)
        return len({r.p for r in df.where(F.col("vid") == vid).withColumn("p", F.spark_partition_id()).collect()})
    finally:
        for k, v in before.items():
            session.conf.set(k, v)
