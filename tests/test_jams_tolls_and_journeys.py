"""Jams, tolls, journeys, flows and repairs on small made-up reports."""

from __future__ import annotations

import random

import pytest

from roadwatch.operators.jams import traffic_jams
from roadwatch.operators.journeys import public_trip_flows, road_journey_times
from roadwatch.operators.repairs import repaired_reports
from roadwatch.operators.tolls import toll_accounts
from tests.conftest import reports_df, rows_of


def slow_traffic(cells):
    """Three slow vehicles in every (segment, minute), made up for the test."""
    return "\n".join(f"{60 * minute},{vid},10,0,1,0,{seg},{1609 * seg}" for seg, minute in cells for vid in (1, 2, 3 + seg))


def test_jams_join_in_rings_forks_and_corners(spark):
    r = random.Random(3)
    cells = {(r.randrange(40), r.randrange(40)) for _ in range(850)}
    expected, left = [], set(cells)
    while left:
        jam, ahead = set(), [left.pop()]
        while ahead:
            seg, minute = ahead.pop()
            jam.add((seg, minute))
            near = {(seg + i, minute + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            ahead += near
        start = min(m for _, m in jam)
        segs = [s for s, _ in jam]
        expected.append((0, 0, start, min(s for s, m in jam if m == start), max(m for _, m in jam), min(segs), max(segs), len(jam), 2 + len(set(segs))))
    assert rows_of(traffic_jams(reports_df(spark, slow_traffic(sorted(cells))))) == sorted(expected)
    assert 5 < len(expected) and max(x[7] for x in expected) > 50


def test_no_congestion_gives_no_jams(spark):
    assert traffic_jams(reports_df(spark, "0,1,95,0,1,0,1,1609")).count() == 0


@pytest.mark.parametrize("block_s", [60, 90, 10**6])
def test_tolls_do_not_depend_on_the_blocks(spark, block_s):
    reports = reports_df(spark, """
        0,1,50,0,1,0,1,1700
        0,2,50,0,1,0,1,1700
        0,2,50,0,1,0,1,1700
        60,1,50,0,1,0,1,1800
        100,3,50,0,1,0,1,1700
        121,1,50,0,1,0,1,1900
        121,1,50,0,1,0,2,3300
        9223372036854775807,1,50,0,1,0,2,3300
        130,4,50,0,1,0,,1700
    """)
    assert rows_of(toll_accounts(reports, block_s=block_s)) == sorted([
        (1, 0, 0, 0, 1, 0, 0), (2, 0, 0, 0, 1, 0, 0), (3, 100, 0, 0, 1, 8, 8), (1, 121, 0, 0, 1, 8, 8), (1, 121, 0, 0, 2, 0, 8),
        (1, 9223372036854775807, 0, 0, 2, 0, 8),
    ])


def test_with_one_speed_all_journeys_take_equally_long(spark):
    reports = reports_df(spark, "\n".join(f"{t},{t},60,3,1,{way},{t // 900},5" for t in range(0, 86400, 900) for way in (0, 1)))
    assert rows_of(road_journey_times(reports)) == sorted((3, way, t, 6000) for way in (0, 1) for t in range(0, 86400, 900))


def test_the_slowest_journeys_last_beyond_the_day(spark):
    found = road_journey_times(reports_df(spark, "0,1,1,0,1,0,7,5"))
    assert {row.journey_s for row in found.collect()} == {360000}


def test_flows_widen_until_enough_vehicles_share_them(spark):
    trips = [(vid, 1, 10) for vid in (1, 2, 3, 4, 5)] + [(vid, 6, 10) for vid in (6, 7, 8)] + [(vid, 11, 3700) for vid in (9, 10)] + [(11, 40, 10)]
    reports = reports_df(spark, "\n".join(f"{t},{vid},50,0,1,0,{seg},{seg * 1609}" for vid, seg, t in trips))
    assert rows_of(public_trip_flows(reports)) == [(1, 0, 0, 0, 0, 0, 5, 5), (2, 0, 0, 0, 0, 0, 5, 5)]


def test_repairs_interpolate_between_agreeing_neighbours_only(spark):
    reports = reports_df(spark, """
        0,1,50,0,1,1,3,5000
        10,1,50,,1,,,
        10,1,50,,1,,,
        11,1,50,4,1,,,
        12,1,,0,1,1,,1608
        30,1,50,0,1,1,2,4000
        91,1,50,0,1,1,,
        0,0,50,0,1,0,1,1700
        10,0,50,,1,0,,1700
        20,0,50,0,1,0,1,1800
    """)
    found = [tuple(r)[3:8] + (tuple(r["repaired"]),) for r in repaired_reports(reports).orderBy("vid", "time", "arrived").collect()]
    assert found == [
        (0, 1, 0, 1, 1700, ()), (None, 1, 0, 1, 1700, ("seg",)), (0, 1, 0, 1, 1800, ()),
        (0, 1, 1, 3, 5000, ()), (0, 1, 1, 2, 4666, ("xway", "dir", "seg", "pos")), (0, 1, 1, 2, 4666, ("xway", "dir", "seg", "pos")),
        (4, 1, None, None, None, ()), (0, 1, 1, 0, 1608, ("seg",)), (0, 1, 1, 2, 4000, ()), (0, 1, 1, None, None, ()),
    ]
