"""Tracks of a shared id and evidence for speed fines, against brute-force versions on made-up and given reports."""

from __future__ import annotations

import random

import pytest

from roadwatch.operators.evidence import speed_fine_evidence
from roadwatch.operators.tracks import shared_id_tracks
from roadwatch.schema import POSITION_REPORT, REPORT_FIELDS
from tests.conftest import data_dir


def made_up(vids):
    """Vehicles that share ids on two roads: some drive side by side, some stop, and one has a faulty speed."""
    r, rows = random.Random(4), []
    for k in range(25):
        time, pos, speed, way = r.randrange(0, 900), r.randrange(0, 9000), r.choice([0, 40, 60, 95, 100]), r.randrange(2)
        step = r.choice([10, 30])
        for _ in range(20):
            spd = 10**15 if r.random() < 0.002 else speed + r.randrange(3)
            rows.append((time, r.choice(vids), spd, 0, 1, way, pos // 1609, pos))
            time, pos = time + step, pos + (1 - 2 * way) * int(step * speed / 2.237)
    rows += rows[:40] + [(None, 0, 95, 0, 1, 0, 1, 5), (5, 0, None, 0, 1, 0, 1, 5), (-61, 0, 95, 0, 1, 0, 1, 1700), (-62, 0, 9, 0, 1, 0, 1, 1650)]
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, POSITION_REPORT).repartition(3)


def given(spark, name):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir()}/{name}/vehicle_reports.parquet").select(*REPORT_FIELDS).collect()]


def plain_tracks(rows):
    taken = {}
    for time, vid, spd, xway, lane, way, seg, pos in rows:
        if vid == 0 and None not in (time, spd, xway, lane, way, seg, pos):
            key = (xway, way, time, pos)
            taken[key] = max(spd, taken.get(key, spd))
    onward, back = {}, {}
    by_road = {}
    for key in taken:
        by_road.setdefault(key[:2], []).append(key)
    for (_, way), keys in by_road.items():
        for a in keys:
            for b in keys:
                t, d = b[2] - a[2], (b[3] - a[3]) * (1 if way == 0 else -1)
                if 1 <= t <= 60 and d >= 0:
                    error = abs(d - t * (taken[a] + taken[b]) / 2 / 2.237)
                    if error <= 10 * t:
                        onward[a] = min(onward.get(a, (float("inf"),)), (error + 5 * t, t, b[3], b))
                        back[b] = min(back.get(b, (float("inf"),)), (error + 5 * t, t, a[3], a))
    before = {b: a for b, (*_, a) in back.items() if onward[a][3] == b}
    root = {}
    for key in sorted(taken, key=lambda k: k[2]):
        root[key] = root[before[key]] if key in before else key
    length = {}
    for key in taken:
        length[root[key]] = length.get(root[key], 0) + 1
    return sorted((*key, *root[key][2:], length[root[key]]) for key in taken)


def test_tracks_are_chains_of_mutual_best_matches(spark):
    rows = made_up([0, 0, 0, 7])
    expected = plain_tracks(rows)
    assert sorted(map(tuple, shared_id_tracks(table(spark, rows)).collect())) == expected
    assert max(x[-1] for x in expected) > 8
    assert shared_id_tracks(table(spark, rows), vid=99).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tracks_of_the_given_tables(spark, name):
    rows = given(spark, name)
    assert sorted(map(tuple, shared_id_tracks(table(spark, rows)).collect())) == plain_tracks(rows)


def plain_evidence(rows):
    valid = [r for r in rows if None not in r]
    by_vehicle = {}
    for r in valid:
        by_vehicle.setdefault((r[1], r[3], r[5]), []).append(r)
    found = []
    for time, vid, spd, xway, _, way, seg, pos in valid:
        if spd > 90:
            earlier = [(-r[0], abs(r[7] - pos)) for r in by_vehicle[(vid, xway, way)] if 1 <= time - r[0] <= 60]
            last = min(earlier, default=None)
            found.append((time, vid, xway, seg, way, spd, *((-last[0], last[1] / (time + last[0]) * 2.237) if last else (None, None))))
    return sorted(found, key=repr)


@pytest.mark.parametrize("name", ["made up", "sf0.001", "odd"])
def test_evidence_is_the_nearest_earlier_report(spark, name):
    rows = made_up([0, 0, 1, 2]) if name == "made up" else given(spark, name)
    found = speed_fine_evidence(table(spark, rows))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_evidence(rows)
