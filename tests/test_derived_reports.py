"""Reports built on the three rules, each checked against a brute-force Python version.

The input is a small made-up report table with awkward rows: long and
repeated stops, a vehicle creeping between positions, resent reports, null
fields, a shared transponder id (vid 0) and fines on both sides of an hour.
The base rules are checked elsewhere against their SQL statements; here
their rows are taken as given, and what is built on them is recomputed in
plain Python.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from roadwatch.operators import accidents as acc
from roadwatch.operators import enforcement, registry, vehicles
from roadwatch.operators.sessions import avg_speed_fines, vehicle_segment_travel_times, vehicle_trips
from roadwatch.operators.speed import speed_fines
from roadwatch.plans import job
from roadwatch.schema import POSITION_REPORT

from tests.conftest import RUN_DAY

FIELDS = [f.name for f in POSITION_REPORT.fields]


def _made_up_reports():
    """(time, vid, spd, xway, lane, dir, seg, pos) rows; None is a missing field."""
    rows = []
    # vid 1: a ten-report stop (seven overlapping alerts), then a second stop further on.
    rows += [(30 * i, 1, 0, 0, 1, 0, 3, 5000) for i in range(10)]
    rows += [(600 + 30 * i, 1, 0, 0, 1, 0, 3, 6000) for i in range(5)]
    # vid 2: a five-report stop with one report sent twice.
    rows += [(30 * i, 2, 0, 1, 2, 1, 7, 40000) for i in range(5)] + [(60, 2, 0, 1, 2, 1, 7, 40000)]
    # vid 3: creeps from one position to the next, four stops at each.
    rows += [(30 * i, 3, 0, 0, 1, 0, 10, 100 + (i >= 4)) for i in range(8)]
    # vid 4: a stop whose third report lost its position.
    rows += [(30 * i, 4, 0, 0, 1, 0, 11, 300 if i != 2 else None) for i in range(6)]
    # vid 5: speeding on both sides of the first hour, once resent.
    rows += [(3590, 5, 95, 1, 2, 0, 20, 100000), (3620, 5, 99, 1, 2, 0, 21, 101000), (3620, 5, 99, 1, 2, 0, 21, 101000)]
    # vid 6: fast through the average-speed zone.
    rows += [(30 * i, 6, 80, 0, 1, 0, 52 + i, (52 + i) * 5280 + 1500 * i) for i in range(5)]
    # vid 7: four stopped reports far apart: consecutive, but never four in one window.
    rows += [(200 * i, 7, 0, 2, 1, 0, 30, 7777) for i in range(4)]
    # vid 8: stopped, one moving report, stopped again.
    rows += [(30 * i, 8, 0 if i != 3 else 10, 2, 1, 1, 31, 8888) for i in range(8)]
    # vid 0: a shared default id, reporting from two places; one stop upstream of vid 1.
    rows += [(30 * i, 0, 0, 0, 1, 0, 2, 1234) for i in range(6)]
    rows += [(30 * i + 15, 0, 40, 3, 1, 1, 50, 500 * i) for i in range(6)]
    # vid 9: passes vid 1's stop upstream while it lasts; vid 10 is downstream.
    rows += [(60 + 30 * i, 9, 50, 0, 1, 0, 0 + i, 1000 * i) for i in range(4)]
    rows += [(90, 10, 50, 0, 1, 0, 4, 6500)]
    # Rows missing fields that must not count anywhere.
    rows += [(90, 11, None, 0, 1, 0, 3, 5000), (None, 12, 0, 0, 1, 0, 3, 5000)]
    return rows


@pytest.fixture(scope="module")
def reports(spark):
    rows = [(*r, RUN_DAY + dt.timedelta(seconds=i)) for i, r in enumerate(_made_up_reports())]
    schema = T.StructType([*POSITION_REPORT.fields, T.StructField("arrived", T.TimestampType())])
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def registry_table(spark):
    # Made-up registry rows: padded and mixed-case classes, a null class, a null fleet.
    rows = [
        (1, "ab 12-cd", " Truck ", 3, dt.datetime(2020, 1, 1), "Fleet A"),
        (2, "XY-1", "truck", 2, dt.datetime(2021, 1, 1), "Fleet A"),
        (5, "zz  9", "Car", 2, dt.datetime(2022, 1, 1), None),
        (6, "q-7", None, 2, dt.datetime(2022, 1, 1), "Fleet B"),
        (42, "never-seen", "van", 2, dt.datetime(2022, 1, 1), "Fleet B"),
    ]
    schema = "vid bigint, plate string, vehicle_class string, axles int, registered_at timestamp, fleet string"
    return spark.createDataFrame(rows, schema)


def _tuples(df, cols=None):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def _valid(rows):
    return [r for r in rows if None not in r]


def test_distinct_accidents_are_the_set_of_alerts(reports):
    alerts = _tuples(acc.accidents(reports))
    assert len(alerts) > len(set(alerts))
    assert _tuples(acc.distinct_accidents(reports), acc.accidents(reports).columns) == sorted(set(alerts))


def _incidents_by_hand(alerts, gap):
    groups = defaultdict(list)
    for a in alerts:
        groups[(a["vid"], a["xway"], a["dir"], a["seg"], a["pos"])].append((a["time1"], a["time2"]))
    out = []
    for key, spans in groups.items():
        spans.sort()
        start, end, n = spans[0][0], spans[0][1], 1
        for t1, t2 in spans[1:]:
            if t1 <= end + gap:
                end, n = max(end, t2), n + 1
            else:
                out.append((*key, start, end, n))
                start, end, n = t1, t2, 1
        out.append((*key, start, end, n))
    return sorted(out)


def test_accident_incidents_merge_overlapping_alerts(reports):
    alerts = [r.asDict() for r in acc.accidents(reports).collect()]
    got = _tuples(acc.accident_incidents(reports),
                  ["vid", "xway", "dir", "seg", "pos", "start_time", "end_time", "n_alerts"])
    assert got == _incidents_by_hand(alerts, 30)
    # vid 3 creeps: each position is its own incident.
    assert {r[4] for r in got if r[0] == 3} <= {100, 101}


def test_accident_passers_are_upstream_reports_during_the_incident(reports):
    incidents = [r.asDict() for r in acc.accident_incidents(reports).collect()]
    valid = _valid(_made_up_reports())
    counts = {}
    for inc in incidents:
        lo, hi = (inc["seg"] - 4, inc["seg"]) if inc["dir"] == 0 else (inc["seg"], inc["seg"] + 4)
        for (t, vid, spd, xway, lane, d, seg, pos) in valid:
            if (vid != inc["vid"] and xway == inc["xway"] and d == inc["dir"] and lo <= seg <= hi
                    and inc["start_time"] <= t <= inc["end_time"]):
                k = (inc["vid"], inc["xway"], inc["dir"], inc["seg"], inc["pos"], inc["start_time"], vid)
                n, first, last = counts.get(k, (0, t, t))
                counts[k] = (n + 1, min(first, t), max(last, t))
    expected = sorted((*k, *v) for k, v in counts.items())
    got = _tuples(acc.accident_passers(reports), [
        "vid", "xway", "dir", "seg", "pos", "start_time", "other_vid", "n_reports", "first_time", "last_time"])
    assert got == expected
    assert any(r[6] == 9 for r in got) and not any(r[6] == 10 for r in got)


def _stop_runs_by_hand(rows, min_reports=4):
    per_vid = defaultdict(list)
    for r in _valid(rows):
        per_vid[r[1]].append(r)
    out = []
    for vid, rs in per_vid.items():
        # time, pos, xway, dir, seg, spd, lane
        rs.sort(key=lambda r: (r[0], r[7], r[3], r[5], r[6], r[2], r[4]))
        run = []
        for r in rs + [None]:
            if r is not None and r[2] == 0 and run and (r[3], r[5], r[7]) == (run[0][3], run[0][5], run[0][7]):
                run.append(r)
                continue
            if len(run) >= min_reports:
                first = run[0]
                out.append((vid, first[0], run[-1][0], first[3], first[5], first[7], first[6], len(run)))
            run = [r] if r is not None and r[2] == 0 else []
    return sorted(out)


def test_consecutive_stop_alerts_find_runs_of_stopped_reports(reports):
    got = _tuples(acc.consecutive_stop_alerts(reports),
                  ["vid", "time1", "time2", "xway", "dir", "pos", "seg", "n_reports"])
    assert got == _stop_runs_by_hand(_made_up_reports())
    assert any(r[0] == 7 for r in got)


def test_consecutive_stop_alerts_with_tiny_blocks(reports):
    got = _tuples(acc.consecutive_stop_alerts(reports, rows_per_block=2),
                  ["vid", "time1", "time2", "xway", "dir", "pos", "seg", "n_reports"])
    assert got == _stop_runs_by_hand(_made_up_reports())


def test_hourly_enforcement_summary_counts_each_result(reports):
    counts = defaultdict(lambda: [0, 0, 0])
    for r in speed_fines(reports).collect():
        counts[(r.xway, r.time // 3600)][0] += 1
    for r in avg_speed_fines(reports).collect():
        counts[(r.xway, r.time1 // 3600)][1] += 1
    for r in acc.accidents(reports).collect():
        counts[(r.xway, r.time1 // 3600)][2] += 1
    expected = sorted((*k, *v) for k, v in counts.items())
    got = _tuples(enforcement.hourly_counts(job.traffic_fines(reports)),
                  ["xway", "hour", "n_speed_fines", "n_avg_speed_fines", "n_accidents"])
    assert got == expected
    # Expressway 1: one fine and vid 2's four alerts in hour 0, the resent fine twice in hour 1.
    assert (1, 0, 1, 0, 4) in got and (1, 1, 2, 0, 0) in got


def _class_of(reg, vid):
    if vid not in reg:
        return "unregistered"
    c = reg[vid]["vehicle_class"]
    return "unknown" if c is None else c.strip().lower()


def test_fines_by_vehicle_class(reports, registry_table):
    reg = {r.vid: r.asDict() for r in registry_table.collect()}
    counts = defaultdict(lambda: [0, 0, 0, set()])
    for i, df in enumerate([speed_fines(reports), avg_speed_fines(reports), acc.accidents(reports)]):
        for r in df.collect():
            c = counts[_class_of(reg, r.vid)]
            c[i] += 1
            c[3].add(r.vid)
    expected = sorted((k, a, b, c, len(v)) for k, (a, b, c, v) in counts.items())
    got = _tuples(registry.fines_by_vehicle_class(reports, registry_table),
                  ["vehicle_class", "n_speed_fines", "n_avg_speed_fines", "n_accidents", "n_vehicles"])
    assert got == expected
    assert {"truck", "unregistered"} <= {r[0] for r in got}


def test_fleet_fine_summary(reports, registry_table):
    reg = [r.asDict() for r in registry_table.collect()]
    sf = [r.asDict() for r in speed_fines(reports).collect()]
    af = [r.asDict() for r in avg_speed_fines(reports).collect()]
    expected = []
    for fleet in sorted({r["fleet"] for r in reg if r["fleet"] is not None}):
        vids = {r["vid"] for r in reg if r["fleet"] == fleet}
        s = [f for f in sf if f["vid"] in vids]
        a = [f for f in af if f["vid"] in vids]
        fined = {f["vid"] for f in s + a}
        expected.append((fleet, len(vids), len(fined), len(s), len(a), max((f["spd"] for f in s), default=None)))
    got = _tuples(registry.fleet_fine_summary(reports, registry_table),
                  ["fleet", "n_vehicles", "n_fined", "n_speed_fines", "n_avg_speed_fines", "max_spd"])
    assert got == sorted(expected)


def test_vehicle_day_summary(reports):
    valid = _valid(_made_up_reports())
    per = {}
    for t, vid, spd, *_ in valid:
        n, lo, hi, top = per.get(vid, (0, t, t, spd))
        per[vid] = (n + 1, min(lo, t), max(hi, t), max(top, spd))
    trips = Counter(r.vid for r in vehicle_trips(reports).collect())
    sf = Counter(r.vid for r in speed_fines(reports).collect())
    af = Counter(r.vid for r in avg_speed_fines(reports).collect())
    ac = Counter(r.vid for r in acc.accidents(reports).collect())
    expected = sorted((v, *per[v], trips[v], sf[v], af[v], ac[v]) for v in per)
    got = _tuples(vehicles.vehicle_day_summary(reports), [
        "vid", "n_reports", "first_time", "last_time", "max_spd", "n_trips",
        "n_speed_fines", "n_avg_speed_fines", "n_accidents"])
    assert got == expected
    assert 11 not in {r[0] for r in got} and 12 not in {r[0] for r in got}


def test_accident_segment_warnings(reports):
    incidents = [r.asDict() for r in acc.accident_incidents(reports).collect()]
    valid = _valid(_made_up_reports())
    n_incidents = Counter()
    for inc in incidents:
        segs = range(inc["seg"] - 4, inc["seg"] + 1) if inc["dir"] == 0 else range(inc["seg"], inc["seg"] + 5)
        for seg in segs:
            for minute in range(inc["start_time"] // 60, inc["end_time"] // 60 + 1):
                n_incidents[(inc["xway"], inc["dir"], seg, minute)] += 1
    vehicles = defaultdict(set)
    for (t, vid, spd, xway, lane, d, seg, pos) in valid:
        vehicles[(xway, d, seg, t // 60)].add(vid)
    expected = sorted((*k, n, len(vehicles[k])) for k, n in n_incidents.items())
    got = _tuples(acc.accident_segment_warnings(reports),
                  ["xway", "dir", "seg", "minute", "n_incidents", "n_vehicles"])
    assert got == expected
    # vid 9 drives upstream of vid 1's stop in its first minutes.
    assert any(r[:4] == (0, 0, 0, 1) and r[5] >= 1 for r in got)


def _visits_by_hand(rows, gap=60):
    per_key = defaultdict(list)
    for (t, vid, spd, xway, lane, d, seg, pos) in _valid(rows):
        per_key[(vid, xway, d, seg)].append(t)
    out = []
    for key, times in per_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((*key, start, prev, n, prev - start))
                start, n = t, 0
            prev = t
            n += 1
        out.append((*key, start, prev, n, prev - start))
    return sorted(out)


def test_vehicle_segment_travel_times(reports):
    got = _tuples(vehicle_segment_travel_times(reports), [
        "vid", "xway", "dir", "seg", "entry_time", "exit_time", "n_reports", "travel_s"])
    assert got == _visits_by_hand(_made_up_reports())
    # vid 7's four reports 200 s apart on one segment are four visits.
    assert sum(1 for r in got if r[0] == 7) == 4
