"""Reports over the whole generated tables, checked against exact or one-at-a-time versions.

Approximate reports are held to their stated error against exact counts made
with pandas.  Reports that do many things at once (every zone, every hourly
re-run, every feed file) are compared with the plain rule run once per zone,
per cutoff hour or per file.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadwatch.operators import revisions, traffic
from roadwatch.operators.sessions import avg_speed_fines, zone_avg_speed_fines, zone_compliance_summary
from roadwatch.plans import job
from roadwatch.sources import feed
from roadwatch.sources.tables import read_report_lines, read_reports, read_zones

from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
FINE_COLS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]


def _folder(name):
    return os.path.join(data_dir(), name)


def _pandas(name, table):
    return pd.read_parquet(os.path.join(_folder(name), f"{table}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_vehicles_within_five_percent(spark, folder):
    pdf = _pandas(folder, "vehicle_reports")
    pdf = pdf[pdf["xway"].notna()].copy()
    pdf["hour"] = pdf["time"] // 3600
    exact = pdf.groupby(["xway", "hour"])["vid"].nunique().to_dict()
    got = {(r.xway, r.hour): r.est_vehicles
           for r in traffic.approx_distinct_vehicles(read_reports(spark, _folder(folder))).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_speed_quantiles_within_rank_error(spark, folder):
    pdf = _pandas(folder, "vehicle_reports").dropna(
        subset=["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"])
    groups = {k: sorted(g["spd"].astype("int64")) for k, g in pdf.groupby(["xway", "dir", "seg"])}
    got = traffic.approx_speed_quantiles(read_reports(spark, _folder(folder))).collect()
    assert {(r.xway, r.dir, r.seg) for r in got} == set(groups)
    for r in got:
        speeds = groups[(r.xway, r.dir, r.seg)]
        n = len(speeds)
        assert r.n_reports == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(speeds) if s == v]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_reporters_meet_the_share_bounds(spark, folder):
    pdf = _pandas(folder, "vehicle_reports")
    n = len(pdf)
    counts = pdf.groupby("vid").size().to_dict()
    got = {r.vid: r.est_reports for r in traffic.approx_top_reporters(read_reports(spark, _folder(folder))).collect()}
    must = {v for v, c in counts.items() if c > 0.01 * n}
    assert must <= set(got)
    assert all(counts[v] > 0.005 * n for v in got)
    assert all(abs(est - counts[v]) <= 0.001 * n for v, est in got.items())
    assert 0 in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_fines_equal_the_rule_run_zone_by_zone(spark, folder):
    reports = read_reports(spark, _folder(folder))
    zones = read_zones(spark, _folder(folder))
    expected = []
    for z in zones.collect():
        r = reports
        if z.xway is not None:
            r = r.where(F.col("xway") == z.xway)
        if z.dir is not None:
            r = r.where(F.col("dir") == z.dir)
        fines = avg_speed_fines(r, limit=z.limit_mph, first_seg=z.first_seg, last_seg=z.last_seg)
        expected += [(z.zone_id, *t) for t in _rows(fines, FINE_COLS)]
    got = _rows(zone_avg_speed_fines(reports, zones), ["zone_id", *FINE_COLS])
    assert got == sorted(expected)
    summary = {r.zone_id: r for r in zone_compliance_summary(reports, zones).collect()}
    assert set(summary) == {z.zone_id for z in zones.collect()}
    for zid, r in summary.items():
        assert r.n_fines == sum(1 for e in expected if e[0] == zid)
        assert r.n_ramp <= r.n_sessions


@pytest.mark.parametrize("folder", FOLDERS)
def test_revisions_equal_reruns_hour_by_hour(spark, folder):
    reports = read_reports(spark, _folder(folder)).cache()
    last_arrived = reports.agg(F.max("arrived")).first()[0]
    got = _rows(revisions.avg_speed_fine_revisions(reports), ["run_hour", "change", *FINE_COLS])
    expected = []
    previous = []
    h = 0
    while True:
        h += 1
        cutoff = revisions.RUN_START + dt.timedelta(hours=h)
        current = _rows(avg_speed_fines(reports.where(F.col("arrived") < F.lit(cutoff))), FINE_COLS)
        expected += [(h, "added", *t) for t in _multiset_minus(current, previous)]
        expected += [(h, "withdrawn", *t) for t in _multiset_minus(previous, current)]
        previous = current
        if cutoff > last_arrived:
            break
    assert got == sorted(expected)
    assert previous == _rows(avg_speed_fines(reports), FINE_COLS)


def _multiset_minus(a, b):
    rest = list(b)
    out = []
    for x in a:
        if x in rest:
            rest.remove(x)
        else:
            out.append(x)
    return out


def test_per_file_job_equals_each_file_run_alone(spark):
    lines = read_report_lines(spark, _folder("sf0.001")).cache()
    got = sorted(job.traffic_fines_per_file(lines).collect(), key=repr)
    files = [r.source_file for r in lines.select("source_file").distinct().collect()]
    verdicts = {r.source_file: r for r in feed.file_ingest_summary(lines).collect()}
    expected = []
    for f in files:
        one = lines.where(F.col("source_file") == f)
        if not verdicts[f].accepted:
            expected.append((f, "failed", verdicts[f].first_bad_line))
            continue
        tagged = job.traffic_fines(feed.ingest_report_lines(one))
        expected += [(f, r.result, r.time1, r.time2, r.vid, r.xway, r.seg, r.dir, r.spd, r.pos, r.avg_spd)
                     for r in tagged.collect()]
    shaped = []
    for r in got:
        if r.result == "failed":
            shaped.append((r.source_file, "failed", r.bad_line))
        else:
            assert r.bad_line is None
            shaped.append((r.source_file, r.result, r.time1, r.time2, r.vid, r.xway, r.seg, r.dir, r.spd, r.pos,
                           r.avg_spd))
    assert sorted(shaped, key=repr) == sorted(expected, key=repr)
    assert any(s[1] == "failed" for s in shaped) and any(s[1] != "failed" for s in shaped)
