"""The three enforcement rules on hand-built cases."""

from roadwatch.operators.accidents import accidents, stop_window_endpoints
from roadwatch.operators.sessions import avg_speed_fines, session_speeds, zone_sessions
from roadwatch.operators.speed import speed_fines, speed_fines_deduplicated

from tests.conftest import csv_rows, reports_df, rows_of
from tests.fixtures import ACC_EXPECTED, ACC_INPUT, AVG_EXPECTED, AVG_INPUT, SPEED_EXPECTED, SPEED_INPUT


def test_speed_fines(spark):
    got = rows_of(speed_fines(reports_df(spark, SPEED_INPUT)))
    assert got == csv_rows(SPEED_EXPECTED, [int] * 6)


def test_speed_fines_ignore_reports_with_missing_fields(spark):
    df = reports_df(spark, "0,1,95,0,1,0,10,16100\n0,2,95,,1,0,10,16100\n0,3,,0,1,0,10,16100")
    assert [r.vid for r in speed_fines(df).collect()] == [1]


def test_speed_fines_deduplicated_fines_copies_once(spark):
    got = rows_of(speed_fines_deduplicated(reports_df(spark, SPEED_INPUT)))
    assert got == [(30, 1, 0, 11, 0, 91), (30, 2, 3, 7, 1, 120)]


def test_avg_speed_fines(spark):
    got = rows_of(avg_speed_fines(reports_df(spark, AVG_INPUT)))
    assert got == csv_rows(AVG_EXPECTED, [int] * 5 + [float])


def test_session_speeds_include_unfined_and_zero_duration(spark):
    rows = {(r.vid, r.time1): r for r in session_speeds(reports_df(spark, AVG_INPUT)).collect()}
    assert rows[(14, 0)].avg_spd is None and rows[(14, 0)].fined is False
    assert rows[(17, 0)].fined is False
    assert (12, 0) not in rows and (13, 0) not in rows
    fined = sorted((r.time1, r.time2, r.vid, r.xway, r.dir, r.avg_spd) for r in rows.values() if r.fined)
    assert fined == csv_rows(AVG_EXPECTED, [int] * 5 + [float])


def test_zone_sessions_keep_ramp_sessions(spark):
    s = {r.vid: r for r in zone_sessions(reports_df(spark, AVG_INPUT)).collect()}
    assert s[12].used_ramp and s[13].used_ramp and not s[10].used_ramp
    assert (s[10].time1, s[10].time2, s[10].n_reports) == (30, 150, 5)


def test_accidents(spark):
    got = rows_of(accidents(reports_df(spark, ACC_INPUT)))
    assert got == csv_rows(ACC_EXPECTED, [int] * 7)


def test_stop_window_endpoints_cover_every_window(spark):
    e = stop_window_endpoints(reports_df(spark, ACC_INPUT))
    # vid 30 has three stops at 0, 30, 60: windows starting -90 .. 60, none with a fourth.
    r30 = e.where("vid = 30").collect()
    assert sorted(r.window_start for r in r30) == [-90, -60, -30, 0, 30, 60]
    assert all(r.fourth_time is None and r.same_pos is None for r in r30)
    assert sorted(tuple(r) for r in e.where("same_pos").select(
        "first_time", "fourth_time", "vid", "first_xway", "first_seg", "first_dir", "first_pos").collect()
    ) == csv_rows(ACC_EXPECTED, [int] * 7)


def test_long_stop_gives_n_minus_three_alerts(spark):
    text = "\n".join(f"{30 * i},7,0,1,1,0,5,9000" for i in range(10))
    assert accidents(reports_df(spark, text)).count() == 7
