"""Accident detection on sliding windows of stopped reports, and what builds on it.

A window is [30k, 30k + 120) seconds for an integer k, so every stopped report
lies in four windows.  A window holding at least four stopped reports of one
vehicle raises an alert when its first and fourth reports, in report order,
share a position; reports two and three, and any after the fourth, do not
matter.  Only the first four rows of each (vehicle, window) are needed, so the
ranking is written as ``row_number() <= 4``: Spark then keeps at most four rows
per group in every partition before the exchange (a partial window group
limit), and a crowded group such as the shared default id never ships all of
its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import REPORT_ORDER, all_not_null, floor_div, report_order
from roadwatch.operators.scans import assign_blocks, running_count, with_previous
from roadwatch.operators.sessions import merged_intervals
from roadwatch.schema import REPORT_FIELDS

WINDOW_SIZE_S = 120
WINDOW_SLIDE_S = 30
STOP_REPORTS = 4

ACCIDENT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")


def stopped_reports(reports: DataFrame) -> DataFrame:
    """Valid reports of stopped vehicles (speed exactly 0)."""
    return reports.where(all_not_null(REPORT_FIELDS) & (F.col("spd") == 0))


def window_starts(size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S):
    """Starts of every sliding window holding ``time``: a multiple of ``slide_s`` in (time - size_s, time]."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    base = floor_div("time", slide_s) * slide_s
    return F.array(*[base - F.lit(slide_s * k) for k in range(size_s // slide_s)])


def stop_window_rows(
    reports: DataFrame, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S
) -> DataFrame:
    """Each stopped report once per window that holds it, with ``window_start``."""
    return stopped_reports(reports).withColumn(
        "window_start", F.explode(window_starts(size_s, slide_s))
    )


def stop_window_endpoints(
    reports: DataFrame,
    size_s: int = WINDOW_SIZE_S,
    slide_s: int = WINDOW_SLIDE_S,
    n_reports: int = STOP_REPORTS,
    keys: Sequence[str] = ("vid",),
) -> DataFrame:
    """First and ``n_reports``-th stopped report of every (vehicle, window) with a stopped report."""
    rows = stop_window_rows(reports, size_s, slide_s)
    w = Window.partitionBy(*keys, "window_start").orderBy(*REPORT_ORDER)
    ranked = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_reports)
    ends = ranked.groupBy(*keys, "window_start").agg(
        F.min(F.when(F.col("_rn") == 1, F.struct("time", "xway", "seg", "dir", "pos"))).alias("_first"),
        F.min(F.when(F.col("_rn") == n_reports, F.struct("time", "pos"))).alias("_nth"),
    )
    return ends.select(
        *keys,
        "window_start",
        F.col("_first.time").alias("first_time"),
        F.col("_first.xway").alias("first_xway"),
        F.col("_first.seg").alias("first_seg"),
        F.col("_first.dir").alias("first_dir"),
        F.col("_first.pos").alias("first_pos"),
        F.col("_nth.time").alias("fourth_time"),
        F.col("_nth.pos").alias("fourth_pos"),
        (F.col("_nth.pos") == F.col("_first.pos")).alias("same_pos"),
    )


def accidents(
    reports: DataFrame,
    size_s: int = WINDOW_SIZE_S,
    slide_s: int = WINDOW_SLIDE_S,
    n_reports: int = STOP_REPORTS,
    keys: Sequence[str] = ("vid",),
) -> DataFrame:
    """One alert per window whose first and fourth stopped reports share a position.

    Columns time1, time2, vid, xway, seg, dir, pos (preceded by any extra keys).
    Overlapping windows each emit, so identical alerts are kept.
    """
    e = stop_window_endpoints(reports, size_s, slide_s, n_reports, keys).where(F.col("same_pos"))
    extra = [k for k in keys if k != "vid"]
    return e.select(
        *extra,
        F.col("first_time").alias("time1"),
        F.col("fourth_time").alias("time2"),
        "vid",
        F.col("first_xway").alias("xway"),
        F.col("first_seg").alias("seg"),
        F.col("first_dir").alias("dir"),
        F.col("first_pos").alias("pos"),
    )


def distinct_accidents(reports: DataFrame, **kw) -> DataFrame:
    """Accident alerts with identical rows merged."""
    return accidents(reports, **kw).distinct()


def stop_windows(
    reports: DataFrame, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S
) -> DataFrame:
    """Every (vehicle, window) holding a stopped report, with the positions in report order.

    The position list is the output itself, so it grows with the number of
    stopped reports a vehicle id sends within one window.
    """
    rows = stop_window_rows(reports, size_s, slide_s)
    g = rows.groupBy("vid", "window_start").agg(
        F.count(F.lit(1)).alias("n_stopped"),
        F.array_sort(F.collect_list(report_order())).alias("_rows"),
    )
    return g.select(
        "vid",
        "window_start",
        (F.col("window_start") + F.lit(size_s)).alias("window_end"),
        "n_stopped",
        F.transform("_rows", lambda r: r["pos"]).alias("positions"),
    )


def accident_incidents(reports: DataFrame, gap_s: int = 30, **kw) -> DataFrame:
    """Merge overlapping alerts of one vehicle at one spot into incidents.

    An alert joins the current incident when it starts no later than ``gap_s``
    after the incident's latest end.
    """
    merges = {"start_time": F.min, "end_time": F.max, "n_alerts": F.sum}
    a = accidents(reports, **kw).withColumnsRenamed({"time1": "start_time", "time2": "end_time"}).withColumn("n_alerts", F.lit(1).cast("long"))
    spot = ("vid", "xway", "dir", "seg", "pos")
    return merged_intervals(a, spot, "start_time", "end_time", gap_s, merges).select(*spot, "start_time", "end_time", "n_alerts")


def incident_upstream(incidents: DataFrame, reach: int = 4) -> DataFrame:
    """One row per incident, upstream segment and minute it spans.

    Upstream of an incident are segments seg - reach .. seg in direction 0 and
    seg .. seg + reach in direction 1.  Columns i_vid, i_xway, i_dir, i_seg,
    i_pos, start_time, end_time, up_seg, up_minute.  An incident gives
    (reach + 1) rows per minute it lasts, so the expansion grows with the
    incidents, not with the reports.
    """
    return incidents.select(
        F.col("vid").alias("i_vid"), F.col("xway").alias("i_xway"), F.col("dir").alias("i_dir"),
        F.col("seg").alias("i_seg"), F.col("pos").alias("i_pos"), "start_time", "end_time",
        F.explode(
            F.when(F.col("dir") == 0, F.sequence(F.col("seg") - reach, F.col("seg")))
            .otherwise(F.sequence(F.col("seg"), F.col("seg") + reach))
        ).alias("up_seg"),
    ).withColumn(
        "up_minute", F.explode(F.sequence(floor_div("start_time", 60), floor_div("end_time", 60)))
    )


def accident_segment_warnings(reports: DataFrame, reach: int = 4, **kw) -> DataFrame:
    """Segment-minutes upstream of an active accident incident: where warnings would be sent.

    One row per (xway, dir, seg, minute) with at least one incident lasting
    into that minute within ``reach`` segments downstream: n_incidents counts
    those incidents, n_vehicles the distinct vehicles with a valid report in
    that segment and minute (0 when none), the ones a warning would reach.
    Both sides are aggregated before they meet, so the join pairs one row per
    segment-minute on each side.
    """
    up = incident_upstream(accident_incidents(reports, **kw), reach)
    warnings = up.groupBy(
        F.col("i_xway").alias("xway"), F.col("i_dir").alias("dir"),
        F.col("up_seg").alias("seg"), F.col("up_minute").alias("minute"),
    ).agg(F.count(F.lit(1)).alias("n_incidents"))
    traffic = (
        reports.where(all_not_null(REPORT_FIELDS))
        .groupBy("xway", "dir", "seg", floor_div("time", 60).alias("minute"))
        .agg(F.count_distinct("vid").alias("n_vehicles"))
    )
    keys = ["xway", "dir", "seg", "minute"]
    return warnings.join(traffic, keys, "left").select(
        *keys, "n_incidents", F.coalesce(F.col("n_vehicles"), F.lit(0)).alias("n_vehicles")
    )


def accident_passers(reports: DataFrame, reach: int = 4, **kw) -> DataFrame:
    """Vehicles that drove toward an incident while it lasted.

    Each incident is expanded to one row per upstream segment and minute it
    spans (:func:`incident_upstream`), and joined to the reports on
    (xway, dir, seg, minute): an equi-join whose keys spread a busy road over
    many tasks, with the exact time condition checked after the key match.
    A report falls in one minute, so it meets each incident at most once.
    """
    up = incident_upstream(accident_incidents(reports, **kw), reach)
    valid = (
        reports.where(all_not_null(REPORT_FIELDS))
        .select("time", "vid", "xway", "dir", "seg")
        .withColumn("minute", floor_div("time", 60))
    )
    cond = (
        (valid["xway"] == up["i_xway"]) & (valid["dir"] == up["i_dir"]) & (valid["seg"] == up["up_seg"])
        & (valid["minute"] == up["up_minute"])
        & (valid["vid"] != up["i_vid"])
        & valid["time"].between(up["start_time"], up["end_time"])
    )
    j = up.join(valid, cond, "inner")
    g = j.groupBy("i_vid", "i_xway", "i_dir", "i_seg", "i_pos", "start_time", "vid").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return g.select(
        F.col("i_vid").alias("vid"), F.col("i_xway").alias("xway"), F.col("i_dir").alias("dir"),
        F.col("i_seg").alias("seg"), F.col("i_pos").alias("pos"), "start_time",
        F.col("vid").alias("other_vid"), "n_reports", "first_time", "last_time",
    )


# Total order of a vehicle's reports for run detection: report order, then speed and lane.
RUN_ORDER = ("time", "pos", "xway", "dir", "seg", "spd", "lane")


def consecutive_stop_alerts(
    reports: DataFrame, min_reports: int = STOP_REPORTS, rows_per_block: int | None = None
) -> DataFrame:
    """Runs of at least ``min_reports`` consecutive reports stopped at one position.

    Consecutive means adjacent in the vehicle's report order over all its
    reports, so a moving report ends a run.  The previous report and the run
    number come from the blocked scans, which split a hot vehicle id.
    """
    valid = reports.where(all_not_null(REPORT_FIELDS)).select(*REPORT_FIELDS)
    blocked = assign_blocks(valid, ["vid"], "time", rows_per_block)
    prev = with_previous(blocked, ["vid"], RUN_ORDER, ["spd", "xway", "dir", "pos"])
    stopped = F.col("spd") == 0
    continues = (
        (F.col("prev_spd") == 0) & (F.col("prev_xway") == F.col("xway"))
        & (F.col("prev_dir") == F.col("dir")) & (F.col("prev_pos") == F.col("pos"))
    )
    starts = stopped & ~F.coalesce(continues, F.lit(False))
    numbered = running_count(prev, ["vid"], RUN_ORDER, starts, "_run")
    runs = numbered.where(stopped).groupBy("vid", "_run").agg(
        F.min(F.struct(*RUN_ORDER)).alias("_first"),
        F.max("time").alias("time2"),
        F.count(F.lit(1)).alias("n_reports"),
    )
    return runs.where(F.col("n_reports") >= min_reports).select(
        "vid",
        F.col("_first.time").alias("time1"),
        "time2",
        F.col("_first.xway").alias("xway"),
        F.col("_first.dir").alias("dir"),
        F.col("_first.pos").alias("pos"),
        F.col("_first.seg").alias("seg"),
        "n_reports",
    )
