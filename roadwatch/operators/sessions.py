"""Average-speed control and trips: per-vehicle sessions.

A session is a run of one vehicle's reports in which no two consecutive
reports are more than ``gap_s`` seconds apart (exactly the gap still joins).
A transponder id shared by many vehicles (vid 0) can hold a large part of all
reports, so sessions are found in two steps: first within blocks of time, which
spread over tasks, and then by stitching the few resulting fragments of each
vehicle at the block borders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import (
    MPS_TO_MPH,
    all_not_null,
    average_speed,
    event_time,
    floor_div,
    report_order,
)
from roadwatch.schema import REPORT_FIELDS

ZONE_FIRST_SEG = 52
ZONE_LAST_SEG = 56
SESSION_GAP_S = 60
RAMP_LANES = (0, 4)
AVG_SPEED_LIMIT_MPH = 60.0

AVG_SPEED_FINE_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_spd")


# Seconds of a block in which the fragments of sessions are found.
SESSION_BLOCK_S = 3600

# What a session holds: for each column, its aggregate over reports and the function that merges two parts of a session.
Measures = Mapping[str, tuple[Column, Callable[[str], Column]]]


def merged_intervals(
    parts: DataFrame, keys: Sequence[str], first: str, last: str, gap_s: int, merges: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Merge rows of equal ``keys`` whose intervals [first, last] are at most ``gap_s`` apart, directly or through others.

    ``merges`` names the columns of the result and how each is merged.  The
    rows are sorted per key, so there should be few of them for any key.
    """
    order = Window.partitionBy(*keys).orderBy(first, last)
    reached = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # A difference beyond 64 bits is null, and surely a gap.
    starts = F.coalesce(F.try_subtract(F.col(first), reached) > gap_s, F.lit(True)).cast("long")
    numbered = parts.withColumn("_starts", starts).withColumn("_number", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(*[merge(c).alias(c) for c, merge in merges.items()]).drop("_number")


def session_summary(
    df: DataFrame,
    keys: Sequence[str],
    gap_s: int,
    measures: Measures,
    watermark_delay: str | None = None,
    block_s: int = SESSION_BLOCK_S,
) -> DataFrame:
    """The ``measures`` of every session of ``gap_s`` seconds, per ``keys``.

    ``df`` needs a ``time`` column in seconds.  With ``watermark_delay`` the
    sessions are those of a stream, whose state Spark keeps per key; the event
    time then gets a watermark.
    """
    aggs = [column.alias(name) for name, (column, _) in measures.items()]
    if watermark_delay is not None:
        d = df.withColumn("_ts", event_time("time")).withWatermark("_ts", watermark_delay)
        return d.groupBy(*keys, F.session_window("_ts", f"{gap_s} seconds").alias("_session")).agg(*aggs).drop("_session")
    # Within a block the time since its start will do, so no report time is too large for a timestamp.
    d = df.withColumn("_block", floor_div("time", block_s)).withColumn("_ts", F.timestamp_seconds(F.pmod(F.col("time"), F.lit(block_s))))
    fragments = d.groupBy(*keys, "_block", F.session_window("_ts", f"{gap_s} seconds").alias("_session")).agg(
        *aggs, F.min("time").alias("_from"), F.max("time").alias("_to")
    )
    return merged_intervals(fragments, keys, "_from", "_to", gap_s, {name: merge for name, (_, merge) in measures.items()})


def _filtered(df: DataFrame, cond: Column, passthrough: str | None) -> DataFrame:
    """Apply ``cond``; rows flagged by ``passthrough`` bypass it (they only move event time)."""
    if passthrough is None:
        return df.where(cond)
    return df.where(F.col(passthrough) | cond)


def _drop_flagged(df: DataFrame, passthrough: str | None) -> DataFrame:
    if passthrough is None:
        return df
    return df.where(~F.col(passthrough)).drop(passthrough)


def zone_reports(
    reports: DataFrame, first_seg: int = ZONE_FIRST_SEG, last_seg: int = ZONE_LAST_SEG
) -> DataFrame:
    """Valid reports inside the zone's segments; nothing else affects a zone session."""
    return reports.where(all_not_null(REPORT_FIELDS) & F.col("seg").between(first_seg, last_seg))


def _visit_measures(ramp_lanes: Sequence[int], passthrough: str | None) -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """What average-speed control needs to know of a visit."""
    measures = {
        "time1": (F.min("time"), F.min),
        "time2": (F.max("time"), F.max),
        "min_pos": (F.min("pos"), F.min),
        "max_pos": (F.max("pos"), F.max),
        "_last": (F.max(report_order()), F.max),
        "used_ramp": (F.coalesce(F.bool_or(F.col("lane").isin(*ramp_lanes)), F.lit(False)), F.bool_or),
        "n_reports": (F.count(F.lit(1)), F.sum),
    }
    if passthrough is not None:
        measures[passthrough] = (F.max(passthrough), F.max)
    return measures


def zone_session_summary(
    reports: DataFrame,
    keys: Sequence[str] = ("vid",),
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    ramp_lanes: Sequence[int] = RAMP_LANES,
    watermark_delay: str | None = None,
    passthrough: str | None = None,
    block_s: int = SESSION_BLOCK_S,
) -> DataFrame:
    """All zone sessions with every measure the zone rules need.

    Columns: keys, time1, time2, min_pos, max_pos, xway, dir (of the last report
    in report order), used_ramp, n_reports, reached_first, reached_last.
    """
    cond = all_not_null(REPORT_FIELDS) & F.col("seg").between(first_seg, last_seg)
    zone = _filtered(reports, cond, passthrough)
    measures = _visit_measures(ramp_lanes, passthrough) | {
        "reached_first": (F.coalesce(F.bool_or(F.col("seg") == first_seg), F.lit(False)), F.bool_or),
        "reached_last": (F.coalesce(F.bool_or(F.col("seg") == last_seg), F.lit(False)), F.bool_or),
    }
    s = session_summary(zone, keys, gap_s, measures, watermark_delay, block_s)
    s = _drop_flagged(s, passthrough)
    return s.select(
        *keys, "time1", "time2", "min_pos", "max_pos",
        F.col("_last.xway").alias("xway"), F.col("_last.dir").alias("dir"),
        "used_ramp", "n_reports", "reached_first", "reached_last",
    )


def zone_sessions(reports: DataFrame, **kw) -> DataFrame:
    """Every vehicle session in the zone, ramp sessions included, before any speed test."""
    return zone_session_summary(reports, **kw).select(
        "vid", "time1", "time2", "min_pos", "max_pos", "xway", "dir", "used_ramp", "n_reports"
    )


def with_session_speed(sessions: DataFrame, to_mph: float = MPS_TO_MPH) -> DataFrame:
    """Add ``avg_spd`` from a session's position and time bounds."""
    return sessions.withColumn(
        "avg_spd",
        average_speed(F.col("min_pos"), F.col("max_pos"), F.col("time1"), F.col("time2"), to_mph),
    )


def session_speeds(reports: DataFrame, limit: float = AVG_SPEED_LIMIT_MPH, **kw) -> DataFrame:
    """Average speed of every ramp-free zone session, fined or not."""
    s = with_session_speed(zone_session_summary(reports, **kw).where(~F.col("used_ramp")))
    return s.select(
        "time1", "time2", "vid", "xway", "dir", "avg_spd",
        F.coalesce(F.col("avg_spd") > F.lit(limit), F.lit(False)).alias("fined"),
    )


def avg_speed_fine_rows(
    sessions: DataFrame, limit: float | Column = AVG_SPEED_LIMIT_MPH, keys: Sequence[str] = ("vid",)
) -> DataFrame:
    """Fines from zone session summaries: ramp-free sessions averaging above ``limit``."""
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    s = with_session_speed(sessions.where(~F.col("used_ramp")))
    extra = [k for k in keys if k != "vid"]
    return s.where(F.col("avg_spd") > lim).select(*extra, *AVG_SPEED_FINE_COLUMNS)


def avg_speed_fines(
    reports: DataFrame,
    limit: float = AVG_SPEED_LIMIT_MPH,
    keys: Sequence[str] = ("vid",),
    **kw,
) -> DataFrame:
    """One fine per ramp-free zone session whose average speed exceeds ``limit``.

    Columns time1, time2, vid, xway, dir, avg_spd (preceded by any extra keys).
    Covering the whole zone is not required; see
    :func:`avg_speed_fines_full_traversal` for that stricter rule.
    """
    return avg_speed_fine_rows(zone_session_summary(reports, keys=keys, **kw), limit, keys)


def avg_speed_fines_full_traversal(
    reports: DataFrame, limit: float = AVG_SPEED_LIMIT_MPH, **kw
) -> DataFrame:
    """Average-speed fines only for sessions that reach the zone's first and last segment."""
    s = zone_session_summary(reports, **kw).where(F.col("reached_first") & F.col("reached_last"))
    return avg_speed_fine_rows(s, limit)


def zone_segments(zones: DataFrame) -> DataFrame:
    """One row per enforcement zone and segment it covers."""
    return zones.select(
        "zone_id", "name", "limit_mph",
        F.col("xway").alias("zone_xway"), F.col("dir").alias("zone_dir"),
        F.explode(F.sequence(F.col("first_seg"), F.col("last_seg"))).alias("zone_seg"),
    )


# Zone-segment rows up to which the zone side is broadcast (a few MB); beyond
# it the join is shuffled on the segment key instead.
MAX_BROADCAST_ZONE_SEGMENTS = 100_000


def zone_table_reports(reports: DataFrame, zones: DataFrame, passthrough: str | None = None) -> DataFrame:
    """Valid reports paired with every zone they fall in (zones may overlap).

    An equi-join on the segment.  The zone table is a configuration dimension,
    usually a few zones of at most a hundred segments each; its segment rows
    are counted first (a tiny job over the zone table alone) and broadcast
    when they are few, so the report side is joined without a shuffle.  A
    larger zone table is joined by shuffling both sides on the segment key,
    with adaptive execution splitting any hot segment.  Rows flagged by
    ``passthrough`` pair once with every zone through a key of their own;
    they only move event time.
    """
    segs = zone_segments(zones).drop("name").withColumn("_marker", F.lit(False))
    if passthrough is not None:
        per_zone = zones.select(
            "zone_id", "limit_mph", F.lit(None).cast("int").alias("zone_xway"),
            F.lit(None).cast("int").alias("zone_dir"), F.lit(0).alias("zone_seg"), F.lit(True).alias("_marker"),
        )
        segs = segs.unionByName(per_zone)
    if segs.count() <= MAX_BROADCAST_ZONE_SEGMENTS:
        segs = F.broadcast(segs)
    valid = _filtered(reports, all_not_null(REPORT_FIELDS), passthrough)
    is_marker = F.col(passthrough) if passthrough is not None else F.lit(False)
    valid = valid.withColumn("_marker", is_marker).withColumn(
        "_seg_key", F.when(F.col("_marker"), F.lit(0)).otherwise(F.col("seg"))
    )
    cond = (
        (valid["_seg_key"] == segs["zone_seg"])
        & (valid["_marker"] == segs["_marker"])
        & (
            valid["_marker"]
            | (
                (segs["zone_xway"].isNull() | (segs["zone_xway"] == valid["xway"]))
                & (segs["zone_dir"].isNull() | (segs["zone_dir"] == valid["dir"]))
            )
        )
    )
    return valid.join(segs, cond, "inner").drop("zone_seg", "zone_xway", "zone_dir", "_marker", "_seg_key")


def zone_table_sessions(
    reports: DataFrame, zones: DataFrame, gap_s: int = SESSION_GAP_S,
    ramp_lanes: Sequence[int] = RAMP_LANES, watermark_delay: str | None = None,
    passthrough: str | None = None,
) -> DataFrame:
    """Sessions per zone and vehicle, each zone on its own reports."""
    paired = zone_table_reports(reports, zones, passthrough)
    s = session_summary(paired, ("zone_id", "limit_mph", "vid"), gap_s, _visit_measures(ramp_lanes, passthrough), watermark_delay)
    s = _drop_flagged(s, passthrough)
    return s.select(
        "zone_id", "limit_mph", "vid", "time1", "time2", "min_pos", "max_pos",
        F.col("_last.xway").alias("xway"), F.col("_last.dir").alias("dir"), "used_ramp", "n_reports",
    )


def zone_avg_speed_fines(reports: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Average-speed control for every zone with its own segments, roads and limit."""
    s = zone_table_sessions(reports, zones, **kw)
    return avg_speed_fine_rows(s, F.col("limit_mph"), keys=("zone_id", "vid"))


def zone_compliance_summary(reports: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Per zone: sessions measured, sessions voided by ramp use, fines, and the fine rate.

    Zones without sessions are kept with zeros; the zone table is the small side.
    """
    s = with_session_speed(zone_table_sessions(reports, zones, **kw))
    fined = (~F.col("used_ramp")) & (F.col("avg_spd") > F.col("limit_mph"))
    per_zone = s.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("used_ramp"), 1)).alias("n_ramp"),
        F.count(F.when(fined, 1)).alias("n_fines"),
    )
    z = zones.select("zone_id", "name", "limit_mph")
    out = z.join(per_zone, "zone_id", "left").na.fill(0, ["n_sessions", "n_ramp", "n_fines"])
    measured = F.col("n_sessions") - F.col("n_ramp")
    return out.select(
        "zone_id", "name", "limit_mph", "n_sessions", "n_ramp", "n_fines",
        F.when(measured != 0, F.col("n_fines") / measured.cast("double")).alias("fine_rate"),
    )


def vehicle_trips(reports: DataFrame, gap_s: int = SESSION_GAP_S, block_s: int = SESSION_BLOCK_S) -> DataFrame:
    """Cut each vehicle's valid reports into trips at silences longer than ``gap_s``."""
    valid = reports.where(all_not_null(REPORT_FIELDS))
    measures = {
        "time1": (F.min("time"), F.min),
        "time2": (F.max("time"), F.max),
        "n_reports": (F.count(F.lit(1)), F.sum),
        "_first": (F.min(report_order()), F.min),
        "_last": (F.max(report_order()), F.max),
        "max_spd": (F.max("spd"), F.max),
    }
    t = session_summary(valid, ("vid",), gap_s, measures, block_s=block_s)
    return t.select(
        "vid", "time1", "time2", "n_reports",
        F.col("_first.xway").alias("first_xway"), F.col("_first.dir").alias("first_dir"),
        F.col("_first.seg").alias("first_seg"), F.col("_first.pos").alias("first_pos"),
        F.col("_last.seg").alias("last_seg"), F.col("_last.pos").alias("last_pos"),
        "max_spd",
    )


def vehicle_segment_travel_times(reports: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per vehicle visit to a road segment, with entry, exit and time spent.

    A visit is a session of a vehicle's valid reports on one (xway, dir, seg)
    with no silence over ``gap_s`` seconds; leaving the segment and coming
    back after a longer silence starts a new visit.  travel_s is the time from
    the first to the last report of the visit, so a visit seen once has 0.
    Grouping by the segment as well as the vehicle spreads a shared id over
    every segment it reports from.
    """
    valid = reports.where(all_not_null(REPORT_FIELDS))
    measures = {
        "entry_time": (F.min("time"), F.min),
        "exit_time": (F.max("time"), F.max),
        "n_reports": (F.count(F.lit(1)), F.sum),
    }
    v = session_summary(valid, ("vid", "xway", "dir", "seg"), gap_s, measures)
    return v.select(
        "vid", "xway", "dir", "seg", "entry_time", "exit_time", "n_reports",
        (F.col("exit_time") - F.col("entry_time")).alias("travel_s"),
    )
