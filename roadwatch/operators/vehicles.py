"""Per-vehicle views: last known position and the day summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.registry import fine_counts_per_vehicle
from roadwatch.operators.sessions import vehicle_trips
from roadwatch.sources.tables import valid_reports

# Order that decides which report is a vehicle's latest: time, then location, lane and speed.
LAST_POSITION_ORDER = ("time", "pos", "xway", "dir", "seg", "lane", "spd")


def vehicle_last_position(reports: DataFrame) -> DataFrame:
    """Each vehicle's greatest valid report in (time, pos, xway, dir, seg, lane, spd) order."""
    g = valid_reports(reports).groupBy("vid").agg(F.max(F.struct(*LAST_POSITION_ORDER)).alias("_l"))
    return g.select("vid", *[F.col("_l")[c].alias(c) for c in ("time", "xway", "dir", "seg", "pos", "lane", "spd")])


def vehicle_day_summary(reports: DataFrame) -> DataFrame:
    """One line per vehicle: activity, trips, top speed and every kind of fine or alert."""
    act = valid_reports(reports).groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("spd").alias("max_spd"),
    )
    trips = vehicle_trips(reports).groupBy("vid").agg(F.count(F.lit(1)).alias("n_trips"))
    fines = fine_counts_per_vehicle(reports).drop("max_spd")
    j = act.join(trips, "vid", "left").join(fines, "vid", "left")
    return j.select(
        "vid", "n_reports", "first_time", "last_time", "max_spd",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_trips", "n_speed_fines", "n_avg_speed_fines", "n_accidents")],
    )
