"""Journeys: drive times along whole expressways, and published flows of trips between road stretches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import floor_div
from roadwatch.operators.sessions import vehicle_trips
from roadwatch.sources.scratch import stored
from roadwatch.sources.tables import valid_reports

SEGMENTS = 100
# Metres of a segment times 2.237, the factor from metres per second to miles per hour, in thousandths.
CROSSING = 1609 * 2237
# At 1 mph, the slowest that a moving report can say, a segment takes just under an hour.
HOURS = 24 + SEGMENTS

# Segments and hours of the blocks that trips are grouped by, finest first.  Each level's blocks hold whole blocks of the one before.
LEVELS = ((5, 1), (25, 6), (100, 24))


def road_journey_times(reports: DataFrame, every_s: int = 900) -> DataFrame:
    """Seconds that a drive along each whole expressway takes, for departures every ``every_s`` seconds of the day.

    Each segment is crossed at the mean speed of its moving reports in the hour
    in which the drive enters it; without one, at the segment's mean speed; else
    at the road's.  Crossings are rounded up to whole seconds.  Reports are
    reduced to one sum per segment and hour first, so what follows has a fixed size.
    """
    road = ["xway", "dir"]
    moving = valid_reports(reports).where((F.col("spd") > 0) & F.col("xway").between(0, 9) & F.col("dir").isin(0, 1) & F.col("seg").between(0, SEGMENTS - 1))
    hourly = moving.groupBy(*road, "seg", floor_div("time", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("spd").cast("decimal(20,0)")).alias("spd"))

    def seconds(name: str):
        # n / spd is one over the mean speed, kept as a fraction of whole numbers.
        return F.ceil(F.sum("n") * F.lit(CROSSING) / (F.sum("spd") * 1000)).cast("long").alias(name)

    roads = hourly.groupBy(*road).agg(seconds("_road"))
    segments = hourly.groupBy(*road, "seg").agg(seconds("_segment"))
    hours = hourly.where(F.col("hour").between(0, HOURS - 1)).groupBy(*road, "seg", "hour").agg(seconds("_hour"))
    grid = roads.withColumn("seg", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))).withColumn(
        "hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS - 1).cast("long"))))
    grid = grid.join(segments, [*road, "seg"], "left").join(hours, [*road, "seg", "hour"], "left")
    step = F.when(F.col("dir") == 0, F.col("seg")).otherwise(SEGMENTS - 1 - F.col("seg"))
    crossing = F.struct(step.alias("step"), "hour", F.coalesce("_hour", "_segment", "_road").alias("s"))
    tables = grid.groupBy(*road).agg(F.transform(F.array_sort(F.collect_list(crossing)), lambda x: x["s"]).alias("_crossing"))

    departures = tables.withColumn("departure", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(86399).cast("long"), F.lit(every_s).cast("long"))))
    arrival = F.aggregate(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)), F.col("departure"),
                          lambda t, i: t + F.get("_crossing", (i * HOURS + F.floor(t / 3600)).cast("int")))
    return departures.select(*road, "departure", (arrival - F.col("departure")).alias("journey_s"))


def public_trip_flows(reports: DataFrame, k: int = 5) -> DataFrame:
    """Numbers of trips between road stretches, each published figure covering at least ``k`` vehicles.

    Trips are grouped by first road and direction, first and last stretch and
    hour.  Groups with too few vehicles are tried again in wider blocks, and
    withheld if even the widest hold too few.  Trips are summed per vehicle and
    finest block before anything else, so busy stretches stay small.
    """
    def blocks(segments: int, hours: int, first: str = "from_seg", last: str = "to_seg", hour: Column | str = "from_hour") -> list[Column]:
        return [(floor_div(first, segments) * segments).cast("int").alias("from_seg"), (floor_div(last, segments) * segments).cast("int").alias("to_seg"),
                (floor_div(hour, hours) * hours).alias("from_hour")]

    group = ["xway", "dir", "from_seg", "to_seg", "from_hour"]
    trips = vehicle_trips(reports).select("vid", F.col("first_xway").alias("xway"), F.col("first_dir").alias("dir"),
                                          *blocks(*LEVELS[0], "first_seg", "last_seg", floor_div("time1", 3600)))
    left = stored(trips.groupBy("vid", *group).agg(F.count(F.lit(1)).alias("n")), "trip-flows")
    published = None
    for level, (segments, hours) in enumerate(LEVELS, 1):
        if level > 1:
            left = left.select("vid", "xway", "dir", *blocks(segments, hours), "n").groupBy("vid", *group).agg(F.sum("n").alias("n"))
        counted = left.groupBy(*group).agg(F.sum("n").alias("n_trips"), F.count(F.lit(1)).alias("n_vehicles")).where(F.col("n_vehicles") >= k)
        rows = counted.select(F.lit(level).alias("level"), *group, "n_trips", "n_vehicles")
        published = published.unionByName(rows) if published else rows
        left = left.join(counted.select(*group), group, "left_anti")
    return published
