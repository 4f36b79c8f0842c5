"""Single vehicles behind a shared transponder id.

Many vehicles report under the factory default id.  A report that another may
have followed lies a little earlier and further back, at a distance that the two
speeds explain.  Two reports are linked when each is the other's best match, and
the chains of links are the tracks of single vehicles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import MPS_TO_MPH, all_not_null, floor_div
from roadwatch.schema import REPORT_FIELDS
from roadwatch.sources.scratch import stored

SHARED_VID = 0
MAX_GAP_S = 60
# Metres a second by which a distance may differ from what the speeds explain, and metres that a second of silence costs.
SLACK_MPS, GAP_COST = 10, 5
# Metres of road that reports are matched within; a vehicle seldom gets further in MAX_GAP_S.
CELL_M = 2000

PLACE = ("xway", "dir", "time", "pos")


def _reach(speed: str) -> Column:
    """Half the greatest distance to a matching report: the part that this report's speed explains."""
    return F.greatest(F.lit(0.0), F.col(speed) * (MAX_GAP_S / 2 / MPS_TO_MPH) + SLACK_MPS * MAX_GAP_S / 2) + 1


def _candidates(reports: DataFrame) -> DataFrame:
    """(xway, dir, time, pos, next_time, next_pos, score) for all reports that may follow each other.

    Both reports are entered in the minutes and the stretches of road that they
    reach, the earlier one forward and the later one back, and meet where they
    share both.  A pair that meets twice does no harm: only the best are kept.
    """
    road = reports.withColumn("_x", F.when(F.col("dir") == 0, F.col("pos")).otherwise(-F.col("pos")))
    ends = road.agg(F.struct(F.min("_x").alias("low"), F.max("_x").alias("high"))).scalar()  # no cell lies beyond the reports

    def cells(x: Column, y: Column) -> Column:
        low, high = F.greatest(x, F.col("_ends.low").cast("double")), F.least(y, F.col("_ends.high").cast("double"))
        return F.explode(F.sequence(F.floor(low / CELL_M), F.floor(high / CELL_M)))

    road = road.withColumn("_ends", ends)
    minute = floor_div("time", MAX_GAP_S)
    earlier = road.withColumn("_minute", F.explode(F.array(minute, minute + 1))).withColumn("_cell", cells(F.col("_x"), F.col("_x") + _reach("spd")))
    later = road.withColumn("_minute", minute).withColumn("_cell", cells(F.col("_x") - _reach("spd"), F.col("_x")))
    later = later.select("xway", "dir", "_minute", "_cell", *[F.col(c).alias(f"next_{c}") for c in ("time", "pos", "spd", "_x")])
    t, d = F.col("next_time") - F.col("time"), F.col("next__x") - F.col("_x")
    error = F.abs(d - t * (F.col("spd") + F.col("next_spd")) / 2 / MPS_TO_MPH)
    pairs = earlier.join(later, ["xway", "dir", "_minute", "_cell"]).where(t.between(1, MAX_GAP_S) & (d >= 0) & (error <= SLACK_MPS * t))
    return pairs.select(*PLACE, "next_time", "next_pos", (error + GAP_COST * t).alias("score"))


def _links(reports: DataFrame) -> DataFrame:
    """(xway, dir, time, pos, root_time, root_pos): each report with the one before it, where both match each other best."""
    pairs = stored(_candidates(reports), "track-candidates")
    gap = F.col("next_time") - F.col("time")
    onward = pairs.groupBy(*PLACE).agg(F.min(F.struct("score", gap.alias("gap"), "next_pos", "next_time")).alias("_best"))
    onward = onward.select(*PLACE, "_best.next_time", "_best.next_pos")
    back = pairs.groupBy("xway", "dir", "next_time", "next_pos").agg(F.min(F.struct("score", gap.alias("gap"), "pos", "time")).alias("_best"))
    back = back.select("xway", "dir", "next_time", "next_pos", "_best.time", "_best.pos")
    mutual = onward.join(back, ["xway", "dir", "time", "pos", "next_time", "next_pos"])
    return mutual.select("xway", "dir", F.col("next_time").alias("time"), F.col("next_pos").alias("pos"),
                         F.col("time").alias("root_time"), F.col("pos").alias("root_pos"))


def first_of_chain(links: DataFrame) -> DataFrame:
    """``links`` with each root replaced by the first report of its chain.

    Every pass joins each report's root with that report's own root, which
    doubles the distance covered: a chain of n reports takes log2(n) passes.
    """
    links = stored(links, "track-links")
    while True:
        further = links.select("xway", "dir", F.col("time").alias("root_time"), F.col("pos").alias("root_pos"),
                               F.col("root_time").alias("_time"), F.col("root_pos").alias("_pos"))
        jumped = links.join(further, ["xway", "dir", "root_time", "root_pos"], "left").select(
            *PLACE, F.coalesce("_time", "root_time").alias("root_time"), F.coalesce("_pos", "root_pos").alias("root_pos"),
            F.col("_time").isNotNull().alias("_moved"))
        jumped = stored(jumped, "track-links")
        links = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return links


def shared_id_tracks(reports: DataFrame, vid: int = SHARED_VID) -> DataFrame:
    """The reports of a shared id, each with the first report and the length of its track.

    One row per (xway, dir, time, pos): of several valid reports there, the
    fastest is taken.  A report without a match is a track of its own.
    """
    valid = reports.where(all_not_null(REPORT_FIELDS) & (F.col("vid") == vid))
    taken = stored(valid.groupBy(*PLACE).agg(F.max("spd").alias("spd")), "shared-id-reports")
    chained = taken.select(*PLACE).join(first_of_chain(_links(taken)), list(PLACE), "left").select(
        *PLACE, F.coalesce("root_time", "time").alias("track_time"), F.coalesce("root_pos", "pos").alias("track_pos"))
    track = ["xway", "dir", "track_time", "track_pos"]
    lengths = chained.groupBy(*track).agg(F.count(F.lit(1)).alias("track_reports"))
    return chained.join(lengths, track).select(*PLACE, "track_time", "track_pos", "track_reports")
