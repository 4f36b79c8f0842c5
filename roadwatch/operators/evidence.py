"""Speed fines beside the speed that the vehicle's own positions imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import MPS_TO_MPH, all_not_null, floor_div
from roadwatch.operators.speed import SPEED_FINE_COLUMNS, speeding_reports
from roadwatch.schema import REPORT_FIELDS

MAX_AGE_S = 60
VEHICLE = ("vid", "xway", "dir")


def _latest_before(fined: DataFrame, valid: DataFrame, max_age_s: int) -> DataFrame:
    """(vid, xway, dir, time, prev_time): the last second with a report in the ``max_age_s`` before each fined one.

    Seconds are matched within minutes, not within vehicles: each fined second
    meets at most two buckets of different seconds, however many vehicles share an id.
    """
    bucket = floor_div("time", max_age_s)
    seconds = valid.select(*VEHICLE, F.col("time").alias("_earlier")).distinct().withColumn("_bucket", floor_div("_earlier", max_age_s))
    asked = fined.select(*VEHICLE, "time").distinct().withColumn("_bucket", F.explode(F.array(bucket - 1, bucket)))
    met = asked.join(seconds, [*VEHICLE, "_bucket"]).where((F.col("time") - F.col("_earlier")).between(1, max_age_s))
    return met.groupBy(*VEHICLE, "time").agg(F.max("_earlier").alias("prev_time"))


def speed_fine_evidence(reports: DataFrame, max_age_s: int = MAX_AGE_S) -> DataFrame:
    """Every speed fine with the time of the vehicle's last report on that road, and the speed between the two positions.

    The earlier report is at most ``max_age_s`` seconds older; of several in that
    second, the nearest one counts.  Without one, prev_time and position_spd are
    null.  The nearest position comes from a sort of the reports of one second on
    one road, so a shared id is never sorted as a whole.
    """
    valid = reports.where(all_not_null(REPORT_FIELDS))
    fined = speeding_reports(reports).select(*SPEED_FINE_COLUMNS, "pos")
    fined = fined.join(_latest_before(fined, valid, max_age_s), [*VEHICLE, "time"], "left")

    second = [*VEHICLE, "prev_time"]
    places = valid.select(*VEHICLE, F.col("time").alias("prev_time"), "pos")
    places = places.join(fined.select(*second).where("prev_time is not null").distinct(), second, "left_semi").distinct()
    known = F.col("_fine").isNull()
    rows = fined.where("prev_time is not null").select(*second, "pos", F.struct("time", "seg", "spd").alias("_fine")).unionByName(
        places.withColumn("_fine", F.lit(None)))
    # Among equal positions the reports (whose _fine is null) come first.
    along = Window.partitionBy(*second).orderBy("pos", F.col("_fine").asc_nulls_first())
    behind = F.last(F.when(known, F.col("pos")), ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0))
    ahead = F.first(F.when(known, F.col("pos")), ignorenulls=True).over(along.rowsBetween(0, Window.unboundedFollowing))
    nearest = rows.withColumns({"_behind": F.col("pos") - behind, "_ahead": ahead - F.col("pos")}).where(~known)
    seen = nearest.select(*VEHICLE, "_fine.*", "prev_time", F.least("_behind", "_ahead").alias("_moved")).select(
        *SPEED_FINE_COLUMNS, "prev_time",
        (F.col("_moved") / (F.col("time") - F.col("prev_time")).cast("double") * F.lit(MPS_TO_MPH)).alias("position_spd"))
    unseen = fined.where("prev_time is null").select(*SPEED_FINE_COLUMNS, "prev_time", F.lit(None).cast("double").alias("position_spd"))
    return seen.unionByName(unseen)
