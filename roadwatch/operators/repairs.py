"""Unreadable road, direction, segment and position fields, restored from the vehicle's neighbouring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import all_not_null, floor_div
from roadwatch.operators.tracks import SHARED_VID
from roadwatch.schema import REPORT_FIELDS
from roadwatch.sources.tables import valid_reports

RESTORED = ("xway", "dir", "seg", "pos")
SEGMENT_M = 1609


def _neighbours(broken: DataFrame, reports: DataFrame, max_gap_s: int) -> DataFrame:
    """(vid, time, a, b) for the broken seconds with a valid report within ``max_gap_s`` on both sides, a before and b after.

    Valid reports are first reduced to one per vehicle and second, so a bucket of time holds few of them.
    """
    bucket = floor_div("time", max_gap_s)
    place = F.struct("pos", "xway", "dir", "seg")
    known = valid_reports(reports).groupBy("vid", F.col("time").alias("_time")).agg(F.max(place).alias("_place"))
    known = known.withColumn("_bucket", floor_div("_time", max_gap_s))
    asked = broken.select("vid", "time").distinct().withColumn("_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    after = F.col("_time") - F.col("time")
    near = asked.join(known, ["vid", "_bucket"]).where(F.abs(after).between(1, max_gap_s))
    here = F.struct(F.col("_time").alias("time"), "_place.*")
    sides = near.groupBy("vid", "time").agg(
        F.max_by(F.when(after < 0, here), F.when(after < 0, F.col("_time"))).alias("a"),
        F.min_by(F.when(after > 0, here), F.when(after > 0, F.col("_time"))).alias("b"))
    return sides.where("a is not null and b is not null")


def repaired_reports(reports: DataFrame, max_gap_s: int = 60, shared_vid: int = SHARED_VID) -> DataFrame:
    """Every report, with null xway, dir, seg and pos restored where that is possible, and the names of the restored fields.

    The nearest valid reports before and after, at most ``max_gap_s`` away, have
    to agree on a road and direction that the report does not contradict.  A
    position is interpolated between theirs and rounded down; a segment follows
    from the position.  Reports of the shared id may come from any vehicle, so
    only their segments are restored.  Complete reports take part in no join.
    """
    whole = all_not_null(RESTORED)
    broken = reports.where(~whole)
    own = broken.where((F.col("vid") != shared_vid) & ~all_not_null(("xway", "dir", "pos")))
    rows = broken.join(_neighbours(own, reports, max_gap_s), ["vid", "time"], "left")

    agree = (F.col("a.xway") == F.col("b.xway")) & (F.col("a.dir") == F.col("b.dir"))
    for field in ("xway", "dir"):
        agree &= F.coalesce(F.col(field) == F.col(f"a.{field}"), F.lit(True))
    # Distance times seconds over seconds, rounded down also where positions fall.
    part, span = (F.col("b.pos") - F.col("a.pos")) * (F.col("time") - F.col("a.time")), F.col("b.time") - F.col("a.time")
    between = F.col("a.pos") + F.call_function("div", part - F.pmod(part, span), span)
    pos = F.coalesce("pos", F.when(agree, between))
    new = {
        "xway": F.coalesce("xway", F.when(agree, F.col("a.xway"))),
        "dir": F.coalesce("dir", F.when(agree, F.col("a.dir"))),
        "seg": F.coalesce("seg", floor_div(pos, SEGMENT_M).cast("int")),
        "pos": pos,
    }
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull() & new[c].isNotNull(), F.lit(c)) for c in RESTORED]))
    columns = [*REPORT_FIELDS, "arrived"]
    mended = rows.select(*[new.get(c, F.col(c)).alias(c) for c in columns], names.alias("repaired"))
    return reports.where(whole).select(*columns, F.array().cast("array<string>").alias("repaired")).unionByName(mended)
