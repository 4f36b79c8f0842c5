"""Tolls for entering road segments, by how busy the segment is, and the vehicles' account balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import floor_div
from roadwatch.sources.tables import valid_reports

ENTRY = ("vid", "time", "xway", "dir", "seg")
# Seconds of a vehicle's reports that are put in order together, so that a shared id spreads over many tasks.
BLOCK_S = 600


def segment_entries(reports: DataFrame, gap_s: int = 60, block_s: int = BLOCK_S) -> DataFrame:
    """(vid, time, xway, dir, seg): reports on a segment where the vehicle sent none in the ``gap_s`` seconds before.

    A report also stands in the block of time that it may reach into, as an
    earlier report only.
    """
    block = floor_div("time", block_s)
    reached = floor_div(F.try_add(F.col("time"), F.lit(gap_s)), block_s)
    seen = valid_reports(reports).select(*ENTRY).distinct().withColumn("_block", F.explode(F.array_distinct(F.array(block, reached))))
    before = F.lag("time").over(Window.partitionBy("vid", "xway", "dir", "seg", "_block").orderBy("time"))
    rows = seen.withColumn("_before", before).where(F.col("_block") == block)
    return rows.where(F.col("_before").isNull() | (F.col("time") - F.col("_before") > gap_s)).select(*ENTRY)


def toll_accounts(reports: DataFrame, rate: int = 2, gap_s: int = 60, block_s: int = BLOCK_S) -> DataFrame:
    """Every segment entry with its toll and the vehicle's balance after it, in cents.

    The toll is ``rate`` times the square of the vehicles seen on the segment in
    the minute before.  Entries of one vehicle are charged in order of time, then
    road.  A shared id has one account; its balance is summed within blocks of
    time, to which the sum of the earlier blocks is added.
    """
    minute = floor_div("time", 60)
    busy = valid_reports(reports).groupBy("xway", "dir", "seg", (minute + 1).alias("_minute")).agg(F.count_distinct("vid").alias("_n"))
    entries = segment_entries(reports, gap_s, block_s).withColumn("_minute", minute).join(busy, ["xway", "dir", "seg", "_minute"], "left")
    n = F.coalesce("_n", F.lit(0))
    charged = entries.select(*ENTRY, floor_div("time", block_s).alias("_block"), (F.lit(rate) * n * n).cast("long").alias("toll_cents"))

    within = Window.partitionBy("vid", "_block").orderBy("time", "xway", "dir", "seg").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("vid").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = charged.groupBy("vid", "_block").agg(F.sum("toll_cents").alias("_sum"))
    carried = blocks.select("vid", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    return charged.withColumn("_within", F.sum("toll_cents").over(within)).join(carried, ["vid", "_block"]).select(
        *ENTRY, "toll_cents", (F.col("_carried") + F.col("_within")).alias("balance_cents"))
