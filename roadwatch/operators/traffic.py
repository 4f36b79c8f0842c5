"""Traffic statistics per road, segment and time bucket, exact and approximate.

All of these are grouped aggregations with partial aggregation before the
exchange; their group keys (road, segment, minute or hour) are many and evenly
spread, so no group concentrates the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import floor_div
from roadwatch.sources.tables import valid_reports

SEGMENT_STATS_COLUMNS = ("xway", "dir", "seg", "minute", "n_reports", "n_vehicles", "avg_spd", "n_stopped")


def segment_minute_stats(reports: DataFrame) -> DataFrame:
    """Volume, distinct vehicles, mean speed and stopped reports per road segment and minute."""
    v = valid_reports(reports).withColumn("minute", floor_div("time", 60))
    return v.groupBy("xway", "dir", "seg", "minute").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("vid").alias("n_vehicles"),
        F.avg(F.col("spd").cast("double")).alias("avg_spd"),
        F.count(F.when(F.col("spd") == 0, 1)).alias("n_stopped"),
    )


def congested_segments(reports: DataFrame, max_avg_spd: float = 40.0, min_vehicles: int = 3) -> DataFrame:
    """Segment-minutes on the modelled roads that are dense and slow."""
    s = segment_minute_stats(
        reports.where(F.col("xway").between(0, 9) & F.col("dir").isin(0, 1) & F.col("seg").between(0, 99))
    )
    return s.where((F.col("avg_spd") < F.lit(max_avg_spd)) & (F.col("n_vehicles") >= F.lit(min_vehicles)))


def speed_histogram(reports: DataFrame, width: int = 5) -> DataFrame:
    """Reported speeds per expressway in ``width`` mph buckets, with each bucket's share."""
    v = valid_reports(reports).withColumn("bucket", floor_div("spd", width) * width)
    g = v.groupBy("xway", "bucket").agg(F.count(F.lit(1)).alias("n_reports"))
    total = F.sum("n_reports").over(Window.partitionBy("xway"))
    return g.withColumn("share", F.col("n_reports") / total.cast("double"))


def lane_usage(reports: DataFrame) -> DataFrame:
    """How reports spread over ramps and lanes per expressway and direction."""
    g = valid_reports(reports).groupBy("xway", "dir", "lane").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_distinct("vid").alias("n_vehicles")
    )
    total = F.sum("n_reports").over(Window.partitionBy("xway", "dir"))
    return g.withColumn("share", F.col("n_reports") / total.cast("double"))


def approx_distinct_vehicles(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per expressway and hour from HyperLogLog++ sketches.

    ``rsd`` is the relative standard deviation; 0.01 keeps each estimate within
    5% with far more than 95% probability, in about 16 KB of state per group.
    """
    r = reports.where(F.col("xway").isNotNull()).withColumn("hour", floor_div("time", 3600))
    return r.groupBy("xway", "hour").agg(
        F.approx_count_distinct("vid", rsd).cast("double").alias("est_vehicles")
    )


def approx_speed_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile speed per expressway, direction and segment.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most 1/``accuracy`` of the group size.
    """
    g = valid_reports(reports).groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.percentile_approx("spd", [0.5, 0.95], accuracy).alias("_q"),
    )
    return g.select("xway", "dir", "seg", "n_reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_top_reporters(reports: DataFrame, share: float = 0.01) -> DataFrame:
    """Transponder ids sending more than ``share`` of all reports.

    Counts per vid come from a partial aggregate (one row per id and
    partition before the exchange), so they are exact and cheap; ids are kept
    above three quarters of the share, which returns every id above the share
    and none at half of it or below.  The total is a scalar subquery.
    """
    counts = reports.groupBy("vid").agg(F.count(F.lit(1)).alias("_n"))
    total = reports.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") > total * F.lit(0.75 * share)).select(
        "vid", F.col("_n").cast("double").alias("est_reports")
    )
