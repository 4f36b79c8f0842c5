"""The three enforcement results together: tagged union and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import all_not_null, floor_div
from roadwatch.operators.sessions import ZONE_FIRST_SEG, ZONE_LAST_SEG
from roadwatch.operators.speed import SPEED_LIMIT_MPH
from roadwatch.schema import REPORT_FIELDS, TRAFFIC_FINE

RESULT_SPEED = "speedfines"
RESULT_AVG = "avgspeedfines"
RESULT_ACCIDENTS = "accidents"


def relevant_reports(reports: DataFrame) -> DataFrame:
    """The reports that some rule needs with its default limits: fast ones, stopped ones, and those in the speed zone.

    The three results over these equal the results over all reports.
    """
    needed = (F.col("spd") > SPEED_LIMIT_MPH) | (F.col("spd") == 0) | F.col("seg").between(ZONE_FIRST_SEG, ZONE_LAST_SEG)
    return reports.where(all_not_null(REPORT_FIELDS) & needed)


def _null(name: str) -> F.Column:
    return F.lit(None).cast(TRAFFIC_FINE[name].dataType).alias(name)


def tag_results(speed: DataFrame, avg: DataFrame, acc: DataFrame, keys=()) -> DataFrame:
    """Union of the three results, tagged by ``result`` and null-padded to one schema."""
    c = F.col
    s = speed.select(*keys, F.lit(RESULT_SPEED).alias("result"), c("time").alias("time1"), _null("time2"),
                     "vid", "xway", "seg", "dir", "spd", _null("pos"), _null("avg_spd"))
    a = avg.select(*keys, F.lit(RESULT_AVG).alias("result"), "time1", "time2", "vid", "xway", _null("seg"),
                   "dir", _null("spd"), _null("pos"), "avg_spd")
    x = acc.select(*keys, F.lit(RESULT_ACCIDENTS).alias("result"), "time1", "time2", "vid", "xway", "seg",
                   "dir", _null("spd"), "pos", _null("avg_spd"))
    return s.unionByName(a).unionByName(x)


def hourly_counts(tagged: DataFrame) -> DataFrame:
    """Per expressway and hour of ``time1``: counts of each result kind."""
    r = F.col("result")
    return tagged.groupBy("xway", floor_div("time1", 3600).alias("hour")).agg(
        F.count(F.when(r == RESULT_SPEED, 1)).alias("n_speed_fines"),
        F.count(F.when(r == RESULT_AVG, 1)).alias("n_avg_speed_fines"),
        F.count(F.when(r == RESULT_ACCIDENTS, 1)).alias("n_accidents"),
    )
