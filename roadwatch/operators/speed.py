"""Speed radar: one fine per report above the limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS
from roadwatch.sources.tables import valid_reports

SPEED_LIMIT_MPH = 90

SPEED_FINE_COLUMNS = ("time", "vid", "xway", "seg", "dir", "spd")


def speeding_reports(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Valid reports strictly faster than ``limit``; exactly the limit is legal."""
    return valid_reports(reports).where(F.col("spd") > F.lit(limit))


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """One fine per valid report above ``limit``: time, vid, xway, seg, dir, spd.

    Stateless and shuffle-free (scan, filter, project); repeated reports are
    fined once per row.
    """
    return speeding_reports(reports, limit).select(*SPEED_FINE_COLUMNS)


def speed_fines_deduplicated(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Speed fines over distinct reports: resends and exact repeats are fined once.

    The filter runs before the de-duplication, so only fast reports are
    shuffled, with a partial aggregate ahead of the exchange.
    """
    fast = speeding_reports(reports, limit).select(*REPORT_FIELDS).dropDuplicates(list(REPORT_FIELDS))
    return fast.select(*SPEED_FINE_COLUMNS)


def top_speeders(reports: DataFrame, k: int = 10, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """The ``k`` vehicles with the most speed fines, ties broken by the smaller vid.

    Fines are counted per vid with a partial aggregate, so the ranking sees one
    row per fined vehicle; the top-k then runs as a bounded ordered take.
    """
    counts = speed_fines(reports, limit).groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_speed_fines"), F.max("spd").alias("max_spd")
    )
    top = counts.orderBy(F.col("n_speed_fines").desc(), F.col("vid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_speed_fines").desc(), F.col("vid").asc()))
    return top.select(rank.cast("int").alias("rank"), "vid", "n_speed_fines", "max_spd")
