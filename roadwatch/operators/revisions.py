"""Re-runs of average-speed control as late reports arrive.

Run ``h`` sees the reports that arrived before ``run_start + h * every_s`` and
computes the average-speed fines on them.  The revision log lists, per run,
the fines it adds and the earlier fines it withdraws.

A vehicle's fines can only change in a run that sees one of its zone reports
for the first time, so each vehicle is recomputed only for those runs: its
zone reports are paired with each of its change runs at or after their own
first run (an equi-join on vid; AQE splits a hot vid such as the shared
default id across tasks), sessions are cut per (run, vid), and each change
run is compared with the vehicle's previous change run.  The work is the
zone reports times the number of hours in which a vehicle's reports land,
not times the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import EPOCH, floor_div, micros_of
from roadwatch.operators.sessions import (
    AVG_SPEED_FINE_COLUMNS,
    avg_speed_fine_rows,
    zone_reports,
    zone_session_summary,
)

# Start of the run day; run h covers arrivals before this instant plus h hours.
RUN_START = dt.datetime(2026, 3, 2, 0, 0, 0)
RUN_EVERY_S = 3600


def first_run(run_start: dt.datetime = RUN_START, every_s: int = RUN_EVERY_S):
    """The first run that sees a report: 1 + whole periods from ``run_start`` to ``arrived``, at least 1."""
    start_us = int((run_start - EPOCH).total_seconds()) * 1_000_000
    periods = floor_div(micros_of("arrived") - F.lit(start_us), every_s * 1_000_000)
    return F.greatest(periods + 1, F.lit(1)).cast("int")


def avg_speed_fine_revisions(
    reports: DataFrame, run_start: dt.datetime = RUN_START, every_s: int = RUN_EVERY_S, **kw
) -> DataFrame:
    """Per run: fines added ('added') and earlier fines withdrawn ('withdrawn').

    Columns run_hour, change, time1, time2, vid, xway, dir, avg_spd.
    """
    z = zone_reports(reports).withColumn("_first_run", first_run(run_start, every_s))
    changes = z.select("vid", F.col("_first_run").alias("run_hour")).distinct()
    w = Window.partitionBy("vid").orderBy("run_hour")
    changes = changes.withColumn("prev_run", F.lag("run_hour").over(w))
    paired = z.join(changes.select("vid", "run_hour"), "vid").where(F.col("_first_run") <= F.col("run_hour"))
    keys = ("run_hour", "vid")
    fines = avg_speed_fine_rows(zone_session_summary(paired, keys=keys, **kw), keys=keys)
    prior = fines.join(
        changes.select("vid", F.col("prev_run").alias("run_hour"), F.col("run_hour").alias("_next")),
        ["vid", "run_hour"],
    ).select(F.col("_next").alias("run_hour"), *AVG_SPEED_FINE_COLUMNS)
    cols = ["run_hour", *AVG_SPEED_FINE_COLUMNS]
    added = fines.select(*cols).exceptAll(prior.select(*cols)).withColumn("change", F.lit("added"))
    withdrawn = prior.select(*cols).exceptAll(fines.select(*cols)).withColumn("change", F.lit("withdrawn"))
    return added.unionByName(withdrawn).select("run_hour", "change", *AVG_SPEED_FINE_COLUMNS)


def apply_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """The fines table after a run: ``current`` minus its withdrawn rows plus its added rows."""
    c = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
    withdrawn = revisions.where(F.col("change") == "withdrawn").select(*c)
    added = revisions.where(F.col("change") == "added").select(*c)
    return current.select(*c).exceptAll(withdrawn).unionByName(added)
