"""The enforcement rules and reports on a live report stream.

Every function takes a streaming DataFrame of reports (the eight fields,
``arrived`` and the boolean ``end_marker`` of :mod:`roadwatch.streaming.replay`;
live feeds set it false) and returns a streaming DataFrame.  Windowed rules
stamp event time after their branch filter and carry a watermark with a
configurable delay; each closed session or window is emitted once in append
mode and its state dropped.  Marker rows move event time only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.columns import EPOCH, REPORT_ORDER, all_not_null, event_time, floor_div, micros_of
from roadwatch.operators.accidents import STOP_REPORTS, WINDOW_SIZE_S, WINDOW_SLIDE_S, window_starts
from roadwatch.operators.registry import enrich_fines
from roadwatch.operators.sessions import (
    avg_speed_fine_rows,
    zone_session_summary,
    zone_table_sessions,
)
from roadwatch.operators.speed import speed_fines
from roadwatch.schema import ACCIDENT, POSITION_REPORT, REPORT_FIELDS
from roadwatch.streaming.replay import END_MARKER

DEFAULT_DELAY = "1 second"


def real_reports(stream: DataFrame) -> DataFrame:
    """The stream without its end-of-input markers."""
    return stream.where(~F.col(END_MARKER))


def stream_speed_fines(stream: DataFrame) -> DataFrame:
    """Speed fines as reports arrive: stateless, so no report is ever late."""
    return speed_fines(real_reports(stream))


def stream_fine_notices(stream: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Speed fines joined to the static registry as they are issued (stream-static join)."""
    return enrich_fines(stream_speed_fines(stream), vehicles)


def stream_avg_speed_fines(stream: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Average-speed fines, each emitted once when its session closes."""
    s = zone_session_summary(stream, watermark_delay=delay, passthrough=END_MARKER)
    return avg_speed_fine_rows(s)


def stream_zone_avg_speed_fines(stream: DataFrame, zones: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Average-speed control for every zone of the static zone table."""
    s = zone_table_sessions(stream, zones, watermark_delay=delay, passthrough=END_MARKER)
    return avg_speed_fine_rows(s, F.col("limit_mph"), keys=("zone_id", "vid"))


def stream_segment_speed_stats(stream: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Per-minute volume, distinct vehicles, mean speed and stops per segment and direction.

    State has one row for each open (segment, minute), with the set of its
    vehicles, which a mile of road bounds.  A row for each vehicle as well would
    take far more room and time than these sets.
    """
    v = stream.where(F.col(END_MARKER) | all_not_null(REPORT_FIELDS)).withColumn("_ts", event_time("time"))
    v = v.withWatermark("_ts", delay)
    g = v.groupBy("xway", "dir", "seg", F.window("_ts", "60 seconds").alias("_w")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.size(F.collect_set("vid")).cast("long").alias("n_vehicles"),
        F.sum("spd").alias("_spd"),
        F.count(F.when(F.col("spd") == 0, 1)).alias("n_stopped"),
        F.max(END_MARKER).alias("_m"),
    )
    return g.where(~F.col("_m")).select(
        "xway", "dir", "seg",
        floor_div(F.unix_seconds(F.col("_w.start")), 60).alias("minute"),
        "n_reports", "n_vehicles",
        (F.col("_spd") / F.col("n_reports").cast("double")).alias("avg_spd"),
        "n_stopped",
    )


LAST_POSITION_ORDER = ("time", "pos", "xway", "dir", "seg", "lane", "spd")


def stream_vehicle_last_position(stream: DataFrame) -> DataFrame:
    """Per vehicle, the greatest valid report so far in report order; for update mode."""
    v = real_reports(stream).where(all_not_null(REPORT_FIELDS))
    g = v.groupBy("vid").agg(F.max(F.struct(*LAST_POSITION_ORDER)).alias("_l"))
    return g.select("vid", *[F.col("_l")[c].alias(c) for c in ("time", "xway", "dir", "seg", "pos", "lane", "spd")])


def stream_unregistered_vehicles(stream: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Running activity of reporting ids missing from the static registry; for update mode."""
    reg = vehicles.select(F.col("vid").alias("_rvid"))
    r = real_reports(stream)
    missing = r.join(reg, r["vid"].cast("long") == reg["_rvid"], "left_anti")
    return missing.groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def hourly_increments(fines: DataFrame, result: str) -> DataFrame:
    """Per expressway and hour, the number of rows of one result kind in a micro-batch of it.

    Summed over batches (see :func:`roadwatch.streaming.tables.read_counter_table`),
    the increments give counters that only grow, one row per (xway, hour).
    """
    time1 = "time" if result == "speedfines" else "time1"
    counts = {"speedfines": "n_speed_fines", "avgspeedfines": "n_avg_speed_fines", "accidents": "n_accidents"}
    g = fines.groupBy("xway", floor_div(time1, 3600).alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    return g.select(
        "xway", "hour",
        *[(F.col("_n") if name == result else F.lit(0).cast("bigint")).alias(col) for name, col in counts.items()],
    )


def ingest_line_batch(batch: DataFrame, table: str, rejects: str, batch_id: int) -> None:
    """Judge the feed files of one micro-batch and append their outcome, idempotently.

    Every file's lines arrive in one batch, so each file is judged whole: the
    typed reports of accepted files go to ``table``, each rejected file with
    its first bad line to ``rejects``, both under ``batch_id=N`` so a batch
    replayed after a restart replaces its own rows instead of adding them again.
    """
    from roadwatch.sources.feed import accepted_file_reports, rejected_files

    batch = batch.persist()
    try:
        accepted_file_reports(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")
        rejected_files(batch).write.mode("overwrite").parquet(f"{rejects.rstrip('/')}/batch_id={batch_id}")
    finally:
        batch.unpersist()
