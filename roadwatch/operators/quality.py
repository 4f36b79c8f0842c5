"""Data-quality reports on the typed report table: copies, disorder, glitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import all_not_null, floor_div, micros_of
from roadwatch.operators.scans import earlier_max
from roadwatch.schema import REPORT_FIELDS


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Reports received more than once (all eight fields equal, nulls matching nulls).

    Grouping treats nulls as equal, and the partial aggregate before the
    exchange collapses copies inside each partition first.
    """
    g = reports.groupBy(*REPORT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
    )
    return g.where(F.col("copies") >= 2)


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report, the copy that arrived first."""
    return reports.groupBy(*REPORT_FIELDS).agg(F.min("arrived").alias("arrived"))


def with_vehicle_disorder(reports: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Add ``behind``: the greatest time among the same vehicle's reports that
    arrived strictly earlier, minus this report's time (null if none arrived earlier)."""
    d = reports.withColumn("_arrived_us", micros_of("arrived"))
    d = earlier_max(d, ["vid"], "_arrived_us", "time", "_frontier", rows_per_block)
    return d.withColumn("behind", F.col("_frontier") - F.col("time")).drop("_arrived_us", "_frontier")


def out_of_order_reports(reports: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Reports that arrived after a later-timed report of the same vehicle."""
    d = with_vehicle_disorder(reports.select("time", "vid", "seg", "arrived"), rows_per_block)
    return d.where(F.col("behind") > 0).select("time", "vid", "seg", "arrived", "behind")


def with_disorder(reports: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Add ``disorder``: how far the report trails the greatest time of all reports
    that arrived strictly earlier (0 when it does not trail or nothing came earlier)."""
    d = reports.withColumn("_arrived_us", micros_of("arrived"))
    d = earlier_max(d, [], "_arrived_us", "time", "_frontier", rows_per_block)
    return d.withColumn(
        "disorder", F.greatest(F.coalesce(F.col("_frontier") - F.col("time"), F.lit(0)), F.lit(0))
    ).drop("_arrived_us", "_frontier")


# Disorder buckets in seconds, inclusive bounds: label, low, high (None = no upper bound).
DISORDER_BUCKETS = (
    ("0", 0, 0),
    ("1-10", 1, 10),
    ("11-60", 11, 60),
    ("61-600", 61, 600),
    ("601-3600", 601, 3600),
    (">3600", 3601, None),
)


def disorder_profile(reports: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """How far reports trail the event-time frontier on arrival, in six buckets.

    Always six rows; empty buckets have zero reports and a null maximum.
    """
    d = with_disorder(reports.select("time", "arrived"), rows_per_block)
    label = None
    for name, lo, hi in DISORDER_BUCKETS:
        cond = F.col("disorder") >= lo if hi is None else F.col("disorder").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counted = d.groupBy(label.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("disorder").alias("max_disorder")
    )
    spark = reports.sparkSession
    buckets = spark.createDataFrame([(n, i) for i, (n, _, _) in enumerate(DISORDER_BUCKETS)], "bucket string, _i int")
    return (
        F.broadcast(buckets)
        .join(counted, "bucket", "left")
        .select("bucket", F.coalesce("n_reports", F.lit(0)).alias("n_reports"), "max_disorder", "_i")
        .coalesce(1)
        .sortWithinPartitions("_i")
        .drop("_i")
    )


def max_disorder(reports: DataFrame) -> int:
    """The table's largest disorder in seconds: the smallest watermark delay that loses no report."""
    row = with_disorder(reports.select("time", "arrived")).agg(F.max("disorder")).first()
    return int(row[0] or 0)


def covering_delay(reports: DataFrame, slice_s: int = 60) -> int:
    """A watermark delay in seconds that loses no report, at least the largest disorder.

    Reports are taken together by the slice of ``slice_s`` seconds in which they arrived,
    as if each came after the slice's newest.  So they may come in any order within a
    slice.  The delay may exceed the largest disorder by what report times advance
    within a slice, and only one row for each slice is sorted.
    """
    slices = reports.groupBy(floor_div(micros_of("arrived"), slice_s * 1_000_000).alias("_slice")).agg(
        F.min("time").alias("_oldest"), F.max("time").alias("_newest")
    )
    frontier = F.max("_newest").over(Window.orderBy("_slice"))
    row = slices.select((frontier - F.col("_oldest")).alias("_behind")).agg(F.max("_behind")).first()
    return int(row[0] or 0)


def simultaneous_positions(reports: DataFrame) -> DataFrame:
    """Vehicle ids reported at two or more places in the same second."""
    valid = reports.where(all_not_null(REPORT_FIELDS))
    places = (
        valid.select("vid", "time", "xway", "dir", "pos").distinct()
        .groupBy("vid", "time").agg(F.count(F.lit(1)).alias("places"))
        .where(F.col("places") >= 2)
    )
    return places.groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_times"), F.max("places").alias("max_places")
    )


# Road model domains: expressways 0-9, lanes 0-4, directions 0-1, segments 0-99,
# positions 0-160899 metres, 1609 metres per segment.
SEGMENT_LENGTH_M = 1609


def report_range_violations(reports: DataFrame, max_spd: int = 200) -> DataFrame:
    """Reports with missing fields or values outside the road model, each problem named.

    A missing field only counts as ``null_field``; its own range check is skipped.
    """
    c = F.col
    checks = [
        ("null_field", ~all_not_null(REPORT_FIELDS)),
        ("xway", ~c("xway").between(0, 9)),
        ("lane", ~c("lane").between(0, 4)),
        ("dir", ~c("dir").isin(0, 1)),
        ("seg", ~c("seg").between(0, 99)),
        ("pos", ~c("pos").between(0, 160899)),
        ("spd", (c("spd") < 0) | (c("spd") > max_spd)),
        ("seg_mismatch", c("seg") != floor_div("pos", SEGMENT_LENGTH_M)),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    out = reports.select(*REPORT_FIELDS, problems.alias("problems"))
    return out.where(F.size("problems") > 0)
