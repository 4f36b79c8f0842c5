"""Traffic jams: congested road segments and minutes that touch, joined into one event each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import floor_div
from roadwatch.operators.tracks import PLACE, first_of_chain
from roadwatch.operators.traffic import congested_segments
from roadwatch.sources.scratch import stored
from roadwatch.sources.tables import valid_reports

CELL = ("xway", "dir", "seg", "minute")


def _stretches(cells: DataFrame) -> DataFrame:
    """The cells with the first segment of their stretch: neighbouring congested segments of one minute."""
    along = Window.partitionBy("xway", "dir", "minute").orderBy("seg")
    begins = F.coalesce(F.col("seg") - F.lag("seg").over(along) > 1, F.lit(True))
    return cells.withColumn("_begins", F.when(begins, F.col("seg"))).select(*CELL, F.max("_begins").over(along).alias("stretch"))


def _touching(stretches: DataFrame) -> DataFrame:
    """Pairs of stretches in successive minutes that overlap or adjoin, named by minute (time) and first segment (pos)."""
    ends = stretches.groupBy("xway", "dir", "minute", "stretch").agg(F.max("seg").alias("end"))
    later = ends.select("xway", "dir", (F.col("minute") - 1).alias("minute"), F.col("stretch").alias("_stretch"), F.col("end").alias("_end"))
    met = ends.join(later, ["xway", "dir", "minute"]).where((F.col("stretch") <= F.col("_end") + 1) & (F.col("_stretch") <= F.col("end") + 1))
    return met.select("xway", "dir", F.col("minute").alias("time"), F.col("stretch").alias("pos"),
                      (F.col("minute") + 1).alias("root_time"), F.col("_stretch").alias("root_pos"))


def _turned(links: DataFrame) -> DataFrame:
    return links.select("xway", "dir", F.col("root_time").alias("time"), F.col("root_pos").alias("pos"),
                        F.col("time").alias("root_time"), F.col("pos").alias("root_pos"))


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with root_time and root_pos replaced by the root of that place, where it has one."""
    above = roots.select("xway", "dir", F.col("time").alias("root_time"), F.col("pos").alias("root_pos"),
                         F.col("root_time").alias("_time"), F.col("root_pos").alias("_pos"))
    return rows.join(above, ["xway", "dir", "root_time", "root_pos"], "left").select(
        *PLACE, F.coalesce("_time", "root_time").alias("root_time"), F.coalesce("_pos", "root_pos").alias("root_pos"))


def _joined_up(places: DataFrame, links: DataFrame) -> DataFrame:
    """Each place with the root of everything that links lead to.

    In every pass, each place hangs on its least neighbour if that one is
    smaller, chains are followed to their ends, and the links between different
    ends remain.  A queue that only grows or shrinks is done in one pass.
    """
    rooted = places.select(*PLACE, F.col("time").alias("root_time"), F.col("pos").alias("root_pos"))
    links = stored(links, "jam-links")
    while not links.isEmpty():
        least = links.unionByName(_turned(links)).groupBy(*PLACE).agg(F.min(F.struct("root_time", "root_pos")).alias("_least"))
        roots = first_of_chain(least.where(F.col("_least") < F.struct("time", "pos")).select(*PLACE, "_least.*"))
        rooted = stored(_rooted(rooted, roots), "jam-stretches")
        ends = _rooted(_turned(_rooted(links, roots)), roots)
        links = stored(ends.where("time <> root_time or pos <> root_pos").distinct(), "jam-links")
    return rooted


def traffic_jams(reports: DataFrame, max_avg_spd: float = 40.0, min_vehicles: int = 3) -> DataFrame:
    """One row per jam: its road, first and last minute, extent, congested segment-minutes and distinct vehicles.

    Congested segment-minutes of one road and direction belong to one jam when
    they touch, that is, when neither their segments nor their minutes differ by
    more than 1, directly or through others.  start_seg is the least segment in
    the first minute.  Only stretches of road take part in the search for
    connections; the reports are read again to count vehicles.
    """
    cells = stored(_stretches(congested_segments(reports, max_avg_spd, min_vehicles).select(*CELL)), "jam-cells")
    places = cells.select("xway", "dir", F.col("minute").alias("time"), F.col("stretch").alias("pos")).distinct()
    rooted = _joined_up(places, _touching(cells)).withColumnsRenamed({"time": "minute", "pos": "stretch"})
    cells = cells.join(rooted, ["xway", "dir", "minute", "stretch"]).select(*CELL, "root_time", "root_pos")

    jam = ["xway", "dir", "root_time", "root_pos"]
    extent = cells.groupBy(*jam).agg(
        F.min(F.struct("minute", "seg")).alias("_start"), F.max("minute").alias("end_minute"),
        F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"), F.count(F.lit(1)).alias("n_cells"))
    seen = valid_reports(reports).select("vid", "xway", "dir", "seg", floor_div("time", 60).alias("minute"))
    vehicles = seen.join(cells, list(CELL)).groupBy(*jam).agg(F.count_distinct("vid").alias("n_vehicles"))
    return extent.join(vehicles, jam).select(
        "xway", "dir", F.col("_start.minute").alias("start_minute"), F.col("_start.seg").alias("start_seg"),
        "end_minute", "min_seg", "max_seg", "n_cells", "n_vehicles")
