"""Transponder registry: plate and class clean-up, unregistered ids, fines by owner.

Fines are aggregated per vehicle before they meet the registry, so every join
here has one row per vehicle on each side; Spark picks a broadcast or a
shuffled join from the sizes it sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import normalise_class, normalise_plate
from roadwatch.operators.accidents import accidents
from roadwatch.operators.sessions import avg_speed_fines
from roadwatch.operators.speed import speed_fines

# Vehicle classes the registry recognises.
VEHICLE_CLASSES = ("car", "van", "truck", "bus", "motorcycle")


def registry_plates(vehicles: DataFrame) -> DataFrame:
    """vid and normalised plate of every registry row with a plate."""
    return vehicles.where(F.col("plate").isNotNull()).select("vid", normalise_plate("plate").alias("plate"))


def shared_plates(vehicles: DataFrame) -> DataFrame:
    """Normalised plates registered to two or more transponder ids."""
    g = registry_plates(vehicles).groupBy("plate").agg(
        F.count_distinct("vid").alias("n_vids"), F.array_sort(F.collect_set("vid")).alias("vids")
    )
    return g.where(F.col("n_vids") >= 2)


def plate_identity_groups(vehicles: DataFrame) -> DataFrame:
    """Connected groups of transponder ids linked by a shared normalised plate.

    Each registry row has one plate, so a vid's neighbours are exactly the
    other holders of its plate and the components are the plate groups: the
    fixed point is reached in one grouping.
    """
    p = registry_plates(vehicles)
    g = p.groupBy("plate").agg(F.min("vid").alias("group_id"), F.count_distinct("vid").alias("group_size"))
    return p.join(g, "plate").select("vid", "group_id", "group_size")


def vehicle_registry_clean(vehicles: DataFrame) -> DataFrame:
    """The registry with normalised plates and classes and each record's problems named."""
    v = vehicles.select(
        "vid", normalise_plate("plate").alias("plate"), normalise_class("vehicle_class").alias("_cls"),
        "axles", "registered_at", "fleet",
    )
    holders = v.where(F.col("plate").isNotNull()).groupBy("plate").agg(F.count_distinct("vid").alias("_holders"))
    j = v.join(holders, "plate", "left")
    cls = F.when(F.col("_cls").isin(*VEHICLE_CLASSES), F.col("_cls"))
    problems = F.array_compact(
        F.array(
            F.when(F.col("plate").isNull(), F.lit("plate_missing")),
            F.when(F.col("_holders") > 1, F.lit("plate_shared")),
            F.when(cls.isNull(), F.lit("class_missing")),
            F.when(F.col("axles").isNull(), F.lit("axles_missing")),
        )
    )
    return j.select("vid", "plate", cls.alias("vehicle_class"), "axles", "registered_at", "fleet",
                    problems.alias("problems"))


def unregistered_vehicles(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Reporting transponder ids missing from the registry, with their activity."""
    activity = reports.groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    reg = vehicles.select(F.col("vid").alias("_rvid"))
    missing = activity.join(reg, activity["vid"].cast("long") == reg["_rvid"], "left_anti")
    return missing.select("vid", "n_reports", "first_time", "last_time")


def registry_lookup(vehicles: DataFrame) -> DataFrame:
    """Registry fields used on notices, keyed by a 64-bit vid."""
    return vehicles.select(
        F.col("vid").alias("_rvid"),
        normalise_plate("plate").alias("plate"),
        normalise_class("vehicle_class").alias("vehicle_class"),
        "fleet",
    )


def enrich_fines(fines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Attach registry plate, class and fleet to each fine; unregistered ids get nulls."""
    reg = registry_lookup(vehicles)
    j = fines.join(reg, fines["vid"].cast("long") == reg["_rvid"], "left")
    return j.select(
        *fines.columns, "plate", "vehicle_class", "fleet", F.col("_rvid").isNotNull().alias("registered")
    )


def fine_notices(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Speed fines with the vehicle's normalised plate, class and fleet, ready to mail."""
    return enrich_fines(speed_fines(reports), vehicles)


def fine_counts_per_vehicle(reports: DataFrame) -> DataFrame:
    """Per vid: speed fines, average-speed fines, accidents and the top fined speed."""
    sf = speed_fines(reports).select("vid", F.lit(1).alias("k"), F.col("spd"))
    af = avg_speed_fines(reports).select("vid", F.lit(2).alias("k"), F.lit(None).cast("long").alias("spd"))
    ac = accidents(reports).select("vid", F.lit(3).alias("k"), F.lit(None).cast("long").alias("spd"))
    u = sf.unionByName(af).unionByName(ac)
    return u.groupBy("vid").agg(
        F.count(F.when(F.col("k") == 1, 1)).alias("n_speed_fines"),
        F.count(F.when(F.col("k") == 2, 1)).alias("n_avg_speed_fines"),
        F.count(F.when(F.col("k") == 3, 1)).alias("n_accidents"),
        F.max("spd").alias("max_spd"),
    )


def fines_by_vehicle_class(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fine and alert counts per vehicle class; unregistered and unclassified ids apart."""
    per_vid = fine_counts_per_vehicle(reports)
    reg = vehicles.select(F.col("vid").alias("_rvid"), normalise_class("vehicle_class").alias("_cls"))
    j = per_vid.join(reg, per_vid["vid"].cast("long") == reg["_rvid"], "left")
    label = F.when(F.col("_rvid").isNull(), F.lit("unregistered")).otherwise(F.coalesce("_cls", F.lit("unknown")))
    return j.groupBy(label.alias("vehicle_class")).agg(
        F.sum("n_speed_fines").alias("n_speed_fines"),
        F.sum("n_avg_speed_fines").alias("n_avg_speed_fines"),
        F.sum("n_accidents").alias("n_accidents"),
        F.count_distinct("vid").alias("n_vehicles"),
    )


def fleet_fine_summary(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per fleet: registered vehicles, vehicles fined, fine counts and the top fined speed."""
    per_vid = fine_counts_per_vehicle(reports)
    fleet = vehicles.where(F.col("fleet").isNotNull()).select("vid", "fleet")
    j = fleet.join(per_vid.withColumnRenamed("vid", "_fvid"), fleet["vid"] == F.col("_fvid").cast("long"), "left")
    fined = (F.coalesce("n_speed_fines", F.lit(0)) + F.coalesce("n_avg_speed_fines", F.lit(0))) > 0
    return j.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.count_distinct(F.when(fined, F.col("vid"))).alias("n_fined"),
        F.coalesce(F.sum("n_speed_fines"), F.lit(0)).cast("long").alias("n_speed_fines"),
        F.coalesce(F.sum("n_avg_speed_fines"), F.lit(0)).cast("long").alias("n_avg_speed_fines"),
        F.max("max_spd").alias("max_spd"),
    )
