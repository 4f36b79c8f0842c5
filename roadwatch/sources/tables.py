"""Typed tables read from Parquet.

Readers only declare the scan; filters and projections applied later reach
the Parquet reader as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.functions.columns import all_not_null
from roadwatch.schema import REPORT_FIELDS


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed position reports: time, vid, spd, xway, lane, dir, seg, pos, arrived."""
    return read_table(spark, folder, "vehicle_reports")


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines: source_file, line_no, line, landed."""
    return read_table(spark, folder, "report_lines")


def read_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Transponder registry: vid, plate, vehicle_class, axles, registered_at, fleet."""
    return read_table(spark, folder, "vehicles")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Average-speed enforcement zones."""
    return read_table(spark, folder, "speed_zones")


def valid_reports(reports: DataFrame) -> DataFrame:
    """Reports with all eight fields present; the input of every enforcement rule."""
    return reports.where(all_not_null(REPORT_FIELDS))
