"""Batch reports over a data folder of Parquet tables.

Each function takes a Spark session and the folder holding
``vehicle_reports``, ``report_lines``, ``vehicles`` and ``speed_zones`` and
returns the report as a DataFrame, without running it.  They are thin: the
work lives in :mod:`roadwatch.operators` and :mod:`roadwatch.sources`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import accidents as acc
from roadwatch.operators import enforcement, evidence, jams, journeys, quality, registry, repairs, revisions, sessions, speed, tolls, tracks, traffic, vehicles
from roadwatch.plans import job
from roadwatch.sources import feed, upsert
from roadwatch.schema import (
    ACCIDENT,
    ACCIDENTS_FILE,
    AVG_SPEED_FINE,
    AVG_SPEED_FINES_FILE,
    SPEED_FINE,
    SPEED_FINES_FILE,
)
from roadwatch.sources.scratch import fresh_folder
from roadwatch.sources.sinks import read_csv_result, write_csv_file
from roadwatch.sources.tables import read_report_lines, read_reports, read_vehicles, read_zones


def _r(spark: SparkSession, folder: str) -> DataFrame:
    return read_reports(spark, folder)


# Enforcement rules.

def speed_fines(spark, folder):
    return speed.speed_fines(_r(spark, folder))


def speed_fines_deduplicated(spark, folder):
    return speed.speed_fines_deduplicated(_r(spark, folder))


def speed_fine_evidence(spark, folder):
    return evidence.speed_fine_evidence(_r(spark, folder))


def shared_id_tracks(spark, folder):
    return tracks.shared_id_tracks(_r(spark, folder))


def avg_speed_fines(spark, folder):
    return sessions.avg_speed_fines(_r(spark, folder))


def avg_speed_fines_full_traversal(spark, folder):
    return sessions.avg_speed_fines_full_traversal(_r(spark, folder))


def zone_sessions(spark, folder):
    return sessions.zone_sessions(_r(spark, folder))


def session_speeds(spark, folder):
    return sessions.session_speeds(_r(spark, folder))


def zone_avg_speed_fines(spark, folder):
    return sessions.zone_avg_speed_fines(_r(spark, folder), read_zones(spark, folder))


def zone_compliance_summary(spark, folder):
    return sessions.zone_compliance_summary(_r(spark, folder), read_zones(spark, folder))


def accidents(spark, folder):
    return acc.accidents(_r(spark, folder))


def distinct_accidents(spark, folder):
    return acc.distinct_accidents(_r(spark, folder))


def stop_windows(spark, folder):
    return acc.stop_windows(_r(spark, folder))


def stop_window_endpoints(spark, folder):
    return acc.stop_window_endpoints(_r(spark, folder))


def consecutive_stop_alerts(spark, folder):
    return acc.consecutive_stop_alerts(_r(spark, folder))


def accident_incidents(spark, folder):
    return acc.accident_incidents(_r(spark, folder))


def accident_passers(spark, folder):
    return acc.accident_passers(_r(spark, folder))


def accident_segment_warnings(spark, folder):
    return acc.accident_segment_warnings(_r(spark, folder))


def traffic_fines_from_reports(spark, folder, output=None):
    """Write the three result files into ``output`` (a fresh working folder by default) and read them back, tagged."""
    out = output or fresh_folder(spark, "traffic-fines")
    job.write_results(_r(spark, folder), out)
    return job.read_results(spark, out)


def hourly_enforcement_summary(spark, folder):
    return enforcement.hourly_counts(job.traffic_fines(_r(spark, folder)))


def avg_speed_fine_revisions(spark, folder):
    return revisions.avg_speed_fine_revisions(_r(spark, folder))


# Vehicles and traffic.

def top_speeders(spark, folder):
    return speed.top_speeders(_r(spark, folder))


def vehicle_trips(spark, folder):
    return sessions.vehicle_trips(_r(spark, folder))


def vehicle_segment_travel_times(spark, folder):
    return sessions.vehicle_segment_travel_times(_r(spark, folder))


def vehicle_last_position(spark, folder):
    return vehicles.vehicle_last_position(_r(spark, folder))


def vehicle_day_summary(spark, folder):
    return vehicles.vehicle_day_summary(_r(spark, folder))


def segment_minute_stats(spark, folder):
    return traffic.segment_minute_stats(_r(spark, folder))


def congested_segments(spark, folder):
    return traffic.congested_segments(_r(spark, folder))


def speed_histogram(spark, folder):
    return traffic.speed_histogram(_r(spark, folder))


def lane_usage(spark, folder):
    return traffic.lane_usage(_r(spark, folder))


def approx_distinct_vehicles(spark, folder):
    return traffic.approx_distinct_vehicles(_r(spark, folder))


def approx_speed_quantiles(spark, folder):
    return traffic.approx_speed_quantiles(_r(spark, folder))


def approx_top_reporters(spark, folder):
    return traffic.approx_top_reporters(_r(spark, folder))


# Data quality.

def duplicate_reports(spark, folder):
    return quality.duplicate_reports(_r(spark, folder))


def distinct_reports(spark, folder):
    return quality.distinct_reports(_r(spark, folder))


def out_of_order_reports(spark, folder):
    return quality.out_of_order_reports(_r(spark, folder))


def disorder_profile(spark, folder):
    return quality.disorder_profile(_r(spark, folder))


def simultaneous_positions(spark, folder):
    return quality.simultaneous_positions(_r(spark, folder))


def report_range_violations(spark, folder):
    return quality.report_range_violations(_r(spark, folder))


# Registry.

def unregistered_vehicles(spark, folder):
    return registry.unregistered_vehicles(_r(spark, folder), read_vehicles(spark, folder))


def shared_plates(spark, folder):
    return registry.shared_plates(read_vehicles(spark, folder))


def plate_identity_groups(spark, folder):
    return registry.plate_identity_groups(read_vehicles(spark, folder))


def vehicle_registry_clean(spark, folder):
    return registry.vehicle_registry_clean(read_vehicles(spark, folder))


def fine_notices(spark, folder):
    return registry.fine_notices(_r(spark, folder), read_vehicles(spark, folder))


def fines_by_vehicle_class(spark, folder):
    return registry.fines_by_vehicle_class(_r(spark, folder), read_vehicles(spark, folder))


def fleet_fine_summary(spark, folder):
    return registry.fleet_fine_summary(_r(spark, folder), read_vehicles(spark, folder))


# Jams, tolls, journeys and repairs.

def traffic_jams(spark, folder):
    return jams.traffic_jams(_r(spark, folder))


def toll_accounts(spark, folder):
    return tolls.toll_accounts(_r(spark, folder))


def road_journey_times(spark, folder):
    return journeys.road_journey_times(_r(spark, folder))


def public_trip_flows(spark, folder):
    return journeys.public_trip_flows(_r(spark, folder))


def repaired_reports(spark, folder):
    return repairs.repaired_reports(_r(spark, folder))


# Raw feed.

def report_line_validation(spark, folder):
    return feed.report_line_validation(read_report_lines(spark, folder))


def ingest_report_lines(spark, folder):
    return feed.ingest_report_lines(read_report_lines(spark, folder))


def lenient_report_ingest(spark, folder):
    return feed.lenient_report_ingest(read_report_lines(spark, folder))


def file_ingest_summary(spark, folder):
    return feed.file_ingest_summary(read_report_lines(spark, folder))


def feed_file_dedup(spark, folder):
    return feed.feed_file_dedup(read_report_lines(spark, folder))


def reports_table_upsert(spark, folder):
    return upsert.merged_report_table(read_report_lines(spark, folder))


def traffic_fines_job(spark, folder):
    return job.traffic_fines_per_file(read_report_lines(spark, folder))


# Result files.

def _csv_report(spark, folder, output, compute, name, schema):
    out = output or fresh_folder(spark, name)
    path = write_csv_file(compute(_r(spark, folder)), out, name)
    return read_csv_result(spark, path, schema)


def speed_fines_csv(spark, folder, output=None):
    """Write speedfines.csv into ``output`` (a fresh working folder by default) and read it back."""
    return _csv_report(spark, folder, output, speed.speed_fines, SPEED_FINES_FILE, SPEED_FINE)


def avg_speed_fines_csv(spark, folder, output=None):
    """Write avgspeedfines.csv into ``output`` and read it back."""
    return _csv_report(spark, folder, output, sessions.avg_speed_fines, AVG_SPEED_FINES_FILE, AVG_SPEED_FINE)


def accidents_csv(spark, folder, output=None):
    """Write accidents.csv into ``output`` and read it back."""
    return _csv_report(spark, folder, output, acc.accidents, ACCIDENTS_FILE, ACCIDENT)
