"""Entry points for the analytics mart and the delay reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.jobs.context import TransitData
from punctual.plans import analysis
from punctual.storage import materialize


def analytics_mart(spark: SparkSession, root: str) -> DataFrame:
    """Arrival facts joined to every dimension, with day-part and weather labels."""
    return TransitData(spark, root).mart


def mart_overview(spark: SparkSession, root: str) -> DataFrame:
    return analysis.mart_overview(TransitData(spark, root).mart)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return analysis.null_profile(TransitData(spark, root).mart)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return analysis.describe_columns(TransitData(spark, root).mart)


def delay_summary(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_summary(TransitData(spark, root).mart)


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_histogram(spark, TransitData(spark, root).mart)


def delay_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_box_stats(spark, TransitData(spark, root).mart)


def delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_by_hour(TransitData(spark, root).mart)


def delay_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_by_weekday(TransitData(spark, root).mart)


def delay_by_part_of_day(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_by_part_of_day(spark, TransitData(spark, root).mart)


def delay_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_heatmap(TransitData(spark, root).mart)


def delay_by_weather(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_by_weather(TransitData(spark, root).mart)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analysis.correlation_matrix(TransitData(spark, root).mart)


def delay_by_route_type(spark: SparkSession, root: str) -> DataFrame:
    return analysis.delay_by_route_type(TransitData(spark, root).mart)


def rain_delay_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much rain itself delays each route type."""
    return analysis.rain_delay_effect(TransitData(spark, root).mart)


def events_by_route_type(spark: SparkSession, root: str) -> DataFrame:
    return analysis.events_by_route_type(TransitData(spark, root).mart)


def most_delayed_routes(spark: SparkSession, root: str) -> DataFrame:
    """Which ten routes run latest: top mean delay per route."""
    return analysis.most_delayed_routes(TransitData(spark, root).mart)


def sample_events(spark: SparkSession, root: str) -> DataFrame:
    return analysis.sample_events(TransitData(spark, root).mart)


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_delay_quantiles(TransitData(spark, root).mart)


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_distinct_vehicles(TransitData(spark, root).staged_vehicles)


def export_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole mart as CSV with a header; returns the files read back with the mart schema."""
    from punctual.sources import mart_csv
    from punctual.storage import new_run_dir

    m = TransitData(spark, root).mart
    path = new_run_dir(spark, "mart_csv")
    mart_csv.export_mart(m, path)
    return mart_csv.read_mart_csv(spark, path, m.schema)


def scan_mart_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the mart, then read the export back as the 23 typed analysis columns."""
    from punctual.sources import mart_csv
    from punctual.storage import new_run_dir

    m = TransitData(spark, root).mart
    path = new_run_dir(spark, "mart_csv")
    mart_csv.export_mart(m, path)
    return mart_csv.scan_mart_csv(spark, path, m.columns)


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the warehouse's key, not-null and reference rules."""
    from punctual.operators import audit

    data = TransitData(spark, root)
    return audit.audit_report(audit.constraint_violations(
        data.registry, data.dim_route, data.dim_stop, data.dim_vehicle, data.dim_weather, data.dim_time,
        materialize(data.facts, "audited_facts"),
    ))


def stop_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Where lateness builds up: delay statistics per stop and hour of day."""
    return analysis.stop_delay_profile(TransitData(spark, root).mart)


def headway_regularity(spark: SparkSession, root: str) -> DataFrame:
    """How evenly vehicles of a route reach a stop compared with the timetable."""
    return analysis.headway_regularity(TransitData(spark, root).mart)
