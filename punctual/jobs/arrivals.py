"""Entry points for the arrival-matching chain; each takes (spark, folder of raw tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.jobs.context import TransitData
from punctual.plans import arrivals
from punctual.sources.warehouse import log_dropped
from punctual.storage import materialize


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """Usable observations with stripped trip and route ids."""
    return TransitData(spark, root).clean


def assign_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned observations with the feed that governs their service date."""
    return TransitData(spark, root).assigned


def uncovered_observations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned observations no feed covers, per service date."""
    data = TransitData(spark, root)
    return arrivals.uncovered_observations(data.clean, data.feed_days)


def feed_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Governing feed, covering feed count and observations per service date."""
    data = TransitData(spark, root)
    return arrivals.feed_coverage_report(data.clean, data.feed_days)


def schedule_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every scheduled stop of each observation's trip, with stop coordinates."""
    return TransitData(spark, root).candidates


def match_nearby_stops(spark: SparkSession, root: str) -> DataFrame:
    """Observation/stop pairs within 50 m with their distance."""
    return TransitData(spark, root).nearby.select(
        "poll_id", "vehicle_id", "trip_id", "stop_id", "stop_sequence", "arrival_time", "timestamp",
        "service_date", "distance_m",
    )


def match_delays(spark: SparkSession, root: str) -> DataFrame:
    """Nearby matches with scheduled instant and delay; the blank clocks dropped are logged."""
    data = TransitData(spark, root)
    data.nearby = materialize(data.nearby, "nearby_stops")
    log_dropped({"blank_times": arrivals.blank_schedule_times(data.nearby).count()})
    return data.delays.select(
        "poll_id", "vehicle_id", "trip_id", "stop_id", "timestamp", "scheduled_time", "delay_seconds",
        "distance_m",
    )


def closest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Nearest observation per trip, stop and scheduled time."""
    return TransitData(spark, root).closest


def weatherless_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Closest arrivals without weather for their hour, per hour."""
    data = TransitData(spark, root)
    return arrivals.weatherless_arrivals(data.closest, data.dim_weather)


def arrival_facts(spark: SparkSession, root: str) -> DataFrame:
    """One arrival event with its delay per trip, stop and scheduled time.

    The facts are stored, and the rows left out on the way are logged.
    """
    facts, dropped = TransitData(spark, root).counted_facts()
    stored = materialize(facts, "arrival_facts")
    log_dropped(dropped.counts())
    return stored


def arrival_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each stage from raw observations to facts (ten stage counts)."""
    from punctual.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    data = TransitData(spark, root)
    return arrivals.arrival_funnel(
        data.staged_vehicles, data.feed_days, data.staged_schedule("stop_times"), data.staged_schedule("stops"), data.dim_weather,
    )
