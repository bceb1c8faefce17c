"""Derived tables of one folder of raw feeds, built lazily for one job run.

A ``TransitData`` object reads the raw tables below a folder and exposes the
staged, registered, cleaned and matched frames as plain lazy DataFrames, so a
job asks for what it needs and Catalyst plans the whole chain at once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.plans import arrivals, dimensions, mart, runs, schedule
from punctual.session import configure
from punctual.sources import staging
from punctual.sources.tables import RawTables
from punctual.storage import materialize

# Years of the time dimension the warehouse keeps by default.
TIME_YEARS = (2025, 2026)


class TransitData:
    """Lazy derived frames over the raw tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, loaded_at: dt.datetime | None = None,
                 time_years: tuple[int, int] = TIME_YEARS):
        self.spark = configure(spark)
        self.root = root
        self.raw = RawTables(spark, root)
        self.loaded_at = loaded_at
        self.time_years = time_years

    # --- staging -------------------------------------------------------
    @cached_property
    def staged_vehicles(self) -> DataFrame:
        return staging.stage_vehicles(self.raw.vehicle_positions, self.raw.vehicle_polls)

    @cached_property
    def staged_weather(self) -> DataFrame:
        return staging.stage_weather(self.raw.weather_snapshots)

    # --- schedule ------------------------------------------------------
    @cached_property
    def manifests(self) -> DataFrame:
        return schedule.scan_feed_manifests(self.raw.gtfs_feeds)

    @cached_property
    def registry(self) -> DataFrame:
        # One row per feed, read by several branches of every plan: written once to the
        # shared folder so each branch scans it instead of re-deriving it.
        built = schedule.register_feeds(schedule.empty_registry(self.spark), self.manifests, self.loaded_at)
        return materialize(built, "feed_registry")

    @cached_property
    def directories(self) -> DataFrame:
        return schedule.feed_directories(self.manifests, self.registry)

    @cached_property
    def feed_days(self) -> DataFrame:
        return schedule.feed_days(self.registry)

    def staged_schedule(self, table: str) -> DataFrame:
        """``table`` is one of stops, routes, trips, stop_times."""
        return schedule.stage_feed_table(getattr(self.raw, f"gtfs_{table}"), self.directories)

    # --- dimensions ----------------------------------------------------
    @cached_property
    def dim_route(self) -> DataFrame:
        return schedule.dim_route(self.staged_schedule("routes"), self.directories)

    @cached_property
    def dim_stop(self) -> DataFrame:
        return schedule.dim_stop(self.staged_schedule("stops"), self.directories)

    @cached_property
    def dim_weather(self) -> DataFrame:
        return dimensions.dim_weather(self.staged_weather)

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return dimensions.dim_vehicle(self.staged_vehicles)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.spark, *self.time_years)

    # --- arrivals ------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return arrivals.clean_observations(self.staged_vehicles)

    @cached_property
    def assigned(self) -> DataFrame:
        return arrivals.assign_feed(self.clean, self.feed_days)

    @cached_property
    def candidates(self) -> DataFrame:
        return arrivals.schedule_candidates(
            self.assigned, self.staged_schedule("stop_times"), self.staged_schedule("stops")
        )

    @cached_property
    def nearby(self) -> DataFrame:
        return arrivals.nearby_stops(
            self.assigned, self.staged_schedule("stop_times"), self.staged_schedule("stops")
        )

    @cached_property
    def delays(self) -> DataFrame:
        return arrivals.with_schedule(self.nearby)

    @cached_property
    def closest(self) -> DataFrame:
        return arrivals.closest_arrivals(self.delays)

    @cached_property
    def facts(self) -> DataFrame:
        return arrivals.arrival_facts(
            self.assigned, self.staged_schedule("stop_times"), self.staged_schedule("stops"), self.dim_weather
        )

    @cached_property
    def ordered_matches(self) -> DataFrame:
        """The stops at which each vehicle run was observed, in travel order."""
        return runs.match_stops_in_order(self.assigned, self.staged_schedule("stop_times"), self.staged_schedule("stops"))

    @cached_property
    def run_facts(self) -> DataFrame:
        """The facts with the service date and feed of their observation."""
        return arrivals.arrival_facts(
            self.assigned, self.staged_schedule("stop_times"), self.staged_schedule("stops"), self.dim_weather,
            more=("service_date", "feed_id"),
        )

    def counted_facts(self) -> tuple[DataFrame, arrivals.DroppedRows]:
        """The facts with counts of the rows left out, known once the facts have been computed."""
        dropped = arrivals.DroppedRows()
        assigned = arrivals.assign_feed(self.clean, self.feed_days, dropped)
        facts = arrivals.arrival_facts(
            assigned, self.staged_schedule("stop_times"), self.staged_schedule("stops"), self.dim_weather, dropped=dropped
        )
        return facts, dropped

    @cached_property
    def mart(self) -> DataFrame:
        # The time dimension is a function of the minute, so it is computed, not joined.
        return mart.analytics_mart(
            self.facts, None, self.dim_weather, self.dim_route, self.dim_stop, self.dim_vehicle,
        )
