"""The Parquet warehouse: staged tables, feed registry, dimensions and facts.

Layout below one root folder:

    gtfs_feeds/                      feed registry (one row per version)
    stg_gtfs_<table>/feed_id=<n>/    staged schedule tables, one partition per feed
    stg_vehicles/, stg_weather/      staged observations, partitioned by obs_date
    dim_time/, dim_weather/, dim_route/, dim_stop/, dim_vehicle/
    fact_vehicle_event/event_date=<d>/   arrival facts by scheduled date

Rewrites of a table that the new content was computed from first cut the
lineage with ``checkpoint()`` (into the cluster's shared checkpoint folder),
so the overwrite never reads files it is replacing.  Fact merges rewrite only
the date partitions the new facts touch.  One writer at a time is assumed;
a rewrite of several partitions is not atomic.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StructField,
    StructType,
)
from pyspark.errors import AnalysisException

from punctual.operators.keys import hashed_key, hour_key
from punctual.operators.upsert import insert_missing, upsert, upsert_facts, upsert_weather
from punctual.plans import arrivals, dimensions, schedule
from punctual.plans.mart import analytics_mart
from punctual.schemas import FACT_COLUMNS, RAW_TABLES, SCHEDULE_TABLES, STAGED_VEHICLES, STAGED_WEATHER
from punctual.sources import staging
from punctual.storage import ensure_checkpoint_dir, materialize

log = logging.getLogger(__name__)

REGISTRY_SCHEMA = "id int, feed_version string, feed_start_date date, feed_end_date date, loaded_at timestamp_ntz"
DIM_WEATHER_SCHEMA = (
    "id int, timestamp timestamp_ntz, temp double, rain double, wind_speed double, condition string, "
    "humidity int, cloudiness int"
)
DIM_VEHICLE_SCHEMA = "id bigint, vehicle_id string, model string, label string, license_plate string"
DIM_ROUTE_SCHEMA = "route_id string, short_name string, type string"
DIM_STOP_SCHEMA = "stop_id string, name string, lat double, lon double, location_type string"
DIM_TIME_SCHEMA = (
    "id int, timestamp timestamp_ntz, year int, month int, day int, hour int, minute int, weekday int, "
    "is_weekend boolean, date_iso date"
)
FACT_SCHEMA = (
    "id bigint, trip_id string, stop_id string, scheduled_time timestamp_ntz, route_id string, "
    "vehicle_id string, delay_seconds int, actual_time timestamp_ntz, lat double, lon double, status string, "
    "time_minute timestamp_ntz, weather_hour timestamp_ntz"
)
FACT_OUTPUT = ["id", *FACT_COLUMNS]


def _feed_table_schema(table: str) -> StructType:
    raw = RAW_TABLES[SCHEDULE_TABLES[table]]
    return StructType([f for f in raw.fields if f.name != "feed_dir"] + [StructField("feed_id", IntegerType())])


def write_feed_partitions(staged: DataFrame, path: str) -> None:
    """Write staged schedule rows partitioned by feed id, replacing the feeds present."""
    (staged.hint("rebalance", "feed_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_id").parquet(path))


def replace_feed(rows: DataFrame, path: str, feed_id: int) -> None:
    """Replace one feed's partition with ``rows`` (without feed_id); empty rows empty it."""
    body = rows.drop("feed_id") if "feed_id" in rows.columns else rows
    body.write.mode("overwrite").parquet(f"{path}/feed_id={int(feed_id)}")


def read_feed_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = _feed_table_schema(table)
    df = spark.read.schema(schema).parquet(path)
    return df.select("feed_id", *[c for c in schema.fieldNames() if c != "feed_id"])


def log_dropped(counts: dict[str, int]) -> None:
    """Warn of rows that building facts left out."""
    for name, rows in counts.items():
        if rows:
            log.warning("%s: %d rows left out", name, rows)


class Warehouse:
    """A warehouse rooted at one folder of the shared file system."""

    def __init__(self, spark: SparkSession, root: str, time_years: tuple[int, int] = (2025, 2026)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.time_years = time_years
        ensure_checkpoint_dir(spark)

    # --- generic table access ---------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a whole table with ``df`` (lineage cut first) and return it as stored."""
        frozen = materialize(df, f"next_{name}")
        frozen.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    # --- schedule -----------------------------------------------------------
    def registry(self) -> DataFrame:
        return self.read("gtfs_feeds", REGISTRY_SCHEMA)

    def staged_feed_table(self, table: str) -> DataFrame:
        try:
            return read_feed_table(self.spark, self.path(f"stg_gtfs_{table}"), table)
        except AnalysisException:
            return self.spark.createDataFrame([], _feed_table_schema(table)).select(
                "feed_id", *[f.name for f in _feed_table_schema(table).fields if f.name != "feed_id"]
            )

    def load_schedule(self, data, loaded_at: dt.datetime | None = None, only_dirs: list[str] | None = None) -> DataFrame:
        """Register manifests, replace each registered feed's staged rows, rebuild route and stop dims.

        ``data`` is a ``TransitData`` view of the raw schedule tables.
        ``only_dirs`` restricts the load to some feed directories.  Returns one
        row per registered feed of this load with staged row counts.
        """
        manifests = data.manifests
        if only_dirs is not None:
            manifests = manifests.where(F.col("feed_dir").isin(*only_dirs))
        registry = self.replace("gtfs_feeds", schedule.register_feeds(self.registry(), manifests, loaded_at))
        directories = schedule.feed_directories(manifests, registry)
        # The registry holds one row per schedule release, so listing it is cheap.
        feeds = [(r.feed_dir, r.feed_id) for r in directories.select("feed_dir", "feed_id").collect()]
        for table in SCHEDULE_TABLES:
            staged = schedule.stage_feed_table(getattr(data.raw, f"gtfs_{table}"), directories)
            path = self.path(f"stg_gtfs_{table}")
            write_feed_partitions(staged, path)
            present = {r.feed_id for r in self.staged_feed_table(table).select("feed_id").distinct().collect()}
            for _, feed_id in feeds:
                if feed_id not in present:
                    replace_feed(self.spark.createDataFrame([], _feed_table_schema(table)), path, feed_id)
        self.rebuild_schedule_dimensions()
        counts = None
        for table in SCHEDULE_TABLES:
            c = self.staged_feed_table(table).groupBy("feed_id").agg(F.count(F.lit(1)).alias(table))
            counts = c if counts is None else counts.join(c, "feed_id", "full_outer")
        summary = directories.join(counts, "feed_id", "left")
        return summary.select(
            "feed_version", "feed_dir", "feed_start_date", "feed_end_date",
            *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in SCHEDULE_TABLES],
        )

    def directories(self) -> DataFrame:
        """Registry rows with their feed id under the name ``feed_id``."""
        return self.registry().select(
            F.col("id").alias("feed_id"), "feed_version", "feed_start_date", "feed_end_date", "loaded_at"
        )

    def rebuild_schedule_dimensions(self) -> None:
        dirs = self.directories()
        routes = schedule.dim_route(self.staged_feed_table("routes"), dirs)
        stops = schedule.dim_stop(self.staged_feed_table("stops"), dirs)
        self.replace("dim_route", upsert(self.read("dim_route", DIM_ROUTE_SCHEMA), routes, ["route_id"]))
        self.replace("dim_stop", upsert(self.read("dim_stop", DIM_STOP_SCHEMA), stops, ["stop_id"]))

    # --- staging ------------------------------------------------------------
    def raw_to_stage(self, data) -> DataFrame:
        """Empty and reload both staging tables from the raw input; rows per table.

        Each load runs whether or not the other fails; what failed is raised at the end.
        """
        failed = []
        for source, table in (("staged_vehicles", "stg_vehicles"), ("staged_weather", "stg_weather")):
            try:
                staging.write_partitioned_by_date(getattr(data, source), self.path(table))
            except Exception as error:
                failed.append(error)
        if failed:
            raise ExceptionGroup("staging failed", failed)
        v = self.staged_vehicles().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("vehicles").alias("table_name"), "rows")
        w = self.staged_weather().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("weather").alias("table_name"), "rows")
        return v.unionByName(w)

    def staged_vehicles(self) -> DataFrame:
        return staging.read_staged(self.spark, self.path("stg_vehicles"), STAGED_VEHICLES)

    def staged_weather(self) -> DataFrame:
        return staging.read_staged(self.spark, self.path("stg_weather"), STAGED_WEATHER)

    # --- dimensions ---------------------------------------------------------
    def insert_missing_minutes(self) -> DataFrame:
        """Add the minutes of ``time_years`` and of every other year that staged vehicles were seen in."""
        first, last = self.time_years
        minutes = dimensions.dim_time(self.spark, first, last)
        try:
            seen = self.staged_vehicles().select(F.year("timestamp").alias("year")).where("year is not null").distinct()
            others = [r.year for r in seen.collect() if not first <= r.year <= last]
        except AnalysisException:
            others = []  # nothing staged yet
        for year in others:
            minutes = minutes.union(dimensions.dim_time(self.spark, year, year))
        current = self.read("dim_time", DIM_TIME_SCHEMA)
        return self.replace("dim_time", insert_missing(current, minutes, ["timestamp"]))

    def upsert_weather_hours(self, hours: DataFrame) -> DataFrame:
        rows = hours.withColumn("id", hour_key("timestamp"))
        return self.replace("dim_weather", upsert_weather(self.read("dim_weather", DIM_WEATHER_SCHEMA), rows))

    def upsert_newer_vehicles(self, staged: DataFrame) -> DataFrame:
        """Upsert the vehicles of some staged rows, unless rows merged this way before were newer."""
        latest = materialize(dimensions.latest_vehicle_rows(staged), "latest_vehicles")
        seen = self.read("vehicle_last_seen", f"vehicle_id string, known {latest.schema['seen'].dataType.simpleString()}")
        newer = latest.join(seen, "vehicle_id", "left").where(F.col("known").isNull() | (F.col("seen") >= F.col("known")))
        newer = materialize(newer.drop("known"), "newer_vehicles")
        self.replace("vehicle_last_seen", upsert(seen, newer.select("vehicle_id", F.col("seen").alias("known")), ["vehicle_id"]))
        return self.upsert_vehicles(newer.drop("seen"))

    def upsert_vehicles(self, vehicles: DataFrame) -> DataFrame:
        merged = upsert(
            self.read("dim_vehicle", DIM_VEHICLE_SCHEMA), vehicles, ["vehicle_id"],
            ["model", "label", "license_plate"], {"id": lambda: hashed_key(F.col("s_vehicle_id"))},
        )
        return self.replace("dim_vehicle", merged)

    # --- facts --------------------------------------------------------------
    def facts(self, dates: list[dt.date] | None = None) -> DataFrame:
        """Stored facts, optionally only those of some scheduled dates (other partitions stay unread)."""
        base = self.spark.createDataFrame([], FACT_SCHEMA).schema
        stored = self.read("fact_vehicle_event", StructType([*base.fields, StructField("event_date", DateType())]))
        return (stored if dates is None else stored.where(F.col("event_date").isin(dates))).drop("event_date")

    def compute_facts(
        self, staged: DataFrame | None = None, service_dates: DataFrame | None = None, weather: DataFrame | None = None
    ) -> tuple[DataFrame, dict[str, int]]:
        """Arrival facts from staged observations (default: all) and the registered schedule, stored.

        ``service_dates`` restricts the observations to some service dates, and
        ``weather`` the facts to its hours instead of those of the stored dimension.
        The counts of rows left out come from the same run and are logged.
        """
        clean = arrivals.clean_observations(self.staged_vehicles() if staged is None else staged)
        if service_dates is not None:
            clean = clean.join(F.broadcast(service_dates.select("service_date").distinct()), "service_date", "left_semi")
        dropped = arrivals.DroppedRows()
        assigned = arrivals.assign_feed(clean, schedule.feed_days(self.registry()), dropped)
        facts = materialize(arrivals.arrival_facts(
            assigned, self.staged_feed_table("stop_times"), self.staged_feed_table("stops"),
            self.read("dim_weather", DIM_WEATHER_SCHEMA) if weather is None else weather, dropped=dropped), "new_facts")
        counts = dropped.counts()
        log_dropped(counts)
        return facts, counts

    def merge_facts(self, new_facts: DataFrame) -> DataFrame:
        """Upsert facts, reading and rewriting only the scheduled-date partitions they touch.

        ``new_facts`` is read twice, so pass a stored table.
        """
        dated = F.to_date("scheduled_time")
        # One value for each day the new facts are scheduled on.
        dates = [r[0] for r in new_facts.select(dated).distinct().collect()]
        if not dates:
            return self.facts().select(*FACT_OUTPUT)
        merged = upsert_facts(self.facts(dates), new_facts.select(*FACT_COLUMNS))
        frozen = materialize(merged.withColumn("event_date", dated), "next_facts")
        (frozen.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(self.path("fact_vehicle_event")))
        return self.facts().select(*FACT_OUTPUT)

    def mart(self) -> DataFrame:
        """The analytics mart from stored facts and dimensions alone."""
        return analytics_mart(
            self.facts(), None, self.read("dim_weather", DIM_WEATHER_SCHEMA), self.read("dim_route", DIM_ROUTE_SCHEMA),
            self.read("dim_stop", DIM_STOP_SCHEMA), self.read("dim_vehicle", DIM_VEHICLE_SCHEMA),
        )

    def stage_to_warehouse(self) -> DataFrame:
        """Dimensions and facts from staging; one row per data-quality or size measure."""
        self.insert_missing_minutes()
        self.upsert_weather_hours(dimensions.dim_weather(self.staged_weather()))
        self.upsert_vehicles(dimensions.dim_vehicle(self.staged_vehicles()))
        facts, dropped = self.compute_facts()
        self.merge_facts(facts)

        def measure(name: str, df: DataFrame) -> DataFrame:
            return df.select(F.lit(name).alias("measure"), F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("bigint").alias("value"))

        parts = [
            measure("dim_time_rows", self.read("dim_time", DIM_TIME_SCHEMA).agg(F.count(F.lit(1)))),
            measure("dim_weather_rows", self.read("dim_weather", DIM_WEATHER_SCHEMA).agg(F.count(F.lit(1)))),
            measure("dim_vehicle_rows", self.read("dim_vehicle", DIM_VEHICLE_SCHEMA).agg(F.count(F.lit(1)))),
            measure("fact_rows", self.facts().agg(F.count(F.lit(1)))),
            self.spark.createDataFrame(
                [("uncovered_observations", dropped["uncovered"]), ("weatherless_arrivals", dropped["weatherless"])],
                "measure string, value bigint"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run_elt(self, data) -> DataFrame:
        """Stage raw files, refresh dimensions, compute and merge facts; returns the fact table."""
        self.raw_to_stage(data)
        self.stage_to_warehouse()
        return self.facts().select(*FACT_OUTPUT)

    def refresh_feed(self, feed_version: str) -> DataFrame:
        """Recompute and merge the facts of the service dates a registered feed's window covers.

        Used after registering a new feed: only observations whose service date
        lies in that feed's window can change, so only those dates are redone.
        """
        window = self.registry().where(F.col("feed_version") == feed_version)
        dates = window.where(F.col("feed_start_date") <= F.col("feed_end_date")).select(
            F.explode(F.sequence("feed_start_date", "feed_end_date")).alias("service_date")
        )
        return self.refresh_dates(dates)

    def refresh_dates(self, service_dates: DataFrame) -> DataFrame:
        """Recompute facts for some service dates only and merge them."""
        facts, _ = self.compute_facts(service_dates=service_dates)
        return self.merge_facts(facts)
