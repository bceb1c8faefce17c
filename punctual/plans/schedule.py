"""Versioned GTFS schedules: feed registry, staged feed tables, route and stop dimensions.

Each feed directory carries a manifest with a version and an inclusive
validity window.  The registry keeps one row per version; its ``loaded_at``
decides precedence when windows overlap (the most recently loaded feed wins),
and loading in directory-name order makes the last directory by name win.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.functions.labels import location_type_label, route_type_label
from punctual.functions.timestamps import parse_yyyymmdd

REGISTRY_COLUMNS = ["id", "feed_version", "feed_start_date", "feed_end_date", "loaded_at"]


def scan_feed_manifests(feeds: DataFrame) -> DataFrame:
    """One row per manifest: trimmed version (directory name when blank) and parsed window."""
    version = F.trim(F.col("feed_version"), F.lit(" \t\n\r\f\v"))
    return feeds.select(
        "feed_dir",
        F.when(version.isNull() | (version == ""), F.col("feed_dir")).otherwise(version).alias("feed_version"),
        parse_yyyymmdd("feed_start_date").alias("feed_start_date"),
        parse_yyyymmdd("feed_end_date").alias("feed_end_date"),
    )


def empty_registry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "id int, feed_version string, feed_start_date date, feed_end_date date, loaded_at timestamp_ntz"
    )


def _load_clock(loaded_at: dt.datetime | None) -> Column:
    if loaded_at is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(loaded_at).cast("timestamp_ntz")


def register_feeds(registry: DataFrame, manifests: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Upsert manifests into the registry on ``feed_version``.

    Manifests are applied in directory-name order: each gets a load time one
    microsecond after the previous one, a known version keeps its id and takes
    the newest window and load time, and a new version gets the next id in
    the order it was first seen.  Versions absent from the manifests stay.

    The manifests are one row per feed directory, so the ordering windows
    below run over a handful of rows.
    """
    by_dir = Window.orderBy("feed_dir")
    stamped = manifests.withColumn(
        "loaded_at", F.timestamp_add("MICROSECOND", F.row_number().over(by_dir), _load_clock(loaded_at))
    )
    per_version = stamped.groupBy("feed_version").agg(
        F.min("feed_dir").alias("first_dir"),
        F.max_by(F.struct("feed_start_date", "feed_end_date", "loaded_at"), "feed_dir").alias("latest"),
    )
    known = registry.select(F.col("feed_version"), F.col("id").alias("known_id"))
    base = registry.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    merged = per_version.join(known, "feed_version", "left")
    new_rank = F.row_number().over(Window.partitionBy(F.col("known_id").isNull()).orderBy("first_dir"))
    updates = merged.select(
        F.coalesce(F.col("known_id"), (base + new_rank).cast("int")).cast("int").alias("id"),
        "feed_version",
        F.col("latest.feed_start_date").alias("feed_start_date"),
        F.col("latest.feed_end_date").alias("feed_end_date"),
        F.col("latest.loaded_at").alias("loaded_at"),
    )
    untouched = registry.join(per_version.select("feed_version"), "feed_version", "left_anti")
    return untouched.select(*REGISTRY_COLUMNS).unionByName(updates.select(*REGISTRY_COLUMNS))


def feed_directories(manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each loaded feed directory to its registry row.

    When two directories share a version the later one by name replaced the
    earlier one's rows, so only the later directory maps to the feed.
    """
    last_dir = manifests.groupBy("feed_version").agg(F.max("feed_dir").alias("feed_dir"))
    return last_dir.join(registry, "feed_version").select(
        "feed_dir", F.col("id").alias("feed_id"), "feed_version", "feed_start_date", "feed_end_date", "loaded_at"
    )


def stage_feed_table(raw: DataFrame, directories: DataFrame) -> DataFrame:
    """Tag a raw schedule table's rows with their feed id; unregistered directories drop.

    Values are copied as given: clock strings unparsed, empty strings kept,
    ids with their leading zeros.  The directory map has one row per feed
    directory, so it is broadcast.
    """
    cols = [c for c in raw.columns if c != "feed_dir"]
    dirs = F.broadcast(directories.select("feed_dir", "feed_id"))
    return raw.join(dirs, "feed_dir", "inner").select("feed_id", *cols)


def precedence(directories: DataFrame) -> DataFrame:
    """(feed_id, loaded_at) for ordering feeds; later ``loaded_at`` then larger id wins."""
    return directories.select("feed_id", "loaded_at")


def _latest_per_key(staged: DataFrame, directories: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    ranked = staged.join(F.broadcast(precedence(directories)), "feed_id")
    best = F.max(F.struct("loaded_at", "feed_id", *attrs)).alias("best")
    return ranked.groupBy(key).agg(best).select(key, *[F.col(f"best.{a}").alias(a) for a in attrs])


def dim_route(staged_routes: DataFrame, directories: DataFrame) -> DataFrame:
    """One row per route from the newest feed that lists it, with a readable type.

    Aggregating ``max(struct(loaded_at, feed_id, ...))`` lets Spark combine
    partially before the shuffle instead of ranking every row.
    """
    latest = _latest_per_key(staged_routes, directories, "route_id", ["route_short_name", "route_type"])
    return latest.select(
        "route_id",
        F.col("route_short_name").alias("short_name"),
        route_type_label(F.col("route_type")).alias("type"),
    )


def dim_stop(staged_stops: DataFrame, directories: DataFrame) -> DataFrame:
    """One row per stop from the newest feed that lists it, with a location-type label."""
    latest = _latest_per_key(staged_stops, directories, "stop_id", ["stop_name", "stop_lat", "stop_lon", "location_type"])
    return latest.select(
        "stop_id",
        F.col("stop_name").alias("name"),
        F.col("stop_lat").alias("lat"),
        F.col("stop_lon").alias("lon"),
        location_type_label(F.col("location_type")).alias("location_type"),
    )


def feed_days(registry: DataFrame) -> DataFrame:
    """One row per calendar day some feed covers, with the governing feed.

    Expanding each inclusive window to its days turns the interval join on
    ``service_date BETWEEN start AND end`` into an equi-join.  The result is
    bounded by the calendar days the registry spans, not by the observations.
    Also returns how many feeds cover each day.
    """
    valid = registry.where(
        F.col("feed_start_date").isNotNull()
        & F.col("feed_end_date").isNotNull()
        & (F.col("feed_start_date") <= F.col("feed_end_date"))
    )
    days = valid.select(
        F.explode(F.sequence("feed_start_date", "feed_end_date")).alias("service_date"),
        F.col("id").alias("feed_id"),
        "feed_version",
        "loaded_at",
    )
    return days.groupBy("service_date").agg(
        F.max(F.struct("loaded_at", "feed_id", "feed_version")).alias("winner"),
        F.count(F.lit(1)).cast("int").alias("covering_feeds"),
    ).select(
        "service_date",
        F.col("winner.feed_id").alias("feed_id"),
        F.col("winner.feed_version").alias("feed_version"),
        "covering_feeds",
    )


def feed_change_impact(registry: DataFrame, stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Scheduled-time shifts between consecutive feeds, per route of the newer feed.

    Feeds are ordered by precedence (``loaded_at``, then id); each feed is
    compared with the one before it.  A scheduled stop is matched across the
    two feeds by trip, stop and its occurrence within the trip (sequence
    numbers differ between feeds); only stops with a valid clock in both
    count.  Output per (from_version, to_version, route_id): matched stops,
    shifted stops, mean and largest absolute shift in seconds.
    """
    from punctual.functions.timestamps import gtfs_clock_seconds

    # One row per registered feed: the ordering window is tiny.
    order = Window.orderBy("loaded_at", "id")
    pairs = registry.select(
        F.lag("id").over(order).alias("from_id"), F.lag("feed_version").over(order).alias("from_version"),
        F.col("id").alias("to_id"), F.col("feed_version").alias("to_version"),
    ).where(F.col("from_id").isNotNull())
    occurrence = Window.partitionBy("feed_id", "trip_id", "stop_id").orderBy("stop_sequence", "arrival_time")
    # A line that the timetable repeats is one visit, not two.
    lines = stop_times.select("feed_id", "trip_id", "stop_id", "stop_sequence", "arrival_time").distinct()
    timed = lines.select(
        "feed_id", "trip_id", "stop_id", F.row_number().over(occurrence).alias("occurrence"),
        gtfs_clock_seconds("arrival_time").alias("clock_s"),
    ).where(F.col("clock_s").isNotNull())
    old = timed.select(F.col("feed_id").alias("from_id"), "trip_id", "stop_id", "occurrence",
                       F.col("clock_s").alias("old_s"))
    new = timed.join(F.broadcast(pairs), timed["feed_id"] == pairs["to_id"]).select(
        "from_id", "from_version", "to_id", "to_version", "trip_id", "stop_id", "occurrence", F.col("clock_s").alias("new_s")
    )
    routes = trips.select(F.col("feed_id").alias("to_id"), "trip_id", "route_id").dropDuplicates(["to_id", "trip_id"])
    matched = new.join(old, ["from_id", "trip_id", "stop_id", "occurrence"]).join(routes, ["to_id", "trip_id"])
    shift = F.col("new_s") - F.col("old_s")
    return matched.groupBy("from_version", "to_version", "route_id").agg(
        F.count(F.lit(1)).alias("matched_stops"),
        F.count_if(shift != 0).alias("shifted_stops"),
        F.avg(shift.cast("double")).alias("mean_shift_seconds"),
        F.max(F.abs(shift)).alias("max_abs_shift_seconds"),
    )
