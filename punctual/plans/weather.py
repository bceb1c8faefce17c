"""Weather for vehicle snapshots: nearest historical reading, backfill plan and run summary.

A snapshot needs a weather file at the mirrored path (``vehicles/`` ->
``weather/``, ``/vehicles_`` -> ``/weather_``).  Snapshots lacking one are
matched to the nearest hourly reading within an hour either side, and the
matches are written as weather documents partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.timestamps import utc_epoch_seconds, localize
from punctual.operators.asof import nearest_within
from punctual.plans.landing import date_folder

# Largest gap between a snapshot and its reading, in seconds (inclusive).
TOLERANCE_S = 3600


def weather_path(vehicle_path):
    """The weather file path that mirrors a vehicle snapshot path."""
    p = F.regexp_replace(vehicle_path, r"^vehicles/", "weather/")
    return F.regexp_replace(p, r"/vehicles_", "/weather_")


def vehicle_path(weather_file_path):
    """The vehicle snapshot path a weather file mirrors (inverse of ``weather_path``)."""
    p = F.regexp_replace(weather_file_path, r"^weather/", "vehicles/")
    return F.regexp_replace(p, r"/weather_", "/vehicles_")


def readings(history: DataFrame) -> DataFrame:
    """Historical readings with a time, flattened; repeated readings of one ``dt`` keep
    the earliest fetched date (ties: the lower temperature, NULL last)."""
    flat = history.where(F.col("dt").isNotNull()).select(
        "dt",
        "fetched_date",
        F.col("main.temp").alias("temp"),
        F.col("main.pressure").alias("pressure"),
        F.col("main.humidity").alias("humidity"),
        F.col("wind.speed").alias("wind_speed"),
        F.col("wind.deg").alias("wind_deg"),
        F.col("clouds.all").alias("cloudiness"),
        F.coalesce(F.col("rain").getField("1h"), F.lit(0.0)).alias("rain"),
        F.get(F.col("weather"), 0).getField("main").alias("condition"),
    )
    attrs = ["temp", "pressure", "humidity", "wind_speed", "wind_deg", "cloudiness", "rain", "condition"]
    best = F.min(F.struct(F.col("fetched_date").isNull().alias("_fd_null"), "fetched_date", *attrs)).alias("b")
    return flat.groupBy("dt").agg(best).select("dt", *[F.col(f"b.{c}").alias(c) for c in attrs])


def snapshot_instants(snapshots: DataFrame, time_col: str = "polled_at") -> DataFrame:
    """Snapshots (path, raw time) with their whole-second Unix instant."""
    return snapshots.select("path", utc_epoch_seconds(time_col).alias("instant")).where(
        F.col("instant").isNotNull()
    )


def nearest_weather(snapshots: DataFrame, history: DataFrame, tolerance_s: int = TOLERANCE_S) -> DataFrame:
    """Each snapshot's nearest reading within ``tolerance_s`` seconds (earlier reading on ties)."""
    attrs = ["temp", "pressure", "humidity", "wind_speed", "wind_deg", "cloudiness", "rain", "condition"]
    matched = nearest_within(
        snapshot_instants(snapshots), readings(history), "path", "instant", "dt", tolerance_s, carry=attrs
    )
    return matched.select("path", "dt", F.col("gap").cast("bigint").alias("gap_seconds"), *attrs)


def snapshots_with_weather(index: DataFrame, weather_files: DataFrame) -> DataFrame:
    """The index with a flag telling whether the mirrored weather file exists."""
    present = weather_files.select(F.col("path").alias("wpath")).distinct().withColumn("has_weather", F.lit(True))
    keyed = index.withColumn("wpath", weather_path(F.col("path")))
    return keyed.join(present, "wpath", "left").select(
        *index.columns, F.coalesce(F.col("has_weather"), F.lit(False)).alias("has_weather")
    )


def weather_backfill_plan(index: DataFrame, weather_files: DataFrame) -> DataFrame:
    """Date folders whose snapshots lack weather, with how many snapshots each."""
    flagged = snapshots_with_weather(index, weather_files)
    return flagged.where(~F.col("has_weather")).groupBy(date_folder("path").alias("date")).agg(
        F.count(F.lit(1)).alias("snapshots")
    )


def weather_documents(matches: DataFrame, snapshots: DataFrame, source: str, location: str,
                      lat: float, lon: float) -> DataFrame:
    """Weather documents for matched snapshots: snapshot time, source, place and the reading."""
    stamped = matches.join(snapshots.select("path", "polled_at"), "path")
    reading = F.struct(
        F.col("dt"),
        F.struct("temp", "pressure", "humidity").alias("main"),
        F.struct(F.col("wind_speed").alias("speed"), F.col("wind_deg").alias("deg")).alias("wind"),
        F.struct(F.col("cloudiness").alias("all")).alias("clouds"),
        F.struct(F.col("rain").alias("1h")).alias("rain"),
        F.array(F.struct(F.col("condition").alias("main"), F.lit(None).cast("string").alias("description"))).alias("weather"),
    )
    return stamped.select(
        weather_path(F.col("path")).alias("path"),
        F.struct(
            F.col("polled_at").alias("timestamp"), F.lit(source).alias("source"), F.lit(location).alias("location"),
            F.lit(lat).alias("lat"), F.lit(lon).alias("lon"),
        ).alias("metadata"),
        reading.alias("data"),
        F.to_date(localize("polled_at")).alias("date"),
    )


def backfill_summary(flagged: DataFrame, matches: DataFrame) -> DataFrame:
    """Collected, already present, failed, days fetched and total failure of a backfill run."""
    need = flagged.where(~F.col("has_weather"))
    hit = matches.select("path").withColumn("matched", F.lit(True))
    scored = flagged.join(hit, "path", "left")
    out = scored.agg(
        F.count_if(~F.col("has_weather") & F.coalesce(F.col("matched"), F.lit(False))).alias("collected"),
        F.count_if(F.col("has_weather")).alias("already_present"),
        F.count_if(~F.col("has_weather") & ~F.coalesce(F.col("matched"), F.lit(False))).alias("failed"),
    )
    days = need.select(F.count_distinct(date_folder("path"))).scalar()
    return out.select(
        "collected", "already_present", "failed", days.alias("days_fetched"),
        ((F.col("failed") > 0) & (F.col("collected") == 0)).alias("total_failure"),
    )
