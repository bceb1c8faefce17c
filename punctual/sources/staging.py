"""Flatten landed polls and weather files into the staging tables.

The staged vehicle table holds one row per vehicle listed in a readable poll,
typed and stamped with the poll's local wall-clock time; the staged weather
table holds one row per weather file.  Both are written partitioned by
observation date so later jobs prune to the dates they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from punctual.functions.timestamps import LOCAL_ZONE, localize, parse_yyyymmdd

# Payload kinds of a landed poll: two readable envelopes, no list, cut-off file.
READABLE_PAYLOADS = ["nested", "flat", "missing"]
PAYLOAD_WITHOUT_LIST = "missing"
PAYLOAD_TRUNCATED = "truncated"


def _load_time() -> Column:
    return F.current_timestamp().cast("timestamp_ntz")


def stage_vehicle_rows(rows: DataFrame, zone: str = LOCAL_ZONE, source: str = "poll_id") -> DataFrame:
    """Type one row per listed vehicle that carries its poll's raw time string ``polled_at``
    (or its already localized ``timestamp``).

    Ids, plates, labels, models, status and speed are copied exactly; bearing is
    rounded half to even; the timestamp is the poll time as local wall clock;
    ``service_date`` is kept only when it is an eight-character real date.
    ``source`` is the column that tells which poll a row comes from.
    """
    ts = F.col("timestamp") if "timestamp" in rows.columns else localize("polled_at", zone)
    return rows.select(
        source,
        "vehicle_id",
        "trip_id",
        "route_id",
        F.col("location.lat").alias("lat"),
        F.col("location.lon").alias("lon"),
        F.bround("bearing", 0).cast("int").alias("bearing"),
        "speed",
        "license_plate",
        "label",
        "model",
        "status",
        ts.alias("timestamp"),
        parse_yyyymmdd("service_date").alias("service_date"),
        _load_time().alias("created_at"),
    )


def stage_vehicles(positions: DataFrame, polls: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One typed row per listed vehicle of every poll that has a vehicle list.

    A truncated poll keeps the rows that were read from it.  The poll time is
    localized on the poll side (one row per landed file) before the join, not
    once per listed vehicle.
    """
    poll_times = polls.where(F.col("payload") != PAYLOAD_WITHOUT_LIST).select(
        "poll_id", localize("polled_at", zone).alias("timestamp")
    )
    return stage_vehicle_rows(positions.join(poll_times, "poll_id", "inner"), zone)


def stage_weather(snapshots: DataFrame, zone: str = LOCAL_ZONE, source: tuple[str, ...] = ()) -> DataFrame:
    """One row per weather file: reading fields flattened, rain defaulting to 0; ``source`` columns are kept as they are."""
    first = F.get(F.col("data.weather"), 0)
    return snapshots.select(
        *source,
        localize("metadata.timestamp", zone).alias("timestamp"),
        F.col("data.main.temp").alias("temp"),
        F.col("data.main.pressure").alias("pressure"),
        F.col("data.main.humidity").alias("humidity"),
        F.col("data.wind.speed").alias("wind_speed"),
        F.col("data.wind.deg").alias("wind_deg"),
        F.coalesce(F.col("data.rain").getField("1h"), F.lit(0.0)).alias("rain"),
        F.col("data.clouds.all").alias("cloudiness"),
        first.getField("main").alias("weather_main"),
        first.getField("description").alias("weather_description"),
        _load_time().alias("created_at"),
    )


def write_partitioned_by_date(df: DataFrame, path: str, ts_col: str = "timestamp") -> None:
    """Replace the table at ``path`` with ``df``, partitioned by the date of ``ts_col``.

    Rows are clustered by date with a rebalance hint, so each task writes few
    files while adaptive execution splits a date that holds an outsized share.
    """
    dated = df.withColumn("obs_date", F.to_date(ts_col))
    (dated.hint("rebalance", "obs_date").write.mode("overwrite").partitionBy("obs_date").parquet(path))


def read_staged(spark, path: str, schema) -> DataFrame:
    """Read a staging table written by this module, without its partition column."""
    full = StructType(list(schema.fields) + [StructField("obs_date", DateType(), True)])
    return spark.read.schema(full).parquet(path).drop("obs_date")
