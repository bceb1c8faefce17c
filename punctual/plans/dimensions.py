"""Time, weather and vehicle dimensions of the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.timestamps import epoch, round_hour_half_even


def minutes_in_years(start_year: int, end_year: int) -> int:
    start = dt.datetime(start_year, 1, 1)
    end = dt.datetime(end_year + 1, 1, 1)
    return int((end - start).total_seconds() // 60)


def dim_time(spark: SparkSession, start_year: int = 2025, end_year: int = 2026) -> DataFrame:
    """One row per minute of the inclusive year range with its calendar parts.

    ``id`` is the minute count since 1970, so it is stable across reruns.
    ``weekday`` counts Monday as 0 and the weekend is Saturday and Sunday.
    The table is generated by ``spark.range``; its size is fixed by the years.
    """
    n = minutes_in_years(start_year, end_year)
    first = int((dt.datetime(start_year, 1, 1) - dt.datetime(1970, 1, 1)).total_seconds() // 60)
    minutes = spark.range(first, first + n, numPartitions=max(1, n // 500_000))
    ts = F.timestamp_add("MINUTE", F.col("id"), epoch())
    return minutes.select(F.col("id").cast("int").alias("id"), ts.alias("timestamp")).select(
        "id",
        "timestamp",
        F.year("timestamp").alias("year"),
        F.month("timestamp").alias("month"),
        F.dayofmonth("timestamp").alias("day"),
        F.hour("timestamp").alias("hour"),
        F.minute("timestamp").alias("minute"),
        F.weekday("timestamp").alias("weekday"),
        (F.weekday("timestamp") >= 5).alias("is_weekend"),
        F.to_date("timestamp").alias("date_iso"),
    )


def dim_weather(staged_weather: DataFrame) -> DataFrame:
    """One row per rounded hour: the reading with the earliest timestamp in it.

    Rounding is to the nearest hour with exact halves to the even hour.  Among
    rows sharing the earliest timestamp the lowest temperature wins (NULL
    last).  ``min(struct)`` aggregates partially before the shuffle.
    """
    hourly = staged_weather.where(F.col("timestamp").isNotNull()).withColumn(
        "hour_ts", round_hour_half_even("timestamp")
    )
    best = F.min(
        F.struct(
            "timestamp",
            F.col("temp").isNull().alias("_temp_null"),
            "temp",
            "rain",
            "wind_speed",
            F.col("weather_main").alias("condition"),
            "humidity",
            "cloudiness",
        )
    ).alias("best")
    return hourly.groupBy("hour_ts").agg(best).select(
        F.col("hour_ts").alias("timestamp"),
        *[F.col(f"best.{c}").alias(c) for c in ["temp", "rain", "wind_speed", "condition", "humidity", "cloudiness"]],
    )


def dim_vehicle(staged_vehicles: DataFrame) -> DataFrame:
    """Latest model, label and plate per vehicle from uncleaned staging."""
    return latest_vehicle_rows(staged_vehicles).drop("seen")


def latest_vehicle_rows(staged_vehicles: DataFrame) -> DataFrame:
    """Latest model, label and plate per vehicle, and when that row was ``seen``.

    The latest row is the one with the greatest timestamp, except that a row
    with no timestamp ranks first; ties go to the larger poll id.
    """
    best = F.max(
        F.struct(
            F.col("timestamp").isNull().alias("_ts_null"),
            "timestamp",
            "poll_id",
            "model",
            "label",
            "license_plate",
        )
    ).alias("best")
    return staged_vehicles.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(best).select(
        "vehicle_id", F.col("best.model").alias("model"), F.col("best.label").alias("label"),
        F.col("best.license_plate").alias("license_plate"),
        F.struct("best._ts_null", "best.timestamp", "best.poll_id").alias("seen"),
    )
