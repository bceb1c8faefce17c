"""The analytics mart: arrival facts joined to every dimension, with labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.labels import part_of_day, weather_category
from punctual.operators.keys import hashed_key
from punctual.schemas import MART_COLUMNS


def calendar_of_minute(facts: DataFrame) -> DataFrame:
    """The time dimension's columns computed from ``time_minute``.

    Equal to a join with ``dimensions.dim_time`` over every year of the facts,
    as its rows are a pure function of the minute.
    """
    t = F.col("time_minute")
    return facts.withColumns({
        "date_iso": F.to_date(t), "year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t),
        "hour": F.hour(t), "minute": F.minute(t), "weekday": F.weekday(t), "is_weekend": F.weekday(t) >= 5,
    })


def analytics_mart(
    facts: DataFrame,
    dim_time: DataFrame | None,
    dim_weather: DataFrame,
    dim_route: DataFrame,
    dim_stop: DataFrame,
    dim_vehicle: DataFrame,
) -> DataFrame:
    """Star join of facts with time, weather and route (inner) and stop and vehicle (left).

    Calendar columns describe the observation minute.  With ``dim_time``
    None its columns are computed from each fact's minute, so no year is
    missing; a stored time table is joined.  Weather hours are bounded by the
    calendar, so they are broadcast; the other dimensions are left to adaptive
    execution, which broadcasts them after measuring them.
    """
    if "id" in facts.columns:
        keyed = facts.withColumnRenamed("id", "event_id")
    else:
        keyed = facts.withColumn("event_id", hashed_key("trip_id", "stop_id", "scheduled_time"))
    if dim_time is None:
        timed = calendar_of_minute(keyed)
    else:
        timed = keyed.join(dim_time.select(
            F.col("timestamp").alias("time_minute"), "date_iso", "year", "month", "day", "hour", "minute",
            "weekday", "is_weekend",
        ), "time_minute", "inner")
    weather = F.broadcast(dim_weather.select(
        F.col("timestamp").alias("weather_hour"), "temp", "rain", "wind_speed", "condition", "cloudiness",
        "humidity",
    ))
    routes = dim_route.select(
        "route_id", F.col("short_name").alias("route_name"), F.col("type").alias("route_type")
    )
    stops = dim_stop.select("stop_id", F.col("name").alias("stop_name"), F.col("location_type").alias("stop_type"))
    vehicles = dim_vehicle.select(
        F.col("vehicle_id"), F.col("vehicle_id").alias("vehicle_natural_id"),
        F.col("model").alias("vehicle_model"), F.col("label").alias("vehicle_label"), "license_plate",
    )
    joined = (
        timed.join(weather, "weather_hour", "inner")
        .join(routes, "route_id", "inner")
        .join(stops, "stop_id", "left")
        .join(vehicles, "vehicle_id", "left")
    )
    labelled = joined.withColumn("part_of_day", part_of_day(F.col("hour"))).withColumn(
        "weather_category", weather_category(F.col("rain"), F.col("condition"), F.col("cloudiness"))
    )
    return labelled.select(*MART_COLUMNS)
