"""Explicit schemas of the raw feeds, staging tables and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOCATION = _struct(("lat", DoubleType()), ("lon", DoubleType()))

# One weather reading as the weather service returns it.
WEATHER_MAIN = _struct(("temp", DoubleType()), ("pressure", IntegerType()), ("humidity", IntegerType()))
WEATHER_WIND = _struct(("speed", DoubleType()), ("deg", IntegerType()))
WEATHER_CLOUDS = _struct(("all", IntegerType()))
WEATHER_RAIN = _struct(("1h", DoubleType()), ("3h", DoubleType()))
WEATHER_CONDITIONS = ArrayType(_struct(("main", StringType()), ("description", StringType())))
READING = _struct(
    ("dt", LongType()),
    ("main", WEATHER_MAIN),
    ("wind", WEATHER_WIND),
    ("clouds", WEATHER_CLOUDS),
    ("rain", WEATHER_RAIN),
    ("weather", WEATHER_CONDITIONS),
)

RAW_TABLES: dict[str, StructType] = {
    "vehicle_positions": _struct(
        ("poll_id", LongType()),
        ("vehicle_id", StringType()),
        ("trip_id", StringType()),
        ("route_id", StringType()),
        ("location", LOCATION),
        ("bearing", DoubleType()),
        ("speed", DoubleType()),
        ("license_plate", StringType()),
        ("label", StringType()),
        ("model", StringType()),
        ("status", StringType()),
        ("service_date", StringType()),
    ),
    "vehicle_polls": _struct(
        ("poll_id", LongType()),
        ("path", StringType()),
        ("polled_at", StringType()),
        ("payload", StringType()),
        ("n_bytes", LongType()),
        ("landed_at", TimestampNTZType()),
    ),
    "weather_snapshots": _struct(
        ("path", StringType()),
        (
            "metadata",
            _struct(
                ("timestamp", StringType()),
                ("source", StringType()),
                ("location", StringType()),
                ("lat", DoubleType()),
                ("lon", DoubleType()),
            ),
        ),
        ("data", READING),
        ("landed_at", TimestampNTZType()),
    ),
    "weather_history": _struct(
        ("fetched_date", StringType()),
        ("location", StringType()),
        ("dt", LongType()),
        ("main", WEATHER_MAIN),
        ("wind", WEATHER_WIND),
        ("clouds", WEATHER_CLOUDS),
        ("rain", WEATHER_RAIN),
        ("weather", WEATHER_CONDITIONS),
    ),
    "gtfs_feeds": _struct(
        ("feed_dir", StringType()),
        ("feed_version", StringType()),
        ("feed_start_date", StringType()),
        ("feed_end_date", StringType()),
    ),
    "gtfs_routes": _struct(
        ("feed_dir", StringType()),
        ("route_id", StringType()),
        ("agency_id", StringType()),
        ("route_short_name", StringType()),
        ("route_long_name", StringType()),
        ("route_type", IntegerType()),
        ("route_color", StringType()),
        ("route_text_color", StringType()),
        ("route_desc", StringType()),
    ),
    "gtfs_stops": _struct(
        ("feed_dir", StringType()),
        ("stop_id", StringType()),
        ("stop_name", StringType()),
        ("stop_lat", DoubleType()),
        ("stop_lon", DoubleType()),
        ("location_type", IntegerType()),
        ("parent_station", StringType()),
        ("wheelchair_boarding", IntegerType()),
    ),
    "gtfs_trips": _struct(
        ("feed_dir", StringType()),
        ("route_id", StringType()),
        ("service_id", StringType()),
        ("trip_id", StringType()),
        ("trip_headsign", StringType()),
        ("direction_id", IntegerType()),
        ("block_id", StringType()),
        ("shape_id", StringType()),
        ("wheelchair_accessible", IntegerType()),
        ("bikes_allowed", IntegerType()),
    ),
    "gtfs_stop_times": _struct(
        ("feed_dir", StringType()),
        ("trip_id", StringType()),
        ("arrival_time", StringType()),
        ("departure_time", StringType()),
        ("stop_id", StringType()),
        ("stop_sequence", IntegerType()),
        ("pickup_type", IntegerType()),
        ("drop_off_type", IntegerType()),
        ("shape_dist_traveled", DoubleType()),
    ),
}

# The four schedule tables, keyed by their GTFS file stem.
SCHEDULE_TABLES = {
    "stops": "gtfs_stops",
    "routes": "gtfs_routes",
    "trips": "gtfs_trips",
    "stop_times": "gtfs_stop_times",
}

STAGED_VEHICLES = _struct(
    ("poll_id", LongType()),
    ("vehicle_id", StringType()),
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("bearing", IntegerType()),
    ("speed", DoubleType()),
    ("license_plate", StringType()),
    ("label", StringType()),
    ("model", StringType()),
    ("status", StringType()),
    ("timestamp", TimestampNTZType()),
    ("service_date", DateType()),
    ("created_at", TimestampNTZType()),
)

STAGED_WEATHER = _struct(
    ("timestamp", TimestampNTZType()),
    ("temp", DoubleType()),
    ("pressure", IntegerType()),
    ("humidity", IntegerType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", IntegerType()),
    ("rain", DoubleType()),
    ("cloudiness", IntegerType()),
    ("weather_main", StringType()),
    ("weather_description", StringType()),
    ("created_at", TimestampNTZType()),
)

FACT_COLUMNS = [
    "trip_id",
    "stop_id",
    "scheduled_time",
    "route_id",
    "vehicle_id",
    "delay_seconds",
    "actual_time",
    "lat",
    "lon",
    "status",
    "time_minute",
    "weather_hour",
]
FACT_KEY = ["trip_id", "stop_id", "scheduled_time"]

# The mart's columns in presentation order (``trip_id`` last, used for total orders).
MART_COLUMNS = [
    "event_id", "delay_seconds", "status", "lat", "lon", "scheduled_time", "actual_time",
    "date_iso", "year", "month", "day", "hour", "minute", "weekday", "is_weekend", "part_of_day",
    "temp", "rain", "wind_speed", "condition", "cloudiness", "humidity", "weather_category",
    "route_id", "route_name", "route_type", "stop_id", "stop_name", "stop_type",
    "vehicle_natural_id", "vehicle_model", "vehicle_label", "license_plate", "trip_id",
]

# The 23 columns the delay analysis reads from an exported mart.
ANALYSIS_COLUMNS = [
    "delay_seconds", "scheduled_time", "actual_time", "date_iso", "year", "month", "day", "hour",
    "minute", "weekday", "is_weekend", "part_of_day", "temp", "rain", "wind_speed", "humidity",
    "cloudiness", "weather_category", "route_id", "route_name", "route_type", "stop_id",
    "vehicle_natural_id",
]

BOOLEAN = BooleanType()
