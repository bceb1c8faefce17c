"""Export the analytics mart to CSV and read such an export back.

The CSV carries a header; text with commas, quotes or line breaks is quoted
with inner quotes doubled; NULL is an empty field and an empty string is
``""``; timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from punctual.schemas import ANALYSIS_COLUMNS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# When reading, an unquoted empty field is NULL and a quoted one the empty string.  The
# parser already yields NULL for unquoted empty fields; a null marker that no text can
# equal keeps it from turning the empty string into NULL as well.
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0001"}


def export_mart(mart: DataFrame, path: str) -> None:
    """Write every mart row once, all columns, as CSV files with a header."""
    mart.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_mart_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the mart's schema."""
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)


# Types of the 23 analysis columns when read back from CSV.
ANALYSIS_TYPES = {
    "delay_seconds": "int", "scheduled_time": "timestamp_ntz", "actual_time": "timestamp_ntz",
    "date_iso": "timestamp_ntz", "year": "int", "month": "int", "day": "int", "hour": "int", "minute": "int",
    "weekday": "int", "is_weekend": "boolean", "part_of_day": "string", "temp": "double", "rain": "double",
    "wind_speed": "double", "humidity": "int", "cloudiness": "int", "weather_category": "string",
    "route_id": "string", "route_name": "string", "route_type": "string", "stop_id": "string",
    "vehicle_natural_id": "string",
}


def scan_mart_csv(spark: SparkSession, path: str, header_columns: list[str]) -> DataFrame:
    """Read an export keeping the 23 analysis columns, parsing dates and narrowing numbers.

    Every field is read as text first (bound by header name), then cast, so
    dates become timestamps and integers stay integers.
    """
    text = StructType([StructField(c, StringType()) for c in header_columns])
    raw = spark.read.options(**_READ_OPTIONS).schema(text).csv(path)
    return raw.select(*[F.col(c).try_cast(ANALYSIS_TYPES[c]).alias(c) for c in ANALYSIS_COLUMNS])
