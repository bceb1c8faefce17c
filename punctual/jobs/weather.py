"""Entry points for matching snapshots to historical weather and backfilling weather files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.timestamps import localize
from punctual.jobs.context import TransitData
from punctual.plans import landing, weather
from punctual.storage import materialize, new_run_dir

# Metadata written into backfilled weather documents.
WEATHER_SOURCE = "hourly-archive"
WEATHER_LOCATION = "Budapest"
WEATHER_LAT = 47.4973
WEATHER_LON = 19.0408


def _timed_polls(data: TransitData) -> DataFrame:
    polls = data.raw.vehicle_polls
    return polls.where(localize("polled_at").isNotNull()).select("path", "polled_at")


def nearest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each timed snapshot's nearest historical reading within an hour."""
    data = TransitData(spark, root)
    return weather.nearest_weather(_timed_polls(data), data.raw.weather_history)


def weather_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Date folders whose readable snapshots lack a weather file, with counts."""
    data = TransitData(spark, root)
    index = landing.snapshot_index(data.raw.vehicle_polls)
    return weather.weather_backfill_plan(index, data.raw.weather_snapshots)


def write_missing_weather(data: TransitData, weather_files: DataFrame, target: str, as_of: dt.date | None = None,
                          days_back: int | None = None) -> DataFrame:
    """Append a weather document to ``target`` for every readable poll without a file in ``weather_files`` that history can serve.

    Returns the polls with ``has_weather`` as it was before.
    """
    polls = data.raw.vehicle_polls
    index = landing.snapshot_index(polls, as_of, days_back)
    flagged = weather.snapshots_with_weather(index, weather_files)
    needed = flagged.where(~F.col("has_weather")).select("path").join(polls.select("path", "polled_at"), "path")
    matches = weather.nearest_weather(needed, data.raw.weather_history)
    docs = weather.weather_documents(matches, needed, WEATHER_SOURCE, WEATHER_LOCATION, WEATHER_LAT, WEATHER_LON)
    docs = materialize(docs, "missing_weather")  # ``weather_files`` may be read from the target
    docs.write.mode("append").partitionBy("date").json(target)
    return flagged


def weather_backfill(spark: SparkSession, root: str, as_of: dt.date | None = None,
                     days_back: int | None = None, out: str | None = None) -> DataFrame:
    """Match snapshots lacking weather to the nearest reading, write the documents, summarise.

    Snapshots that already have weather are skipped; documents go to ``out``
    (a fresh folder in the shared folder by default), partitioned by date.
    """
    data, target = TransitData(spark, root), out or new_run_dir(spark, "weather_backfill")
    flagged = write_missing_weather(data, data.raw.weather_snapshots, target, as_of, days_back)
    written = spark.read.schema("path string").json(target)
    return weather.backfill_summary(flagged, written.select(weather.vehicle_path(F.col("path")).alias("path")))
