"""Turn arrivals that were left out for lack of weather into facts, once history has the weather.

A weather document is written for every poll that has none and that historical
readings can serve.  The hours these documents add are worked out against the
stored weather dimension, the facts of the service dates seen in those hours
are computed again, and only the facts that rest on an added hour are merged.
The dimension takes the hours last, so a run that was cut short is made up for
by the next; a run with nothing to add changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.timestamps import round_hour_half_even
from punctual.jobs.context import TransitData
from punctual.jobs.warehouse import fresh_warehouse
from punctual.jobs.weather import write_missing_weather
from punctual.operators.upsert import insert_missing
from punctual.plans import arrivals, dimensions
from punctual.schemas import FACT_COLUMNS
from punctual.sources.staging import stage_weather
from punctual.sources.warehouse import DIM_WEATHER_SCHEMA, Warehouse
from punctual.storage import materialize
from punctual.streaming.snapshots import read_weather_documents

log = logging.getLogger(__name__)


def backfilled_files(warehouse: Warehouse) -> DataFrame:
    """The ``path`` of every weather document that earlier runs wrote."""
    try:
        return read_weather_documents(warehouse.spark, warehouse.path("weather_documents")).select("path")
    except AnalysisException:  # the first run
        return warehouse.spark.createDataFrame([], "path string")


def recover_facts(warehouse: Warehouse, data: TransitData) -> int:
    """Backfill missing weather and merge the facts it completes; returns how many were recovered."""
    known = data.raw.weather_snapshots.select("path").union(backfilled_files(warehouse))
    write_missing_weather(data, known, warehouse.path("weather_documents"))
    current = warehouse.read("dim_weather", DIM_WEATHER_SCHEMA)
    hours = dimensions.dim_weather(stage_weather(read_weather_documents(warehouse.spark, warehouse.path("weather_documents"))))
    added = materialize(hours.join(current.select("timestamp"), "timestamp", "left_anti"), "added_hours")
    if added.isEmpty():
        return 0
    # One row for each hour of the calendar.
    wanted = F.broadcast(added.select(F.col("timestamp").alias("weather_hour")))
    seen = arrivals.clean_observations(warehouse.staged_vehicles()).withColumn("weather_hour", round_hour_half_even("timestamp"))
    dates = materialize(seen.join(wanted, "weather_hour", "left_semi").select("service_date").distinct(), "affected_dates")
    facts, _ = warehouse.compute_facts(service_dates=dates, weather=added)
    recovered = facts.count()
    warehouse.merge_facts(facts)
    warehouse.replace("recovered_hours", insert_missing(recovered_hours(warehouse), added.select("timestamp"), ["timestamp"]))
    warehouse.upsert_weather_hours(added)
    log.info("%d facts recovered by weather of %d more hours", recovered, added.count())
    return recovered


def recovered_hours(warehouse: Warehouse) -> DataFrame:
    """The hours whose weather came from a backfill."""
    return warehouse.read("recovered_hours", "timestamp timestamp_ntz")


def facts_with_recovery(warehouse: Warehouse) -> DataFrame:
    """The stored facts, ``recovered`` telling those that a weather backfill made possible."""
    hours = F.broadcast(recovered_hours(warehouse).select(F.col("timestamp").alias("weather_hour"), F.lit(True).alias("added")))
    return warehouse.facts().join(hours, "weather_hour", "left").select(*FACT_COLUMNS, F.coalesce("added", F.lit(False)).alias("recovered"))


def recover_weatherless_facts(spark: SparkSession, root: str) -> DataFrame:
    """A warehouse's facts after missing weather was filled in from history."""
    data, warehouse = TransitData(spark, root), fresh_warehouse(spark)
    warehouse.load_schedule(data)
    warehouse.run_elt(data)
    recover_facts(warehouse, data)
    return facts_with_recovery(warehouse)
