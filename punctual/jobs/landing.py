"""Entry points over landed snapshot files: index, statistics, rejects and landing documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.timestamps import localize
from punctual.jobs.context import TransitData
from punctual.plans import landing, outages
from punctual.storage import new_run_dir


def snapshot_index(spark: SparkSession, root: str, as_of: dt.date | None = None,
                   days_back: int | None = None) -> DataFrame:
    """Readable snapshots with their local time, optionally only recent date folders."""
    return landing.snapshot_index(TransitData(spark, root).raw.vehicle_polls, as_of, days_back)


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When each vehicle collector was down: runs of due polls without a readable snapshot."""
    return outages.collection_gaps(snapshot_index(spark, root))


def landing_stats(spark: SparkSession, root: str) -> DataFrame:
    raw = TransitData(spark, root).raw
    return landing.landing_stats(raw.vehicle_polls, raw.vehicle_positions)


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    raw = TransitData(spark, root).raw
    return landing.snapshot_rejects(raw.vehicle_polls, raw.vehicle_positions)


def land_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per poll with a vehicle list, partitioned by local date.

    Returns the written documents read back: path, local time, cadence tags
    and the number of listed vehicles.
    """
    raw = TransitData(spark, root).raw
    out = new_run_dir(spark, "landed")
    landing.write_snapshot_documents(landing.snapshot_documents(raw.vehicle_polls, raw.vehicle_positions), out)
    docs = landing.read_snapshot_documents(spark, out)
    listed = F.coalesce(F.col("data.data.list"), F.col("data.list"))
    return docs.select(
        "path",
        localize(F.col("metadata.timestamp")).alias("timestamp"),
        F.col("metadata.hour").alias("hour"),
        F.col("metadata.day_type").alias("day_type"),
        F.col("metadata.collection_interval_minutes").alias("collection_interval_minutes"),
        F.size(listed).cast("bigint").alias("vehicles"),
    )
