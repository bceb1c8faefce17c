"""A live board of running trips: where each was last seen at a stop, and how late.

Each micro-batch is matched to the timetable and reduced to the latest sighting
of every trip, which is stored under the batch's id.  The board is the latest
of the stored sightings.  So a late poll never replaces a later sighting, a
batch that is repeated after a failure rewrites only its own rows, and the
board is the same however the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctual.functions.timestamps import epoch_micros
from punctual.plans import arrivals, schedule
from punctual.sources.staging import stage_vehicle_rows
from punctual.sources.warehouse import Warehouse
from punctual.streaming.snapshots import vehicle_document_stream

STATUS_COLUMNS = ["trip_id", "service_date", "stop_id", "scheduled_time", "actual_time", "delay_seconds"]
SIGHTINGS_SCHEMA = (
    "trip_id string, stop_id string, scheduled_time timestamp_ntz, actual_time timestamp_ntz, delay_seconds int, "
    "distance_m double, service_date date, batch_id bigint"
)


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Per trip and service date the latest sighting; ties to the nearest, the most punctual, the earliest scheduled, the smaller stop id."""
    order = F.struct(
        (-epoch_micros("actual_time")).alias("age"), "distance_m", F.abs("delay_seconds").alias("off"), "scheduled_time", "stop_id",
        "actual_time", "delay_seconds",
    )
    best = sightings.groupBy("trip_id", "service_date").agg(F.min(order).alias("best"))
    return best.select("trip_id", "service_date", *[F.col(f"best.{c}").alias(c) for c in [*STATUS_COLUMNS[2:], "distance_m"]])


class TripBoard:
    """Stores each batch's latest sightings, and reads the board from them."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.path = warehouse.path("trip_sightings")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clean = arrivals.clean_observations(stage_vehicle_rows(batch)).where(F.col("timestamp").isNotNull())
        assigned = arrivals.assign_feed(clean, schedule.feed_days(self.warehouse.registry()))
        near = arrivals.nearby_stops(assigned, self.warehouse.staged_feed_table("stop_times"), self.warehouse.staged_feed_table("stops"))
        seen = latest_sightings(arrivals.with_schedule(near).withColumnRenamed("timestamp", "actual_time"))
        (seen.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("service_date", "batch_id").parquet(self.path))

    def read(self) -> DataFrame:
        """One row for each trip and service date seen at a stop so far."""
        return latest_sightings(self.warehouse.read("trip_sightings", SIGHTINGS_SCHEMA)).select(*STATUS_COLUMNS)


def stream_trip_status(spark: SparkSession, landing: str, board: TripBoard, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Bring the board up to date with every vehicle document landed since the last start."""
    rows = vehicle_document_stream(spark, landing, max_files)
    return rows.writeStream.foreachBatch(board).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
