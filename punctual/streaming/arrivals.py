"""Keep the fact table current while vehicle snapshots land.

Each micro-batch of newly landed vehicle rows is staged by service day and
batch id (a replayed batch rewrites its own partitions, so rows never
double), the
vehicle dimension takes the batch's attributes where they are the newest seen, and the facts of every
service date the batch touches are recomputed from all staged observations
and merged on the natural key.  A late or closer observation therefore
replaces the earlier fact whenever its service date is recomputed.  State
lives in the warehouse tables; no watermark is needed because any service
date can be recomputed at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from punctual.schemas import STAGED_VEHICLES
from punctual.sources.staging import stage_vehicle_rows
from punctual.sources.warehouse import Warehouse
from punctual.streaming.snapshots import vehicle_document_stream


class ArrivalStream:
    """Micro-batch handler that stages a batch and refreshes the facts it affects."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def batches(self) -> str:
        return self.warehouse.path("stg_vehicles_batches")

    def staged(self, days: list) -> DataFrame:
        """Staged rows of some service days, from every batch so far (partition-pruned)."""
        spark = self.warehouse.spark
        full = StructType(list(STAGED_VEHICLES.fields) + [
            StructField("service_day", DateType()), StructField("batch_id", LongType())])
        try:
            stored = spark.read.schema(full).parquet(self.batches)
        except AnalysisException:
            return spark.createDataFrame([], STAGED_VEHICLES)
        return stored.where(F.col("service_day").isin(*days)).drop("service_day", "batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.col("service_date"), F.to_date("timestamp"))
        staged = stage_vehicle_rows(batch).withColumn("service_day", day).withColumn("batch_id", F.lit(int(batch_id)))
        # Idempotent: a replayed batch rewrites exactly its own (service day, batch) partitions.
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("service_day", "batch_id").parquet(self.batches))
        spark = self.warehouse.spark
        full = StructType(list(STAGED_VEHICLES.fields) + [
            StructField("service_day", DateType()), StructField("batch_id", LongType())])
        mine = spark.read.schema(full).parquet(self.batches).where(F.col("batch_id") == int(batch_id))
        self.warehouse.upsert_newer_vehicles(mine.drop("service_day", "batch_id"))
        # The days one batch touches are bounded by the calendar span of its polls.
        days = [r[0] for r in mine.select("service_day").where(F.col("service_day").isNotNull()).distinct().collect()]
        if not days:
            return
        touched = spark.createDataFrame([(d,) for d in days], "service_date date")
        facts, _ = self.warehouse.compute_facts(self.staged(days), touched)
        self.warehouse.merge_facts(facts)


def stream_arrivals(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                    max_files: int | None = None) -> StreamingQuery:
    """Start (availableNow) the arrival-maintenance stream over landed vehicle documents."""
    rows = vehicle_document_stream(spark, landing, max_files)
    return (
        rows.writeStream.foreachBatch(ArrivalStream(warehouse))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
