"""Incremental staging of landed snapshot files with Structured Streaming.

Vehicle snapshot documents and weather documents are read with the file
source as they land; each file is processed once.  Progress lives in the
checkpoint folder and the Parquet file sink commits through its own log, so
a stopped and restarted query neither loses nor repeats a file.  Queries run
with ``availableNow`` triggers: each start processes every file landed so far
and stops, which suits both scheduled runs and continuous landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, StringType

from punctual.plans.landing import SNAPSHOT_DOC, read_archive, read_vehicle_archive, scan_vehicle_snapshots
from punctual.schemas import RAW_TABLES
from punctual.sources.staging import stage_vehicle_rows, stage_weather

WEATHER_DOC = StructType(
    [f for f in RAW_TABLES["weather_snapshots"].fields if f.name != "landed_at"]
)


def _doc_schema(base: StructType) -> StructType:
    return StructType(list(base.fields) + [StructField("date", StringType())])


def vehicle_document_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Streaming rows of every vehicle listed in newly landed snapshot documents."""
    reader = spark.readStream.schema(_doc_schema(SNAPSHOT_DOC))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return scan_vehicle_snapshots(reader.json(landing))


def weather_document_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(_doc_schema(WEATHER_DOC))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(landing)


def read_weather_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Batch read of landed weather documents (the same files the stream reads)."""
    return spark.read.schema(_doc_schema(WEATHER_DOC)).json(landing).drop("date")


def _to_staging(staged: DataFrame, staging: str, checkpoint: str) -> StreamingQuery:
    dated = staged.withColumn("obs_date", F.to_date("timestamp"))
    return (
        dated.writeStream.format("parquet")
        .option("path", staging)
        .option("checkpointLocation", checkpoint)
        .partitionBy("obs_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_vehicle_staging(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                           max_files: int | None = None) -> StreamingQuery:
    """Append every newly landed vehicle document's rows to the staging table, once."""
    rows = vehicle_document_stream(spark, landing, max_files)
    return _to_staging(stage_vehicle_rows(rows), staging, checkpoint)


def stream_weather_staging(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                           max_files: int | None = None) -> StreamingQuery:
    """Append every newly landed weather document to the weather staging table, once."""
    docs = weather_document_stream(spark, landing, max_files)
    return _to_staging(stage_weather(docs), staging, checkpoint)


def read_weather_archive(reader, root: str) -> DataFrame:
    """Weather files of an archive, ready for ``stage_weather``; see ``read_archive``."""
    return read_archive(reader, root, StructType([f for f in WEATHER_DOC.fields if f.name != "path"]))


def stream_vehicle_archive(spark: SparkSession, root: str, staging: str, checkpoint: str) -> StreamingQuery:
    """Append the vehicles of every file new in an archive to the staging table, once."""
    polls = read_vehicle_archive(spark.readStream, root).where("not unreadable")
    return _to_staging(stage_vehicle_rows(scan_vehicle_snapshots(polls)), staging, checkpoint)


def stream_weather_archive(spark: SparkSession, root: str, staging: str, checkpoint: str) -> StreamingQuery:
    """Append every weather file new in an archive to the staging table, once."""
    return _to_staging(stage_weather(read_weather_archive(spark.readStream, root).where("not unreadable")), staging, checkpoint)


def weather_documents_of(snapshots: DataFrame) -> DataFrame:
    """Weather snapshot rows as landable documents with their local date."""
    from punctual.functions.timestamps import localize

    return snapshots.select("path", "metadata", "data", F.to_date(localize("metadata.timestamp")).alias("date"))
