"""Readers for the raw feed tables, always with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.schemas import RAW_TABLES


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the raw tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)
