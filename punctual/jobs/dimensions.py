"""Entry points for the vehicle and weather dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.jobs.context import TransitData
from punctual.operators.keys import vehicle_key


def dim_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Latest attributes per vehicle from uncleaned staging."""
    return TransitData(spark, root).dim_vehicle


def dim_weather(spark: SparkSession, root: str) -> DataFrame:
    """Earliest staged reading per rounded hour."""
    return TransitData(spark, root).dim_weather


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable 64-bit ids for the vehicle dimension."""
    return vehicle_key(TransitData(spark, root).dim_vehicle).select("vehicle_id", "id")
