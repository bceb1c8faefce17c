"""Entry points for the batch warehouse jobs; each builds a fresh warehouse in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.jobs.context import TransitData
from punctual.sources.warehouse import Warehouse
from punctual.storage import new_run_dir


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def raw_to_stage(spark: SparkSession, root: str) -> DataFrame:
    """Reload vehicle and weather staging from every landed file; rows per staging table."""
    return fresh_warehouse(spark).raw_to_stage(TransitData(spark, root))


def stage_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load schedule and staging, then build dimensions and facts; size and quality measures."""
    data = TransitData(spark, root)
    warehouse = fresh_warehouse(spark)
    warehouse.load_schedule(data)
    warehouse.raw_to_stage(data)
    return warehouse.stage_to_warehouse()


def run_elt(spark: SparkSession, root: str) -> DataFrame:
    """The daily batch job on a warehouse whose schedule is loaded; returns the fact table."""
    data = TransitData(spark, root)
    warehouse = fresh_warehouse(spark)
    warehouse.load_schedule(data)
    return warehouse.run_elt(data)
