"""Session settings the jobs rely on.

All wall-clock arithmetic in this library works on ``TIMESTAMP_NTZ`` values.
A few Spark expressions still consult the session time zone, so every job
pins the session to UTC before it builds a plan; the local Central European
clock is carried in the data, never in the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings applied by ``configure``: UTC session clock, adaptive execution with
# partition coalescing and skew-join splitting.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs and return the session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC clock)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("punctual")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())
