"""Stable surrogate keys.

Keys are pure functions of the natural key, so the same entity gets the same
id in every run, under any row order or partitioning, and regardless of which
other rows are present.  Time keys are minute and hour counts; vehicle and
fact keys are 64-bit xxHash values of the natural key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.timestamps import epoch


def hashed_key(*cols: str | Column) -> Column:
    """64-bit key of a natural key (xxHash64 of its parts)."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def vehicle_key(df: DataFrame, natural: str = "vehicle_id") -> DataFrame:
    return df.withColumn("id", hashed_key(natural))


def hour_key(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("HOUR", epoch(), c).cast("int")
