"""Warehouse constraint audit: key uniqueness, not-null keys and references.

Each check yields its offending rows; the report counts them.  A NULL
reference is valid.  Uniqueness checks count every row of a repeated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key appears more than once (keys counted with partial aggregation)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return df.join(counts, keys, "left_semi")


def null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def missing_references(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows with a non-NULL ``col`` that ``parent`` lacks."""
    keys = parent.select(F.col(parent_col).alias(col)).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def constraint_violations(registry: DataFrame, dim_route: DataFrame, dim_stop: DataFrame,
                          dim_vehicle: DataFrame, dim_weather: DataFrame, dim_time: DataFrame,
                          facts: DataFrame) -> dict[str, DataFrame]:
    """Offending rows per named check."""
    fact_key = ["trip_id", "stop_id", "scheduled_time"]
    return {
        "feeds_version_unique": repeated_keys(registry, ["feed_version"]),
        "feeds_dates_not_null": null_keys(registry, ["feed_start_date", "feed_end_date"]),
        "dim_route_key_unique": repeated_keys(dim_route, ["route_id"]),
        "dim_stop_key_unique": repeated_keys(dim_stop, ["stop_id"]),
        "dim_vehicle_key_unique": repeated_keys(dim_vehicle, ["vehicle_id"]),
        "dim_weather_key_unique": repeated_keys(dim_weather, ["timestamp"]),
        "dim_time_key_unique": repeated_keys(dim_time, ["timestamp"]),
        "fact_key_unique": repeated_keys(facts, fact_key),
        "fact_key_not_null": null_keys(facts, fact_key),
        "fact_route_ref": missing_references(facts, "route_id", dim_route, "route_id"),
        "fact_stop_ref": missing_references(facts, "stop_id", dim_stop, "stop_id"),
        "fact_vehicle_ref": missing_references(facts, "vehicle_id", dim_vehicle, "vehicle_id"),
        "fact_time_ref": missing_references(facts, "time_minute", dim_time, "timestamp"),
        "fact_weather_ref": missing_references(facts, "weather_hour", dim_weather, "timestamp"),
    }


def audit_report(violations: dict[str, DataFrame]) -> DataFrame:
    """One row per check with the number of offending rows (0 included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
             for name, df in violations.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
