"""A small stored summary of each route's delays and vehicles per day, from which any period can be reported.

A summary holds the exact number of facts, a quantile sketch of their delays
and a sketch of their distinct vehicles.  Sketches have a bounded size and can
be merged, so a report over weeks or years reads a row for each route and day
instead of the facts, with the same error as for one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sizes of the sketches: for 99 of 100, ranks are within 0.5 % and distinct counts within 2.5 %.
QUANTILE_K, DISTINCT_LG_K = 1024, 14
SKETCH_SCHEMA = "route_id string, events bigint, delays binary, vehicles binary, day date"


def summarise_days(facts: DataFrame, path: str) -> None:
    """Store the summaries of all days that ``facts`` cover; a day's earlier summaries are replaced.

    ``facts`` must hold every fact of those days.
    """
    summaries = facts.groupBy("route_id", F.to_date("actual_time").alias("day")).agg(
        F.count("*").alias("events"),
        F.kll_sketch_agg_bigint(F.col("delay_seconds").cast("bigint"), QUANTILE_K).alias("delays"),
        F.hll_sketch_agg("vehicle_id", DISTINCT_LG_K).alias("vehicles"),
    )
    (summaries.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row for each route and day."""
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def delay_report(summaries: DataFrame, period: Column) -> DataFrame:
    """Per route and ``period`` (an expression of ``day``): facts, approximate vehicles, and approximate delay quantiles."""
    merged = summaries.groupBy("route_id", period).agg(
        F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"), F.kll_merge_agg_bigint("delays").alias("delays"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("int").alias(f"p{round(100 * q)}")
    return merged.select(*[c for c in merged.columns if c != "delays"], *[quantile(q) for q in (0.5, 0.9, 0.95)])


def weekly_delays(summaries: DataFrame) -> DataFrame:
    """``delay_report`` by weeks, named by their Monday."""
    return delay_report(summaries, F.to_date(F.date_trunc("week", "day")).alias("week_start"))
