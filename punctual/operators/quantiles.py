"""Exact quantiles without collecting a column into one task.

Spark's ``percentile`` merges every distinct value of a column into a single
final buffer.  That is fine for small domains (integer delays, calendar parts)
but not for timestamps, whose distinct values grow with the data.  Here the
distinct values and their counts are range-partitioned and ordered, each
partition computes running counts, a table with one row per partition turns
them into global ranks, and only the values at the needed ranks are read
back.  A hot value is a single (value, count) row, so skew cannot build up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.storage import ensure_checkpoint_dir, materialize


def exact_quantiles(df: DataFrame, col: str, probs: list[float], partitions: int | None = None) -> dict[float, float | None]:
    """Quantiles of a numeric column with linear interpolation between closest ranks.

    Returns {p: value}; all None when the column has no non-NULL value.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    counts = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("c")
    )
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(n_parts, "v").withColumn("pid", F.spark_partition_id()), "quantile_ranks")
    within = ranged.withColumn(
        "cum", F.sum("c").over(Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = ranged.groupBy("pid").agg(F.sum("c").alias("t"))
    # One row per partition: the running total over partitions is tiny.
    offsets = totals.withColumn(
        "off", F.coalesce(F.sum("t").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("pid", "off")
    ranked = within.join(F.broadcast(offsets), "pid").select(
        "v", (F.col("off") + F.col("cum") - F.col("c")).alias("start"), (F.col("off") + F.col("cum")).alias("end")
    )
    n = ranged.agg(F.sum("c")).first()[0]
    if not n:
        return {p: None for p in probs}
    wanted = {}
    for p in probs:
        h = (n - 1) * p
        k = int(h)
        wanted[p] = (k, min(k + 1, n - 1), h - k)
    ranks = sorted({r for k, k1, _ in wanted.values() for r in (k, k1)})
    cond = None
    for r in ranks:
        c = (F.col("start") <= r) & (F.lit(r) < F.col("end"))
        cond = c if cond is None else (cond | c)
    found = ranked.where(cond).select("v", "start", "end").collect()

    def at(r: int) -> float:
        for row in found:
            if row.start <= r < row.end:
                return row.v
        raise AssertionError("rank not found")

    return {p: at(k) + (at(k1) - at(k)) * frac for p, (k, k1, frac) in wanted.items()}
