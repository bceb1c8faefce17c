"""Nearest as-of join within a tolerance, in both directions.

Spark has no as-of join.  Both sides are keyed by ``floor(t / tolerance)``;
a left row can only meet right rows in its own bucket or the two neighbours,
so the left side is replicated three times and joined on the bucket, the gap
is filtered to the tolerance, and the best match per left row is chosen with
an ordinary ``min(struct(...))`` aggregate.  Work grows with the rows within
one tolerance of each other, never with all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_within(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_t: str,
    right_t: str,
    tolerance: int,
    tie_breakers: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """For each left row (unique ``left_key``) the right row with the smallest ``|Δt|`` <= tolerance.

    Ties go to the earlier right time, then to ``tie_breakers`` ascending.
    Left rows without a match are absent.  Output: left columns, ``carry``
    columns of the right row, and ``gap``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    lb = left.withColumn("_bucket", F.floor(F.col(left_t) / F.lit(tolerance)))
    spread = lb.withColumn("_bucket", F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)))
    rb = right.where(F.col(right_t).isNotNull()).withColumn("_bucket", F.floor(F.col(right_t) / F.lit(tolerance)))
    rcols = [right_t, *tie_breakers, *[c for c in carry if c not in (right_t, *tie_breakers)]]
    rsel = rb.select("_bucket", *[F.col(c).alias(f"_r_{c}") for c in rcols])
    pairs = spread.join(rsel, "_bucket", "inner").withColumn(
        "_gap", F.abs(F.col(f"_r_{right_t}") - F.col(left_t))
    ).where(F.col("_gap") <= tolerance)
    best = F.min(F.struct("_gap", *[F.col(f"_r_{c}") for c in rcols])).alias("_best")
    chosen = pairs.groupBy(left_key).agg(best)
    out = left.join(chosen, left_key, "inner")
    return out.select(
        *left.columns,
        *[F.col(f"_best._r_{c}").alias(c) for c in rcols if c in carry or c == right_t],
        F.col("_best._gap").alias("gap"),
    )
