"""Model inputs from the mart: top routes, features, temporal split, scaling, sequences."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.plans.analysis import CLIP_SECONDS

# Periods of the cyclical calendar features, in feature order.
CYCLES = [("hour", 24), ("minute", 60), ("weekday", 7), ("month", 12)]
WEATHER_FEATURES = ["temp", "rain", "wind_speed", "humidity", "cloudiness"]
# Rush hours (inclusive) on any day.
RUSH_HOURS = [7, 8, 9, 16, 17, 18]
# 0-based positions of the continuous features that are standardised:
# 8 cyclical, 5 weather and the rain x rush interaction.
SCALED_POSITIONS = list(range(13)) + [15]
KEY = ["trip_id", "stop_id", "scheduled_time"]


def keep_top_routes(mart: DataFrame, n: int = 50) -> DataFrame:
    """Mart rows of the ``n`` routes with most rows (ties by route id).

    The ranking is a top-k over one row per route; the chosen ids (at most
    ``n``) are broadcast into a semi join.
    """
    counts = mart.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("route_id")).limit(n).select("route_id")
    return mart.join(F.broadcast(top), "route_id", "left_semi").select(*mart.columns)


def vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-NULL labels of a categorical column.

    Used for the route-type and weather-category labels, whose values come
    from fixed code maps, so the list is small whatever the data size.
    """
    return [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]


def vocabularies(df: DataFrame, cols: list[str]) -> list[list[str]]:
    """``vocabulary`` for several columns in one aggregation pass."""
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return [list(row[c]) for c in cols]


def feature_names(route_types: list[str], categories: list[str]) -> list[str]:
    names = [f"{c}_{fn}" for c, _ in CYCLES for fn in ("sin", "cos")]
    names += WEATHER_FEATURES + ["is_weekend", "rush", "rain_x_rush"]
    names += [f"rt_{v}" for v in route_types] + [f"wc_{v}" for v in categories]
    return names


def delay_features(kept: DataFrame, route_types: list[str] | None = None,
                   categories: list[str] | None = None, limit: int = CLIP_SECONDS) -> DataFrame:
    """Clipped target and the ordered feature vector per mart row with a delay.

    Vocabularies default to the labels present in these rows; pass them to
    reuse a vocabulary chosen elsewhere.  Every NULL feature becomes 0.
    """
    rows = kept.where(F.col("delay_seconds").isNotNull())
    rts = route_types if route_types is not None else vocabulary(rows, "route_type")
    cats = categories if categories is not None else vocabulary(rows, "weather_category")
    two_pi = 2.0 * math.pi
    feats: list[Column] = []
    for col, period in CYCLES:
        angle = F.lit(two_pi) * F.col(col).cast("double") / F.lit(float(period))
        feats += [F.sin(angle), F.cos(angle)]
    feats += [F.col(c).cast("double") for c in WEATHER_FEATURES]
    rush = F.col("hour").isin(*RUSH_HOURS).cast("double")
    feats += [F.col("is_weekend").cast("double"), rush, F.coalesce(F.col("rain"), F.lit(0.0)) * rush]
    feats += [F.col("route_type").eqNullSafe(v).cast("double") for v in rts]
    feats += [F.col("weather_category").eqNullSafe(v).cast("double") for v in cats]
    target = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.col("delay_seconds")))
    return rows.select(
        *KEY, "route_id", "date_iso", target.cast("int").alias("target"),
        F.array(*[F.coalesce(f, F.lit(0.0)) for f in feats]).alias("features"),
    )


def temporal_split(df: DataFrame, train: float = 0.8, validation: float = 0.9) -> DataFrame:
    """Label rows train / validation / test by the rank of their date among all dates.

    Date ``i`` (0-based, ascending) of ``n`` is train when i <= floor(0.8 n),
    validation when i <= floor(0.9 n), else test.  The ranking runs over the
    distinct dates only (one row per calendar day) and is broadcast back.
    """
    dates = df.select("date_iso").where(F.col("date_iso").isNotNull()).distinct()
    ranked = dates.withColumn("i", F.row_number().over(Window.orderBy("date_iso")) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    )
    split = F.when(F.col("i") <= F.floor(F.col("n") * train), "train").when(
        F.col("i") <= F.floor(F.col("n") * validation), "validation"
    ).otherwise("test")
    labels = ranked.select("date_iso", split.alias("split"))
    return df.join(F.broadcast(labels), "date_iso", "inner")


def standardize(split_rows: DataFrame, width: int, positions: list[int] = SCALED_POSITIONS) -> DataFrame:
    """z-score the given feature positions with train mean and population std (0 -> 1).

    ``width`` is the length of the feature vectors (see ``feature_names``).

    The train statistics are one scalar subquery (an array of means and
    deviations), evaluated once and applied to every split.
    """
    train = split_rows.where(F.col("split") == "train")
    stats = train.select(
        F.array(*[F.avg(F.col("features")[p]) for p in positions]).alias("m"),
        F.array(*[F.stddev_pop(F.col("features")[p]) for p in positions]).alias("s"),
    )
    means = stats.select("m").scalar()
    stds = stats.select("s").scalar()
    index = {p: i for i, p in enumerate(positions)}

    def scaled(p: int) -> Column:
        x = F.col("features")[p]
        if p not in index:
            return x
        m = F.get(means, index[p])
        s = F.get(stds, index[p])
        s = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        return (x - m) / s

    return split_rows.select(
        *KEY, "route_id", "split", "target", F.array(*[scaled(p) for p in range(width)]).alias("features")
    )


def positions(df: DataFrame, group: list[str]) -> DataFrame:
    """0-based position of each row within its group, ordered by (scheduled_time, trip, stop).

    Counts per (group, day) are prefix-summed over the days of each group
    (one row per group and day), and rows are numbered only within one day,
    so no task ever holds a whole group.
    """
    day = F.to_date("scheduled_time")
    dated = df.withColumn("_day", day)
    per_day = dated.groupBy(*group, "_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    within = F.row_number().over(Window.partitionBy(*group, "_day").orderBy("scheduled_time", "trip_id", "stop_id")) - 1
    return dated.withColumn("_rn", within).join(offsets, [*group, "_day"]).withColumn(
        "p", (F.col("_offset") + F.col("_rn")).cast("long")
    ).drop("_day", "_rn", "_offset")


def build_sequences(scaled: DataFrame, length: int = 12, chunk: int = 100_000) -> DataFrame:
    """Examples of ``length`` consecutive earlier feature rows per (split, route).

    Rows are cut into chunks of ``chunk`` positions; each chunk also receives
    the ``length`` rows before it, so a sliding window per (split, route,
    chunk) sees every history while no window partition exceeds
    ``chunk + length`` rows.
    """
    if chunk < length:
        raise ValueError("chunk must be at least the sequence length")
    group = ["split", "route_id"]
    placed = positions(scaled, group)
    own = placed.withColumn("_chunk", F.floor(F.col("p") / chunk)).withColumn("_halo", F.lit(False))
    halo = placed.where(F.pmod(F.col("p"), F.lit(chunk)) >= chunk - length).withColumn(
        "_chunk", F.floor(F.col("p") / chunk) + 1
    ).withColumn("_halo", F.lit(True))
    rows = own.unionByName(halo)
    frame = Window.partitionBy(*group, "_chunk").orderBy("p").rowsBetween(-length, -1)
    history = F.collect_list(F.col("features").cast("array<float>")).over(frame)
    seq = rows.withColumn("sequence", history).where(~F.col("_halo") & (F.col("p") >= length))
    return seq.where(F.size("sequence") == length).select(
        *KEY, "split", "route_id", "sequence", F.col("target").cast("float").alias("label")
    )
