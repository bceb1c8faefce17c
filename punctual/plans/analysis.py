"""Delay reports over the analytics mart.

Every report is a single aggregation (or a few) over the mart; only the small
aggregated results are ordered or joined.  Exact quantiles use ``percentile``
(linear interpolation between closest ranks); the ``approx_*`` reports use
``percentile_approx`` and ``approx_count_distinct`` for full-history scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.functions.labels import PARTS_OF_DAY, WEEKDAY_LABELS, weekday_label
from punctual.schemas import ANALYSIS_COLUMNS
from punctual.storage import ensure_checkpoint_dir, materialize

# Delays are clipped to this many seconds either way for histograms and targets.
CLIP_SECONDS = 1800

# Columns of the correlation matrix, in output order.
CORRELATION_COLUMNS = ["delay_seconds", "temp", "rain", "wind_speed", "humidity", "cloudiness", "hour", "weekday"]

# Columns ``describe_columns`` covers; the last three are times, reported in epoch microseconds.
DESCRIBE_NUMERIC = ["delay_seconds", "year", "month", "day", "hour", "minute", "weekday", "temp", "rain",
                    "wind_speed", "humidity", "cloudiness"]
DESCRIBE_TIMES = ["scheduled_time", "actual_time", "date_iso"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mart_overview(mart: DataFrame) -> DataFrame:
    return mart.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date_iso").alias("first_date"),
        F.max("date_iso").alias("last_date"),
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("stop_id").alias("stops"),
        F.count_distinct("vehicle_natural_id").alias("vehicles"),
    )


def null_profile(mart: DataFrame, columns: list[str] = ANALYSIS_COLUMNS) -> DataFrame:
    """NULL counts of the analysis columns in one pass; columns without NULLs are left out."""
    counts = mart.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])).alias("x")
    ).select("x.column_name", "x.nulls")
    return stacked.where(F.col("nulls") > 0)


def _as_double(c: str, mart: DataFrame) -> Column:
    dtype = mart.schema[c].dataType.simpleString()
    if dtype.startswith("timestamp"):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c)).cast("double")
    if dtype == "date":
        return F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c).cast("timestamp_ntz")
        ).cast("double")
    return F.col(c).cast("double")


# Columns whose distinct values grow with the data; their quartiles are computed
# without gathering every distinct value into one buffer.
UNBOUNDED_DOMAIN = ["scheduled_time", "actual_time"]


def describe_columns(mart: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric or time column.

    The needed columns are materialised once (as doubles).  All statistics
    except the quartiles of the unbounded time columns come from a single
    aggregation; ``percentile`` is exact and fine for the small domains of the
    other columns, while the two time columns use ``exact_quantiles``.
    """
    from punctual.operators.quantiles import exact_quantiles

    ensure_checkpoint_dir(mart.sparkSession)
    cols = DESCRIBE_NUMERIC + DESCRIBE_TIMES
    values = materialize(mart.select(*[_as_double(c, mart).alias(c) for c in cols]), "describe")
    aggs = []
    for c in cols:
        v = F.col(c)
        std = F.lit(None).cast("double") if c in DESCRIBE_TIMES else F.stddev_samp(v)
        # Epoch microseconds exceed double precision when summed; average them exactly.
        mean = F.avg(v.cast("decimal(38,0)")).cast("double") if c in DESCRIBE_TIMES else F.avg(v)
        if c in UNBOUNDED_DOMAIN:
            q = exact_quantiles(values, c, [0.25, 0.5, 0.75])
            quartiles = [F.lit(q[p]).cast("double") for p in (0.25, 0.5, 0.75)]
        else:
            quartiles = [F.percentile(v, F.lit(p)) for p in (0.25, 0.5, 0.75)]
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                mean.alias("mean"),
                std.alias("std"),
                F.min(v).alias("min"),
                quartiles[0].alias("q25"),
                quartiles[1].alias("q50"),
                quartiles[2].alias("q75"),
                F.max(v).alias("max"),
            ).alias(c)
        )
    wide = values.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("x")).select("x.*")


def delay_summary(mart: DataFrame) -> DataFrame:
    d = F.col("delay_seconds")
    return mart.where(d.isNotNull()).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(d).alias("mean_delay"),
        F.median(d).cast("double").alias("median_delay"),
        F.stddev_samp(d).alias("std_delay"),
        F.min(d).alias("min_delay"),
        F.max(d).alias("max_delay"),
    )


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` between its observed extremes, empty bins included.

    The values are first reduced to one checkpointed column, so the extremes
    (scalar subqueries) and the bin counts read that column instead of
    recomputing its source.  A value's bin is ``floor((v - lo) / width)``, moved
    by one where rounding puts it across an edge as shown, the maximum going to
    the last bin; if all values are equal the range is value +- 0.5.
    """
    ensure_checkpoint_dir(spark)
    v = F.col(col)
    present = materialize(values.select(v.cast("double").alias("v")).where(F.col("v").isNotNull()), "histogram")
    lo0 = present.select(F.min("v")).scalar()
    hi0 = present.select(F.max("v")).scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    near = F.floor((F.col("v") - lo) / width)
    exact = near - (F.col("v") < lo + near * width).cast("int") + (F.col("v") >= lo + (near + 1) * width).cast("int")
    idx = F.least(exact, F.lit(bins - 1)).cast("int")
    counts = present.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = frame.select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
    ).where(F.col("lower").isNotNull())
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def clipped_delay(limit: int = CLIP_SECONDS) -> Column:
    d = F.col("delay_seconds")
    return F.when(d.isNotNull(), F.greatest(F.lit(-limit), F.least(F.lit(limit), d)))


def delay_histogram(spark: SparkSession, mart: DataFrame, bins: int = 80, limit: int = CLIP_SECONDS) -> DataFrame:
    return histogram(spark, mart.select(clipped_delay(limit).alias("v")), "v", bins)


def delay_box_stats(spark: SparkSession, mart: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the outlier count of unclipped delays.

    The delays are reduced to one checkpointed column; quartiles and whiskers
    are scalar subqueries over it and the outliers one more pass.
    """
    ensure_checkpoint_dir(spark)
    d = F.col("delay_seconds")
    present = materialize(mart.select(d).where(d.isNotNull()), "box_stats")
    q1 = present.select(F.percentile(d, F.lit(0.25))).scalar()
    med = present.select(F.percentile(d, F.lit(0.5))).scalar()
    q3 = present.select(F.percentile(d, F.lit(0.75))).scalar()
    iqr = q3 - q1
    lower = present.select(F.min(F.when(d >= q1 - 1.5 * iqr, d))).scalar()
    upper = present.select(F.max(F.when(d <= q3 + 1.5 * iqr, d))).scalar()
    counted = present.agg(
        F.count(F.lit(1)).alias("n"), F.count_if((d < lower) | (d > upper)).alias("outliers")
    ).where(F.col("n") > 0)
    return counted.select(
        q1.cast("double").alias("q1"), med.cast("double").alias("median"), q3.cast("double").alias("q3"),
        iqr.cast("double").alias("iqr"), lower.cast("int").alias("lower_whisker"),
        upper.cast("int").alias("upper_whisker"), F.col("outliers").cast("bigint"),
    )


def delay_by_hour(mart: DataFrame) -> DataFrame:
    d = F.col("delay_seconds")
    return mart.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count(d).alias("events"), F.avg(d).alias("mean_delay")
    )


def delay_by_weekday(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("weekday").isNotNull()).groupBy("weekday").agg(
        F.avg("delay_seconds").alias("mean_delay")
    ).select("weekday", weekday_label(F.col("weekday")).alias("label"), "mean_delay")


def delay_by_part_of_day(spark: SparkSession, mart: DataFrame) -> DataFrame:
    """Mean delay for Morning, Afternoon, Evening and Night, always four rows in that order."""
    order = spark.createDataFrame(
        [(i + 1, name) for i, (name, _, _) in enumerate(PARTS_OF_DAY)], "position int, part_of_day string"
    )
    means = mart.groupBy("part_of_day").agg(F.avg("delay_seconds").alias("mean_delay"))
    return F.broadcast(order).join(means, "part_of_day", "left").select("position", "part_of_day", "mean_delay")


def delay_heatmap(mart: DataFrame) -> DataFrame:
    """Hour x weekday mean delay; all seven weekday columns exist even when empty."""
    pivot = mart.where(F.col("hour").isNotNull()).groupBy("hour").pivot("weekday", list(range(7))).agg(
        F.avg("delay_seconds")
    )
    return pivot.select(
        "hour", *[F.col(str(i)).cast("double").alias(WEEKDAY_LABELS[i].lower()) for i in range(7)]
    )


def _ranked_means(mart: DataFrame, key: str, descending: bool) -> DataFrame:
    means = mart.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg("delay_seconds").alias("mean_delay"))
    order = F.col("mean_delay").desc_nulls_last() if descending else F.col("mean_delay").asc_nulls_last()
    # One row per category: the ranking window runs over a handful of rows.
    return means.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col(key))).cast("int"))


def delay_by_weather(mart: DataFrame) -> DataFrame:
    return _ranked_means(mart, "weather_category", descending=False)


def delay_by_route_type(mart: DataFrame) -> DataFrame:
    return _ranked_means(mart, "route_type", descending=True)


def rain_delay_effect(mart: DataFrame) -> DataFrame:
    """How much later each route type runs in rain, plainly and between comparable events.

    Comparable events share route, hour and kind of day (weekend or not), so
    that rain at rush hour is not taken for the rush itself.  Groups weigh by
    their rainy events.
    """
    rainy = F.col("weather_category") == "Rainy"
    delay = F.greatest(F.least(F.col("delay_seconds"), F.lit(CLIP_SECONDS)), F.lit(-CLIP_SECONDS))
    events = mart.where(F.col("delay_seconds").isNotNull() & F.col("route_type").isNotNull())
    groups = events.groupBy("route_type", "route_id", "hour", "is_weekend").agg(
        F.count_if(rainy).alias("rainy"), F.count_if(~rainy).alias("dry"),
        F.coalesce(F.sum(F.when(rainy, delay)), F.lit(0)).alias("rainy_sum"),
        F.coalesce(F.sum(F.when(~rainy, delay)), F.lit(0)).alias("dry_sum"),
    )
    both = (F.col("rainy") > 0) & (F.col("dry") > 0)
    lateness = F.when(both, F.col("rainy_sum") - F.col("rainy") * F.col("dry_sum") / F.col("dry"))
    compared = F.coalesce(F.sum(F.when(both, F.col("rainy"))), F.lit(0))
    return groups.groupBy("route_type").agg(
        F.sum("rainy").alias("rainy_events"), F.sum("dry").alias("dry_events"), compared.alias("compared_events"),
        (F.try_divide(F.sum("rainy_sum"), F.sum("rainy")) - F.try_divide(F.sum("dry_sum"), F.sum("dry"))).alias("raw_difference"),
        F.try_divide(F.sum(lateness), compared).alias("adjusted_difference"),
    )


def events_by_route_type(mart: DataFrame) -> DataFrame:
    counts = mart.where(F.col("route_type").isNotNull()).groupBy("route_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("route_type"))).cast("int")
    )


def correlation_matrix(mart: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation for every ordered pair over the rows where both are present.

    All columns but the delay take one value for each hour of weather and hour
    of the week, so facts are first summed up over those; only these sums are
    paired.  A constant column gives NULL.
    """
    calendar = [c for c in columns if c != "delay_seconds"]
    delay = F.col("delay_seconds").cast("double")
    sums = mart.groupBy(*[F.col(c).cast("double").alias(c) for c in calendar]).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.count(delay).cast("double").alias("n_delay"),
        F.sum(delay).alias("delay"), F.sum(delay * delay).alias("squares"), F.min(delay).alias("low"), F.max(delay).alias("high"),
    )

    def entry(a: str, b: str) -> Column:
        """The sums of a pair over one group of facts; the delay, if any, is given first."""
        x, y = F.col(a) if a in calendar else None, F.col(b) if b in calendar else None
        n = F.col("n" if a in calendar else "n_delay")
        sx, sxx, x_low, x_high = (F.col("delay"), F.col("squares"), F.col("low"), F.col("high")) if x is None else (n * x, n * x * x, x, x)
        sy, syy, y_low, y_high = (sx, sxx, x_low, x_high) if y is None else (n * y, n * y * y, y, y)
        values = {"n": n, "sx": sx, "sy": sy, "sxx": sxx, "syy": syy, "sxy": sxx if y is None else sx * y,
                  "x_low": x_low, "x_high": x_high, "y_low": y_low, "y_high": y_high}
        both = sx.isNotNull() & sy.isNotNull()
        return F.when(both, F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), *[v.alias(k) for k, v in values.items()]))

    ordered = sorted(columns, key=lambda c: c in calendar)
    pairs = [entry(a, b) for i, a in enumerate(ordered) for b in ordered[i:]]
    total = [F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    ends = [F.min("x_low").alias("x_low"), F.max("x_high").alias("x_high"), F.min("y_low").alias("y_low"), F.max("y_high").alias("y_high")]
    per_pair = sums.select(F.inline(F.array_compact(F.array(*pairs)))).groupBy("col_a", "col_b").agg(*total, *ends)
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    varied = (n >= 2) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    spread = F.sqrt(F.col("sxx") - sx * sx / n) * F.sqrt(F.col("syy") - sy * sy / n)
    half = per_pair.select("col_a", "col_b", F.when(varied, (F.col("sxy") - sx * sy / n) / spread).alias("corr"))
    mirrored = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr"
    )
    # Pairs with no rows at all still appear, with NULL.
    grid = mart.sparkSession.createDataFrame([(a, b) for a in columns for b in columns], "col_a string, col_b string")
    return F.broadcast(grid).join(half.unionByName(mirrored), ["col_a", "col_b"], "left")


def most_delayed_routes(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (route, name) groups with the highest mean delay (top-k, ties by route id)."""
    groups = mart.where(F.col("route_id").isNotNull() & F.col("route_name").isNotNull()).groupBy(
        "route_id", "route_name"
    ).agg(F.avg("delay_seconds").alias("mean_delay"), F.count(F.lit(1)).alias("events")).where(
        F.col("mean_delay").isNotNull()
    )
    top = groups.orderBy(F.col("mean_delay").desc(), F.col("route_id"), F.col("route_name")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_delay").desc(), F.col("route_id"), F.col("route_name"))).cast("int")
    )
    return ranked.select(
        "rank", "route_id", "route_name",
        F.concat(F.col("route_name"), F.lit(" ("), F.col("route_id"), F.lit(")")).alias("label"),
        "mean_delay", "events",
    )


def sample_events(mart: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` rows without replacement.

    Each row gets a pseudo-random priority hashed from the seed and its key;
    the ``n`` smallest priorities (a top-k, not a global sort) form the sample.
    """
    prio = F.xxhash64(F.lit(seed), F.col("trip_id"), F.col("stop_id"), F.col("scheduled_time"))
    cols = ["trip_id", "stop_id", "scheduled_time", "delay_seconds", "temp", "rain"]
    return mart.select(*cols, prio.alias("_p")).orderBy("_p", "trip_id", "stop_id", "scheduled_time").limit(n).select(*cols)


def approx_delay_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay quantiles per route with ``percentile_approx`` (mergeable sketches)."""
    d = F.col("delay_seconds")
    qs = F.percentile_approx(d, [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    out = mart.where(d.isNotNull() & F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("events"), qs.alias("q")
    )
    names = ["p05", "p25", "p50", "p75", "p95"]
    return out.select("route_id", "events", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct_vehicles(staged_vehicles: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Observations and approximate distinct vehicles per observation date (HyperLogLog++)."""
    rows = staged_vehicles.where(F.col("timestamp").isNotNull() & F.col("vehicle_id").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
    )


# Delay above which an arrival counts as late in the stop profile, in seconds.
LATE_AFTER_SECONDS = 180


def stop_delay_profile(mart: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per stop and hour of day: events with a delay, mean and exact median delay, late share.

    Shows where lateness builds up.  One grouped aggregation; the exact
    median's buffer is per group and holds that group's distinct integer
    delays.
    """
    d = F.col("delay_seconds")
    rows = mart.where(F.col("stop_id").isNotNull() & F.col("hour").isNotNull() & d.isNotNull())
    return rows.groupBy("stop_id", "hour").agg(
        F.max("stop_name").alias("stop_name"),
        F.count(F.lit(1)).alias("events"),
        F.avg(d).alias("mean_delay"),
        F.median(d).cast("double").alias("median_delay"),
        (F.count_if(d > late_after) / F.count(F.lit(1))).alias("late_share"),
    ).select("stop_id", "stop_name", "hour", "events", "mean_delay", "median_delay", "late_share")


def headway_regularity(mart: DataFrame) -> DataFrame:
    """Observed against scheduled gaps between consecutive arrivals of a route at a stop.

    Arrivals are ordered by scheduled time (then trip) within (route, stop,
    scheduled day), so each window partition is one stop's day on one route.
    Per route, stop and scheduled hour: pairs of consecutive arrivals, mean
    scheduled gap, mean observed gap and mean absolute difference, in seconds.
    """
    day = F.to_date("scheduled_time")
    w = Window.partitionBy("route_id", "stop_id", day).orderBy("scheduled_time", "trip_id")
    rows = mart.where(F.col("route_id").isNotNull() & F.col("stop_id").isNotNull() & F.col("actual_time").isNotNull())
    gaps = rows.select(
        "route_id", "stop_id", F.hour("scheduled_time").alias("hour"),
        F.timestamp_diff("SECOND", F.lag("scheduled_time").over(w), F.col("scheduled_time")).alias("scheduled_gap"),
        (F.timestamp_diff("MICROSECOND", F.lag("actual_time").over(w), F.col("actual_time")) / 1e6).alias("observed_gap"),
    ).where(F.col("scheduled_gap").isNotNull())
    return gaps.groupBy("route_id", "stop_id", "hour").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("scheduled_gap").alias("mean_scheduled_gap"),
        F.avg("observed_gap").alias("mean_observed_gap"),
        F.avg(F.abs(F.col("observed_gap") - F.col("scheduled_gap"))).alias("mean_abs_deviation"),
    )
