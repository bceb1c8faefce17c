"""Forecasts of how late a running trip will be at its next measured stop.

A forecast knows the timetable, and positions and weather up to the moment it
is made.  Which stop a position belongs to can look different once later
positions are known, so a run's delay so far is read from each position by
itself.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.timestamps import epoch_micros
from punctual.plans.analysis import CLIP_SECONDS
from punctual.plans.features import temporal_split
from punctual.plans.landing import interval_minutes
from punctual.plans.runs import RUN
from punctual.plans.timetable_effects import LONGEST_DELAY_S

# Boosting rounds and depth of the trees.
TREES, DEPTH = 40, 5

# Train examples in a partition.
PARTITION_EXAMPLES = 20_000


def clamped(delay: str) -> Column:
    """A delay, held within half an hour."""
    return F.greatest(F.least(F.col(delay), F.lit(CLIP_SECONDS)), F.lit(-CLIP_SECONDS))


def known_delays(options: DataFrame) -> DataFrame:
    """Each run's delay at each of its positions (``forecast_at, delay_now, stop_now``) and at the one before (``delay_before``).

    Of the stops near a position the one with the least delay counts.
    """
    usable = options.where(F.abs("match.delay_seconds") <= LONGEST_DELAY_S)
    least = F.min(F.struct(F.abs("match.delay_seconds"), "number", F.col("match.delay_seconds").alias("delay"))).alias("least")
    seen = usable.groupBy(*RUN, F.col("timestamp").alias("forecast_at")).agg(least)
    before = F.lag("least.delay").over(Window.partitionBy(*RUN).orderBy("forecast_at"))
    return seen.select(*RUN, "forecast_at", F.col("least.delay").alias("delay_now"), F.col("least.number").alias("stop_now"), before.alias("delay_before"))


def weather_before(moments: DataFrame, weather: DataFrame) -> DataFrame:
    """The latest ``rain`` and ``temp`` read by each ``forecast_at``, at most an hour or two old."""
    hour = lambda t: F.floor(epoch_micros(t) / 3_600_000_000)
    readings = weather.where("timestamp is not null").select("timestamp", "rain", "temp", F.explode(F.array(hour("timestamp"), hour("timestamp") + 1)).alias("hour"))
    met = moments.select("forecast_at").distinct().withColumn("hour", hour("forecast_at")).join(readings, "hour").where("timestamp <= forecast_at")
    latest = F.max(F.struct("timestamp", "rain", "temp")).alias("latest")
    return met.groupBy("forecast_at").agg(latest).select("forecast_at", "latest.rain", "latest.temp")


def next_stop_examples(matches: DataFrame, options: DataFrame, weather: DataFrame) -> DataFrame:
    """An example for each measured stop after a run's first: what was known at the one before, and the delay that followed.

    ``matches`` are the rows of ``in_travel_order`` and ``options`` those it was given.
    """
    order = Window.partitionBy(*RUN).orderBy("stop_number")
    rows = matches.where(F.abs("delay_seconds") <= LONGEST_DELAY_S)
    rows = rows.withColumn("forecast_at", F.lag("actual_time").over(order)).withColumn("repeated", F.lag(clamped("delay_seconds")).over(order))
    rows = rows.where("forecast_at is not null").withColumn("label", clamped("delay_seconds")).withColumn("date_iso", F.to_date("actual_time"))
    known = rows.join(known_delays(options), [*RUN, "forecast_at"], "left").join(weather_before(rows, weather), "forecast_at", "left")
    ahead = (epoch_micros("scheduled_time") - epoch_micros("forecast_at")) / 1e6
    interval = 60 * interval_minutes(F.col("forecast_at"))
    inputs = [
        F.col("delay_now"), F.col("delay_now") - F.col("delay_before"), ahead, ahead + F.col("delay_now"),
        # A vehicle is next seen at a poll, so where the due time falls between two polls matters.
        F.pmod(ahead, interval), interval, F.col("stop_number"), F.col("stop_number") - F.col("stop_now"),
        F.hour("scheduled_time"), F.weekday("service_date"), F.col("rain"), F.col("temp"),
    ]
    inputs = F.array(*[F.coalesce(i.cast("double"), F.lit(0.0)) for i in inputs]).alias("inputs")
    return temporal_split(known, 0.8, 0.9).select(*RUN, "stop_number", "stop_id", "scheduled_time", "forecast_at", "split", "label", "repeated", inputs)


def dealt_by_run(examples: DataFrame) -> DataFrame:
    """Examples dealt and sorted by key, so that trees do not depend on how they were stored.

    Growing the trees takes hundreds of short passes, so there are no more partitions than the examples fill.
    """
    parts = max(1, math.ceil(examples.count() / PARTITION_EXAMPLES))
    return examples.repartition(parts, *RUN).sortWithinPartitions(*RUN, "stop_number")


def forecast_next_stop(examples: DataFrame) -> DataFrame:
    """The test examples with a ``prediction``, learnt from the train examples, and two simple ones.

    ``mean`` is the mean train label and ``repeated`` the delay at the stop before.
    ``examples`` are read several times and should be stored.
    """
    train, test = (examples.where(F.col("split") == s).withColumn("x", array_to_vector("inputs")) for s in ("train", "test"))
    if test.isEmpty():
        return test.select(*[c for c in test.columns if c != "x"], F.lit(0.0).alias("mean"), F.lit(0.0).alias("prediction"))
    trees = GBTRegressor(featuresCol="x", labelCol="label", maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=20, maxBins=64, seed=7)
    mean = train.select(F.avg("label")).scalar()
    return trees.fit(dealt_by_run(train)).transform(test).drop("x").withColumn("mean", mean)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the root mean squared errors of the model, the mean and the repeated delay."""
    error = lambda name: F.sqrt(F.avg((F.col(name) - F.col("label")) ** 2))
    return forecasts.agg(F.count(F.lit(1)).alias("examples"), error("prediction").alias("model"), error("mean").alias("mean"), error("repeated").alias("repeated"))
