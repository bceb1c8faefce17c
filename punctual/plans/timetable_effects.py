"""How delays relate to the timetable: growth from stop to stop, estimates for the stops between, and before and after a new feed.

The reports take arrival facts that also carry the ``service_date`` and
``feed_id`` of their observation (see ``TransitData.run_facts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.timestamps import gtfs_clock_seconds, instant_after_midnight

# A larger delay belongs to another day's run of the trip.
LONGEST_DELAY_S = 43_200


def same_day_facts(facts: DataFrame) -> DataFrame:
    """Facts whose delay can belong to their own day's run."""
    return facts.where(F.abs("delay_seconds") <= LONGEST_DELAY_S)


def timed_lines(stop_times: DataFrame) -> DataFrame:
    """Timetable lines that have a time, with their place ``number`` (1, 2, 3, ...) within the trip.

    Repeated lines count once; lines without a time count too.
    """
    place = F.dense_rank().over(Window.partitionBy("feed_id", "trip_id").orderBy("stop_sequence"))
    lines = stop_times.select("feed_id", "trip_id", "stop_id", "stop_sequence", gtfs_clock_seconds("arrival_time").alias("clock_s"))
    return lines.withColumn("number", place).where(F.col("clock_s").isNotNull()).drop("stop_sequence")


def measured_stops(facts: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Facts of their own day's run with their stop's ``number`` and the run's ``next`` measured stop.

    A stop that a trip lists twice with one time has the lower number.
    """
    numbers = timed_lines(stop_times).groupBy("feed_id", "trip_id", "stop_id", "clock_s").agg(F.min("number").alias("number"))
    midnight = F.col("service_date").cast("timestamp_ntz")
    clocked = same_day_facts(facts).withColumn("clock_s", F.timestamp_diff("SECOND", midnight, F.col("scheduled_time")).cast("int"))
    placed = clocked.join(numbers, ["feed_id", "trip_id", "stop_id", "clock_s"])
    run = Window.partitionBy("trip_id", "service_date").orderBy("number")
    return placed.withColumn("next", F.lead(F.struct("number", "delay_seconds", "actual_time", "clock_s")).over(run))


def route_delay_propagation(facts: DataFrame, stop_times: DataFrame) -> DataFrame:
    """How a trip's delay changes from one measured stop to the next, per route and hour.

    Two measured stops of a run form a pair if the later one was reached later.
    ``mean_change`` covers neighbouring stops; ``change_per_stop`` covers all
    pairs, by the stops between them.  Positive values mean growing delay.
    """
    pairs = measured_stops(facts, stop_times).where(F.col("next.actual_time") > F.col("actual_time")).select(
        "route_id",
        F.hour("actual_time").alias("hour"),
        (F.col("next.delay_seconds") - F.col("delay_seconds")).alias("change"),
        (F.col("next.number") - F.col("number")).alias("steps"),
    )
    return pairs.groupBy("route_id", "hour").agg(
        F.count_if(F.col("steps") == 1).alias("adjacent_pairs"),
        F.avg(F.when(F.col("steps") == 1, F.col("change"))).alias("mean_change"),
        F.count(F.lit(1)).alias("pairs"),
        (F.sum("change") / F.sum("steps")).alias("change_per_stop"),
    )


def fill_unobserved_stops(facts: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Measured delays, and estimates for the timed stops that a trip passed between two measured ones.

    An estimate lies on the line between both delays by scheduled time.  Two
    measured stops count if the later one was reached later; a stop scheduled
    outside their times gets no estimate.
    """
    measured = measured_stops(facts, stop_times)
    paired = F.col("next.actual_time") > F.col("actual_time")
    last = F.when(paired, F.col("next.number") - 1).otherwise(F.col("number"))
    passed = measured.select(
        "feed_id", "trip_id", "service_date", F.col("number").alias("from_number"), F.explode(F.sequence("number", last)).alias("number"),
        F.col("clock_s").alias("s1"), F.col("delay_seconds").alias("d1"), F.col("next.clock_s").alias("s2"), F.col("next.delay_seconds").alias("d2"),
    )
    lines = timed_lines(stop_times).distinct()
    own, s, s1, s2 = F.col("number") == F.col("from_number"), F.col("clock_s"), F.col("s1"), F.col("s2")
    between = (F.col("d1") * (s2 - s).cast("double") + F.col("d2") * (s - s1).cast("double")) / (s2 - s1)
    return passed.join(lines, ["feed_id", "trip_id", "number"]).where(own | s.between(s1, s2)).select(
        "trip_id", "service_date", F.col("number").alias("stop_number"), "stop_id",
        instant_after_midnight("service_date", "clock_s").alias("scheduled_time"), own.alias("measured"),
        F.when(own | (s1 == s2), F.col("d1").cast("double")).otherwise(between).alias("delay"),
    )


def retimed_routes(changes: DataFrame, stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """The routes (``after_id, route_id``) of which some trip has other times at a stop than in the feed before."""
    timed = stop_times.select("feed_id", "trip_id", "stop_id", gtfs_clock_seconds("arrival_time").alias("clock_s"))
    # A trip's times at one stop: one, or a few where it runs in a loop.
    times = timed.where(F.col("clock_s").isNotNull()).groupBy("feed_id", "trip_id", "stop_id").agg(
        F.array_sort(F.collect_set("clock_s")).alias("times"))
    links = F.broadcast(changes.select("before_id", "after_id"))
    new = times.withColumnsRenamed({"feed_id": "after_id", "times": "new_times"}).join(links, "after_id")
    old = times.withColumnsRenamed({"feed_id": "before_id", "times": "old_times"})
    moved = new.join(old, ["before_id", "trip_id", "stop_id"]).where("new_times != old_times").select("after_id", "trip_id").distinct()
    listed = trips.select(F.col("feed_id").alias("after_id"), "trip_id", "route_id")
    return moved.join(listed, ["after_id", "trip_id"]).select("after_id", "route_id").distinct()


def feed_change_delay_effect(facts: DataFrame, registry: DataFrame, stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Measured delay of each route under consecutive feeds, and whether the newer one retimed it.

    A median's buffer holds one route's distinct whole-second delays of at most
    half a day.
    """
    order = Window.orderBy("loaded_at", "id")  # one row per registered feed
    changes = registry.select(
        F.lag("id").over(order).alias("before_id"), F.lag("feed_version").over(order).alias("before_feed"),
        F.col("id").alias("after_id"), F.col("feed_version").alias("after_feed"),
    ).where(F.col("before_id").isNotNull())
    measured = same_day_facts(facts).groupBy("feed_id", "route_id").agg(
        F.count(F.lit(1)).alias("events"), F.avg("delay_seconds").alias("mean"), F.median("delay_seconds").cast("double").alias("median"))
    sides = F.broadcast(changes.withColumn("feed_id", F.explode(F.array("before_id", "after_id")))).join(measured, "feed_id")

    def under(side: str, value: str):
        return F.max(F.when(F.col("feed_id") == F.col(f"{side}_id"), F.col(value)))

    effects = sides.groupBy("before_feed", "after_feed", "after_id", "route_id").agg(
        *[F.coalesce(under(s, "events"), F.lit(0)).alias(f"events_{s}") for s in ("before", "after")],
        *[under(s, v).alias(f"{v}_{s}") for v in ("mean", "median") for s in ("before", "after")],
    )
    retimed = retimed_routes(changes, stop_times, trips).withColumn("retimed", F.lit(True))
    return effects.join(retimed, ["after_id", "route_id"], "left").select(
        "before_feed", "after_feed", "route_id", F.coalesce("retimed", F.lit(False)).alias("retimed"),
        "events_before", "events_after", "mean_before", "mean_after", "median_before", "median_after",
        (F.col("mean_after") - F.col("mean_before")).alias("mean_change"),
    )
