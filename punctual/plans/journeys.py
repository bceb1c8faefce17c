"""Which stops passengers reach from each stop in a given time, changes included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.timestamps import gtfs_clock_seconds
from punctual.plans.transfers import walkable_stops
from punctual.storage import materialize

# Time to walk to a stop nearby, in seconds.
WALK_S = 180


def rides(stop_times: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """Rides without a change between two times: ``stop_id, departs, to_stop, arrives``.

    Only departures in the time asked about are paired with their trip's later stops.
    """
    lines = stop_times.select("trip_id", "stop_id", "stop_sequence", gtfs_clock_seconds("departure_time").alias("departs"), gtfs_clock_seconds("arrival_time").alias("arrives"))
    off = lines.where(F.col("arrives").between(start_s, end_s)).select("trip_id", F.col("stop_id").alias("to_stop"), F.col("stop_sequence").alias("later"), "arrives")
    on = lines.where(F.col("departs").between(start_s, end_s)).drop("arrives")
    pairs = on.join(off, "trip_id").where("later > stop_sequence and arrives >= departs and to_stop != stop_id")
    return pairs.groupBy("stop_id", "departs", "to_stop").agg(F.min("arrives").alias("arrives"))


def earliest_arrivals(stop_times: DataFrame, stops: DataFrame, start_s: int, limit_s: int) -> DataFrame:
    """``travel_seconds`` from each served stop to every other that can be reached within ``limit_s`` of ``start_s``.

    Both tables hold one feed.  Each step extends only the journeys that the
    step before made possible or faster, by one ride or one walk, until none is.
    """
    end_s = start_s + limit_s
    served = stop_times.select("stop_id").distinct()
    ride = materialize(rides(stop_times, start_s, end_s), "rides")
    near = walkable_stops(stops.join(served, "stop_id")).where("from_stop != to_stop")
    near = materialize(near.select(F.col("from_stop").alias("stop_id"), "to_stop"), "walks")
    best = new = materialize(served.select(F.col("stop_id").alias("origin"), "stop_id", F.lit(start_s).alias("reached")), "journeys")
    while not new.isEmpty():
        ridden = new.join(ride, "stop_id").where("departs >= reached").select("origin", F.col("to_stop").alias("stop_id"), F.col("arrives").alias("reached"))
        walked = new.join(near, "stop_id").select("origin", F.col("to_stop").alias("stop_id"), (F.col("reached") + WALK_S).alias("reached"))
        found = ridden.union(walked).where(F.col("reached") <= end_s).groupBy("origin", "stop_id").agg(F.min("reached").alias("reached"))
        known = best.withColumnRenamed("reached", "known")
        new = materialize(found.join(known, ["origin", "stop_id"], "left").where("known is null or reached < known").drop("known"), "journeys")
        best = materialize(best.union(new).groupBy("origin", "stop_id").agg(F.min("reached").alias("reached")), "journeys")
    return best.where("origin != stop_id").select(
        F.col("origin").alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"), (F.col("reached") - start_s).cast("int").alias("travel_seconds"))
