"""Planned connections between routes, and how often they break.

Arrivals of both routes meet in a join on place and time at once: stops within
walking distance are paired first, then each arrival looks up the arrivals at
those stops in its own and the next stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.geo import grid_cell, haversine_m
from punctual.functions.timestamps import epoch_micros
from punctual.plans.timetable_effects import LONGEST_DELAY_S

# Farthest walk in metres, and shortest and longest planned change in seconds.
WALK_M, SHORTEST_CHANGE_S, LONGEST_CHANGE_S = 200.0, 120, 600
# Grid cells at least as wide as the walk, in degrees (longitudes up to 70 degrees from the equator).
CELL_LAT, CELL_LON = 0.0019, 0.0056


def walkable_stops(stops: DataFrame, walk_m: float = WALK_M) -> DataFrame:
    """Pairs of stops (``from_feed, from_stop, to_feed, to_stop``) at most ``walk_m`` metres apart, each with itself too."""
    placed = stops.where("stop_lat is not null and stop_lon is not null").select("feed_id", "stop_id", "stop_lat", "stop_lon").dropDuplicates(["feed_id", "stop_id"])
    placed = placed.withColumns({"y": grid_cell(F.col("stop_lat"), CELL_LAT), "x": grid_cell(F.col("stop_lon"), CELL_LON)})
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c)
    near = placed.select("feed_id", "stop_id", "stop_lat", "stop_lon", around("y"), "x").select("feed_id", "stop_id", "stop_lat", "stop_lon", "y", around("x"))
    near = near.withColumnsRenamed({"feed_id": "from_feed", "stop_id": "from_stop", "stop_lat": "lat", "stop_lon": "lon"})
    apart = haversine_m(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"))
    return near.join(placed, ["y", "x"]).where(apart <= walk_m).select("from_feed", "from_stop", F.col("feed_id").alias("to_feed"), F.col("stop_id").alias("to_stop"))


def missed_transfers(matches: DataFrame, days: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Per pair of routes and stops, the planned changes, how many were missed, and the mean wait as planned and as it was.

    ``matches`` are the rows of ``match_stops_in_order``.  A change is missed if
    the second vehicle came before the first.
    """
    own_day = matches.where(F.abs("delay_seconds") <= LONGEST_DELAY_S)
    first = F.min(F.struct("actual_time", "stop_id", "scheduled_time")).alias("m")
    seen = own_day.groupBy("trip_id", "service_date", "stop_number").agg(first).select("trip_id", "service_date", "m.*")
    governing = F.broadcast(days.select("service_date", "feed_id"))  # one row for each calendar day
    routes = trips.select("feed_id", "trip_id", "route_id").where("route_id is not null").dropDuplicates(["feed_id", "trip_id"])
    second = lambda c: F.floor(epoch_micros(c) / F.lit(1e6)).cast("bigint")
    arrivals = seen.join(governing, "service_date").join(routes, ["feed_id", "trip_id"]).select(
        "feed_id", "stop_id", "route_id", second("scheduled_time").alias("planned"), (epoch_micros("actual_time") / F.lit(1e6)).alias("actual"))
    stretch = F.floor(F.col("planned") / LONGEST_CHANGE_S)
    left = arrivals.withColumnsRenamed({"feed_id": "from_feed", "stop_id": "from_stop", "route_id": "from_route", "planned": "from_planned", "actual": "from_actual"})
    left = left.join(walkable_stops(stops), ["from_feed", "from_stop"])
    own = F.floor(F.col("from_planned") / LONGEST_CHANGE_S)
    left = left.withColumn("stretch", F.explode(F.array(own, own + 1)))
    right = arrivals.withColumn("stretch", stretch).withColumnsRenamed({"feed_id": "to_feed", "stop_id": "to_stop"})
    wait = F.col("planned") - F.col("from_planned")
    changes = left.join(right, ["to_feed", "to_stop", "stretch"]).where((F.col("from_route") != F.col("route_id")) & wait.between(SHORTEST_CHANGE_S, LONGEST_CHANGE_S))
    actual = F.col("actual") - F.col("from_actual")
    return changes.groupBy(
        F.col("from_route").alias("from_route_id"), F.col("from_stop").alias("from_stop_id"), F.col("route_id").alias("to_route_id"), F.col("to_stop").alias("to_stop_id"),
    ).agg(F.count("*").alias("transfers"), F.count_if(actual < 0).alias("missed"), F.avg(wait).alias("planned_wait"), F.avg(actual).alias("actual_wait"))
