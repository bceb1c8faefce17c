"""Vehicle runs: a vehicle's observations on one trip and day, matched to the trip's stops in travel order.

Matching each observation to a stop by itself goes wrong where a trip serves a
stop twice or passes close to another of its stops.  Taking a run's
observations together, in order, tells such visits apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.geo import EARTH_RADIUS_KM
from punctual.functions.timestamps import epoch_micros, gtfs_clock_seconds, instant_after_midnight
from punctual.plans.arrivals import MATCH_RADIUS_M, nearby_stops, with_schedule
from punctual.plans.timetable_effects import LONGEST_DELAY_S

RUN = ["trip_id", "service_date", "vehicle_id"]
# How much more delay than the least possible a position's line may imply.
DELAY_SLACK_S = 300


def numbered_stops(stop_times: DataFrame) -> DataFrame:
    """``stop_times`` with places 1, 2, 3 and so on within the trip for ``stop_sequence``."""
    return stop_times.withColumn("stop_sequence", F.dense_rank().over(Window.partitionBy("feed_id", "trip_id").orderBy("stop_sequence")))


def ordered_choice() -> Column:
    """From a run's options, sorted by time, the places of those chosen: at most one for each time, their stops never falling.

    The fewest times are left out, then delays are smallest; of equal choices
    the one with the lower stop at the first difference is taken.
    """

    @F.pandas_udf("array<int>")
    def choose(times, stops, delays):
        def one_run(time: list, stop: list, delay: list) -> list[int]:
            starts = [i for i in range(len(time)) if not i or time[i] != time[i - 1]]
            known = sorted({0, *stop})
            # From the last time back: the least (left out, delay) after stop ``last``, and what to take for it.
            best, takes = {last: (0, 0) for last in known}, []
            for start, end in zip(reversed(starts), reversed([*starts[1:], len(time)])):
                after = {i: (best[stop[i]][0], best[stop[i]][1] + abs(delay[i])) for i in range(start, end)}
                step, take = {}, {}
                for last in known:
                    ways = [(after[i], stop[i], i) for i in after if stop[i] >= last]
                    least, _, i = min([*ways, ((best[last][0] + 1, best[last][1]), float("inf"), None)])
                    step[last], take[last] = least, i
                best = step
                takes.append(take)
            chosen, last = [], 0
            for take in reversed(takes):
                if (i := take[last]) is not None:
                    chosen.append(i)
                    last = stop[i]
            return chosen

        return times.combine(stops, lambda a, b: (a, b)).combine(delays, lambda a, b: one_run(*(x.tolist() for x in (*a, b))))

    field = lambda name: F.transform("options", lambda o: o[name])
    return choose(field("time"), field("number"), field("delay_seconds"))


def stop_options(assigned: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """The stops near which each run was at each ``timestamp``: their ``number`` and the nearest ``match``."""
    rows = with_schedule(nearby_stops(assigned, numbered_stops(stop_times), stops)).where("timestamp is not null and vehicle_id is not null")
    detail = F.struct("distance_m", "stop_id", "scheduled_time", "delay_seconds")
    return rows.groupBy(*RUN, "timestamp", F.col("stop_sequence").alias("number")).agg(F.min(detail).alias("match"))


def match_stops_in_order(assigned: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """One row for each stop at which a run was observed, visits told apart by their order."""
    return in_travel_order(stop_options(assigned, stop_times, stops))


def in_travel_order(options: DataFrame) -> DataFrame:
    """The stops of ``stop_options`` that a run served, in order.

    A run has at most one observation for each poll of a day, so its options
    fit in one row.  Where several observations go to one stop, the nearest
    counts, then the earliest.
    """
    option = F.struct(epoch_micros("timestamp").alias("time"), "number", "match.*", F.col("timestamp").alias("actual_time"))
    runs = options.groupBy(*RUN).agg(F.sort_array(F.collect_list(option)).alias("options"))
    chosen = runs.withColumn("place", F.explode(ordered_choice())).select(*RUN, F.get("options", F.col("place")).alias("option"))
    rest = F.struct("option.distance_m", "option.time", "option.actual_time", "option.stop_id", "option.scheduled_time", "option.delay_seconds")
    kept = chosen.groupBy(*RUN, F.col("option.number").alias("stop_number")).agg(F.min(rest).alias("best"))
    return kept.select(*RUN, F.col("stop_number").cast("int").alias("stop_number"), *[f"best.{c}" for c in ("stop_id", "scheduled_time", "actual_time", "delay_seconds")])


def timetable_lines(stop_times: DataFrame) -> DataFrame:
    """Each trip's timed stops (``feed_id, trip_id, stop_number, stop_id, clock_s``), repeated lines once."""
    lines = numbered_stops(stop_times).select("feed_id", "trip_id", F.col("stop_sequence").alias("stop_number"), "stop_id", gtfs_clock_seconds("arrival_time").alias("clock_s"))
    return lines.where("clock_s is not null").distinct()


def measured_delays(assigned: DataFrame, lines: DataFrame, stops: DataFrame) -> DataFrame:
    """Where each run was on its timetable, from positions near the lines between its stops.

    Per run and ``timestamp``: ``planned``, the seconds past midnight at which
    the place is due, and ``delay``.  Of several lines near a position those
    that make it much later or earlier than need be are left out, then the
    nearest counts.
    """
    located = stops.where("stop_lat is not null and stop_lon is not null").select("feed_id", "stop_id", "stop_lat", "stop_lon").dropDuplicates(["feed_id", "stop_id"])
    end = F.lead(F.struct("stop_lat", "stop_lon", "clock_s")).over(Window.partitionBy("feed_id", "trip_id").orderBy("stop_number"))
    ways = lines.join(located, ["feed_id", "stop_id"]).withColumn("end", end).where("end is not null").drop("stop_id")
    ways = ways.withColumns({
        "south": F.least("stop_lat", "end.stop_lat"), "north": F.greatest("stop_lat", "end.stop_lat"),
        "west": F.least("stop_lon", "end.stop_lon"), "east": F.greatest("stop_lon", "end.stop_lon"),
    })
    # Metres in a degree, and the degrees that the match radius spans at a position, with a margin for rounding.
    metre = math.radians(1) * EARTH_RADIUS_KM * 1000
    reach = MATCH_RADIUS_M * 1.01 / metre
    seen = assigned.where("vehicle_id is not null and timestamp is not null").select("feed_id", *RUN, "timestamp", "lat", "lon").distinct()
    seen = seen.withColumn("reach_lon", reach / F.abs(F.cos(F.radians("lat"))))
    in_reach = F.col("lat").between(F.col("south") - reach, F.col("north") + reach) & F.col("lon").between(
        F.col("west") - F.col("reach_lon"), F.col("east") + F.col("reach_lon"))
    # Metres east and north of the position.
    east = lambda lon: (lon - F.col("lon")) * F.cos(F.radians("lat")) * metre
    north = lambda lat: (lat - F.col("lat")) * metre
    ax, ay = east(F.col("stop_lon")), north(F.col("stop_lat"))
    dx, dy = east(F.col("end.stop_lon")) - ax, north(F.col("end.stop_lat")) - ay
    length = dx * dx + dy * dy
    share = F.when(length > 0, F.least(F.greatest(-(ax * dx + ay * dy) / length, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    # Most lines of a trip are far from a position: only those whose box it is in are measured.
    distance = F.when(in_reach, F.hypot(ax + F.col("share") * dx, ay + F.col("share") * dy))
    near = seen.join(ways, ["feed_id", "trip_id"]).withColumn("share", share).withColumn("distance_m", distance)
    near = near.where(F.col("distance_m") < MATCH_RADIUS_M).withColumn("planned", F.col("clock_s") + F.col("share") * (F.col("end.clock_s") - F.col("clock_s")))
    since_midnight = (epoch_micros("timestamp") - epoch_micros(F.col("service_date").cast("timestamp_ntz"))) / F.lit(1e6)
    timed = near.withColumn("delay", since_midnight - F.col("planned")).where(F.abs("delay") <= LONGEST_DELAY_S)
    # One entry for each line of the trip at most.
    options = timed.groupBy("feed_id", *RUN, "timestamp", "lat", "lon").agg(F.collect_list(F.struct("distance_m", "stop_number", "planned", "delay")).alias("options"))
    least = F.array_min(F.transform("options", lambda o: F.abs(o["delay"])))
    likely = options.withColumn("least", least).withColumn("way", F.array_min(F.filter("options", lambda o: F.abs(o["delay"]) <= F.col("least") + DELAY_SLACK_S)))
    best = F.min(F.struct("way.distance_m", "way.planned", "way.delay")).alias("best")
    return likely.groupBy("feed_id", *RUN, "timestamp").agg(best).select("feed_id", *RUN, "timestamp", "best.planned", "best.delay")


def stop_passing_times(assigned: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """When each run passed each stop, from the measurements before and after it.

    Between two successive measurements the delay is taken to change evenly
    with the planned time.
    """
    lines = timetable_lines(stop_times)
    measured = measured_delays(assigned, lines, stops)
    following = F.lead(F.struct("planned", "delay")).over(Window.partitionBy(*RUN).orderBy("timestamp"))
    pairs = measured.withColumn("next", following).where(F.col("next.planned") >= F.col("planned"))
    passed = pairs.join(lines, ["feed_id", "trip_id"]).where(F.col("clock_s").between(F.col("planned"), F.col("next.planned")))
    span, after = F.col("next.planned") - F.col("planned"), F.col("clock_s") - F.col("planned")
    delay = F.when(span == 0, F.col("delay")).otherwise((F.col("delay") * (span - after) + F.col("next.delay") * after) / span)
    first = passed.groupBy(*RUN, "stop_number").agg(F.min(F.struct("timestamp", "stop_id", "clock_s", delay.alias("delay"))).alias("p"))
    scheduled = instant_after_midnight("service_date", "p.clock_s")
    return first.select(
        *RUN, F.col("stop_number").cast("int").alias("stop_number"), "p.stop_id", scheduled.alias("scheduled_time"),
        F.timestamp_add("MICROSECOND", F.round(F.col("p.delay") * 1e6).cast("bigint"), scheduled).alias("passing_time"), "p.delay")


def vehicle_delay_chains(matches: DataFrame, days: DataFrame, stop_times: DataFrame) -> DataFrame:
    """What part of each trip's starting delay its vehicle brought along from the trip before, and the trip where that began.

    ``matches`` are the rows of ``match_stops_in_order``.  What the break
    between both trips could not absorb is inherited; the rest is added.
    """
    own_day = matches.where(F.abs("delay_seconds") <= LONGEST_DELAY_S)
    at = F.struct("stop_number", "delay_seconds")
    trips = own_day.groupBy(*RUN).agg(F.min(at)["delay_seconds"].alias("start_delay"), F.max(at)["delay_seconds"].alias("end_delay"))
    clock = gtfs_clock_seconds("arrival_time")
    planned = stop_times.groupBy("feed_id", "trip_id").agg(F.min(clock).alias("first"), F.max(clock).alias("last"))
    governing = F.broadcast(days.select("service_date", "feed_id"))  # one row for each calendar day
    timed = trips.join(governing, "service_date").join(planned, ["feed_id", "trip_id"])
    # The trips of one vehicle on one day.
    order = Window.partitionBy("vehicle_id", "service_date").orderBy("first", "trip_id")
    pause = F.col("first") - F.lag("last").over(order)
    carried = F.least(F.greatest(F.lag("end_delay").over(order) - pause, F.lit(0)), "start_delay")
    inherited = F.when((pause >= 0) & (F.col("start_delay") > 0), carried).otherwise(0)
    linked = timed.withColumn("trip_number", F.row_number().over(order)).withColumn("inherited", inherited.cast("int"))
    origin = F.last(F.when(F.col("inherited") == 0, F.col("trip_id")), ignorenulls=True).over(order)
    return linked.select(
        "vehicle_id", "service_date", "trip_id", "trip_number", "start_delay", "end_delay", "inherited",
        (F.col("start_delay") - F.col("inherited")).alias("added"), origin.alias("origin_trip_id"),
    )
