"""From vehicle observations to arrival events with a delay.

The chain is: clean the staged observations, give each the feed valid on its
service date, pair it with the scheduled stops of its trip in that feed, keep
pairs within the match radius, resolve the scheduled instant and the delay,
then keep the nearest observation per (trip, stop, scheduled time) and drop
arrivals whose hour has no weather.

``arrival_facts`` runs the whole chain as one plan.  Its stop pairing is an
equi-join on (feed, trip, grid cell): every scheduled stop is copied into the
grid cells its bounding box overlaps, so an observation meets only
the stops of its trip around it instead of every one.  The step-by-step functions
(``schedule_candidates`` and so on) expose the intermediate tables.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from punctual.storage import materialize
from punctual.functions.geo import BOX_DLAT, BOX_DLON, grid_cell, haversine_m, in_box
from punctual.functions.timestamps import (
    delay_seconds,
    floor_minute,
    gtfs_clock_seconds,
    instant_after_midnight,
    round_hour_half_even,
    scheduled_instant,
)

# Default match radius in metres.
MATCH_RADIUS_M = 50.0

# Width of a grid cell in half-widths of the bounding box (4 to 5 km): few stops are near an edge and copied.
CELL_BOXES = 20


def strip_operator_prefix(c):
    """Drop everything through the first underscore: A_B_C -> B_C, AB -> AB, A_ -> ''."""
    return F.substring(c, F.instr(c, "_") + 1, F.lit(2**31 - 1))


def clean_observations(staged: DataFrame) -> DataFrame:
    """Usable observations with operator prefixes stripped from trip and route ids.

    Keeps non-zero, non-NULL coordinates, a non-empty trip and a route; a
    missing service date becomes the observation date.
    """
    usable = staged.where(
        (F.col("lat") != 0)
        & (F.col("lon") != 0)
        & F.col("trip_id").isNotNull()
        & (F.col("trip_id") != "")
        & F.col("route_id").isNotNull()
    )
    return usable.select(
        "poll_id",
        "vehicle_id",
        strip_operator_prefix(F.col("trip_id")).alias("trip_id"),
        strip_operator_prefix(F.col("route_id")).alias("route_id"),
        "lat",
        "lon",
        "status",
        "timestamp",
        F.coalesce(F.col("service_date"), F.to_date("timestamp")).alias("service_date"),
    )


class DroppedRows:
    """Counts of the rows that building arrival facts leaves out.

    Pass one to ``assign_feed`` and ``arrival_facts``; Spark counts while it
    computes the facts, so ``counts`` waits for that and costs no run of its own.
    Only where Spark finds part of the plan to be empty and drops it, counter
    included, are the rows counted by themselves.
    """

    def __init__(self) -> None:
        self.seen: dict[str, tuple[Observation, DataFrame]] = {}

    def watch(self, name: str, rows: DataFrame, left_out: Column) -> DataFrame:
        """``rows``, counting those that are ``left_out`` when they are computed."""
        counter = Observation()
        self.seen[name] = counter, rows.where(left_out)
        return rows.observe(counter, F.count_if(left_out).alias("rows"))

    def counts(self) -> dict[str, int]:
        """Observations no feed covers, matches without a scheduled time, and arrivals without weather."""
        found = {}
        for name, (counter, left_out) in self.seen.items():
            try:
                found[name] = counter.get["rows"]
            except Py4JJavaError:
                found[name] = left_out.count()
        return found


def assign_feed(clean: DataFrame, days: DataFrame, dropped: DroppedRows | None = None) -> DataFrame:
    """Give each observation the governing feed of its service date; uncovered rows drop.

    ``days`` (see ``schedule.feed_days``) has at most one row per calendar day,
    so it is broadcast and the observations are never shuffled for this step.
    """
    governing = F.broadcast(days.select("service_date", "feed_id"))
    if dropped is None:
        return clean.join(governing, "service_date", "inner").select(*clean.columns, "feed_id")
    tagged = dropped.watch("uncovered", clean.join(governing, "service_date", "left"), F.col("feed_id").isNull())
    return tagged.where(F.col("feed_id").isNotNull()).select(*clean.columns, "feed_id")


def uncovered_observations(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Observations no feed covers (NULL service dates included), counted per service date."""
    covered = F.broadcast(days.select("service_date"))
    missing = clean.join(covered, "service_date", "left_anti")
    return missing.groupBy("service_date").agg(F.count(F.lit(1)).alias("observations"))


def feed_coverage_report(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Per service date: governing feed version, number of covering feeds, observations.

    Observations are counted per date first (map-side partial counts), so
    only one row per date reaches the lookup of the covering feeds.
    """
    per_date = clean.groupBy("service_date").agg(F.count(F.lit(1)).alias("observations"))
    coverage = F.broadcast(days.select("service_date", "feed_version", "covering_feeds"))
    return per_date.join(coverage, "service_date", "left").select(
        "service_date",
        "feed_version",
        F.coalesce(F.col("covering_feeds"), F.lit(0)).cast("int").alias("covering_feeds"),
        "observations",
    )


def stop_points(stop_times: DataFrame, stops: DataFrame, timed_only: bool = True,
                dedupe: bool = True) -> DataFrame:
    """Scheduled stops, their seconds past midnight (``clock_s``, NULL when the clock is
    blank or malformed) and the stop's coordinates from the same feed.

    By default only stops with a valid clock are kept and repeated stop rows
    count once; ``timed_only=False, dedupe=False`` keeps every candidate, as
    the candidate counts need.
    """
    located = stops.select("feed_id", "stop_id", "stop_lat", "stop_lon")
    if dedupe:
        located = located.dropDuplicates(["feed_id", "stop_id"])
    timed = stop_times.select(
        "feed_id", "trip_id", "stop_id", "stop_sequence", gtfs_clock_seconds("arrival_time").alias("clock_s")
    )
    if timed_only:
        timed = timed.where(F.col("clock_s").isNotNull())
    return timed.join(located, ["feed_id", "stop_id"], "inner")


CANDIDATE_COLUMNS = [
    "poll_id", "vehicle_id", "trip_id", "route_id", "timestamp", "service_date", "lat", "lon",
    "feed_id", "stop_id", "stop_sequence", "arrival_time", "stop_lat", "stop_lon",
]


def scheduled_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Every timetable line with its stop's coordinates from the same feed, repeats included."""
    return stop_times.select("feed_id", "trip_id", "stop_id", "stop_sequence", "arrival_time").join(
        stops.select("feed_id", "stop_id", "stop_lat", "stop_lon"), ["feed_id", "stop_id"], "inner")


def schedule_candidates(assigned: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Every scheduled stop of each observation's trip in its feed (all pairs, no distance test)."""
    return assigned.join(scheduled_stops(stop_times, stops), ["feed_id", "trip_id"], "inner").select(*CANDIDATE_COLUMNS)


def _with_distance(pairs: DataFrame, radius_m: float) -> DataFrame:
    box = in_box(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"))
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"))
    return pairs.where(box).withColumn("distance_m", dist).where(F.col("distance_m") < radius_m)


def match_nearby_stops(candidates: DataFrame, radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """Candidates inside the bounding box and strictly within ``radius_m`` metres."""
    return _with_distance(candidates, radius_m)


def nearby_stops(assigned: DataFrame, stop_times: DataFrame, stops: DataFrame,
                 radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """The rows of ``match_nearby_stops`` over all candidates, found on a grid instead of in every pair."""
    pairs = _grid_pairs(assigned, scheduled_stops(stop_times, stops)).select(*CANDIDATE_COLUMNS)
    return _with_distance(pairs, radius_m)


def with_schedule(matches: DataFrame) -> DataFrame:
    """Add ``scheduled_time`` and ``delay_seconds``; rows with a blank or malformed clock drop."""
    timed = matches.withColumn("scheduled_time", scheduled_instant("service_date", "arrival_time"))
    return timed.where(gtfs_clock_seconds("arrival_time").isNotNull()).withColumn(
        "delay_seconds", delay_seconds("timestamp", "scheduled_time")
    )


def blank_schedule_times(matches: DataFrame) -> DataFrame:
    """The matches ``with_schedule`` drops because their clock is NULL, empty or malformed."""
    return matches.where(gtfs_clock_seconds("arrival_time").isNull())


def closest_per_arrival(delays: DataFrame, carry: list[str]) -> DataFrame:
    """Per (trip, stop, scheduled time) the nearest observation; ties to the earlier
    timestamp, then the smaller vehicle id (NULLs last).

    ``min(struct(...))`` is an ordinary aggregate, so Spark reduces each key
    within a partition before the shuffle; exact duplicate rows collapse.
    """
    order = [
        F.col("distance_m"),
        F.col("timestamp").isNull().alias("_ts_null"),
        F.col("timestamp"),
        F.col("vehicle_id").isNull().alias("_vid_null"),
        F.col("vehicle_id"),
    ]
    rest = [c for c in carry if c not in ("distance_m", "timestamp", "vehicle_id")]
    best = F.min(F.struct(*order, *[F.col(c) for c in rest])).alias("best")
    keyed = delays.groupBy("trip_id", "stop_id", "scheduled_time").agg(best)
    return keyed.select(
        "trip_id", "stop_id", "scheduled_time",
        *[F.col(f"best.{c}").alias(c) for c in ["distance_m", "timestamp", "vehicle_id", *rest]],
    )


def closest_arrivals(delays: DataFrame) -> DataFrame:
    """One row per (trip, stop, scheduled time): the nearest observation and its delay."""
    best = closest_per_arrival(delays, ["distance_m", "timestamp", "vehicle_id", "delay_seconds"])
    return best.select(
        "trip_id", "stop_id", "scheduled_time", "vehicle_id", "timestamp", "delay_seconds", "distance_m"
    )


def weatherless_arrivals(closest: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Closest arrivals whose rounded hour has no weather row, counted per hour."""
    hours = F.broadcast(dim_weather.select(F.col("timestamp").alias("weather_hour")))
    hourly = closest.withColumn("weather_hour", round_hour_half_even("timestamp"))
    return hourly.join(hours, "weather_hour", "left_anti").groupBy("weather_hour").agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def _stops_by_cell(points: DataFrame) -> DataFrame:
    """Each stop once for every grid cell its bounding box reaches.

    Cells are much wider than boxes, so that is mostly the one cell it lies
    in.  The 1% margin keeps floating-point rounding at a cell's edge from
    ever leaving out a cell.
    """
    def reached(value, half):
        return F.sequence(grid_cell(value - 1.01 * half, CELL_BOXES * half), grid_cell(value + 1.01 * half, CELL_BOXES * half))

    return points.withColumn("cell_lat", F.explode(reached(F.col("stop_lat"), BOX_DLAT))).withColumn(
        "cell_lon", F.explode(reached(F.col("stop_lon"), BOX_DLON))
    )


def _grid_pairs(assigned: DataFrame, points: DataFrame) -> DataFrame:
    """Observation/stop pairs whose bounding boxes can meet, via a grid equi-join.

    An observation meets the few stops of its trip that reach its cell.  Every
    pair inside the box shares exactly one key; the residual box test removes
    the rest.
    """
    located = assigned.withColumn("cell_lat", grid_cell(F.col("lat"), CELL_BOXES * BOX_DLAT)).withColumn(
        "cell_lon", grid_cell(F.col("lon"), CELL_BOXES * BOX_DLON)
    )
    # Both sides grow with the data.  Stored stops compress so well that Spark takes them for a small table and would
    # build all of them in the driver's memory to send them out.
    return located.join(_stops_by_cell(points).hint("merge"), ["feed_id", "trip_id", "cell_lat", "cell_lon"], "inner")


def candidate_count(assigned: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """The number of ``schedule_candidates`` rows without building them.

    Observations and scheduled stops are counted per (feed, trip) and the
    products summed, so the count costs two aggregations instead of the
    trip-size fan-out.
    """
    obs = assigned.groupBy("feed_id", "trip_id").agg(F.count(F.lit(1)).alias("n_obs"))
    stop_rows = stops.groupBy("feed_id", "stop_id").agg(F.count(F.lit(1)).alias("n_stop"))
    per_trip = stop_times.select("feed_id", "trip_id", "stop_id").join(stop_rows, ["feed_id", "stop_id"]).groupBy(
        "feed_id", "trip_id"
    ).agg(F.sum("n_stop").alias("n_points"))
    return obs.join(per_trip, ["feed_id", "trip_id"]).agg(
        F.coalesce(F.sum(F.col("n_obs") * F.col("n_points")), F.lit(0)).cast("bigint").alias("rows")
    )


def arrival_funnel(staged: DataFrame, days: DataFrame, stop_times: DataFrame,
                   stops: DataFrame, dim_weather: DataFrame, radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """Rows surviving each stage from staged observations to facts, in four passes.

    Staged observations are counted while they are read and cleaned.  The
    cleaned ones, tagged with their feed, are written once to the checkpoint
    folder; cleaned, uncovered and covered come from one
    aggregation over them, candidates from per-trip counts, and the pairs
    within the radius (all clocks), also written once, give the rest.
    """
    governing = F.broadcast(days.select("service_date", "feed_id"))
    scanned = DroppedRows()
    clean = clean_observations(scanned.watch("observations", staged, F.lit(True)))
    # Read by three of the passes, so parsed and tagged once.
    tagged = materialize(clean.join(governing, "service_date", "left"), "funnel_tagged")
    coverage = tagged.agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count_if(F.col("feed_id").isNull()).alias("uncovered"),
        F.count_if(F.col("feed_id").isNotNull()).alias("covered"),
    ).first()
    assigned = tagged.where(F.col("feed_id").isNotNull())
    candidates = candidate_count(assigned, stop_times, stops).first()["rows"]
    points = stop_points(stop_times, stops, timed_only=False, dedupe=False)
    near = materialize(_with_distance(_grid_pairs(assigned, points), radius_m), "funnel_near")
    radius = near.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("clock_s").isNull()).alias("blank")).first()
    timed = near.where(F.col("clock_s").isNotNull()).withColumn(
        "scheduled_time", instant_after_midnight("service_date", "clock_s")
    ).withColumn("delay_seconds", delay_seconds("timestamp", "scheduled_time"))
    best = closest_per_arrival(timed, ["distance_m", "timestamp", "vehicle_id"])
    hours = F.broadcast(dim_weather.select(F.col("timestamp").alias("weather_hour"), F.lit(True).alias("has_weather")))
    weathered = best.withColumn("weather_hour", round_hour_half_even("timestamp")).join(hours, "weather_hour", "left")
    tail = weathered.agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("has_weather").isNull()).alias("weatherless")
    ).first()
    counts = [
        ("observations", scanned.counts()["observations"]), ("cleaned", coverage["cleaned"]), ("uncovered", coverage["uncovered"]),
        ("covered", coverage["covered"]), ("candidates", candidates), ("within_radius", radius["n"]),
        ("blank_times", radius["blank"]), ("arrivals", tail["arrivals"]), ("weatherless", tail["weatherless"]),
        ("facts", tail["arrivals"] - tail["weatherless"]),
    ]
    return staged.sparkSession.createDataFrame(counts, "stage string, rows bigint")


def arrival_facts(
    assigned: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    dim_weather: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    dropped: DroppedRows | None = None,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Arrival facts: one row per (trip, stop, scheduled time) with the nearest observation.

    ``more`` names further columns of the observation to keep.

    Blank clocks are removed before pairing, unless ``dropped`` is to count
    them; the nearest observation is chosen before the weather filter, so a
    weatherless nearest row removes the event.
    """
    pairs = _grid_pairs(assigned, stop_points(stop_times, stops, timed_only=dropped is None))
    near = _with_distance(pairs, radius_m)
    if dropped is not None:
        near = dropped.watch("blank_times", near, F.col("clock_s").isNull()).where(F.col("clock_s").isNotNull())
    timed = near.withColumn("scheduled_time", instant_after_midnight("service_date", "clock_s")).withColumn(
        "delay_seconds", delay_seconds("timestamp", "scheduled_time")
    )
    best = closest_per_arrival(
        timed, ["distance_m", "timestamp", "vehicle_id", "route_id", "delay_seconds", "lat", "lon", "status", *more]
    )
    hours = F.broadcast(dim_weather.select(F.col("timestamp").alias("weather_hour")))
    with_keys = best.withColumn("weather_hour", round_hour_half_even("timestamp")).withColumn(
        "time_minute", floor_minute("timestamp")
    )
    if dropped is None:
        kept = with_keys.join(hours, "weather_hour", "left_semi")
    else:
        tagged = with_keys.join(hours.withColumn("has_weather", F.lit(True)), "weather_hour", "left")
        kept = dropped.watch("weatherless", tagged, F.col("has_weather").isNull()).where("has_weather")
    return kept.select(
        "trip_id", "stop_id", "scheduled_time", "route_id", "vehicle_id", "delay_seconds",
        F.col("timestamp").alias("actual_time"), "lat", "lon", "status", "time_minute", "weather_hour", *more,
    )
