"""Vehicle runs matched in travel order, and the delays that vehicles carry from trip to trip."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from punctual.plans import runs

DAY = dt.date(2025, 3, 5)


def at(seconds):
    return dt.datetime(2025, 3, 5) + dt.timedelta(seconds=seconds)


def clock(seconds):
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def matched(spark, lines, stops, seen):
    """Stops (``trip, number, stop, seconds``) and sightings (``trip, vehicle, seconds, lat``) through the matching."""
    times = spark.createDataFrame([(1, t, s, 10 * n, clock(c)) for t, n, s, c in lines], "feed_id int, trip_id string, stop_id string, stop_sequence int, arrival_time string")
    places = spark.createDataFrame([(1, s, lat, 19.0) for s, lat in stops.items()], "feed_id int, stop_id string, stop_lat double, stop_lon double")
    rows = [(1, v, t, "R", at(c), DAY, lat, 19.0, 1) for t, v, c, lat in seen]
    assigned = spark.createDataFrame(rows, "poll_id long, vehicle_id string, trip_id string, route_id string, timestamp timestamp_ntz, service_date date, lat double, lon double, feed_id int")
    return runs.match_stops_in_order(assigned, times, places), times


def test_a_loop_trip_keeps_both_visits_of_its_first_stop_apart(spark):
    lines = [("T", 1, "A", 28800), ("T", 2, "B", 29400), ("T", 3, "A", 30000)]
    # Every sighting at A is near enough to be either of its visits; by its delay alone the first would be the second visit.
    seen = [("T", "V", 29450, 47.5), ("T", "V", 29500, 47.51), ("T", "V", 30010, 47.5001), ("T", "V", 30020, 47.5)]
    found, _ = matched(spark, lines, {"A": 47.5, "B": 47.51}, seen)
    assert [(r.stop_number, r.stop_id, r.actual_time, r.delay_seconds) for r in found.orderBy("stop_number").collect()] == [
        (1, "A", at(29450), 650), (2, "B", at(29500), 100), (3, "A", at(30020), 20)]


def test_order_equals_trying_every_choice(spark):
    rng, options, expected = random.Random(6), [], {}
    for run in range(150):
        times = [(t, sorted(rng.sample(range(1, 6), rng.randrange(1, 4)))) for t in range(rng.randrange(1, 6))]
        rows = [(t, n, rng.randrange(-3, 4)) for t, stops in times for n in stops]
        best = None
        for choice in itertools.product(*[[*[r for r in rows if r[0] == t], None] for t, _ in times]):
            taken = [c for c in choice if c]
            if all(a[1] <= b[1] for a, b in itertools.pairwise(taken)):
                rank = (len(times) - len(taken), sum(abs(c[2]) for c in taken), [c[1] if c else 99 for c in choice])
                best = min(best or (rank, choice), (rank, choice), key=lambda x: x[0])
        expected[run] = [rows.index(c) for c in best[1] if c]
        options.append((run, rows))
    frame = spark.createDataFrame(options, "run int, options array<struct<time: bigint, number: int, delay_seconds: int>>")
    assert {r.run: r.chosen for r in frame.select("run", runs.ordered_choice().alias("chosen")).collect()} == expected


def test_delays_are_split_into_inherited_and_added_parts(spark):
    lines = [(t, n, s, c) for t, first in (("T1", 28800), ("T2", 30000), ("T3", 31260), ("T4", 40000)) for n, s, c in ((1, "A", first), (2, "B", first + 1080))]
    late = {"T1": (0, 300), "T2": (250, 400), "T3": (100, -50), "T4": (60, 60)}
    seen = [(t, "V", c + late[t][n - 1], 47.5 if n == 1 else 47.51) for t, n, _, c in lines]
    found, times = matched(spark, lines, {"A": 47.5, "B": 47.51}, seen)
    days = spark.createDataFrame([(DAY, 1)], "service_date date, feed_id int")
    rows = runs.vehicle_delay_chains(found, days, times).orderBy("trip_number").collect()
    # T2 starts 120 s after T1 ends and T3 180 s after T2 ends; the break before T4 absorbs everything.
    assert [(r.trip_id, r.start_delay, r.end_delay, r.inherited, r.added, r.origin_trip_id) for r in rows] == [
        ("T1", 0, 300, 0, 0, "T1"), ("T2", 250, 400, 180, 70, "T1"), ("T3", 100, -50, 100, 0, "T1"), ("T4", 60, 60, 0, 60, "T4")]
    assert found.where("false").count() == 0 and runs.vehicle_delay_chains(found.where(F.lit(False)), days, times).count() == 0
