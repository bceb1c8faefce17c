"""Passing times of vehicles at a known speed, and journeys against a plain shortest-path search."""

import datetime as dt
import heapq
import random
import re

import pytest

from punctual.plans import journeys, runs

DAY = dt.date(2025, 3, 5)


def clock(seconds):
    return f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def test_even_speed_gives_the_exact_second(spark):
    # Stops 1.1 km apart, a minute of travel each; the middle one has no time and the last is 200 m off the road.
    places = [(47.50, 19.0), (47.51, 19.0), (47.52, 19.0), (47.53, 19.0)]
    lines = [(1, "T", f"S{n}", 10 * n, None if n == 1 else clock(28800 + 60 * n), None) for n in range(4)]
    stop_times = spark.createDataFrame([*lines, lines[2]], "feed_id int, trip_id string, stop_id string, stop_sequence int, arrival_time string, departure_time string")
    stops = spark.createDataFrame([(1, f"S{n}", *p) for n, p in enumerate(places)], "feed_id int, stop_id string, stop_lat double, stop_lon double")
    start = dt.datetime(2025, 3, 5, 8)
    # Vehicle A is always 90 s late; B starts on time and loses a third of a second each second; C is too far away.
    polls = [("A", 20, 90, 0.0), ("A", 100, 90, 0.0), ("A", 170, 90, 0.0003), ("B", 30, 10, 0.0), ("B", 150, 50, 0.0), ("C", 30, 0, 0.001), ("C", 150, 0, 0.001)]
    seen = [("T", DAY, v, start + dt.timedelta(seconds=due + late), 47.5 + due / 6000, 19.0 + off, 1) for v, due, late, off in polls]
    assigned = spark.createDataFrame([*seen, seen[0]], "trip_id string, service_date date, vehicle_id string, timestamp timestamp_ntz, lat double, lon double, feed_id int")
    found = {(r.vehicle_id, r.stop_number): r for r in runs.stop_passing_times(assigned, stop_times, stops).collect()}
    assert {k: r.delay for k, r in found.items()} == pytest.approx({("A", 3): 90, ("B", 3): 40}, abs=0.01)
    for r in found.values():
        assert r.stop_id == "S2" and abs((r.passing_time - r.scheduled_time).total_seconds() - r.delay) < 1e-3


def test_only_lines_near_a_position_are_measured(spark):
    # A long slanting line and a far one; near the pole a degree of longitude is short.
    places = [(47.50, 19.0), (47.60, 19.2), (89.99, 19.2), (89.99, 21.0)]
    lines = spark.createDataFrame([(1, "T", n + 1, f"S{n}", 28800 + 600 * n) for n in range(4)], "feed_id int, trip_id string, stop_number int, stop_id string, clock_s int")
    stops = spark.createDataFrame([(1, f"S{n}", *p) for n, p in enumerate(places)], "feed_id int, stop_id string, stop_lat double, stop_lon double")
    seen = [("T", DAY, "V", dt.datetime(2025, 3, 5, 8, 5 + 20 * i), *p, 1) for i, p in enumerate([(47.55, 19.1), (89.99, 22.0), (47.55, 19.2)])]
    assigned = spark.createDataFrame(seen, "trip_id string, service_date date, vehicle_id string, timestamp timestamp_ntz, lat double, lon double, feed_id int")
    found = runs.measured_delays(assigned, lines, stops)
    assert sorted(r.planned for r in found.collect()) == pytest.approx([29100, 30600])
    # The costly distance is worked out only inside a line's box.
    assert re.search(r"CASE WHEN [^\n]*reach_lon[^\n]* THEN HYPOT", found._jdf.queryExecution().optimizedPlan().toString())


def shortest(lines, near, start, end):
    """Earliest arrivals from every stop, settled one by one."""
    trips = {}
    for trip, stop, number, arrives, departs in lines:
        trips.setdefault(trip, []).append((number, stop, arrives, departs))
    found = {}
    for origin in {stop for _, stop, *_ in lines}:
        best, queue = {}, [(start, origin)]
        while queue:
            now, stop = heapq.heappop(queue)
            if stop in best or now > end:
                continue
            best[stop] = now
            queue_up = [(now + 180, other) for other in near.get(stop, ())]
            for calls in trips.values():
                for number, at, _, departs in calls:
                    if at == stop and departs is not None and departs >= now:
                        queue_up += [(a, s) for n, s, a, _ in calls if n > number and a is not None and a >= departs]
            for way in queue_up:
                heapq.heappush(queue, way)
        found |= {(origin, stop): at - start for stop, at in best.items() if stop != origin}
    return found


def test_journeys_equal_a_shortest_path_search(spark):
    rng = random.Random(3)
    # Stops in a row 150 m apart in pairs; the rest too far to walk.
    places = {f"S{i}": 47.5 + (i // 2) * 0.01 + (i % 2) * 0.00135 for i in range(14)}
    near = {f"S{i}": [f"S{i ^ 1}"] for i in range(14)}
    lines = []
    for trip in range(25):
        at = 28800 + 60 * rng.randrange(-10, 50)
        for number, stop in enumerate(rng.sample(sorted(places), 4)):
            arrives, at = at, at + 30
            lines.append((f"T{trip}", stop, number, None if rng.random() < 0.1 else arrives, None if rng.random() < 0.1 else at))
            at += 60 * rng.randrange(2, 9)
    text = lambda s: None if s is None else clock(s)
    stop_times = spark.createDataFrame([(t, s, n, text(a), text(d)) for t, s, n, a, d in [*lines, lines[0]]], "trip_id string, stop_id string, stop_sequence int, arrival_time string, departure_time string")
    stops = spark.createDataFrame([(1, s, lat, 19.0) for s, lat in places.items()], "feed_id int, stop_id string, stop_lat double, stop_lon double")
    found = journeys.earliest_arrivals(stop_times, stops, 28800, 3600)
    expected = shortest(lines, near, 28800, 32400)
    assert len(expected) > 60 and {(r.from_stop_id, r.to_stop_id): r.travel_seconds for r in found.collect()} == expected
    assert journeys.earliest_arrivals(stop_times.where("false"), stops, 28800, 3600).count() == 0
