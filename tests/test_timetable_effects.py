"""Delay growth along a trip and delays around a feed change, on small inputs worked out by hand."""

import datetime as dt

from punctual.plans import analysis, timetable_effects

DAY = dt.date(2025, 3, 5)
FACTS = "trip_id string, stop_id string, scheduled_time timestamp_ntz, route_id string, delay_seconds int, actual_time timestamp_ntz, service_date date, feed_id int"
LINES = "feed_id int, trip_id string, stop_id string, stop_sequence int, arrival_time string"


def fact(trip, stop, clock, delay, feed=1, route="R1"):
    hours, minutes = map(int, clock.split(":"))
    planned = dt.datetime(2025, 3, 5) + dt.timedelta(hours=hours, minutes=minutes)
    return trip, stop, planned, route, delay, planned + dt.timedelta(seconds=delay), DAY, feed


def test_delay_change_is_counted_per_stop_between_measurements(spark):
    lines = spark.createDataFrame([
        (1, "T", "A", 10, "8:00:00"), (1, "T", "A", 10, "8:00:00"),  # a repeated line is one stop
        (1, "T", "B", 20, "08:05:00"), (1, "T", "C", 30, ""), (1, "T", "D", 40, "08:15:00"),
        (1, "T", "A", 50, "08:20:00"), (1, "U", "A", 1, "23:50:00"), (1, "U", "B", 2, "24:10:00"),
    ], LINES)
    facts = spark.createDataFrame([
        fact("T", "A", "8:00", 60), fact("T", "B", "8:05", 90), fact("T", "D", "8:15", 30),
        fact("T", "A", "8:20", -600),  # reached before the stop ahead of it: no pair
        fact("U", "A", "23:50", 0, route="R2"), fact("U", "B", "24:10", 50_000, route="R2"),  # another day's run
    ], FACTS)
    # A to B: one stop, +30.  B to D: two stops, -60.
    rows = [tuple(r) for r in timetable_effects.route_delay_propagation(facts, lines).collect()]
    assert rows == [("R1", 8, 1, 30.0, 2, -10.0)]


def test_feed_change_compares_delays_and_finds_retimed_routes(spark):
    registry = spark.createDataFrame(
        [(1, "old", dt.datetime(2025, 1, 1)), (2, "new", dt.datetime(2025, 2, 1))], "id int, feed_version string, loaded_at timestamp_ntz")
    lines = spark.createDataFrame([
        (1, "T", "A", 1, "7:05:00"), (2, "T", "A", 1, "07:05:00"),  # one time, written in two ways
        (1, "U", "A", 1, "09:00:00"), (2, "U", "A", 1, "09:02:00"), (2, "U", "B", 2, ""),
    ], LINES)
    trips = spark.createDataFrame([(1, "T", "R1"), (2, "T", "R1"), (1, "U", "R2"), (2, "U", "R2")], "feed_id int, trip_id string, route_id string")
    facts = spark.createDataFrame([
        fact("T", "A", "7:05", 10), fact("T", "A", "7:06", 20), fact("T", "A", "7:05", 40, feed=2),
        fact("T", "A", "7:05", 90_000, feed=2), fact("U", "A", "9:02", -5, feed=2, route="R2"),
    ], FACTS)
    rows = sorted(tuple(r) for r in timetable_effects.feed_change_delay_effect(facts, registry, lines, trips).collect())
    assert rows == [
        ("old", "new", "R1", False, 2, 1, 15.0, 40.0, 15.0, 40.0, 25.0),
        ("old", "new", "R2", True, 0, 1, None, -5.0, None, -5.0, None),
    ]


def test_stops_between_measured_ones_get_delays_by_scheduled_time(spark):
    lines = spark.createDataFrame([
        (1, "T", "A", 10, "8:00:00"), (1, "T", "B", 20, "08:05:00"), (1, "T", "B", 20, "8:05:00"),  # one stop, written twice
        (1, "T", "C", 30, ""), (1, "T", "D", 40, "07:00:00"),  # no time; scheduled outside its neighbours
        (1, "T", "E", 50, "08:20:00"), (1, "T", "F", 60, "08:30:00"), (1, "T", "G", 70, "08:40:00"), (1, "T", "H", 80, "08:50:00"),
    ], LINES)
    facts = spark.createDataFrame([
        fact("T", "A", "8:00", 60), fact("T", "E", "8:20", 100),
        fact("T", "G", "8:40", -3000),  # reached before E: nothing is estimated between them
    ], FACTS)
    found = timetable_effects.fill_unobserved_stops(facts, lines)
    assert sorted((r.stop_number, r.stop_id, str(r.scheduled_time)[11:16], r.measured, r.delay) for r in found.collect()) == [
        (1, "A", "08:00", True, 60.0), (2, "B", "08:05", False, 70.0), (5, "E", "08:20", True, 100.0), (7, "G", "08:40", True, -3000.0),
    ]


def test_rain_is_compared_within_route_hour_and_kind_of_day(spark):
    rows = [
        ("Bus", "R1", 8, False, "Rainy", 100), ("Bus", "R1", 8, False, "Rainy", 9000), ("Bus", "R1", 8, False, "Sunny", 50),
        ("Bus", "R1", 9, False, "Rainy", 40), ("Bus", "R2", 9, False, "Cloudy", 10), ("Bus", "R1", 9, True, "Cloudy", 0),
        ("Bus", "R2", 7, False, "Rainy", 0), ("Bus", "R2", 7, False, None, 30), ("Bus", "R2", 7, False, "Rainy", None),
        ("Tram", "R3", 8, False, "Cloudy", 5), (None, "R4", 8, False, "Rainy", 5),
    ]
    mart = spark.createDataFrame(rows, "route_type string, route_id string, hour int, is_weekend boolean, weather_category string, delay_seconds int")
    found = {r.route_type: tuple(r)[1:] for r in analysis.rain_delay_effect(mart.fillna("Cloudy", ["weather_category"])).collect()}
    # Groups: R1 at 8 (950 against 50, two events) and R2 at 7 (0 against 30, one event).
    assert found == {"Bus": (4, 4, 3, 485.0 - 22.5, (2 * 900 - 30) / 3), "Tram": (0, 1, 0, None, None)}
