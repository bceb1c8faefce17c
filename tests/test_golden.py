"""A hand-built scenario through the whole arrival chain, with its expected facts."""

import datetime as dt


from punctual.plans import arrivals, dimensions, mart, schedule

D = dt.datetime


def _registry(spark):
    feeds = spark.createDataFrame(
        [("feed_a", "A", "20250301", "20250331"), ("feed_b", "B", "20250310", "20250331")],
        "feed_dir string, feed_version string, feed_start_date string, feed_end_date string",
    )
    manifests = schedule.scan_feed_manifests(feeds)
    registry = schedule.register_feeds(schedule.empty_registry(spark), manifests, D(2025, 1, 1))
    return manifests, registry


def _schedule(spark):
    stop_times = spark.createDataFrame(
        [(1, "T1", "08:00:00", "S1", 1), (1, "T1", "08:10:00", "S2", 2), (1, "T2", "24:28:00", "S1", 1),
         (2, "T1", "08:02:00", "S1", 1)],
        "feed_id int, trip_id string, arrival_time string, stop_id string, stop_sequence int",
    )
    stops = spark.createDataFrame(
        [(f, s, lat, 19.05) for f in (1, 2) for s, lat in (("S1", 47.5), ("S2", 47.51))],
        "feed_id int, stop_id string, stop_lat double, stop_lon double",
    )
    return stop_times, stops


def _observations(spark):
    rows = [
        (1, "OP_V1", "OP_T1", D(2025, 3, 3, 8, 0, 30), dt.date(2025, 3, 3), 47.5003),
        (2, "OP_V1", "OP_T1", D(2025, 3, 3, 8, 1, 10), dt.date(2025, 3, 3), 47.5001),
        (3, "OP_V1", "OP_T1", D(2025, 3, 3, 8, 10, 0), dt.date(2025, 3, 3), 47.51045),
        (4, "OP_V2", "OP_T2", D(2025, 3, 4, 0, 30, 0), dt.date(2025, 3, 3), 47.5002),
        (5, "OP_V1", "OP_T1", D(2025, 3, 12, 8, 1, 0), None, 47.50044),
        (6, "OP_V1", "OP_T1", D(2025, 4, 2, 8, 0, 0), dt.date(2025, 4, 2), 47.5),
        (7, "OP_V1", "OP_T1", D(2025, 3, 3, 8, 5, 0), dt.date(2025, 3, 3), 0.0),
        (8, "OP_V1", "OP_T1", D(2025, 3, 5, 8, 0, 0), dt.date(2025, 3, 5), 47.5),
    ]
    return spark.createDataFrame(
        [(p, v, t, "OP_R1", lat, 19.05, "STOPPED_AT", ts, sd) for p, v, t, ts, sd, lat in rows],
        "poll_id long, vehicle_id string, trip_id string, route_id string, lat double, lon double, "
        "status string, timestamp timestamp_ntz, service_date date",
    )


def _weather(spark):
    return spark.createDataFrame(
        [(D(2025, 3, 3, 8, 0), 5.0, 0.0, 1.0, "Clear", 50, 10), (D(2025, 3, 4, 0, 0), 2.0, 0.4, 1.0, "Rain", 80, 90),
         (D(2025, 3, 12, 8, 0), 4.0, 0.0, 1.0, "Clouds", 60, 20)],
        "timestamp timestamp_ntz, temp double, rain double, wind_speed double, condition string, "
        "humidity int, cloudiness int",
    )


def test_golden_facts(spark):
    _, registry = _registry(spark)
    days = schedule.feed_days(registry)
    clean = arrivals.clean_observations(_observations(spark))
    assert clean.count() == 7
    uncovered = arrivals.uncovered_observations(clean, days).collect()
    assert [(r.service_date, r.observations) for r in uncovered] == [(dt.date(2025, 4, 2), 1)]
    stop_times, stops = _schedule(spark)
    facts = arrivals.arrival_facts(arrivals.assign_feed(clean, days), stop_times, stops, _weather(spark))
    got = {(r.trip_id, r.stop_id, r.scheduled_time): (r.delay_seconds, r.weather_hour) for r in facts.collect()}
    assert got == {
        ("T1", "S1", D(2025, 3, 3, 8, 0)): (70, D(2025, 3, 3, 8, 0)),
        ("T2", "S1", D(2025, 3, 4, 0, 28)): (120, D(2025, 3, 4, 0, 0)),
        ("T1", "S1", D(2025, 3, 12, 8, 2)): (-60, D(2025, 3, 12, 8, 0)),
    }


def test_golden_mart_labels(spark):
    _, registry = _registry(spark)
    days = schedule.feed_days(registry)
    stop_times, stops = _schedule(spark)
    clean = arrivals.clean_observations(_observations(spark))
    facts = arrivals.arrival_facts(arrivals.assign_feed(clean, days), stop_times, stops, _weather(spark))
    routes = spark.createDataFrame([("R1", "1", "Bus")], "route_id string, short_name string, type string")
    stop_dim = spark.createDataFrame([("S1", "One", 47.5, 19.05, "Stop")],
                                     "stop_id string, name string, lat double, lon double, location_type string")
    vehicles = spark.createDataFrame([("OP_V1", "M", "1", "P")],
                                     "vehicle_id string, model string, label string, license_plate string")
    m = mart.analytics_mart(facts, dimensions.dim_time(spark, 2025, 2025), _weather(spark), routes, stop_dim, vehicles)
    got = {r.trip_id + str(r.day): (r.part_of_day, r.weather_category, r.vehicle_model) for r in m.collect()}
    assert got == {"T13": ("Morning", "Sunny", "M"), "T24": ("Night", "Rainy", None), "T112": ("Morning", "Cloudy", "M")}


def test_feed_precedence_last_directory_wins(spark):
    _, registry = _registry(spark)
    days = {r.service_date: (r.feed_id, r.covering_feeds) for r in schedule.feed_days(registry).collect()}
    assert days[dt.date(2025, 3, 9)] == (1, 1)
    assert days[dt.date(2025, 3, 10)] == (2, 2)
    assert dt.date(2025, 4, 1) not in days


def test_register_feeds_rerun_keeps_ids(spark):
    manifests, registry = _registry(spark)
    again = schedule.register_feeds(registry, manifests, D(2025, 2, 1)).collect()
    first = {r.feed_version: r for r in registry.collect()}
    for r in again:
        assert r.id == first[r.feed_version].id
        assert r.loaded_at > first[r.feed_version].loaded_at
    order = sorted(again, key=lambda r: r.loaded_at)
    assert [r.feed_version for r in order] == ["A", "B"]


def test_blank_version_falls_back_to_directory(spark):
    feeds = spark.createDataFrame([("feed_x", "  ", "20250301", "2025-03-31")],
                                  "feed_dir string, feed_version string, feed_start_date string, feed_end_date string")
    r = schedule.scan_feed_manifests(feeds).first()
    assert (r.feed_version, r.feed_start_date, r.feed_end_date) == ("feed_x", dt.date(2025, 3, 1), None)
