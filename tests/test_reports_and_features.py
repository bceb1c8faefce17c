"""Reports and model features over a small made-up mart, with answers worked out by hand."""

import datetime as dt
import math

import pytest

from punctual.plans import analysis, features

SCHEMA = (
    "trip_id string, stop_id string, scheduled_time timestamp_ntz, date_iso date, delay_seconds int, hour int, minute int, weekday int, month int, "
    "is_weekend boolean, part_of_day string, temp double, rain double, wind_speed double, humidity int, cloudiness int, weather_category string, "
    "route_id string, route_type string"
)


@pytest.fixture(scope="module")
def mart(spark):
    row = lambda n, delay, hour, weekday, part, rain, sky, route, kind: (
        f"T{n}", "S", dt.datetime(2025, 3, 3, hour or 0, 15), dt.date(2025, 3, 3), delay, hour, 15, weekday, 3, weekday == 6, part, 10.0, rain, 2.0, 50, None, sky, route, kind)
    rows = [
        row(1, 100, 8, 0, "Morning", 0.5, "Rainy", "R1", "Tram"),
        row(2, 300, 8, 0, "Morning", 0.0, "Sunny", "R1", "Tram"),
        row(3, -2500, 12, 6, "Afternoon", None, "Sunny", "R2", "Bus"),
        row(4, 40, 12, 0, "Afternoon", 0.0, None, "R3", None),
        row(5, None, 23, 6, "Night", 0.0, "Sunny", "R3", "Metro"),
        row(6, 9000, None, 0, None, 0.0, "Rainy", None, "Bus"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: (r[0] is None, r[0]))


def test_means_by_time_and_kind(spark, mart):
    assert rows_of(analysis.delay_by_hour(mart), "hour", "events", "mean_delay") == [(8, 2, 200.0), (12, 2, -1230.0), (23, 0, None)]
    assert rows_of(analysis.delay_by_weekday(mart), "weekday", "label", "mean_delay") == [(0, "Mon", 2360.0), (6, "Sun", -2500.0)]
    assert rows_of(analysis.delay_by_part_of_day(spark, mart), "position", "part_of_day", "mean_delay") == [
        (1, "Morning", 200.0), (2, "Afternoon", -1230.0), (3, "Evening", None), (4, "Night", None)]
    assert rows_of(analysis.delay_by_weather(mart), "rank", "weather_category", "mean_delay") == [(1, "Sunny", -1100.0), (2, "Rainy", 4550.0)]
    assert rows_of(analysis.delay_by_route_type(mart), "rank", "route_type", "mean_delay") == [(1, "Bus", 3250.0), (2, "Tram", 200.0), (3, "Metro", None)]
    assert rows_of(analysis.events_by_route_type(mart), "rank", "route_type", "events") == [(1, "Bus", 2), (2, "Tram", 2), (3, "Metro", 1)]


def test_summaries_samples_and_null_counts(mart):
    summary = analysis.delay_summary(mart).first()
    assert (summary.events, summary.mean_delay, summary.median_delay, summary.min_delay, summary.max_delay) == (5, 1388.0, 100.0, -2500, 9000)
    assert rows_of(analysis.null_profile(mart, ["hour", "rain", "route_id", "cloudiness", "weekday"]), "column_name", "nulls") == [
        ("cloudiness", 6), ("hour", 1), ("rain", 1), ("route_id", 1)]
    three = rows_of(analysis.sample_events(mart, 3), "trip_id")
    assert len(set(three)) == 3 and three == rows_of(analysis.sample_events(mart.repartition(4), 3), "trip_id")
    assert rows_of(analysis.sample_events(mart, 10), "trip_id") == [(f"T{n}",) for n in range(1, 7)]
    assert rows_of(analysis.approx_delay_quantiles(mart), "route_id", "events", "p05", "p95") == [("R1", 2, 100, 300), ("R2", 1, -2500, -2500), ("R3", 1, 40, 40)]


def test_top_routes_break_ties_by_id(mart):
    assert {r.route_id for r in features.keep_top_routes(mart, 2).collect()} == {"R1", "R3"}
    assert {r.route_id for r in features.keep_top_routes(mart, 3).collect()} == {"R1", "R2", "R3"}


def test_feature_vectors(mart):
    names = features.feature_names(["Bus", "Metro", "Tram"], ["Rainy", "Sunny"])
    found = {r.trip_id: r for r in features.delay_features(mart).collect()}
    assert set(found) == {"T1", "T2", "T3", "T4", "T6"} and [found[t].target for t in ("T1", "T3", "T6")] == [100, -1800, 1800]
    # Hour 8 of 24, minute 15 of 60, Monday, month 3 of 12; the missing cloudiness counts as 0.
    third, root = -0.5, math.sqrt(3) / 2
    # Metro has no row with a delay, so it is no label here.
    assert found["T1"].features == pytest.approx([root, third, 1, 0, 0, 1, 1, 0, 10, 0.5, 2, 50, 0, 0, 1, 0.5, 0, 1, 1, 0], abs=1e-12)
    sunday = 2 * math.pi * 6 / 7
    assert found["T3"].features == pytest.approx([0, -1, 1, 0, math.sin(sunday), math.cos(sunday), 1, 0, 10, 0, 2, 50, 0, 1, 0, 0, 1, 0, 0, 1], abs=1e-12)
    given = {r.trip_id: r.features for r in features.delay_features(mart, ["Bus", "Metro", "Tram"], ["Rainy", "Sunny"]).collect()}
    assert len(given["T6"]) == len(names) == 21 and given["T6"][:2] == [0, 0] and given["T6"][13:] == [0, 0, 0, 1, 0, 0, 1, 0]
    assert [names[p] for p in features.SCALED_POSITIONS] == [
        "hour_sin", "hour_cos", "minute_sin", "minute_cos", "weekday_sin", "weekday_cos", "month_sin", "month_cos",
        "temp", "rain", "wind_speed", "humidity", "cloudiness", "rain_x_rush"]
