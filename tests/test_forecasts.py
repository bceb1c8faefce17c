"""Forecasts of the delay at a running trip's next measured stop, on made-up runs."""

import datetime as dt
import random

import pytest

from punctual.plans import forecasts, runs

FIRST = dt.datetime(2025, 3, 3)
DAYS, TRIPS, STOPS = 20, 12, 4


def sightings():
    """One vehicle a trip, seen at every stop; the delay doubles from stop to stop."""
    rng = random.Random(3)
    for day in range(DAYS):
        for trip in range(TRIPS):
            start = rng.randrange(-60, 90)
            for stop in range(STOPS):
                due = 3600 * (6 + trip) + 900 * stop
                yield day, trip, stop, due + start * 2**stop


@pytest.fixture(scope="module")
def timetable(spark):
    clock = lambda s: f"{s // 3600:02}:{s // 60 % 60:02}:00"
    lines = [(1, f"T{t}", f"S{n}", n, clock(3600 * (6 + t) + 900 * n)) for t in range(TRIPS) for n in range(STOPS)]
    return (
        spark.createDataFrame(lines, "feed_id int, trip_id string, stop_id string, stop_sequence int, arrival_time string"),
        spark.createDataFrame([(1, f"S{n}", 47 + n / 10, 19.0) for n in range(STOPS)], "feed_id int, stop_id string, stop_lat double, stop_lon double"),
    )


@pytest.fixture
def forecast(monkeypatch, spark, timetable):
    monkeypatch.setattr(forecasts, "TREES", 10)
    weather = spark.createDataFrame([(FIRST + dt.timedelta(hours=h), 0.0, 9.0) for h in range(24 * DAYS)], "timestamp timestamp_ntz, rain double, temp double")

    def run(seen):
        rows = [(1, f"V{t}", f"T{t}", "R", FIRST + dt.timedelta(days=d, seconds=s), (FIRST + dt.timedelta(days=d)).date(), 47 + n / 10, 19.0, 1) for d, t, n, s in seen]
        assigned = spark.createDataFrame(rows, "poll_id long, vehicle_id string, trip_id string, route_id string, timestamp timestamp_ntz, service_date date, lat double, lon double, feed_id int")
        options = runs.stop_options(assigned, *timetable)
        examples = forecasts.next_stop_examples(runs.in_travel_order(options), options, weather)
        return forecasts.forecast_next_stop(examples.checkpoint())

    return run


def test_forecasts_beat_simple_ones_and_know_nothing_later(forecast):
    seen = list(sightings())
    found = forecast(seen).checkpoint()
    errors = forecasts.forecast_errors(found).first()
    assert errors.examples == TRIPS * (STOPS - 1)
    assert errors.model < 0.9 * min(errors.mean, errors.repeated)
    # On the last day vehicles are much later from noon on, and some are no longer seen.
    noon = 12 * 3600
    changed = [(d, t, n, s + 700 if d == DAYS - 1 and s > noon else s) for d, t, n, s in seen if (d, n) != (DAYS - 1, 3) or s <= noon]
    key = lambda r: (r.trip_id, r.stop_number, r.forecast_at)
    until = FIRST + dt.timedelta(days=DAYS - 1, seconds=noon)
    before, after = ({key(r): r.prediction for r in rows.collect() if r.forecast_at <= until} for rows in (found, forecast(changed)))
    assert len(after) > 10 and {k: before[k] for k in after} == pytest.approx(after)


def test_few_dates_give_no_forecasts(forecast):
    none = forecast([s for s in sightings() if s[0] < 5])
    assert none.count() == 0 and forecasts.forecast_errors(none).first().model is None


def test_weather_is_the_latest_reading_by_then(spark):
    at = lambda h, m: dt.datetime(2025, 3, 3, h, m)
    weather = spark.createDataFrame([(at(7, 50), 1.0, 5.0), (at(8, 10), 2.0, 6.0), (at(8, 31), 3.0, 7.0), (None, 9.0, 9.0)], "timestamp timestamp_ntz, rain double, temp double")
    moments = spark.createDataFrame([(at(8, 5),), (at(8, 30),), (at(8, 30),), (at(9, 59),), (at(12, 0),)], "forecast_at timestamp_ntz")
    assert {r.forecast_at: r.rain for r in forecasts.weather_before(moments, weather).collect()} == {at(8, 5): 1.0, at(8, 30): 2.0, at(9, 59): 3.0}


def test_training_has_as_many_partitions_as_examples_fill(spark):
    rows = spark.range(50_000).selectExpr("concat('T', id) trip_id", "date'2025-03-03' service_date", "'V' vehicle_id", "1 stop_number")
    assert forecasts.dealt_by_run(rows).rdd.getNumPartitions() == 3
    assert forecasts.dealt_by_run(rows.limit(100)).rdd.getNumPartitions() == 1
