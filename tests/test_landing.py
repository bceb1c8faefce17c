"""Landed-file logic on small made-up polls: index window, cadence, rejects, stats, weather paths."""

import datetime as dt

from pyspark.sql import functions as F

from punctual.plans import weather

POLLS = "poll_id long, path string, polled_at string, payload string, n_bytes long, landed_at timestamp_ntz"
POSITIONS = ("poll_id long, vehicle_id string, trip_id string, route_id string, location struct<lat double, lon double>, "
             "bearing double, speed double, license_plate string, label string, model string, status string, "
             "service_date string")


def _polls(spark):
    # Made-up landed polls covering every payload kind and time format.
    t = dt.datetime(2025, 3, 10)
    return spark.createDataFrame([
        (1, "vehicles/c0/2025-03-06/vehicles_10-00-00.json", "2025-03-06T10:00:00", "nested", 1048576, t),
        (2, "vehicles/c0/2025-03-08/vehicles_10-00-00.json", "2025-03-08T09:00:00Z", "flat", 1048576, t),
        (3, "vehicles/c0/2025-03-09/vehicles_10-00-00.json", None, "truncated", 10, t),
        (4, "vehicles/c0/2025-03-09/vehicles_11-00-00.json", "2025-03-09T11:00:00", "missing", 10, t),
        (5, "vehicles/c0/2025-03-10/vehicles_16-59-59.json", "garbled", "nested", 10, t),
    ], POLLS)


def _positions(spark):
    row = lambda p: (p, "V", "CT_T", "CT_R", (47.5, 19.0), 1.0, 0.0, "P", "L", "M", "STOPPED_AT", "20250306")
    return spark.createDataFrame([row(1), row(1), row(2), row(3)], POSITIONS)


def test_weather_paths_mirror_and_invert(spark):
    df = spark.createDataFrame([("vehicles/c0/2025-03-06/vehicles_10-00-00.json",)], "p string")
    r = df.select(weather.weather_path(F.col("p")).alias("w")).select("w", weather.vehicle_path(F.col("w")).alias("v")).first()
    assert r.w == "weather/c0/2025-03-06/weather_10-00-00.json" and r.v == df.first().p


def test_backfill_summary_by_hand(spark):
    flagged = spark.createDataFrame(
        [(f"vehicles/2025-03-0{day}/{i}.json", present) for day, i, present in
         [(1, 1, True), (1, 2, False), (2, 1, False), (2, 2, False), (3, 1, True)]], "path string, has_weather boolean")
    hits = flagged.where("path like '%03-01/2.json'").select("path")
    assert tuple(weather.backfill_summary(flagged, hits).first())[:3] == (1, 2, 2)
    assert not weather.backfill_summary(flagged, hits).first().total_failure
    nothing = weather.backfill_summary(flagged, hits.limit(0)).first()
    assert (nothing.collected, nothing.failed, nothing.days_fetched, nothing.total_failure) == (0, 3, 2, True)
