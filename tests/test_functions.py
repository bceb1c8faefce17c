"""Column expressions: clocks, rounding, parsing, distance, labels."""

import datetime as dt

from pyspark.sql import functions as F

from punctual.functions import geo, labels, timestamps
from punctual.plans.arrivals import strip_operator_prefix


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_localize_offsets_and_plain(spark):
    rows = [
        ("2025-03-03T07:00:00Z", dt.datetime(2025, 3, 3, 8, 0)),
        ("2025-07-01T10:00:00Z", dt.datetime(2025, 7, 1, 12, 0)),
        ("2025-07-01T10:00:00", dt.datetime(2025, 7, 1, 10, 0)),
        ("2025-03-05T21:15:28.173131+01:00", dt.datetime(2025, 3, 5, 21, 15, 28, 173131)),
        ("2025-03-30T01:30:00Z", dt.datetime(2025, 3, 30, 3, 30)),
        ("2025-03-12T05:20:30.434907Z", dt.datetime(2025, 3, 12, 6, 20, 30, 434907)),
        ("2025-03-03T12:00:00-02:00", dt.datetime(2025, 3, 3, 15, 0)),
        ("not a time", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r["t"] for r in df.select(timestamps.localize("s").alias("t")).collect()]
    assert got == [r[1] for r in rows]


def test_round_hour_half_even(spark):
    cases = [
        (dt.datetime(2025, 3, 3, 10, 30), dt.datetime(2025, 3, 3, 10, 0)),
        (dt.datetime(2025, 3, 3, 10, 30, 0, 1), dt.datetime(2025, 3, 3, 11, 0)),
        (dt.datetime(2025, 3, 3, 11, 30), dt.datetime(2025, 3, 3, 12, 0)),
        (dt.datetime(2025, 3, 3, 23, 30), dt.datetime(2025, 3, 4, 0, 0)),
        (dt.datetime(2025, 3, 3, 10, 29, 59), dt.datetime(2025, 3, 3, 10, 0)),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t timestamp_ntz")
    got = [r[0] for r in df.select(timestamps.round_hour_half_even("t")).collect()]
    assert got == [c[1] for c in cases]


def test_floor_minute(spark):
    got = _one(spark, timestamps.floor_minute("t"), dt.datetime(2025, 3, 3, 8, 1, 59, 999999), "t timestamp_ntz")
    assert got == dt.datetime(2025, 3, 3, 8, 1)


def test_gtfs_clock_and_schedule(spark):
    rows = [("7:05:00", dt.datetime(2025, 3, 3, 7, 5)), ("25:10:00", dt.datetime(2025, 3, 4, 1, 10)),
            ("24:28:00", dt.datetime(2025, 3, 4, 0, 28)), ("", None), (None, None), ("7:5:00", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "c string").withColumn("d", F.lit(dt.date(2025, 3, 3)))
    got = [r[0] for r in df.select(timestamps.scheduled_instant("d", "c")).collect()]
    assert got == [r[1] for r in rows]


def test_delay_rounds_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 3, 8, 1, 10, 600000), dt.datetime(2025, 3, 3, 8, 0))],
        "a timestamp_ntz, s timestamp_ntz",
    )
    assert df.select(timestamps.delay_seconds("a", "s")).first()[0] == 71


def test_yyyymmdd_strict(spark):
    rows = [("20250302", dt.date(2025, 3, 2)), ("2025033", None), ("20250317 ", None), ("2025XX17", None),
            ("20250230", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(timestamps.parse_yyyymmdd("s")).collect()]
    assert got == [r[1] for r in rows]


def test_strip_prefix(spark):
    df = spark.createDataFrame([("A_B_C",), ("AB",), ("A_",), ("CT_CT_C1",)], "s string")
    got = [r[0] for r in df.select(strip_operator_prefix(F.col("s"))).collect()]
    assert got == ["B_C", "AB", "", "CT_C1"]


def test_haversine_matches_known_distances(spark):
    # 0.0001 degree of latitude on this sphere is about 11.1 m.
    df = spark.createDataFrame([(47.5001, 19.05, 47.5, 19.05), (47.50044, 19.05, 47.5, 19.05)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 11.1125) < 0.01
    assert 48.8 < got[1] < 49.0


def test_labels(spark):
    df = spark.createDataFrame(
        [(109, None, 3, 0.0, "Clear", 10), (800, 9, 14, 0.0, "Light Drizzle", 90), (None, 0, 19, None, None, None),
         (3, 1, 22, 0.0, "Snow", 50)],
        "rt int, lt int, h int, rain double, cond string, cloud int",
    )
    got = df.select(
        labels.route_type_label(F.col("rt")), labels.location_type_label(F.col("lt")),
        labels.part_of_day(F.col("h")), labels.weather_category(F.col("rain"), F.col("cond"), F.col("cloud")),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Suburban Railway", "Stop", "Night", "Sunny"),
        ("Other", "Unknown", "Afternoon", "Rainy"),
        ("Other", "Stop", "Evening", "Cloudy"),
        ("Bus", "Station", "Night", "Cloudy"),
    ]
