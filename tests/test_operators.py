"""Reusable operators checked against brute-force versions on small built inputs."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from punctual.functions.geo import haversine_m, in_box
from punctual.operators import keys
from punctual.operators.asof import nearest_within
from punctual.operators.audit import audit_report, missing_references, repeated_keys
from punctual.operators.upsert import insert_missing, upsert, upsert_facts, upsert_weather
from punctual.plans import analysis, arrivals


def test_upsert_takes_null_keeps_target_only_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, s string, n int")
    source = spark.createDataFrame([(2, None, 21), (4, "d", 40)], "k int, s string, n int")
    once = upsert(target, source, ["k"])
    assert sorted(map(tuple, once.collect())) == [(1, "a", 10), (2, None, 21), (3, "c", 30), (4, "d", 40)]
    twice = upsert(once, source, ["k"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_insert_missing_leaves_existing_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    rows = spark.createDataFrame([(1, "new"), (2, "new")], "k int, v string")
    assert sorted(map(tuple, insert_missing(target, rows, ["k"]).collect())) == [(1, "old"), (2, "new")]


def test_upsert_weather_updates_only_temp_rain_condition(spark):
    schema = ("timestamp timestamp_ntz, temp double, rain double, wind_speed double, condition string, "
              "humidity int, cloudiness int")
    h = dt.datetime(2025, 3, 3, 8)
    dim = spark.createDataFrame([(h, 1.0, 0.0, 9.0, "Clear", 50, 10)], schema)
    new = spark.createDataFrame([(h, 2.0, None, 3.0, "Rain", 60, 90)], schema)
    r = upsert_weather(dim, new).first()
    assert (r.temp, r.rain, r.condition, r.wind_speed, r.humidity, r.cloudiness) == (2.0, None, "Rain", 9.0, 50, 10)


def test_upsert_facts_keeps_id_route_vehicle(spark):
    schema = ("id bigint, trip_id string, stop_id string, scheduled_time timestamp_ntz, route_id string, "
              "vehicle_id string, delay_seconds int, actual_time timestamp_ntz, lat double, lon double, status string, "
              "time_minute timestamp_ntz, weather_hour timestamp_ntz")
    t = dt.datetime(2025, 3, 3, 8)
    facts = spark.createDataFrame([(7, "T", "S", t, "R", "V1", 5, t, 1.0, 2.0, "A", t, t)], schema)
    rows = spark.createDataFrame([(None, "T", "S", t, "R2", "V2", 9, t, 1.5, 2.5, None, t, t),
                                  (None, "T", "S2", t, "R", "V3", 1, t, 1.0, 2.0, "B", t, t)], schema).drop("id")
    got = {r.stop_id: r for r in upsert_facts(facts, rows).collect()}
    assert (got["S"].id, got["S"].route_id, got["S"].vehicle_id, got["S"].delay_seconds, got["S"].status) == (
        7, "R", "V1", 9, None)
    assert got["S2"].id is not None and got["S2"].id != 7


def test_grid_pairing_equals_all_stops_pairing(spark):
    rng = random.Random(7)
    obs, stops = [], []
    for i in range(400):
        obs.append((i, "V", f"T{i % 3}", "R", 47.5 + rng.uniform(-0.01, 0.01), 19.05 + rng.uniform(-0.01, 0.01),
                    "S", dt.datetime(2025, 3, 3, 8), dt.date(2025, 3, 3), 1))
    for j in range(60):
        stops.append((1, f"S{j}", 47.5 + rng.uniform(-0.01, 0.01), 19.05 + rng.uniform(-0.01, 0.01)))
    o = spark.createDataFrame(obs, "poll_id long, vehicle_id string, trip_id string, route_id string, lat double, "
                              "lon double, status string, timestamp timestamp_ntz, service_date date, feed_id int")
    st = spark.createDataFrame([(1, f"T{t}", f"S{j}", j, "08:00:00") for t in range(3) for j in range(60)],
                               "feed_id int, trip_id string, stop_id string, stop_sequence int, arrival_time string")
    s = spark.createDataFrame(stops, "feed_id int, stop_id string, stop_lat double, stop_lon double")
    grid = arrivals._with_distance(arrivals._grid_pairs(o, arrivals.stop_points(st, s)), 500.0)
    brute = arrivals.match_nearby_stops(arrivals.schedule_candidates(o, st, s), 500.0)
    key = ["poll_id", "stop_id"]
    assert sorted(map(tuple, grid.select(*key).collect())) == sorted(map(tuple, brute.select(*key).collect()))
    assert brute.count() > 50


def test_few_stops_are_copied_for_the_grid(spark):
    stops = spark.range(10_000).selectExpr("47 + rand(1) stop_lat", "18 + rand(2) stop_lon")
    assert 10_000 < arrivals._stops_by_cell(stops).count() < 13_000


def test_nearest_within_matches_brute_force(spark):
    rng = random.Random(3)
    left = [(f"p{i}", rng.randrange(0, 100_000)) for i in range(300)]
    right = [(rng.randrange(0, 100_000), float(k)) for k in range(120)]
    right += [(3600, -1.0), (0, -2.0)]
    left += [("edge_equal", 1800), ("edge_in", 7200 + 3600 * 10), ("edge_out", -3601)]
    ldf = spark.createDataFrame(left, "path string, t long")
    rdf = spark.createDataFrame(right, "dt long, v double")
    got = {r.path: (r.dt, r.gap) for r in nearest_within(ldf, rdf, "path", "t", "dt", 3600, carry=["v"]).collect()}
    for path, t in left:
        best = None
        for d, _ in right:
            gap = abs(d - t)
            if gap <= 3600 and (best is None or (gap, d) < best):
                best = (gap, d)
        if best is None:
            assert path not in got
        else:
            assert got[path] == (best[1], best[0])
    tie = nearest_within(spark.createDataFrame([("p", 1800), ("q", 3601 + 3600)], "path string, t long"),
                         spark.createDataFrame([(3600, 1.0), (0, 2.0)], "dt long, v double"),
                         "path", "t", "dt", 3600, carry=["v"]).collect()
    assert [(r.path, r.dt, r.gap) for r in tie] == [("p", 0, 1800)]


def test_histogram_and_box_stats_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = [int(v) for v in rng.normal(0, 900, 500)] + [-5000, 4000]
    df = spark.createDataFrame([(v,) for v in values], "delay_seconds int")
    hist = {r.bin: r["count"] for r in analysis.delay_histogram(spark, df, bins=80).collect()}
    clipped = np.clip(values, -1800, 1800)
    counts, _ = np.histogram(clipped, bins=80, range=(clipped.min(), clipped.max()))
    assert [hist[i] for i in range(80)] == list(counts)
    box = analysis.delay_box_stats(spark, df).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (box.q1, box.median, box.q3) == (q1, med, q3)
    arr = np.array(values)
    lo = arr[arr >= q1 - 1.5 * (q3 - q1)].min()
    hi = arr[arr <= q3 + 1.5 * (q3 - q1)].max()
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (lo, hi, int(((arr < lo) | (arr > hi)).sum()))


def test_histogram_of_one_value(spark):
    df = spark.createDataFrame([(5,), (5,)], "delay_seconds int")
    rows = sorted(analysis.delay_histogram(spark, df, bins=4).collect())
    assert rows[0].lower == 4.5 and rows[-1].upper == 5.5 and sum(r["count"] for r in rows) == 2


def test_audit_counts_repeats_and_missing_refs(spark):
    facts = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), ("c", 3)], "k string, r int")
    parent = spark.createDataFrame([(1,), (2,)], "r int")
    report = {r.check_name: r.violations for r in audit_report({
        "k_unique": repeated_keys(facts, ["k"]),
        "r_ref": missing_references(facts, "r", parent, "r"),
    }).collect()}
    assert report == {"k_unique": 2, "r_ref": 1}


def test_box_filter_is_cheaper_than_haversine_never_loses_matches(spark):
    # Any pair within 50 m lies inside the box at this latitude.
    rng = random.Random(11)
    rows = [(47.5, 19.0, 47.5 + rng.uniform(-0.0006, 0.0006), 19.0 + rng.uniform(-0.0008, 0.0008)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cols = [F.col(c) for c in "abcd"]
    lost = df.where((haversine_m(*cols) < 50) & ~in_box(*cols)).count()
    assert lost == 0


def test_exact_quantiles_match_numpy_with_a_hot_value(spark):
    from punctual.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(9)
    values = list(rng.integers(0, 10**12, 3000)) + [5 * 10**11] * 1500
    df = spark.createDataFrame([(int(v),) for v in values] + [(None,)], "t long")
    got = exact_quantiles(df, "t", [0.25, 0.5, 0.75], partitions=7)
    want = np.percentile(np.array(values, dtype=np.float64), [25, 50, 75])
    assert [got[p] for p in (0.25, 0.5, 0.75)] == list(want)
    assert exact_quantiles(df.where("t is null"), "t", [0.5]) == {0.5: None}


def test_keys_depend_on_the_natural_key_alone(spark):
    vehicles = spark.createDataFrame([("V1",), ("V2",), (None,)], "vehicle_id string")
    ids = {r.vehicle_id: r.id for r in keys.vehicle_key(vehicles).collect()}
    again = {r.vehicle_id: r.id for r in keys.vehicle_key(vehicles.where("vehicle_id > 'V1'").repartition(3)).collect()}
    assert len(set(ids.values())) == 3 and again == {"V2": ids["V2"]}
    hours = spark.sql("select timestamp_ntz'1970-01-02 03:00:00' as t")
    assert hours.select(keys.hour_key("t")).first()[0] == 27
