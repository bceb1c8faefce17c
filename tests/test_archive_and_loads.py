"""Archives as collectors leave them, stored marts, merges and the counts of rows left out."""

import json
import os
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.jobs.context import TransitData
from punctual.plans import analysis, arrivals, schedule
from punctual.sources.staging import read_staged, stage_weather
from punctual.sources.warehouse import Warehouse
from punctual.storage import materialize
from punctual.streaming.arrivals import ArrivalStream


def fresh_dir():
    return tempfile.mkdtemp(prefix="punctual-test-", dir="/tmp")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def archive():
    """Made-up polls and weather files: nested, flat, without a list, cut off, and indented."""
    root, vehicle = fresh_dir(), {"vehicleId": "V1", "location": {"lat": 47.5, "lon": 19.0}, "bearing": 90.0}
    meta = {"timestamp": "2025-03-05T08:00:00+01:00"}
    nested = json.dumps({"metadata": meta, "data": {"data": {"list": [vehicle, vehicle]}}})
    files = {
        "vehicles/a/2025-03-05/vehicles_08-00-00.json": nested,
        "vehicles/a/2025-03-05/vehicles_08-05-00.json": json.dumps({"metadata": meta, "data": {"list": [vehicle]}}),
        "vehicles/b/2025-03-06/vehicles_08-10-00.json": json.dumps({"metadata": meta, "data": {}}),
        "vehicles/b/2025-03-06/vehicles_08-15-00.json": nested[:-30],
        "weather/a/2025-03-05/weather_08-00-00.json": json.dumps({"metadata": meta, "data": {"dt": 1, "main": {"temp": 3.5}}}, indent=4),
    }
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as file:
            file.write(text)
    return root


def test_stored_mart_equals_the_computed_one_and_keeps_every_year(spark, small_root):
    data, warehouse = TransitData(spark, small_root), Warehouse(spark, fresh_dir())
    warehouse.load_schedule(data)
    warehouse.run_elt(data)
    assert rows_of(warehouse.mart()) == rows_of(data.mart)
    # The same day's facts, moved to 2027 together with their weather.
    later = lambda c: (F.col(c) + F.expr("interval 2 years")).alias(c)
    one = warehouse.facts().limit(1)
    moved = one.withColumns({c: later(c) for c in ("scheduled_time", "actual_time", "time_minute", "weather_hour")})
    warehouse.upsert_weather_hours(moved.select(F.col("weather_hour").alias("timestamp"), F.lit(1.0).alias("temp"), F.lit(0.0).alias("rain"), F.lit(1.0).alias("wind_speed"), F.lit("Clear").alias("condition"), F.lit(1).alias("humidity"), F.lit(1).alias("cloudiness")))
    dates = lambda: {f: os.path.getmtime(f) for d, _, names in os.walk(warehouse.path("fact_vehicle_event")) for f in (f"{d}/{n}" for n in names if n.endswith(".parquet"))}
    before = dates()
    warehouse.merge_facts(materialize(moved.drop("id"), "moved"))
    after = dates()
    assert len(after) == len(before) + 1 and all(after[f] == t for f, t in before.items())
    assert warehouse.mart().where("year = 2027").count() == 1
    plan = warehouse.facts([moved.first().scheduled_time.date()])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)


def test_rows_left_out_are_counted_in_the_same_run(spark, mid_root):
    data = TransitData(spark, mid_root)
    facts, dropped = data.counted_facts()
    assert rows_of(materialize(facts, "facts")) == rows_of(data.facts)
    assert dropped.counts() == {
        "uncovered": arrivals.uncovered_observations(data.clean, data.feed_days).agg(F.sum("observations")).first()[0],
        "blank_times": arrivals.blank_schedule_times(data.nearby).count(),
        "weatherless": arrivals.weatherless_arrivals(data.closest, data.dim_weather).agg(F.coalesce(F.sum("arrivals"), F.lit(0))).first()[0],
    }


def test_grid_finds_the_same_stops_as_all_pairs(spark, odd_root):
    data = TransitData(spark, odd_root)
    assert rows_of(data.nearby) == rows_of(arrivals.match_nearby_stops(data.candidates))


def test_one_failing_load_does_not_stop_the_other(spark, small_root):
    data, warehouse = TransitData(spark, small_root), Warehouse(spark, fresh_dir())
    data.staged_vehicles = data.staged_vehicles.withColumn("speed", F.raise_error(F.lit("made up for this test")).cast("double"))
    with pytest.raises(ExceptionGroup):
        warehouse.raw_to_stage(data)
    assert warehouse.staged_weather().count() == data.staged_weather.count()


def test_a_late_batch_keeps_newer_vehicle_attributes(spark, small_root):
    staged, warehouse = TransitData(spark, small_root).staged_vehicles, Warehouse(spark, fresh_dir())
    row = lambda day, model: staged.limit(1).select(*[
        F.lit(v).cast(staged.schema[c].dataType).alias(c) if (v := {"vehicle_id": "V", "timestamp": day, "model": model}.get(c)) else F.col(c) for c in staged.columns])
    for day, model in (("2025-03-09 08:00:00", "new"), ("2025-03-02 08:00:00", "old")):
        vehicles = warehouse.upsert_newer_vehicles(row(day, model))
    assert [(r.vehicle_id, r.model) for r in vehicles.collect()] == [("V", "new")]


@pytest.mark.parametrize("high", [1, 7, 44, 1799])
def test_histogram_bins_hold_the_values_between_their_edges(spark, high):
    bins = analysis.histogram(spark, spark.range(high + 1).select(F.col("id").cast("int").alias("v")), "v", 80).orderBy("bin").collect()
    values = np.arange(high + 1)
    for b in bins:
        inside = (values >= b.lower) & ((values < b.upper) | (b.bin == 79) & (values == b.upper))
        assert b["count"] == inside.sum()


def test_a_repeated_timetable_line_shifts_nothing(spark):
    loop = [("S", 1, "08:00:00"), ("T", 2, "08:10:00"), ("S", 3, "09:00:00")]
    lines = [(f, "trip", stop, n, t) for f, extra in ((1, []), (2, loop[:1])) for stop, n, t in loop + extra]
    times = spark.createDataFrame(lines, "feed_id int, trip_id string, stop_id string, stop_sequence int, arrival_time string")
    trips = spark.createDataFrame([(1, "trip", "R"), (2, "trip", "R")], "feed_id int, trip_id string, route_id string")
    feeds = spark.sql("select id, concat('v', id) feed_version, timestamp_ntz'2025-01-01' loaded_at from values 1, 2 t(id)")
    impact = schedule.feed_change_impact(feeds, times, trips).first()
    assert (impact.matched_stops, impact.shifted_stops, impact.max_abs_shift_seconds) == (3, 0, 0)


def test_runs_without_usable_observations_are_counted(spark, small_root):
    data, warehouse = TransitData(spark, small_root), Warehouse(spark, fresh_dir())
    # No schedule is loaded: every cleaned observation is uncovered.
    assert warehouse.run_elt(data).count() == 0
    _, dropped = warehouse.compute_facts()
    assert dropped == {"uncovered": data.clean.count(), "blank_times": 0, "weatherless": 0}
    # A batch of idle vehicles only, and one without any rows.
    warehouse.load_schedule(data)
    stream, rows = ArrivalStream(warehouse), data.raw.vehicle_positions.join(data.raw.vehicle_polls.select("poll_id", "polled_at"), "poll_id")
    for batch, idle in enumerate((rows.where("trip_id is null"), rows.where("false"))):
        stream(idle, batch)
    assert warehouse.facts().count() == 0
    stream(rows, 2)
    assert warehouse.facts().count() > 0
