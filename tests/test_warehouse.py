"""Warehouse jobs: reruns change nothing, partitions are replaced exactly, files round-trip."""

import tempfile

from pyspark.sql import functions as F

from punctual.jobs.context import TransitData
from punctual.plans import arrivals
from punctual.schemas import MART_COLUMNS
from punctual.sources import mart_csv
from punctual.sources.warehouse import FACT_OUTPUT, Warehouse, read_feed_table, replace_feed, write_feed_partitions


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_run_elt_twice_changes_nothing(spark, small_root):
    data = TransitData(spark, small_root)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    first_load = _rows(wh.load_schedule(data).drop("loaded_at"))
    first = _rows(wh.run_elt(data))
    assert len(first) == data.facts.count()
    assert _rows(wh.load_schedule(data)) == first_load
    assert _rows(wh.run_elt(data)) == first
    facts = {(r.trip_id, r.stop_id, r.scheduled_time) for r in data.facts.collect()}
    assert {(r[1], r[2], r[3]) for r in first} == facts


def test_timetable_is_not_gathered_in_the_driver(spark):
    # Stored tables, as Spark sends out whole what it takes for small from the size of its files.
    folder = tempfile.mkdtemp(prefix="stg-", dir="/tmp")
    tables = {
        "seen": "select 1 feed_id, 'T' trip_id, 47.5D lat, 19D lon",
        "points": "select 1 feed_id, 'T' trip_id, 'S' stop_id, 47.5D stop_lat, 19D stop_lon",
    }
    for name, rows in tables.items():
        spark.sql(rows).write.parquet(f"{folder}/{name}")
    pairs = arrivals._grid_pairs(*[spark.read.parquet(f"{folder}/{name}") for name in tables])
    assert pairs.count() == 1
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_replace_feed_partition_also_when_empty(spark, small_root):
    data = TransitData(spark, small_root)
    path = tempfile.mkdtemp(prefix="stg-", dir="/tmp") + "/stop_times"
    write_feed_partitions(data.staged_schedule("stop_times"), path)
    before = read_feed_table(spark, path, "stop_times")
    others = _rows(before.where("feed_id <> 2"))
    empty = spark.createDataFrame([], before.drop("feed_id").schema)
    replace_feed(empty, path, 2)
    after = read_feed_table(spark, path, "stop_times")
    assert after.where("feed_id = 2").count() == 0
    assert _rows(after.where("feed_id <> 2")) == others


def test_mart_csv_round_trip(spark, small_root):
    # Text with a comma, a quote and a line break is made up for this test.
    m = TransitData(spark, small_root).mart.withColumn(
        "stop_name", F.when(F.col("hour") == 8, F.lit('a, "b"\nc')).otherwise(F.col("stop_name"))
    ).withColumn("vehicle_label", F.when(F.col("hour") == 9, F.lit("")).otherwise(F.col("vehicle_label")))
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/mart"
    mart_csv.export_mart(m, path)
    back = mart_csv.read_mart_csv(spark, path, m.schema)
    assert back.columns == MART_COLUMNS
    assert _rows(back.fillna("<null>")) == _rows(m.fillna("<null>"))


def test_fact_table_is_partitioned_by_scheduled_date(spark, small_root):
    data = TransitData(spark, small_root)
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    wh = Warehouse(spark, root)
    wh.merge_facts(data.facts)
    dates = {r[0] for r in spark.read.parquet(wh.path("fact_vehicle_event")).select("event_date").distinct().collect()}
    assert dates == {r[0] for r in data.facts.select(F.to_date("scheduled_time")).distinct().collect()}
    assert wh.facts().columns == FACT_OUTPUT
