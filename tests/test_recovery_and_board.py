"""Facts recovered by backfilled weather, and the live board of trips."""

import tempfile

from pyspark.sql import functions as F

from punctual.jobs import recovery
from punctual.jobs.context import TransitData
from punctual.plans import arrivals, dimensions
from punctual.schemas import FACT_COLUMNS
from punctual.sources.staging import stage_weather
from punctual.sources.warehouse import Warehouse
from punctual.streaming.snapshots import read_weather_documents
from punctual.streaming.trip_status import TripBoard, latest_sightings


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def fresh_warehouse(spark, data):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    warehouse.load_schedule(data)
    return warehouse


def test_backfilled_weather_recovers_facts_once(spark, small_root):
    data = TransitData(spark, small_root)
    # Half the weather files are taken away, so that whole hours lack weather.
    files = data.raw.weather_snapshots
    data.raw.weather_snapshots = files.where(F.crc32(F.substring("metadata.timestamp", 1, 13).cast("binary")) % 2 == 0)
    warehouse = fresh_warehouse(spark, data)
    warehouse.run_elt(data)
    before = rows_of(warehouse.facts().select(*FACT_COLUMNS))
    recovered = recovery.recover_facts(warehouse, data)
    after = recovery.facts_with_recovery(warehouse)
    assert recovered > 0 and after.where("recovered").count() == recovered
    assert rows_of(after.where("not recovered").drop("recovered")) == before
    # The same facts as if the documents had been there from the start.
    written = stage_weather(read_weather_documents(spark, warehouse.path("weather_documents")))
    hours = dimensions.dim_weather(data.staged_weather.union(written))
    whole = arrivals.arrival_facts(data.assigned, data.staged_schedule("stop_times"), data.staged_schedule("stops"), hours)
    assert rows_of(after.drop("recovered")) == rows_of(whole.select(*FACT_COLUMNS))
    stored = rows_of(after)
    assert recovery.recover_facts(warehouse, data) == 0 and rows_of(recovery.facts_with_recovery(warehouse)) == stored


def test_board_shows_the_latest_sighting_however_batches_are_cut(spark, small_root):
    data = TransitData(spark, small_root)
    seen = data.delays.where("timestamp is not null").withColumnRenamed("timestamp", "actual_time")
    expected = rows_of(latest_sightings(seen).drop("distance_m"))
    rows = data.raw.vehicle_positions.join(data.raw.vehicle_polls.where("payload != 'missing'").select("poll_id", "polled_at"), "poll_id")
    warehouse = fresh_warehouse(spark, data)
    board = TripBoard(warehouse)
    assert board.read().count() == 0
    # Late polls first, one batch repeated after a failure, one without any trip.
    late = F.col("poll_id") % 3
    for batch, part in ((0, late == 2), (1, late == 0), (1, late == 0), (2, F.lit(False)), (3, late == 1)):
        board(rows.where(part), batch)
    assert len(expected) > 50 and rows_of(board.read()) == expected
