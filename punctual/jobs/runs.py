"""Entry points for reports on vehicle runs, connections and the course of delays over weeks."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.jobs.context import TransitData
from punctual.plans import change_points, forecasts, journeys, runs, transfers
from punctual.sources import delay_sketches as sketches
from punctual.storage import materialize, new_run_dir

log = logging.getLogger(__name__)


def match_stops_in_order(spark: SparkSession, root: str) -> DataFrame:
    """The stops at which each vehicle was observed, a second visit told from the first."""
    return TransitData(spark, root).ordered_matches


def stop_passing_times(spark: SparkSession, root: str) -> DataFrame:
    """When each vehicle passed each stop, worked out from its positions between stops."""
    data = TransitData(spark, root)
    return runs.stop_passing_times(data.assigned, data.staged_schedule("stop_times"), data.staged_schedule("stops"))


def vehicle_delay_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's starting delay, split into what its vehicle brought along and what is new."""
    data = TransitData(spark, root)
    return runs.vehicle_delay_chains(data.ordered_matches, data.feed_days, data.staged_schedule("stop_times"))


def forecast_next_stop(spark: SparkSession, root: str) -> DataFrame:
    """How late each running trip of the latest dates would have been forecast at its next measured stop.

    The errors of the model and of two simple forecasts are logged.
    """
    data = TransitData(spark, root)
    options = materialize(runs.stop_options(data.assigned, data.staged_schedule("stop_times"), data.staged_schedule("stops")), "stop_options")
    examples = forecasts.next_stop_examples(runs.in_travel_order(options), options, data.staged_weather)
    found = materialize(forecasts.forecast_next_stop(materialize(examples, "next_stop_examples")), "forecasts")
    errors = forecasts.forecast_errors(found).first()
    log.info("%d forecasts; root mean squared error: model %s, mean %s, repeated delay %s", *errors)
    return found.select(*runs.RUN, "stop_number", "stop_id", "scheduled_time", "forecast_at", "label", "prediction")


def missed_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The planned changes between routes that break because one vehicle is late or the other early."""
    data = TransitData(spark, root)
    matches = materialize(data.ordered_matches, "ordered_matches")  # met with itself
    return transfers.missed_transfers(matches, data.feed_days, data.staged_schedule("stops"), data.staged_schedule("trips"))


def delay_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The dates on which each route's usual delay moved to a new level."""
    return change_points.delay_change_points(TransitData(spark, root).facts)


def delay_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Weekly delay quantiles and vehicle counts per route, from stored daily summaries."""
    path = new_run_dir(spark, "delay_sketches")
    sketches.summarise_days(TransitData(spark, root).facts, path)
    return sketches.weekly_delays(sketches.read_summaries(spark, path))


def earliest_arrivals(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 3, 20), start: dt.time = dt.time(8), minutes: int = 60) -> DataFrame:
    """The stops passengers can reach from each stop in ``minutes``, setting out at ``start``, and how soon."""
    data = TransitData(spark, root)
    feed = data.feed_days.where(F.col("service_date") == day).select("feed_id")  # at most one row
    tables = (data.staged_schedule(t).join(F.broadcast(feed), "feed_id", "left_semi") for t in ("stop_times", "stops"))
    return journeys.earliest_arrivals(*tables, 3600 * start.hour + 60 * start.minute + start.second, 60 * minutes)
