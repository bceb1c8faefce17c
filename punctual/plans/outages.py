"""Outages of the vehicle collectors: polls that were due but left no readable snapshot.

Due times are local wall-clock times and follow the collection schedule of
``landing.interval_minutes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.timestamps import LOCAL_ZONE, epoch
from punctual.plans.landing import FAST_INTERVAL_MIN, interval_minutes


def exists(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Whether clocks in ``zone`` show this time, so false in the hour they skip in spring."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc) == ts


def due_time(ts: Column) -> Column:
    """The last due time up to ``ts``."""
    minutes = F.floor(F.timestamp_diff("SECOND", epoch(), F.date_trunc("MINUTE", ts).cast("timestamp_ntz")) / 60)
    due = F.timestamp_add("MINUTE", minutes - F.pmod(minutes, interval_minutes(ts)), epoch())
    before_skip = F.timestamp_add("MINUTE", F.lit(-FAST_INTERVAL_MIN), F.date_trunc("HOUR", ts).cast("timestamp_ntz"))
    return F.when(exists(ts), due).otherwise(before_skip)


def collection_gaps(index: DataFrame) -> DataFrame:
    """Each longest run of due polls that a collector missed between its first and last snapshot.

    ``index`` is the snapshot index; a collector is the second folder of a
    path.  Gaps are cut into days before their due times are listed, so one
    stray clock years away makes no huge array.
    """
    met = index.select(F.split("path", "/")[1].alias("collector"), due_time(F.col("timestamp")).alias("due")).distinct()
    # A collector has at most 288 due times a day.
    following = F.lead("due").over(Window.partitionBy("collector").orderBy("due"))
    gaps = met.withColumn("next", following).where(F.timestamp_diff("MINUTE", F.col("due"), F.col("next")) > FAST_INTERVAL_MIN)
    days = gaps.withColumn("day", F.explode(F.sequence(F.to_date("due"), F.to_date("next"))))
    midnight = F.col("day").cast("timestamp_ntz")
    ticks = F.transform(F.sequence(F.lit(0), F.lit(1439), F.lit(FAST_INTERVAL_MIN)), lambda m: F.timestamp_add("MINUTE", m, midnight))
    missed = F.filter(ticks, lambda t: (t > F.col("due")) & (t < F.col("next")) & (F.pmod(F.minute(t), interval_minutes(t)) == 0) & exists(t))
    return days.withColumn("missed", missed).where(F.size("missed") > 0).groupBy("collector", "due").agg(
        F.min(F.array_min("missed")).alias("first_missed"),
        F.max(F.array_max("missed")).alias("last_missed"),
        F.sum(F.size("missed")).alias("missed_polls"),
    ).drop("due")
