"""Outages of the collectors, on small indexes worked out by hand and against a plain walk over all due times."""

import datetime as dt
import random

from punctual.plans import outages

INDEX = "path string, timestamp timestamp_ntz"


def at(day, clock):
    return dt.datetime.fromisoformat(f"2025-03-{day:02d} {clock}")


def gaps(spark, found):
    index = spark.createDataFrame([(f"vehicles/{c}/2025-03-03/vehicles_x.json", t) for c, t in found], INDEX)
    return sorted(tuple(r) for r in outages.collection_gaps(index).collect())


def test_missed_polls_follow_the_schedule_and_the_clock(spark):
    found = [
        # Monday: every 15 minutes from 09:00 to 16:59, else every 5.
        ("a", at(3, "08:55:30")), ("a", at(3, "09:44:00")), ("a", at(3, "09:31:00")), ("a", at(3, "09:59:59")), ("a", at(3, "10:00:00")),
        ("b", at(3, "16:59:59")), ("b", at(3, "17:10:00")),
        # Clocks skip 02:00 to 02:59; a snapshot that claims such a time counts for 01:55.
        ("c", at(30, "01:50:00")), ("c", at(30, "02:30:00")), ("c", at(30, "03:10:00")),
        ("d", at(30, "01:55:00")), ("d", at(30, "03:00:00")),
        ("e", at(4, "12:00:00")),
    ]
    assert gaps(spark, found) == [
        ("a", at(3, "09:00:00"), at(3, "09:15:00"), 2),
        ("b", at(3, "17:00:00"), at(3, "17:05:00"), 2),
        ("c", at(30, "03:00:00"), at(30, "03:05:00"), 2),
    ]
    assert gaps(spark, []) == []


def test_gaps_equal_a_walk_over_all_due_times(spark):
    draw = random.Random(5)
    start = at(27, "00:00:00")  # Thursday; clocks change on Sunday
    found = sorted(start + dt.timedelta(seconds=draw.randrange(6 * 86_400)) for _ in range(150))
    found = [t for t in found if not at(30, "02:00:00") <= t < at(30, "03:00:00")]
    ticks = [start + dt.timedelta(minutes=m) for m in range(0, 6 * 1440, 5)]
    slow = lambda t: t.weekday() < 4 and 9 <= t.hour < 17
    due = [t for t in ticks if (t.minute % 15 == 0 or not slow(t)) and not at(30, "02:00:00") <= t < at(30, "03:00:00")]
    met = {max(t for t in due if t <= s) for s in found}
    expected, run = [], []
    for t in (t for t in due if min(met) <= t <= max(met)):
        if t not in met:
            run.append(t)
        elif run:
            expected.append(("a", run[0], run[-1], len(run)))
            run = []
    assert gaps(spark, [("a", t) for t in found]) == expected
