"""Missed connections against all pairs, change points against every cut, and sketches against exact values."""

import datetime as dt
import itertools
import math
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from punctual.plans import change_points, transfers
from punctual.sources import delay_sketches

START = dt.datetime(2025, 3, 5, 8)
FACTS = "route_id string, vehicle_id string, actual_time timestamp_ntz, delay_seconds int"


def metres(a, b):
    (y1, x1), (y2, x2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_367_000 * math.asin(math.sqrt(h))


def test_transfers_equal_all_pairs(spark):
    rng = random.Random(2)
    stops = {f"S{i}": (47.5 + rng.random() / 150, 19 + rng.random() / 150) for i in range(12)}
    routes = {f"T{i}": f"R{i % 4}" for i in range(40)} | {"T40": None}
    seen = {}
    for trip, number in itertools.product(routes, range(1, 4)):
        planned = START + dt.timedelta(seconds=60 * rng.randrange(60))
        for vehicle in ("V1", "V2")[: 1 + (rng.random() < 0.2)]:
            late = rng.choice([-120, 0, 240, 700, 50_000])
            seen[trip, number, vehicle] = rng.choice(list(stops)), planned, planned + dt.timedelta(seconds=late), late
    day = START.date()
    rows = [(t, day, v, n, *r) for (t, n, v), r in seen.items()]
    matches = spark.createDataFrame(rows, "trip_id string, service_date date, vehicle_id string, stop_number int, stop_id string, scheduled_time timestamp_ntz, actual_time timestamp_ntz, delay_seconds int")
    found = transfers.missed_transfers(
        matches, spark.createDataFrame([(day, 1)], "service_date date, feed_id int"),
        spark.createDataFrame([(1, s, *p) for s, p in stops.items()], "feed_id int, stop_id string, stop_lat double, stop_lon double"),
        spark.createDataFrame([(1, t, r) for t, r in routes.items()], "feed_id int, trip_id string, route_id string"))

    first = {}
    for (trip, number, _), (stop, planned, actual, late) in seen.items():
        if abs(late) <= 43_200 and routes[trip]:
            first[trip, number] = min(first.get((trip, number), (actual, stop, planned)), (actual, stop, planned))
    groups = defaultdict(list)
    for ((t1, _), (a1, s1, p1)), ((t2, _), (a2, s2, p2)) in itertools.product(first.items(), first.items()):
        wait = (p2 - p1).total_seconds()
        if routes[t1] != routes[t2] and 120 <= wait <= 600 and metres(stops[s1], stops[s2]) <= 200:
            groups[routes[t1], s1, routes[t2], s2].append((wait, (a2 - a1).total_seconds()))
    expected = {k: (len(w), sum(a < 0 for _, a in w), sum(p for p, _ in w) / len(w), sum(a for _, a in w) / len(w)) for k, w in groups.items()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert len(expected) > 50 and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)


def cheapest_cuts(days):
    """The best stretches of a series of ``(events, total)`` by trying every set of cuts."""
    n, mean = len(days), [t / w for w, t in days]
    noise = sum((mean[i] - mean[i + 1]) ** 2 * days[i][0] * days[i + 1][0] / (days[i][0] + days[i + 1][0]) for i in range(n - 1)) / max(1, n - 1)

    def cost(cuts):
        whole = 2 * noise * math.log(n) * len(cuts)
        for a, b in itertools.pairwise((0, *cuts, n)):
            level = sum(t for _, t in days[a:b]) / sum(w for w, _ in days[a:b])
            whole += sum(w * (m - level) ** 2 for (w, _), m in zip(days[a:b], mean[a:b], strict=True))
        return round(whole, 6), len(cuts), cuts

    return min(cost(c) for k in range(n) for c in itertools.combinations(range(1, n), k))[2]


def test_change_points_equal_every_possible_cut(spark):
    rng, facts, series = random.Random(8), [], {}
    for route in range(30):
        days, level = [], 0
        for day in range(rng.randrange(1, 9)):
            level = level if rng.random() < 0.7 else rng.randrange(-300, 300)
            late = [level + rng.randrange(-20, 20) * (route % 5 > 0) for _ in range(rng.randrange(1, 5))]
            facts += [(str(route), "V", START + dt.timedelta(days=2 * day), x) for x in late]
            days.append((len(late), sum(late)))
        facts.append((str(route), "V", START, 50_000))  # another day's run
        series[str(route)] = days
    found = defaultdict(list)
    for r in change_points.delay_change_points(spark.createDataFrame(facts, FACTS)).orderBy("route_id", "first_date").collect():
        found[r.route_id].append(r)
    for route, days in series.items():
        bounds = [0, *cheapest_cuts(days), len(days)]
        levels = [sum(t for _, t in days[a:b]) / sum(w for w, _ in days[a:b]) for a, b in itertools.pairwise(bounds)]
        assert [((r.first_date - START.date()).days // 2, r.events) for r in found[route]] == [(a, sum(w for w, _ in days[a:b])) for a, b in itertools.pairwise(bounds)], route
        assert [r.mean_delay for r in found[route]] == pytest.approx(levels)
        assert [r.change for r in found[route]][1:] == pytest.approx([b - a for a, b in itertools.pairwise(levels)]) and found[route][0].change is None
    assert any(len(r) > 1 for r in found.values())


def test_sketches_keep_their_error_over_any_period_and_replace_days(spark):
    rng = random.Random(4)
    rows = [("R", f"V{rng.randrange(3000)}", START + dt.timedelta(days=rng.randrange(12)), int(rng.gauss(60, 200))) for _ in range(30_000)]
    rows += [("S", None, START, 5), ("S", "V", START, 7)]
    facts, path = spark.createDataFrame(rows, FACTS), tempfile.mkdtemp(prefix="sketches-", dir="/tmp") + "/days"
    delay_sketches.summarise_days(facts, path)
    delay_sketches.summarise_days(facts.where(F.to_date("actual_time") == "2025-03-07"), path)
    stored = delay_sketches.read_summaries(spark, path)
    reports = {(r.route_id, r.period): r for f in (F.lit("all"), F.date_format(F.date_trunc("week", "day"), "yyyy-MM-dd")) for r in delay_sketches.delay_report(stored, f.alias("period")).collect()}
    weeks = {(r.route_id, str(r.week_start)): r.events for r in delay_sketches.weekly_delays(stored).collect()}
    for (route, period), r in reports.items():
        own = [x for x in rows if x[0] == route and period in ("all", str((x[2] - dt.timedelta(days=x[2].weekday())).date()))]
        delays = sorted(x[3] for x in own)
        assert r.events == len(own) == weeks.get((route, period), len(own))
        assert abs(r.vehicles - len({x[1] for x in own} - {None})) <= 0.05 * len({x[1] for x in own})
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            low, high = sum(d < value for d in delays) + 1, sum(d <= value for d in delays)
            slack = max(1, 0.02 * len(own))
            assert value in delays and low - slack <= q * len(own) <= high + slack
