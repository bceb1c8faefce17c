"""Dates on which a route's usual delay shifts to a new level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.plans.timetable_effects import same_day_facts


def stretch_starts(weights: Column, means: Column) -> Column:
    """Where the stretches of a weighted series begin (places from 0) that fit it best.

    A cut must lower the squared distance from the stretches' means by more
    than twice the series' noise, as seen between neighbours, times the
    logarithm of its length.  Equal fits go to fewer, then to earlier cuts.
    """

    @F.pandas_udf("array<int>")
    def cut(weights, means):
        import numpy as np

        def one_series(w, m) -> list[int]:
            n, w = len(w), np.asarray(w, float)
            # Distances from the overall mean keep equal values at exactly zero.
            d = np.asarray(m, float) - (w * m).sum() / w.sum()
            noise = np.mean(np.diff(d) ** 2 * w[1:] * w[:-1] / (w[1:] + w[:-1])) if n > 1 else 0.0
            price = 2 * noise * np.log(n)
            sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (w, w * d, w * d * d)]
            # From the end back: the least cost of the rest of the series, its cuts, and where its first stretch ends.
            best, cuts, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
            for i in range(n - 1, -1, -1):
                count, total, squares = (s[i + 1 :] - s[i] for s in sums)
                more = np.arange(i + 1, n + 1) < n
                cost = np.maximum(squares - total**2 / count, 0) + best[i + 1 :] + price * more
                near = np.flatnonzero(cost <= cost.min() + 1e-9 * (1 + abs(cost.min())))
                k = min(near, key=lambda k: (cuts[i + 1 + k] + more[k], k))
                best[i], cuts[i], ends[i] = cost[k], cuts[i + 1 + k] + more[k], i + 1 + k
            starts = [0]
            while ends[starts[-1]] < n:
                starts.append(int(ends[starts[-1]]))
            return starts

        return weights.combine(means, one_series)

    return cut(weights, means)


def delay_change_points(facts: DataFrame) -> DataFrame:
    """Each route's stretches of days with one level of delay, and how the level changed from the stretch before.

    A route has one value for each day, so its series fits in one row.
    """
    day = F.to_date("actual_time").alias("day")
    daily = same_day_facts(facts).groupBy("route_id", day).agg(F.count("*").alias("events"), F.sum("delay_seconds").alias("total"))
    series = daily.groupBy("route_id").agg(F.sort_array(F.collect_list(F.struct("day", "events", "total"))).alias("days"))
    means = F.transform("days", lambda d: d["total"] / d["events"])
    cut = series.withColumn("starts", stretch_starts(F.transform("days", lambda d: d["events"]), means))
    placed = cut.select("route_id", "starts", F.posexplode("days").alias("place", "d"))
    stretch = F.size(F.filter("starts", lambda s: s <= F.col("place")))
    levels = placed.groupBy("route_id", stretch.alias("stretch")).agg(
        F.min("d.day").alias("first_date"), F.max("d.day").alias("last_date"), F.sum("d.events").alias("events"),
        (F.sum("d.total") / F.sum("d.events")).alias("mean_delay"))
    before = F.lag("mean_delay").over(Window.partitionBy("route_id").orderBy("first_date"))
    return levels.select("route_id", "first_date", "last_date", "events", "mean_delay", (F.col("mean_delay") - before).alias("change"))
