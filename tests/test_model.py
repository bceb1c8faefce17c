"""Temporal split, scaling and sequence building against direct computations."""

import datetime as dt
import random

import numpy as np

from pyspark.sql import functions as F

from punctual.plans import features, model


def _rows(spark, dates, per_date=1):
    rows = []
    for i, d in enumerate(dates):
        for j in range(per_date):
            rows.append((f"T{i}_{j}", "S", dt.datetime.combine(d, dt.time(8, j)), "R", d, i, [float(i), 1.0]))
    return spark.createDataFrame(
        rows, "trip_id string, stop_id string, scheduled_time timestamp_ntz, route_id string, date_iso date, "
        "target int, features array<double>")


def _split_counts(df):
    got = {r.split: r.n for r in df.groupBy("split").agg(F.countDistinct("date_iso").alias("n")).collect()}
    return got.get("train", 0), got.get("validation", 0), got.get("test", 0)


def test_temporal_split_sizes(spark):
    start = dt.date(2025, 3, 1)
    ten = [start + dt.timedelta(days=i) for i in range(10)]
    twenty = [start + dt.timedelta(days=i) for i in range(20)]
    assert _split_counts(features.temporal_split(_rows(spark, ten))) == (9, 1, 0)
    assert _split_counts(features.temporal_split(_rows(spark, twenty))) == (17, 2, 1)


def test_standardize_uses_train_statistics(spark):
    start = dt.date(2025, 3, 1)
    split = features.temporal_split(_rows(spark, [start + dt.timedelta(days=i) for i in range(20)]))
    scaled = features.standardize(split, 2, positions=[0, 1])
    train = [r.features for r in scaled.where("split = 'train'").collect()]
    assert abs(sum(f[0] for f in train) / len(train)) < 1e-9
    # A constant column is divided by 1.
    assert all(f[1] == 0.0 for f in train)


def _brute_sequences(rows, length):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[2], r[3], r[4]))
        for p in range(length, len(g)):
            out[(g[p][3], g[p][4], g[p][2])] = [x[5] for x in g[p - length:p]]
    return out


def test_build_sequences_matches_brute_force_across_chunks(spark):
    rng = random.Random(1)
    rows = []
    for route, n in (("R1", 14), ("R2", 12), ("R3", 90)):
        for i in range(n):
            ts = dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 20))
            rows.append(("train", route, ts, f"T{i}", f"S{i % 3}", [float(i), float(rng.random())]))
    df = spark.createDataFrame(
        [(t, s, ts, route, split, i, f) for split, route, ts, t, s, f in [
            (r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows] for i in [0]],
        "trip_id string, stop_id string, scheduled_time timestamp_ntz, route_id string, split string, "
        "target int, features array<double>")
    got = features.build_sequences(df, length=12, chunk=16).collect()
    want = _brute_sequences(rows, 12)
    assert len(got) == len(want) == 2 + 78
    for r in got:
        seq = want[(r.trip_id, r.stop_id, r.scheduled_time)]
        # Sequences are stored as float32.
        assert np.allclose(np.array(r.sequence), np.array(seq, dtype=np.float32), rtol=1e-6, atol=1e-7)


def test_loss_curve_patience_and_best(spark):
    rows, best = model.loss_curve(spark, [5, 4, 3, 2, 1], [10, 9, 9.5, 9.7, 8], 5, 2)
    assert [r[0] for r in rows] == [1, 2, 3, 4] and best == 2
    assert [r[3] for r in rows] == [False, True, False, False]
    rows, best = model.loss_curve(spark, [5, 4, 3], None, 3, 2)
    assert best == 3 and rows[-1][3]


def test_regression_metrics_handles_empty_split(spark):
    empty = spark.createDataFrame([], "label float, prediction double")
    some = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "label float, prediction double")
    got = {r.model: r for r in model.regression_metrics(spark, {"a": empty, "b": some}).collect()}
    assert got["a"].examples == 0 and got["a"].rmse is None
    assert got["b"].mae == 1.0 and got["b"].r2 == 0.0


def _examples(spark):
    """Made-up sequences whose label is ten times the last step's first value."""
    rows = []
    for i in range(120):
        split = "train" if i < 80 else "validation" if i < 100 else "test"
        when = dt.datetime(2025, 3, 1, 8) + dt.timedelta(minutes=i)
        rows.append((f"T{i}", "S", when, "R", split, [[0.0, 1.0], [float(i % 4), 1.0]], 10 * (i % 4)))
    return spark.createDataFrame(
        rows, "trip_id string, stop_id string, scheduled_time timestamp_ntz, route_id string, split string, "
        "sequence array<array<double>>, label int")


def test_model_learns_what_the_mean_cannot(spark):
    examples = _examples(spark)
    fitted = model.fit_delay_model(spark, examples)
    # The first tree already tells the four labels apart, and two rounds without gain end training.
    curve = [(r.iteration, r.validation_mse, r.best) for r in fitted.curve.orderBy("iteration").collect()]
    assert curve == [(1, 0.0, True), (2, 0.0, False), (3, 0.0, False)] and fitted.best_iteration == 1
    baseline = model.mean_baseline(examples)
    assert {(r.label, r.prediction) for r in baseline.collect()} == {(10 * i, 15.0) for i in range(4)}
    scores = {r.model: r for r in model.regression_metrics(
        spark, {"mean": baseline, "trees": model.predict(fitted, examples)}).collect()}
    assert scores["mean"].examples == scores["trees"].examples == 20
    assert scores["mean"].mae == 10 and abs(scores["mean"].r2) < 1e-9
    assert scores["trees"].rmse < 1


def test_training_partitions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(model, "PARTITION_EXAMPLES", 20, raising=False)
    fit, parts = model.GBTRegressor.fit, []
    monkeypatch.setattr(model.GBTRegressor, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    model.fit_delay_model(spark, _examples(spark).coalesce(1))
    assert parts == [4]  # 80 examples, trained on once


def test_kept_trees_equal_a_shorter_training(spark):
    examples = _examples(spark).withColumn("label", F.col("label") + F.minute("scheduled_time") % 7)
    train = model.as_vectors(examples.where("split = 'train'").coalesce(1))
    kept = model.FittedModel(model._regressor(5, 42).fit(train), None, 3)
    want = model._regressor(3, 42).fit(train).transform(model.as_vectors(examples.where("split = 'test'")))
    got = model.predict(kept, examples)
    pairs = zip(want.orderBy("scheduled_time").collect(), got.orderBy("scheduled_time").collect(), strict=True)
    assert all(abs(a.prediction - b.prediction) < 1e-9 for a, b in pairs)


def test_without_training_examples_there_are_no_predictions(spark):
    examples = _examples(spark).where("split = 'test'")
    fitted = model.fit_delay_model(spark, examples)
    assert fitted.curve.count() == 0 and model.predict(fitted, examples).count() == 0


def test_residuals_by_hand(spark):
    predictions = spark.createDataFrame([(10, 8.0), (0, 4.0), (6, 6.0), (2, 0.0)], "label int, prediction double")
    rows = sorted(model.residual_report(spark, predictions, 3).collect())
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(-4.0, -2.0, 1), (-2.0, 0.0, 0), (0.0, 2.0, 3)]
    assert {(r.mean_residual, r.std_residual, r.range_min, r.range_max) for r in rows} == {(0.0, 6**0.5, 0.0, 10.0)}
