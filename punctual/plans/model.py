"""Delay prediction from a history sequence, a mean baseline, metrics and residuals.

The sequence model is MLlib's gradient-boosted trees on the flattened
sequence (squared error).  Trees are grown for up to ``max_iterations``
rounds; the per-round train and validation errors decide where training
would have stopped (``patience`` rounds without a new best validation
error) and which round is kept.  A round only adds a tree, so the kept model
is the trees up to the best round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.plans.analysis import histogram
from punctual.storage import materialize

KEY = ["trip_id", "stop_id", "scheduled_time"]

# Training examples in a partition, about 170 MB in memory.
PARTITION_EXAMPLES = 50_000


@dataclass
class FittedModel:
    """Every tree that was grown; the first ``best_iteration`` of them are the kept model."""

    model: GBTRegressionModel | None
    curve: DataFrame
    best_iteration: int


def as_vectors(sequences: DataFrame) -> DataFrame:
    """Flatten each sequence into one MLlib feature vector."""
    return sequences.withColumn("x", array_to_vector(F.flatten("sequence").cast("array<double>")))


def dealt_evenly(examples: DataFrame, count: int) -> DataFrame:
    """The ``count`` examples in partitions of bounded size; where one could hold them all, they stay as stored.

    Overlapping sequences take little room in a file but much in memory, where
    training keeps them, so partitions cut by file size would be too large and too few.
    """
    if count <= PARTITION_EXAMPLES:
        return examples
    return examples.repartition(math.ceil(count / PARTITION_EXAMPLES), *KEY).sortWithinPartitions(*KEY)


def _regressor(iterations: int, seed: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="x", labelCol="label", predictionCol="prediction", maxIter=iterations, maxDepth=4,
        minInstancesPerNode=20, stepSize=0.1, subsamplingRate=1.0, seed=seed, lossType="squared",
    )


def loss_curve(spark: SparkSession, train_mse: list[float], val_mse: list[float] | None,
               max_iterations: int, patience: int) -> tuple[list[tuple], int]:
    """Rows (iteration, train_mse, validation_mse, best) up to where patience ends training."""
    rows, best_i, best_v, stale = [], None, None, 0
    for i in range(1, max_iterations + 1):
        v = val_mse[i - 1] if val_mse else None
        rows.append([i, train_mse[i - 1], v])
        if v is None:
            best_i = i
            continue
        if best_v is None or v < best_v:
            best_i, best_v, stale = i, v, 0
        else:
            stale += 1
            if stale >= patience:
                break
    out = [(i, t, v, i == best_i) for i, t, v in rows]
    return out, best_i or 0


def fit_delay_model(spark: SparkSession, sequences: DataFrame, max_iterations: int = 5, patience: int = 2,
                    seed: int = 42) -> FittedModel:
    """Train on the train examples; validation examples choose the kept round."""
    counts = {r["split"]: r["count"] for r in sequences.groupBy("split").count().collect()}
    train, val = (sequences.where(F.col("split") == split) for split in ("train", "validation"))
    schema = "iteration int, train_mse double, validation_mse double, best boolean"
    if not counts.get("train"):
        return FittedModel(None, spark.createDataFrame([], schema), 0)
    model = _regressor(max_iterations, seed).fit(as_vectors(dealt_evenly(train, counts["train"])).select("x", "label"))

    def errors(examples: DataFrame) -> list[float]:
        return list(model.evaluateEachIteration(as_vectors(examples).select("x", "label"), "squared"))

    rows, best = loss_curve(spark, errors(train), errors(val) if counts.get("validation") else None, max_iterations, patience)
    return FittedModel(model, spark.createDataFrame(rows, schema), best)


def predict(fitted: FittedModel, sequences: DataFrame, split: str = "test") -> DataFrame:
    """Batch predictions for one split's examples."""
    rows = sequences.where(F.col("split") == split)
    cols = [*KEY, "route_id", "label"]
    if fitted.model is None:
        return rows.select(*cols, F.lit(None).cast("double").alias("prediction")).where(F.lit(False))
    scored, prediction = as_vectors(rows), F.lit(0.0)
    for i in range(fitted.best_iteration):
        tree = fitted.model.trees[i]
        scored = tree.transform(scored, {tree.predictionCol: f"tree_{i}"})
        prediction += F.col(f"tree_{i}") * fitted.model.treeWeights[i]
    return scored.select(*cols, prediction.alias("prediction"))


def mean_baseline(sequences: DataFrame) -> DataFrame:
    """Every test example predicted by the mean train label (a scalar subquery)."""
    mean = sequences.where(F.col("split") == "train").select(F.avg("label").cast("double")).scalar()
    return sequences.where(F.col("split") == "test").select(*KEY, "route_id", "label", mean.alias("prediction"))


def regression_metrics(spark: SparkSession, predictions: dict[str, DataFrame]) -> DataFrame:
    """MAE, RMSE and R² per model; a model without rows gets NULL metrics."""
    parts = None
    for name, df in predictions.items():
        p = df.select(F.lit(name).alias("model"), F.col("label").cast("double").alias("y"),
                      F.col("prediction").cast("double").alias("p"))
        parts = p if parts is None else parts.unionByName(p)
    err = F.col("y") - F.col("p")
    agg = parts.groupBy("model").agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("ss_res"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("ss_tot"),
    )
    models = spark.createDataFrame([(m,) for m in predictions], "model string")
    joined = F.broadcast(models).join(agg, "model", "left")
    r2 = F.when(F.col("ss_tot") > 0, 1 - F.col("ss_res") / F.col("ss_tot"))
    return joined.select(
        "model", F.coalesce(F.col("examples"), F.lit(0)).cast("bigint").alias("examples"),
        F.when(F.col("ss_tot") > 0, F.col("mae")).alias("mae"),
        F.when(F.col("ss_tot") > 0, F.col("rmse")).alias("rmse"),
        r2.alias("r2"),
    )


def residual_report(spark: SparkSession, predictions: DataFrame, bins: int = 60) -> DataFrame:
    """Residual histogram with mean, population std and the joint label/prediction range."""
    res = predictions.select(
        (F.col("label").cast("double") - F.col("prediction")).alias("residual"),
        F.col("label").cast("double").alias("y"), F.col("prediction").alias("p"),
    )
    res = materialize(res, "residuals")
    hist = histogram(spark, res, "residual", bins)
    mean = res.select(F.avg("residual")).scalar()
    std = res.select(F.stddev_pop("residual")).scalar()
    lo = res.select(F.least(F.min("y"), F.min("p"))).scalar()
    hi = res.select(F.greatest(F.max("y"), F.max("p"))).scalar()
    return hist.select(
        "bin", "lower", "upper", "count", mean.alias("mean_residual"), std.alias("std_residual"),
        lo.alias("range_min"), hi.alias("range_max"),
    )
