"""Entry points for the modelling job and its steps, from the mart to evaluated predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.jobs.context import TransitData
from punctual.plans import features, model
from punctual.storage import ensure_checkpoint_dir, materialize

# Sequence length and number of routes the model uses.
SEQUENCE_LENGTH = 12
TOP_ROUTES = 50


class ModelRun:
    """The modelling chain for one folder of raw tables, built step by step."""

    def __init__(self, spark: SparkSession, root: str, length: int = SEQUENCE_LENGTH, top: int = TOP_ROUTES):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.data = TransitData(spark, root)
        self.length = length
        # The kept mart rows feed the vocabularies, the split, the scaling statistics and
        # the sequences, so they are written once to the shared checkpoint folder instead
        # of recomputing the mart for each.
        self.kept = materialize(features.keep_top_routes(materialize(self.data.mart, "mart"), top), "kept_mart")
        rows = self.kept.where(F.col("delay_seconds").isNotNull())
        self.route_types, self.categories = features.vocabularies(rows, ["route_type", "weather_category"])
        self.width = len(features.feature_names(self.route_types, self.categories))
        self.features = features.delay_features(self.kept, self.route_types, self.categories)
        self._scaled = None
        self._sequences = None
        self._fitted = None

    def split(self) -> DataFrame:
        return features.temporal_split(self.features)

    def scaled(self) -> DataFrame:
        if self._scaled is None:
            self._scaled = materialize(features.standardize(self.split(), self.width), "scaled")
        return self._scaled

    def sequences(self) -> DataFrame:
        if self._sequences is None:
            # Written once to the shared checkpoint folder: training reads it several times.
            self._sequences = materialize(features.build_sequences(self.scaled(), self.length), "sequences")
        return self._sequences

    def fitted(self) -> model.FittedModel:
        if self._fitted is None:
            self._fitted = model.fit_delay_model(self.spark, self.sequences())
        return self._fitted

    def predictions(self) -> DataFrame:
        return model.predict(self.fitted(), self.sequences())

    def baseline(self) -> DataFrame:
        return model.mean_baseline(self.sequences())

    def metrics(self) -> DataFrame:
        return model.regression_metrics(
            self.spark, {"mean_baseline": self.baseline(), "sequence_model": self.predictions()}
        )


def keep_top_routes(spark: SparkSession, root: str) -> DataFrame:
    return features.keep_top_routes(materialize(TransitData(spark, root).mart, "mart"))


def delay_features(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).features


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).split().select("trip_id", "stop_id", "scheduled_time", "date_iso", "split")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).scaled()


def build_sequences(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).sequences()


def fit_delay_model(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).predictions()


def training_loss_curve(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).fitted().curve


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).baseline()


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun(spark, root).metrics()


def residual_report(spark: SparkSession, root: str) -> DataFrame:
    return model.residual_report(spark, ModelRun(spark, root).predictions())


def delay_model(spark: SparkSession, root: str) -> DataFrame:
    """The whole modelling job: both models' metrics on the test split."""
    return ModelRun(spark, root).metrics()
