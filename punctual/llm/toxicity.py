"""Toxic texts from confirmed examples and unlabelled text: non-negative positive-unlabelled learning.

Nobody confirms that a text is clean, so the classifier sees confirmed toxic
examples and unlabelled text, which holds toxic texts too.  With the class
prior p, the risk of clean text is that of unlabelled text less p times that
of toxic text; where flexible models push this estimate below zero they are
memorising, so it is held at zero and the step taken back.

Features are the presence of hashed words and character n-grams.  Of these the
``FEATURES`` that best tell toxic examples from unlabelled text are kept, so a
long text does not gather weight from its length.  Weights come from numpy
stochastic gradient descent on bounded samples.

Null and empty texts are scored like any other.  Without toxic examples every
score is the class prior, zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches, prepare_workers
from punctual.llm.ngrams import buckets
from punctual.llm.training import held_out, sample
from punctual.storage import materialize

# Character n-gram lengths, buckets (as a power of two) and features kept.
SIZES, BITS, FEATURES = (4, 5, 6), 20, 1024
# Most toxic and unlabelled training documents.
MOST_TOXIC, MOST_UNLABELLED = 2000, 6000
# Steps of the descent, texts of each kind in a step, learning rate and weight decay.
STEPS, BATCH, RATE, DECAY = 1500, 512, 60.0, 1e-5


def logistic(x: np.ndarray) -> np.ndarray:
    """The logistic function without overflow."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PresenceModel:
    """A weight for each kept bucket (zero for others) and one for all documents."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        found = buckets(text, SIZES, BITS)
        found = np.unique(found[self.weights[found] != 0])
        return float(logistic(self.weights[found].sum() + self.bias))


def contrast(toxic: np.ndarray, unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int, prior: float) -> np.ndarray:
    """How surely a feature is commoner in toxic than in clean documents, from the numbers of documents that hold it."""
    in_toxic = toxic / n_toxic
    in_clean = np.maximum(unlabelled / n_unlabelled - prior * in_toxic, 0) / (1 - prior)
    spread = np.sqrt(in_toxic * (1 - in_toxic) / n_toxic + in_clean * (1 - in_clean) / n_unlabelled + 1 / n_toxic**2)
    return (in_toxic - in_clean) / spread * np.log((in_toxic + 1 / n_toxic) / (in_clean + 1 / n_toxic))


def descend(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk under the sigmoid loss, by stochastic gradient descent."""
    random = np.random.default_rng(seed)
    weights, bias = np.zeros(toxic.shape[1], np.float32), float(np.log(prior / (1 - prior)))
    for step in range(STEPS):
        p = toxic[random.integers(len(toxic), size=min(BATCH, len(toxic)))]
        u = unlabelled[random.integers(len(unlabelled), size=min(BATCH, len(unlabelled)))]
        # The loss of calling x clean is logistic(x), that of calling it toxic 1 - logistic(x).
        on_p, on_u = logistic(p @ weights + bias), logistic(u @ weights + bias)
        slope_p, slope_u = prior * on_p * (1 - on_p) / len(p), on_u * (1 - on_u) / len(u)
        clean_risk = on_u.mean() - prior * on_p.mean()
        if clean_risk >= 0:
            slope_p, slope_u = -2 * slope_p, slope_u
        else:
            slope_p, slope_u = slope_p, -slope_u
        rate = RATE * (1 - step / STEPS)
        weights -= rate * (slope_p @ p + slope_u @ u + DECAY * weights).astype(np.float32)
        bias -= rate * float(slope_p.sum() + slope_u.sum())
    return weights, bias


def documents_with(examples: DataFrame) -> np.ndarray:
    """The number of unlabelled (first row) and of toxic examples that hold each bucket."""

    def count(rows: dict[str, list]) -> dict:
        counts = np.zeros((2, 1 << BITS), np.int32)
        for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
            counts[int(toxic), np.unique(buckets(text, SIZES, BITS))] += 1
        found = np.flatnonzero(counts.any(axis=0))
        return {"bucket": found, "unlabelled": counts[0, found], "toxic": counts[1, found]}

    parts = map_batches(examples, "bucket int, unlabelled int, toxic int", count)
    # At most one row for each of the ``2**BITS`` buckets.
    total = parts.groupBy("bucket").agg(F.sum("unlabelled").alias("unlabelled"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, 1 << BITS), np.int64)
    counts[:, total["bucket"].to_numpy()] = total["unlabelled"].to_numpy(), total["toxic"].to_numpy()
    return counts


def presence(examples: DataFrame, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the chosen buckets each toxic and each unlabelled example holds, one row an example, by ``doc_id``."""

    def mark(rows: dict[str, list]) -> dict:
        held = [np.packbits(np.isin(chosen, buckets(t, SIZES, BITS))).tobytes() for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "toxic": rows["toxic"], "held": held}

    # A bit for each of at most ``FEATURES`` buckets.
    rows = map_batches(examples, "doc_id bigint, toxic boolean, held binary", mark).toArrow().sort_by("doc_id")
    held = np.frombuffer(b"".join(rows["held"].to_pylist()), np.uint8).reshape(len(rows), -1)
    held, toxic = np.unpackbits(held, axis=1, count=len(chosen)).astype(np.float32), rows["toxic"].to_numpy()
    return held[toxic], held[~toxic]


def fit(examples: DataFrame, prior: float, seed: int = 3) -> PresenceModel:
    """Minimise the non-negative positive-unlabelled risk on the features that tell best.

    ``examples`` are stored rows ``doc_id, text, toxic``, toxic being false for
    unlabelled ones.  Their texts are hashed where they lie, once to count
    features and once to mark the chosen ones.
    """
    weights = np.zeros(1 << BITS, np.float32)
    size = dict(examples.groupBy("toxic").count().collect())
    if len(size) < 2:
        return PresenceModel(weights, -30.0)
    unlabelled, toxic = documents_with(examples)
    value = contrast(toxic, unlabelled, size[True], size[False], prior)
    chosen = np.argsort(-value, kind="stable")[:FEATURES]
    chosen = chosen[(value[chosen] > 0) & (toxic[chosen] >= 3)]
    inner, bias = descend(*presence(examples, chosen), prior, seed)
    weights[chosen] = inner
    return PresenceModel(weights, bias)


def train(docs: DataFrame, labels: DataFrame) -> PresenceModel:
    """Fit on documents that are not held out: those confirmed as toxic (``doc_id, toxic``) and any others.

    The prior is the toxic share of the reviewed documents.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic")
    counts = dict(known.groupBy("toxic").count().collect())
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    toxic = sample(docs, known.where("toxic = 1"), MOST_TOXIC).withColumn("toxic", F.lit(True))
    unlabelled = sample(docs, docs.where(F.col("doc_id").isNotNull() & ~held_out()), MOST_UNLABELLED).withColumn("toxic", F.lit(False))
    return fit(materialize(toxic.unionByName(unlabelled), "toxicity_examples"), min(prior, 0.9))


def score_toxicity(docs: DataFrame, model: PresenceModel, threshold: float = 0.5) -> DataFrame:
    """Each document's ``score`` (0 to 1) and whether it reaches ``threshold`` (``predicted``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: dict[str, list]) -> dict:
        scores = [shared.value.score(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "score": scores, "predicted": [int(s >= threshold) for s in scores]}

    return map_batches(docs.select("doc_id", held_out().alias("held_out"), "text"), "doc_id bigint, held_out boolean, score double, predicted int", score)


def without_toxic(docs: DataFrame, model: PresenceModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    from pyspark.sql.types import BooleanType

    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(BooleanType())
    def clean(texts):
        return texts.map(lambda t: shared.value.score(t) < threshold)

    return docs.where(clean("text"))
