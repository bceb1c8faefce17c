"""Text quality from supervised subword embeddings.

Each hashed word and character n-gram has a learned vector; a document is the
average of its vectors, and a softmax over two classes reads its label off
that.  Vectors and output weights are fitted together by stochastic gradient
descent on a bounded sample of labelled documents.

The output is linear in the average, so for scoring each bucket's vector is
first multiplied by the output weights: a document's score is then the mean of
one number per n-gram, the same result for a fraction of the work.

Null and empty texts are scored like any other, from their surrounding spaces.
Without labels of both classes every score is the share of good ones (or 0.5).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches
from punctual.llm.ngrams import buckets
from punctual.llm.training import held_out, sample

# Character n-gram lengths, buckets (as a power of two), vector length, passes, learning rate, and most training documents of a class.
SIZES, BITS, DIMENSIONS, PASSES, RATE, MOST_PER_CLASS = (1, 2, 3, 4), 16, 8, 8, 4.0, 2000


@dataclass
class SubwordModel:
    """What scoring needs: one number for each bucket and one for all documents."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.weights[buckets(text, SIZES, BITS)].mean() + self.bias, -30, 30))))


def bucket_shares(texts: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and the share of its n-grams in each, by ``doc_id``.

    Texts are hashed where they lie; however long one is, it gives at most
    ``2**BITS`` buckets.
    """

    def hash_texts(rows: dict[str, list]) -> dict:
        found = [np.unique(buckets(t, SIZES, BITS), return_counts=True) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "ids": [ids.astype(np.int32) for ids, _ in found], "shares": [(n / n.sum()).astype(np.float32) for _, n in found]}

    known = map_batches(texts, "doc_id bigint, ids array<int>, shares array<float>", hash_texts).toArrow().sort_by("doc_id")
    return [(ids.values.to_numpy(), shares.values.to_numpy()) for ids, shares in zip(known["ids"], known["shares"], strict=True)]


def fit(good: list[tuple[np.ndarray, np.ndarray]], poor: list[tuple[np.ndarray, np.ndarray]], share: float, seed: int = 5) -> SubwordModel:
    """Learn vectors and output weights from the ``bucket_shares`` of both classes.

    Classes are seen equally often; ``share``, the good ones' part of all, sets
    the output's level afterwards.
    """
    random = np.random.default_rng(seed)
    if not good or not poor:
        return SubwordModel(np.zeros(1 << BITS, np.float32), float(np.log(max(share, 1e-3) / max(1 - share, 1e-3))))
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    known = good + poor
    steps = PASSES * 2 * max(len(good), len(poor))
    for step in range(steps):
        label = step % 2
        i = random.integers(len(good)) if label else len(good) + random.integers(len(poor))
        ids, parts = known[i]
        rate = RATE * (1 - step / steps)
        mean = parts @ vectors[ids]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        back = output @ error
        output -= 0.1 * rate * np.outer(mean, error)
        bias -= 0.01 * rate * error
        vectors[ids] -= rate * parts[:, None] * back
    level = np.log(share / (1 - share))
    return SubwordModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0] + level))


def train(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """Fit on labelled documents (``doc_id, quality``) that are not held out, at most ``MOST_PER_CLASS`` of a class."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    counts = dict(known.groupBy("quality").count().collect())
    good, poor = (bucket_shares(sample(docs, known.where(F.col("quality") == q), MOST_PER_CLASS)) for q in (1, 0))
    total = sum(counts.values())
    return fit(good, poor, counts.get(1, 0) / total if total else 0.5)


def score_quality(docs: DataFrame, model: SubwordModel, threshold: float = 0.3) -> DataFrame:
    """Each document's ``score`` (0 to 1) and whether it reaches ``threshold`` (``predicted``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: dict[str, list]) -> dict:
        scores = [shared.value.score(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "score": scores, "predicted": [int(s >= threshold) for s in scores]}

    return map_batches(docs.select("doc_id", held_out().alias("held_out"), "text"), "doc_id bigint, held_out boolean, score double, predicted int", score)
