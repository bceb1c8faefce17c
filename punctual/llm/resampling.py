"""Resampling a corpus towards a target: documents drawn by how much likelier the target's word counts make them.

Runs of words are hashed to buckets and counted over the corpus and over the
target texts.  A bucket's gain is the logarithm of how much commoner it is in
the target; a document's weight is the sum over its runs, read off one array.
Adding Gumbel noise, drawn from the document's id, and taking the highest
scores draws documents without replacement in proportion to their weights.

The score at which the draw ends is found without sorting the corpus: a
quantile sketch gives two scores that should enclose it, exact counts above and
between them confirm that or widen them, and only what lies between is looked
at next, until it is little enough to sort.

Null and empty texts have no runs and weight 0.  Rows without a ``doc_id`` have
no score and are not drawn.  Rows that repeat the last drawn document are drawn
with it.
"""

from __future__ import annotations

import math
from hashlib import sha256
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches
from punctual.storage import materialize

# Words of the longest run, buckets, words a drawn document has at least, percent drawn, and seed of the noise.
RUN_WORDS, BUCKETS, LEAST_WORDS, DRAWN, SEED = 1, 10_000, 20, 10, 2024
# Relative error of the sketch, and rows that are sorted at once.
SKETCH_ERROR, SORTED_ROWS = 1e-3, 20_000
# Runs kept by one task, and the longest kept, in bytes.
KEPT_RUNS, KEPT_LENGTH = 500_000, 40
# ASCII letters in lower case and digits belong to words, as do all bytes from 128 on; others part them.
LETTERS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256))


class RunBuckets(dict):
    """The bucket of each run of words, by its CRC-32."""

    def __missing__(self, run: bytes) -> int:
        bucket = crc32(run) % BUCKETS
        if len(run) <= KEPT_LENGTH:
            if len(self) >= KEPT_RUNS:
                self.clear()
            self[run] = bucket
        return bucket


def buckets_of(text: str | None, known: RunBuckets, run_words: int = RUN_WORDS) -> tuple[int, np.ndarray]:
    """The number of words of a text and the buckets of all its runs, repeats included."""
    words = (text or "").encode("utf-8", "replace").translate(LETTERS).split()
    runs = words if run_words == 1 else [b" ".join(words[i : i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(known.__getitem__, runs), np.int64, len(runs))


def bucket_counts(docs: DataFrame, run_words: int = RUN_WORDS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    known = RunBuckets()

    def count(rows: dict[str, list]) -> dict:
        found = np.concatenate([np.empty(0, np.int64), *[buckets_of(t, known, run_words)[1] for t in rows["text"]]])
        counts = np.bincount(found, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        return {"bucket": held, "n": counts[held]}

    counts = np.zeros(BUCKETS, np.int64)
    # One row for each bucket.
    for bucket, n in map_batches(docs.select("text"), "bucket bigint, n bigint", count).groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, floored."""
    size = len(corpus)
    share = (target + 1.0) * (int(corpus.sum()) + size) / ((corpus + 1.0) * (int(target.sum()) + size))
    return np.array([math.floor(1000 * math.log(s)) for s in share.tolist()], np.int64)


def noise(doc_id: int, seed: int = SEED) -> int:
    """A thousand times a Gumbel variate drawn from a document's id, floored."""
    drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gain: np.ndarray, run_words: int = RUN_WORDS) -> DataFrame:
    """Each document's ``n_words, n_features, weight`` and ``score``."""
    shared, known = docs.sparkSession.sparkContext.broadcast(gain), RunBuckets()

    def score(rows: dict[str, list]) -> dict:
        found = [buckets_of(t, known, run_words) for t in rows["text"]]
        weights = [int(shared.value[b].sum()) for _, b in found]
        scores = [None if i is None else w + noise(i) for i, w in zip(rows["doc_id"], weights, strict=True)]
        return {"doc_id": rows["doc_id"], "n_words": [n for n, _ in found], "n_features": [len(b) for _, b in found], "weight": weights, "score": scores}

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint", score)


def bracket(rows: DataFrame, column: str, place: int, count: int) -> tuple[int, int, int, int]:
    """Two values of ``column`` that enclose the one at ``place`` from above, and the rows above and between them.

    ``place`` counts from 1 in falling order among the ``count`` rows.
    """
    error = SKETCH_ERROR
    while True:
        share = 1 - (place - 0.5) / count
        ends = [min(max(share + e, 0.0), 1.0) for e in (-2 * error, 2 * error)]
        low, high = rows.select(F.percentile_approx(column, ends, int(1 / error))).first()[0] if error < 0.25 else rows.agg(F.min(column), F.max(column)).first()
        above, between = rows.agg(F.count_if(F.col(column) > high), F.count_if(F.col(column).between(low, high))).first()
        if above < place <= above + between:
            return low, high, above, between
        error *= 4


def last_drawn(rows: DataFrame, most: int, count: int) -> tuple[int, int]:
    """The score and id of the row at place ``most`` by falling score, then rising id, among the ``count`` rows."""
    rows = rows.select("score", (-F.col("doc_id")).alias("id"))
    for column in ("score", "id"):
        low, high = 0, 1
        while count > SORTED_ROWS and low < high:
            low, high, above, between = bracket(rows, column, most, count)
            if between == count and low < high:  # few values: settle the highest alone
                highest = rows.where(F.col(column) == high).count()
                low, high, above, between = (high, high, 0, highest) if most <= highest else (low, high - 1, highest, count - highest)
            rows, most, count = rows.where(F.col(column).between(low, high)), most - above, between
    # What is left is little, or copies of one row.
    score, own = rows.orderBy(F.desc("score"), F.desc("id")).offset(most - 1).first() if count <= SORTED_ROWS else rows.first()
    return score, -own


def ranked(drawn: DataFrame) -> DataFrame:
    """Rows with their ``rank`` by falling score, then rising id.

    Ranges of scores are sorted in tasks of their own; the rows of the ranges before add to a row's place.
    """
    parts = int(drawn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc("doc_id")]
    placed = drawn.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The identifier is the partition's number in its upper 31 bits and the row's place in it below.
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "drawn_documents")
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    offsets = placed.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=False)], "part bigint, before bigint")
    joined = placed.withColumn("part", part).join(F.broadcast(offsets), "part")  # one row for each partition
    return joined.withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1).drop("part", "before", "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN, least_words: int = LEAST_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Each document's ``n_words, n_features, weight, score`` and, for the ``percent`` drawn, its ``rank``.

    ``target`` has a column ``text``.  Documents of fewer than ``least_words`` words are not drawn.
    """
    gain = gains(bucket_counts(docs, run_words), bucket_counts(target, run_words))
    scored = materialize(score_documents(docs, gain, run_words), "document_scores")
    fit = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    count = scored.where(fit).count()
    most = percent * count // 100
    if not most:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    score, doc_id = last_drawn(scored.where(fit), most, count)
    drawn = fit & ((F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= doc_id))
    return ranked(scored.where(drawn)).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))
