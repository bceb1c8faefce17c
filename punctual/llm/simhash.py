"""Near-duplicate documents by SimHash, compared with bit-sliced counters.

A text's words (ASCII lower-case, split at ASCII white space) give shingles;
each fingerprint bit is the majority over the shingles' XXH64 values.  Two
fingerprints within ``radius`` bits agree on at least two of ``radius + 2``
bands, so fingerprints meet in buckets keyed by two bands.  A bucket's
fingerprints are turned into bit planes; one operation on a plane then updates
64 distances kept as vertical carry-save counters, and rows of which every
distance has passed the radius are abandoned.

A bucket of more than ``BUCKET`` fingerprints is dealt into parts and each pair
of parts is compared in a task of its own.  Tasks return a spanning forest of
the links they find, never all pairs.

Null, empty and blank texts have fingerprint zero and are linked like any
other.  Texts of fewer words than a shingle form one shingle.  Rows that share
a ``doc_id`` are fingerprinted each and belong to one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches, prepare_workers
from punctual.llm.components import connected_components
from punctual.storage import materialize

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42
# Fingerprints of one bucket compared in one task (two parts: twice as many), and rows compared at once.
BUCKET, STRIP = 4096, 256
U = np.uint64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    bounds = zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=False)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in bounds], U)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each ``doc_id`` with its fingerprint ``bits`` as a signed integer."""

    def compute(rows: dict[str, list]) -> dict:
        return {"doc_id": rows["doc_id"], "bits": np.array([fingerprint(t, shingle_words) for t in rows["text"]], U).view(np.int64)}

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, bits bigint", compute)


def within_radius(bits: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i < j < ends[i]`` of fingerprints at most ``radius`` bits apart.

    ``ends`` never decreases: it is the end of the bucket that ``i`` lies in.
    """
    n = len(bits)
    planes = np.packbits((bits[None, :] >> np.arange(64, dtype=U)[:, None] & U(1)).astype(np.uint8), axis=1, bitorder="little")
    planes = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(U)
    levels = (radius + 1).bit_length()
    for top in range(0, n, STRIP):
        rows = np.arange(top, min(top + STRIP, n))
        first, last = top // 64, -(-int(ends[rows[-1]]) // 64)
        column = np.arange(first * 64, last * 64)
        alive = np.packbits((column > rows[:, None]) & (column < ends[rows, None]), axis=1, bitorder="little").view(U)
        # Counters start so that passing the radius carries out of the highest level.
        start = (1 << levels) - 1 - radius
        counters = [np.full(alive.shape, -(start >> k & 1) & (2**64 - 1), U) for k in range(levels)]
        for bit in range(0, 64, 2):
            one, two = ((U(0) - (bits[rows] >> U(b) & U(1)))[:, None] ^ planes[b, first:last] for b in (bit, bit + 1))
            mixed = one ^ two
            carry = (one & two) | (counters[0] & mixed)
            counters[0] ^= mixed
            for k in range(1, levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            alive &= ~carry
            if bit % 8 == 6:
                near = alive.any(axis=1)
                if not near.any():
                    break
                if near.mean() < 0.5:
                    rows, alive, counters = rows[near], alive[near], [c[near] for c in counters]
        else:
            i, j = np.nonzero(np.unpackbits(alive.view(np.uint8), axis=1, bitorder="little"))
            yield rows[i], j + first * 64


def forest(bits: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one that links within ``ends`` connect it to."""
    root = np.arange(len(bits))
    for i, j in within_radius(bits, ends, radius):
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a partition sorted by bucket (columns ``key, part, node, bits``)."""
    kept: list[np.ndarray] = []

    def compare(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
        sizes = np.diff([0, *edges, rows.shape[1]])
        root = forest(rows[3].view(U), np.repeat(np.cumsum(sizes), sizes), radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(rows[2][linked]), pa.array(rows[2][root[linked]])], names=["a", "b"])

    for batch in batches:
        kept.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
        last = kept[-1][:2, -1:]
        if (kept[0][:2, :1] == last).all():
            continue  # one bucket so far
        rows = np.concatenate(kept, axis=1)
        whole = int((rows[:2] == last).all(axis=0).argmax())
        yield compare(rows[:, :whole])
        kept = [rows[:, whole:]]
    if kept:
        yield compare(np.concatenate(kept, axis=1))


def fingerprint_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits.

    ``nodes`` holds each distinct fingerprint once (``node, bits``).
    """
    prepare_workers(nodes.sparkSession)
    bands = radius + 2
    edges = [round(64 * k / bands) for k in range(bands + 1)]
    masks = [sum(1 << b for k in pair for b in range(edges[k], edges[k + 1])) for pair in combinations(range(bands), 2)]
    signed = [m - (m >> 63 << 64) for m in masks]
    keys = F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed]))
    keyed = nodes.select("node", "bits", keys.alias("band", "masked")).withColumn("key", F.xxhash64("band", "masked"))
    large = keyed.groupBy("key").count().where(F.col("count") > BUCKET).select("key", F.ceil(F.col("count") / BUCKET).alias("parts"))
    keyed = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # Part p of a large bucket meets every part q in the task named by the pair.
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.least(own, q) * F.col("parts") + F.greatest(own, q))
    dealt = keyed.select("key", F.explode(pairs).alias("part"), "node", "bits")
    count = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(count, "key", "part").sortWithinPartitions("key", "part", "node")
    return dealt.mapInArrow(lambda batches: bucket_links(batches, radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document's fingerprint ``bits`` and ``component_id``, the smallest ``doc_id`` its links lead to."""
    found = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    # Rows without a doc_id take part in no link; a doc_id with several fingerprints links them.
    rows = Window.partitionBy("doc_id")
    split = found.where("doc_id is not null").distinct().withColumn("rows", F.count("*").over(rows)).where("rows > 1")
    known = nodes.where("node is not null")
    shared = split.join(known, "bits").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = fingerprint_links(known, radius).union(shared)
    component = connected_components(links)
    leads = known.join(component, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return found.join(leads, "bits", "left").select("doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group of near-duplicates.

    Rows that repeat that id are reduced to one; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti")
    repeated = kept.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
