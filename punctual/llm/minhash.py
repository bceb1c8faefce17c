"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A text is the set of its distinct word runs.  One permutation scatters the set
over the numbers below 2**32; a second one, shifted by 0, 1, 2 and so on around
that circle, gives one signature coordinate each, the least value in the set.
Two permutations so do the work of hundreds.  Coordinates are joined in bands,
and texts that agree on a band are candidates.

Texts with equal sets are settled by a digest and compared as one node.  In
each bucket of candidates every node is first compared with the smallest one.
This links most of a large group at the cost of a few comparisons for each
node.  Nodes left apart from others of their bucket are then compared with all
of them, in tasks that return links, never all pairs.  Every link is confirmed
on the full sets.

Null, empty and blank texts have no runs and are linked with nothing.  Texts of
fewer words than a run count as one run.  Rows without a ``doc_id`` are linked
with nothing; rows that share one belong to one component.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches
from punctual.llm.components import connected_components
from punctual.llm.hashing import BASE, mix, powers, windows, word_hashes
from punctual.storage import materialize

# Words in a run, and the least similarity of linked texts, in percent.
RUN_WORDS, LIKENESS = 2, 80
# Two texts of 80 % similarity miss each other in all bands once in 190,000 times.
BANDS, BAND_ROWS = 40, 6
# Set members permuted at once, and members of all sets in one part of a family.
STRIP, PART_RUNS = 512, 1_000_000
U32, U64 = np.uint32, np.uint64


def runs_of(text: str | None, run_words: int = RUN_WORDS) -> np.ndarray:
    """The distinct runs of a text's words, lower-cased in ASCII, as sorted 64-bit hashes."""
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    return np.unique(windows(words, min(run_words, len(words)))) if len(words) else words


def permute(values: np.ndarray, key: int) -> np.ndarray:
    """A permutation of the numbers below 2**32, chosen by ``key``; changes ``values`` in place."""
    values ^= U32(key)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        values ^= values >> U32(shift)
        values *= U32(factor)
    values ^= values >> U32(16)
    return values


def signature(runs: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """``size`` MinHash coordinates of a set from two permutations, the second shifted once for each."""
    scattered = permute(runs.astype(U32), 0x9E3779B9)
    shifts = np.arange(size, dtype=U32)[:, None]
    least = np.full(size, 2**32 - 1, U32)
    for at in range(0, len(scattered), STRIP):
        np.minimum(least, permute(scattered[at : at + STRIP] + shifts, 0x7F4A7C15).min(axis=1), out=least)
    return least


def band_keys(runs: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of a set's signature."""
    values = signature(runs, bands * rows).astype(U64).reshape(bands, rows)
    return mix((values * powers(BASE, rows)).sum(axis=1, dtype=U64) + np.arange(bands, dtype=U64))


def set_profiles(docs: DataFrame, run_words: int = RUN_WORDS, likeness: int = LIKENESS) -> DataFrame:
    """Each document's number of distinct runs, a digest of the set, and its bands.

    A set too small to be ``likeness`` percent similar to any other but its
    equal has no bands.
    """
    least = likeness / (100 - likeness) if likeness < 100 else float("inf")

    def profile(rows: dict[str, list]) -> dict:
        sets = [runs_of(t, run_words) for t in rows["text"]]
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "set_key": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "bands": [band_keys(s).view(np.int64) if len(s) >= least else [] for s in sets],
        }

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>", profile)


def confirmed(pairs: DataFrame, sets: DataFrame, likeness: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are at least ``likeness`` percent similar, stored."""
    both = pairs.join(sets.withColumnsRenamed({"node": "a", "runs": "one"}), "a").join(sets.withColumnsRenamed({"node": "b", "runs": "other"}), "b")

    def compare(rows: dict[str, list]) -> dict:
        linked = []
        for one, other in zip(rows["one"], rows["other"], strict=True):
            shared = len(np.intersect1d(np.frombuffer(one, U64), np.frombuffer(other, U64), assume_unique=True))
            linked.append(100 * shared >= likeness * ((len(one) + len(other)) // 8 - shared))
        return {c: [v for v, yes in zip(rows[c], linked, strict=True) if yes] for c in ("a", "b")}

    return materialize(map_batches(both, "a bigint, b bigint", compare), "confirmed_links")


def settle(table: pa.Table, likeness: int) -> pa.Table:
    """Links between the sets asked about and the others of one task, one for each component met."""
    sets = [np.frombuffer(r, U64) for r in table["runs"].to_pylist()]
    asks, node, label = (table[c].to_numpy() for c in ("asks", "node", "label"))
    others = np.flatnonzero(~asks)
    sizes = np.array([len(sets[i]) for i in others], np.int64)
    runs, owner = np.concatenate([np.empty(0, U64), *[sets[i] for i in others]]), np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(runs, kind="stable")
    runs, owner, links = runs[order], owner[order], []
    for i in np.flatnonzero(asks):
        low, high = np.searchsorted(runs, sets[i]), np.searchsorted(runs, sets[i], "right")
        held = high - low
        # The places low to high of every run, one after another.
        at = np.arange(held.sum()) + np.repeat(low - np.cumsum(held) + held, held)
        shared = np.bincount(owner[at], minlength=len(others))
        near = (100 * shared >= likeness * (len(sets[i]) + sizes - shared)) & (label[others] != label[i])
        links += [(node[i], node[others[near]][k]) for k in np.unique(label[others[near]], return_index=True)[1]]
    return pa.table({"a": pa.array([int(x) for x, _ in links], pa.int64()), "b": pa.array([int(y) for _, y in links], pa.int64())})


def remaining_links(members: DataFrame, component: DataFrame, sets: DataFrame, likeness: int) -> DataFrame:
    """Links between nodes that share a bucket but no component yet.

    Components that meet in a bucket form a family.  Members of its largest
    component are linked with each other already; the others are compared with
    the whole family.  Both are dealt into parts of bounded size, and each two
    parts meet in a task of their own.
    """
    placed = members.select("key", "node", "size").join(component, "node", "left").withColumn("label", F.coalesce("component", "node"))
    # Of two members, one is the first, which has been compared.
    shared = placed.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("rows")).where("least < most and rows > 2")
    apart = materialize(placed.join(materialize(shared.select("key", "least"), "open_buckets"), "key").select("node", "size", "label", "least").distinct(), "open_members")
    families = connected_components(apart.select(F.col("label").alias("a"), F.col("least").alias("b"))).withColumnsRenamed({"node": "label", "component": "family"})
    nodes = apart.select("node", "size", "label").distinct().join(families, "label", "left").withColumn("family", F.coalesce("family", "label"))
    nodes = materialize(nodes, "family_members")
    largest = nodes.groupBy("family", "label").agg(F.sum("size").alias("runs")).groupBy("family").agg(F.sum("runs").alias("all"), F.max(F.struct("runs", "label")).alias("largest"))
    parts = lambda runs: F.ceil(runs / PART_RUNS).cast("int")
    plan = largest.select("family", F.col("largest.label").alias("largest"), parts(F.col("all")).alias("parts"), parts(F.col("all") - F.col("largest.runs")).alias("ask_parts"))
    dealt = nodes.join(materialize(plan, "family_parts"), "family")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    columns = ("family", "node", "label")
    whole = dealt.select(*columns, own("parts").alias("part"), each("ask_parts").alias("ask_part"), F.lit(False).alias("asks"))
    asking = dealt.where("label != largest").select(*columns, each("parts").alias("part"), own("ask_parts").alias("ask_part"), F.lit(True).alias("asks"))
    tasks = whole.union(asking).join(sets, "node").groupBy("family", "part", "ask_part")
    return materialize(tasks.applyInArrow(lambda table: settle(table, likeness), "a bigint, b bigint"), "confirmed_links")


def similar_sets(docs: DataFrame, nodes: DataFrame, run_words: int, likeness: int) -> DataFrame:
    """Links ``a, b`` that connect all nodes whose sets are similar enough.

    ``nodes`` (stored) has each distinct set once: ``node`` (a ``doc_id`` that has it), ``size, bands``.
    """
    banded = nodes.select("node", "size", F.explode("bands").alias("key"))
    firsts = banded.groupBy("key").agg(F.min(F.struct("node", "size")).alias("first"), F.max("node").alias("last")).where("first.node < last")
    members = materialize(banded.join(materialize(firsts.drop("last"), "shared_bands"), "key"), "band_members")

    def runs(rows: dict[str, list]) -> dict:
        return {"node": rows["doc_id"], "runs": [runs_of(t, run_words).tobytes() for t in rows["text"]]}

    wanted = materialize(members.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    sets = materialize(map_batches(docs.select("doc_id", "text").join(wanted, "doc_id"), "node bigint, runs binary", runs), "candidate_sets")
    similar_size = 100 * F.least("size", "first.size") >= likeness * F.greatest("size", "first.size")
    pairs = members.where((F.col("node") > F.col("first.node")) & similar_size).select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct()
    links = confirmed(pairs, sets, likeness)
    return links.union(remaining_links(members, connected_components(links), sets, likeness))


def near_duplicates(docs: DataFrame, run_words: int = RUN_WORDS, likeness: int = LIKENESS) -> DataFrame:
    """Each document's ``n_shingles``, its ``component_id`` (the smallest ``doc_id`` its links lead to) and whether it is ``kept``.

    Of each component the document of smallest id is kept; rows without an id are kept too.
    """
    found = materialize(set_profiles(docs, run_words, likeness), "set_profiles")
    known = found.where("doc_id is not null and n_shingles > 0")
    nodes = materialize(known.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "set_nodes")
    placed = known.select("doc_id", "set_key").join(nodes.select("set_key", "node"), "set_key").select("doc_id", "node")
    # A doc_id with several texts links their sets.
    split = placed.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most").select("doc_id", "b")
    repeated = placed.join(materialize(split, "repeated_ids"), "doc_id").select(F.col("node").alias("a"), "b").distinct()
    component = connected_components(similar_sets(docs, nodes, run_words, likeness).union(repeated))
    groups = nodes.join(component, "node", "left").select("set_key", F.coalesce("component", "node").alias("leads"), (F.col("last") > F.col("node")).alias("copied"), "node")
    groups = materialize(groups.where("copied or leads < node").select("set_key", "leads"), "set_groups")
    own = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("leads"))
    grouped = found.drop("bands").join(groups, "set_key", "left").withColumn("component_id", F.coalesce(own, "doc_id"))
    return grouped.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
