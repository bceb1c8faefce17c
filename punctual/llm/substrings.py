"""Removing word runs that an earlier document already holds, by fixed-block anchors.

A run of ``WINDOW`` words repeats when it also starts in a document with a
smaller ``doc_id``.  Any such run holds one whole block of the earlier
document, if blocks of half a window are laid end to end.  So those reference
blocks are indexed, every rolling window of block length probes the index, and
hits in other documents are extended: the full windows around a hit are looked
up, and runs of repeating windows merge into maximal repeats.

Two steps before keep the index to texts that can repeat at all.  Documents
whose words all equal an earlier document's are settled by a digest.  Of the
others, each run of ``WINDOW`` words offers one sampled short run, chosen by
hash and so the same wherever the words stand; words around a sample that no
other document offers cannot repeat.

Null, empty and short texts lose nothing.  Documents without a ``doc_id`` lose
nothing and are no reference.  Rows with one ``doc_id`` do not repeat each
other.  Texts that lose words keep the rest joined by single spaces; others
stay as they are.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches
from punctual.llm.hashing import windows, word_hashes
from punctual.storage import materialize

WINDOW = 50
SAMPLE_WORDS = 10
KEY = ["doc_id", "text_key"]


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of characters other than space and 0x09 to 0x0D."""
    return (text or "").encode("utf-8", "replace").split()


def hashes_of(text: str | None) -> np.ndarray:
    """A hash for each word of a text."""
    return word_hashes((text or "").encode("utf-8", "replace"))


def samples(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the short runs that windows of ``window`` words offer: the least hash in each."""
    runs = windows(words, SAMPLE_WORDS)
    width = window - SAMPLE_WORDS + 1
    if len(runs) < width:
        return np.empty(0, int), runs[:0]
    # Least of each stretch of ``width`` runs, from blocks of that size: suffix minima of one and prefix minima of the next.
    padded = np.pad(runs, (0, -len(runs) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[: len(runs) - width + 1], before[width - 1 : len(runs)])
    at = np.flatnonzero(np.isin(runs, least))
    return at, runs[at]


def near(size: int, positions: np.ndarray, before: int, after: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` places ahead of a position to ``after`` behind it."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(positions - before, 0, size), 1)
    np.add.at(change, np.clip(positions + after + 1, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def profiles(docs: DataFrame, window: int) -> DataFrame:
    """Each text's number of words, a digest of them, and its sampled runs."""

    def profile(rows: dict[str, list]) -> dict:
        out: dict[str, list] = {k: rows[k] for k in KEY} | {"n_words": [], "words_sha256": [], "samples": []}
        for text in rows["text"]:
            words = words_of(text)
            out["n_words"].append(len(words))
            out["words_sha256"].append(sha256(b" ".join(words)).hexdigest())
            out["samples"].append(np.unique(samples(hashes_of(text), window)[1]).view(np.int64))
        return out

    return map_batches(docs.select(*KEY, "text"), "doc_id bigint, text_key bigint, n_words bigint, words_sha256 string, samples array<bigint>", profile)


def exploded(texts: DataFrame, columns: str, find) -> DataFrame:
    """One row for each hash that ``find(words, row)`` returns with the places it belongs to."""

    def run(rows: dict[str, list]) -> dict:
        parts = [find(hashes_of(text), rows, i) for i, text in enumerate(rows["text"])]
        sizes = [len(p[0]) for p in parts]
        out = {k: np.repeat(np.array(rows[k], np.int64), sizes) for k in KEY}
        names = ("hash", "position", "is_block")
        return out | {n: np.concatenate([p[k] for p in parts]) if parts else [] for k, n in enumerate(names[: len(parts[0])] if parts else names)}

    return map_batches(texts, f"doc_id bigint, text_key bigint, {columns}", run)


def held_apart(rows: DataFrame, key: str, *more: Column) -> DataFrame:
    """The keys that two documents or more hold, with the ``first`` and ``last`` of them.

    The table is written: joined from there, Spark can split the rows of a very
    common key over tasks, or broadcast the keys once it has seen that they are few.
    """
    held = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), *more)
    return materialize(held.where("first < last"), "shared_keys")


def repeated_windows(docs: DataFrame, known: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts that hold repeats (``doc_id, text_key, text``) with the ``starts`` of their repeating windows.

    ``docs`` has a ``text_key``; ``known`` holds their stored profiles, of
    which copies of an earlier document are left out.
    """
    block = window // 2
    offered = known.select(*KEY, F.explode("samples").alias("sample"))
    shared = offered.join(held_apart(offered, "sample").select("sample"), "sample").groupBy(*KEY).agg(F.collect_set("sample").alias("shared"))
    texts = materialize(docs.select(*KEY, "text").join(shared, KEY).dropDuplicates(KEY), "repeat_candidates")

    def probes(words: np.ndarray, rows: dict[str, list], i: int) -> tuple:
        at, found = samples(words, window)
        at = at[np.isin(found.view(np.int64), rows["shared"][i])]
        rolling = windows(words, block)
        place = np.flatnonzero(near(len(rolling), at, window - SAMPLE_WORDS, window - block))
        return rolling[place].view(np.int64), place.astype(np.int32), place % block == 0

    probe = exploded(texts, "hash bigint, position int, is_block boolean", probes)
    index = held_apart(probe, "hash", F.max("is_block").alias("indexed")).where("indexed")
    hits = probe.join(index.select("hash"), "hash").groupBy(*KEY).agg(F.collect_list("position").alias("hits"))
    anchored = materialize(texts.select(*KEY, "text").join(hits, KEY), "repeat_anchors")

    def extend(words: np.ndarray, rows: dict[str, list], i: int) -> tuple:
        full = windows(words, window)
        place = np.flatnonzero(near(len(full), np.array(rows["hits"][i]), window - block, 0))
        return full[place].view(np.int64), place.astype(np.int32)

    around = exploded(anchored, "hash bigint, position int", extend)
    repeats = around.join(held_apart(around, "hash").select("hash", "first"), "hash").where("doc_id > first").groupBy(*KEY).agg(F.collect_list("position").alias("starts"))
    return anchored.select(*KEY, "text").join(repeats, KEY)


def kept_words(text: str | None, starts: list[int], window: int) -> tuple[bytes, int]:
    """The words outside all windows, joined by single spaces, and the number of words removed."""
    words = words_of(text)
    gone = near(len(words), np.array(starts), 0, window - 1)
    return b" ".join([words[i] for i in np.flatnonzero(~gone)]), int(gone.sum())


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each text keeps: ``doc_id, text_key, n_words, n_removed, kept_sha256`` and ``kept``.

    ``kept`` is null where nothing was removed.  One row for each row of ``docs``.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    known = materialize(profiles(docs, window), "word_profiles")
    compared = known.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))
    copied = held_apart(compared, "words_sha256").select("words_sha256", "first")
    copies = known.select(*KEY, "n_words", "words_sha256").join(copied, "words_sha256", "left")
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    apart = compared.join(copied, "words_sha256", "left").where(~is_copy)
    repeats = repeated_windows(docs, apart, window)

    def cut(rows: dict[str, list]) -> dict:
        kept = [kept_words(t, s, window) for t, s in zip(rows["text"], rows["starts"], strict=True)]
        return {k: rows[k] for k in KEY} | {
            "n_cut": [n for _, n in kept],
            "cut_sha256": [sha256(k).hexdigest() for k, _ in kept],
            "cut_text": [k.decode("utf-8", "replace") for k, _ in kept],
        }

    changed = map_batches(repeats, "doc_id bigint, text_key bigint, n_cut bigint, cut_sha256 string, cut_text string", cut)
    all_gone = F.lit(sha256(b"").hexdigest())
    return copies.join(changed, KEY, "left").select(
        *KEY,
        "n_words",
        F.when(is_copy, F.col("n_words")).otherwise(F.coalesce("n_cut", F.lit(0))).alias("n_removed"),
        F.when(is_copy, all_gone).otherwise(F.coalesce("cut_sha256", "words_sha256")).alias("kept_sha256"),
        F.when(is_copy, F.lit("")).otherwise(F.col("cut_text")).alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated runs cut from ``text``; other columns and the number of rows stay."""
    kept = without_repeats(docs, window).where("kept is not null").select(*KEY, "kept").dropDuplicates(KEY)
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("kept").alias("_kept"))
    joined = docs.join(kept, (docs["doc_id"] == kept["_id"]) & (F.xxhash64(docs["text"]) == kept["_key"]), "left")
    return joined.select(*[F.coalesce("_kept", docs["text"]).alias("text") if c == "text" else docs[c] for c in docs.columns])
