"""Packing token sequences into as few training sequences as possible: minimum bin slack.

Each document becomes ``ids + end id``; one longer than a sequence is cut into
full sequences and a rest.  Pieces of equal length are interchangeable, so the
plan is made on a table of lengths and their counts, which has at most
``capacity`` rows at any corpus size: per bin, the longest piece left is joined
by the combination of other lengths that leaves least slack, found by
subset-sum over a bitset, and the combination is repeated while its lengths
last.  Spark then ranks the pieces of each length and looks their places up.

Null texts count as empty (one end id).  Repeated rows are packed each.  Null
``doc_id`` values are kept.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches
from punctual.storage import materialize

END_ID = 1
CAPACITY = 4096
# Words kept by one worker, and the longest kept, in bytes.
KEPT_WORDS, KEPT_LENGTH = 1_200_000, 40
# Parts in which the pieces of one length are ranked.
RANK_PARTS = 64


class WordEncoder:
    """Ids of whole texts, encoding each distinct word once.

    A tokenizer that lower-cases, drops white space and never joins words across
    it gives a text the ids of its words in order.  Others get whole texts, and
    so do texts that spell a special token in any case: only its own spelling
    has the special id.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        from punctual.llm.byte_bpe import byte_characters

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        steps = json.loads(tokenizer_json)
        self.by_words = all(part in json.dumps(steps[step]) for step, part in (("normalizer", "Lowercase"), ("pre_tokenizer", "Removed")))
        self.special = [t["content"].lower() for t in steps["added_tokens"]]
        self.characters = dict(enumerate(byte_characters()))
        self.kept: dict[bytes, bytes] = {}

    def encode_word(self, word: bytes) -> bytes:
        """The ids of one word, as unsigned 32-bit integers."""
        if len(word) > 1 and word[-1:] in b".," and word[-2:-1].isalnum():
            found = (self.kept.get(word[:-1]) or self.encode_word(word[:-1])) + self.encode_word(word[-1:])
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and max(text) < "ɐ" and text == text.lower():
                # Plain lower-case letters pass the tokenizer's normalisation and splitting unchanged.
                ids = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.characters))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            self.kept[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, as unsigned 32-bit integers."""
        get, text = self.kept.get, text or ""
        lower = text.lower()
        if not self.by_words or any(t in lower for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([get(w) or self.encode_word(w) for w in text.encode("utf-8", "replace").lower().split()])


_encoders: dict[int, WordEncoder] = {}


def encoder(shared) -> WordEncoder:
    """The encoder for a broadcast tokenizer, built once in each worker."""
    key = crc32(shared.value.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(shared.value)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids for every document.

    Columns: doc_id, piece (from 0), start (ids before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers) and, if asked for,
    the ids themselves.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def cut(rows: dict[str, list]) -> dict:
        own = encoder(shared)
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            ids = own.encode(text) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                values = (doc_id, piece, at // 4, len(part) // 4, crc32(part), np.frombuffer(part, "<i4") if keep_ids else None)
                for column, value in zip(out.values(), values, strict=True):
                    column.append(value)
        return out

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return map_batches(docs.select("doc_id", "text"), schema, cut)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths whose sum is nearest to ``room`` without exceeding it."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((reach, length, copies))
            reach |= (reach << (length * copies)) & mask
            left, copies = left - copies, 2 * copies
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with the number of bins filled that way."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        combination = fullest(others, capacity - longest)
        combination[longest] = combination.get(longest, 0) + 1
        bins = min(left[n] // c for n, c in combination.items())
        plan.append((combination, bins))
        for n, c in combination.items():
            left[n] -= c * bins
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (a row with its ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` is read three times, so pass a stored table.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    parts = pieces.withColumn("part", part)
    sizes = parts.groupBy("length", "part").count()
    # At most one row for each length and part.
    first = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.coalesce(F.sum("count").over(first), F.lit(0))).drop("count")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    runs, ranked, next_bin = [], dict.fromkeys(counts, 0), 0
    for combination, bins in plan_bins(counts, capacity):
        offset = 0
        for length in sorted(combination, reverse=True):
            copies = combination[length]
            runs.append((length, ranked[length], ranked[length] + copies * bins, copies, next_bin, offset))
            ranked[length] += copies * bins
            offset += copies * length
        next_bin += bins
    places = spark.createDataFrame(runs, "length bigint, low bigint, high bigint, copies bigint, bin bigint, base bigint")

    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")
    rank = parts.withColumn("nth", F.row_number().over(within) - 1).join(before, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
    placed = rank.join(places, (rank["length"] == places["length"]) & (F.col("nth") >= F.col("low")) & (F.col("nth") < F.col("high")))
    return placed.select(
        *[rank[c] for c in pieces.columns],
        (F.col("bin") + F.floor((F.col("nth") - F.col("low")) / F.col("copies"))).cast("bigint").alias("sequence_id"),
        (F.col("base") + (F.col("nth") - F.col("low")) % F.col("copies") * rank["length"]).cast("bigint").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize every document and place its pieces in sequences of at most ``capacity`` ids."""
    return pack(materialize(token_pieces(docs, tokenizer_path, capacity, keep_ids), "token_pieces"), capacity)
