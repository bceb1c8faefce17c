"""Fill-in-the-middle transformation: a text's middle moved to its end, for training models to infill.

Two cuts, drawn from the document's id, part a text into prefix, middle and
suffix.  To find them, a text's bytes are cut into chunks where a rolling hash
of the last 32 bytes says so, so equal passages give equal chunks wherever they
stand.  What a chunk adds to a text is summarised once and kept under the
chunk's content: how many characters start in it, whether it holds a marker,
and the bytes at its ends, which may make a marker together with a neighbour's.
The sums of the counts tell which chunk a cut lies in; only that one is read.

A text that is empty, holds a marker, or isn't drawn stays plain.  Null texts
count as empty.  Rows without a ``doc_id`` stay plain.  Repeated rows give
equal results.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
# Bytes of a marker that may lie in a neighbouring chunk.
NEAR = max(map(len, MARKERS)) - 1
# Percent of texts transformed, and of those, percent with the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20
SEED = 1
# A chunk ends where the low bits of the hash are zero, once in 512 bytes, or at the latest after LONGEST.
CHUNK_BITS, LONGEST = 9, 8192
# Chunks kept by one task.
KEPT_CHUNKS = 50_000
# A random value for each byte.
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end, the last at its end."""
    rolling = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        # Joining two neighbouring windows doubles the width; older bytes are shifted out in the end.
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    ends = [*(np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist(), len(data)]
    cut, at = [], 0
    for end in ends:
        while end - at > LONGEST:
            at += LONGEST
            cut.append(at)
        if end > at:
            cut.append(end)
            at = end
    return cut


def starts(data: bytes) -> np.ndarray:
    """Which bytes begin a character."""
    return np.frombuffer(data, np.uint8) & 0xC0 != 0x80


class ChunkCounter:
    """Counts and cuts texts by the summaries of their chunks."""

    def __init__(self) -> None:
        self.kept: dict[bytes, tuple[int, bool, bytes, bytes]] = {}

    def summary(self, chunk: bytes) -> tuple[int, bool, bytes, bytes]:
        """Characters that start in a chunk, whether it holds a marker, and the bytes at its ends."""
        found = self.kept.get(chunk)
        if found is None:
            found = int(starts(chunk).sum()), any(m in chunk for m in MARKERS), chunk[:NEAR], chunk[-NEAR:]
            if len(self.kept) >= KEPT_CHUNKS:
                self.kept.clear()
            self.kept[chunk] = found
        return found

    def measure(self, data: bytes) -> tuple[list[int], list[int], bool]:
        """Where chunks end, the characters that start before each end, and whether the text holds a marker."""
        ends, counts, marked, tail, at, total = chunk_ends(data), [], False, b"", 0, 0
        for end in ends:
            count, holds, first, last = self.summary(data[at:end])
            marked = marked or holds or any(m in tail + first for m in MARKERS)
            # A chunk of one byte leaves the end of the chunk before it in reach.
            tail = (tail + last)[-NEAR:]
            at, total = end, total + count
            counts.append(total)
        return ends, counts, marked

    @staticmethod
    def locate(data: bytes, ends: list[int], counts: list[int], place: int) -> int:
        """The byte at which character ``place`` starts."""
        if not counts or place >= counts[-1]:
            return len(data)
        chunk = int(np.searchsorted(counts, place, side="right"))
        begin, before = (ends[chunk - 1], counts[chunk - 1]) if chunk else (0, 0)
        return begin + int(np.flatnonzero(starts(data[begin : ends[chunk]]))[place - before])


def draws(doc_id: int, seed: int = SEED) -> list[int]:
    """Four numbers below 2**32 drawn from a document's id."""
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def infill(doc_id: int | None, data: bytes, counter: ChunkCounter) -> tuple[int, str, int | None, int | None, bytes]:
    """A text's number of characters, form, characters in prefix and middle, and output."""
    ends, counts, marked = counter.measure(data)
    n = counts[-1] if counts else 0
    if doc_id is None or not data or marked:
        return n, "plain", None, None, data
    one, two, drawn, order = draws(doc_id)
    if drawn % 100 >= TRANSFORMED:
        return n, "plain", None, None, data
    low, high = sorted((one % (n + 1), two % (n + 1)))
    a, b = (counter.locate(data, ends, counts, place) for place in (low, high))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    p, s, m = MARKERS
    if order % 100 < SUFFIX_FIRST:
        return n, "spm", low, high - low, s + suffix + p + prefix + m + middle
    return n, "psm", low, high - low, p + prefix + s + suffix + m + middle


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Every document's ``n`` characters, ``form`` (plain, psm or spm), ``prefix_chars, middle_chars`` and ``output``."""

    def transform(rows: dict[str, list]) -> dict:
        found = [infill(i, (t or "").encode("utf-8", "replace"), counter) for i, t in zip(rows["doc_id"], rows["text"], strict=True)]
        columns = ("n", "form", "prefix_chars", "middle_chars")
        out = {c: [f[k] for f in found] for k, c in enumerate(columns)}
        return {"doc_id": rows["doc_id"], **out, "output": [f[4].decode("utf-8") for f in found]}

    counter = ChunkCounter()
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return map_batches(docs.select("doc_id", "text"), schema, transform)


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` was given, from its ``output`` and ``form``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
