"""Exact top-k inner-product search with a bit-sliced index.

Vectors are quantised to integers and stored in blocks as bitmaps: one for each
bit of each component.  A query's score is a weighted sum of components; its
weights are written in digits -1, 0 and 1 of powers of two, so all scores of a
block come from adding shifted slices with bitwise carry-save adders, 64 rows
to an operation.  The best rows are then selected from the highest score slice
downward: rows with the bit set go first while they are few enough, and rows
still equal after the last slice are taken by smaller id.

Vectors that are null, empty, or hold null or non-finite components take no
part, nor do rows without an id.  A query meets vectors of its own length.
Rows that repeat a query's id count as its own.  Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.batches import share_package
from punctual.storage import materialize

# Vectors of one block of the index, queries in one block, query blocks compared in one task, and the factor of the quantisation.
BLOCK, QUERIES, QUERY_BLOCKS, SCALE = 65536, 64, 4, 256
U, FULL = np.uint64, np.uint64(2**64 - 1)
BLOCK_SCHEMA = "size bigint, ids binary, lows binary, widths binary, slices binary"


def quantise(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Usable vectors as ``vec_id`` and integer components ``values``: the floor of 256 times each."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & F.coalesce(usable, F.lit(False)))
    return kept.select(F.col(vec_id).cast("bigint").alias("vec_id"), values.alias("values"))


def slice_block(ids: np.ndarray, values: np.ndarray) -> dict[str, object]:
    """The bitmaps of a block: for each component, the bits of its distance from the block's least."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    lows = values.min(axis=0)
    above = (values - lows).astype(U)
    widths = np.array([int(m).bit_length() for m in above.max(axis=0)], np.int64)
    pad = -len(ids) % 64
    bits = [np.pad((above[:, d] >> U(b) & U(1)).astype(np.uint8), (0, pad)) for d in range(values.shape[1]) for b in range(widths[d])]
    slices = np.packbits(np.array(bits, np.uint8).reshape(len(bits), len(ids) + pad), axis=1, bitorder="little")
    return {"size": values.shape[1], "ids": ids.tobytes(), "lows": lows.tobytes(), "widths": widths.tobytes(), "slices": slices.tobytes()}


def build_blocks(batches: Iterator[pa.RecordBatch], most: int, make) -> Iterator[pa.RecordBatch]:
    """Gather vectors of one length and hand at most ``most`` at a time to ``make``."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def flush(size: int) -> pa.RecordBatch:
        ids, values = (np.concatenate(x) for x in zip(*held.pop(size), strict=True))
        return pa.RecordBatch.from_pylist([make(ids[at : at + most], values[at : at + most]) for at in range(0, len(ids), most)])

    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            held.setdefault(size, []).append((ids[rows], flat[starts[rows, None] + np.arange(size)]))
            if sum(len(i) for i, _ in held[size]) >= most:
                yield flush(size)
    yield from [flush(size) for size in list(held)]


def digits(weight: int) -> Iterator[tuple[int, int]]:
    """An integer as signed powers of two, none adjacent: ``(sign, power)``."""
    power = 0
    while weight:
        if weight & 1:
            sign = 2 - weight % 4
            yield sign, power
            weight -= sign
        weight, power = weight >> 1, power + 1


def sum_slices(query: list[int], widths: list[int], slices: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The bit slices of every row's score, lowest first, and the constant to add to them."""
    columns: list[list[np.ndarray]] = []
    constant, first = 0, 0
    for weight, width in zip(query, widths, strict=True):
        for sign, power in digits(weight):
            while len(columns) < power + width:
                columns.append([])
            # Minus x is the complement of x less all ones.
            for b in range(width):
                columns[power + b].append(slices[first + b] if sign > 0 else ~slices[first + b])
            constant -= ((1 << width) - 1 << power) * (sign < 0)
        first += width
    total, place = [], 0
    while place < len(columns):
        column = columns[place]
        while len(column) > 1:
            a, b, c = column.pop(), column.pop(), column.pop() if column else None
            mixed = a ^ b
            column.insert(0, mixed if c is None else mixed ^ c)
            if place + 1 == len(columns):
                columns.append([])
            columns[place + 1].append(a & b if c is None else a & b | mixed & c)
        total.append(column[0] if column else np.zeros(slices.shape[1], U))
        place += 1
    return total, constant


def select_top(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` allowed rows of highest score, ties to the first."""
    sure, open_rows = np.zeros_like(allowed), allowed
    count = lambda x: int(np.bitwise_count(x).sum())
    for part in reversed(total):
        high = open_rows & part
        found = count(sure | high)
        if found > k:
            open_rows = high
        else:
            sure, open_rows = sure | high, open_rows & ~part
            if found == k:
                open_rows = np.zeros_like(allowed)
                break
    places = lambda x: np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little"))
    taken = places(sure)
    return np.concatenate([taken, places(open_rows)[: k - len(taken)]])


def search_block(block: dict[str, object], queries: dict[str, object], k: int) -> Iterator[tuple[int, int, int]]:
    """The best rows of one block for each query: ``query_id, vec_id, score``."""
    ids, lows, widths = (np.frombuffer(block[c], np.int64) for c in ("ids", "lows", "widths"))
    words = -(-len(ids) // 64)
    slices = np.frombuffer(block["slices"], U).reshape(-1, words)
    everyone = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(U)
    query_ids = np.frombuffer(queries["query_ids"], np.int64)
    for query_id, query in zip(query_ids.tolist(), np.frombuffer(queries["query_values"], np.int64).reshape(len(query_ids), -1), strict=True):
        allowed = everyone.copy()
        for own in range(*np.searchsorted(ids, [query_id, query_id + 1]).tolist()):
            allowed[own // 64] &= ~U(1 << own % 64)
        total, constant = sum_slices(query.tolist(), widths.tolist(), slices)
        constant += int(query @ lows)
        for place in select_top(total, allowed, k).tolist():
            score = sum(int(part[place // 64] >> U(place % 64) & U(1)) << b for b, part in enumerate(total))
            yield query_id, int(ids[place]), score + constant


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both are quantised (``vec_id, values``).  Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller ``vec_id``.  Each block of the index meets
    each group of query blocks in a task of its own, that returns ``k`` rows for
    each query.
    """
    share_package(vectors.sparkSession)
    index = vectors.mapInArrow(lambda b: build_blocks(b, BLOCK, slice_block), BLOCK_SCHEMA)
    index = materialize(index.withColumn("block", F.monotonically_increasing_id()), "slice_index")
    pack = lambda ids, values: {"query_size": values.shape[1], "query_ids": ids.tobytes(), "query_values": values.tobytes()}
    asked = queries.dropDuplicates(["vec_id"]).mapInArrow(lambda b: build_blocks(b, QUERIES, pack), "query_size bigint, query_ids binary, query_values binary")
    asked = materialize(asked, "query_blocks")
    groups = -(-asked.count() // QUERY_BLOCKS) or 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_ids"), F.lit(groups)).cast("int"))

    def search(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        found = [row for block in blocks.to_pylist() for q in asked.to_pylist() if q["query_size"] == block["size"] for row in search_block(block, q, k)]
        columns = np.array(found, np.int64).reshape(-1, 3)
        return pa.table({name: pa.array(columns[:, i]) for i, name in enumerate(("query_id", "vec_id", "score"))})

    # Of the index only the numbers of its blocks are broadcast: one for up to 65,536 vectors.
    meeting = asked.crossJoin(F.broadcast(index.select(F.col("block").alias("meets"))))
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # A fixed number of tasks, as blocks are small for the work they make.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread, meeting = spread.repartition(tasks, "block", "part").groupBy("block", "part"), meeting.repartition(tasks, "meets", "part").groupBy("meets", "part")
    found = spread.cogroup(meeting).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
