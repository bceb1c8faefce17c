"""Document fingerprints that tell how much of two versions differs: invertible Bloom lookup tables.

A text's passages (its lines, cut after sentences) are hashed to 64-bit
digests.  Each digest is added to three cells of a small table, a cell being
the number and the exclusive or of the digests in it.  Subtracting another
version's table cancels what both hold.  Peeling then recovers the differing
digests one after another from cells left with a single one.

A fingerprint is a series of such tables: the first holds half of the digests,
chosen by their bits, the next half of the rest, and so on until none is left.
It grows with the logarithm of the text's length, and two fingerprints are all
that a comparison needs.  Each pair of tables is first peeled in a small form,
whose cells are sums of the full table's; if that is too full, peeling is
retried on the full, larger table.  Likeness is the share of passages, over both
texts, that agree.  It is exact if all tables can be peeled, which holds for up
to about fifty differing passages; otherwise it is that share among the digests
of the tables that can, and if there are none, a guess from the cells' numbers.
How much of the texts it rests on is given beside it.

Everything is Spark SQL expressions.  Null and empty texts have no passages;
two such texts are alike (1).  Passages repeated in one text count once, but a
digest of the whole text at the fingerprint's front tells such texts apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cells in each of a table's three rows, in its small and its full form, and rounds of peeling before it counts as too full.
SMALL, FULL, ROUNDS = 4, 16, 10
# Bits of a digest that choose its cell in each row, and the first of those that choose its table.
ROW_BITS, TABLE_BIT, MOST_TABLES = (16, 24, 32), 40, 24
# The low bits of a digest are a checksum of the others.
CHECK = 2**16 - 1
PASSAGE_END = r"\n|(?<=[.!?]) "


def checksum(digest: Column) -> Column:
    """What the low bits of a digest must be."""
    return F.hash(digest.bitwiseAND(F.lit(~CHECK))).bitwiseAND(F.lit(CHECK)).cast("long")


def digests(text: Column) -> Column:
    """The distinct digests of a text's passages."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")
    hashes = F.transform(passages, lambda p: F.xxhash64(p))
    return F.array_distinct(F.transform(hashes, lambda h: h.bitwiseAND(F.lit(~CHECK)).bitwiseOR(checksum(h))))


def places(width: int) -> Column:
    """The cells of a table: where a digest's bits for the row begin, and the column they must give."""
    return F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(c).cast("long").alias("column")) for bit in ROW_BITS for c in range(width)])


def belongs(digest: Column, place: Column, width: int) -> Column:
    """Whether a digest is added to the cell at a place."""
    return F.call_function("shiftrightunsigned", digest, place["bit"]).bitwiseAND(F.lit(width - 1)) == place["column"]


def cell(count: Column, key: Column) -> Column:
    """One cell of a table."""
    return F.struct(count.cast("int").alias("count"), key.cast("long").alias("key"))


def change(old: Column, count: Column, key: Column) -> Column:
    """A cell with ``count`` more digests whose exclusive or is ``key``."""
    return cell(old["count"] + count, old["key"].bitwiseXOR(key))


def table(keys: Column) -> Column:
    """The full table of an array of digests."""
    add = lambda old, d: change(old, F.lit(1), d)
    return F.transform(places(FULL), lambda p: F.aggregate(F.filter(keys, lambda d: belongs(d, p, FULL)), cell(F.lit(0), F.lit(0)), add))


def tables(keys: Column) -> Column:
    """A fingerprint's tables: of half of the digests, of half of the rest, until none is left."""

    def deal(state: Column, bit: Column) -> Column:
        chosen = lambda d: F.call_function("shiftrightunsigned", d, bit).bitwiseAND(F.lit(1)) == 1
        dealt = F.concat(state["dealt"], F.array(F.filter(state["rest"], chosen)))
        left = F.filter(state["rest"], lambda d: ~chosen(d))
        return F.when(F.size(state["rest"]) == 0, state).otherwise(F.struct(dealt.alias("dealt"), left.alias("rest")))

    bits = F.array(*[F.lit(TABLE_BIT + i) for i in range(MOST_TABLES)])
    start = F.struct(F.array().cast("array<array<bigint>>").alias("dealt"), keys.alias("rest"))
    # Whatever is left after the last bit shares one more table.
    dealt = F.aggregate(bits, start, deal, lambda s: F.when(F.size(s["rest"]) == 0, s["dealt"]).otherwise(F.concat(s["dealt"], F.array(s["rest"]))))
    return F.transform(dealt, table)


def small(full: Column) -> Column:
    """The small form of a table."""
    columns = range(0, FULL, SMALL)
    cells = [[full[row * FULL + first + c] for first in columns] for row in range(len(ROW_BITS)) for c in range(SMALL)]
    return F.array(*[reduce(lambda a, b: change(a, b["count"], b["key"]), summed) for summed in cells])


def subtract(one: Column, other: Column) -> Column:
    """The table of the digests that only one of two tables holds."""
    return F.zip_with(one, other, lambda a, b: change(a, -b["count"], b["key"]))


def peel(difference: Column, width: int) -> Column:
    """The number of digests in a table of differences, or null if it is too full to tell."""

    def remove(state: Column, found: Column) -> Column:
        take = lambda old, d: change(old, -d["count"], d["key"])
        left = F.zip_with(state["cells"], places(width), lambda c, p: F.aggregate(F.filter(found, lambda d: belongs(d["key"], p, width)), c, take))
        return F.struct(left.alias("cells"), (state["found"] + F.size(found)).alias("found"))

    def peel_once(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["count"]) == 1) & (c["key"].bitwiseAND(F.lit(CHECK)) == checksum(c["key"])))
        # A one-element array, so that what was found is computed once.
        return F.transform(F.array(F.array_distinct(single)), lambda found: F.when(F.size(found) == 0, state).otherwise(remove(state, found)))[0]

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"))
    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    done = lambda s: F.when(F.forall(s["cells"], lambda c: (c["count"] == 0) & (c["key"] == 0)), s["found"])
    return F.aggregate(rounds, start, peel_once, done)


def guess(difference: Column) -> Column:
    """About how many digests a full table of differences holds that is too full to be peeled.

    Digests fall on the cells of a row at random, so the squares of the cells'
    numbers add up to that many, apart from what the texts differ in length.
    """
    squares = F.aggregate(difference, F.lit(0.0), lambda n, c: n + c["count"] * c["count"]) / len(ROW_BITS)
    longer = F.abs(F.aggregate(F.slice(difference, 1, FULL), F.lit(0), lambda n, c: n + c["count"])).cast("double")
    return F.greatest((squares - longer * longer / FULL) / (1 - 1 / FULL), longer)


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are, from the tables of their fingerprints: ``near`` (0 to 1) and ``told``.

    ``told`` is the share of digests in tables that could be peeled: ``near`` is
    exact at 1, drawn from a part of the digests below, and a guess at 0.
    """
    empty = F.array(*[cell(F.lit(0), F.lit(0))] * (len(ROW_BITS) * FULL))
    held = lambda cells: F.aggregate(F.slice(cells, 1, FULL), F.lit(0), lambda n, c: n + c["count"])

    def compare(a: Column, b: Column) -> Column:
        a, b = F.coalesce(a, empty), F.coalesce(b, empty)
        count = lambda d: F.struct(F.coalesce(peel(small(d), SMALL), peel(d, FULL)).alias("differing"), d.alias("cells"))
        # One-element arrays, so that the difference is computed once.
        return F.transform(F.transform(F.array(subtract(a, b)), count), lambda t: F.struct(
            t["differing"].alias("differing"), F.when(t["differing"].isNull(), guess(t["cells"])).alias("guess"), (held(a) + held(b)).alias("all")))[0]

    start = F.struct(*[F.lit(0.0).alias(n) for n in ("differing", "told", "guessed", "all")])
    add = lambda s, t: F.struct(
        (s["differing"] + F.coalesce(t["differing"], F.lit(0))).alias("differing"),
        (s["told"] + F.when(t["differing"].isNull(), 0).otherwise(t["all"])).alias("told"),
        (s["guessed"] + F.least(F.coalesce(t["differing"].cast("double"), t["guess"]), t["all"])).alias("guessed"),
        (s["all"] + t["all"]).alias("all"))
    share = lambda part, whole: part / F.greatest(whole, F.lit(1.0))
    found = F.aggregate(F.zip_with(one, other, compare), start, add, lambda s: F.struct(
        F.when(s["told"] > 0, share(s["told"] - s["differing"], s["told"])).otherwise(share(s["all"] - s["guessed"], s["all"])).alias("near"),
        share(s["told"], s["all"]).alias("told")))
    same = F.struct(F.lit(1.0).alias("near"), F.lit(1.0).alias("told"))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), same).otherwise(found)


def written(text: Column, series: Column) -> Column:
    """A fingerprint as text: the whole text's digest, then each table's cells as number and digests in hexadecimal."""
    one_cell = lambda c: F.when(c["count"] == 0, "").otherwise(F.concat_ws(".", c["count"].cast("string"), F.hex(c["key"])))
    one_table = lambda cells: F.array_join(F.transform(cells, one_cell), "-")
    return F.lower(F.concat_ws("/", F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), F.transform(series, one_table)))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the text of the next document by descending ``doc_id``; the first follows the last.

    Documents are dealt into ranges of ids, each ordered in a task of its own;
    a copy of every range's first row closes the range before it.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("place"))
    bounds = rows.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds or []))]).cast("array<bigint>")
    rows = rows.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("place"))))
    # At most ``ranges`` rows.
    heads = rows.groupBy("range").agg(F.max("place").alias("place"))
    order = Window.orderBy(F.desc("range"))
    before = heads.select("place", F.lag("range").over(order).alias("before"), F.min("range").over(Window.partitionBy()).alias("last"))
    before = before.select("place", F.coalesce("before", "last").alias("range"))
    closing = rows.drop("range").join(F.broadcast(before), "place").groupBy("range").agg(F.min("text").alias("text"))
    closing = closing.select(F.lit(None).cast("bigint").alias("doc_id"), "text", F.lit(None).cast("bigint").alias("place"), "range", F.lit(True).alias("closing"))
    every = rows.withColumn("closing", F.lit(False)).unionByName(closing)
    following = Window.partitionBy("range").orderBy("closing", F.desc("place"), "text")
    return every.withColumn("next", F.lead("text").over(following)).where("not closing").select("doc_id", "text", "next")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and their likeness.

    The edited version has its second half replaced by as much of the start of
    the next document.  ``near_next`` compares with that document itself.
    """
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    texts = with_next(docs).select("doc_id", size.cast("long").alias("n_chars"), "text", "next", F.concat(F.substring("text", F.lit(1), size - half), F.substring("next", F.lit(1), half)).alias("edited"))
    names = ("text", "edited", "next")
    sketched = texts.select("*", *[tables(digests(F.col(n))).alias(f"{n}_tables") for n in ("text", "edited", "next")])
    compared = sketched.withColumns({f"like_{n}": likeness(F.col("text_tables"), F.col(f"{n}_tables")) for n in ("edited", "next")})
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("text"), F.col("text_tables")).alias("fingerprint"),
        written(F.col("edited"), F.col("edited_tables")).alias("edited_fingerprint"),
        F.col("like_edited.near").alias("near_edited"),
        F.col("like_next.near").alias("near_next"),
        F.col("like_edited.told").alias("edited_told"),
        F.col("like_next.told").alias("next_told"),
    )
