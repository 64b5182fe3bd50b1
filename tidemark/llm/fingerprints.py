"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once.  Its top bits choose one of 128 bins, and a bin keeps its
smallest hash.  An empty bin copies a filled one: each of the filled bins gets a priority that
depends only on the two bins, and the smallest wins, so similar texts copy from the same bin and no
filled bin is favoured.  Of each bin only the low eight bits are stored; the share of bins that
agree by chance, 1 in 256, is taken out of the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower, let, whole_text

BIN_BITS, LOW_BITS, SHINGLE = 7, 8, 5
BINS, CHANCE = 1 << BIN_BITS, 1 / (1 << LOW_BITS)
_NO_ID = -(1 << 63)


def _bin(x: Column) -> Column:
    return F.shiftright(x, 64 - BIN_BITS) + (BINS // 2)


def fingerprint_bins(text: Column) -> Column:
    """The stored low bits of each bin, as an array of 128 integers; empty for a text without words."""
    words = F.filter(F.split(ascii_lower(whole_text(text)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(SHINGLE))))).otherwise(F.array().cast("array<bigint>")))
    smallest = let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))

    low = (1 << LOW_BITS) - 1

    def fill(filled: Column) -> Column:
        """All bins' stored bits, from longs with the bin in the high part and the stored bits in the low part."""
        empty = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")),
                               F.transform(filled, lambda x: F.shiftright(x, LOW_BITS)))
        copied = F.transform(empty, lambda b: F.shiftleft(b, LOW_BITS).bitwiseOR(F.array_min(F.transform(
            filled, lambda x: F.xxhash64(b, F.shiftright(x, LOW_BITS)).bitwiseAND(~low).bitwiseOR(x.bitwiseAND(low)))).bitwiseAND(low)))
        return F.when(F.size(filled) > 0, F.transform(F.sort_array(F.concat(filled, copied)), lambda x: x.bitwiseAND(low).cast("int")))

    filled = F.transform(smallest, lambda x: F.shiftleft(_bin(x), LOW_BITS).bitwiseOR(x.bitwiseAND(low)))
    return F.coalesce(let(filled, fill), F.array().cast("array<int>"))


def pack_bins(bins: Column) -> Column:
    """The fingerprint as text: two hexadecimal digits per bin."""
    return F.lower(F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1.  Two texts without words are alike, one is unlike any other."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(F.greatest((agree - CHANCE) / (1 - CHANCE), F.lit(0.0))))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value in the document that follows by descending ``doc_id``; after the
    last comes the first.

    Documents are dealt into ranges of ids; each range also gets the first document of the range
    below it, so that one shuffle brings all neighbours together.  Rows without an id come last,
    and rows that share one are ordered by the given columns.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(_NO_ID))
    bounds = docs.select(F.percentile_approx(key, [i / parts for i in range(parts)] or [0.0], 10_000)).first()[0] or []
    edges = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<bigint>")
    placed = docs.withColumn("__key", key).withColumn("__range", F.size(F.filter(edges, lambda e: e <= F.col("__key"))))
    heads = sorted(placed.groupBy("__range").agg(F.max("__key").alias("head")).collect(), reverse=True)
    above = {below.head: upper["__range"] for upper, below in zip(heads, heads[1:] + heads[:1])}
    guest = F.create_map(*(F.lit(v) for pair in above.items() for v in pair))[F.col("__key")] if above else F.lit(None).cast("int")
    seats = F.array_compact(F.array(F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest")),
                                    F.when(guest.isNotNull(), F.struct(guest.alias("range"), F.lit(True).alias("guest")))))
    order = Window.partitionBy("__seat.range").orderBy("__seat.guest", F.desc("__key"), *columns)
    return (placed.withColumn("__seat", F.explode(seats))
            .select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .filter(~F.col("__seat.guest")).drop("__key", "__range", "__seat"))
