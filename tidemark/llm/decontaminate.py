"""Passages of a benchmark inside training documents, found by winnowing.

Both sides are cut into words, every ``k`` consecutive words are hashed, and of each run of
``window - k + 1`` such hashes only the smallest is kept.  Two texts that share ``window``
consecutive words share that run, hence its smallest hash, so joining the kept hashes finds every
shared passage with about a third of the hashes.  A hit is then extended: the words around it are
compared with every benchmark window that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower, let, merge_neighbours, whole_text

_PLACE_BITS = 30  # a text of 2 GB, the longest that Spark holds, has no more words
_PLACE = (1 << _PLACE_BITS) - 1
# Separators: every ASCII character that is neither a letter nor a digit.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of the lower-cased text: runs of a-z, 0-9 and non-ASCII characters.  Null has none."""
    return F.filter(F.split(ascii_lower(whole_text(text)), _SEPARATORS), lambda w: w != "")


def winnow(words: Column, k: int, window: int) -> Column:
    """The smallest hash of ``k`` words in each run of ``window - k + 1``, as longs: the hash in the high
    34 bits, the position of its first word (from 1) in the low 30."""
    width = window - k + 1
    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (k - 1)),
        lambda i: F.xxhash64(*(F.get(h, i + (j - 1)) for j in range(k))).bitwiseAND(~_PLACE).bitwiseOR(i.cast("bigint"))))
    smallest = merge_neighbours(hashed, width, lambda a, b: F.least(a, b))
    return F.when(F.size(words) >= window, let(smallest, lambda s: F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1)))))


def _split_place(x: Column) -> tuple[Column, Column]:
    return F.shiftright(x, _PLACE_BITS), x.bitwiseAND(_PLACE).cast("int")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """Every place where a benchmark window occurs: ``doc_id, text_key, n_words, start, stop, item_id``
    (word positions from 1, ``stop`` inclusive).

    A window is ``window`` consecutive words of an item, or the whole item where it has fewer words
    but at least one.  ``text_key`` tells apart rows that share a ``doc_id``.  Every document also
    has one row without a hit, which carries its word count.
    """
    pages = docs.select("doc_id", F.xxhash64(whole_text(F.col("text"))).alias("text_key"), text_words(F.col("text")).alias("words"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("item")).distinct()
    ahead = window - k

    item_hash, item_pos = _split_place(F.col("s"))
    seeds = (items.select("item_id", "item", F.explode(winnow(F.col("item"), k, window)).alias("s"))
             .select("item_id", item_hash.alias("item_hash"), item_pos.alias("item_pos"), F.lit(True).alias("hit"), "item")
             .withColumn("item", F.slice("item", F.greatest(F.col("item_pos") - ahead, F.lit(1)), F.lit(window + ahead)))
             .withColumn("item_pos", F.least("item_pos", F.lit(ahead + 1))))
    page_hash, page_pos = _split_place(F.col("s"))
    found = (pages.select("doc_id", "text_key", F.size("words").alias("n_words"), "words",
                          F.posexplode_outer(winnow(F.col("words"), k, window)).alias("nth", "s"))
             .withColumn("hash", page_hash).withColumn("pos", page_pos)
             # Only the words around a hash go into the join with it.
             .withColumn("words", F.slice("words", F.greatest(F.col("pos") - ahead, F.lit(1)), F.lit(window + ahead)))
             .withColumn("at", F.least("pos", F.lit(ahead + 1)))
             .join(seeds, F.col("hash") == F.col("item_hash"), "left")
             .filter(F.col("hit") | F.coalesce(F.col("nth") == 0, F.lit(True))))
    # Windows that hold the hit start up to window - k words before it, on both sides alike.
    same = F.filter(F.sequence(F.lit(0), F.least(F.col("at") - 1, F.col("item_pos") - 1)), lambda b: (
        (F.col("at") - b + (window - 1) <= F.size("words"))
        & (F.slice("words", F.col("at") - b, window) == F.slice("item", F.col("item_pos") - b, window))))
    start = F.col("pos") - F.col("back")
    long_hits = (found.select("doc_id", "text_key", "n_words", "item_id", "pos", F.explode_outer(F.when(F.col("hit"), same)).alias("back"))
                 .select("doc_id", "text_key", "n_words", start.alias("start"), (start + (window - 1)).alias("stop"),
                         F.when(F.col("back").isNotNull(), F.col("item_id")).alias("item_id")))

    brief = (items.filter(F.size("item").between(1, window - 1))
             .select("item_id", F.size("item").alias("length"), F.xxhash64("item").alias("hash"), F.col("item").alias("whole")))
    lengths = [row.length for row in brief.select("length").distinct().collect()]  # fewer than ``window``
    if not lengths:
        return long_hits
    def runs_of(n: int) -> Column:
        run = lambda i: F.struct(F.lit(n).alias("length"), i.cast("int").alias("start"), F.xxhash64(F.slice("words", i, n)).alias("hash"))
        return F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(1), F.size("words") - (n - 1)), run)).otherwise(F.array())

    runs = F.flatten(F.array(*map(runs_of, sorted(lengths))))
    short_hits = (pages.select("doc_id", "text_key", F.size("words").alias("n_words"), "words", F.explode(runs).alias("r"))
                  .withColumn("words", F.slice("words", F.col("r.start"), F.col("r.length")))
                  .join(brief, (F.col("r.hash") == brief["hash"]) & (F.col("r.length") == brief["length"]))
                  .filter(F.col("words") == F.col("whole"))
                  .select("doc_id", "text_key", "n_words", F.col("r.start").alias("start"),
                          (F.col("r.start") + brief["length"] - 1).alias("stop"), "item_id"))
    return long_hits.union(short_hits)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """``doc_id, text_key, n_words, n_hit, items``: words inside any window that occurs, and the sorted ids
    of the items with such windows.

    One row per document; rows that repeat both ``doc_id`` and text are one.  Null or empty text has
    no words and no hits; an empty benchmark hits nothing.
    """
    key = ["doc_id", "text_key"]
    spans = (benchmark_hits(docs, benchmark, window, k).groupBy(*key, "n_words", "start", "stop")
             .agg(F.collect_set("item_id").alias("items")))
    earlier = Window.partitionBy(*key).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("stop").over(earlier), F.lit(0))
    new = F.greatest(F.col("stop") - F.greatest(F.col("start"), reached + 1) + 1, F.lit(0))
    return (spans.select(*key, "n_words", "items", F.when(F.col("start").isNotNull(), new).otherwise(0).alias("new"))
            .groupBy(*key).agg(F.max("n_words").cast("long").alias("n_words"), F.sum("new").cast("long").alias("n_hit"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
