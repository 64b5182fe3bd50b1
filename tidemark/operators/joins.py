"""Stream-style joins expressed as batch DataFrame joins.

* window join / co-group / outer join: both sides get their tumbling window's
  start, and (key, window) becomes the equi-join key, so a hot key is split by
  time and a shuffle partition never holds more than one key's window.
* interval join: the time range ``[l + lo, l + hi]`` is turned into an
  equi-join on (key, time bucket) with buckets of width ``hi - lo``; a left row
  is repeated for the one or two buckets its range touches, the right side is
  not repeated, and the exact range is a post-filter.  Work per key is bounded
  by the rows in neighbouring buckets, not by the key's whole history.
* enrichment: the small side is broadcast only after its row count has been
  checked against a bound; beyond it the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import floor_div, ms_to_ts, window_floor

# Largest dimension (in rows) that enrichment ships whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def enrich(events: DataFrame, dim: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join ``dim`` (one row per ``key``) onto ``events``; no event is dropped or repeated.

    The dimension is broadcast when it has at most ``max_broadcast_rows`` rows
    (checked with a count); otherwise a shuffle join is planned and AQE may
    still broadcast it or split skewed partitions at run time.
    """
    small = dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    right = F.broadcast(dim) if small else dim
    return events.join(right, on=key, how="left")


def window_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                size: int, how: str = "inner") -> DataFrame:
    """Pairs of rows with equal ``key`` in the same tumbling window of ``size`` ms.

    Adds ``_w`` (window start, epoch ms) to both sides; the result has the
    left and right columns, the key once and ``_w``.
    """
    lw = left.withColumn("_w", window_floor(F.col(left_ms), size))
    rw = right.withColumn("_w", window_floor(F.col(right_ms), size))
    if how == "right":
        # An unpaired right row keeps its own key and window.
        lw = lw.withColumnRenamed(key, "_lkey").withColumnRenamed("_w", "_lw")
        j = lw.join(rw, (F.col("_lkey") == F.col(key)) & (F.col("_lw") == F.col("_w")), "right")
        return j.drop("_lkey", "_lw")
    return lw.join(rw, on=[key, "_w"], how=how)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                  lo: int, hi: int) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ms + lo <= right_ms <= left_ms + hi`` (both ends included)."""
    width = max(1, hi - lo)
    lb = left.withColumn("_b", F.explode(F.sequence(floor_div(F.col(left_ms) + F.lit(lo), width),
                                                    floor_div(F.col(left_ms) + F.lit(hi), width))))
    rb = right.withColumn("_b", floor_div(F.col(right_ms), width))
    j = lb.join(rb, on=[key, "_b"], how="inner")
    cond = F.col(right_ms).between(F.col(left_ms) + F.lit(lo), F.col(left_ms) + F.lit(hi))
    return j.filter(cond).drop("_b")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                   left_id: str, right_id: str, size: int) -> DataFrame:
    """Per key and tumbling window, the sorted ids on each side (either may be empty)."""
    tagged = (left.select(key, F.col(left_ms).alias("_ms"), F.col(left_id).alias("_l"),
                          F.lit(None).cast("long").alias("_r"))
              .unionByName(right.select(key, F.col(right_ms).alias("_ms"), F.lit(None).cast("long").alias("_l"),
                                        F.col(right_id).alias("_r"))))
    g = tagged.withColumn("_w", window_floor(F.col("_ms"), size)).groupBy(key, "_w").agg(
        F.array_sort(F.collect_list("_l")).alias("left_ids"),
        F.array_sort(F.collect_list("_r")).alias("right_seqs"))
    return g.select(key, ms_to_ts(F.col("_w")).alias("window_start"), "left_ids", "right_seqs",
                    F.size("left_ids").cast("long").alias("n_left"),
                    F.size("right_seqs").cast("long").alias("n_right"))


def latest_per_key(df: DataFrame, key: str, ms: str) -> DataFrame:
    """One row per non-null key holding its largest ``ms`` (a later record overwrites)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(ms).alias(ms))


def reconcile(app: DataFrame, provider: DataFrame, key: str = "order_id", app_ms: str = "pay_ms",
              provider_ms: str = "pay_ms", app_wait: int = 5000, provider_wait: int = 0) -> DataFrame:
    """Match two payment feeds by id.

    Matched when ``a - provider_wait <= p <= a + app_wait``; otherwise each side
    present yields its own missing-partner row.  Output: order_id, outcome,
    app_ms, provider_ms.
    """
    a = latest_per_key(app.select(key, F.col(app_ms).alias("_a")), key, "_a")
    p = latest_per_key(provider.select(key, F.col(provider_ms).alias("_p")), key, "_p")
    j = a.join(p, on=key, how="full")
    matched = (F.col("_a").isNotNull() & F.col("_p").isNotNull()
               & F.col("_p").between(F.col("_a") - F.lit(provider_wait), F.col("_a") + F.lit(app_wait)))
    rows = F.when(matched, F.array(F.struct(F.lit("matched").alias("outcome"), F.col("_a").alias("app_ms"),
                                            F.col("_p").alias("provider_ms")))).otherwise(
        F.array_compact(F.array(
            F.when(F.col("_a").isNotNull(), F.struct(F.lit("provider_missing").alias("outcome"),
                                                     F.col("_a").alias("app_ms"),
                                                     F.lit(None).cast("long").alias("provider_ms"))),
            F.when(F.col("_p").isNotNull(), F.struct(F.lit("app_missing").alias("outcome"),
                                                     F.lit(None).cast("long").alias("app_ms"),
                                                     F.col("_p").alias("provider_ms"))))))
    return j.select(key, F.explode(rows).alias("_o")).select(key, "_o.outcome", "_o.app_ms", "_o.provider_ms")


def all_pairs(left: DataFrame, right: DataFrame, key: str, spread: str, pairs_per_task: int = 1 << 24) -> DataFrame:
    """Inner join on ``key`` in which a key with many pairs is worked on by many tasks.

    The pairs of each key are counted first.  Where they exceed ``pairs_per_task``, the right rows are dealt
    over parts by a hash of ``spread`` and the left rows go to every part.
    """
    sizes = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l")).join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_r")), key)
    parts = F.ceil(F.col("_l") * F.col("_r") / F.lit(pairs_per_task)).cast("int")
    busy = F.broadcast(sizes.select(key, parts.alias("_parts")).filter("_parts > 1"))  # few: each has that many pairs
    number = F.coalesce("_parts", F.lit(1))
    dealt = right.join(busy, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), number).cast("int")).drop("_parts")
    copied = left.join(busy, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), number - 1))).drop("_parts")
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, since small rows with many pairs must not be merged into one task
    return copied.repartition(tasks, key, "_part").join(dealt.repartition(tasks, key, "_part"), [key, "_part"]).drop("_part")
