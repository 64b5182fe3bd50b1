"""Structured Streaming forms of the click jobs.

Inputs are streaming DataFrames (a live source, or ``tidemark.sources.replay``
over a stored log); each job declares event time with ``withWatermark`` and
lets Spark keep and evict state.  ``run_to_table`` drives a query to the end of
its available input and writes through a checkpoint, so a stopped job resumes
without losing or repeating output.

Spark's watermark is ``max(event time) - delay`` and moves once per
micro-batch, so which late rows are dropped depends on batching; the batch
jobs in ``tidemark.plans`` give the per-row specification.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import format_event, ms_to_ts
from tidemark.operators import ranking
from tidemark.sources import lines
from tidemark.sources.replay import replay
from tidemark.sources.tables import APP_PAYMENTS, CHECKOUTS, HIT_LINES, HITS, PROVIDER_PAYMENTS, table_path
from tidemark.session import checkpoint_root

HITS_SCHEMA = "seq long, user_name string, url string, event_ms long, src_task int, arrived_at timestamp"
CHECKOUTS_SCHEMA = "checkout_id long, user_name string, checkout_ms long"
LINES_SCHEMA = "line_id long, topic_part int, value string, read_at timestamp"


# ---------------------------------------------------------------- inputs

def click_stream(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Timed clicks replayed in seq order, with ``ts`` (event time as a timestamp)."""
    s = replay(spark, table_path(base, HITS), HITS_SCHEMA, "seq", batches=batches)
    return s.filter(F.col("event_ms").isNotNull()).withColumn("ts", ms_to_ts(F.col("event_ms")))


def checkout_stream(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Checkouts replayed in checkout_id order (ids rise with time), with ``ts``."""
    s = replay(spark, table_path(base, CHECKOUTS), CHECKOUTS_SCHEMA, "checkout_id", batches=batches)
    return s.withColumn("ts", ms_to_ts(F.col("checkout_ms")))


def line_stream(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Raw click lines replayed in line_id order, as a message topic would deliver them."""
    return replay(spark, table_path(base, HIT_LINES), LINES_SCHEMA, "line_id", batches=batches)


def payment_stream(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Both payment feeds replayed by payment time, as ``side`` (app or provider), ``order_id``, ``pay_ms``."""
    feeds = [replay(spark, table_path(base, table), "order_id string, pay_ms long", "pay_ms", batches=batches).select(F.lit(side).alias("side"), "order_id", "pay_ms")
             for side, table in (("app", APP_PAYMENTS), ("provider", PROVIDER_PAYMENTS))]
    return feeds[0].unionByName(feeds[1])


# ---------------------------------------------------------------- running a query

def run_to_table(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                 batch_fn=None, fmt: str = "parquet", state_partitions: int | None = None) -> None:
    """Run a streaming query until its input is drained, then stop it.

    Without ``batch_fn`` the rows go to a file sink (exactly-once through its
    commit log).  With it, ``batch_fn(batch_df, batch_id)`` writes each
    micro-batch and must be idempotent in ``batch_id``.  A new query's state is
    split into ``state_partitions`` parts (default: two per core); the number is
    kept in the checkpoint, so a restarted query keeps its own.
    """
    spark = df.sparkSession
    parts = state_partitions or 2 * spark.sparkContext.defaultParallelism
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if batch_fn is None:
        w = w.format(fmt).option("path", path)
    else:
        w = w.foreachBatch(batch_fn)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        q = w.trigger(processingTime="0 seconds").start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def overwrite_batch(path: str, fmt: str = "parquet"):
    """A foreachBatch writer that replaces ``path/batch=<id>``, so a replayed batch overwrites itself."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")
    return write


def scratch_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) pair under the shared checkpoint folder."""
    root = os.path.join(checkpoint_root(spark), "tidemark-streams", f"{name}-{uuid.uuid4().hex[:12]}")
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


# ---------------------------------------------------------------- windowed aggregations

def _bounds(window: Column) -> list[Column]:
    return [window.start.alias("window_start"), window.end.alias("window_end")]


def url_view_counts(clicks: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                    delay: str = "0 seconds") -> DataFrame:
    """Per-URL views per sliding window; each window is emitted once, when the watermark closes it."""
    g = clicks.withWatermark("ts", delay).groupBy(F.window("ts", size, slide).alias("w"), "url").agg(
        F.count(F.lit(1)).alias("views"))
    return g.select("url", *_bounds(F.col("w")), "views")


def pv_uv(clicks: DataFrame, size: str = "10 seconds", slide: str = "2 seconds",
          delay: str = "0 seconds") -> DataFrame:
    """Page views, distinct users (null counts as one) and their ratio per sliding window.

    Streaming rejects ``count(DISTINCT ...)``; the visitor set per window is
    kept as a set in state instead, bounded by the users active in a window.
    """
    g = clicks.withWatermark("ts", delay).groupBy(F.window("ts", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("pv"),
        (F.size(F.collect_set("user_name"))
         + F.max(F.col("user_name").isNull().cast("int"))).cast("long").alias("uv"))
    return g.select(*_bounds(F.col("w")), "pv", "uv", (F.col("pv") / F.col("uv")).alias("pv_per_uv"))


def sessions(clicks: DataFrame, gap: str = "2 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per-user gap sessions; late clicks merge into open sessions or are dropped."""
    g = clicks.withWatermark("ts", delay).groupBy(F.session_window("ts", gap).alias("w"), "user_name").agg(
        F.count(F.lit(1)).alias("events"))
    return g.select("user_name", *_bounds(F.col("w")), "events")


def top_n_writer(path: str, n: int = 2):
    """foreachBatch writer ranking each batch of closed windows' URL counts (append mode emits a window once)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = ranking.top_n_per_group(batch, ["window_start", "window_end"], "url", "views", n)
        ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "views").write.mode(
            "overwrite").parquet(f"{path}/batch={batch_id}")
    return write


# ---------------------------------------------------------------- joins

def window_join(checkouts: DataFrame, clicks: DataFrame, size: str = "5 seconds",
                left_delay: str = "5 seconds", right_delay: str = "5 seconds") -> DataFrame:
    """Stream-stream inner join of checkouts and clicks per user and tumbling window."""
    left = checkouts.withWatermark("ts", left_delay).select(
        "checkout_id", "user_name", "checkout_ms", F.window("ts", size).alias("w"), F.col("ts").alias("lts"))
    right = clicks.withWatermark("ts", right_delay).select(
        "seq", F.col("user_name").alias("r_user"), "event_ms", F.window("ts", size).alias("rw"),
        F.col("ts").alias("rts"))
    j = left.join(right, (F.col("user_name") == F.col("r_user")) & (F.col("w") == F.col("rw")))
    return j.select("checkout_id", "seq", "user_name", F.col("w.start").alias("window_start"),
                    "checkout_ms", "event_ms")


def interval_join(checkouts: DataFrame, clicks: DataFrame, before: str = "5 seconds", after: str = "10 seconds",
                  left_delay: str = "10 seconds", right_delay: str = "10 seconds") -> DataFrame:
    """Stream-stream interval join: clicks of the user from ``before`` before to ``after`` after each checkout."""
    left = checkouts.withWatermark("ts", left_delay).select("checkout_id", "user_name", "checkout_ms",
                                                            F.col("ts").alias("lts"))
    right = clicks.withWatermark("ts", right_delay).select("seq", F.col("user_name").alias("r_user"), "event_ms",
                                                           F.col("ts").alias("rts"))
    cond = ((F.col("user_name") == F.col("r_user"))
            & (F.col("rts") >= F.col("lts") - F.expr(f"INTERVAL {before}"))
            & (F.col("rts") <= F.col("lts") + F.expr(f"INTERVAL {after}")))
    return left.join(right, cond).select("checkout_id", "seq", "user_name", "checkout_ms", "event_ms")


def history_join(checkouts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Stream-stream inner join on user with no time bound: every pair meets once; state never expires."""
    right = clicks.select("seq", F.col("user_name").alias("r_user"))
    return checkouts.join(right, F.col("user_name") == F.col("r_user")).select("checkout_id", "seq", "user_name")


# ---------------------------------------------------------------- ingest and ETL

def ingest_writer(events_path: str, quarantine_path: str):
    """foreachBatch writer: accepted lines to the events table, rejected lines to quarantine.

    Each batch overwrites its own ``batch=<id>`` folder in both tables, so a
    batch replayed after a failure replaces, never duplicates, its output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = lines.parse_lines(batch).persist()
        try:
            parsed.filter("ok").select("line_id", "user_name", "url", "event_ms",
                                       ms_to_ts(F.col("event_ms")).alias("ts")).write.mode("overwrite").parquet(
                f"{events_path}/batch={batch_id}")
            parsed.filter("NOT ok").select("line_id", "value").write.mode("overwrite").parquet(
                f"{quarantine_path}/batch={batch_id}")
        finally:
            parsed.unpersist()
    return write


def rendered_messages(raw: DataFrame) -> DataFrame:
    """Accepted raw lines rendered as event strings, as (line_id, value) messages for an output topic."""
    ev = lines.accepted_events(raw)
    return ev.select("line_id", format_event(F.col("user_name"), F.col("url"), F.col("event_ms")).alias("value"))


def to_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish ``value`` (keyed by line_id) to a Kafka topic; needs the Kafka connector on the classpath."""
    out = messages.select(F.col("line_id").cast("string").alias("key"), "value")
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def from_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Raw lines from a Kafka topic as (line_id, value); offsets live in the query checkpoint.

    Offsets repeat in every partition, so ``line_id`` holds the partition above 48 bits of offset.
    """
    k = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
         .option("startingOffsets", starting).load())
    return k.select(F.shiftleft(F.col("partition").cast("bigint"), 48).bitwiseOR(F.col("offset")).alias("line_id"), F.col("value").cast("string").alias("value"))
