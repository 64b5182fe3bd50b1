"""Streaming jobs over the stored tables, each run to the end of its replayed input.

Every job reads its tables as streams (in arrival order), writes through a
checkpoint under the shared checkpoint folder, and returns the written table
read back as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import format_event
from tidemark.operators.ranking import top_n_per_group
from tidemark.operators.windows import WSTART, window_bounds
from tidemark.plans.clicks import click_file_lines, routed
from tidemark.sinks import writers
from tidemark.sources.lines import rejected_lines
from tidemark.streaming import jobs, steps
from tidemark.streaming.ledger import run_steps

DAY = 86_400_000


def _clicks(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    return jobs.click_stream(spark, base, batches)


def stream_window_join(spark: SparkSession, base: str) -> DataFrame:
    """Checkouts joined to clicks per user and tumbling 5 s window, each side watermarked."""
    out, ck = jobs.scratch_dirs(spark, "window-join")
    jobs.run_to_table(jobs.window_join(jobs.checkout_stream(spark, base), _clicks(spark, base)), out, ck)
    return spark.read.parquet(out)


def stream_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Checkouts joined to the user's clicks from 5 s before to 10 s after, both inputs watermarked."""
    out, ck = jobs.scratch_dirs(spark, "interval-join")
    jobs.run_to_table(jobs.interval_join(jobs.checkout_stream(spark, base), _clicks(spark, base)), out, ck)
    return spark.read.parquet(out)


def stream_session_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per-user 2 s gap sessions under a zero-delay watermark (late clicks merge or drop)."""
    out, ck = jobs.scratch_dirs(spark, "sessions")
    jobs.run_to_table(jobs.sessions(_clicks(spark, base)), out, ck)
    return spark.read.parquet(out)


def click_topic_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The raw click topic parsed into an events table (bad lines quarantined), resumable from a checkpoint."""
    out, ck = jobs.scratch_dirs(spark, "ingest")
    jobs.run_to_table(jobs.line_stream(spark, base), out, ck,
                      batch_fn=jobs.ingest_writer(f"{out}/events", f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/events").select("line_id", "user_name", "url", "event_ms", "ts")


def _place(spark: SparkSession, name: str) -> str:
    return jobs.scratch_dirs(spark, name)[0]


def late_url_counts(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """From raw lines: views per URL and 10 s window, and an update for each click that comes up to a minute late.

    Clicks that come later still and lines that cannot be parsed have outputs of their own in ``place``.
    """
    ledger = run_steps(jobs.line_stream(spark, base, batches), place or _place(spark, "late-counts"), steps.late_counts(), steps.late_counts_start(spark), ended=True)
    return ledger.output("firings").drop("batch")


def payment_reconcile(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """Both payment feeds matched by order id: an outcome per order once the wait for its partner has passed."""
    ledger = run_steps(jobs.payment_stream(spark, base, batches), place or _place(spark, "reconcile"), steps.reconciliation(), steps.reconciliation_start(spark), ended=True)
    return steps.latest_outcomes(ledger.output("outcomes"))


def split_stream(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """Clicks routed to an output each: ``probe`` (the monitor), ``checkout`` (checkout pages, without time), ``main``.

    Returns what the three outputs hold, with the name of each as ``route``.
    """
    names, columns = ("probe", "checkout", "main"), ["seq", "user_name", "url", "event_ms"]
    routes = lambda rows: {name: routed(rows).filter(F.col("route") == name).select(*columns) for name in names}
    hits = jobs.replay(spark, f"{base.rstrip('/')}/hits.parquet", jobs.HITS_SCHEMA, "seq", batches=batches)
    ledger = run_steps(hits, place or _place(spark, "split"), steps.several_outputs(routes), steps.Carried({}), ended=True)
    outputs = [ledger.output(name).select("seq", F.lit(name).alias("route"), *columns[1:]) for name in names]
    return outputs[0].unionByName(outputs[1]).unionByName(outputs[2])


def click_etl(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """Raw click lines rendered as event messages; lines that cannot be parsed go to a quarantine output."""
    outputs = lambda rows: {"messages": jobs.rendered_messages(rows), "quarantine": rejected_lines(rows)}
    ledger = run_steps(jobs.line_stream(spark, base, batches), place or _place(spark, "etl"), steps.several_outputs(outputs), steps.Carried({}), ended=True)
    return ledger.output("messages").drop("batch")


def _deliver(spark: SparkSession, base: str, place: str, batches: int, write) -> None:
    """Give all clicks to ``write(rows, batch)``, which must be repeatable; a later call with the same ``place`` resumes."""
    hits = jobs.replay(spark, f"{base.rstrip('/')}/hits.parquet", jobs.HITS_SCHEMA, "seq", batches=batches)
    jobs.run_to_table(hits, "", f"{place}/offsets", batch_fn=write)


def _shared_folder(place: str) -> str:
    """``place`` as the file-backed clients take it."""
    return place.removeprefix("file://").removeprefix("file:")


def click_file_sink(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """Every timed click as a rendered line in rolling text files; returns the clicks whose lines the files hold."""
    place = place or _place(spark, "lines")
    jobs.run_to_table(_clicks(spark, base, batches).select(format_event("user_name", "url", "event_ms").alias("value")), f"{place}/lines", f"{place}/offsets", fmt="text")
    # Lines are matched by digests, so that their texts move once; equal lines are told apart by their number.
    digest = F.unhex(F.md5(F.encode("line", "UTF-8"))).alias("digest")
    written = spark.read.text(f"{place}/lines", lineSep="\n").withColumnRenamed("value", "line").groupBy(digest).agg(F.count(F.lit(1)).alias("copies"))
    numbered = click_file_lines(spark, base).select("seq", "line", digest).withColumn("nth", F.row_number().over(Window.partitionBy("digest").orderBy("seq")))
    return numbered.join(written, "digest").filter("nth <= copies").select("seq", "line")


def last_url_kv_sink(spark: SparkSession, base: str, place: str | None = None, batches: int = 4, client: Callable[[], object] | None = None) -> DataFrame:
    """The last URL of each user as a field of one hash, returned as the store holds it.

    ``client`` makes a key-value client; by default the store is a folder.
    """
    place = place or _place(spark, "hash")
    folder = f"{_shared_folder(place)}/store"
    _deliver(spark, base, place, batches, lambda rows, batch: writers.write_hash(rows, "user_name", "url", "clicks", client or (lambda: writers.HashSegments(folder, batch))))
    return writers.stored_hash(spark, f"{place}/store", "clicks").select(F.col("field").alias("user_name"), F.col("value").alias("url"))


def click_document_sink(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """A JSON document ``{user: url}`` per click in a search index kept in a folder, returned as the index holds them."""
    place = place or _place(spark, "documents")
    folder = f"{_shared_folder(place)}/index"
    _deliver(spark, base, place, batches, lambda rows, _: writers.index_documents(writers.user_url_documents(rows), "clicks", lambda: writers.DocumentSegments(folder), 5_000))
    return writers.stored_documents(spark, f"{place}/index", "clicks")


def buffered_click_sink(spark: SparkSession, base: str, place: str | None = None, shards: int = 4, size: int = 10) -> DataFrame:
    """Clicks delivered in chunks of ``size`` per shard; returns the shard and chunk in which the store holds each click.

    All clicks are one micro-batch, since the end of a micro-batch flushes chunks that are not full.
    """
    place = place or _place(spark, "chunks")
    folder = f"{_shared_folder(place)}/chunks"
    _deliver(spark, base, place, 1, lambda rows, batch: writers.deliver_chunks(rows.select("seq"), lambda: writers.ChunkSegments(folder), shards, size, batch_id=batch))
    return writers.stored_chunks(spark, f"{place}/chunks", "seq long").select("row.seq", "shard", "chunk")


def _windows(spark: SparkSession, base: str, name: str, place: str | None, batches: int, key: str, slide: int, finish, lateness: int = 0) -> DataFrame:
    step = steps.window_counts(key, 10_000, slide, finish, lateness)
    ledger = run_steps(jobs.click_stream(spark, base, batches), place or _place(spark, name), step, steps.window_counts_start(spark, key), ended=True)
    return ledger.output("windows").drop("batch")


def url_top_n_streamed(spark: SparkSession, base: str, place: str | None = None, batches: int = 4, n: int = 2, lateness: int = DAY) -> DataFrame:
    """The top URLs of each sliding 10 s window, given out once, when no click up to a day late can change it."""
    finish = lambda w: top_n_per_group(w, [WSTART], "url", "n", n).select(*window_bounds(10_000), F.col("rank").cast("int").alias("rank"), "url", F.col("n").alias("views"))
    return _windows(spark, base, "top-n", place, batches, "url", 5_000, finish, lateness)


def stream_url_view_count(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """Views per URL and sliding 10 s window; a click does not count in windows that closed before it came."""
    finish = lambda w: w.select("url", *window_bounds(10_000), F.col("n").alias("views"))
    return _windows(spark, base, "url-views", place, batches, "url", 5_000, finish)


def stream_window_pv_uv(spark: SparkSession, base: str, place: str | None = None, batches: int = 4) -> DataFrame:
    """Page views and visitors per sliding 10 s window; a click does not count in windows that closed before it came."""
    finish = lambda w: (w.groupBy(WSTART).agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"))
                        .select(*window_bounds(10_000), "pv", "uv", (F.col("pv") / F.col("uv")).alias("pv_per_uv")))
    return _windows(spark, base, "pv-uv", place, batches, "user_name", 2_000, finish)


def history_join_streamed(spark: SparkSession, base: str) -> DataFrame:
    """Checkouts and clicks joined by user as two streams; every pair appears once."""
    out, ck = jobs.scratch_dirs(spark, "history")
    hits = jobs.replay(spark, f"{base.rstrip('/')}/hits.parquet", jobs.HITS_SCHEMA, "seq")
    jobs.run_to_table(jobs.history_join(jobs.checkout_stream(spark, base), hits), out, ck)
    return spark.read.parquet(out)


def click_etl_streamed(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines parsed and rendered, published as messages to an output topic folder."""
    out, ck = jobs.scratch_dirs(spark, "etl")
    jobs.run_to_table(jobs.rendered_messages(jobs.line_stream(spark, base)), out, ck, fmt="json")
    return spark.read.schema("line_id long, value string").json(out).select("line_id", F.col("value"))


# Expected result (DuckDB): the events table holds exactly the accepted lines.
def _accepted_lines_sql() -> str:
    from tidemark.plans.clicks import _PARSED_LINES_SQL

    return (f"SELECT line_id, user_name, url, event_ms, make_timestamp(event_ms * 1000) AS ts "
            f"FROM ({_PARSED_LINES_SQL}) WHERE ok")


ACCEPTED_CLICK_EVENTS_SQL = _accepted_lines_sql()


def keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """Per user, a summary each time the user goes quiet for 10 s of event time, from keyed state and timers."""
    from tidemark.streaming.keyed import connected_activity

    out, ck = jobs.scratch_dirs(spark, "keyed")
    jobs.run_to_table(connected_activity(_clicks(spark, base), jobs.checkout_stream(spark, base)), out, ck)
    return spark.read.parquet(out)
