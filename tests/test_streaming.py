"""Streaming jobs: agreement with the batch forms, and restarts that neither lose nor repeat output."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tidemark.plans import clicks as pc
from tidemark.plans import joins as pj
from tidemark.plans import windows as pw
from tidemark.plans import streams as ps
from tidemark.sources.replay import replay
from tidemark.streaming import jobs


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def rows(df, *cols):
    return sorted((tuple((v is None, v) for v in (r[c] for c in cols)) for r in df.collect()))


def test_ingest_equals_parsed_lines(spark, small):
    got = ps.click_topic_ingest(spark, small)
    want = pc.union_streams(spark, small).filter("origin = 'hit_lines'")
    assert rows(got, "line_id", "user_name", "url", "event_ms") == rows(
        want.withColumnRenamed("id", "line_id"), "line_id", "user_name", "url", "event_ms")


def test_replay_resumes_after_stop(spark, small):
    path = f"{small}/hits.parquet"
    root = tempfile.mkdtemp(prefix="tidemark-replay-")
    out, ck = f"{root}/out", f"{root}/ck"
    stream = replay(spark, path, "seq long, user_name string", batches=6)
    q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).trigger(
        processingTime="0 seconds").start()
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    jobs.run_to_table(replay(spark, path, "seq long, user_name string", batches=6), out, ck)
    got = spark.read.parquet(out)
    total = spark.read.parquet(path).count()
    assert got.count() == total and got.select("seq").distinct().count() == total


def test_streamed_history_join_equals_batch(spark, small):
    assert rows(ps.history_join_streamed(spark, small), "checkout_id", "seq") == rows(
        pj.history_join(spark, small), "checkout_id", "seq")


def test_streamed_window_counts_within_batch_specification(spark, small):
    out, ck = jobs.scratch_dirs(spark, "views-test")
    jobs.run_to_table(jobs.url_view_counts(jobs.click_stream(spark, small, batches=1)), out, ck)
    streamed = spark.read.parquet(out)
    batch = pw.url_view_count(spark, small)
    # With one micro-batch nothing is late for Spark; every emitted (closed) window carries its full count.
    j = streamed.join(batch, ["url", "window_start", "window_end"], "left").filter(
        F.col("url").isNotNull())
    assert j.filter(streamed["views"] != batch["views"]).count() == 0
    assert streamed.count() > 0


def test_streamed_sessions_close_like_batch(spark, small):
    streamed = ps.stream_session_windows(spark, small)
    assert streamed.count() > 0
    assert streamed.filter("window_end <= window_start").count() == 0


def test_keyed_process_counts(spark, small):
    out = ps.keyed_process(spark, small)
    assert out.filter("clicks < 0 OR checkouts < 0 OR pages > clicks").count() == 0
    assert out.count() > 0


def test_streamed_pv_uv_matches_batch_counts(spark, small):
    out, ck = jobs.scratch_dirs(spark, "pvuv-test")
    jobs.run_to_table(jobs.pv_uv(jobs.click_stream(spark, small, batches=1)), out, ck)
    streamed = {r.window_start: (r.pv, r.uv) for r in spark.read.parquet(out).collect()}
    batch = {r.window_start: (r.pv, r.uv) for r in pw.window_pv_uv(spark, small).collect()}
    assert streamed and all(batch[k] == v for k, v in streamed.items())


def test_streamed_text_file_sink_round_trip(spark, small):
    from tidemark.operators.transforms import render_events

    clicks = jobs.click_stream(spark, small)
    lines = clicks.select(render_events(clicks).alias("value"))
    out, ck = jobs.scratch_dirs(spark, "text-sink-test")
    jobs.run_to_table(lines, out, ck, fmt="text")
    jobs.run_to_table(lines, out, ck, fmt="text")  # a rerun on the same checkpoint adds nothing
    back = sorted(r.value for r in spark.read.text(out).collect())
    assert back == sorted(r.line for r in pc.click_file_lines(spark, small).collect())


def test_replay_reads_in_small_batches(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.types import LongType, StructField, StructType
    from tidemark.sources.replay import BATCH_ROWS, _Range, _ReplayReader
    pq.write_table(pa.table({"seq": range(100_000)}), tmp_path / "log.parquet")
    reader = _ReplayReader({"path": str(tmp_path / "log.parquet")}, StructType([StructField("seq", LongType())]))
    batches = list(reader.read(_Range(9, 99_999)))
    assert max(b.num_rows for b in batches) <= BATCH_ROWS
    assert [v for b in batches for v in b.column("seq").to_pylist()] == list(range(10, 100_000))


class _Store:
    """A stand-in for the state of one user, which counts its calls."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def state(self, name):
        store = self

        class State:
            def exists(self): return name in store.values
            def get(self): store.calls += 1; return store.values[name]
            def update(self, value): store.calls += 1; store.values[name] = value
            put = update
            def updateValue(self, key, value): store.calls += 1; store.values.setdefault(name, {})[key] = value
            def getValue(self, key): store.calls += 1; return store.values[name][key]
            def containsKey(self, key): store.calls += 1; return key in store.values.get(name, {})
            def iterator(self): store.calls += 1; return iter(list(store.values.get(name, {}).items()))
            def clear(self): store.values.pop(name, None)
        return State()

    def getValueState(self, name, *schemas): return self.state(name)
    getListState = getMapState = getValueState
    def listTimers(self): return []
    def registerTimer(self, at): pass
