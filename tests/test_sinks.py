"""Sinks: read back what was written and compare with the payload; retries must not duplicate."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_root, duck_over
from tidemark.plans import clicks as pc
from tidemark.plans import streams as ps
from tidemark.sinks import writers as w


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_buffered_chunks_delivered_once(spark, small):
    hits = spark.read.parquet(f"{small}/hits.parquet").select("seq", "user_name")
    folder = tempfile.mkdtemp(prefix="tidemark-chunks-")
    for _ in range(2):  # the second run plays a retry of the same batch
        w.deliver_chunks(hits, lambda: w.FileChunkStore(folder), shards=4, size=10)
    files = glob.glob(f"{folder}/*.json")
    delivered = {}
    for fn in files:
        _, shard, chunk = os.path.basename(fn)[:-5].split("-")
        for row in json.load(open(fn)):
            assert row["seq"] not in delivered
            delivered[row["seq"]] = (int(shard), int(chunk))
    plan = {r.seq: (r.shard, r.chunk) for r in pc.buffered_chunks(spark, small).collect()}
    assert delivered == plan
    sizes: dict = {}
    for shard, chunk in plan.values():
        sizes[(shard, chunk)] = sizes.get((shard, chunk), 0) + 1
    for (shard, chunk), n in sizes.items():
        last = max(c for s, c in sizes if s == shard)
        assert n == 10 or (chunk == last and 1 <= n <= 10)


def test_hash_holds_last_url(spark, small):
    hits = spark.read.parquet(f"{small}/hits.parquet")
    folder = tempfile.mkdtemp(prefix="tidemark-kv-")
    w.write_hash(hits, "user_name", "url", "clicks", lambda: w.FileHashStore(folder))
    w.write_hash(hits, "user_name", "url", "clicks", lambda: w.FileHashStore(folder))
    stored = {}
    for fn in glob.glob(f"{folder}/clicks/*"):
        d = json.load(open(fn))
        stored[d["field"]] = d["value"]
    want = {r.user_name: r.url for r in pc.last_url_per_user(spark, small).collect()}
    assert stored == want


def test_documents_indexed_by_id(spark, small):
    hits = spark.read.parquet(f"{small}/hits.parquet")
    folder = tempfile.mkdtemp(prefix="tidemark-docs-")
    docs = w.user_url_documents(hits)
    w.index_documents(docs, "clicks", lambda: w.FileDocumentIndex(folder))
    w.index_documents(docs, "clicks", lambda: w.FileDocumentIndex(folder))
    got = {int(os.path.basename(fn)): json.loads(open(fn).read()) for fn in glob.glob(f"{folder}/clicks/*")}
    want = {r.seq: {r.user_name: r.url} for r in hits.filter("user_name IS NOT NULL").collect()}
    assert got == want


def test_text_files_round_trip(spark, small):
    lines = pc.click_file_lines(spark, small)
    folder = tempfile.mkdtemp(prefix="tidemark-files-") + "/out"
    w.write_text_lines(lines, "line", folder, max_lines_per_file=100)
    back = spark.read.option("lineSep", "\n").text(folder)
    assert sorted(r.value for r in back.collect()) == sorted(r.line for r in lines.collect())
    files = [f for f in glob.glob(f"{folder}/part-*")]
    assert len(files) >= lines.count() // 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivering_jobs_return_what_the_sinks_hold(spark, folder):
    base = os.path.join(data_root(), folder)
    con = duck_over(base)
    assert_matches_sql(ps.click_file_sink(spark, base), con, pc.RENDERED_CLICK_LINES_SQL)
    assert_matches_sql(ps.last_url_kv_sink(spark, base), con, pc.LAST_URL_PER_USER_SQL)
    assert_matches_sql(ps.click_document_sink(spark, base), con, pc.USER_URL_DOCUMENTS_SQL)


def test_second_run_in_the_same_place_adds_nothing(spark, small, tmp_path):
    place = str(tmp_path / "chunks")
    first = sorted(ps.buffered_click_sink(spark, small, place).collect())
    assert first == sorted(ps.buffered_click_sink(spark, small, place).collect())
    rows = {}
    for seq, shard, chunk in first:
        rows.setdefault(shard, []).append(chunk)
    assert len(first) == spark.read.parquet(f"{small}/hits.parquet").count()
    assert all(chunks == [k // 10 for k in range(len(chunks))] for chunks in rows.values())
    docs = sorted(ps.click_document_sink(spark, small, str(tmp_path / "docs")).collect())
    assert docs == sorted(ps.click_document_sink(spark, small, str(tmp_path / "docs")).collect())


def test_chunks_of_a_shard_share_a_file(spark, small, tmp_path):
    ps.buffered_click_sink(spark, small, str(tmp_path / "chunks"), shards=3)
    assert len(glob.glob(f"{tmp_path}/chunks/chunks/*.json")) == 3


def test_fields_of_a_hash_share_files(spark, small, tmp_path):
    users = ps.last_url_kv_sink(spark, small, str(tmp_path / "hash")).count()
    assert len(glob.glob(f"{tmp_path}/hash/store/clicks/*")) < users


def test_failed_task_leaves_no_chunks(spark, tmp_path):
    class Full(w.ChunkSegments):
        def put(self, chunk_id, rows):
            super().put(chunk_id, rows)
            raise OSError("no space")

    with pytest.raises(Exception, match="no space"):
        w.deliver_chunks(spark.range(30).toDF("seq"), lambda: Full(str(tmp_path)), shards=2)
    assert os.listdir(tmp_path) == []


def test_written_lines_are_matched_by_digest(spark, small):
    plan = ps.click_file_sink(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(digest" in plan and "hashpartitioning(line" not in plan
