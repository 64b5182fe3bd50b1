"""Timers against a row-by-row replay; placement and user-function jobs against their promises."""

from __future__ import annotations

import heapq
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tidemark.plans import custom as pu
from tidemark.plans import joins as pj
from tidemark.plans import windows as pw
from tidemark.sources.tables import clicks

FOLDERS = ["sf0.001", "odd"]


def replay_timers(rows, delay):
    """Row-by-row event-time timer service: register, advance the watermark, fire."""
    pending, heap, out, high = set(), [], [], None
    for seq, user, ms in rows:
        t = ms + delay
        if (user, t) not in pending:
            pending.add((user, t))
            heapq.heappush(heap, (t, "" if user is None else "\x01" + user, user))
        high = ms if high is None else max(high, ms)
        wm = high - 1
        while heap and heap[0][0] <= wm:
            t, _, user = heapq.heappop(heap)
            pending.discard((user, t))
            out.append((user, t, seq))
    out.extend((user, t, None) for t, _, user in heap)
    return sorted(out, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2] is not None, r[2] or 0))


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_partition_by_key_keeps_users_together(spark, small):
    df = pu.partition_by_key(spark, small)
    per_user = df.groupBy("user_name").agg(F.countDistinct("partition").alias("p"))
    assert per_user.filter("p > 1").count() == 0
    assert df.count() == df.select("seq").distinct().count() == spark.read.parquet(f"{small}/hits.parquet").count()
    assert df.filter("partition < 0 OR partition > 3").count() == 0


def test_partition_random_is_reproducible(spark, small):
    a = {r.seq: r.partition for r in pu.partition_random(spark, small).collect()}
    b = {r.seq: r.partition for r in pu.partition_random(spark, small).collect()}
    assert a == b and set(a.values()) <= {0, 1, 2, 3} and len(set(a.values())) == 4


@pytest.mark.parametrize("bucket", [None, 50])
def test_partition_even_is_balanced(spark, small, bucket):
    from tidemark.operators import layout
    df = layout.round_robin(spark.read.parquet(f"{small}/hits.parquet").select("seq"), 4, rows_per_bucket=bucket)
    sizes = [r["count"] for r in df.groupBy("partition").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


def test_partition_custom_uses_two_partitions(spark, small):
    df = pu.partition_custom(spark, small)
    assert df.filter(F.col("partition") != F.pmod("src_task", F.lit(2))).count() == 0
    assert {r.partition for r in df.select("partition").distinct().collect()} <= {0, 1}


def test_partitioned_source_emits_each_row_once(spark, small):
    df = pu.partitioned_source(spark, small)
    hits = spark.read.parquet(f"{small}/hits.parquet").select("seq", F.col("src_task").alias("partition"))
    assert sorted(df.collect()) == sorted(hits.collect())


def test_rich_map_tags_task(spark, small):
    df = pu.rich_map(spark, small)
    n = spark.read.parquet(f"{small}/hits.parquet").count()
    assert df.count() == n and df.select("seq").distinct().count() == n
    assert df.filter("task < 0").count() == 0


def test_udaf_equals_builtin_mean(spark, small):
    mine = {(r.user_name, r.window_start): r.avg_ms for r in pu.udaf_aggregate(spark, small).collect()}
    built = {(r.user_name, r.window_start): r.avg_ms for r in pw.window_avg_time(spark, small).collect()}
    assert mine == built


def test_group_apply_equals_grouped_distinct(spark, small):
    from tidemark.operators.windows import window_distinct
    mine = sorted((u is None, u or "", s, e, n) for u, s, e, n in pu.group_apply(spark, small).collect())
    df = clicks(spark, small, "url", "user_name", "event_ms")
    built = sorted((u is None, u or "", s, e, n)
                   for u, s, e, n in window_distinct(df, ["url"], "user_name", 3_600_000, 3_600_000).collect())
    assert mine == built


def test_udf_map_and_flat_map(spark, small):
    pages = {r.url: r.page for r in pu.udf_map(spark, small).collect() if r.url is not None}
    for url, page in pages.items():
        assert page == (url.strip().split("?")[0].lower().rstrip("/") or "/")
    segs = pu.udtf_flat_map(spark, small)
    assert segs.filter("segment = '' OR segment LIKE '%/%'").count() == 0


def test_uv_estimate_within_bounds(spark):
    base = os.path.join(data_root(), "sf0.01")
    est = {r.window_start: r.uv_estimate for r in pw.window_uv_approx(spark, base).collect()}
    exact = {r.window_start: r.users for r in
             pw.windows.window_distinct(clicks(spark, base, "user_name", "event_ms").filter("user_name IS NOT NULL"),
                                        [], "user_name", 3_600_000, 3_600_000).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 100 else 0.05 * n)


def test_cogroup_sizes_match_window_join(spark, small):
    g = pj.window_cogroup(spark, small).filter("user_name IS NOT NULL")
    pairs = g.select(F.sum(F.col("n_left") * F.col("n_right"))).first()[0]
    assert pairs == pj.window_join(spark, small).count()


def replay_clock_timers(rows, delay):
    """Row-by-row processing-time timers: a timer fires at the first later row whose clock reaches it."""
    pending, out = {}, []
    for seq, user, clock in rows:
        for k in [k for k, t in pending.items() if t <= clock]:
            out.append((k[0], k[1], seq))
            del pending[k]
        key = (user, clock + delay)
        if key not in pending:
            pending[key] = clock + delay
    out.extend((u, t, None) for (u, t) in pending)
    return sorted(out, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2] is not None, r[2] or 0))


def _clock_rows():
    import random
    rnd = random.Random(11)
    rows, clock = [], 0
    for seq in range(1, 400):
        clock += rnd.choice([0, 1, 3, 7, 40])
        c = clock - rnd.choice([0, 0, 0, 25, 60]) if seq % 9 == 0 else clock  # the clock jumps back now and then
        rows.append((seq * 10, rnd.choice(["a", "b", "c", None]), c))
    return rows


def test_accumulators_are_passed_on_in_small_numbers(spark, monkeypatch):
    from tidemark.operators import udfs
    monkeypatch.setattr(udfs, "_HELD_GROUPS", 3)
    rows = [(None if i % 7 == 0 else f"u{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "user_name string, event_ms long").repartition(5)
    got = udfs.aggregate_groups(df, ["user_name"], pu.MeanTime(), "user_name string, clicks long, avg_ms long").collect()
    times = {u: [t for v, t in rows if v == u] for u, _ in rows}
    assert sorted(map(tuple, got), key=str) == sorted(((u, len(t), sum(t) // len(t)) for u, t in times.items()), key=str)


def test_groups_go_on_over_batches_and_give_single_rows(spark):
    from tidemark.operators import udfs
    rows = [(None if i % 5 == 0 else i % 5, i) for i in range(25_000)]
    df = spark.createDataFrame(rows, "k int, v long")
    total = lambda g: {"k": g["k"].iat[0], "rows": len(g), "total": int(g["v"].sum())}
    got = udfs.apply_groups(df, ["k"], total, "k int, rows long, total long", partitions=1).collect()
    want = {k: [v for own, v in rows if own == k] for k in (None, 1, 2, 3, 4)}
    assert {r.k: (r.rows, r.total) for r in got} == {k: (len(v), sum(v)) for k, v in want.items()}
    assert len(got) == 5
