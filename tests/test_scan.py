"""Bucketed running scans must equal a brute-force replay, whatever the bucket size.

Rows are made up for the test: a hot key holding most rows, a null key, gaps
in the order column, null values and repeated values.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running


def _rows(n=300, seed=3):
    rnd = random.Random(seed)
    seqs = sorted(rnd.sample(range(0, n * 7), n))
    out = []
    for s in seqs:
        k = rnd.choice(["hot"] * 6 + ["a", "b", None])
        v = rnd.choice([None, 1, 5, 5, 9, -3, rnd.randint(-50, 50)])
        out.append((s, k, v))
    return out


def _brute(rows, keyed, kind, inclusive):
    seen: dict = {}
    res = {}
    for s, k, v in rows:
        g = k if keyed else 0
        prior = seen.setdefault(g, [])
        frame = prior + [(s, v)] if inclusive else list(prior)
        vals = [x for _, x in frame]
        nn = [x for x in vals if x is not None]
        if kind == "max":
            res[s] = max(nn) if nn else None
        elif kind == "min":
            res[s] = min(nn) if nn else None
        elif kind == "sum":
            res[s] = sum(nn) if nn else None
        elif kind == "count":
            res[s] = len(nn)
        elif kind == "first":
            res[s] = vals[0] if vals else None
        elif kind == "prev":
            res[s] = prior[-1][1] if prior else None
        elif kind == "collect":
            res[s] = nn
        prior.append((s, v))
    return res


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.mark.parametrize("bucket", [1, 7, 50, 10_000])
@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("kind,inclusive", [
    ("max", True), ("max", False), ("min", True), ("sum", True), ("sum", False), ("count", True),
    ("count", False), ("first", True), ("first", False), ("prev", False), ("collect", True)])
def test_running_matches_replay(spark, rows, bucket, keyed, kind, inclusive):
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = running(df, ["k"] if keyed else [], "seq", [Agg("r", kind, F.col("v"), inclusive)],
                  rows_per_bucket=bucket)
    got = {r.seq: r.r for r in out.select("seq", "r").collect()}
    assert got == _brute(rows, keyed, kind, inclusive)


def test_composite_order_and_struct_values(spark):
    # Two order columns; many rows share the first one.
    data = [(i // 4, i % 4, "w" if i % 3 else None, i) for i in range(60)]
    df = spark.createDataFrame(data, "a long, b int, k string, v long")
    best = F.struct(F.col("v").alias("v"), F.col("b").alias("b"))
    out = running(df, ["k"], ["a", "b"], [Agg("n", "count", F.lit(1)), Agg("m", "max", best)],
                  rows_per_bucket=3)
    got = {(r.a, r.b): (r.n, r.m.v) for r in out.collect()}
    counts: dict = {}
    for a, b, k, v in data:
        counts[k] = counts.get(k, 0) + 1
        assert got[(a, b)] == (counts[k], v)


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, k string, v long")
    assert running(df, ["k"], "seq", [Agg("r", "max", F.col("v"))]).count() == 0


def _sorted(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()))


def test_operators_same_with_tiny_ranges(spark):
    from conftest import data_root
    from tidemark.operators.windows import count_windows, session_windows
    from tidemark.sources.tables import clicks

    base = os.path.join(data_root(), "odd")
    timed = clicks(spark, base, "seq", "user_name", "event_ms")
    assert _sorted(session_windows(timed, ["user_name"], 2000, rows_per_bucket=5)) == _sorted(
        session_windows(timed, ["user_name"], 2000))
    hits = spark.read.parquet(f"{base}/hits.parquet").select("seq", "user_name")
    assert _sorted(count_windows(hits, ["user_name"], 10, rows_per_bucket=7)) == _sorted(
        count_windows(hits, ["user_name"], 10))


def test_text_lines_numbered_across_splits(spark, tmp_path):
    from tidemark.sources.text import read_lines

    folder = tmp_path / "texts"
    folder.mkdir()
    # Made-up file contents: many short lines, a trailing carriage return, an inner one.
    for k in range(3):
        lines = [f"line {i} of file {k}" + ("\r" if i % 7 == 0 else "") + ("x\ry" if i % 11 == 0 else "")
                 for i in range(500)]
        (folder / f"f{k}.txt").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_lines(spark, str(folder), rows_per_bucket=50).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), {})[r.line_no] = r.line
    for k in range(3):
        want = {i + 1: (f"line {i} of file {k}" + ("\r" if i % 7 == 0 else "") + ("x\ry" if i % 11 == 0 else ""))
                for i in range(500)}
        want = {n: (t[:-1] if t.endswith("\r") else t) for n, t in want.items()}
        assert by_file[f"f{k}.txt"] == want


def test_far_off_values_leave_no_range_overfull(spark):
    from tidemark.operators.scan import _bucketed, scan_ranges

    day = 86_400_000
    times = [0, *(20_000 * day + 7 * i for i in range(20_000)), 47_000 * day]
    rows = spark.createDataFrame([(t,) for t in times], "ms long").repartition(8)
    for target in (500, 1 << 20):
        ranges = scan_ranges(rows, "ms", rows_per_bucket=target)[0]
        largest = max(r["count"] for r in _bucketed(rows, "ms", ranges).groupBy("_scan_bkt").count().collect())
        assert largest <= 2 * min(target, len(times) / (2 * spark.sparkContext.defaultParallelism))


def test_a_global_scan_never_orders_all_rows_in_one_window(spark):
    rows = spark.range(1000).withColumnRenamed("id", "seq")
    plan = running(rows, [], "seq", [Agg("n", "count", F.lit(1))])._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window " in line]
    assert windows and all("_scan_bkt" in line for line in windows)


def _busy(spark, rows):
    from pyspark.sql import functions as F
    return spark.range(rows).select(F.col("id").alias("seq"), F.when(F.col("id") >= 0, "busy").alias("user_name"))


def test_lists_of_a_busy_key_are_made_by_many_tasks(spark):
    from pyspark.sql import functions as F
    from tidemark.operators.scan import Agg, running
    lists = running(_busy(spark, 4_000), ["user_name"], "seq", [Agg("history", "collect", F.col("seq"))], rows_per_bucket=100)
    found = lists.select("seq", F.size("history").alias("n"), F.spark_partition_id().alias("task")).collect()
    assert all(r.n == r.seq + 1 for r in found) and len({r.task for r in found}) > 3


def test_pairs_of_a_busy_key_are_made_by_many_tasks(spark):
    from pyspark.sql import functions as F
    from tidemark.operators.joins import all_pairs
    left = _busy(spark, 50).withColumnRenamed("seq", "checkout_id")
    pairs = all_pairs(left, _busy(spark, 4_000), "user_name", "seq", pairs_per_task=5_000).withColumn("task", F.spark_partition_id())
    assert pairs.select("checkout_id", "seq").distinct().count() == pairs.count() == 200_000
    assert pairs.select("task").distinct().count() > 3
