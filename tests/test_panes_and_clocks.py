"""Sliding windows put together from panes, and the search for a clock's next time, against plain loops."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators import windows


def _rows(n=600):
    rng = random.Random(21)
    times = [rng.randrange(-40, 400) for _ in range(n)] + [10 ** 9, 10 ** 9 + 3]
    return [(rng.choice(["a", "b", None]), rng.choice([*"uvwxyz", None]), t) for t in times]


def _by_window(rows, size, slide, offset=0):
    held = defaultdict(list)
    for key, user, t in rows:
        start = t - (t - offset) % slide
        while start > t - size:
            held[key, start].append(user)
            start -= slide
    return held


@pytest.mark.parametrize("size,slide", [(10, 2), (10, 4), (9, 6), (10, 10), (4, 10)])
def test_windows_from_panes(spark, monkeypatch, size, slide):
    monkeypatch.setattr(windows, "_STRETCH", 2)  # many stretches in little time
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, u string, t long")
    start = F.unix_millis("window_start")
    held = _by_window(rows, size, slide, 3)
    counts = windows.window_count(df, ["k"], size, slide, 3, "t", "n").select("k", start, "n").collect()
    assert {(k, s): n for k, s, n in counts} == {w: len(users) for w, users in held.items()} and len(counts) == len(held)
    held = _by_window(rows, size, slide)
    views = windows.window_pv_uv(df, size, slide, "u", "t", ["k"]).select("k", start, "pv", "uv").collect()
    assert {(k, s): (pv, uv) for k, s, pv, uv in views} == {w: (len(users), len(set(users))) for w, users in held.items()}
    assert len(views) == len(held)


def test_visitors_are_counted_by_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(windows, "_TASK_ROWS", 10, raising=False)
    rows = _rows()
    users = windows.window_distinct(spark.createDataFrame(rows, "k string, u string, t long"), ["k"], "u", 10, 2, "t")
    assert users.rdd.getNumPartitions() >= len(rows) / 10
    held = _by_window(rows, 10, 2)
    assert {(k, s): n for k, s, n in users.select("k", F.unix_millis("window_start"), "users").collect()} == {w: len(set(u)) for w, u in held.items()}
