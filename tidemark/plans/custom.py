"""Jobs for data placement, parallel sources and a user's own functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import layout, udfs
from tidemark.operators.windows import WSTART, assign_windows, window_bounds
from tidemark.sources.partitioned import read_by_task
from tidemark.sources.tables import HITS, clicks, read_table, table_path

PARTITIONS = 4
SEED = 7


def _hits(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, HITS, *cols)


def partition_by_key(spark: SparkSession, base: str, n: int = PARTITIONS) -> DataFrame:
    """Clicks hash-partitioned by user into ``n`` partitions."""
    return layout.by_key(_hits(spark, base, "seq", "user_name"), n, "user_name").select(
        "seq", "user_name", "partition")


def partition_random(spark: SparkSession, base: str, n: int = PARTITIONS, seed: int = SEED) -> DataFrame:
    """Clicks spread at random over ``n`` partitions, reproducibly for ``seed``."""
    return layout.random_stable(_hits(spark, base, "seq"), n, seed).select("seq", "partition")


def partition_even(spark: SparkSession, base: str, n: int = PARTITIONS) -> DataFrame:
    """Clicks dealt round-robin in arrival order, so partition sizes differ by at most one."""
    return layout.round_robin(_hits(spark, base, "seq"), n).select("seq", "partition")


def partition_custom(spark: SparkSession, base: str) -> DataFrame:
    """Clicks placed by a user rule, source task modulo 2, into four partitions (two stay empty)."""
    return layout.by_rule(_hits(spark, base, "seq", "src_task"), 4, F.pmod(F.col("src_task"), F.lit(2))).select(
        "seq", "src_task", "partition")


def partitioned_source(spark: SparkSession, base: str) -> DataFrame:
    """Clicks read through a five-partition source where partition i emits source task i's rows."""
    return read_by_task(spark, table_path(base, HITS), 5).select("seq", "partition")


class _TaskTagger(udfs.TaskFunction):
    """Tags each row with the index of the task that mapped it."""

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(task=self.task_index)


def rich_map(spark: SparkSession, base: str) -> DataFrame:
    """Each click mapped by a per-task function that knows its task index."""
    return udfs.rich_map(_hits(spark, base, "seq", "user_name"), _TaskTagger,
                         "seq long, user_name string, task int")


def page_key(urls: pd.Series) -> pd.Series:
    """A user's key selector: the url's path, trimmed, lower-cased, without query or trailing slash."""
    path = urls.str.strip().str.split("?", n=1).str[0].str.lower().str.rstrip("/")
    return path.where(path != "", "/")


def udf_map(spark: SparkSession, base: str) -> DataFrame:
    """Every click with a page key computed by a user's vectorized function."""
    df = _hits(spark, base, "seq", "user_name", "url")
    return df.select("seq", "user_name", "url", udfs.map_rows(page_key, "string", "url").alias("page"))


def url_segments(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user's flat-map: one row per non-empty path segment of the url; none for a null url."""
    rows = []
    for seq, url in zip(pdf["seq"], pdf["url"]):
        if url is None:
            continue
        parts = [p for p in url.split("?", 1)[0].split("/") if p]
        rows.extend((seq, i, p) for i, p in enumerate(parts))
    return pd.DataFrame(rows, columns=["seq", "pos", "segment"]).astype({"seq": "int64", "pos": "int32"})


def udtf_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """Every click turned into zero or more rows by a user's function (its url path segments)."""
    return udfs.flat_map_rows(_hits(spark, base, "seq", "url"), url_segments, "seq long, pos int, segment string")


class MeanTime(udfs.Accumulator):
    """A user accumulator of (sum, count) of event times; result is the truncated integer mean."""

    def create(self):
        return (0, 0)

    def add(self, acc, rows):
        return (acc[0] + int(sum(int(v) for v in rows["event_ms"])), acc[1] + len(rows))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        s, n = acc
        q = abs(s) // n
        return {"clicks": n, "avg_ms": q if s >= 0 else -q}


def udaf_aggregate(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Per user and tumbling 10 s window, clicks and mean event time from a user accumulator."""
    w = assign_windows(clicks(spark, base, "user_name", "event_ms"), "event_ms", size)
    out = udfs.aggregate_groups(w, ["user_name", WSTART], MeanTime(),
                                f"user_name string, {WSTART} long, clicks long, avg_ms long")
    return out.select("user_name", *window_bounds(size), "clicks", "avg_ms")


def distinct_visitors(pdf: pd.DataFrame) -> dict:
    """A user's window function: sees all rows of a url and window, returns its distinct visitors (null is one)."""
    return {"url": pdf["url"].iat[0], WSTART: pdf[WSTART].iat[0], "users": len(pdf["user_name"].unique())}


def group_apply(spark: SparkSession, base: str, size: int = 3_600_000) -> DataFrame:
    """Distinct visitors per url and tumbling hour, computed by a user's function over each group."""
    w = assign_windows(clicks(spark, base, "url", "user_name", "event_ms"), "event_ms", size)
    out = udfs.apply_groups(w.select("url", "user_name", WSTART), ["url", WSTART], distinct_visitors,
                            f"url string, {WSTART} long, users long")
    return out.select("url", *window_bounds(size), "users")


# Expected results (DuckDB) for the jobs whose answer does not depend on placement choices.
CLICKS_BY_TASK_PARITY_SQL = "SELECT seq, src_task, CAST(src_task % 2 AS INTEGER) AS partition FROM hits"
CLICKS_BY_SOURCE_TASK_SQL = "SELECT seq, CAST(src_task AS INTEGER) AS partition FROM hits"
CLICKS_AND_MEAN_TIME_PER_USER_10S_SQL = """
SELECT user_name, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS clicks, CAST(sum(CAST(event_ms AS HUGEINT)) // count(*) AS BIGINT) AS avg_ms
FROM (SELECT user_name, event_ms, event_ms - event_ms % 10000 AS ws FROM hits WHERE event_ms IS NOT NULL)
GROUP BY user_name, ws
"""
VISITORS_PER_URL_HOUR_SQL = """
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS users
FROM (SELECT url, user_name, event_ms - event_ms % 3600000 AS ws FROM hits WHERE event_ms IS NOT NULL)
GROUP BY url, ws
"""
URL_PATH_SEGMENTS_SQL = """
SELECT seq, CAST(pos AS INTEGER) AS pos, segment FROM (
  SELECT seq, unnest(range(len(p))) AS pos, unnest(p) AS segment
  FROM (SELECT seq, list_filter(string_split(split_part(url, '?', 1), '/'), lambda x: x <> '') AS p
        FROM hits WHERE url IS NOT NULL))
"""
