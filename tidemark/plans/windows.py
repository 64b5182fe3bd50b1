"""Windowed click metrics over the stored click log (``hits``).

Every job reads the clicks that carry an event time; redeliveries count as
separate events and late rows still count (these are final, batch results).
Window bounds are returned as UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ranking, windows
from tidemark.sources.tables import USER_DIM, clicks, read_table

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def url_view_count(spark: SparkSession, base: str) -> DataFrame:
    """Views per URL in sliding 10 s windows advancing every 5 s."""
    return windows.window_count(clicks(spark, base, "url", "event_ms"), ["url"], 10 * SECOND,
                                5 * SECOND, name="views")


# Expected result (DuckDB SQL over the table views): views per URL and sliding window.
URL_VIEWS_PER_SLIDING_WINDOW_SQL = """
WITH ev AS (SELECT url, event_ms - (((event_ms % 5000) + 5000) % 5000) AS s0
            FROM hits WHERE event_ms IS NOT NULL),
     w AS (SELECT url, s0 AS ws FROM ev UNION ALL SELECT url, s0 - 5000 FROM ev)
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS views
FROM w GROUP BY url, ws
"""


def _top_urls(spark: SparkSession, base: str, size: int, slide: int, n: int, keyed: bool) -> DataFrame:
    counts = windows.window_count(clicks(spark, base, "url", "event_ms"), ["url"], size, slide, name="views")
    groups = ["window_start", "window_end"]
    if keyed:
        ranked = ranking.top_n_per_group(counts, groups, "url", "views", n)
    else:
        ranked = ranking.top_n_by_accumulator(counts, groups, "url", "views", n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "views")


def url_top_n_keyed(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The ``n`` most viewed URLs per sliding 10 s / 5 s window: count per URL, then rank per window."""
    return _top_urls(spark, base, 10 * SECOND, 5 * SECOND, n, keyed=True)


def url_top_n_all(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The same ranking computed from per-window accumulators of URL counts."""
    return _top_urls(spark, base, 10 * SECOND, 5 * SECOND, n, keyed=False)


def url_top_n_hourly(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed URLs of every tumbling hour."""
    return _top_urls(spark, base, HOUR, HOUR, n, keyed=True)


# Expected result (DuckDB): top two URLs per sliding 10 s / 5 s window, ties by URL, null last.
TOP_TWO_URLS_PER_SLIDING_WINDOW_SQL = """
WITH ev AS (SELECT url, event_ms - (((event_ms % 5000) + 5000) % 5000) AS s0
            FROM hits WHERE event_ms IS NOT NULL),
     w AS (SELECT url, s0 AS ws FROM ev UNION ALL SELECT url, s0 - 5000 FROM ev),
     c AS (SELECT ws, url, count(*) AS views FROM w GROUP BY ws, url),
     r AS (SELECT ws, url, views,
                  row_number() OVER (PARTITION BY ws ORDER BY views DESC, url ASC NULLS LAST) AS rk FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       CAST(rk AS INTEGER) AS "rank", url, views
FROM r WHERE rk <= 2
"""

# Expected result (DuckDB): top ten URLs per tumbling hour.
TOP_TEN_URLS_PER_HOUR_SQL = """
WITH c AS (SELECT event_ms - (event_ms % 3600000) AS ws, url, count(*) AS views
           FROM hits WHERE event_ms IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT ws, url, views,
                  row_number() OVER (PARTITION BY ws ORDER BY views DESC, url ASC NULLS LAST) AS rk FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       CAST(rk AS INTEGER) AS "rank", url, views
FROM r WHERE rk <= 10
"""


def _user_windows(spark: SparkSession, base: str, size: int, slide: int | None = None,
                  offset: int = 0, name: str = "events") -> DataFrame:
    return windows.window_count(clicks(spark, base, "user_name", "event_ms"), ["user_name"], size,
                                slide, offset, name=name)


def tumbling_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Events per user in tumbling 10 h windows aligned to the epoch."""
    return _user_windows(spark, base, 10 * HOUR)


def tumbling_window_offset(spark: SparkSession, base: str) -> DataFrame:
    """Events per user in tumbling 10 h windows shifted by 5 minutes."""
    return _user_windows(spark, base, 10 * HOUR, offset=5 * MINUTE)


def sliding_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Events per user in sliding 1 h windows advancing every 10 minutes."""
    return _user_windows(spark, base, HOUR, 10 * MINUTE)


def sliding_window_offset(spark: SparkSession, base: str) -> DataFrame:
    """Events per user in sliding 1 h / 10 min windows shifted by 4 seconds."""
    return _user_windows(spark, base, HOUR, 10 * MINUTE, offset=4 * SECOND)


def window_user_count(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per user in tumbling 10 s windows."""
    return _user_windows(spark, base, 10 * SECOND, name="clicks")


def map_state_window(spark: SparkSession, base: str) -> DataFrame:
    """Tumbling 10 s views per URL, each URL and window once with all its events."""
    return windows.window_count(clicks(spark, base, "url", "event_ms"), ["url"], 10 * SECOND, name="views")


def window_all_count(spark: SparkSession, base: str) -> DataFrame:
    """All clicks per tumbling hour, no key."""
    return windows.window_count(clicks(spark, base, "event_ms"), [], HOUR)


def window_avg_time(spark: SparkSession, base: str) -> DataFrame:
    """Integer mean event time per user and tumbling 10 s window."""
    return windows.window_avg_ms(clicks(spark, base, "user_name", "event_ms"), ["user_name"], 10 * SECOND)


def window_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views, distinct users and views per user in sliding 10 s / 2 s windows."""
    return windows.window_pv_uv(clicks(spark, base, "user_name", "event_ms"), 10 * SECOND, 2 * SECOND)


def window_uv(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per sliding 10 s / 2 s window."""
    return windows.window_distinct(clicks(spark, base, "user_name", "event_ms"), [], "user_name",
                                   10 * SECOND, 2 * SECOND, name="uv")


def window_uv_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per hour from mergeable HyperLogLog sketches."""
    return windows.window_distinct_approx(clicks(spark, base, "user_name", "event_ms"), [], "user_name",
                                          HOUR)


def window_process_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors per URL and sliding 10 s / 2 s window, with the window's last instant."""
    d = windows.window_distinct(clicks(spark, base, "url", "user_name", "event_ms"), ["url"], "user_name",
                                10 * SECOND, 2 * SECOND)
    return d.select("url", "window_start", "window_end",
                    (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("max_ts"), "users")


def session_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Per-user sessions closed by 2 s without a click."""
    return windows.session_windows(clicks(spark, base, "user_name", "event_ms"), ["user_name"], 2 * SECOND)


def count_window(spark: SparkSession, base: str) -> DataFrame:
    """Each user's clicks in arrival order, cut into full groups of ten."""
    return windows.count_windows(read_table(spark, base, "hits", "seq", "user_name"), ["user_name"], 10)


def segment_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and distinct users per user segment and hour, after enriching from the user table."""
    from tidemark.operators.joins import enrich

    users = read_table(spark, base, USER_DIM, "user_name", "segment")
    enriched = enrich(clicks(spark, base, "user_name", "event_ms"), users, "user_name")
    w = windows.assign_windows(enriched, "event_ms", HOUR)
    per_user = w.groupBy("segment", windows.WSTART, "user_name").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_user.groupBy("segment", windows.WSTART).agg(
        F.sum("_n").alias("clicks"), F.count("user_name").alias("users"))
    return agg.select("segment", windows.window_bounds(HOUR)[0], "clicks", "users")


def _windowed_sql(cols: str, size: int, slide: int, offset: int = 0) -> str:
    """DuckDB text assigning each timed click to its windows as ``ws`` (epoch ms)."""
    n = -(-size // slide)
    s0 = f"(event_ms - ((((event_ms - {offset}) % {slide}) + {slide}) % {slide}))"
    return (f"SELECT {cols}, ws FROM (SELECT {cols}, event_ms, {s0} - k * {slide} AS ws "
            f"FROM hits, range({n}) AS t(k) WHERE event_ms IS NOT NULL) WHERE ws > event_ms - {size}")


def _bounds_sql(size: int) -> str:
    return f"make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size}) * 1000) AS window_end"


def _user_window_sql(size: int, slide: int, offset: int = 0, name: str = "events") -> str:
    return (f"SELECT user_name, {_bounds_sql(size)}, count(*) AS {name} "
            f"FROM ({_windowed_sql('user_name', size, slide, offset)}) GROUP BY user_name, ws")


# Expected results (DuckDB): events per user in tumbling, shifted and sliding windows.
EVENTS_PER_USER_10H_SQL = _user_window_sql(10 * HOUR, 10 * HOUR)
EVENTS_PER_USER_10H_SHIFTED_SQL = _user_window_sql(10 * HOUR, 10 * HOUR, 5 * MINUTE)
EVENTS_PER_USER_SLIDING_HOUR_SQL = _user_window_sql(HOUR, 10 * MINUTE)
EVENTS_PER_USER_SLIDING_HOUR_SHIFTED_SQL = _user_window_sql(HOUR, 10 * MINUTE, 4 * SECOND)
CLICKS_PER_USER_10S_SQL = _user_window_sql(10 * SECOND, 10 * SECOND, name="clicks")

# Expected result (DuckDB): views per URL and tumbling 10 s window.
VIEWS_PER_URL_10S_SQL = (f"SELECT url, {_bounds_sql(10 * SECOND)}, count(*) AS views "
                         f"FROM ({_windowed_sql('url', 10 * SECOND, 10 * SECOND)}) GROUP BY url, ws")

# Expected result (DuckDB): all clicks per tumbling hour.
EVENTS_PER_HOUR_SQL = (f"SELECT {_bounds_sql(HOUR)}, count(*) AS events "
                       f"FROM ({_windowed_sql('seq', HOUR, HOUR)}) GROUP BY ws")

# Expected result (DuckDB): integer mean event time per user and tumbling 10 s window.
MEAN_EVENT_TIME_PER_USER_10S_SQL = f"""
WITH w AS (SELECT user_name, event_ms, event_ms - (event_ms % 10000) AS ws FROM hits WHERE event_ms IS NOT NULL),
     a AS (SELECT user_name, ws, CAST(sum(CAST(event_ms AS HUGEINT)) // count(*) AS BIGINT) AS avg_ms
           FROM w GROUP BY user_name, ws)
SELECT user_name, {_bounds_sql(10 * SECOND)}, avg_ms, make_timestamp(avg_ms * 1000) AS avg_ts FROM a
"""

# Expected result (DuckDB): page views, distinct users (null is one user) and their ratio per sliding window.
PV_UV_PER_SLIDING_WINDOW_SQL = f"""
WITH w AS ({_windowed_sql('user_name', 10 * SECOND, 2 * SECOND)}),
     a AS (SELECT ws, count(*) AS pv,
                  count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
           FROM w GROUP BY ws)
SELECT {_bounds_sql(10 * SECOND)}, pv, uv, CAST(pv AS DOUBLE) / uv AS pv_per_uv FROM a
"""

# Expected result (DuckDB): distinct users (null is one user) per sliding window.
UV_PER_SLIDING_WINDOW_SQL = f"""
WITH w AS ({_windowed_sql('user_name', 10 * SECOND, 2 * SECOND)})
SELECT {_bounds_sql(10 * SECOND)},
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
FROM w GROUP BY ws
"""

# Expected result (DuckDB): distinct visitors per URL and sliding window, with the window's last instant.
VISITORS_PER_URL_SLIDING_WINDOW_SQL = f"""
WITH w AS ({_windowed_sql('url, user_name', 10 * SECOND, 2 * SECOND)})
SELECT url, {_bounds_sql(10 * SECOND)}, make_timestamp((ws + 10000 - 1) * 1000) AS max_ts,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS users
FROM w GROUP BY url, ws
"""

# Expected result (DuckDB): per-user sessions with a 2 s gap.
SESSIONS_PER_USER_SQL = """
WITH t AS (SELECT user_name, event_ms, seq,
                  lag(event_ms) OVER (PARTITION BY user_name ORDER BY event_ms, seq) AS prev
           FROM hits WHERE event_ms IS NOT NULL),
     s AS (SELECT user_name, event_ms,
                  sum(CASE WHEN prev IS NULL OR event_ms - prev > 2000 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY user_name ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS sid
           FROM t)
SELECT user_name, make_timestamp(min(event_ms) * 1000) AS window_start,
       make_timestamp((max(event_ms) + 2000) * 1000) AS window_end, count(*) AS events
FROM s GROUP BY user_name, sid
"""

# Expected result (DuckDB): full groups of ten clicks per user in arrival order.
FULL_TEN_CLICK_GROUPS_SQL = """
WITH n AS (SELECT user_name, seq, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS k FROM hits)
SELECT user_name, (k - 1) // 10 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events
FROM n GROUP BY user_name, (k - 1) // 10 HAVING count(*) = 10
"""

# Expected result (DuckDB): clicks and distinct users per segment and hour.
CLICKS_PER_SEGMENT_HOUR_SQL = """
SELECT u.segment, make_timestamp((h.event_ms - h.event_ms % 3600000) * 1000) AS window_start,
       count(*) AS clicks, count(DISTINCT h.user_name) AS users
FROM hits h LEFT JOIN user_dim u ON h.user_name = u.user_name
WHERE h.event_ms IS NOT NULL GROUP BY 1, 2
"""
