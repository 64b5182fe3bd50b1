"""Watermark audits, lateness classes and the final results of watermarked stream jobs.

The click log is replayed in ``seq`` (arrival) order.  Each row's watermark is
derived from the rows before it, exactly as an event-time stream processor
would have seen it, so the batch results here are the specification the
streaming jobs in ``tidemark.streaming`` converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lateness as lt
from tidemark.operators.windows import WSTART, window_bounds
from tidemark.sources import lines
from tidemark.sources.tables import HIT_LINES, clicks, read_table

SIZE = 10_000
LATENESS = 60_000
DELAY = 2_000
PROBE_USER = "svc_probe"


def _timed(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return clicks(spark, base, "seq", "event_ms", *cols)


def watermark_bounded(spark: SparkSession, base: str, delay: int = 1000) -> DataFrame:
    """Each click's bounded-out-of-orderness watermark (1 s) and whether it is late."""
    return lt.bounded_watermark(_timed(spark, base), delay).select("seq", "event_ms", "wm", "is_late")


def watermark_periodic(spark: SparkSession, base: str, delay: int = 5000) -> DataFrame:
    """The same audit under a periodic watermark trailing the highest time by 5 s."""
    return lt.bounded_watermark(_timed(spark, base), delay).select("seq", "event_ms", "wm", "is_late")


def watermark_monotonic(spark: SparkSession, base: str) -> DataFrame:
    """Clicks that break ascending event-time order, with the largest earlier time."""
    return lt.out_of_order(_timed(spark, base)).select("seq", "event_ms", "max_before")


def watermark_punctuated(spark: SparkSession, base: str, marker_user: str = PROBE_USER) -> DataFrame:
    """Audit under a watermark that only the monitor user's marker rows advance."""
    df = _timed(spark, base, "user_name")
    return lt.punctuated_watermark(df, F.col("user_name") == F.lit(marker_user)).select(
        "seq", "event_ms", "wm", "is_late")


def watermark_union(spark: SparkSession, base: str, delay: int = DELAY) -> DataFrame:
    """Watermark of the merged stream of the five source tasks, each with a 2 s delay."""
    df = _timed(spark, base, "src_task")
    return lt.union_watermark(df, "src_task", list(range(5)), delay).select(
        "seq", "src_task", "event_ms", "wm", "is_late")


def _classified(df: DataFrame, order: str = "seq") -> DataFrame:
    wm = lt.bounded_watermark(df, DELAY, order=order)
    return lt.classify(wm, SIZE, LATENESS, start=WSTART)


def lateness_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per 10 s window: clicks on time, late within one minute of lateness, and dropped."""
    c = _classified(_timed(spark, base))
    g = c.groupBy(WSTART).agg(
        F.count(F.when(F.col("lateness_class") == lt.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(F.col("lateness_class") == lt.LATE, 1)).alias("late"),
        F.count(F.when(F.col("lateness_class") == lt.DROPPED, 1)).alias("dropped"))
    return g.select(*window_bounds(SIZE), "on_time", "late", "dropped")


def late_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Clicks too late even for the allowed lateness: the side output, with their watermark."""
    c = _classified(_timed(spark, base, "user_name", "url"))
    return c.filter(F.col("lateness_class") == lt.DROPPED).select("seq", "user_name", "url", "event_ms", "wm")


def late_url_counts(spark: SparkSession, base: str) -> DataFrame:
    """From raw lines: per-URL 10 s counts, an update per late row within lateness, too-late rows left out."""
    ev = lines.accepted_events(read_table(spark, base, HIT_LINES, "line_id", "value")).select(
        "line_id", "url", "event_ms")
    c = _classified(ev, order="line_id")
    f = lt.firings(c, ["url"], SIZE, "line_id", start=WSTART)
    return f.select("url", *window_bounds(SIZE), "firing", "views")


def stream_url_view_count(spark: SparkSession, base: str) -> DataFrame:
    """Final per-URL sliding 10 s / 5 s counts of a zero-delay watermarked stream (closed windows drop rows)."""
    wm = lt.bounded_watermark(_timed(spark, base, "url"), 0)
    w = lt.counted_windows(wm, SIZE, 5000, start=WSTART)
    g = w.groupBy("url", WSTART).agg(F.count(F.lit(1)).alias("views"))
    return g.select("url", *window_bounds(SIZE), "views")


def stream_window_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Final sliding 10 s / 2 s page views and visitors of a zero-delay watermarked stream."""
    wm = lt.bounded_watermark(_timed(spark, base, "user_name"), 0)
    w = lt.counted_windows(wm, SIZE, 2000, start=WSTART)
    per_user = w.groupBy(WSTART, "user_name").agg(F.count(F.lit(1)).alias("_n"))
    g = per_user.groupBy(WSTART).agg(F.sum("_n").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return g.select(*window_bounds(SIZE), "pv", "uv", (F.col("pv") / F.col("uv")).alias("pv_per_uv"))


_MB = "max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

# Expected results (DuckDB) for the watermark audits.
WATERMARK_ONE_SECOND_SQL = f"""
SELECT seq, event_ms, wm, coalesce(event_ms <= wm, false) AS is_late
FROM (SELECT seq, event_ms, {_MB} - 1001 AS wm FROM hits WHERE event_ms IS NOT NULL)
"""
WATERMARK_FIVE_SECONDS_SQL = WATERMARK_ONE_SECOND_SQL.replace("1001", "5001")
OUT_OF_ORDER_CLICKS_SQL = f"""
SELECT seq, event_ms, mb AS max_before
FROM (SELECT seq, event_ms, {_MB} AS mb FROM hits WHERE event_ms IS NOT NULL) WHERE mb > event_ms
"""
WATERMARK_FROM_PROBE_MARKERS_SQL = """
SELECT seq, event_ms, wm, coalesce(event_ms <= wm, false) AS is_late FROM (
  SELECT seq, event_ms, max(CASE WHEN user_name = 'svc_probe' THEN event_ms - 1 END)
         OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM hits WHERE event_ms IS NOT NULL)
"""
_PER_TASK = ", ".join(
    f"max(CASE WHEN src_task = {i} THEN event_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
    f"AND 1 PRECEDING) AS m{i}" for i in range(5))
WATERMARK_OF_MERGED_TASKS_SQL = f"""
SELECT seq, src_task, event_ms, wm, coalesce(event_ms <= wm, false) AS is_late FROM (
  SELECT seq, src_task, event_ms,
         CASE WHEN m0 IS NOT NULL AND m1 IS NOT NULL AND m2 IS NOT NULL AND m3 IS NOT NULL AND m4 IS NOT NULL
              THEN least(m0, m1, m2, m3, m4) - 2001 END AS wm
  FROM (SELECT seq, src_task, event_ms, {_PER_TASK} FROM hits WHERE event_ms IS NOT NULL))
"""
_CLASSES = f"""
SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
               WHEN wm < ws + 9999 + 60000 THEN 'late' ELSE 'dropped' END AS cls
FROM (SELECT *, event_ms - event_ms % 10000 AS ws, {_MB} - 2001 AS wm FROM hits WHERE event_ms IS NOT NULL)
"""
LATENESS_CLASSES_PER_WINDOW_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time, count(*) FILTER (WHERE cls = 'late') AS late,
       count(*) FILTER (WHERE cls = 'dropped') AS dropped
FROM ({_CLASSES}) GROUP BY ws
"""
TOO_LATE_CLICKS_SQL = f"SELECT seq, user_name, url, event_ms, wm FROM ({_CLASSES}) WHERE cls = 'dropped'"


def _closed_window_counts_sql(slide: int) -> str:
    n = SIZE // slide
    return f"""
SELECT * FROM (
  SELECT user_name, url, event_ms, wm, event_ms - (event_ms % {slide}) - k * {slide} AS ws
  FROM (SELECT user_name, url, event_ms, {_MB} - 1 AS wm FROM hits WHERE event_ms IS NOT NULL), range({n}) t(k))
WHERE ws > event_ms - {SIZE} AND (wm IS NULL OR ws + {SIZE - 1} > wm)
"""


STREAMED_URL_VIEWS_SQL = f"""
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS views FROM ({_closed_window_counts_sql(5000)}) GROUP BY url, ws
"""
STREAMED_PV_UV_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, pv, uv,
       CAST(pv AS DOUBLE) / uv AS pv_per_uv FROM (
  SELECT ws, count(*) AS pv,
         count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
  FROM ({_closed_window_counts_sql(2000)}) GROUP BY ws)
"""

# Expected result (DuckDB): per-URL firings from the raw lines (on-time count, then one update per late row).
def _late_url_firings_sql() -> str:
    from tidemark.plans.clicks import _PARSED_LINES_SQL

    mb = "max(event_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"""
WITH q AS ({_PARSED_LINES_SQL}),
     c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                          WHEN wm < ws + 9999 + 60000 THEN 'late' ELSE 'dropped' END AS cls
           FROM (SELECT line_id, url, event_ms, event_ms - (((event_ms % 10000) + 10000) % 10000) AS ws,
                        {mb} - 2001 AS wm FROM q WHERE ok)),
     o AS (SELECT url, ws, count(*) AS n FROM c WHERE cls = 'on_time' GROUP BY url, ws),
     l AS (SELECT url, ws, row_number() OVER (PARTITION BY url, ws ORDER BY line_id) AS k FROM c WHERE cls = 'late')
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       0 AS firing, n AS views FROM o
UNION ALL
SELECT l.url, make_timestamp(l.ws * 1000), make_timestamp((l.ws + 10000) * 1000), CAST(l.k AS INTEGER),
       coalesce(o.n, 0) + l.k
FROM l LEFT JOIN o ON l.url IS NOT DISTINCT FROM o.url AND l.ws = o.ws
"""


LATE_URL_FIRINGS_SQL = _late_url_firings_sql()
