"""Event-time windows over epoch-millisecond columns.

Time windows are half-open ``[start, start + size)`` and aligned so that
``start - offset`` is a multiple of ``slide``.  Sliding windows are put together from
panes, ranges of time that lie wholly inside or outside every window: a row counts in
one pane, and only the panes' small aggregates are repeated for the windows that hold
them.  Counting uses partial (map-side) aggregation, so a hot key is combined before the
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ms_to_ts, window_floor
from tidemark.operators.scan import Agg, running, scan_ranges

WSTART = "_w_start"
_PANE = "_pane"
# Panes of one value are compared in stretches of this many window lengths, so that no task holds a busy value's whole history.
_STRETCH = 4096
_TASK_ROWS = 1 << 18  # that one task counts or sorts at once, however many rows there are


def assign_windows(df: DataFrame, ms: str, size: int, slide: int | None = None,
                   offset: int = 0, out: str = WSTART) -> DataFrame:
    """Add ``out``: the start (epoch ms) of each window holding ``ms``, one row per window."""
    slide = slide or size
    last = window_floor(F.col(ms), slide, offset)
    n = -(-size // slide)
    if n == 1:
        df = df.withColumn(out, last)
        return df if size >= slide else df.filter(F.col(ms) < F.col(out) + F.lit(size))
    starts = F.sequence(last - F.lit((n - 1) * slide), last, F.lit(slide))
    return df.withColumn(out, F.explode(starts)).filter(F.col(out) > F.col(ms) - F.lit(size))


def window_bounds(size: int, start: str = WSTART) -> list[Column]:
    """``window_start`` and ``window_end`` as timestamps from a start in epoch ms."""
    return [ms_to_ts(F.col(start)).alias("window_start"),
            ms_to_ts(F.try_add(F.col(start), F.lit(size))).alias("window_end")]


def window_count(df: DataFrame, keys: Sequence[str], size: int, slide: int | None = None,
                 offset: int = 0, ms: str = "event_ms", name: str = "events") -> DataFrame:
    """Rows per key and time window; only windows holding a row appear."""
    slide = slide or size
    pane = math.gcd(size, slide) if slide < size else size
    rows = assign_windows(df.select(*keys, ms), ms, pane, slide if slide > size else None, offset, _PANE)
    agg = rows.groupBy(*keys, _PANE).agg(F.count(F.lit(1)).alias(name))
    if slide < size:
        agg = assign_windows(agg, _PANE, size, slide, offset).groupBy(*keys, WSTART).agg(F.sum(name).alias(name))
    else:
        agg = agg.withColumnRenamed(_PANE, WSTART)
    return agg.select(*keys, *window_bounds(size), name)


def window_avg_ms(df: DataFrame, keys: Sequence[str], size: int, ms: str = "event_ms") -> DataFrame:
    """Exact mean of ``ms`` per key and tumbling window, truncated toward zero.

    The sum is kept as decimal(38,0) so it cannot overflow a long.
    """
    w = assign_windows(df.select(*keys, ms), ms, size)
    agg = w.groupBy(*keys, WSTART).agg(
        F.sum(F.col(ms).cast("decimal(38,0)")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    avg = F.call_function("div", F.col("_s"), F.col("_n").cast("decimal(38,0)")).cast("bigint")
    return agg.select(*keys, *window_bounds(size), avg.alias("avg_ms"),
                      ms_to_ts(avg).alias("avg_ts"))


def _rows_and_values(df: DataFrame, keys: Sequence[str], counted: str, size: int, slide: int, ms: str) -> DataFrame:
    """``keys, WSTART, rows, values``: rows and different values of ``counted`` (null is one) per key and window.

    Rows are first counted per value and pane.  A value that also was in an earlier pane is new only in
    the windows that start after that pane, so the panes need no more than how many values came back
    after how long; these few rows per pane are then added up to windows.  The number of tasks follows the
    number of rows, and rows are dealt out before they are counted where counting hardly makes them fewer.
    """
    df = df.select(*keys, counted, ms)
    if slide >= size:
        per = assign_windows(df, ms, size, slide).groupBy(*keys, WSTART, counted).agg(F.count(F.lit(1)).alias("_n"))
        return per.groupBy(*keys, WSTART).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_values"))
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // _TASK_ROWS))
    rows = assign_windows(df, ms, math.gcd(size, slide), out=_PANE).drop(ms)
    per = rows.repartition(tasks, *keys, counted, _PANE).groupBy(*keys, counted, _PANE).agg(F.count(F.lit(1)).alias("_n"))
    length = _STRETCH * size
    own = window_floor(F.col(_PANE), length)
    # The last panes of a stretch are also shown to the next one.
    shown = per.withColumn("_stretch", F.explode(F.sequence(own, window_floor(F.col(_PANE) + F.lit(size), length), F.lit(length))))
    shown = shown.repartition(tasks, *keys, counted, "_stretch")
    earlier = F.lag(_PANE).over(Window.partitionBy(*keys, counted, "_stretch").orderBy(_PANE))
    away = shown.withColumn("_away", F.least(F.coalesce(F.col(_PANE) - earlier, F.lit(size)), F.lit(size))).filter(own == F.col("_stretch"))
    if keys:
        away = away.repartition(tasks, *keys, _PANE)
    panes = away.groupBy(*keys, _PANE, "_away").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_v"))
    is_new = F.col(_PANE) - F.col(WSTART) < F.col("_away")
    held = assign_windows(panes, _PANE, size, slide).select(*keys, WSTART, "_n", F.when(is_new, F.col("_v")).otherwise(0).alias("_v"))
    if keys:
        held = held.repartition(tasks, *keys, WSTART)
    return held.groupBy(*keys, WSTART).agg(F.sum("_n").alias("_rows"), F.sum("_v").alias("_values"))


def window_pv_uv(df: DataFrame, size: int, slide: int, user: str = "user_name",
                 ms: str = "event_ms", keys: Sequence[str] = ()) -> DataFrame:
    """Page views, exact distinct users (null counts as one) and their ratio per window."""
    agg = _rows_and_values(df, keys, user, size, slide, ms).withColumnsRenamed({"_rows": "pv", "_values": "uv"})
    return agg.select(*keys, *window_bounds(size), "pv", "uv",
                      (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv"))


def window_distinct(df: DataFrame, keys: Sequence[str], counted: str, size: int, slide: int,
                    ms: str = "event_ms", name: str = "users") -> DataFrame:
    """Exact distinct values of ``counted`` (null counts as one) per key and window."""
    agg = _rows_and_values(df, keys, counted, size, slide, ms).withColumnRenamed("_values", name)
    return agg.select(*keys, *window_bounds(size), name)


def window_distinct_approx(df: DataFrame, keys: Sequence[str], counted: str, size: int,
                           ms: str = "event_ms", lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct non-null ``counted`` per key and tumbling window.

    The sketch (2^lg_k registers, about 0.8% relative error at lg_k = 14) is
    mergeable: each task builds partial sketches and only fixed-size sketches
    cross the shuffle, whatever the cardinality.  Small sets are kept exactly
    (list and set modes) until they outgrow them.
    """
    w = assign_windows(df.select(*keys, counted, ms), ms, size)
    agg = w.groupBy(*keys, WSTART).agg(F.hll_sketch_estimate(F.hll_sketch_agg(counted, lg_k)).alias("_e"))
    return agg.select(*keys, *window_bounds(size), F.col("_e").cast("double").alias("uv_estimate"))


def session_windows(df: DataFrame, keys: Sequence[str], gap: int, ms: str = "event_ms",
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Sessions per key: maximal runs whose consecutive times are at most ``gap`` apart.

    Rows are first pre-aggregated to one row per (key, time), so repeated times
    cost nothing.  A time starts a session when the key's previous distinct time
    is more than ``gap`` earlier; each time's session is the latest start at or
    before it.  Both steps are bucketed running scans, so a hot key is spread
    over many tasks.  Output: keys, window_start (first time), window_end (last
    time plus gap), events.
    """
    keys = list(keys)
    times = df.groupBy(*keys, ms).agg(F.count(F.lit(1)).alias("_n"))
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    # One pass over the input cuts the ranges of both scans.
    kw["ranges"] = scan_ranges(df, ms, **kw)[0]
    prev = running(times, keys, ms, [Agg("_prev", "max", F.col(ms), inclusive=False)], **kw)
    starts = prev.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col(ms) - F.col("_prev") > gap),
                                              F.col(ms)))
    sess = running(starts, keys, ms, [Agg("_sess", "max", F.col("_start"))], **kw)
    agg = sess.groupBy(*keys, "_sess").agg(F.max(ms).alias("_last"), F.sum("_n").alias("events"))
    return agg.select(*keys, ms_to_ts(F.col("_sess")).alias("window_start"),
                      ms_to_ts(F.col("_last") + F.lit(gap)).alias("window_end"), "events")


def count_windows(df: DataFrame, keys: Sequence[str], size: int, order: str = "seq",
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Consecutive groups of ``size`` rows per key in ``order``; incomplete groups never fire."""
    keys = list(keys)
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    num = running(df.select(*keys, order), keys, order, [Agg("_k", "count", F.lit(1))], **kw)
    grp = num.withColumn("window_no", F.call_function("div", F.col("_k") - 1, F.lit(size)))
    agg = grp.groupBy(*keys, "window_no").agg(
        F.min(order).alias("first_seq"), F.max(order).alias("last_seq"), F.count(F.lit(1)).alias("events"))
    return agg.filter(F.col("events") == size)
