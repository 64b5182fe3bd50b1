"""Watermarks as columns, for auditing a stored log against event-time rules.

For each row, in arrival order, the watermark is computed from the rows
*before* it (null for the first), as a streaming engine sees it when the row
arrives: ``max(earlier event times) - delay - 1``.  Prefix maxima come from the
bucketed global scan, so the audit never funnels the log through one task.
Rows are then classified against tumbling windows with allowed lateness:

* on time: ``wm`` is null or ``wm < end - 1``;
* late update: ``end - 1 <= wm < end - 1 + lateness``;
* dropped (side output): later still.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running

LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1
ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def _kw(rows_per_bucket: int | None) -> dict:
    return {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}


def max_before(df: DataFrame, value: Column, order: str = "seq", out: str = "max_before",
               rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` over all earlier rows in ``order`` (null for the first)."""
    return running(df, [], order, [Agg(out, "max", value, inclusive=False)], **_kw(rows_per_bucket))


def bounded_watermark(df: DataFrame, delay: int, ms: str = "event_ms", order: str = "seq",
                      rows_per_bucket: int | None = None, earlier: int | None = None) -> DataFrame:
    """Add ``wm`` (bounded out-of-orderness ``delay``) and ``is_late`` (``ms <= wm``).

    ``earlier`` is the largest ``ms`` of rows that came before those of ``df``.  A watermark below the
    smallest long stays there.
    """
    out = max_before(df, F.col(ms), order, "_mb", rows_per_bucket)
    if earlier is not None:
        out = out.withColumn("_mb", F.greatest("_mb", F.lit(earlier).cast("long")))
    out = out.withColumn("wm", F.when(F.col("_mb") < F.lit(LONG_MIN + delay + 1), LONG_MIN).otherwise(F.col("_mb") - F.lit(delay + 1))).drop("_mb")
    return out.withColumn("is_late", F.coalesce(F.col(ms) <= F.col("wm"), F.lit(False)))


def punctuated_watermark(df: DataFrame, marker: Column, ms: str = "event_ms", order: str = "seq",
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``wm``: the largest ``ms - 1`` over earlier marker rows (null before the first), and ``is_late``."""
    out = max_before(df, F.when(marker, F.col(ms) - 1), order, "wm", rows_per_bucket)
    return out.withColumn("is_late", F.coalesce(F.col(ms) <= F.col("wm"), F.lit(False)))


def union_watermark(df: DataFrame, source: str, sources: Sequence, delay: int, ms: str = "event_ms",
                    order: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Watermark of a merged stream: the minimum of each input's own bounded watermark.

    Input ``i``'s watermark is the largest ``ms`` of its earlier rows minus
    ``delay + 1``; the merged ``wm`` is null while any input has had no row.
    """
    aggs = [Agg(f"_wm{i}", "max", F.when(F.col(source) == F.lit(s), F.col(ms)), inclusive=False)
            for i, s in enumerate(sources)]
    out = running(df, [], order, aggs, **_kw(rows_per_bucket))
    parts = [F.col(a.name) for a in aggs]
    all_seen = F.lit(True)
    for p in parts:
        all_seen = all_seen & p.isNotNull()
    out = out.withColumn("wm", F.when(all_seen, F.least(*parts) - F.lit(delay + 1))).drop(*[a.name for a in aggs])
    return out.withColumn("is_late", F.coalesce(F.col(ms) <= F.col("wm"), F.lit(False)))


def out_of_order(df: DataFrame, ms: str = "event_ms", order: str = "seq",
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Rows with an earlier row of larger event time, with that largest earlier time."""
    out = max_before(df, F.col(ms), order, "max_before", rows_per_bucket)
    return out.filter(F.col("max_before") > F.col(ms))


def window_close(ms: Column, size: int) -> Column:
    """The last time (epoch ms) of the tumbling window holding ``ms``, or the largest long if that is earlier."""
    rest = F.lit(size - 1) - F.pmod(ms, F.lit(size))
    return F.when(ms > F.lit(LONG_MAX) - rest, LONG_MAX).otherwise(ms + rest)


def classify(df: DataFrame, size: int, lateness: int, ms: str = "event_ms", wm: str = "wm",
             start: str = "_w_start") -> DataFrame:
    """Add the tumbling window start and ``lateness_class`` (on_time, late or dropped).

    Every long is taken; a window that starts below the smallest long gets that as its start.
    """
    rest = F.pmod(F.col(ms), F.lit(size))
    out = df.withColumn(start, F.when(F.col(ms) < F.lit(LONG_MIN) + rest, LONG_MIN).otherwise(F.col(ms) - rest))
    close = window_close(F.col(ms), size)
    cls = (F.when(F.col(wm).isNull() | (F.col(wm) < close), F.lit(ON_TIME))
           .when((close > LONG_MAX - lateness) | (F.col(wm) < close + F.lit(lateness)), F.lit(LATE))
           .otherwise(F.lit(DROPPED)))
    return out.withColumn("lateness_class", cls)


def counted_windows(df: DataFrame, size: int, slide: int, ms: str = "event_ms", wm: str = "wm",
                    start: str = "_w_start") -> DataFrame:
    """Assign sliding windows, leaving a row out of any window already closed when it arrived.

    A window ``[s, s + size)`` is closed for a row when ``s + size - 1 <= wm``;
    the row still counts in its other windows.
    """
    from tidemark.operators.windows import assign_windows

    w = assign_windows(df, ms, size, slide, out=start)
    return w.filter(F.col(wm).isNull() | (F.col(start) + F.lit(size - 1) > F.col(wm)))


def firings(events: DataFrame, key: Sequence[str], size: int, order: str, start: str = "_w_start") -> DataFrame:
    """Per key and window: firing 0 with the on-time count, then one firing per late row in ``order``.

    Firing ``k >= 1`` reports the on-time count plus the first ``k`` late rows.
    Expects ``lateness_class`` from ``classify``; dropped rows are not counted.
    """
    from pyspark.sql import Window

    key = list(key)
    on_time = (events.filter(F.col("lateness_class") == ON_TIME)
               .groupBy(*key, start).agg(F.count(F.lit(1)).alias("_on")))
    late = events.filter(F.col("lateness_class") == LATE).select(*key, start, order)
    w = Window.partitionBy(*key, start).orderBy(order)
    late = late.withColumn("firing", F.row_number().over(w))
    cond = [late[k].eqNullSafe(on_time[k]) for k in key] + [late[start] == on_time[start]]
    upd = late.join(on_time, cond, "left").select(
        *[late[k] for k in key], late[start], F.col("firing").cast("int"),
        (F.coalesce(F.col("_on"), F.lit(0)) + F.col("firing")).alias("views"))
    first = on_time.select(*key, start, F.lit(0).alias("firing"), F.col("_on").alias("views"))
    return first.unionByName(upd)
