"""Steps for :mod:`tidemark.streaming.ledger`: windows with a row-by-row watermark, and payment matching.

The watermark of a row is the largest event time of all earlier rows, in arrival order, minus a delay
and 1.  It is the same however the input is cut into micro-batches, and so are all results here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import joins
from tidemark.operators import lateness as lt
from tidemark.operators.windows import WSTART, assign_windows, window_bounds
from tidemark.sources import lines
from tidemark.streaming.ledger import Carried, Step


def _highest(rows: DataFrame, ms: str, before: int | None) -> int | None:
    now = rows.agg(F.max(ms)).first()[0]
    return before if now is None else now if before is None else max(now, before)


def _passed(close, highest: int | None, delay: int, lateness: int = 0):
    """Whether the watermark after the micro-batch has reached ``close`` plus ``lateness``."""
    return F.lit(False) if highest is None else F.lit(str(highest - delay - 1 - lateness)).cast("decimal(20,0)") >= close


def several_outputs(outputs: Callable[[DataFrame], dict[str, DataFrame]]) -> Step:
    """Deliver each micro-batch to several outputs, which show it together or not at all.  No state."""
    def step(rows: DataFrame | None, carried: Carried):
        return ({} if rows is None else outputs(rows)), carried

    return step


# ---------------------------------------------------------------- windows with corrections

def late_counts_start(spark: SparkSession) -> Carried:
    return Carried({"windows": spark.createDataFrame([], f"url string, {WSTART} long, close long, on_time long, late long, fired boolean")})


def late_counts(size: int = 10_000, delay: int = 2_000, lateness: int = 60_000) -> Step:
    """Views per URL and tumbling window from raw click lines, corrected by each late click.

    Outputs: ``firings`` (firing 0 once the watermark passes the window's end, then one per late click
    within ``lateness``), ``late_rows`` (clicks that came later still) and ``quarantine`` (lines that
    cannot be parsed).  State: the windows that can still change.
    """
    def first(windows: DataFrame) -> DataFrame:
        return windows.select("url", *window_bounds(size), F.lit(0).alias("firing"), F.col("on_time").alias("views"))

    def step(rows: DataFrame | None, carried: Carried):
        before = carried.tables["windows"]
        if rows is None:
            return {"firings": first(before.filter("not fired and on_time > 0"))}, Carried({"windows": before.limit(0)}, carried.numbers)
        parsed = lines.parse_lines(rows)
        events = parsed.filter("ok").select("line_id", "user_name", "url", "event_ms")
        top = carried.numbers.get("highest")
        highest = _highest(events, "event_ms", top)
        marked = lt.classify(lt.bounded_watermark(events, delay, order="line_id", earlier=top), size, lateness, start=WSTART)
        marked = marked.withColumn("close", lt.window_close(F.col("event_ms"), size)).persist()
        key = ["url", WSTART, "close"]
        on_time = marked.filter(F.col("lateness_class") == lt.ON_TIME).groupBy(*key).agg(F.count(F.lit(1)).alias("on_time"))
        late = marked.filter(F.col("lateness_class") == lt.LATE).select(*key, F.lit(0).cast("long").alias("on_time"), F.lit(1).cast("long").alias("late"), "line_id")
        none = F.lit(None).cast("long").alias("line_id")
        known = before.select(*key, "on_time", "late", none, "fired").unionByName(
            on_time.select(*key, "on_time", F.lit(0).cast("long").alias("late"), none, F.lit(False).alias("fired"))).unionByName(late.withColumn("fired", F.lit(False)))
        window = Window.partitionBy("url", WSTART)
        firing = F.sum("late").over(window.orderBy(F.col("line_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
        updates = (known.withColumn("firing", firing).withColumn("views", F.sum("on_time").over(window) + F.col("firing")).filter("line_id is not null")
                   .select("url", *window_bounds(size), F.col("firing").cast("int").alias("firing"), "views"))
        windows = known.groupBy(*key).agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.max("fired").alias("fired"))
        closed = _passed(F.col("close"), highest, delay)
        outputs = {"firings": first(windows.filter(~F.col("fired") & closed & (F.col("on_time") > 0))).unionByName(updates),
                   "late_rows": marked.filter(F.col("lateness_class") == lt.DROPPED).select("line_id", "user_name", "url", "event_ms", "wm"),
                   "quarantine": parsed.filter("not ok").select("line_id", "value")}
        open_windows = windows.filter(~_passed(F.col("close"), highest, delay, lateness)).withColumn("fired", F.col("fired") | closed)
        return outputs, Carried({"windows": open_windows.select(*before.columns)}, {"highest": highest}, [marked])

    return step


# ---------------------------------------------------------------- windows given out once

def window_counts_start(spark: SparkSession, key: str) -> Carried:
    return Carried({"windows": spark.createDataFrame([], f"{key} string, {WSTART} long, n long")})


def window_counts(key: str, size: int, slide: int, finish: Callable[[DataFrame], DataFrame], lateness: int = 0, order: str = "seq") -> Step:
    """Rows per ``key`` and sliding window, given out once per window as ``finish`` makes them.

    A row counts in each of its windows that the watermark has not passed by ``lateness``, and is listed
    in ``late_rows`` with those that it has.  ``finish`` gets all keys of a window (``key``, start, ``n``).
    """
    def step(rows: DataFrame | None, carried: Carried):
        before = carried.tables["windows"]
        if rows is None:
            return {"windows": finish(before)}, Carried({"windows": before.limit(0)}, carried.numbers)
        top = carried.numbers.get("highest")
        highest = _highest(rows, "event_ms", top)
        placed = assign_windows(lt.bounded_watermark(rows.select(order, key, "event_ms"), 0, order=order, earlier=top), "event_ms", size, slide)
        in_time = F.coalesce(F.col("wm") < F.col(WSTART) + F.lit(size - 1 + lateness), F.lit(True))
        counted = placed.filter(in_time).groupBy(key, WSTART).agg(F.count(F.lit(1)).alias("n"))
        windows = before.unionByName(counted).groupBy(key, WSTART).agg(F.sum("n").alias("n")).persist()
        closed = _passed(F.col(WSTART) + F.lit(size - 1), highest, 0, lateness)
        return ({"windows": finish(windows.filter(closed)), "late_rows": placed.filter(~in_time).select(order, key, "event_ms", *window_bounds(size))},
                Carried({"windows": windows.filter(~closed)}, {"highest": highest}, [windows]))

    return step


# ---------------------------------------------------------------- payments that wait for each other

def reconciliation_start(spark: SparkSession) -> Carried:
    return Carried({"orders": spark.createDataFrame([], "order_id string, app_ms long, provider_ms long, told_app long, told_provider long, told boolean")})


def reconciliation(app_wait: int = 5_000, provider_wait: int = 0) -> Step:
    """Match payments of two feeds (``side`` is app or provider) by order, and report partners that never came.

    An order's outcome is given out once both sides have waited long enough, by event time: the time that
    both feeds have reached.  A later payment of the same order replaces the earlier one; if that comes
    after the outcome, a new outcome follows in a later micro-batch and replaces the first
    (:func:`latest_outcomes`).  State: the latest payment of each order on each side.
    """
    def step(rows: DataFrame | None, carried: Carried):
        before = carried.tables["orders"]
        numbers = dict(carried.numbers)
        orders = before
        if rows is not None:
            for side in ("app", "provider"):
                numbers[side] = _highest(rows.filter(F.col("side") == side), "pay_ms", numbers.get(side))
            new = rows.filter("order_id is not null").select("order_id", *(F.when(F.col("side") == side, F.col("pay_ms")).alias(f"{side}_ms") for side in ("app", "provider")))
            orders = before.unionByName(new, allowMissingColumns=True).groupBy("order_id").agg(*(F.max(c).alias(c) for c in before.columns[1:])).withColumn(
                "told", F.coalesce("told", F.lit(False)) & F.col("app_ms").eqNullSafe(F.col("told_app")) & F.col("provider_ms").eqNullSafe(F.col("told_provider")))
        reached = None if None in (numbers.get("app"), numbers.get("provider")) else min(numbers["app"], numbers["provider"])
        waits = F.greatest(F.col("app_ms").cast("decimal(20,0)") + app_wait, F.col("provider_ms").cast("decimal(20,0)") + provider_wait)
        due = ~F.col("told") & (F.lit(True) if rows is None else F.lit(False) if reached is None else F.lit(reached) > waits)
        orders = orders.withColumn("due", due).persist()
        ready = orders.filter("due")
        outcomes = joins.reconcile(*(ready.filter(f"{side}_ms is not null").select("order_id", F.col(f"{side}_ms").alias("pay_ms")) for side in ("app", "provider")),
                                   app_wait=app_wait, provider_wait=provider_wait)
        told = lambda side: F.when(F.col("due"), F.col(f"{side}_ms")).otherwise(F.col(f"told_{side}")).alias(f"told_{side}")
        after = orders.select("order_id", "app_ms", "provider_ms", told("app"), told("provider"), (F.col("told") | F.col("due")).alias("told"))
        return {"outcomes": outcomes}, Carried({"orders": after}, numbers, [orders])

    return step


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The outcomes that no later micro-batch has replaced."""
    last = F.max("batch").over(Window.partitionBy("order_id"))
    return outcomes.withColumn("_last", last).filter(F.col("batch") == F.col("_last")).drop("_last", "batch")
