"""Small worked examples with known answers, run through the registered jobs.

Each test writes its rows as a tiny table folder and calls the job on it.
Arrival order is the row order (seq 1, 2, ...).
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tidemark.plans import clicks as pc
from tidemark.plans import joins as pj
from tidemark.plans import lateness as pl
from tidemark.plans import windows as pw

SCHEMAS = {
    "hits": "seq long, user_name string, url string, event_ms long, src_task int, arrived_at timestamp",
    "hit_lines": "line_id long, topic_part int, value string, read_at timestamp",
    "text_lines": "line_key long, path string, line_no int, line string",
    "checkouts": "checkout_id long, user_name string, checkout_ms long",
    "app_payments": "order_id string, origin string, pay_ms long",
    "provider_payments": "order_id string, origin string, status string, pay_ms long",
    "user_dim": "user_name string, segment string, country string, signup_ms long",
}
T0 = dt.datetime(2025, 6, 1)

# A made-up morning in a tea shop: equal times, times out of order, and a page that overtakes another.
VISITS = [("ana", "/tea", 1500), ("raj", "/mugs", 2500), ("li", "/tea", 2600), ("ana", "/pots", 4200),
          ("raj", "/mugs", 3100), ("li", "/cups", 6400), ("raj", "/tea", 6400), ("ana", "/tea", 5100)]


def tables(spark, **rows) -> str:
    base = tempfile.mkdtemp(prefix="tidemark-fixture-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{base}/{name}.parquet")
    return base


def hits(events):
    return [(i + 1, u, url, ms, 0, T0 + dt.timedelta(seconds=i)) for i, (u, url, ms) in enumerate(events)]


def rows(df, *cols):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


def ms(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if ts.tzinfo is None else \
        int(ts.timestamp() * 1000)


def test_last_url_per_user(spark):
    got = dict(rows(pc.last_url_per_user(spark, tables(spark, hits=hits(VISITS))), "user_name", "url"))
    assert got == {"ana": "/tea", "raj": "/tea", "li": "/cups"}


def test_session_windows_merge_at_exact_gap(spark):
    events = [*VISITS, ("li", "/tea", 4600)]  # 2,000 ms after li's first click
    got = rows(pw.session_window_count(spark, tables(spark, hits=hits(events))),
               "user_name", "window_start", "window_end", "events")
    assert [(u, ms(s), ms(e), n) for u, s, e, n in got] == [
        ("ana", 1500, 3500, 1), ("ana", 4200, 7100, 2), ("li", 2600, 8400, 3), ("raj", 2500, 5100, 2),
        ("raj", 6400, 8400, 1)]


def test_window_avg_time(spark):
    got = rows(pw.window_avg_time(spark, tables(spark, hits=hits(VISITS))), "user_name", "avg_ms")
    assert dict(got) == {"ana": 3600, "raj": 4000, "li": 4500}


def test_window_pv_uv(spark):
    got = rows(pw.window_pv_uv(spark, tables(spark, hits=hits(VISITS))), "window_start", "pv", "uv")
    assert [(ms(s), pv, uv) for s, pv, uv in got] == [
        (-8000, 1, 1), (-6000, 4, 3), (-4000, 6, 3), (-2000, 8, 3), (0, 8, 3), (2000, 7, 3), (4000, 4, 3), (6000, 2, 2)]


@pytest.mark.parametrize("job", [pw.url_top_n_keyed, pw.url_top_n_all])
def test_top_two_urls(spark, job):
    got = rows(job(spark, tables(spark, hits=hits(VISITS))), "window_start", "rank", "url", "views")
    assert [(ms(s), r, u, v) for s, r, u, v in got] == [
        (-5000, 1, "/mugs", 2), (-5000, 2, "/tea", 2), (0, 1, "/tea", 4), (0, 2, "/mugs", 2),
        (5000, 1, "/tea", 2), (5000, 2, "/cups", 1)]


def test_window_join(spark):
    orders = [(11, "ana", 4999), (12, "ana", 5000), (13, "raj", 12_345), (14, "raj", 14_999)]
    clicks = [("ana", "/tea", 0), ("ana", "/pots", 9999), ("raj", "/mugs", 10_000), ("raj", "/tea", 15_000), ("li", "/cups", 5000)]
    base = tables(spark, checkouts=orders, hits=hits(clicks))
    got = rows(pj.window_join(spark, base), "user_name", "checkout_ms", "event_ms")
    assert got == [("ana", 4999, 0), ("ana", 5000, 9999), ("raj", 12_345, 10_000), ("raj", 14_999, 10_000)]
    outer = pj.window_outer_join(spark, base).select("seq", "checkout_id").collect()
    assert sorted((r.seq, r.checkout_id or 0) for r in outer) == [(1, 11), (2, 12), (3, 13), (3, 14), (4, 0), (5, 0)]


def test_interval_join_includes_both_bounds(spark):
    orders = [(1, "ana", 8000), (2, "raj", 9000), (3, "li", 30_000)]
    clicks = [("ana", "/tea", 3000), ("ana", "/pots", 2999), ("raj", "/mugs", 19_000), ("raj", "/tea", 19_001),
              ("li", "/cups", 31_000), ("ana", "/cups", 31_000)]
    got = rows(pj.interval_join(spark, tables(spark, checkouts=orders, hits=hits(clicks))),
               "user_name", "checkout_ms", "event_ms")
    assert got == [("ana", 8000, 3000), ("li", 30_000, 31_000), ("raj", 9000, 19_000)]


def test_reconcile(spark):
    app = [("ord-71", "web", 60_000), ("ord-72", "mini", 61_500), ("ord-73", "app", 64_000), ("ord-74", "web", 70_000)]
    provider = [("ord-71", "gateway-a", "succeeded", 61_200), ("ord-74", "gateway-b", "succeeded", 70_300)]
    got = rows(pj.payment_reconcile(spark, tables(spark, app_payments=app, provider_payments=provider)),
               "order_id", "outcome")
    assert got == [("ord-71", "matched"), ("ord-72", "provider_missing"), ("ord-73", "provider_missing"), ("ord-74", "matched")]


def test_bounded_watermark(spark):
    got = rows(pl.watermark_bounded(spark, tables(spark, hits=hits(VISITS))), "seq", "wm", "is_late")
    assert [(w, late) for _, w, late in got] == [
        (None, False), (499, False), (1499, False), (1599, False), (3199, True), (3199, False), (5399, False), (5399, True)]


def test_allowed_lateness_and_side_output(spark):
    times = [1000, 2000, 10000, 9000, 12000, 8000, 72000, 7000]
    base = tables(spark, hits=hits([("u", "/x", t) for t in times]),
                  hit_lines=[(i + 1, 0, f"u, /x, {t}", T0) for i, t in enumerate(times)])
    fired = rows(pl.late_url_counts(spark, base), "window_start", "firing", "views")
    assert [(ms(s), f, v) for s, f, v in fired] == [(0, 0, 3), (0, 1, 4), (10000, 0, 2), (70000, 0, 1)]
    assert rows(pl.late_side_output(spark, base), "seq") == [(8,)]


def test_rendered_event(spark):
    got = rows(pc.click_file_lines(spark, tables(spark, hits=hits(VISITS[:1]))), "line")
    assert got == [("Event{userID='ana', urls='/tea', timestamp=1970-01-01 00:00:01.5}",)]
