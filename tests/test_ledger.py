"""Streaming jobs that carry state themselves: the same rows however the input is cut, and after a stop."""

from __future__ import annotations

import os
import random

import pytest

from conftest import assert_matches_sql, data_root, duck_over
from tidemark.operators import joins
from tidemark.plans import clicks as pc
from tidemark.plans import joins as pj
from tidemark.plans import lateness as pl
from tidemark.plans import streams as ps
from tidemark.plans import windows as pw
from tidemark.streaming import steps
from tidemark.streaming.jobs import scratch_dirs
from tidemark.streaming.ledger import Ledger

JOBS = [
    (ps.late_url_counts, pl.LATE_URL_FIRINGS_SQL),
    (ps.payment_reconcile, pj.PAYMENT_OUTCOMES_SQL),
    (ps.url_top_n_streamed, pw.TOP_TWO_URLS_PER_SLIDING_WINDOW_SQL),
    (ps.stream_url_view_count, pl.STREAMED_URL_VIEWS_SQL),
    (ps.stream_window_pv_uv, pl.STREAMED_PV_UV_SQL),
    (ps.split_stream, pc.ROUTED_CLICKS_SQL),
    (ps.click_etl, pc.RENDERED_LINE_MESSAGES_SQL),
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_streamed_rows_equal_the_expected_ones(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder, batches=2), duck_over(folder), sql)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("job,sql", JOBS[:2], ids=[j.__name__ for j, _ in JOBS[:2]])
def test_a_stop_between_two_outputs_loses_and_repeats_nothing(spark, folder, job, sql, monkeypatch):
    place, commit, calls = scratch_dirs(spark, "stop")[0], Ledger.commit, []

    def failing(self, batch, outputs, carried):
        calls.append(batch)
        if len(calls) == 2:  # one output is written, but not the others and no record
            name, table = next(iter(outputs.items()))
            table.write.parquet(f"{place}/outputs/{name}/{batch}-{'0' * 32}")
            raise Stopped
        commit(self, batch, outputs, carried)

    monkeypatch.setattr(Ledger, "commit", failing)
    with pytest.raises(Exception, match="Stopped"):
        job(spark, folder, place=place, batches=3)
    assert len(Ledger(spark, place).batches()) == 1
    assert_matches_sql(job(spark, folder, place=place, batches=3), duck_over(folder), sql)
    assert_matches_sql(job(spark, folder, place=place, batches=3), duck_over(folder), sql)  # all is done: nothing is added


def run_by_hand(spark, step, start, schema, batches):
    """The outputs of a step over lists of rows, one list per micro-batch."""
    out, carried = {}, start(spark)
    for rows in [*batches, None]:
        outputs, carried = step(None if rows is None else spark.createDataFrame(rows, schema), carried)
        for name, table in outputs.items():
            out.setdefault(name, []).append([tuple(r) for r in table.collect()])
    return out


def test_every_long_is_a_time_and_other_lines_are_set_aside(spark):
    low, high = -(1 << 63), (1 << 63) - 1
    lines = [(1, f"a, /x, {low}"), (2, "a, /x, 5000"), (3, "a, /x, 72001"), (4, "b, /x, 9999"), (5, "b, /y, 12"), (6, "no click"), (7, None), (8, f"c, /z, {high}"), (9, "a, /x, 7")]
    whole = run_by_hand(spark, steps.late_counts(), steps.late_counts_start, "line_id long, value string", [lines])
    flat = lambda out: {name: sorted((r for part in parts for r in part), key=str) for name, parts in out.items()}
    for cut in (4, 8):
        parts = run_by_hand(spark, steps.late_counts(), steps.late_counts_start, "line_id long, value string", [lines[:cut], lines[cut:]])
        assert flat(parts) == flat(whole)
    assert [(r[0], r[3], r[4]) for r in flat(whole)["firings"] if r[0] == "/x" and r[1] and r[1].timestamp() == 0] == [("/x", 0, 1)]
    assert {r[0] for r in flat(whole)["late_rows"]} == {4, 5, 9} and {r[0] for r in flat(whole)["quarantine"]} == {6, 7}


def test_late_clicks_update_a_window_across_micro_batches(spark):
    lines = [(1, "a, /x, 1000"), (2, "a, /x, 2000"), (3, "a, /q, 15000"), (4, "b, /x, 3000"), (5, "b, /x, 4000"), (6, "b, /only, 4000")]
    for cut in (2, 4):
        out = run_by_hand(spark, steps.late_counts(), steps.late_counts_start, "line_id long, value string", [lines[:cut], lines[cut:]])
        got = sorted((r[0], r[3], r[4]) for part in out["firings"] for r in part)
        assert got == [("/only", 1, 1), ("/q", 0, 1), ("/x", 0, 2), ("/x", 1, 3), ("/x", 2, 4)]


def test_a_partner_is_waited_for_and_a_later_payment_replaces_the_outcome(spark):
    schema = "side string, order_id string, pay_ms long"
    batches = [[("app", "o1", 1000), ("app", "o2", 1000), ("provider", "o3", 1000)],
               [("provider", "o1", 6000), ("app", "far", 50_000), ("provider", "far", 50_000)],
               [("provider", "o2", 2000), ("app", None, 9), ("app", "end", 60_000), ("provider", "end2", 60_000)]]
    out = run_by_hand(spark, steps.reconciliation(), steps.reconciliation_start, schema, batches)["outcomes"]
    assert out[0] == []
    assert sorted(out[1]) == [("o1", "matched", 1000, 6000), ("o2", "provider_missing", 1000, None), ("o3", "app_missing", None, 1000)]
    assert sorted(out[2]) == [("far", "matched", 50_000, 50_000), ("o2", "matched", 1000, 2000)]
    assert sorted(out[3]) == [("end", "provider_missing", 60_000, None), ("end2", "app_missing", None, 60_000)]
    told = spark.createDataFrame([(*r, i) for i, rows in enumerate(out) for r in rows], "order_id string, outcome string, app_ms long, provider_ms long, batch long")
    sides = [spark.createDataFrame([r[1:] for b in batches for r in b if r[0] == side and r[1]], "order_id string, pay_ms long") for side in ("app", "provider")]
    assert sorted(map(tuple, steps.latest_outcomes(told).collect())) == sorted(map(tuple, joins.reconcile(*sides).collect()))


def test_random_payments_end_as_the_batch_job_has_them(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["app", "provider"]), f"o{rng.randrange(40)}", rng.randrange(40_000)) for _ in range(160)]
    cuts = [rows[i:i + 40] for i in range(0, 160, 40)]
    out = run_by_hand(spark, steps.reconciliation(), steps.reconciliation_start, "side string, order_id string, pay_ms long", cuts)["outcomes"]
    told = spark.createDataFrame([(*r, i) for i, part in enumerate(out) for r in part], "order_id string, outcome string, app_ms long, provider_ms long, batch long")
    sides = [spark.createDataFrame([r[1:] for r in rows if r[0] == side], "order_id string, pay_ms long") for side in ("app", "provider")]
    assert sorted(map(str, steps.latest_outcomes(told).collect())) == sorted(map(str, joins.reconcile(*sides).collect()))
