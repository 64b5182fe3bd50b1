"""Jobs that join checkouts, clicks, payments and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ms_to_ts
from tidemark.operators import joins
from tidemark.operators.windows import window_bounds
from tidemark.sources.tables import (APP_PAYMENTS, CHECKOUTS, PROVIDER_PAYMENTS, USER_DIM, clicks,
                                     read_table)

WINDOW = 5000
BEFORE, AFTER = -5000, 10000


def _checkouts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CHECKOUTS, "checkout_id", "user_name", "checkout_ms")


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return clicks(spark, base, "seq", "user_name", "event_ms")


def window_join(spark: SparkSession, base: str) -> DataFrame:
    """Each checkout paired with every click of its user in the same tumbling 5 s window."""
    j = joins.window_join(_checkouts(spark, base), _clicks(spark, base), "user_name", "checkout_ms",
                          "event_ms", WINDOW)
    return j.select("checkout_id", "seq", "user_name", ms_to_ts(F.col("_w")).alias("window_start"),
                    "checkout_ms", "event_ms")


# Expected result (DuckDB): checkout/click pairs per user and tumbling 5 s window.
CHECKOUT_CLICK_PAIRS_PER_WINDOW_SQL = """
SELECT c.checkout_id, h.seq, c.user_name, make_timestamp((c.checkout_ms - c.checkout_ms % 5000) * 1000) AS window_start,
       c.checkout_ms, h.event_ms
FROM checkouts c JOIN hits h
  ON c.user_name = h.user_name AND h.event_ms IS NOT NULL
 AND c.checkout_ms - c.checkout_ms % 5000 = h.event_ms - h.event_ms % 5000
"""


def window_outer_join(spark: SparkSession, base: str) -> DataFrame:
    """The window join that also keeps clicks without a checkout in their user and window."""
    j = joins.window_join(_checkouts(spark, base), _clicks(spark, base), "user_name", "checkout_ms",
                          "event_ms", WINDOW, how="right")
    return j.select("checkout_id", "seq", "user_name", ms_to_ts(F.col("_w")).alias("window_start"))


# Expected result (DuckDB): right outer window join, clicks kept when they have no checkout.
CLICKS_WITH_OPTIONAL_CHECKOUT_PER_WINDOW_SQL = """
SELECT c.checkout_id, h.seq, h.user_name, make_timestamp((h.event_ms - h.event_ms % 5000) * 1000) AS window_start
FROM checkouts c RIGHT JOIN (SELECT * FROM hits WHERE event_ms IS NOT NULL) h
  ON c.user_name = h.user_name AND c.checkout_ms - c.checkout_ms % 5000 = h.event_ms - h.event_ms % 5000
"""


def interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Each checkout paired with its user's clicks from 5 s before to 10 s after it."""
    j = joins.interval_join(_checkouts(spark, base), _clicks(spark, base), "user_name", "checkout_ms",
                            "event_ms", BEFORE, AFTER)
    return j.select("checkout_id", "seq", "user_name", "checkout_ms", "event_ms")


# Expected result (DuckDB): checkout/click pairs within [-5 s, +10 s].
CHECKOUT_CLICK_PAIRS_IN_INTERVAL_SQL = """
SELECT c.checkout_id, h.seq, c.user_name, c.checkout_ms, h.event_ms
FROM checkouts c JOIN hits h
  ON c.user_name = h.user_name AND h.event_ms BETWEEN c.checkout_ms - 5000 AND c.checkout_ms + 10000
"""


def checkout_click_counts(spark: SparkSession, base: str) -> DataFrame:
    """For every distinct checkout, the number of its user's clicks from 5 s before to 10 s after."""
    orders = _checkouts(spark, base).distinct()
    pairs = joins.interval_join(orders, _clicks(spark, base), "user_name", "checkout_ms", "event_ms",
                                BEFORE, AFTER)
    counts = pairs.groupBy("checkout_id").agg(F.count(F.lit(1)).alias("clicks"))
    return orders.join(counts, on="checkout_id", how="left").select(
        "checkout_id", "user_name", "checkout_ms", F.coalesce("clicks", F.lit(0)).alias("clicks"))


# Expected result (DuckDB): clicks near each distinct checkout, zero when none.
CLICKS_NEAR_EACH_CHECKOUT_SQL = """
WITH c AS (SELECT DISTINCT checkout_id, user_name, checkout_ms FROM checkouts)
SELECT c.checkout_id, c.user_name, c.checkout_ms, count(h.seq) AS clicks
FROM c LEFT JOIN hits h
  ON c.user_name = h.user_name AND h.event_ms BETWEEN c.checkout_ms - 5000 AND c.checkout_ms + 10000
GROUP BY 1, 2, 3
"""


def window_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per user and tumbling 5 s window, the checkout ids and click seqs on each side."""
    return joins.window_cogroup(_checkouts(spark, base), _clicks(spark, base), "user_name", "checkout_ms",
                                "event_ms", "checkout_id", "seq", WINDOW)


def history_join(spark: SparkSession, base: str) -> DataFrame:
    """Every checkout paired with every click of the same user, however far apart in time."""
    left = _checkouts(spark, base)
    right = read_table(spark, base, "hits", "seq", "user_name")
    return joins.all_pairs(left, right, "user_name", "seq").select("checkout_id", "seq", "user_name")


# Expected result (DuckDB): all checkout/click pairs of a user.
CHECKOUT_CLICK_PAIRS_PER_USER_SQL = """
SELECT c.checkout_id, h.seq, c.user_name FROM checkouts c JOIN hits h ON c.user_name = h.user_name
"""


def broadcast_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every click with its user's segment and country from the small user table."""
    users = read_table(spark, base, USER_DIM, "user_name", "segment", "country")
    hits = read_table(spark, base, "hits", "seq", "user_name", "url", "event_ms")
    return joins.enrich(hits, users, "user_name").select(
        "seq", "user_name", "url", "event_ms", "segment", "country")


# Expected result (DuckDB): clicks left-joined to the user table.
CLICKS_WITH_USER_SEGMENT_SQL = """
SELECT h.seq, h.user_name, h.url, h.event_ms, u.segment, u.country
FROM hits h LEFT JOIN user_dim u ON h.user_name = u.user_name
"""


def _payments(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, base, APP_PAYMENTS, "order_id", "pay_ms"),
            read_table(spark, base, PROVIDER_PAYMENTS, "order_id", "pay_ms"))


def payment_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """App payments matched with provider records by order id: matched or partner missing."""
    app, provider = _payments(spark, base)
    return joins.reconcile(app, provider)


# Expected result (DuckDB): reconciliation outcomes per order id.
PAYMENT_OUTCOMES_SQL = """
WITH a AS (SELECT order_id, max(pay_ms) AS a FROM app_payments WHERE order_id IS NOT NULL GROUP BY 1),
     p AS (SELECT order_id, max(pay_ms) AS p FROM provider_payments WHERE order_id IS NOT NULL GROUP BY 1),
     j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, a.a, p.p,
                  (a.a IS NOT NULL AND p.p IS NOT NULL AND p.p BETWEEN a.a AND a.a + 5000) AS m
           FROM a FULL JOIN p ON a.order_id = p.order_id)
SELECT order_id, 'matched' AS outcome, a AS app_ms, p AS provider_ms FROM j WHERE m
UNION ALL SELECT order_id, 'provider_missing', a, NULL FROM j WHERE NOT m AND a IS NOT NULL
UNION ALL SELECT order_id, 'app_missing', NULL, p FROM j WHERE NOT m AND p IS NOT NULL
"""


def reconcile_hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of reconciliation outcomes, each timed by its app time, else its provider time."""
    rows = payment_reconcile(spark, base).withColumn("_t", F.coalesce("app_ms", "provider_ms"))
    hour = 3600000
    g = rows.withColumn("_w_start", F.col("_t") - F.pmod(F.col("_t"), F.lit(hour))).groupBy(
        "_w_start", "outcome").agg(F.count(F.lit(1)).alias("orders"))
    return g.select(window_bounds(hour)[0], "outcome", "orders")


# Expected result (DuckDB): hourly reconciliation outcome counts.
HOURLY_PAYMENT_OUTCOMES_SQL = f"""
WITH o AS ({PAYMENT_OUTCOMES_SQL})
SELECT make_timestamp((coalesce(app_ms, provider_ms) - coalesce(app_ms, provider_ms) % 3600000) * 1000)
       AS window_start, outcome, count(*) AS orders
FROM o GROUP BY 1, 2
"""


def hourly_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: clicks, distinct users, distinct checkouts and matched payments, as one funnel row.

    Each measure is a partial-aggregated hourly count over its own table; the
    three small hourly tables are then joined on the hour (full outer, so an
    hour with only one kind of activity still appears, with zeros elsewhere).
    """
    hour = 3600000

    def start(c: str):
        return F.col(c) - F.pmod(F.col(c), F.lit(hour))

    per_user = (clicks(spark, base, "user_name", "event_ms").withColumn("_h", start("event_ms"))
                .groupBy("_h", "user_name").agg(F.count(F.lit(1)).alias("_n")))
    views = per_user.groupBy("_h").agg(F.sum("_n").alias("clicks"), F.count("user_name").alias("users"))
    orders = (_checkouts(spark, base).distinct().withColumn("_h", start("checkout_ms"))
              .groupBy("_h").agg(F.count(F.lit(1)).alias("checkouts")))
    paid = (payment_reconcile(spark, base).filter(F.col("outcome") == "matched").withColumn("_h", start("app_ms"))
            .groupBy("_h").agg(F.count(F.lit(1)).alias("paid")))
    j = views.join(orders, "_h", "full").join(paid, "_h", "full")
    return j.select(F.timestamp_millis(F.col("_h")).alias("window_start"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("clicks", "users", "checkouts", "paid")])


# Expected result (DuckDB): the hourly funnel.
HOURLY_FUNNEL_SQL = f"""
WITH v AS (SELECT event_ms - event_ms % 3600000 AS h, count(*) AS clicks, count(DISTINCT user_name) AS users
           FROM hits WHERE event_ms IS NOT NULL GROUP BY 1),
     o AS (SELECT checkout_ms - checkout_ms % 3600000 AS h, count(*) AS checkouts
           FROM (SELECT DISTINCT checkout_id, user_name, checkout_ms FROM checkouts) GROUP BY 1),
     p AS (SELECT app_ms - app_ms % 3600000 AS h, count(*) AS paid FROM ({PAYMENT_OUTCOMES_SQL})
           WHERE outcome = 'matched' GROUP BY 1),
     hs AS (SELECT h FROM v UNION SELECT h FROM o UNION SELECT h FROM p)
SELECT make_timestamp(hs.h * 1000) AS window_start, coalesce(v.clicks, 0) AS clicks, coalesce(v.users, 0) AS users,
       coalesce(o.checkouts, 0) AS checkouts, coalesce(p.paid, 0) AS paid
FROM hs LEFT JOIN v ON hs.h = v.h LEFT JOIN o ON hs.h = o.h LEFT JOIN p ON hs.h = p.h
"""


# Expected result (DuckDB): per user and tumbling 5 s window, the sorted ids of each side.
CHECKOUTS_AND_CLICKS_PER_WINDOW_SQL = """
WITH t AS (SELECT user_name, checkout_ms - checkout_ms % 5000 AS ws, checkout_id AS l, NULL::BIGINT AS r FROM checkouts
           UNION ALL
           SELECT user_name, event_ms - event_ms % 5000, NULL, seq FROM hits WHERE event_ms IS NOT NULL),
     g AS (SELECT user_name, ws, coalesce(list_sort(list(l) FILTER (WHERE l IS NOT NULL)), []::BIGINT[]) AS left_ids,
                  coalesce(list_sort(list(r) FILTER (WHERE r IS NOT NULL)), []::BIGINT[]) AS right_seqs
           FROM t GROUP BY user_name, ws)
SELECT user_name, make_timestamp(ws * 1000) AS window_start, left_ids, right_seqs,
       CAST(len(left_ids) AS BIGINT) AS n_left, CAST(len(right_seqs) AS BIGINT) AS n_right FROM g
"""
