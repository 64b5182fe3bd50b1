"""Row-level click jobs: filters, projections, explodes, routing, unions, parsing, sink payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import format_event
from tidemark.operators import transforms as tr
from tidemark.sources import lines
from tidemark.sources.tables import CHECKOUTS, HIT_LINES, HITS, clicks, read_table

PROBE_USER = "svc_probe"
PREFIX = "ka"
HIT_COLUMNS = ["seq", "user_name", "url", "event_ms", "src_task", "arrived_at"]


def _hits(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, HITS, *cols)


def filter_equals(spark: SparkSession, base: str, user: str = PROBE_USER) -> DataFrame:
    """Clicks of one user, matched byte for byte."""
    return tr.filter_equals(_hits(spark, base, *HIT_COLUMNS), "user_name", user)


def filter_prefix(spark: SparkSession, base: str, prefix: str = PREFIX) -> DataFrame:
    """Clicks of users whose name starts with ``prefix`` (case-sensitive)."""
    return tr.filter_prefix(_hits(spark, base, *HIT_COLUMNS), "user_name", prefix)


def project_user(spark: SparkSession, base: str) -> DataFrame:
    """Every click as (seq, user_name, 1), the input of per-user sums."""
    return _hits(spark, base, "seq", "user_name").withColumn("one", F.lit(1))


def explode_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every click as three text rows: user, url and event time in decimal."""
    df = _hits(spark, base, "seq", "user_name", "url", "event_ms")
    return tr.explode_positions(df, "seq", tr.fields_as_text(["user_name", "url", "event_ms"]))


def explode_conditional(spark: SparkSession, base: str, user: str = PROBE_USER,
                        prefix: str = PREFIX) -> DataFrame:
    """One row for ``user``, three for names starting with ``prefix``, none for the rest."""
    df = _hits(spark, base, "seq", "user_name", "url", "event_ms")
    return tr.explode_by_rules(df, "seq", [
        (F.col("user_name") == F.lit(user), ["user_name"]),
        (F.col("user_name").startswith(prefix), ["user_name", "url", "event_ms"]),
    ])


def process_emit(spark: SparkSession, base: str, user: str = PROBE_USER) -> DataFrame:
    """Each timed click's rendering, preceded for ``user`` by '<user> clicks <url>'."""
    df = clicks(spark, base, "seq", "user_name", "url", "event_ms")
    sentence = F.when(F.col("user_name") == F.lit(user),
                      F.concat(F.col("user_name"), F.lit(" clicks "), F.coalesce(F.col("url"), F.lit("null"))))
    items = F.array_compact(F.array(
        F.when(sentence.isNotNull(), F.struct(F.lit(0).alias("pos"), sentence.alias("text"))),
        F.struct(F.lit(1).alias("pos"), tr.render_events(df).alias("text"))))
    return df.select("seq", F.explode(items).alias("_e")).select("seq", "_e.pos", "_e.text")


def split_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every click with its route."""
    return routed(_hits(spark, base, "seq", "user_name", "url", "event_ms"))


def routed(clicks: DataFrame, user: str = PROBE_USER, page: str = "/checkout") -> DataFrame:
    """Route clicks: the monitor user to 'probe', checkout page views to 'checkout' (no time), else 'main'."""
    return tr.route(clicks.select("seq", "user_name", "url", "event_ms"), [
        ("probe", F.col("user_name") == F.lit(user), ["user_name", "url", "event_ms"]),
        ("checkout", F.col("url") == F.lit(page), ["user_name", "url"]),
    ], ["user_name", "url", "event_ms"]).select("seq", "route", "user_name", "url", "event_ms")


def connect_map(spark: SparkSession, base: str) -> DataFrame:
    """Two differently typed inputs mapped each by its own function to text, then merged."""
    orders = read_table(spark, base, CHECKOUTS, "checkout_id").select(
        F.concat(F.lit("Long: "), F.col("checkout_id").cast("string")).alias("text"))
    hits = _hits(spark, base, "src_task").select(
        F.concat(F.lit("Integer: "), F.col("src_task").cast("string")).alias("text"))
    return tr.union_tagged([("checkouts", orders), ("hits", hits)])


def parse_click_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line with ok and its parsed fields (null when rejected)."""
    return lines.parse_lines(read_table(spark, base, HIT_LINES, "line_id", "value")).select(
        "line_id", "ok", "user_name", "url", "event_ms")


def union_streams(spark: SparkSession, base: str) -> DataFrame:
    """Parsed clicks and clicks parsed from raw lines merged into one stream, nothing deduplicated."""
    a = _hits(spark, base, "seq", "user_name", "url", "event_ms").withColumnRenamed("seq", "id")
    b = lines.accepted_events(read_table(spark, base, HIT_LINES, "line_id", "value")).select(
        F.col("line_id").alias("id"), "user_name", "url", "event_ms")
    return tr.union_tagged([("hits", a), ("hit_lines", b)])


def click_etl(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines parsed and rendered as event strings: the messages published to the output topic."""
    ev = lines.accepted_events(read_table(spark, base, HIT_LINES, "line_id", "value"))
    return ev.select("line_id", format_event(F.col("user_name"), F.col("url"), F.col("event_ms")).alias("value"))


def click_file_lines(spark: SparkSession, base: str) -> DataFrame:
    """The rendered line of every timed click, the content written to the rolling files."""
    df = clicks(spark, base, "seq", "user_name", "url", "event_ms")
    return df.select("seq", tr.render_events(df).alias("line"))


def click_jdbc_rows(spark: SparkSession, base: str) -> DataFrame:
    """The (user_name, url) rows appended to the database table, one per click."""
    return _hits(spark, base, "user_name", "url")


def last_url_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Final content of the user -> url hash: each user's url from the row with the largest seq."""
    df = _hits(spark, base, "seq", "user_name", "url").filter(F.col("user_name").isNotNull())
    return df.groupBy("user_name").agg(F.max_by("url", "seq").alias("url"))


def click_documents(spark: SparkSession, base: str) -> DataFrame:
    """One JSON document {user: url} per click with a user, keyed by seq so retries overwrite."""
    df = _hits(spark, base, "seq", "user_name", "url").filter(F.col("user_name").isNotNull())
    doc = F.to_json(F.create_map(F.col("user_name"), F.col("url")), {"ignoreNullFields": "false"})
    return df.select(F.col("seq").alias("doc_id"), doc.alias("doc"))


# DuckDB text rendering an event like ``format_event``: Event{userID='U', urls='X', timestamp=T}.
def _render_sql(user: str, url: str, ms: str) -> str:
    ts = (f"strftime(make_timestamp({ms} * 1000), '%Y-%m-%d %H:%M:%S') || '.' || "
          f"regexp_replace(lpad(CAST((({ms} % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{{1,2}}$', '')")
    return (f"'Event{{userID=''' || coalesce({user}, 'null') || ''', urls=''' || coalesce({url}, 'null') "
            f"|| ''', timestamp=' || {ts} || '}}'")


# DuckDB text parsing raw click lines: fields split on commas, trimmed of characters up to U+0020.
_PARSED_LINES_SQL = r"""
WITH s AS (SELECT line_id, value, string_split(value, ',') AS f FROM hit_lines),
     t AS (SELECT line_id, value, len(f) AS nf,
                  regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
                  regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l,
                  regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m FROM s),
     p AS (SELECT line_id, value, u, l,
                  CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS ms, nf FROM t)
SELECT line_id, value, coalesce(value IS NOT NULL AND nf >= 3 AND ms IS NOT NULL, false) AS ok,
       u AS user_name, l AS url, ms AS event_ms FROM p
"""

# Expected results (DuckDB) for the row-level jobs.
PROBE_USER_CLICKS_SQL = ("SELECT seq, user_name, url, event_ms, src_task, arrived_at FROM hits "
                         "WHERE user_name = 'svc_probe'")
PREFIXED_USER_CLICKS_SQL = ("SELECT seq, user_name, url, event_ms, src_task, arrived_at FROM hits "
                            "WHERE starts_with(user_name, 'ka')")
USER_ONE_PAIRS_SQL = "SELECT seq, user_name, 1 AS one FROM hits"
CLICK_FIELDS_AS_TEXT_SQL = """
SELECT seq, 0 AS pos, user_name AS value FROM hits
UNION ALL SELECT seq, 1, url FROM hits
UNION ALL SELECT seq, 2, CAST(event_ms AS VARCHAR) FROM hits
"""
CLICK_FIELDS_BY_RULE_SQL = """
SELECT seq, 0 AS pos, user_name AS value FROM hits WHERE user_name = 'svc_probe' OR starts_with(user_name, 'ka')
UNION ALL SELECT seq, 1, url FROM hits WHERE user_name <> 'svc_probe' AND starts_with(user_name, 'ka')
UNION ALL SELECT seq, 2, CAST(event_ms AS VARCHAR) FROM hits
          WHERE user_name <> 'svc_probe' AND starts_with(user_name, 'ka')
"""
RENDERED_CLICKS_WITH_PROBE_SENTENCE_SQL = f"""
SELECT seq, 0 AS pos, user_name || ' clicks ' || coalesce(url, 'null') AS text
FROM hits WHERE event_ms IS NOT NULL AND user_name = 'svc_probe'
UNION ALL SELECT seq, 1, {_render_sql('user_name', 'url', 'event_ms')} FROM hits WHERE event_ms IS NOT NULL
"""
ROUTED_CLICKS_SQL = """
SELECT seq,
       CASE WHEN user_name = 'svc_probe' THEN 'probe' WHEN url = '/checkout' THEN 'checkout' ELSE 'main' END AS route,
       user_name, url,
       CASE WHEN user_name = 'svc_probe' THEN event_ms WHEN url = '/checkout' THEN NULL ELSE event_ms END AS event_ms
FROM hits
"""
CONNECTED_TEXT_SQL = """
SELECT 'checkouts' AS origin, 'Long: ' || CAST(checkout_id AS VARCHAR) AS text FROM checkouts
UNION ALL SELECT 'hits', 'Integer: ' || CAST(src_task AS VARCHAR) FROM hits
"""
PARSED_CLICK_LINES_SQL = f"""
WITH q AS ({_PARSED_LINES_SQL})
SELECT line_id, ok, CASE WHEN ok THEN user_name END AS user_name, CASE WHEN ok THEN url END AS url,
       CASE WHEN ok THEN event_ms END AS event_ms FROM q
"""
MERGED_CLICK_STREAMS_SQL = f"""
WITH q AS ({_PARSED_LINES_SQL})
SELECT 'hits' AS origin, seq AS id, user_name, url, event_ms FROM hits
UNION ALL SELECT 'hit_lines', line_id, user_name, url, event_ms FROM q WHERE ok
"""
RENDERED_LINE_MESSAGES_SQL = f"""
WITH q AS ({_PARSED_LINES_SQL})
SELECT line_id, {_render_sql('user_name', 'url', 'event_ms')} AS value FROM q WHERE ok
"""
RENDERED_CLICK_LINES_SQL = (f"SELECT seq, {_render_sql('user_name', 'url', 'event_ms')} AS line "
                            "FROM hits WHERE event_ms IS NOT NULL")
USER_URL_ROWS_SQL = "SELECT user_name, url FROM hits"
LAST_URL_PER_USER_SQL = """
SELECT user_name, url FROM (SELECT user_name, url, row_number() OVER (PARTITION BY user_name ORDER BY seq DESC) AS r
                            FROM hits WHERE user_name IS NOT NULL) WHERE r = 1
"""
USER_URL_DOCUMENTS_SQL = """
SELECT seq AS doc_id, CAST(json_object(user_name, url) AS VARCHAR) AS doc FROM hits WHERE user_name IS NOT NULL
"""


def buffered_chunks(spark: SparkSession, base: str, shards: int = 4, size: int = 10) -> DataFrame:
    """Each click's writer shard and chunk when delivered in buffered chunks of ten per shard."""
    from tidemark.sinks.writers import chunk_plan

    return chunk_plan(_hits(spark, base, "seq"), shards, size).select("seq", "shard", "chunk")
