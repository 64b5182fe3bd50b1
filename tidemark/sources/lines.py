"""Raw click lines (``user, url, epoch_ms``) parsed into typed click events.

A line is split on every comma and each field is trimmed of all characters up
to U+0020.  Fields one to three are user, url and time; later fields are
ignored.  A line is accepted only when it is non-null, has at least three
fields and its time is an optional sign then ASCII digits that fit a long.
Rejected lines keep their id and raw value for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ms_to_ts, parse_long_strict, trim_field


def parse_lines(df: DataFrame, ident: str = "line_id", value: str = "value") -> DataFrame:
    """Add ok, user_name, url and event_ms (all null when ok is false)."""
    parts = F.split(F.col(value), ",", -1)
    ms = parse_long_strict(trim_field(F.get(parts, 2)))
    ok = F.col(value).isNotNull() & (F.size(parts) >= 3) & ms.isNotNull()
    parsed = df.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return parsed.select(
        *df.columns, "ok",
        F.when(F.col("ok"), trim_field(F.get(parts, 0))).alias("user_name"),
        F.when(F.col("ok"), trim_field(F.get(parts, 1))).alias("url"),
        F.when(F.col("ok"), ms).alias("event_ms"))


def accepted_events(df: DataFrame, ident: str = "line_id", value: str = "value") -> DataFrame:
    """Accepted lines as events: ident, user_name, url, event_ms, ts."""
    p = parse_lines(df, ident, value).filter(F.col("ok"))
    return p.select(ident, "user_name", "url", "event_ms", ms_to_ts(F.col("event_ms")).alias("ts"))


def rejected_lines(df: DataFrame, ident: str = "line_id", value: str = "value") -> DataFrame:
    """Lines that cannot be parsed, with their id and raw value."""
    return parse_lines(df, ident, value).filter(~F.col("ok")).select(ident, value)
