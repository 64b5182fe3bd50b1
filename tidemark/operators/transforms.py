"""Row-level operators: filters, projections, rule-based explodes, routing, unions.

All are narrow transformations (no shuffle); their predicates are column
expressions, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import format_event


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (null never matches)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``, case-sensitively (null never matches)."""
    return df.filter(F.col(column).startswith(prefix))


def explode_positions(df: DataFrame, ident: str, values: Column, pos: str = "pos",
                      value: str = "value") -> DataFrame:
    """One row per element of the array ``values``: (ident, position, element); a null array emits nothing."""
    return df.select(ident, F.posexplode(values).alias(pos, value)).withColumn(pos, F.col(pos).cast("int"))


def fields_as_text(columns: Sequence[str]) -> Column:
    """The given columns as an array of text (null stays null)."""
    return F.array(*[F.col(c).cast("string") for c in columns])


def explode_by_rules(df: DataFrame, ident: str, rules: Sequence[tuple[Column, Sequence[str]]]) -> DataFrame:
    """First matching rule wins; each rule emits the listed fields as text rows; no match emits nothing."""
    arr = None
    for cond, cols in rules:
        arr = F.when(cond, fields_as_text(cols)) if arr is None else arr.when(cond, fields_as_text(cols))
    return explode_positions(df, ident, arr)


def render_events(df: DataFrame, user: str = "user_name", url: str = "url", ms: str = "event_ms") -> Column:
    return format_event(F.col(user), F.col(url), F.col(ms))


def route(df: DataFrame, rules: Sequence[tuple[str, Column, Sequence[str]]], fields: Sequence[str],
          default: str = "main") -> DataFrame:
    """Tag each row with the first matching route; fields a route does not carry become null."""
    name = None
    for r, cond, _ in rules:
        name = F.when(cond, F.lit(r)) if name is None else name.when(cond, F.lit(r))
    tagged = df.withColumn("route", name.otherwise(F.lit(default)) if name is not None else F.lit(default))
    carried = {r: set(cols) for r, _, cols in rules}
    out = []
    for f in fields:
        keep = F.lit(True)
        for r, cols in carried.items():
            if f not in cols:
                keep = keep & (F.col("route") != F.lit(r))
        out.append(F.when(keep, F.col(f)).alias(f))
    return tagged.select(*[c for c in df.columns if c not in fields], "route", *out)


def split_routes(routed: DataFrame, routes: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per route (the side outputs and the main output)."""
    return {r: routed.filter(F.col("route") == F.lit(r)) for r in routes}


def union_tagged(parts: Sequence[tuple[str, DataFrame]], origin: str = "origin") -> DataFrame:
    """Union by column name, tagging each row with the name of its input; duplicates kept."""
    out = None
    for name, df in parts:
        t = df.select(F.lit(name).alias(origin), *df.columns)
        out = t if out is None else out.unionByName(t)
    return out
