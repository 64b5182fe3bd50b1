"""Prefix (running) aggregates in arrival order that stay distributed under skew.

A running aggregate is a window ``partitionBy(keys).orderBy(order)`` with an
unbounded-preceding frame.  Written that way, one task holds all rows of a key,
and with no key one task holds the whole table.  Here the order column is cut at its
quantiles into ranges ("buckets") of about equally many rows instead, so a few
far-off values do not put all others into one range:

1. inside each (key, bucket) a window computes the aggregate of the bucket's own
   earlier rows;
2. a grouped aggregate gives one row per (key, bucket), and a window over that
   small table carries the aggregate of all earlier buckets of the key;
3. an equi-join on (key, bucket) combines carry and local value.

Only associative aggregates are offered: max, min, sum, count, first and
previous-row ("last before").  Null keys form their own group: each key is
replaced by a non-null pair (is-null flag, value or default) so joins and
partitioning stay plain equi-keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target rows per bucket when the width is derived from the data.
DEFAULT_BUCKET_ROWS = 1 << 20

_BKT = "_scan_bkt"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output name, kind, value expression, frame.

    ``kind`` is one of max, min, sum, count, first, prev, collect (the list of
    values so far, in order; its output grows with the square of a key's rows).
    ``inclusive`` means the
    frame ends at the current row; otherwise it ends just before it.  ``prev``
    is always exclusive: the value of the previous row of the key.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.lit(None).cast(dtype)
    return F.lit(0).cast(dtype)


def null_safe_keys(df: DataFrame, keys: list[str], prefix: str = "_nk") -> tuple[DataFrame, list[str]]:
    """Replace each key by a non-null (is_null, value) pair; returns new key names."""
    out: list[str] = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for i, k in enumerate(keys):
        flag, val = f"{prefix}{i}_n", f"{prefix}{i}_v"
        df = df.withColumn(flag, F.col(k).isNull()).withColumn(
            val, F.coalesce(F.col(k), _default_for(types[k])))
        out += [flag, val]
    return df, out


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> tuple[int, int, int]:
    """(low, width, buckets) for cutting ``order`` into ranges of equal width, of about ``rows_per_bucket`` rows on average."""
    lo, hi, n = df.agg(F.min(order), F.max(order), F.count(order)).first()
    if not n:
        return 0, 1, 1
    span = int(hi) - int(lo) + 1
    width = max(1, -(-span // max(1, -(-int(n) // max(1, rows_per_bucket)))))
    return int(lo), width, -(-span // width)


@dataclass(frozen=True)
class Ranges:
    """Cuts of an order column at its quantiles, to share between scans over the same column."""

    rows: int
    cuts: tuple[float, ...]

    def reversed(self) -> Ranges:
        """The ranges of the column's negative."""
        return Ranges(self.rows, tuple(sorted(-c for c in self.cuts)))


def scan_ranges(df: DataFrame, *orders: str, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> list[Ranges]:
    """Ranges of about ``rows_per_bucket`` rows for each order column, and at least two per core.

    One small aggregate finds them; only a table with more rows than the cores can take at once needs a second one.
    """
    def quantiles(buckets: int) -> tuple[int, list[tuple[float, ...]]]:
        steps = [i / buckets for i in range(1, buckets)]
        found = df.agg(F.count(F.lit(1)), *(F.percentile_approx(o, steps, max(10_000, 20 * buckets)) for o in orders)).first()
        return int(found[0]), [tuple(sorted({float(c) for c in cuts or ()})) for cuts in found[1:]]

    buckets = max(2, 2 * df.sparkSession.sparkContext.defaultParallelism)
    rows, cuts = quantiles(buckets)
    if rows > buckets * rows_per_bucket:
        _, cuts = quantiles(-(-rows // rows_per_bucket))
    return [Ranges(rows, own) for own in cuts]


def _bucketed(df: DataFrame, order: str, ranges: Ranges, name: str = _BKT) -> DataFrame:
    """Add ``name``: the number of the range that holds ``order``."""
    from pyspark.ml.feature import Bucketizer

    splits = [-float("inf"), *ranges.cuts, float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_scan_at", outputCol=name).transform(df.withColumn("_scan_at", F.col(order).cast("double")))
    return placed.withColumn(name, F.col(name).cast("int")).drop("_scan_at")


def _local_expr(a: Agg, w: Window, is_first_in_bucket: Column) -> Column:
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)
    if a.kind == "max":
        return F.max(a.expr).over(frame)
    if a.kind == "min":
        return F.min(a.expr).over(frame)
    if a.kind == "sum":
        return F.sum(a.expr).over(frame)
    if a.kind == "count":
        return F.count(a.expr).over(frame)
    if a.kind == "first":
        return F.first(a.expr).over(frame)
    if a.kind == "prev":
        return F.lag(a.expr, 1).over(w)
    if a.kind == "collect":
        return F.collect_list(a.expr).over(frame)
    raise ValueError(f"unknown running aggregate kind {a.kind!r}")


def _bucket_expr(a: Agg, order: Column) -> Column:
    if a.kind == "max":
        return F.max(a.expr)
    if a.kind == "min":
        return F.min(a.expr)
    if a.kind == "sum":
        return F.sum(a.expr)
    if a.kind == "count":
        return F.count(a.expr)
    if a.kind == "first":
        return F.min_by(a.expr, order)
    if a.kind == "prev":
        return F.max_by(a.expr, order)
    if a.kind == "collect":
        kept = F.when(a.expr.isNotNull(), F.struct(order.alias("o"), a.expr.alias("v")))
        ordered = F.array_sort(F.collect_list(kept))
        return F.transform(ordered, lambda e: e["v"])
    raise ValueError(a.kind)


def _carry_expr(a: Agg, col: str, wb: Window) -> Column:
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    if a.kind == "max":
        return F.max(col).over(earlier)
    if a.kind == "min":
        return F.min(col).over(earlier)
    if a.kind in ("sum", "count"):
        return F.sum(col).over(earlier)
    if a.kind == "first":
        return F.first(col).over(earlier)
    if a.kind == "prev":
        return F.lag(col, 1).over(wb)
    if a.kind == "collect":
        return F.flatten(F.collect_list(col).over(earlier))
    raise ValueError(a.kind)


def _combine(a: Agg, carry: Column, local: Column, has_prior: Column, first_in_bucket: Column) -> Column:
    if a.kind == "max":
        return F.greatest(carry, local)
    if a.kind == "min":
        return F.least(carry, local)
    if a.kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if a.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if a.kind == "first":
        return F.when(has_prior, carry).otherwise(local)
    if a.kind == "prev":
        return F.when(first_in_bucket, carry).otherwise(local)
    if a.kind == "collect":
        return F.when(has_prior, F.concat(carry, local)).otherwise(local)
    raise ValueError(a.kind)


def running(df: DataFrame, keys: list[str], order: str | list[str], aggs: list[Agg],
            rows_per_bucket: int = DEFAULT_BUCKET_ROWS, ranges: Ranges | None = None) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows in ``order``.

    ``order`` (one column, or several compared left to right) must be unique
    within a key.  Buckets are ranges of its first, integral column, cut as
    ``ranges`` says.  With no keys the scan is global.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    lead = order_cols[0]
    order_key = F.col(lead) if len(order_cols) == 1 else F.struct(*order_cols)
    ranges = ranges or scan_ranges(df, lead, rows_per_bucket=rows_per_bucket)[0]
    nk_df, nkeys = null_safe_keys(df, keys)
    if not ranges.cuts or nkeys and ranges.rows <= rows_per_bucket:  # no key has more rows than fit one range
        w = Window.partitionBy(*(nkeys or [F.lit(0)])).orderBy(*order_cols)
        first = F.row_number().over(w) == 1
        out = nk_df
        for a in aggs:
            out = out.withColumn(a.name, _local_expr(a, w, first))
        return out.drop(*nkeys)

    b = _bucketed(nk_df, lead, ranges)
    if any(a.kind == "collect" for a in aggs):
        # The lists are far larger than the rows they come from, so tasks must not be merged by the size of the rows.
        parts = max(len(ranges.cuts) + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        b = b.repartition(parts, *nkeys, _BKT)
    w = Window.partitionBy(*nkeys, _BKT).orderBy(*order_cols)
    first_col = "_scan_first"
    local = b.withColumn(first_col, F.row_number().over(w) == 1)
    for i, a in enumerate(aggs):
        local = local.withColumn(f"_scan_l{i}", _local_expr(a, w, F.col(first_col)))

    per_bucket = b.groupBy(*nkeys, _BKT).agg(*[_bucket_expr(a, order_key).alias(f"_scan_b{i}")
                                               for i, a in enumerate(aggs)])
    wb = Window.partitionBy(*nkeys).orderBy(_BKT) if nkeys else Window.orderBy(_BKT)
    carry = per_bucket.select(
        *nkeys, _BKT,
        (F.count(F.lit(1)).over(wb.rowsBetween(Window.unboundedPreceding, -1)) > 0).alias("_scan_prior"),
        *[_carry_expr(a, f"_scan_b{i}", wb).alias(f"_scan_c{i}") for i, a in enumerate(aggs)])

    joined = local.join(carry, on=[*nkeys, _BKT], how="left")
    for i, a in enumerate(aggs):
        joined = joined.withColumn(a.name, _combine(
            a, F.col(f"_scan_c{i}"), F.col(f"_scan_l{i}"), F.col("_scan_prior"), F.col(first_col)))
    drop = [*nkeys, _BKT, first_col, "_scan_prior"] + [f"_scan_{p}{i}" for i in range(len(aggs)) for p in "lc"]
    return joined.drop(*drop)
