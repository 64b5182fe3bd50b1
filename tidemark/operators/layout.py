"""Data placement: hash, seeded random, exact round-robin and user-rule partitioning.

Each operator returns the repartitioned rows with a ``partition`` column read
back from ``spark_partition_id()``, so placement can be checked.  An explicit
partition count is never coalesced away by AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("partition", F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash partitioning: all rows with equal keys (null included) land in one partition."""
    return _tag(df.repartition(n, *keys))


def by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Place each row in partition ``rule`` (an integer expression, taken modulo ``n``)."""
    return _tag(df.repartitionById(n, rule.cast("int")))


def random_stable(df: DataFrame, n: int, seed: int, ident: str = "seq") -> DataFrame:
    """Pseudo-random placement from a seeded hash of the row id only.

    Unlike ``repartition(n)`` it does not depend on task order, so a retried
    task sends every row to the same place.
    """
    return by_rule(df, n, F.pmod(F.xxhash64(F.col(ident), F.lit(seed)), F.lit(n)))


def round_robin(df: DataFrame, n: int, order: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Exact round robin in ``order``: the k-th row goes to partition ``(k - 1) mod n``.

    Partition sizes differ by at most one; the position k comes from a
    bucketed running count.
    """
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    numbered = running(df, [], order, [Agg("_k", "count", F.lit(1))], **kw)
    return by_rule(numbered, n, F.pmod(F.col("_k") - 1, F.lit(n))).drop("_k")
