"""Readers for the stored tables of the web shop.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers select
only the columns a job needs so the scan's ReadSchema stays narrow; filters
written with column expressions are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HITS = "hits"
HIT_LINES = "hit_lines"
TEXT_LINES = "text_lines"
CHECKOUTS = "checkouts"
APP_PAYMENTS = "app_payments"
PROVIDER_PAYMENTS = "provider_payments"
USER_DIM = "user_dim"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def clicks(spark: SparkSession, base: str, *columns: str, timed: bool = True) -> DataFrame:
    """Click events from ``hits``; with ``timed`` only rows that carry an event time."""
    df = spark.read.parquet(table_path(base, HITS))
    if timed:
        df = df.filter(F.col("event_ms").isNotNull())
    return df.select(*columns) if columns else df
