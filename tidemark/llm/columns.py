"""Column expressions and batch helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BATCH_BYTES = 2 << 20


def whole_text(text: Column) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does the same, and faster, where every character is ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def hash_share(share: float, *columns: str) -> Column:
    """Whether a row is among about ``share`` of all rows, chosen by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) < min(1 << 30, int(share * (1 << 30)))


def merge_neighbours(values: Column, length: int, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` over each run of ``length`` consecutive values, in about log2(length) passes.

    The last ``length - 1`` places have no full run and are cut off.
    """
    def widen(done: Column, have: int, base: Column) -> Column:
        if have == length:
            return done
        step = min(have, length - have)
        other = done if step == have else _runs(base, step, merge)
        return let(F.zip_with(done, F.slice(other, have + 1, F.greatest(F.size(other) - have, F.lit(0))), merge),
                   lambda wider: widen(wider, have + step, base))

    return let(values, lambda v: let(widen(v, 1, v), lambda m: F.slice(m, 1, F.greatest(F.size(m) - (length - 1), F.lit(0)))))


def _runs(values: Column, length: int, merge: Callable[[Column, Column], Column]) -> Column:
    return values if length == 1 else merge_neighbours(values, length, merge)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, a query's shuffle files go when the query ends, not when Spark happens to collect garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def batches_bounded(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run within this block hand Python at most about ``BATCH_BYTES`` at once, however long a row is."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def run_over_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                     schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable in the workers."""
    from tidemark.session import ship_package

    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def small_batches(batch: pa.RecordBatch, bytes_per_batch: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``bytes_per_batch``, so that a run of long texts stays in memory."""
    rows = max(1, int(batch.num_rows * bytes_per_batch / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
