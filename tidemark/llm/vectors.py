"""Vector columns: which rows are usable, and Arrow list columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every entry of it is a finite number."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def of_common_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the length that most vectors have (the longer one if two tie), and that length."""
    most = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = most.length if most else 0
    return rows.filter(F.size(vector) == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a batch as rows of one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
