"""A folder of UTF-8 text files as one row per line, with line numbers.

Lines are split at line feeds only (a carriage return before it is dropped,
one inside a line is kept).  Large files are read in parallel splits; a line's
number comes from a running count per file ordered by (split start, position
in split), so no file is funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running


def read_lines(spark: SparkSession, folder: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Rows (file, line_no from 1, line) plus any partition columns found in the folder layout."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "false").text(folder)
    parts = [c for c in raw.columns if c != "value"]
    df = raw.select(
        *parts,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.regexp_replace(F.col("value"), "\r\\z", "").alias("line"))
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    numbered = running(df, ["file"], ["_start", "_pos"], [Agg("_n", "count", F.lit(1))], **kw)
    return numbered.select(*parts, "file", F.col("_n").cast("int").alias("line_no"), "line")
