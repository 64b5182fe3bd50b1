"""Word tokens and counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import split_words
from tidemark.operators.scan import Agg, running


def tokenize(df: DataFrame, key: str = "line_key", line: str = "line") -> DataFrame:
    """One row per space-separated token of each whole line: key, pos (from 0), word."""
    return df.select(key, F.posexplode(split_words(F.col(line))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int"))


def word_count(df: DataFrame, key: str = "line_key", line: str = "line") -> DataFrame:
    """Occurrences of every distinct token over all lines (partial counts before the shuffle)."""
    return tokenize(df, key, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(df: DataFrame, key: str = "line_key", line: str = "line",
                       rows_per_bucket: int | None = None) -> DataFrame:
    """Each token with the count of that exact word so far, lines in ``key`` order, tokens left to right.

    A frequent word (the empty token, say) is split over ranges of line keys,
    so no task holds all of its occurrences.
    """
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    toks = tokenize(df, key, line)
    return running(toks, ["word"], [key, "pos"], [Agg("n", "count", F.lit(1))], **kw).select(
        key, "pos", "word", "n")
