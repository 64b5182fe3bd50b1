"""Clean a corpus of documents for language-model training, one written stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is written as Parquet
and read again as the next stage's documents.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, lines, near_copies, toxicity
from tidemark.llm.columns import read_table, whole_text
from tidemark.llm.jobs import RANK_FILE
from tidemark.session import checkpoint_root


def _row_key() -> Column:
    """A hash of id and text, which tells apart rows that share an id or have none."""
    return F.xxhash64("doc_id", whole_text(F.col("text")))


def _by_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the row's key as its id."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until ``docs`` has no such column."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def _joined(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The documents whose row key is (``left_semi``) or is not (``left_anti``) a ``doc_id`` of ``keys``."""
    key = _free(docs, "row_key")
    return docs.withColumn(key, _row_key()).join(keys.select(F.col("doc_id").alias(key)).distinct(), key, how).drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity reaches 0.7, as learnt from the labelled documents of the folder."""
    model = toxicity.fit(toxicity.with_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
    rejected = toxicity.score_texts(_by_row(docs), model).filter("score >= 0.7")
    return _joined(docs, rejected, "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents have, except where each first occurs, so that one copy of every
    text survives.  A document that loses all its lines stays, with an empty text."""
    own = _free(docs, "n_dropped")  # the name that the result's own column takes
    apart = docs.withColumnRenamed("n_dropped", own)
    kept = lines.drop_lines(apart, lines.keep_bitmaps(apart, min_docs=10, min_chars=1, keep_first=True)).drop("n_dropped").withColumnRenamed(own, "n_dropped")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of rows that repeat id and text."""
    groups = near_copies.near_copy_groups(_by_row(docs), percent=80, shingle=5).select("doc_id", "component_id").distinct()
    ids = docs.select(_row_key().alias("row_key"), F.col("doc_id").alias("id")).distinct()
    members = groups.join(ids, groups["doc_id"] == ids["row_key"])
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first"))
    kept = _joined(docs, first.select(F.col("first.row_key").alias("doc_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.contamination(_by_row(docs), read_table(spark, folder, "benchmark"), window=10)
    return _joined(docs, found.filter("n_hit > 0"), "left_anti").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids``, of every document; fails if tokens do not decode to their text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = bpe.encode_texts(docs.select("doc_id", F.sha2(whole_text(F.col("text")), 256).alias("digest"), "text"), ranks)
    packed = encoded.select("doc_id", "digest", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.col("token_ids").alias("copy"))
    decoded = bpe.decode_ids(packed, ranks, ids="copy", text="decoded")
    checked = F.when(F.sha2("decoded", 256) == F.col("digest"), F.col("token_ids")).otherwise(F.raise_error(F.lit("tokens do not decode to their text")).cast("binary"))
    return decoded.select("doc_id", "n_tokens", checked.alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is kept in the shared folder."""
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
