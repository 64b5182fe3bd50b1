"""The text jobs over a folder of tables, one function ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment, bpe, decontaminate, fingerprints, language_model, licences, lines, near_copies as near_copy, pivots, secrets, toxicity, warc, whitening,
)
from tidemark.llm.columns import read_table, whole_text
from tidemark.session import checkpoint_root

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many BPE tokens its text has, and digests of the ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped because ten or more documents have them, and the digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.size(F.split(whole_text(F.col("text")), "\n")).cast("long").alias("n_lines"))
    kept = lines.drop_lines(docs, lines.keep_bitmaps(docs, min_docs=10, min_chars=1))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(whole_text(F.col("text")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in ten-word passages of the benchmark, and of which items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def learning_split(doc_id: Column, parts: int, held_out: int) -> Column:
    """Whether a document is held out from learning, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == held_out


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity and whether it counts as toxic; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = learning_split(F.col("doc_id"), 3, 1)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = toxicity.fit(toxicity.with_labels(docs, labels))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of the text with its last third replaced by the next
    document's beginning, with their likeness to each other and to the next document."""
    text, then = F.col("text"), F.col("next_text")
    docs = read_table(spark, folder, "documents").select("doc_id", whole_text(F.col("text")).alias("text"))
    both = fingerprints.with_next_document(docs.withColumn("bins", fingerprints.fingerprint_bins(text)), ["text", "bins"])
    third = F.floor(F.length(text) / 3).cast("int")
    edited = (both.withColumn("edited", F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(then, F.lit(1), third)))
              .select("doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "bins", "next_bins",
                      fingerprints.fingerprint_bins(F.col("edited")).alias("edited_bins")))
    return edited.select("doc_id", "n_chars", "edited_sha256", fingerprints.pack_bins(F.col("bins")).alias("fingerprint"),
                         fingerprints.pack_bins(F.col("edited_bins")).alias("edited_fingerprint"),
                         fingerprints.likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
                         fingerprints.likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of distinct five-word shingles and the smallest id among its near copies."""
    return near_copy.near_copy_groups(read_table(spark, folder, "documents"), percent=80, shingle=5)


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the log-probability of its text under a bigram model and under single words; a
    seventh of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = learning_split(F.col("doc_id"), 7, 2)
    model = language_model.fit(docs.filter(~held_out), f"{checkpoint_root(spark)}/language-model-{uuid.uuid4().hex}")
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and return what reading them back gives."""
    place = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    archives = warc.write_archives(read_table(spark, folder, "pages"), place)
    return warc.read_archives(archives, place).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that grants a licence, with the licence's family."""
    checkpoint_root(spark)
    return licences.find_licences(read_table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents, as a digest with its place."""
    checkpoint_root(spark)
    return secrets.find_secrets(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and main component, of which there are 16 at most: the whitened value, the component's
    share of the variance, and how far the embedding lies from the mean."""
    rows, _ = whitening.on_grid(read_table(spark, folder, "embeddings"), "embedding", steps=64)
    model = whitening.fit(rows, components=16)
    explained = F.element_at(F.array(*(F.lit(float(e / model.trace)) for e in model.values)), F.col("component")) if len(model.values) else F.lit(None).cast("double")
    return whitening.whiten(rows, model).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: how many others of its label are nearly the same, and whether it is the one kept of its group."""
    found = pivots.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.98)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of two vocabularies align in its text, and how usual these links are in the corpus."""
    vocabulary = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    return alignment.link_counts(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
