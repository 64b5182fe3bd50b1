import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint").repartition(3)


def test_one_copy_of_a_frequent_text_keeps_its_lines(spark, documents):
    text = "the first line\nthe second line\nthe third line"
    rows = [(i, text) for i in range(20, 45)] + [(50, "the second line\nown words")]
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, documents(rows), "").collect()}
    assert got == {i: ("", 0) for i in range(21, 45)} | {20: (text, len(text)), 50: ("own words", 9)}


def test_a_frequent_text_survives_where_its_first_row_is_repeated(spark, documents):
    rows = [(1, "one line"), (1, "one line"), *((i, "one line") for i in range(2, 14))]
    got = corpus_pipeline.drop_repeated_lines(spark, documents(rows), "").filter(F.col("text") != "")
    assert [(r.doc_id, r.text) for r in got.collect()] == [(1, "one line")] * 2


def test_rows_without_an_id_or_with_a_shared_one_are_judged_alone(spark, documents, tmp_path):
    spark.createDataFrame([(1, "a b c d e f g h i j k l")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak, text, other = "x a b c d e f g h i j k", "we saw the old house near a river", "they walked home over the long bridge at night"
    docs = documents([(None, leak), (None, text), (4, leak), (4, other)])
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in got.collect()} == {(None, text), (4, other)}
    docs = documents([(None, text), (None, text), (7, text), (9, text), (9, other), (12, leak), (12, leak), (None, "alone"), (None, "")])
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(7, text), (9, other), (12, leak), (None, "alone"), (None, "")], key=str)


def test_toxic_texts_without_an_id_are_dropped(spark, documents, tmp_path):
    # Made-up insults.
    known = [(i, "You grobbler and fool." if i % 4 == 0 else f"We saw house {i} near a river.") for i in range(200)]
    documents(known).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in known], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.drop_toxic(spark, documents([(None, "You grobbler and fool."), (None, "We saw a river.")]), str(tmp_path))
    assert [r.text for r in got.collect()] == ["We saw a river."]


def test_columns_with_the_names_of_inner_ones_come_back(spark, documents, tmp_path):
    spark.createDataFrame([(1, "a b c d e f g h i j k l")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(1, "we saw the old house"), (2, "a b c d e f g h i j k l")]).withColumn("row_key", F.lit("own")).withColumn("n_dropped", F.col("doc_id") * 7)
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert lines.columns == clean.columns == docs.columns
    assert sorted((r.doc_id, r.row_key, r.n_dropped) for r in lines.collect()) == [(1, "own", 7), (2, "own", 14)]
    assert [(r.doc_id, r.row_key, r.n_dropped) for r in clean.collect()] == [(1, "own", 7)]


def test_tokens_of_documents_and_of_no_documents(spark, documents):
    rows = [(1, "the old house"), (2, "")]
    got = {r.doc_id: (r.n_tokens, len(r.token_ids)) for r in corpus_pipeline.tokenise(spark, documents(rows), "").collect()}
    assert got[2] == (0, 0) and 0 < got[1][0] == got[1][1] / 4
    empty = spark.createDataFrame([], documents(rows).schema)
    assert corpus_pipeline.tokenise(spark, empty, "").count() == corpus_pipeline.drop_repeated_lines(spark, empty, "").count() == 0
