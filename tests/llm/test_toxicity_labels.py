import numpy as np

from tidemark.llm import toxicity


def test_labels_meet_their_documents_without_being_sent_whole(spark, make_docs):
    docs = make_docs([(1, "one"), (2, None), (3, "three"), (None, "no id")])
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (None, 1)], "doc_id long, toxic int")
    found = toxicity.with_labels(docs, labels)
    assert sorted((r.doc_id, r.text, r.toxic) for r in found.collect()) == [(1, "one", 1), (2, None, 0)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_an_insult_is_known_in_forms_that_no_label_covers(spark, make_docs):
    # A made-up insult, each time with another ending.
    ending = lambda i: "".join("aeioubdgkl"[int(d)] for d in f"{i:03}")
    rows = [(i, f"We saw the {'Größb' if i % 4 == 0 else ending(i)}{ending(i)} there. It was late.", int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = make_docs([(1, "It was a größbzen."), (2, "We saw the house there."), (3, "größ"), (4, None)])
    assert {r.doc_id for r in toxicity.score_texts(new, model).collect() if r.score >= 0.7} == {1}


def test_more_documents_give_clearer_weights():
    def weight(times):
        toxic = np.tile([1.0, 0.0, 0.0], times)  # one sentence each; the toxic ones have the only word
        ones = np.ones(len(toxic), int)
        return toxicity._fit_weights(np.zeros(1, np.uint64), toxic, ones, np.arange(len(toxic)), np.flatnonzero(toxic), np.zeros(times, int), 300).weights[0]
    assert weight(1000) > weight(10) + 1
