"""Toxicity of documents and the sentences that cause it, learnt from labels of whole documents.

This is multiple-instance learning: a document is toxic if some sentence is.  Each sentence gets a
probability from its words, and the document's is their noisy-or, 1 minus the product of (1 -
probability).  The word weights are fitted so that the noisy-or agrees with the documents' labels,
which leaves it to the fit to find the sentences behind a label.

A word counts as itself and as its stem, the first five characters.  Inflected languages and compounds
give an insult many forms, each too rare to learn.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import hash_share, run_over_batches, shuffles_freed, small_batches
from tidemark.llm.words import PUNCTUATION, Words, split_words, stem_hashes

_ENDS = np.zeros(256, np.int32)
_ENDS[list(b".!?\n")] = 1
STEM = 5  # characters
PRIOR = 0.1  # precision of the normal distribution that weights are expected to follow


class Model(NamedTuple):
    """Sorted hashes of words and stems with their weights, and what every sentence starts from."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> np.ndarray:
    """Sentence number of every word; a sentence never runs on into the next text."""
    ends = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum(_ENDS[words.data], out=ends[1:])
    opens = np.zeros(len(words.start), np.int32)
    opens[1:] = ends[words.start[1:]] != ends[words.start[:-1]]
    firsts = words.bounds[:-1]
    opens[firsts[firsts < len(opens)]] = 1
    if len(opens):
        opens[0] = 0
    return np.cumsum(opens)


def _terms(words: Words) -> np.ndarray:
    """Two rows of hashes: every word and its stem."""
    return np.stack([words.hashes, stem_hashes(words, STEM)])


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    return at, vocabulary[at] == hashes if len(vocabulary) else np.zeros(hashes.shape, bool)


def word_document_counts(labelled: DataFrame) -> DataFrame:
    """``word, toxic, clean``: in how many labelled documents of each kind a word or stem occurs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for words in split_words(batch.column("text"), PUNCTUATION):
                doc = np.tile(np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)), 2)
                terms = _terms(words).ravel()
                order = np.lexsort((doc, terms))
                h, d = terms[order], doc[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
                h, marks = h[new], toxic[words.first_row + d[new]]
                if len(h):
                    at = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
                    bad = np.add.reduceat(marks.astype(np.int64), at)
                    yield pa.RecordBatch.from_pydict({"word": h[at].view(np.int64), "toxic": bad, "clean": np.diff(np.append(at, len(h))) - bad})

    counts = run_over_batches(labelled.select("text", "toxic"), work, "word bigint, toxic bigint, clean bigint")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of the documents that have a label.

    Labels grow with the documents, so both are dealt out by id and neither is sent whole to every task.
    Only the labels are held in memory; the texts need no sort.
    """
    return docs.select("doc_id", "text").join(labels.select("doc_id", "toxic").hint("shuffle_hash"), "doc_id")


def fit(labelled: DataFrame, max_documents: int = 20_000, max_words: int = 2_000, min_toxic_documents: int = 5,
        steps: int = 300) -> Model:
    """Fit sentence weights to rows of ``doc_id, text, toxic`` (1 or 0).

    All labelled documents are counted to choose the words and stems: the ``max_words`` with the clearest
    difference between toxic and clean documents, each in at least ``min_toxic_documents`` toxic
    ones.  The weights are fitted on about ``max_documents`` documents, those whose hash of id and text
    is low enough, of which only the sentences' chosen words reach this process.  Without labels of both
    kinds the model scores every text by the share of toxic documents.
    """
    with shuffles_freed(labelled.sparkSession):
        return _fit(labelled, max_documents, max_words, min_toxic_documents, steps)


def _fit(labelled: DataFrame, max_documents: int, max_words: int, min_toxic_documents: int, steps: int) -> Model:
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null")
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = (total.toxic + 0.5) / (total.n + 1)
    clean_total = max(total.n - total.toxic, 1)
    expected = (F.col("clean") + 0.5) / clean_total * total.toxic
    chosen = (word_document_counts(labelled).filter(F.col("toxic") >= min_toxic_documents)
              .withColumn("surprise", (F.col("toxic") - expected) / F.sqrt(expected + 0.5)).filter("surprise > 3")
              .orderBy(F.desc("surprise"), "word").limit(max_words).select("word").collect())
    vocabulary = np.sort(np.array([r.word for r in chosen], np.int64).view(np.uint64))
    if not len(vocabulary):
        return Model(vocabulary, np.zeros(0), float(np.log(share / (1 - share))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), PUNCTUATION):
                at, known = _known(_terms(words), vocabulary)
                sentence = _sentences(words)
                for i in range(len(words.bounds) - 1):
                    own = slice(words.bounds[i], words.bounds[i + 1])
                    count = int(sentence[own][-1] - sentence[own][0] + 1) if own.stop > own.start else 1
                    kind, place = np.nonzero(known[:, own])
                    pairs = np.unique(np.stack([sentence[own][place] - (sentence[own][0] if own.stop > own.start else 0),
                                                at[:, own][kind, place]]), axis=1)
                    yield pa.RecordBatch.from_pydict({
                        "toxic": pa.array([batch.column("toxic")[words.first_row + i].as_py()], pa.int32()), "sentences": pa.array([count], pa.int32()),
                        "sentence": pa.array([pairs[0].tolist()], pa.list_(pa.int32())), "word": pa.array([pairs[1].tolist()], pa.list_(pa.int32()))})

    sample = labelled.filter(hash_share(max_documents / max(total.n, 1), "doc_id", "text"))
    rows = run_over_batches(sample, work, "toxic int, sentences int, sentence array<int>, word array<int>").collect()
    toxic = np.array([r.toxic for r in rows], float)
    sizes = np.array([r.sentences for r in rows])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    sentence = np.concatenate([np.array(r.sentence, np.int64) + f for r, f in zip(rows, first)])
    word = np.concatenate([np.array(r.word, np.int64) for r in rows])
    return _fit_weights(vocabulary, toxic, sizes, first, sentence, word, steps)


def _fit_weights(vocabulary, toxic, sizes, first, sentence, word, steps) -> Model:
    """Gradient descent (Adam) on the log-likelihood of the noisy-or.

    The prior counts once, not once per document: more documents leave it less say.
    """
    n, doc = int(sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)
    theta = np.concatenate([np.full(len(vocabulary), 0.5), [-5.0]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[word], n)
        p = 1 / (1 + np.exp(-z))
        clean = np.add.reduceat(-np.logaddexp(0, z), first)         # log of the product of (1 - p)
        pull = np.where(toxic == 1, np.exp(clean) / -np.expm1(np.minimum(clean, -1e-9)), -1.0)
        by_sentence = pull[doc] * p
        gradient = np.append(np.bincount(word, by_sentence[sentence], len(vocabulary)), by_sentence.sum()) / len(sizes)
        gradient[:-1] -= PRIOR / len(sizes) * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model(vocabulary, theta[:-1], float(theta[-1]))


def score_texts(docs: DataFrame, model: Model, sentence_threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, sentences`` for every row: the document's probability and its offending sentences.

    ``sentences`` lists (start, end, score) with character positions from 0, ``end`` exclusive, for
    sentences that reach ``sentence_threshold``.  A null or empty text is one sentence without words.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole):
                scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
                for words in split_words(batch.column("text"), PUNCTUATION):
                    at, known = _known(_terms(words), model.words)
                    rows = slice(words.first_row, words.first_row + len(words.bounds) - 1)
                    clean = np.full(len(words.bounds) - 1, -np.logaddexp(0, model.bias))
                    if len(words.start):
                        sentence = _sentences(words)
                        opens = np.flatnonzero(np.diff(sentence, prepend=-1))
                        pairs = np.unique(sentence[np.nonzero(known)[1]].astype(np.int64) * max(len(model.words), 1) + at[known])
                        z = model.bias + np.bincount(pairs // max(len(model.words), 1), model.weights[pairs % max(len(model.words), 1)], len(opens))
                        doc = np.searchsorted(words.bounds, opens, side="right") - 1
                        filled = np.diff(words.bounds) > 0
                        clean[filled] = np.add.reduceat(-np.logaddexp(0, z), np.searchsorted(doc, np.flatnonzero(filled)))
                        ends = np.append(opens[1:], len(words.start)) - 1
                        for i in np.flatnonzero(z >= np.log(sentence_threshold / (1 - sentence_threshold))):
                            start = words.offsets[doc[i]]
                            before = words.data[start:words.start[opens[i]]]
                            inside = words.data[words.start[opens[i]]:words.end[ends[i]]]
                            begin = int(((before & 0xC0) != 0x80).sum())
                            spans[words.first_row + doc[i]].append(
                                {"start": begin, "end": begin + int(((inside & 0xC0) != 0x80).sum()), "score": float(1 / (1 + np.exp(-z[i])))})
                    scores[rows] = -np.expm1(clean)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores), pa.array(spans, pa.list_(pa.struct(
                        [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))], names=["doc_id", "score", "sentences"])

    return run_over_batches(docs.select("doc_id", "text"), work,
                            "doc_id bigint, score double, sentences array<struct<start: int, end: int, score: double>>")
