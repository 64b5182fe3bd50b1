import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import bpe, fingerprints, language_model, licences, secrets, toxicity, warc
from tidemark.session import checkpoint_root

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_those_of_tiktoken(make_docs):
    ranks = bpe.read_ranks(open(RANKS, "rb").read())
    known = tiktoken.Encoding("own", pat_str=bpe.PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("aabcdeéñß 东京, 12'st\n\t😀  　—ÀTHE") for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += ["", " ", "a" * 5000, "don't  stop\n\n now", "<|endoftext|>", "word " * 3000]
    rows = [*enumerate(texts), (None, None)]
    got = bpe.encode_texts(make_docs(rows), RANKS)
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in got.collect()} == {i: known.encode_ordinary(t or "") for i, t in rows}
    assert {r.doc_id: r.decoded for r in bpe.decode_ids(got, RANKS).collect()} == {i: t or "" for i, t in rows}


def test_characters_cut_by_a_block_are_decoded_whole():
    letters = [bytes([b]) for b in range(256)]
    blocks = [np.array([b]) for b in "é😀x".encode() + b"\xff"]
    assert "".join(bpe.decode_stream(blocks, letters)) == "é😀x�"


def test_archives_return_every_page(spark, tmp_path):
    rng = random.Random(2)
    fake_magic = "\x1f\x8b\x08 text that looks like a gzip header"
    rows = [(i, f"http://h/{i}", rng.choice(["same", "", None, fake_magic * 50, f"own {i} " + "é" * rng.randrange(3000)])) for i in range(150)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    archives = warc.write_archives(pages, str(tmp_path / "a"))
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(i, largest.get(html or "", -1))
    for range_bytes in (1 << 20, 700):
        got = {r.page_id: r for r in warc.read_archives(archives, str(tmp_path / "a"), range_bytes).collect()}
        assert len(got) == len(rows)
        ranges = sum(-(-a.bytes // range_bytes) for a in archives.collect())
        assert warc.read_archives(archives, str(tmp_path / "a"), range_bytes).rdd.getNumPartitions() == ranges
        for i, url, html in rows:
            data, r = (html or "").encode(), got[i]
            first = largest[html or ""]
            assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (r.record_type, r.refers_to, r.payload) == (("response", None, data) if first == i else ("revisit", first, None))


def test_base_score_by_hand_and_bigrams_beat_it(spark, make_docs):
    rng = random.Random(3)
    sentence = lambda: " ".join(rng.choice(["the cat sat", "A dog ran", "on the mat"]) for _ in range(rng.randrange(9)))
    rows = [(i, sentence()) for i in range(200)] + [(900, None), (901, "")]
    unseen = [(1000, "the cat sat on the mat"), (1001, "entirely new words"), (1002, None)]
    model = language_model.fit(make_docs(rows), f"{checkpoint_root(spark)}/model-for-test")
    counts = Counter(w for _, t in rows for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    for r in language_model.score_texts(make_docs(unseen), model).collect():
        tokens = [*(dict(unseen)[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens), rel_tol=1e-9)
        assert r.doc_id != 1000 or r.score > r.base_score


def test_probabilities_of_different_texts_stay_below_one(spark, make_docs):
    rows = [(i, t) for i, t in enumerate(["a b a c", "a b b", "c a b", "b", "d e f a"] * 3)]
    model = language_model.fit(make_docs(rows), f"{checkpoint_root(spark)}/model-for-sum")
    texts = ["", *"abcdefg", *(f"{a} {b}" for a in "abcdefg" for b in "abcdefg")]
    scores = [r.score for r in language_model.score_texts(make_docs([*enumerate(texts)]), model).collect()]
    assert 0.2 < sum(10 ** s for s in scores) < 1


def test_fingerprints_estimate_the_common_shingles(make_docs):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10_000)}" for _ in range(2_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:1_700] + ["x"] * 5)), (3, " ".join(words[::-1])), (4, "one two"), (5, "ONE  two"), (6, None), (7, " ")]
    made = make_docs(rows).withColumn("bins", fingerprints.fingerprint_bins(F.col("text")))
    pairs = made.select("doc_id", "bins").crossJoin(made.select(F.col("doc_id").alias("other"), F.col("bins").alias("other_bins")))
    near = {(r.doc_id, r.other): r.near for r in pairs.select("doc_id", "other", fingerprints.likeness(F.col("bins"), F.col("other_bins")).alias("near")).collect()}
    assert abs(near[1, 2] - 0.85) < 0.12 and near[1, 3] < 0.05
    assert near[4, 5] == near[6, 7] == near[1, 1] == 1 and near[1, 6] == 0


def test_next_document_by_descending_id(make_docs):
    ids = random.Random(5).sample(range(10_000), 57)
    got = fingerprints.with_next_document(make_docs([(i, str(i)) for i in ids]), ["text"])
    order = sorted(ids, reverse=True)
    assert {r.doc_id: r.next_text for r in got.collect()} == {i: str(n) for i, n in zip(order, order[1:] + order[:1])}


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice("we saw the old house near a river and went home".split()) for _ in range(8)) + "."
    rows = []
    for i in range(400):  # made-up insults
        toxic = i % 4 == 0
        sentences = [plain() for _ in range(5)]
        if toxic:
            sentences[rng.randrange(5)] = f"You {rng.choice(['grobbler', 'snarfnik'])} and fool."
        rows.append((i, " ".join(sentences), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(labelled)
    new = spark.createDataFrame([(1, "Été. You grobbler. We went home."), (2, "We went home."), (3, None), (4, "")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in toxicity.score_texts(new, model).collect()}
    assert got[1].score > 0.7 > 0.3 > max(got[i].score for i in (2, 3, 4))
    assert [(s.start, s.end) for s in got[1].sentences] == [(5, 17)]


def test_licences_and_secrets_among_ordinary_text(make_docs):
    rng = random.Random(8)
    plain = lambda n: " ".join(rng.choice("river house old tree walk stone license plate version 2 3 0 by".split()) for _ in range(n))
    rows = [(i, plain(30)) for i in range(120)] + [(500, plain(9) + "\nReleased under the MIT License.\n" + plain(9)), (501, None), (502, "")]
    assert [(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(make_docs(rows)).collect()] == [(500, 1, "mit")]
    # Made-up credentials, mail addresses and numbers.
    digits = lambda k, of="0123456789abcdef": "".join(rng.choice(of) for _ in range(k))
    rows = [(i, f"{plain(5)} password={digits(20)} {plain(3)}" if i % 2 else f"{plain(5)} bob{digits(2)}.smith@mail7.example.com {digits(16, '0123456789')}") for i in range(80)]
    got = secrets.find_secrets(make_docs([*rows, (900, None)]))
    assert {r.doc_id for r in got.collect()} == {i for i, _ in rows if i % 2}
