import random
import re

from tidemark.llm.decontaminate import contamination
from tidemark.llm.lines import drop_lines, keep_bitmaps


def _key(line):
    return re.sub(r"^[ \t-\r]+|[ \t-\r]+\Z", "", line).translate({c: c + 32 for c in range(65, 91)})


def _lines_by_hand(rows, min_docs, keep_first):
    docs, first = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        for pos, line in enumerate((text or "").split("\n")):
            docs.setdefault(_key(line), set()).add(i)
            first.setdefault(_key(line), (i, pos))
    out = {}
    for i, text in rows:
        kept = [line for pos, line in enumerate((text or "").split("\n"))
                if not _key(line) or len(docs[_key(line)]) < min_docs or keep_first and first[_key(line)] == (i, pos)]
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_lines_match_a_plain_count(spark, make_docs):
    rng = random.Random(3)
    pool = ["Hot line", " hot LINE\t", "a", "É b", "é b", "", "  ", "c\r", *(f"rare {i}" for i in range(40))]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))) for i in range(120)] + [(200, None), (201, "")]
    docs = make_docs(rows).withColumn("n_dropped", docs_note())
    for min_docs, keep_first in ((10, False), (2, True)):
        got = drop_lines(docs, keep_bitmaps(docs, min_docs=min_docs, keep_first=keep_first))
        assert {r.doc_id: r.text for r in got.collect()} == _lines_by_hand(rows, min_docs, keep_first)


def docs_note():
    from pyspark.sql import functions as F
    return F.lit("a column that clashes with the result's")


def test_lines_of_repeated_rows_and_empty_tables(make_docs):
    rows = [(1, "x\ny"), (1, "x\ny"), (None, "x\nz"), (2, "x")]
    docs = make_docs(rows)
    got = drop_lines(docs, keep_bitmaps(docs, min_docs=3))
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got.collect()) == [(0, "z", 1), (1, "y", 1), (1, "y", 1), (2, "", 1)]
    empty = make_docs([])
    assert drop_lines(empty, keep_bitmaps(empty)).count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def _hits_by_hand(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        n = min(window, len(item))
        spans = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in spans:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_match_a_plain_search(spark, make_docs):
    rng = random.Random(5)
    word = lambda: rng.choice("the of a Red blue été x1 on in to".split())
    items = [(i, " ".join(word() for _ in range(rng.randint(0, 30)))) for i in range(12)] + [(50, None), (51, "the the the"), (52, "lone")]
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 40))]
        if i % 2:
            passage = (items[rng.randrange(12)][1] or "").split()
            start = rng.randrange(len(passage) + 1)
            text[5:5] = passage[start:start + rng.randint(5, 15)]
        rows.append((i, ", ".join(text)))
    rows += [(100, None), (101, ""), (102, "The the THE the lone"), (103, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for window in (10, 6):
        got = contamination(make_docs(rows), benchmark, window=window)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == {i: _hits_by_hand(t, items, window) for i, t in rows}


def test_benchmark_without_items_or_documents(spark, make_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r.n_hit for r in contamination(make_docs([(1, "a b"), (1, "a b")]), none).collect()] == [0]
    assert contamination(make_docs([]), none).count() == 0
