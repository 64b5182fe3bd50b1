import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import alignment, pivots, whitening

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def vectors(spark, rows, parts=4):
    """Embeddings from (vec_id, vector, label), with a column that has the name of an inner one."""
    return spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, label int, node int").repartition(parts)


def odd_vectors(length):
    return [None, [], [None] * length, [float("nan")] + [1.0] * (length - 1), [float("inf")] + [1.0] * (length - 1), [1.0]]


@pytest.mark.parametrize("length,components", [(40, 8), (6, 16)])
def test_whitening_equals_the_full_decomposition(spark, length, components):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(700, length)) * np.linspace(1, 2, length)
    data[500:] = data[0]  # repeated rows count once
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(9000 + i, v, None) for i, v in enumerate(odd_vectors(length))]
    usable, _ = whitening.on_grid(vectors(spark, rows), "embedding")
    model = whitening.fit(usable, components)
    x = np.floor(64 * data.astype(np.float32).astype(float)).astype(np.int64) + whitening.OFFSET
    own = np.unique(x, axis=0)
    n, sums = len(own), own.sum(axis=0)
    centred = (n * own - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    assert model.count == n and model.identity_error < 1e-10
    assert np.allclose(model.values, values, rtol=1e-12) and np.isclose(model.trace, (centred ** 2).sum() / n)
    got = whitening.whiten(usable, model).toPandas()
    assert set(got.vec_id) == set(range(700)) and len(got) == 700 * len(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (n * x - sums) / n @ (axes / np.sqrt(values))
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-9) and np.allclose(np.abs((table * want).sum(axis=0)), (want ** 2).sum(axis=0))
    assert (got.drop_duplicates("vec_id").set_index("vec_id").deviation.sort_index().to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]])
def test_whitening_without_variance_has_no_components(spark, rows):
    usable, _ = whitening.on_grid(vectors(spark, rows), "embedding")
    assert whitening.whiten(usable, whitening.fit(usable)).count() == 0


def linked_by_brute_force(rows, cosine):
    usable = {i: (np.array(v, np.float32).astype(float), lab) for i, v, lab in rows
              if lab is not None and v and len(v) > 1 and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: {i} for i, _, _ in rows}
    for i, (x, a) in usable.items():
        links[i] |= {j for j, (y, b) in usable.items() if a == b and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine}
    root = {i: i for i in links}
    while (new := {i: min(root[j] for j in near) for i, near in links.items()}) != root:
        root = new
    return links, root


def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK", 50)  # so that long lists are cut
    rng = np.random.default_rng(2)
    base = rng.normal(size=64)
    data = [*rng.normal(size=(200, 64)), *(base + 0.11 * rng.normal(size=(250, 64))), *([base * 3] * 20)]
    data += [data[i] + 0.17 * rng.normal(size=64) for i in range(60)]
    rows = [(i, v.tolist(), i % 7 == 0 if i < 200 else int(i % 50 == 0)) for i, v in enumerate(data)]
    rows = [(i, v, int(lab)) for i, v, lab in rows] + [(8000 + i, v, 0) for i, v in enumerate([*odd_vectors(64), [0.0] * 64])] + [(8100, rows[0][1], None)]
    links, root = linked_by_brute_force(rows, 0.98)
    got = {r.vec_id: r for r in pivots.near_duplicates(vectors(spark, rows)).collect()}
    assert set(got) == set(links) and all(got[i].n_links <= len(links[i]) - 1 for i in links)
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(len(x) - 1 for x in links.values())
    assert sum(got[i].component_id == root[i] for i in root) >= 0.99 * len(root)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in got if i >= 8000)


def test_recall_of_pairs_right_at_the_threshold(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    y = 0.9801 * x + np.sqrt(1 - 0.9801 ** 2) * away
    got = pivots.near_duplicates(vectors(spark, [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, y]))]))
    assert got.filter("n_links = 1").count() >= 0.98 * 6000


def test_no_vectors(spark):
    assert pivots.near_duplicates(vectors(spark, [])).count() == 0
    assert [tuple(r) for r in pivots.near_duplicates(vectors(spark, [(4, None, 1)])).collect()] == [(4, 0, 4)]


def plain_alignment(text, one, other):
    """ids, groups, links and overlaps of one text, token by token."""
    a, b = one.encode(text), other.encode(text)
    whole = (" " + text).encode()
    if b"".join(one.bytes_of[i] for i in a) != whole or b"".join(other.bytes_of[i] for i in b) != whole:
        return "", Counter(), []
    ends = [np.cumsum([len(t.bytes_of[i]) for i in ids]).tolist() for t, ids in ((one, a), (other, b))]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [[[i for i, e in zip(ids, own) if low < e <= high] for ids, own in zip((a, b), ends)] for low, high in zip([0, *cuts], cuts)]
    spans = [list(zip([0, *own], own)) for own in ends]
    overlaps = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    return (";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), Counter((x, y) for g in groups for x in g[0] for y in g[1]), overlaps)


def test_alignment_equals_a_plain_one(make_docs):
    one, other = alignment.ByteLevelTokenizer(open(BYTE_LEVEL, "rb").read()), alignment.PieceTokenizer(open(PIECES, "rb").read())
    rng = np.random.default_rng(4)
    letters = list("aabcdeéñß 东京, 12'st\n\t😀  —ÀTHE") + ["the ", "tion", "word"]
    texts = ["".join(rng.choice(letters, rng.integers(80))) for _ in range(150)]
    texts += ["", " ", "<|endoftext|> </s> <0x41>", "a ▁ b", "aaaaaaa" * 300, "the cat", "the cat"]
    rows = [*enumerate(texts), (None, None)]
    plain = [plain_alignment(t, one, other) if t else ("", Counter(), []) for _, t in rows]
    docs = make_docs(rows)
    got = {r.doc_id: r for r in alignment.aligned_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert all((got[i].groups, [tuple(o) for o in got[i].overlaps]) == (p[0], p[2]) for (i, _), p in zip(rows, plain))
    held = Counter(pair for _, links, _ in plain for pair in links)
    highest = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    counted = {r.doc_id: r for r in alignment.link_counts(docs, BYTE_LEVEL, PIECES).collect()}
    for (i, _), (groups, links, _) in zip(rows, plain):
        r = counted[i]
        assert (r.n_links, r.count_sum) == (sum(links.values()), sum(n * held[p] for p, n in links.items()))
        assert r.n_best == sum(n for p, n in links.items() if held[p] == highest[p[0]])
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_a == 0) == (r.n_groups == 0) == (not groups)


def test_long_gaps_have_the_same_ids():
    one, known = alignment.ByteLevelTokenizer(open(BYTE_LEVEL, "rb").read()), Tokenizer.from_file(BYTE_LEVEL)
    for text in ("a" + " " * 2_000_000 + "b", "a" + " " * 9_000 + "b", "plain text, don't"):
        assert one.encode(text) == known.encode(" " + text).ids


def test_alignment_without_documents(make_docs):
    assert alignment.link_counts(make_docs([]), BYTE_LEVEL, PIECES).count() == 0


def test_counts_of_many_pieces_are_not_collected_side_by_side(make_docs):
    plan = alignment.link_counts(make_docs([(1, "one text"), (2, "another text")]), BYTE_LEVEL, PIECES)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "collect_list" not in plan
