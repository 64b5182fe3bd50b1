import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import near_copies
from tidemark.llm.near_copies import near_copy_groups
from tidemark.llm.steps import Steps


def _by_hand(rows, percent=80, shingle=5):
    sets = []
    for i, text in rows:
        words = (text or "").lower().split()
        sets.append((i, {tuple(words[j:j + shingle]) for j in range(max(1, len(words) - shingle + 1))} if words else set()))
    root = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if i < j and x and y and root[i] != root[j] and 100 * len(x & y) >= percent * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return {i: (len(x), root[i]) for i, x in sets}


def test_groups_match_a_comparison_of_all_pairs(make_docs):
    rng = random.Random(7)
    word = lambda: rng.choice(["w%d" % rng.randrange(300), "The", "a"])
    passage = [word() for _ in range(30)]
    rows = []
    for family in range(12):
        text = [word() for _ in range(rng.choice([3, 20, 60, 150]))]
        for _ in range(rng.choice([1, 4, 12])):
            for _ in range(rng.randrange(1 + len(text) // 40 + 1)):
                text[rng.randrange(len(text))] = word()
            rows.append((1000 - len(rows) * 3, " ".join(text if family % 3 else text + passage)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one two"), (2004, "ONE  two"), (2005, rows[5][1].upper())]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(make_docs(rows)).collect()}
    assert got == _by_hand(rows)


def test_no_documents(make_docs):
    assert near_copy_groups(make_docs([])).count() == 0


def test_large_groups_of_edited_copies_and_texts_around_one_passage(make_docs):
    rng = random.Random(3)
    base, passage = [f"b{i}" for i in range(120)], [f"p{i}" for i in range(60)]
    rows = []
    for i in range(110):
        text = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3])):
            text[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(text)))
    rows += [(200 + i, " ".join(passage + [f"own{i}x{j}" for j in range(10)])) for i in range(80)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(make_docs(rows)).collect()}
    assert got == _by_hand(rows)


def test_sets_on_their_way_to_comparisons_stay_below_the_size_of_all_sets(spark, monkeypatch):
    rng = random.Random(5)
    sets = {i: np.array(sorted(rng.sample(range(60), 40)), np.uint32) for i in range(24)}
    table = spark.createDataFrame([(i, bytearray(s.tobytes()), len(s)) for i, s in sets.items()], "node long, hashes binary, least long")
    pairs = [(i, j) for i in range(24) for j in range(i) if rng.random() < 0.3]
    moved, compare = [], near_copies._overlapping

    def counted(some, *others):
        moved.append(some.count())
        return compare(some, *others)

    monkeypatch.setattr(near_copies, "_overlapping", counted)
    monkeypatch.setattr(near_copies, "TURN_HASHES", 100)
    found = near_copies._compared(Steps(spark), spark.createDataFrame(pairs, "a long, b long"), table, table, 50)
    assert {(r.a, r.b) for r in found.collect()} == {(i, j) for i, j in pairs if 2 * len({*sets[i]} & {*sets[j]}) >= len({*sets[i]} | {*sets[j]})}
    assert sum(moved) == len(pairs) > 2 * len(sets) and max(moved) < len(sets)


def test_whole_sets_move_only_for_pairs_that_a_part_of_them_leaves_open(spark, monkeypatch):
    rng = np.random.default_rng(5)
    sets = {i: np.unique(rng.integers(0, 1 << 32, 400, dtype=np.uint32)) for i in range(12)}
    sets |= {i + 12: np.unique(np.concatenate([s[20 * (i % 3):], rng.integers(0, 1 << 32, 10, dtype=np.uint32)])) for i, s in sets.items()}
    sets |= {24: np.zeros(0, np.uint32), 25: sets[0][:2], 26: sets[0][:2]}
    table = spark.createDataFrame([(i, bytearray(s.tobytes()), len(s)) for i, s in sets.items()], "node long, hashes binary, least long")
    pairs = [(i, j) for i in sets for j in range(i) if i != 24]
    whole, compare = [], near_copies._overlapping

    def counted(some, left, right, percent, part):
        whole.extend([some.count()] if part == 1 else [])
        return compare(some, left, right, percent, part)

    monkeypatch.setattr(near_copies, "_overlapping", counted)
    found = near_copies._similar(Steps(spark), spark.createDataFrame(pairs, "a long, b long"), table, table, 80)
    alike = {(i, j) for i, j in pairs if 10 * len({*sets[i]} & {*sets[j]}) >= 8 * len({*sets[i]} | {*sets[j]})}
    assert {(r.a, r.b) for r in found.collect()} == alike and len(alike) == 13
    assert len(alike) <= sum(whole) < len(pairs) / 4


def test_hash_counts_leave_a_task_in_small_pieces(make_docs, monkeypatch):
    sizes = []

    def run_one_task(df, work, schema):
        sizes.extend(piece.nbytes for piece in work(iter([pa.RecordBatch.from_pydict({"text": ["one two three"]})])))
        raise InterruptedError

    monkeypatch.setattr(near_copies, "run_over_batches", run_one_task)
    with pytest.raises(InterruptedError):
        near_copies._common_cells(make_docs([(1, "one two three")]), 5)
    assert sum(sizes) >= 4 * near_copies.CELLS and max(sizes) < 1 << 20
