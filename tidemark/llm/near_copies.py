"""Near copies: every pair of texts whose word shingles overlap enough, and the groups they form.

The join is exact.  It works on a token-group matrix:

1. Each text becomes its set of shingle hashes.  Equal sets are one set from here on.  Hashes are put
   in one global order, common ones last, and of a set of n only the first n - ceil(t n) + 1 are
   listed: two sets that reach the similarity t share one of these.
2. Sets that follow each other in the list of some hash are compared first, once in the order of their
   sizes and once in a mixed order, and the links found join similar texts into groups.
3. Sets without a link are grouped too, by the most frequent hash that they list and by size.  The
   matrix holds, per hash, the groups whose members list it.  A set queries the larger groups that list
   one of its hashes.  Its overlap with the token union of a group, or of part of a large group, bounds
   its overlap with every member.  Within its own group of unlinked sets, the hashes that two or more
   members have take the union's place: what a set shares with another member is among them.
4. Groups that pass are opened and their members compared one by one, an eighth of them first: a group
   that this links needs no further comparison.

Large groups of copies thus collapse in step 2, and texts that only have a passage in common are told
apart by one comparison each in step 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import batches_bounded, run_over_batches, shuffles_freed
from tidemark.llm.steps import Steps
from tidemark.llm.words import WHITESPACE, join_hashes, split_words
from tidemark.session import checkpoint_root

CELLS = 1 << 22  # of the table that tells common hashes from rare ones: 512 KB as a bitmap
UNION_HASHES = 1 << 18  # of the sets that one token union covers, so that a union stays about a megabyte
TURN_HASHES = 1 << 24  # of the sets that may always move at once: 64 MB
SIEVE = 4  # one part in so many of each set tells most pairs apart


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(42)).astype(np.int64)


def _shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text; a text of fewer words is one shingle."""
    for words in split_words(column, WHITESPACE):
        runs = join_hashes(words.hashes, shingle)
        for first, stop in zip(words.bounds[:-1], words.bounds[1:]):
            if stop - first >= shingle:
                yield np.unique(runs[first:stop - shingle + 1])
            else:
                yield join_hashes(words.hashes[first:stop], stop - first) if stop > first else runs[:0]


def _set_key(hashes: np.ndarray) -> int:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return int((mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else 0


def _common_cells(docs: DataFrame, shingle: int) -> np.ndarray:
    """Bitmap of the cells with clearly more hashes than the average cell, counted over all texts.

    It only orders the hashes, so a rare hash in a common cell costs time, never a pair.
    """
    block = 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int32)
        for batch in batches:
            for hashes in _shingle_sets(batch.column("text"), shingle):
                cells[_cell(hashes)] += 1
        for at in range(CELLS // block):  # one by one, so that no second copy of all counts is in memory
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "counts": [cells[at * block:(at + 1) * block].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        for at, counts in sums.items():
            mean = max(counts.mean(), 0.0)
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()),
                                              "common": [np.packbits(counts > mean + 8 * mean ** 0.5 + 16).tobytes()]})

    partial = run_over_batches(docs.select("text"), count, "block int, counts binary")
    found = run_over_batches(partial.repartition("block"), add, "block int, common binary").collect()
    return np.unpackbits(np.frombuffer(b"".join(r.common for r in sorted(found)), np.uint8)).astype(bool) if found else np.zeros(CELLS, bool)


def _listed(hashes: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first n - ceil(t n) + 1 hashes in the global order."""
    late = common[_cell(hashes)]
    return np.concatenate([hashes[~late], hashes[late]])[:len(hashes) - (percent * len(hashes) + 99) // 100 + 1]


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``a, b`` links reaches.

    Alternates two steps that replace links by links to the smallest neighbour, until nothing
    changes; a chain of n links takes about log n turns.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.a", "e.b").filter("a != b").distinct().checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _overlapping(pairs: DataFrame, left: DataFrame, right: DataFrame, percent: int, part: int = 1) -> DataFrame:
    """The ``a, b`` pairs where set a shares enough with b to be similar to a set of b's ``least`` size or more.

    ``right`` holds sets or unions of sets.  For a set, ``least`` is its own size and the test is exact;
    a union passes whenever one of its members would, and similar members have ``percent`` of a's size
    at least.  Sets hold the high 32 bits of each hash: two
    texts of a thousand words have a chance match among their differing shingles about once in
    100,000 comparisons, which halves what is moved.

    With a ``part`` above 1, only the lowest hashes of each set are moved, one in ``part``, and those beyond count
    as shared: what passes still has to be compared whole, what fails needs no more.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other, size, least in zip(batch.column("left"), batch.column("right"), batch.column("size").to_pylist(), batch.column("least").to_pylist()):
                x, y = np.frombuffer(one.as_buffer(), np.uint32), np.frombuffer(other.as_buffer(), np.uint32)
                if part > 1:
                    x = x[:np.searchsorted(x, y[-1], "right")] if len(y) else x[:0]
                common = size - len(x) + (int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(y) else 0)
                keep.append(100 * (100 + percent) * common >= percent * (100 * size + max(100 * least, percent * size)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    moved = F.col("hashes") if part == 1 else F.substring("hashes", F.lit(1), (4 * F.ceil(F.octet_length("hashes") / (4 * part))).cast("int"))
    left = left.select(F.col("node").alias("a"), moved.alias("left"), F.col("least").alias("size"))
    right = right.select(F.col("node").alias("b"), moved.alias("right"), "least")
    return run_over_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", "size", "least"), compare, "a bigint, b bigint")


def _compared(steps: Steps, pairs: DataFrame, left: DataFrame, right: DataFrame, percent: int, part: int = 1) -> DataFrame:
    """:func:`_overlapping`, kept, in turns that each move no more than half the size of all sets of ``left``.

    A set travels once for each of its pairs, and pairs grow faster than texts do; turns keep that off the disk.
    """
    pairs = steps.keep(pairs)
    times = pairs.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("times"))
    size, moved = left.select("node", "least").join(times, "node", "left").agg(F.sum("least"), F.sum(F.col("least") * F.col("times"))).first()
    turns = max(1, -(-(moved or 0) // part // max(TURN_HASHES, (size or 0) // 2)))
    turn = F.pmod(F.xxhash64("a", "b"), F.lit(turns))
    found = [steps.keep(_overlapping(pairs.filter(turn == i) if turns > 1 else pairs, left, right, percent, part)) for i in range(turns)]
    steps.drop(pairs)
    return reduce(DataFrame.union, found)


def _similar(steps: Steps, pairs: DataFrame, left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """:func:`_compared`, with whole sets moved only for pairs that a part of each set leaves open."""
    return _compared(steps, _compared(steps, pairs, left, right, percent, SIEVE), left, right, percent)


def _neighbours(placed: DataFrame, order: list[str], percent: int) -> DataFrame:
    """``a, b``: sets of different groups that follow each other in the list of some hash."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = np.concatenate([last, np.stack([batch.column(c).to_numpy() for c in ("hash", "n", "node", "group")])], axis=1)
                last = rows[:, -1:]
                one, other = rows[:, :-1], rows[:, 1:]
                near = (one[0] == other[0]) & (one[3] != other[3]) & (100 * np.minimum(one[1], other[1]) >= percent * np.maximum(one[1], other[1]))
                pairs = np.unique(np.sort(np.stack([one[2][near], other[2][near]]), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    in_order = placed.repartitionByRange("hash", *order).sortWithinPartitions("hash", *order).select("hash", "n", "node", "group")
    return run_over_batches(in_order, follow, "a bigint, b bigint").distinct()


def _unions(members: DataFrame) -> DataFrame:
    """Two rows per part of a group: the token union of its sets, and (``own``) the hashes that two or more of them have."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [np.unique(np.concatenate([np.frombuffer(s.as_buffer(), np.uint32) for s in sets]), return_counts=True) for sets in batch.column("sets")]
            for own in (False, True):
                hashes = [(found[times > 1] if own else found).tobytes() for found, times in counted]
                yield (batch.drop_columns(["sets"]).append_column("own", pa.array([own] * len(hashes), pa.bool_()))
                       .append_column("hashes", pa.array(hashes, pa.binary())))

    parts = members.groupBy("group", "part").agg(F.min("least").alias("least"), F.max("least").alias("most"), F.collect_list("hashes").alias("sets"))
    united = run_over_batches(parts, unite, "group bigint, part bigint, least bigint, most bigint, own boolean, hashes binary")
    return united.withColumn("node", F.xxhash64("group", "part", "own"))


def near_copy_groups(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are separated by ASCII white space, and A-Z count as a-z.  Two texts are linked if
    100 * common shingles >= percent * all shingles of both; ``component_id`` is the smallest
    ``doc_id`` that links reach.  Null and empty texts have no shingles and are linked with nothing.
    Rows that share a ``doc_id`` stay separate rows; rows without one count as id null.
    """
    checkpoint_root(docs.sparkSession)
    with shuffles_freed(docs.sparkSession), batches_bounded(docs.sparkSession):
        marks, roots = _marks_and_roots(docs.select("doc_id", "text"), percent, shingle)
    rooted = marks.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rooted.join(smallest, "root", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _marks_and_roots(docs: DataFrame, percent: int, shingle: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, node, n`` of every text, with equal sets as one node, and the root of every linked node."""
    common = docs.sparkSession.sparkContext.broadcast(np.packbits(_common_cells(docs, shingle)).tobytes())

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.unpackbits(np.frombuffer(common.value, np.uint8)).astype(bool)
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text"), shingle))
            keys = pa.array([_set_key(s) for s in sets], pa.int64())
            listed = [_listed(s, late, percent).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in listed])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), keys, pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(listed) if listed else np.zeros(0, np.int64))],
                names=["doc_id", "node", "n", "listed"])

    steps = Steps(docs.sparkSession)
    listing = steps.keep(run_over_batches(docs, summarise, "doc_id bigint, node bigint, n bigint, listed array<bigint>"))
    lists = (listing.filter("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("listed").alias("listed"))
             .select("node", "n", F.explode("listed").alias("hash")))
    shared = steps.keep(lists.withColumn("nodes", F.count(F.lit(1)).over(Window.partitionBy("hash"))).filter("nodes > 1"))
    marks = steps.keep(listing.select("doc_id", "node", "n"))
    steps.drop(listing)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text"), shingle))
            yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets], pa.int64()),
                                              pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary())], names=["node", "hashes"])

    sets = run_over_batches(docs, whole_sets, "node bigint, hashes binary").groupBy("node").agg(F.first("hashes").alias("hashes"))
    sets = sets.join(shared.select("node").distinct(), "node", "left_semi").withColumn("least", (F.octet_length("hashes") / 4).cast("long"))
    sets = steps.keep(sets, by="node")

    links = _similar(steps, _neighbours(shared.withColumn("group", F.col("node")), ["n", "node"], percent), sets, sets, percent)
    placed = _placed(shared, components(links))
    mixed = placed.withColumn("turn", F.xxhash64("hash", "node"))
    links = links.union(_similar(steps, _neighbours(mixed, ["turn"], percent), sets, sets, percent))
    across = _links_across(steps, shared, sets, components(links), percent)
    steps.drop(sets, shared)
    return marks, components(links.union(across))


def _placed(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")


def _matrix_groups(shared: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, least, body, linked, size, part, group``: ``body`` is what links join so far, ``group`` the set's row of the matrix."""
    alone = shared.join(roots, "node", "left_anti").groupBy("node").agg(F.max(F.struct("nodes", "hash")).alias("home"))
    step = F.floor(20 * F.log("least"))  # sizes within five percent
    based = (sets.select("node", "least").join(roots, "node", "left").join(alone, "node", "left")
             .select("node", "least", F.coalesce("root", "node").alias("body"), F.col("root").isNotNull().alias("linked"),
                     F.coalesce("root", F.xxhash64("home.hash", step)).alias("base")))
    sizes = based.groupBy("base").agg(F.count(F.lit(1)).alias("size"), F.ceil(F.sum("least") / UNION_HASHES).alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts")
    return (based.join(sizes, "base").withColumn("part", part)
            .withColumn("group", F.when(F.col("linked"), F.col("base")).otherwise(F.xxhash64("base", "part"))).drop("base", "parts"))


def _links_across(steps: Steps, shared: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links that join all bodies with similar members; sets of the smaller group query the larger one."""
    groups = steps.keep(_matrix_groups(shared, sets, roots))
    parts = groups.groupBy("group", "part").agg(F.min("node").alias("member"), F.count(F.lit(1)).alias("members"), F.min("least").alias("least"), F.max("least").alias("most"))
    parts = steps.keep(parts)
    unions = steps.keep(_unions(sets.select("node", "hashes").join(groups.join(parts.filter("members > 1").select("group", "part"), ["group", "part"], "left_semi"), "node")))

    ranked = shared.join(groups, "node").select("hash", "node", "n", "linked", F.struct("size", "group").alias("rank"))
    matrix = ranked.select("hash", F.col("rank").alias("other")).distinct()
    own = F.col("rank") == F.col("other")
    queries = steps.keep(ranked.join(matrix, "hash").filter((F.col("rank") < F.col("other")) | (own & ~F.col("linked")))
                         .select(F.col("node").alias("a"), "n", F.col("other.group").alias("group"), own.alias("own")).distinct())
    fits = (100 * F.col("n") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("n"))
    alone = queries.join(parts.filter("members = 1"), "group").filter(fits).filter("a != member").select("a", F.col("member").alias("b"))
    bounded = queries.join(unions.select("group", "own", F.col("node").alias("b"), "least", "most"), ["group", "own"]).filter(fits).select("a", "b")
    passed = steps.keep(_similar(steps, bounded, sets, unions, percent).join(unions.select(F.col("node").alias("b"), "group", "part", "own"), "b"))
    steps.drop(unions)

    inside = groups.select("group", "part", F.col("node").alias("b"), F.col("body").alias("body_b"))
    pairs = (passed.select("a", "group", "part", "own").join(inside, ["group", "part"]).filter("not own or a < b")
             .join(groups.select(F.col("node").alias("a"), F.col("body").alias("body_a")), "a"))
    early = F.pmod(F.xxhash64("b"), F.lit(8)) == 0
    first = _similar(steps, pairs.filter(early).select("a", "b").union(alone), sets, sets, percent)
    steps.drop(queries)
    settled = first.join(pairs.filter(early), ["a", "b"]).select("body_a", "body_b").distinct()
    rest = pairs.filter(~early).join(settled, ["body_a", "body_b"], "left_anti").select("a", "b")
    return first.union(_similar(steps, rest, sets, sets, percent))
