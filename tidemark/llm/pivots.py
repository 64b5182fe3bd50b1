"""Near-duplicate vectors through an index of pivots.

A vector is described by its nearest reference points, the pivots.  An inverted list per label and
pivot holds the vectors described by it.  Two vectors are compared if they share enough pivots, and
linked if their cosine is high enough.

* Equal vectors are one node from the start, with a weight.
* Pivots have a fixed order, rare ones first.  Of ``m`` pivots, of which ``s`` must be shared, a vector
  is listed under the first m - s + 1 only: vectors that share s have their first common pivot there,
  and are compared in that list alone.
* A long list is cut into blocks, and every pair of blocks is a piece of work of its own, so no list
  has to fit one task.  A piece returns counts of links and one link per vector to the smallest
  one that it reaches, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import hash_share, run_over_batches, shuffles_freed
from tidemark.llm.near_copies import components
from tidemark.llm.vectors import is_finite, matrix, of_common_length
from tidemark.session import checkpoint_root

BLOCK = 2048  # vectors that one piece of work compares with as many others


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(float)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the ``nearest`` pivots of each vector, in ascending order."""
    near = vectors @ pivots.T
    return np.sort(np.argpartition(-near, nearest - 1, axis=1)[:, :nearest], axis=1).astype(np.int32)


def choose_pivots(nodes: DataFrame, length: int, count: int, total: int, nearest: int, seed: int = 5) -> np.ndarray:
    """``count`` unit vectors: vectors of the table that lie apart from each other, then random directions.

    They come from about ``4 * count`` vectors, chosen by a hash.  A large group of near copies gives one
    pivot.  Pivots that are near to few of these vectors come first.
    """
    sample = nodes.filter(hash_share(4 * count / max(total, 1), "node")).select("node", "vector").orderBy("node").collect()
    directions = np.random.default_rng(seed).normal(size=(count, length))
    candidates = _unit(np.concatenate([np.array([r.vector for r in sample], float).reshape(-1, length), directions]))
    chosen = np.zeros((0, length))
    for candidate in candidates:
        if len(chosen) < count and (chosen @ candidate < 0.7).all():
            chosen = np.concatenate([chosen, candidate[None]])
    chosen = np.concatenate([chosen, candidates[len(candidates) - count + len(chosen):]])
    return chosen[np.argsort(np.bincount(_nearest(candidates, chosen, nearest).ravel(), minlength=count), kind="stable")]


def nearest_pivots(nodes: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """Add ``pivots``: the numbers of the ``nearest`` pivots of each vector, in ascending order."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _nearest(_unit(matrix(batch.column("vector"), pivots.shape[1])), pivots, nearest)
                lists = pa.ListArray.from_arrays(np.arange(0, own.size + 1, nearest, dtype=np.int32), own.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "pivots"])

    return run_over_batches(nodes, work, f"node bigint, label string, weight bigint, vector {nodes.schema['vector'].dataType.simpleString()}, pivots array<int>")


def _linked(left: dict, right: dict, same: bool, pivot: int, shared: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked vectors in two blocks, for pairs whose first common pivot is ``pivot``."""
    alike = np.bitwise_count(left["mask"][:, None] & right["mask"][None]) >= shared  # never too few: pivots can only fall together
    alike &= left["unit"] @ right["unit"].T >= cosine
    one, other = np.nonzero(np.triu(alike, 1) if same else alike)
    keep = np.zeros(len(one), bool)
    for at in range(0, len(one), 1 << 20):
        part = slice(at, at + (1 << 20))
        common = (left["pivots"][one[part]][:, :, None] == right["pivots"][other[part]][:, None, :]).any(axis=2)
        keep[part] = (common.sum(axis=1) >= shared) & (left["pivots"][one[part], common.argmax(axis=1)] == pivot)
    return one[keep], other[keep]


def _smallest_reached(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    root = np.arange(count)
    while True:
        low = np.minimum(root[one], root[other])
        new = root.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, other, low)
        np.minimum.at(new, root, new)   # what a root learns, all below it learn next
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare_pieces(pieces: DataFrame, length: int, shared: int, cosine: float) -> DataFrame:
    """``node, links, root`` from rows of ``pivot, row, column, block, node, weight, vector, pivots``, sorted by piece."""
    def of(rows: pa.Table) -> dict:
        pivots = matrix(rows.column("pivots").combine_chunks(), len(rows.column("pivots")[0]))
        return {"node": rows.column("node").to_numpy(), "weight": rows.column("weight").to_numpy(), "pivots": pivots,
                "unit": _unit(matrix(rows.column("vector").combine_chunks(), length)),
                "mask": np.bitwise_or.reduce(np.uint64(1) << (pivots % 64).astype(np.uint64), axis=1)}

    def compare(rows: pa.Table) -> pa.RecordBatch:
        row, column, pivot = (rows.column(c)[0].as_py() for c in ("row", "column", "pivot"))
        block = rows.column("block").to_numpy()
        left = of(rows.filter(pa.array(block == row)))
        right = left if row == column else (of(rows.filter(pa.array(block == column))) if (block == column).any() else None)
        if right is None or not (block == row).any():
            return pa.RecordBatch.from_pydict({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})
        one, other = _linked(left, right, row == column, pivot, shared, cosine)
        shift = 0 if row == column else len(left["node"])
        node = left["node"] if row == column else np.concatenate([left["node"], right["node"]])
        links = np.zeros(len(node), np.int64)
        np.add.at(links, one, right["weight"][other])
        np.add.at(links, other + shift, left["weight"][one])
        root = node[_smallest_reached(one, other + shift, len(node))]
        found = links > 0
        return pa.RecordBatch.from_pydict({"node": node[found], "links": links[found], "root": root[found]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            piece = batch.column("piece").to_numpy()
            cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if waiting and piece[start] != last:
                    yield compare(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(batch.slice(start, stop - start))
                last = piece[start]
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return run_over_batches(pieces, work, "node bigint, links bigint, root bigint")


def near_duplicates(rows: DataFrame, cosine: float = 0.98, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                    nearest: int = 5, shared: int = 2) -> DataFrame:
    """``key, n_links, component_id`` for every row.

    Rows are linked if their labels are equal, their cosine reaches ``cosine`` and they share ``shared`` of
    their ``nearest`` pivots.  Of pairs right at 0.98 in 64 dimensions over 99 in 100 share two of five.
    ``component_id`` is the smallest key that links reach.  A row without a label, or whose vector is
    null, zero, of another length than most or not finite, is linked with nothing.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    entries = F.col(vector)
    usable = F.col(label).isNotNull() & is_finite(entries) & F.exists(entries, lambda v: v != 0)
    node = F.when(usable, F.xxhash64(F.col(label).cast("string"), entries))
    known, length = of_common_length(rows.filter(usable).select(node.alias("node"), F.col(label).cast("string").alias("label"), F.col(key).alias("key"), entries.alias("vector")), "vector")
    with shuffles_freed(spark):
        nodes = (known.groupBy("node").agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))).checkpoint()
        total = nodes.count()
        pivots = choose_pivots(nodes, max(length, 1), int(np.clip(1 << int(total ** 0.5).bit_length(), 64, 4096)), total, nearest)
        described = nearest_pivots(nodes, pivots, nearest).checkpoint()
        listed = described.withColumn("pivot", F.explode(F.slice("pivots", 1, nearest - shared + 1)))
        blocks = listed.groupBy("label", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        placed = listed.join(blocks, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        spread = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        pieces = (spread.withColumn("row", F.least("block", "with")).withColumn("column", F.greatest("block", "with"))
                  .withColumn("piece", F.xxhash64("label", "pivot", "row", "column"))
                  .select("piece", "pivot", "row", "column", "block", "node", "weight", "vector", "pivots"))
        found = _compare_pieces(pieces.repartition("piece").sortWithinPartitions("piece"), length, shared, cosine).checkpoint()
        roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = nodes.select("node", "weight").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left").select(
        "node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "node").alias("root"))
    marked = rows.select(F.col(key).alias("key"), F.when(F.size(entries) == length, node).alias("node")).join(counts, "node", "left")
    smallest = marked.filter("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    return marked.join(smallest, "root", "left").select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("least", "key").alias("component_id"))
