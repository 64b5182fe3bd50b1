"""Removal of lines that recur across documents.

Every line becomes two 64-bit hashes of its trimmed, lower-cased form.  The hashes are
range-partitioned and sorted by (hash, document, position), so that all occurrences of a line follow
each other and a line that half of all documents share is spread over as many partitions as it
fills.  One pass over each partition marks the occurrences to drop; only the counts of the
lines at partition borders, two per partition, are exchanged between partitions.  The result is a
compressed bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.columns import ASCII_WHITESPACE, ascii_lower, run_over_batches, shuffles_freed, small_batches, whole_text
from tidemark.session import checkpoint_root

_SORT = ["h1", "h2", "doc_id", "text_key", "pos"]
_ARROW = pa.schema([*((c, pa.int64()) for c in _SORT[:4]), ("pos", pa.int32())])


def line_occurrences(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` characters: hashes, document, position."""
    text = whole_text(F.col("text"))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_key"),
                        F.posexplode(F.split(ascii_lower(text), "\n")).alias("pos", "line"))
    key = F.btrim("line", F.lit(ASCII_WHITESPACE))
    return (lines.select("doc_id", "text_key", "pos", key.alias("key")).filter(F.length("key") >= min_chars)
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"), "doc_id", "text_key", "pos"))


class _Sorted:
    """The lines of one sorted partition: occurrences open[i] to open[i + 1] are line i."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.rows = pa.concat_tables([_ARROW.empty_table(), *(pa.table(dict(zip(_ARROW.names, b.columns))) for b in batches)]).combine_chunks()
        h1, h2, doc = (self.rows[c].fill_null(-1).to_numpy() for c in _SORT[:3])
        changed = np.ones(len(h1), bool)
        changed[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        self.open = np.flatnonzero(changed)
        changed[1:] |= doc[1:] != doc[:-1]
        self.docs = np.add.reduceat(changed.astype(np.int64), self.open) if len(h1) else np.zeros(0, np.int64)
        self.keys = [(int(h1[i]), int(h2[i])) for i in self.open[[0, -1]]] if len(h1) else []


def _border_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the first and the last line of this partition."""
    part = _Sorted(batches)
    found = list(zip(part.keys, part.docs[[0, -1]].tolist()))[:len(part.docs)] if part.keys else []
    yield pa.RecordBatch.from_pydict({
        "part": pa.array([TaskContext.get().partitionId()] * len(found), pa.int32()),
        "h1": pa.array([k[0] for k, _ in found], pa.int64()), "h2": pa.array([k[1] for k, _ in found], pa.int64()),
        "docs": pa.array([n for _, n in found], pa.int64())})


def repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``doc_id, text_key, pos`` of every line to drop; see :func:`keep_bitmaps`."""
    checkpoint_root(docs.sparkSession)
    with shuffles_freed(docs.sparkSession):
        placed = line_occurrences(docs, min_chars).repartitionByRange(*_SORT[:3]).sortWithinPartitions(*_SORT)
        placed = placed.checkpoint()  # both passes below must see the same partitions
    borders: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for row in run_over_batches(placed, _border_counts, "part int, h1 bigint, h2 bigint, docs bigint").collect():
        borders.setdefault((row.h1, row.h2), []).append((row.part, row.docs))

    def drops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, part = TaskContext.get().partitionId(), _Sorted(batches)
        if not part.keys:
            return
        first = part.open.copy()
        for i, key in zip((0, -1), part.keys):
            elsewhere = [(p, n) for p, n in borders[key] if p != here]
            if i == 0 or len(part.docs) > 1:
                part.docs[i] += sum(n for _, n in elsewhere)
            if any(p < here for p, _ in elsewhere):
                first[i] = -1
        size = np.diff(np.append(part.open, len(part.rows)))
        dropped = np.repeat(part.docs >= min_docs, size)
        if keep_first:
            kept = np.repeat(first, size)
            stays = kept >= 0
            for column in _SORT[2:]:  # rows that repeat both id and text share one bitmap
                place = part.rows[column].fill_null(-1).to_numpy()
                stays &= place == place[kept]
            dropped &= ~stays
        yield from part.rows.select(_SORT[2:]).filter(pa.array(dropped)).to_batches(max_chunksize=1 << 16)

    return run_over_batches(placed, drops, "doc_id bigint, text_key bigint, pos int")


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to keep: ``doc_id, text_key, n_dropped, bitmap``.

    A line is dropped where its key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents; with ``keep_first``, its first occurrence by (document, position) stays,
    in every row that repeats that document's id and text.
    Documents that lose no line have no row.  ``bitmap`` holds one bit per line, first line first,
    packed and compressed with zlib; lines past its end stay.  ``text_key`` is the hash of the text
    and tells apart rows that share a ``doc_id``; such rows, and all rows without an id, count as
    one document.
    """
    @F.pandas_udf("binary")
    def pack(positions: pd.Series) -> pd.Series:
        def one(dropped: np.ndarray) -> bytes:
            keep = np.ones(dropped.max() // 8 * 8 + 8, np.uint8)  # whole bytes
            keep[dropped] = 0
            return zlib.compress(np.packbits(keep).tobytes())
        return positions.map(one)

    dropped = repeated_lines(docs, min_docs, min_chars, keep_first)
    return (dropped.groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("positions"))
            .select("doc_id", "text_key", F.size("positions").cast("long").alias("n_dropped"), pack("positions").alias("bitmap")))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents with the lines that their bitmaps keep, joined by line feeds; other columns stay.

    Null text stays null.  Adds ``n_dropped``.
    """
    columns = [c for c in docs.columns if c != "n_dropped"]
    own = docs.select(*columns, F.xxhash64(whole_text(F.col("text"))).alias("__text_key"))
    marks = bitmaps.select(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"),
                           F.col("n_dropped").alias("__n"), F.col("bitmap").alias("__bitmap"))
    joined = own.join(marks, own["doc_id"].eqNullSafe(marks["__doc_id"]) & (own["__text_key"] == marks["__text_key"]), "left")

    def keep(text: str, bitmap: bytes) -> str:
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)].tolist()
        return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                texts = [t if b is None or t is None else keep(t, b)
                         for t, b in zip(part.column("text").to_pylist(), part.column("__bitmap").to_pylist())]
                arrays = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in (*columns, "__n")]
                yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "n_dropped"])

    kept = joined.select(*columns, F.coalesce("__n", F.lit(0)).cast("long").alias("__n"), "__bitmap")
    schema = T.StructType([*docs.select(*columns).schema.fields, T.StructField("n_dropped", T.LongType())])
    return run_over_batches(kept, work, schema)
