"""How two tokenizers cut the same texts, and which of their tokens belong together in the whole corpus.

Both tokenizers' tokens are placed on the bytes of the text.  A sorted as-of merge, keyed by document,
finds for the start of each token the other side's token that covers it; done from both sides, this
gives every overlap.  Where both sides start a token at the same byte, a new group begins: the tokens
of a group spell the same bytes.  Tokens of a group are linked.

For counts over the corpus, each piece of some megabytes of text keeps one dictionary of its linked
pairs.  Only dictionaries are shuffled to be counted and to get the counts back, so a pair that
occurs in every document moves once per piece.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import PIECE_PATTERN
from tidemark.llm.columns import run_over_batches, small_batches
from tidemark.session import checkpoint_root

PIECE_BYTES = 2 << 20
_LONG_GAP = re.compile(r"\s{10000}")  # the fast encoder's pattern search runs out of stack on longer ones


class Tokens(NamedTuple):
    """Tokens of consecutive texts: text number, first byte within all texts, and id of each."""

    doc: np.ndarray
    start: np.ndarray
    id: np.ndarray


class Alignment(NamedTuple):
    a: Tokens
    b: Tokens
    group_a: np.ndarray     # group number of each token, counted on over all texts
    group_b: np.ndarray
    overlaps: np.ndarray    # two rows: places of tokens of a and b that share a byte


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary file (JSON); texts get a leading space."""

    def __init__(self, content: bytes):
        import tiktoken

        model, letters = json.loads(content)["model"], _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if ids != sorted(ids):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")
        used = set(ids) | {i for token, i in ranks.items() if len(token) == 1}
        self.bytes_of = [b""] * (max(used) + 1)
        for token, i in ranks.items():
            if i in used:
                self.bytes_of[i] = token
        self._fast = tiktoken.Encoding("byte-level", pat_str=PIECE_PATTERN, mergeable_ranks={t: i for t, i in ranks.items() if i in used}, special_tokens={})
        self._content, self._slow = content, None

    def encode(self, text: str) -> list[int]:
        text = " " + text
        if not _LONG_GAP.search(text):
            return self._fast.encode_ordinary(text)
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_buffer(self._content)
            self._slow.encode_special_tokens = True
        return self._slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece model file with byte fallback, which adds a leading space itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece = self._model.id_to_piece
        self.bytes_of = [bytes([int(piece(i)[3:-1], 16)]) if self._model.is_byte(i) else piece(i).replace("▁", " ").encode()
                         for i in range(self._model.vocab_size())]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


def _tokens(ids: list[list[int]], lengths: np.ndarray) -> Tokens:
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
    size = lengths[flat]
    return Tokens(np.repeat(np.arange(len(ids)), [len(own) for own in ids]), np.cumsum(size) - size, flat)


def align(a: Tokens, b: Tokens) -> Alignment:
    """Align two tokenisations of the same texts, byte for byte."""
    def covering(own: Tokens, other: Tokens) -> tuple[np.ndarray, np.ndarray]:
        found = pd.merge_asof(pd.DataFrame({"doc": own.doc, "start": own.start}),
                              pd.DataFrame({"doc": other.doc, "start": other.start, "from": other.start, "place": np.arange(len(other.id))}), on="start", by="doc")
        return found["place"].to_numpy(np.int64), found["from"].to_numpy(np.int64) == own.start

    (of_a, opens_a), (of_b, opens_b) = covering(a, b), covering(b, a)
    both = np.concatenate([np.stack([np.arange(len(of_a)), of_a]), np.stack([of_b[~opens_b], np.flatnonzero(~opens_b)])], axis=1)
    return Alignment(a, b, np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1, both)


def _encoded(texts: list[str | None], one: ByteLevelTokenizer, other: PieceTokenizer) -> Alignment:
    ids_a, ids_b = [], []
    for text in texts:
        a, b = ([], []) if not text else (one.encode(text), other.encode(text))
        whole = b" " + (text or "").encode()
        same = b"".join(map(one.bytes_of.__getitem__, a)) == whole == b"".join(map(other.bytes_of.__getitem__, b))
        ids_a.append(a if same else [])
        ids_b.append(b if same else [])
    lengths = lambda t: np.array([len(x) for x in t.bytes_of], np.int64)
    return align(_tokens(ids_a, lengths(one)), _tokens(ids_b, lengths(other)))


def render_groups(found: Alignment, count: int) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second."""
    groups = int(found.group_a[-1]) + 1 if len(found.group_a) else 0
    size_a, size_b = np.bincount(found.group_a, minlength=groups), np.bincount(found.group_b, minlength=groups)
    place_a = np.arange(len(found.a.id)) + (np.cumsum(size_b) - size_b)[found.group_a]
    place_b = np.arange(len(found.b.id)) + np.cumsum(size_a)[found.group_b]
    words = np.empty(len(place_a) + len(place_b), object)
    for tokens, group, place, end in ((found.a, found.group_a, place_a, "|"), (found.b, found.group_b, place_b, ";")):
        names = np.array([f"{i}{sign}" for sign in (",", end) for i in range(int(tokens.id.max(initial=0)) + 1)], object)
        last = np.append(group[1:] != group[:-1], True)[:len(group)]
        words[place] = names[tokens.id + last * (len(names) // 2)]
    ends = np.cumsum(np.bincount(found.a.doc, minlength=count) + np.bincount(found.b.doc, minlength=count))
    return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends[:-1]], ends)]


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, times = np.unique(group << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


def linked_pairs(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, pair, times``: each text's linked id pairs (a << 32 | b), once each, with their number of links."""
    group_a, a, times_a = _distinct(found.group_a, found.a.id)
    group_b, b, times_b = _distinct(found.group_b, found.b.id)
    size = np.bincount(group_b)
    first = np.cumsum(size) - size
    repeat = size[group_a] if len(size) else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(a)), repeat)
    at = np.arange(len(row)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + first[group_a][row] if len(row) else row
    doc_of = np.zeros(len(size), np.int64)
    doc_of[found.group_a] = found.a.doc
    doc, pair, times = doc_of[group_a][row], a[row] << 32 | b[at], times_a[row] * times_b[at]
    order = np.lexsort((pair, doc))
    doc, pair, times = doc[order], pair[order], times[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])))[:len(doc)]
    return doc[new], pair[new], np.add.reduceat(times, new) if len(new) else times


def _run(docs: DataFrame, byte_level: str, pieces: str, describe, schema: str) -> DataFrame:
    """``describe(rows, alignment)`` for pieces of the texts; both vocabulary files are read here and sent to the workers."""
    files = docs.sparkSession.sparkContext.broadcast([open(path, "rb").read() for path in (byte_level, pieces)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = ByteLevelTokenizer(files.value[0]), PieceTokenizer(files.value[1])
        for batch in batches:
            for rows in small_batches(batch, PIECE_BYTES):
                yield describe(rows, _encoded(rows.column("text").to_pylist(), one, other))

    return run_over_batches(docs.select("doc_id", "text"), work, schema)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id, groups, overlaps`` for every row.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``.  ``overlaps`` holds the places, from 0,
    of tokens that share a byte.  Null and empty texts, and texts that a tokenizer does not give back
    byte for byte, have no tokens.
    """
    def describe(rows: pa.RecordBatch, found: Alignment) -> pa.RecordBatch:
        n = rows.num_rows
        first = lambda t: np.searchsorted(t.doc, np.arange(n + 1))
        doc = found.a.doc[found.overlaps[0]]
        order = np.lexsort((found.overlaps[1], found.overlaps[0]))
        places = [found.overlaps[k][order] - first(t)[doc[order]] for k, t in enumerate((found.a, found.b))]
        pairs = pa.StructArray.from_arrays([pa.array(p, pa.int32()) for p in places], ["a", "b"])
        ends = pa.array(np.searchsorted(doc[order], np.arange(n + 1)), pa.int32())
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(render_groups(found, n)), pa.ListArray.from_arrays(ends, pairs)],
                                          names=["doc_id", "groups", "overlaps"])

    return _run(docs, byte_level, pieces, describe, "doc_id bigint, groups string, overlaps array<struct<a: int, b: int>>")


def link_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row: its tokens, groups and links, and how common its linked id pairs are in the whole corpus.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  The count of an id pair is
    the number of rows that hold it linked.  ``count_sum`` adds the counts of all links of a row, ``n_best``
    counts the links whose count is the highest that their first id has anywhere.
    """
    spark = docs.sparkSession

    def describe(rows: pa.RecordBatch, found: Alignment) -> pa.RecordBatch:
        n = rows.num_rows
        doc, pair, times = linked_pairs(found)
        pairs, entry, holders = np.unique(pair, return_inverse=True, return_counts=True)
        opens = np.append(True, found.group_a[1:] != found.group_a[:-1])[:len(found.group_a)]
        links = np.zeros(n, np.int64)
        np.add.at(links, doc, times)
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in render_groups(found, n)]
        columns = {
            "doc_id": rows.column("doc_id"), "n_a": np.bincount(found.a.doc, minlength=n), "n_b": np.bincount(found.b.doc, minlength=n),
            "n_groups": np.bincount(found.a.doc[opens], minlength=n), "n_links": links, "groups_sha256": digests,
            "entries": np.bincount(doc, minlength=n)}
        context = TaskContext.get()
        number = context.number = getattr(context, "number", -1) + 1
        as_list = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
        texts = pa.StructArray.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns.values()], list(columns))
        return pa.RecordBatch.from_arrays(
            [pa.array([context.partitionId() << 32 | number]), as_list(pairs, pa.int64()), as_list(holders, pa.int32()), as_list(entry, pa.int32()),
             as_list(times, pa.int64()), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), texts)], names=["piece", "pairs", "holders", "entry", "times", "texts"])

    text_type = ("struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, entries: bigint>")
    place = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    schema = f"piece bigint, pairs array<bigint>, holders array<int>, entry array<int>, times array<bigint>, texts array<{text_type}>"
    _run(docs, byte_level, pieces, describe, schema).write.parquet(place)
    parts = spark.read.schema(schema).parquet(place)

    counts = parts.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("count"))
    best = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most one row per id of the other vocabulary
    counts = counts.withColumn("best", F.col("count") == best)
    wanted = parts.select("piece", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair").select(F.col("piece").alias("of"), "place", "count", "best")

    def add_up(piece: pa.Table, known: pa.Table) -> pa.Table:
        entry, times, texts = (piece.column(c).combine_chunks().flatten() for c in ("entry", "times", "texts"))
        order = np.argsort(known.column("place").to_numpy())
        doc = np.repeat(np.arange(len(texts)), texts.field("entries").to_numpy())
        sums = np.zeros((2, len(texts)), np.int64)
        for total, name in zip(sums, ("count", "best")):
            value = known.column(name).to_numpy()[order].astype(np.int64)
            np.add.at(total, doc, times.to_numpy() * value[entry.to_numpy()])
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        return pa.table([*map(texts.field, names), pa.array(sums[1]), pa.array(sums[0])], names=[*names, "n_best", "count_sum"])

    # Co-groups pass through a task one by one, so it holds the counts of one piece at a time.
    return parts.select("piece", "entry", "times", "texts").groupBy("piece").cogroup(wanted.groupBy("of")).applyInArrow(
        add_up, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint")
