"""An interpolated, modified Kneser-Ney bigram model of a corpus, and the log-probability of texts.

Words and bigrams are counted in Spark.  The counts become arrays sorted by hash, written once to a
shared folder; workers map the files into memory and look up a whole batch of words at a time.

A text is its words and an end mark.  With c the count of a bigram, D its discount (one for counts
of 1, of 2 and of 3 or more, from the counts of counts), and N(.w) the number of different words
before w:

    p(w | v) = (c(vw) - D(c(vw))) / c(v) + back(v) p(w)
    p(w)     = (N(.w) - D'(N(.w))) / N(..) + back p0,      p0 = 1 / (words + 1)
"""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import run_over_batches, shuffles_freed
from tidemark.llm.words import WHITESPACE, mix, split_words

END, START = np.uint64(0x5EED0E4D), np.uint64(0x5EED57A7)
SHARDS = 64


class Model(NamedTuple):
    """Where the arrays lie, and the totals that belong to them."""

    folder: str
    tokens: int             # all training tokens
    words: int              # different ones
    bigrams: int            # different ones
    discounts: list[float]  # of bigrams seen once, twice, more often
    lower: list[float]      # of words by the number of words before them
    back: float             # share of the single-word model that goes to all words alike


def _with_ends(words) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of consecutive texts, each with its end mark, and where each text's tokens begin."""
    texts = len(words.bounds) - 1
    ends = words.bounds[1:] + np.arange(texts)
    tokens = np.empty(len(words.hashes) + texts, np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[ends] = True
    tokens[is_end], tokens[~is_end] = END, words.hashes
    return tokens, words.bounds + np.arange(texts + 1)


def _before(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = START
    return before


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _discounts(counts: list[int]) -> list[float]:
    """Of n-grams seen once, twice, and more often, from how many were seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(c, 1) for c in counts)
    share = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1)]


def _discount(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _count_of_counts(table: DataFrame, column: str) -> list[int]:
    return list(table.agg(*(F.count_if(F.col(column) == k) for k in range(1, 5))).first())


def count_pairs(texts: DataFrame) -> DataFrame:
    """``before, word, n`` of every different bigram; each task adds up a few million words before the shuffle."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for words in split_words(batch.column("text"), WHITESPACE):
                tokens, first = _with_ends(words)
                held.append(np.stack([_before(tokens, first), tokens]))
                if sum(h.shape[1] for h in held) > 2_000_000:
                    yield from _added_up(held)
        if held:
            yield from _added_up(held)

    pairs = run_over_batches(texts.select("text"), work, "before bigint, word bigint, n bigint")
    return pairs.groupBy("before", "word").agg(F.sum("n").alias("n"))


def _added_up(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    pairs = np.concatenate(held, axis=1)
    held.clear()
    order = np.lexsort(pairs)
    pairs = pairs[:, order]
    new = np.flatnonzero(np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)]))
    counts = np.diff(np.append(new, pairs.shape[1]))
    for i in range(0, len(new), 1 << 17):
        own = new[i:i + (1 << 17)]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0, own].view(np.int64)), pa.array(pairs[1, own].view(np.int64)), pa.array(counts[i:i + (1 << 17)])],
                                         names=["before", "word", "n"])


def _files(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def _write_arrays(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``key`` and the other columns as arrays sorted by key, a pair of files per shard of keys."""
    columns = [c for c in rows.columns if c != "key"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            shard = (batch.column("key").to_numpy().view(np.uint64) >> np.uint64(58)).astype(int)
            for s in np.unique(shard):
                shards.setdefault(int(s), []).append(batch.filter(pa.array(shard == s)))
        files, root = _files(folder)
        for shard, parts in shards.items():
            table = pa.Table.from_batches(parts)
            keys = table["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            values = [table[c].to_numpy()[order] for c in columns]
            for suffix, array in [("key", keys[order]), *zip(columns, values)]:
                data = io.BytesIO()
                np.save(data, array)
                path = f"{root}/{name}-{shard}-{suffix}.npy"
                own = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"  # a repeated task never leaves half a file
                with files.open_output_stream(own) as out:
                    out.write(data.getbuffer())
                files.move(own, path)
        yield pa.RecordBatch.from_pydict({"shards": pa.array([len(shards)], pa.int32())})

    shard = F.shiftrightunsigned("key", 58)
    run_over_batches(rows.repartition(SHARDS, shard), work, "shards int").agg(F.sum("shards")).collect()


def fit(texts: DataFrame, folder: str) -> Model:
    """Count ``texts`` and write the model's arrays to ``folder``, a new path that all executors share.

    Null counts as the empty text, which is an end mark alone.
    """
    with shuffles_freed(texts.sparkSession):
        return _fit(texts, folder)


def _fit(texts: DataFrame, folder: str) -> Model:
    files, root = _files(folder)
    files.create_dir(root, recursive=True)
    count_pairs(texts).write.parquet(f"{folder}/pairs")
    pairs = texts.sparkSession.read.parquet(f"{folder}/pairs")
    seen = lambda k: F.count_if(F.col("n") == k if k < 3 else F.col("n") >= 3)
    heads = pairs.groupBy("before").agg(F.sum("n").alias("total"), *(seen(k).alias(f"n{k}") for k in (1, 2, 3)))
    words = pairs.groupBy("word").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("kinds"))
    discounts, lower = _discounts(_count_of_counts(pairs, "n")), _discounts(_count_of_counts(words, "kinds"))
    held_back = sum((F.col(f"n{k}") * d for k, d in zip((1, 2, 3), discounts)), F.lit(0.0))
    _write_arrays(words.select(F.col("word").alias("key"), "count", F.col("kinds").cast("int").alias("kinds")), folder, "words")
    _write_arrays(heads.select(F.col("before").alias("key"), F.col("total").cast("double").alias("total"), (held_back / F.col("total")).cast("float").alias("back")), folder, "heads")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            before, word = (b.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(_pair(before, word).view(np.int64)), b.column("n").cast(pa.int32())], names=["key", "n"])

    _write_arrays(run_over_batches(pairs, hashed, "key bigint, n int"), folder, "pairs")
    taken = F.when(F.col("kinds") == 1, lower[0]).when(F.col("kinds") == 2, lower[1]).otherwise(lower[2])
    tokens, different, bigrams, back = words.agg(F.sum("count"), F.count(F.lit(1)), F.sum("kinds"), F.sum(taken)).first()
    files.delete_dir(f"{root}/pairs")  # the arrays hold all of it
    return Model(folder, tokens or 0, different, bigrams or 0, discounts, lower, back / bigrams if bigrams else 1.0)


class _Table:
    """Arrays of one name, mapped from the shared folder, or from a local copy of a remote one."""

    def __init__(self, folder: str, name: str):
        self.files, self.root = _files(folder)
        self.name, self.open = name, {}

    def _array(self, shard: int, column: str) -> np.ndarray | None:
        if (shard, column) not in self.open:
            path = f"{self.root}/{self.name}-{shard}-{column}.npy"
            if self.files.get_file_info(path).type == fs.FileType.NotFound:
                array = None
            elif isinstance(self.files, fs.LocalFileSystem):
                array = np.load(path, mmap_mode="r")
            else:
                with tempfile.NamedTemporaryFile(suffix=".npy") as copy, self.files.open_input_stream(path) as source:
                    while block := source.read(1 << 24):
                        copy.write(block)
                    copy.flush()
                    array = np.load(copy.name, mmap_mode="r")  # the mapping outlives the file's name
            self.open[shard, column] = array
        return self.open[shard, column]

    def look_up(self, keys: np.ndarray, columns: list[str]) -> list[np.ndarray]:
        """The columns' values of each key, 0 for unknown ones."""
        different, back = np.unique(keys, return_inverse=True)
        found = [np.zeros(len(different)) for _ in columns]
        cuts = np.searchsorted(different >> np.uint64(58), np.arange(SHARDS + 1))
        for shard in range(SHARDS):
            own = different[cuts[shard]:cuts[shard + 1]]
            known = self._array(shard, "key") if len(own) else None
            if known is not None:
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = known[at] == own
                for values, column in zip(found, columns):
                    values[cuts[shard]:cuts[shard + 1]][hit] = self._array(shard, column)[at[hit]]
        return [values[back] for values in found]


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of single words with
    add-one smoothing, and ``n_known`` the tokens that the training texts have.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_table, heads, pairs = (_Table(model.folder, name) for name in ("words", "heads", "pairs"))
        floor = 1 / (model.words + 1)
        for batch in batches:
            for words in split_words(batch.column("text"), WHITESPACE):
                tokens, first = _with_ends(words)
                before = _before(tokens, first)
                count, kinds = words_table.look_up(tokens, ["count", "kinds"])
                total, back = heads.look_up(before, ["total", "back"])
                (n,) = pairs.look_up(_pair(before, tokens), ["n"])
                base = np.log10((count + 1) / (model.tokens + model.words + 1))
                single = (kinds - _discount(kinds.astype(int), model.lower)) / max(model.bigrams, 1) + model.back * floor
                with np.errstate(divide="ignore", invalid="ignore"):
                    joint = np.where(total > 0, (n - _discount(n.astype(int), model.discounts)) / total + back * single, single)
                rows = slice(words.first_row, words.first_row + len(first) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(np.diff(first)), pa.array(np.add.reduceat((count > 0).astype(np.int64), first[:-1])),
                     pa.array(np.add.reduceat(base, first[:-1])), pa.array(np.add.reduceat(np.log10(joint), first[:-1]))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run_over_batches(docs.select("doc_id", "text"), work, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
