"""Byte-level BPE: texts to token ids and back, with the ids of a public rank file.

Encoding compiles the merge ranks into a finite-state transducer that reads a piece of text byte by
byte.  Any byte may begin a token, so the machine is nondeterministic; it is determinised while
texts are read: a state stands for all token beginnings that end at the current byte, and a
transition is worked out when a text first takes it.  A sequence of tokens is the BPE encoding of
its text exactly if merging leaves every border between neighbours, so each byte has one token that
can end there.  Tokens are emitted once every beginning that is still growing agrees on them, which
is after at most a few tokens' bytes.

Decoding joins the tokens' bytes and feeds them, block by block, to an incremental UTF-8 decoder,
which keeps the bytes of a character that a block cuts in two.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.columns import run_over_batches, small_batches

# The split pattern that the rank files were made with; each match is encoded by itself.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DECODE_BLOCK = 1 << 16
EMIT_BYTES = 1 << 10
_CHUNKS = re.compile(r"(?= \S)").split


class State:
    """``growing``: the token beginnings that end at this byte, longest first.  ``ending``: (id,
    length) of the whole tokens among them.  ``moves``: the next state by byte."""

    __slots__ = ("ending", "growing", "moves")

    def __init__(self, growing: tuple[bytes, ...], ending: tuple[tuple[int, int], ...]):
        self.growing, self.ending = growing, ending
        self.moves: dict[int, State] = {}


class Transducer:
    """Encoder of texts.  It has at most one state for each beginning of a token; ``max_known``
    bounds the chunks and the borders that it remembers."""

    def __init__(self, ranks: dict[bytes, int], max_known: int = 300_000):
        self.ranks, self.max_known = ranks, max_known
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.states: dict[tuple[bytes, ...], State] = {}
        self.start = State((), ())
        self.borders: dict[int, bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces = regex.compile(PIECE_PATTERN).findall

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None for a single byte and for a token that
        merges never reach."""
        if token not in self.halves:
            parts, own = [token[i:i + 1] for i in range(len(token))], self.ranks[token]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, own), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= own:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves a border between these neighbours.

        Merges run in rank order, so the border's two sides are followed back in time, undoing the
        younger token first: the border falls if the tokens that meet there at some time merge
        before either of them grows on.
        """
        ranks, until = self.ranks, len(self.ranks) + 1
        while True:
            if ranks.get(left + right, until) < until:
                return False
            left_age = ranks[left] if len(left) > 1 else -1
            right_age = ranks[right] if len(right) > 1 else -1
            if left_age < 0 and right_age < 0:
                return True
            if left_age > right_age:
                until, left = left_age, self._halves(left)[1]
            else:  # of merges of one rank the leftmost runs first, so the border's own comes before this one
                until, right = right_age + 1, self._halves(right)[0]

    def _border(self, left: int, right: int) -> bool:
        """``_stay_apart`` by ids, remembered."""
        if len(self.borders) >= 2 * self.max_known:
            self.borders.clear()
        stays = self.borders[left << 32 | right] = self._stay_apart(self.spelling[left], self.spelling[right])
        return stays

    def _move(self, state: State, byte: int) -> State:
        letter = bytes((byte,))
        growing = tuple(g + letter for g in (*state.growing, b"") if g + letter in self.beginnings)
        if growing not in self.states:
            whole = (g for g in growing if g in self.ranks and (len(g) == 1 or self._halves(g)))
            self.states[growing] = State(growing, tuple((self.ranks[g], len(g)) for g in whole))
        after = state.moves[byte] = self.states[growing]
        return after

    def piece_ids(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        borders, out, state = self.borders, [], self.start
        last, sizes = [-1], [0]  # by bytes read: id and length of the one token that can end there
        for byte in piece:
            state = state.moves.get(byte) or self._move(state, byte)
            for token, size in state.ending:
                before = last[-size]
                if before < 0:
                    break
                stays = borders.get(before << 32 | token)
                if stays or stays is None and self._border(before, token):
                    break
            last.append(token)
            sizes.append(size)
            if len(last) > EMIT_BYTES:
                self._emit(state, last, sizes, out)
        return out + _path(last, sizes, len(last) - 1)

    def _emit(self, state: State, last: list[int], sizes: list[int], out: list[int]) -> None:
        """Move the tokens that can no longer change from ``last`` to ``out``."""
        read = len(last) - 1
        starts = {read, *(read - len(g) for g in state.growing)}
        while len(starts) > 1:
            latest = max(starts)
            starts.remove(latest)
            starts.add(latest - sizes[latest])
        settled = starts.pop()
        out += _path(last, sizes, settled)
        del last[:settled], sizes[:settled]
        sizes[0] = 0

    def _chunk(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = array("I", [i for piece in self.pieces(chunk) for i in self.piece_ids(piece.encode())]).tobytes()
        if len(chunk) <= 64:
            if len(self.chunks) >= self.max_known:
                self.older, self.chunks = self.chunks, {}
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers.

        A match of the split pattern always begins at a space that a non-space follows, so the text
        is cut there into chunks, most of which were met before.
        """
        chunks = _CHUNKS(text)
        known = self.chunks.get
        return b"".join([known(chunk) or self._chunk(chunk) for chunk in chunks])


def _path(last: list[int], sizes: list[int], at: int) -> list[int]:
    """The tokens that lead to byte ``at``."""
    ids = []
    while sizes[at]:
        ids.append(last[at])
        at -= sizes[at]
    return ids[::-1]


def decode_stream(blocks: Iterable[np.ndarray], token_bytes: list[bytes]) -> Iterator[str]:
    """Text of consecutive blocks of ids.  Bytes that are no UTF-8 become U+FFFD."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in blocks:
        yield utf8.decode(b"".join([token_bytes[i] for i in ids.tolist()]))
    yield utf8.decode(b"", final=True)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file: one line per token, its bytes in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


_LOADED: dict[int, Transducer] = {}


def _transducer(content: bytes) -> Transducer:
    """The transducer of this Python worker, built once and kept between batches and tasks."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED[key] = Transducer(read_ranks(content))
    return _LOADED[key]


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: the tokens of the whole text as little-endian unsigned 32-bit integers.

    Null counts as the empty text, which has no tokens.  All other columns are kept; a column that
    already has the name ``ids`` is replaced.  The rank file (under 1 MB for 50,000 tokens) is sent
    to the executors once.
    """
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c != ids]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _transducer(content.value).encode
        for batch in batches:
            for part in small_batches(batch):
                packed = pa.array([encode(t or "") for t in part.column(text).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), packed], names=[*kept, ids])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != ids), f"`{ids}` binary"])
    return run_over_batches(docs, work, schema)


def decode_ids(tokens: DataFrame, rank_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Replace ``ids`` by the text that its tokens spell.  Null ids give the empty text."""
    with open(rank_file, "rb") as file:
        content = tokens.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in tokens.columns if c not in (ids, text)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _transducer(content.value).ranks
        token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            token_bytes[rank] = token
        for batch in batches:
            for part in small_batches(batch):
                texts = []
                for packed in part.column(ids).to_pylist():
                    own = np.frombuffer(packed or b"", "<u4")
                    blocks = (own[i:i + DECODE_BLOCK] for i in range(0, len(own), DECODE_BLOCK))
                    texts.append("".join(decode_stream(blocks, token_bytes)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 names=[*kept, text])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name in kept), f"`{text}` string"])
    return run_over_batches(tokens, work, schema)
