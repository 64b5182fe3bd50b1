"""Words of a batch of texts as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A batch of texts arrives as one Arrow string column, whose bytes lie in one buffer.  Splitting it
into words and hashing them takes a few array passes over that buffer instead of a Python loop
over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash as a-z


class Words(NamedTuple):
    """Words of consecutive texts: word i of the batch spans bytes start[i] to end[i] of ``data``."""

    first_row: int          # index of the first text in its batch
    data: np.ndarray        # UTF-8 bytes of the texts
    offsets: np.ndarray     # text j spans offsets[j] to offsets[j + 1]
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray      # uint64, equal for words that differ only in the case of A-Z
    bounds: np.ndarray      # words of text j are bounds[j] to bounds[j + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets if len(offsets) else np.zeros(1, np.int64)


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in cache or len(cache["up"]) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps, dtype=np.uint64)
    return cache["up"], cache["down"]


def split_words(column: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE) -> Iterator[Words]:
    """Split and hash the words of every text, a bounded run of whole texts at a time."""
    data, offsets = text_bytes(column)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(rows, max(stop, row + 1))
        part = data[offsets[row]:offsets[stop]]
        own = offsets[row:stop + 1] - offsets[row]
        yield _hash_words(row, part, own, is_word)
        row = stop


def _hash_words(first_row: int, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    n = len(data)
    inside = np.zeros(n + 2, bool)  # one place before and one after the bytes
    inside[1:-1] = is_word[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[1:-1][edges]          # a word never runs on into the next text
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(first_row, data, offsets, start, end, _hash_spans(data, start, end), np.searchsorted(start, offsets))


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start]) if len(start) else np.zeros(0, np.uint64)


def stem_hashes(words: Words, length: int) -> np.ndarray:
    """Hash of the first ``length`` characters of every word; that of the word itself where it is no longer."""
    characters = np.flatnonzero((words.data & 0xC0) != 0x80)
    stop = np.append(characters, np.full(length, len(words.data)))[np.searchsorted(characters, words.start) + length]
    return _hash_spans(words.data, words.start, np.minimum(stop, words.end))


def join_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words (runs may cross texts)."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = (total + hashes[i:i + count]) * np.uint64(_BASE)
    return mix(total)
