"""Whole Arrow batches of text as numpy arrays: bytes, words and hashes of spans.

Word and space classes of the operators are ASCII, and every byte of a non-ASCII code
point is 0x80 or more, so classes and spans can be found on the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass works on; a longer text makes a pass of its own.
CHUNK_BYTES = 500_000
#: Bytes whose words are hashed at a time; hashing needs about 50 times as much memory.
HASH_BYTES = (1 << 18) - 2

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the rows' offsets in them; NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes, or of one longer text."""
    _, at = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield start, end
        start = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def runs(mask: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``mask``, cut where a row begins."""
    if mask.size == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(mask.size + 1, bool)
    edge[rows] = True
    opens, closes = mask.copy(), mask.copy()
    opens[1:] &= ~mask[:-1] | edge[1:-1]
    closes[:-1] &= ~mask[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BASE = int(mixed(np.array([77], np.uint64))[0]) | 1


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the last size."""
    if size not in _POWERS:
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _POWERS.clear()
        _POWERS[size] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _POWERS[size]


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one prefix sum over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(18, int(data.size + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:data.size], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


#: Byte classes: a word of letters and digits, and anything that isn't ASCII white space.
WORD = np.zeros(256, bool)
WORD[ord("0"):ord("9") + 1] = WORD[ord("a"):ord("z") + 1] = WORD[ord("A"):ord("Z") + 1] = WORD[0x80:] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[0x20] = False
NOT_SPACE[0x09:0x0E] = False


def word_hashes(column: pa.Array, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each row's offsets in them.

    A word's hash doesn't depend on its place, so memory is bounded however long a text is."""
    data, rows = text_bytes(column)
    data = lower_ascii(data)
    starts, ends = runs(kind[data], rows)
    hashes, first = np.empty(starts.size, np.uint64), 0
    while first < starts.size:
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BYTES, side="right")))
        near = SpanHashes(data[base:ends[last - 1]])
        hashes[first:last] = near.of(starts[first:last] - base, ends[first:last] - base)
        first = last
    return hashes, np.searchsorted(starts, rows)
