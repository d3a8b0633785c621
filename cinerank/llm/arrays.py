"""Words and rolling hashes of Arrow text columns, computed with NumPy.

A text column is one byte buffer with row offsets.  The helpers below find the
words of all rows of a slice at once and hash words and runs of words to 64
bits, so no Python object is made per word.  Hashes depend on the bytes only:
every worker and every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at a time; a longer row forms a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

# Lower-cases A-Z and leaves every other byte alone.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

# Bytes that separate words: space and the ASCII controls tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True


class TextSlice(NamedTuple):
    """Consecutive rows of a column: the first row's number, bytes and row offsets."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order: their row within the slice, byte range and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Split a text column into slices of about ``limit`` bytes (null reads as empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64,
                            count=len(column) + 1, offset=8 * column.offset)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> _SHIFT)
    values *= _MIX
    values ^= values >> _SHIFT
    values *= _MIX
    values ^= values >> _SHIFT
    return values


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64: at least ``count`` of them."""
    return _powers(base, SLICE_BYTES + 2) if count <= SLICE_BYTES + 2 else _powers.__wrapped__(base, count)


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class RollingHash:
    """Hashes of any run of a symbol sequence in constant time per run."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n)[:n],
                  out=self._sums[1:])
        self._inverse = powers(_BASE_INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of symbols[start:end], element by element."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def find_words(piece: TextSlice, separator: np.ndarray = SPACES) -> Words:
    """Words of every row: longest runs of bytes that are not separators."""
    data, offsets = piece.data, piece.offsets
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~separator[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    keys = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):  # hash about one slice's worth of bytes at a time
        last = max(first + 1, int(np.searchsorted(end, start[first] + SLICE_BYTES)))
        origin = start[first]
        rolling = RollingHash(data[origin:end[last - 1]])
        keys[first:last] = rolling.of(start[first:last] - origin, end[first:last] - origin)
        first = last
    return Words(row, start, end, keys)


def word_key(word: str) -> np.uint64:
    """Hash of one word, equal to the one ``find_words`` gives it."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return RollingHash(data).of(np.array([0]), np.array([len(data)]))[0]


def row_ranges(row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end index of each row's entries in a sorted row array."""
    bounds = np.searchsorted(row, np.arange(rows + 1))
    return bounds[:-1], bounds[1:]
