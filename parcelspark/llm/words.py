"""Words of many texts at once: positions and 64-bit hashes, computed with numpy.

Works on the buffers of an Arrow string column, so no Python string is made per
text or word.  Inputs are cut into pieces of about a megabyte at text borders; a
single text longer than that is a piece of its own and is still handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
CODES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown when a longer piece comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * PIECE_BYTES)
            cls.up = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, BASE))])
            cls.down = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, INVERSE))])
        return cls.up, cls.down


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of `n` texts; those of text i are first[i]:first[i + 1] of every array."""

    data: np.ndarray  # all bytes of the piece
    borders: np.ndarray  # where texts begin in data, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray  # running sums behind span_hash

    def __len__(self) -> int:
        return len(self.first) - 1

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes start:end, equal for equal bytes wherever they stand."""
        return mixed((self.sums[end] - self.sums[start]) * _Powers.down[start] + (end - start).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        return self.span_hash(self.start, self.end)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), borders


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column at text borders: first and last text, their bytes, and borders from 0."""
    data, borders = string_buffers(column)
    at, n = 0, len(borders) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + most, "right")) - 1)
        yield at, to, data[borders[at] : borders[to]], borders[at : to + 1] - borders[at]
        at = to


def find_words(data: np.ndarray, borders: np.ndarray, lower: bool) -> Words:
    solid = np.concatenate([[False], NOT_BLANK[data], [False]])
    starts = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    inner = borders[(borders > 0) & (borders < len(data))]
    starts[inner] = solid[inner + 1]
    ends[inner] = solid[inner]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    up, _ = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER_CODES if lower else CODES)[data] * up[: len(data)], out=sums[1:])
    return Words(data, borders, start, end, np.searchsorted(start, borders), sums)


def each_words(column: pa.Array, lower: bool) -> Iterator[tuple[int, int, Words]]:
    """Words of every text of a column, piece by piece, with the first and last text of each."""
    for at, to, data, borders in pieces(column):
        yield at, to, find_words(data, borders, lower)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each `width` consecutive word hashes, by its first word; texts are not told apart."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * BASE + hashes[k : n + k]
    return mixed(total)


def inside(first: np.ndarray, width: int, n_windows: int) -> np.ndarray:
    """Which windows lie within one text."""
    ok = np.ones(n_windows, bool)
    for back in range(1, width):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < n_windows)]] = False
    return ok
