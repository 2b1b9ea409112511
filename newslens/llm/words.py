"""Words of a whole Arrow text column as flat numpy arrays.

A word is a longest run of bytes other than space and the control characters
tab to carriage return. Splitting and hashing work on the column's byte buffer
at once, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The same words as a regular expression, for SQL.
WORD = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SEGMENT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of a constant modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, _SEGMENT), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row in them (one more than rows); nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a text column: byte range of each word, and each row's range of words."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of row i

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, rows = text_buffer(column)
        solid = ~SPACE[data]
        begins, stops = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        full = np.flatnonzero(np.diff(rows))
        heads, tails = rows[full], rows[full + 1] - 1
        begins[heads], stops[tails] = solid[heads], solid[tails]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return cls(data, rows, starts, ends, np.searchsorted(starts, rows))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + _SEGMENT, "right")))
            part = self.data[low : self.ends[to - 1]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE[part] * _UP.upto(len(part)), out=total[1:])
            s, e = self.starts[at:to] - low, self.ends[at:to] - low
            out[at:to] = (total[e] - total[s]) * _DOWN.upto(len(part) + 1)[s]
            at = to
        return mix(out ^ (self.ends - self.starts).astype(np.uint64))

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.first))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive values; runs across rows are the caller's to skip."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # doubling: a run of 2k is two runs of k, so log2(size) passes roll all windows at once
    runs, width, out, covered = hashes, 1, None, 0
    left = size
    while left:
        if left & 1:
            out = runs[:n].copy() if out is None else out * _power(width) + runs[covered : covered + n]
            covered += width
        left >>= 1
        if left:
            runs = runs[:-width] * _power(width) + runs[width:]
            width *= 2
    return mix(out)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 1 << 64))
