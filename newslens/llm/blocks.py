"""Splitting a corpus into parts of bounded size, and rows packed as bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from inspect import isgeneratorfunction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes that one part holds on average.
PART_BYTES = 8 << 20
#: Bits of the bitmap that tells which documents are wanted: 8 MB.
MARKS = 1 << 26
#: Text bytes that a task works on at a time; a longer text is worked on alone.
PIECE_BYTES = 3 << 20


def _give_back() -> None:
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)


def tidy(function: Callable) -> Callable:
    """The same function, which afterwards returns the memory it has freed to the system.

    Spark keeps Python workers for later tasks. Without this, each would hold on to
    what its largest task once needed, beside the memory of the executor's other work.
    """

    @wraps(function)
    def once(*args, **kwargs):
        try:
            return function(*args, **kwargs)
        finally:
            _give_back()

    @wraps(function)
    def batches(*args, **kwargs):
        yield from function(*args, **kwargs)
        _give_back()

    return batches if isgeneratorfunction(function) else once


def text_parts(docs: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> int:
    """How many parts of about ``part_bytes`` the texts make: an odd number, so that regular ids spread evenly."""
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total // part_bytes) | 1


def pieces(batches: Iterator[pa.RecordBatch], text: int | str = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size, so that a task's memory doesn't follow Spark's batch size."""
    for batch in batches:
        total = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + PIECE_BYTES, "right")))
            # copied, since Arrow's string functions can misplace the offsets of a slice
            yield batch if high - low >= batch.num_rows else batch.take(pa.array(np.arange(low, min(high, batch.num_rows))))
            low = high


def part_of(id_col: str, text_col: str, parts: int) -> Column:
    """The part of a document, by its id; rows without an id spread by their text."""
    return F.pmod(F.coalesce(F.col(id_col), F.xxhash64(text_col)), F.lit(parts)).cast("int")


def split_by(parts: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows of ``columns`` of each part, in their order."""
    if not len(parts):
        return
    order = np.argsort(parts, kind="stable")
    parts, columns = parts[order], [c[order] for c in columns]
    cuts = np.flatnonzero(parts[1:] != parts[:-1]) + 1
    for low, high in zip([0, *cuts], [*cuts, len(parts)]):
        yield int(parts[low]), [c[low:high] for c in columns]


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The values that all rows of a binary column hold, one after another."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``id`` is in ``ids``, and perhaps some others, without moving any text.

    Ids are marked in a bitmap of fixed size, which every task gets. So a join
    that follows shuffles the wanted texts, not all.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    marks = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("bucket"))
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)
