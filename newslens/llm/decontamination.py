"""Documents that contain benchmark items, exactly or with a few edits.

Texts are compared in lower case with white space runs as one space, byte by
byte. An item of ``m`` bytes counts as contained if some stretch of the
document is within ``m * edits_percent / 100`` edits of it. Items too short for the
filter to allow an edit (under 16 bytes) are found exactly.

The search filters by the q-gram lemma: ``e`` edits spoil at most ``q * e`` of
the item's ``m - q + 1`` runs of ``q`` bytes, and the unspoilt ones lie on
neighbouring diagonals (position in the document minus position in the item).
So diagonals are cut into overlapping bands, shared runs are counted per band,
and only bands that reach the bound are verified by a banded alignment.

Every task holds the index of the items. Its size is bounded: a benchmark of
more than ``BLOCK_BYTES`` is searched for in several passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from newslens.llm.blocks import pieces, tidy
from newslens.llm.words import SPACE, text_buffer

EDITS_PERCENT = 8
#: Bytes of items that one pass over the documents searches for.
BLOCK_BYTES = 4 << 20

#: Shared runs that are looked at together, so that common ones don't fill a task's memory.
SHARED_RUNS = 1 << 18

_Q = 8
_BITS = 22


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts with single spaces between words, and each row's offset in them."""
    data, rows = text_buffer(pc.utf8_lower(texts.cast(pa.large_string())))
    solid = ~SPACE[data]
    keep = solid.copy()
    keep[1:] |= solid[:-1]  # the first white space after a word
    heads = rows[:-1][np.diff(rows) > 0]
    keep[heads] = solid[heads]
    offsets = np.r_[0, np.cumsum(keep)][rows]
    return np.where(solid, data, np.uint8(32))[keep], offsets


def _grams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    out = data.astype(np.uint64)
    for width in (1, 2, 4):
        out = out[:-width] | (out[width:] << np.uint64(8 * width))
    return out


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


class ItemIndex:
    """Where each run of eight bytes occurs in the items."""

    def __init__(self, ids: list[int], texts: list[str | None], edits_percent: int) -> None:
        data, rows = plain_bytes(pa.array(texts, pa.string()))
        items = [bytes(data[a:b]).strip() for a, b in zip(rows[:-1], rows[1:])]
        self.ids, self.items = zip(*[(i, x) for i, x in zip(ids, items) if i is not None and len(x) >= _Q]) or ((), ())
        self.sizes = sizes = np.array([len(x) for x in self.items])
        self.edits = np.minimum(sizes * edits_percent // 100, (sizes - _Q) // _Q)
        self.least = sizes - _Q + 1 - _Q * self.edits
        grams = np.concatenate([_grams(np.frombuffer(x, np.uint8)) for x in self.items])
        item = np.repeat(np.arange(len(sizes)), sizes - _Q + 1)
        at = np.arange(len(grams)) - np.repeat(np.cumsum(sizes - _Q + 1) - (sizes - _Q + 1), sizes - _Q + 1)
        order = np.argsort(grams, kind="stable")
        self.item, self.at = item[order], at[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.r_[self.first, len(order)]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[_slots(self.grams)] = True

    def candidates(self, data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Item and first diagonal of each band with enough shared runs."""
        if len(data) < _Q:
            return
        grams = _grams(data)
        hits = np.flatnonzero(self.seen[_slots(grams)])
        place = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        real = self.grams[place] == grams[hits]
        hits, place = hits[real], place[real]
        upto, low = np.cumsum(self.first[place + 1] - self.first[place]), 0
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while low < len(hits):
            high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + SHARED_RUNS, "right")))
            keys = np.concatenate([keys, self._bands(hits[low:high], place[low:high])])
            counts = np.concatenate([counts, np.ones(len(keys) - len(counts), np.int64)])
            keys, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at, counts, len(keys)).astype(np.int64)
            item, low = keys >> 40, high
            diagonal = (keys & ((1 << 40) - 1)) * (self.edits[item] + 1) - (1 << 20)
            # A band is complete once the search has passed the end of its last diagonal.
            complete = diagonal + 2 * self.edits[item] + 2 + self.sizes[item] < hits[low] if low < len(hits) else np.ones(len(keys), bool)
            enough = complete & (counts >= self.least[item])
            yield from zip(item[enough].tolist(), diagonal[enough].tolist())
            keys, counts = keys[~complete], counts[~complete]

    def _bands(self, hits: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Item and band of every run that the items share with these places of the text, once for each of the two bands it lies in."""
        many = self.first[place + 1] - self.first[place]
        posting = np.repeat(self.first[place], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        hits, item = np.repeat(hits, many), self.item[posting]
        # Diagonals count over the whole batch, so bands of different rows differ by themselves.
        band = (hits - self.at[posting] + (1 << 20)) // (self.edits[item] + 1)
        return np.concatenate([(item << 40) | band, (item << 40) | (band - 1)])

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Edits of the best match for each (row, item) that matches."""
        data, rows = plain_bytes(texts)
        found: dict[tuple[int, int], int] = {}
        for i, diagonal in self.candidates(data, rows):
            edits, item = int(self.edits[i]), self.items[i]
            low, high = max(0, diagonal - edits), diagonal + len(item) + 3 * edits + 2
            for row in range(max(0, int(np.searchsorted(rows, low, "right")) - 1), min(len(texts), int(np.searchsorted(rows, high, "left")))):
                region = bytes(data[max(low, rows[row]) : min(high, rows[row + 1])])
                if len(region) >= len(item) - edits:
                    best = 0 if item in region else aligned(item, region, edits)
                    if best <= min(edits, found.get((row, i), edits)):
                        found[row, i] = best
        return found


def aligned(item: bytes, region: bytes, edits: int) -> int:
    """Least edits between the item and any stretch of the region, looking only at the diagonals where up to ``edits`` can lie."""
    a, b = np.frombuffer(item, np.uint8), np.frombuffer(region, np.uint8)
    width = max(1, len(b) - len(a) + 2 * edits + 1)  # diagonals from -edits on
    far, step = len(a) + len(b), np.arange(width)
    column = step - edits
    row = np.where((column >= 0) & (column <= len(b)), 0, far)
    padded = np.concatenate([np.zeros(edits + 1, np.uint8), b, np.zeros(width + len(a) + 1, np.uint8)])
    for i in range(1, len(a) + 1):
        column = column + 1
        inside = (column >= 0) & (column <= len(b))
        same = padded[column[0] + edits : column[0] + edits + width] == a[i - 1]
        replaced = np.where(column >= 1, row + ~same, far)
        best = np.where(inside, np.minimum(replaced, np.r_[row[1:], far] + 1), far)
        row = np.where(inside, np.minimum.accumulate(best - step) + step, far)
    return int(row.min())


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, edits_percent: int) -> Iterator[ItemIndex]:
    """Indexes of the items, each over a bounded number of bytes."""
    ids, texts, size = [], [], 0
    for i, text in benchmark.select(id_col, text_col).where(f"length({text_col}) >= {_Q}").toLocalIterator():
        if size and size + len(text) > BLOCK_BYTES:
            yield ItemIndex(ids, texts, edits_percent)
            ids, texts, size = [], [], 0
        ids, texts, size = [*ids, i], [*texts, text], size + len(text)
    if texts:
        yield ItemIndex(ids, texts, edits_percent)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row for each document and benchmark item that it contains: ``id_col``, ``item_id`` and ``edits``.

    Null and empty texts contain nothing, items of fewer than eight bytes are
    not looked for, and documents without an id are reported with a null one.
    """
    schema = f"`{id_col}` long, item_id long, edits int"

    def pass_over(index: ItemIndex) -> Callable:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                found = index.search(batch.column(1))
                rows = pa.array([row for row, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array([index.ids[i] for _, i in found], pa.int64()), pa.array(list(found.values()), pa.int32())],
                    names=[id_col, "item_id", "edits"],
                )

        return tidy(search)

    texts = docs.selectExpr(f"cast(`{id_col}` as long) `{id_col}`", f"`{text_col}`")
    out = docs.sparkSession.createDataFrame([], schema)
    for n, index in enumerate(_blocks(benchmark, item_col, "text", edits_percent)):
        found = texts.mapInArrow(pass_over(index), schema)
        out = out.union(found) if n else found
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""

    def pass_over(index: ItemIndex) -> Callable:
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text_col):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _ in index.search(batch.column(text_col))]] = False
                yield batch.filter(pa.array(clean))

        return tidy(drop)

    for index in _blocks(benchmark, item_col, "text", edits_percent):
        docs = docs.mapInArrow(pass_over(index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the edits between them."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
