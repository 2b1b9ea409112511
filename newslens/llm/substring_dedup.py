"""Removal of passages that repeat across or within documents.

Every run of ``window`` consecutive words gets a Rabin-Karp hash. A run whose
words also start earlier (in a document of smaller id, or earlier in the same
one) is a repeat, and each word that a repeat covers is removed, so that the
first copy of a passage stays. Runs are judged on the texts as given.

How the work is spread:

* A task first settles the repeats among its own documents and passes on one
  copy of each run, so a passage in a third of all documents reaches the
  shuffle once per task.
* The runs then meet by anchor, the least hash of the shorter runs of
  ``ANCHOR`` words inside them. Equal runs have equal anchors, and neighbouring
  runs mostly share theirs, so they travel packed: the 8 bytes of a run's hash plus
  a small header for each stretch.
* The words around a passage differ from document to document, so the runs of
  a common anchor can be very many. They are counted first, and those of an
  anchor with more than ``CROWD`` are spread over several parts by their hash.
* Repeats merge into maximal intervals of words before they return to their
  documents, which are read in parts of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.blocks import part_of, pieces, split_by, text_parts, tidy, unpack
from newslens.llm.columns import unused
from newslens.llm.words import Words, window_hashes

WINDOW = 20
ANCHOR = 6
#: Runs of one anchor that stay in one part.
CROWD = 1 << 20
#: Runs that an anchor has in a batch before they are counted; one place in a text gives it at most 15.
COUNTED = 32

_STRETCH = np.dtype([("doc", "i8"), ("start", "i4"), ("runs", "i4")])
_SPAN = np.dtype([("doc", "i8"), ("start", "i4"), ("stop", "i4")])
_PACKED = pa.schema([("part", pa.int32()), ("stretches", pa.binary()), ("hashes", pa.binary()), ("spans", pa.binary())])
_SPANS = pa.schema([("part", pa.int32()), ("spans", pa.binary())])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n, low, reach = len(values) - width + 1, values, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:n], low[width - reach : width - reach + n])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether the same key stands earlier."""
    out = np.zeros(len(keys), bool)
    order = np.argsort(keys, kind="stable")
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def _spans(docs: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Maximal intervals of words that the given runs cover; runs come in order."""
    out = np.zeros(0, _SPAN)
    if len(docs):
        new = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)])
        last = np.r_[new[1:], len(docs)] - 1
        out = np.zeros(len(new), _SPAN)
        out["doc"], out["start"], out["stop"] = docs[new], starts[new], starts[last] + window
    return out


def _own_runs(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per batch its repeats as spans, and document, row, start, hash and anchor of one copy of every run."""
    for batch in pieces(batches):
        docs = batch.column(0).to_numpy()
        order = np.argsort(docs, kind="stable")
        docs, words = docs[order], Words.of(batch.column(1).take(pa.array(order)))
        hashes = words.hashes()
        if len(hashes) < window:
            continue
        row = words.row_of_word()
        at = np.flatnonzero(row[: len(row) - window + 1] == row[window - 1 :])
        runs = window_hashes(hashes, window)[at]
        anchors = _sliding_min(window_hashes(hashes, anchor), window - anchor + 1)[at]
        row, start = row[at], (at - words.first[row[at]]).astype(np.int32)
        repeat = _repeats(runs)
        spans = _spans(docs[row[repeat]], start[repeat], window)
        row, start, runs, anchors = (x[~repeat] for x in (row, start, runs, anchors))
        yield spans, docs[row], row, start, runs, anchors


def _count_runs(batches: Iterator[pa.RecordBatch], window: int, anchor: int, counted: int) -> Iterator[pa.RecordBatch]:
    """Anchors with at least ``counted`` runs in a batch, and how many."""
    for *_, anchors in _own_runs(batches, window, anchor):
        found, runs = np.unique(anchors, return_counts=True)
        many = runs >= counted
        yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(runs[many].astype(np.int64))], names=["anchor", "runs"])


def _crowds(docs: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors with more than ``CROWD`` runs, in order, and over how many parts each is spread."""
    counts = docs.mapInArrow(partial(_count_runs, window=window, anchor=ANCHOR, counted=COUNTED), "anchor long, runs long")
    rows = counts.groupBy("anchor").agg(F.sum("runs").alias("runs")).where(F.col("runs") > CROWD).collect()
    anchors, runs = np.array([r.anchor for r in rows], np.int64).view(np.uint64), np.array([r.runs for r in rows], np.int64)
    order = np.argsort(anchors)
    return anchors[order], (-(-runs[order] // CROWD)).astype(np.uint64)


def _parts_of_runs(runs: np.ndarray, anchors: np.ndarray, crowds: tuple[np.ndarray, np.ndarray], parts: int) -> np.ndarray:
    """The part where a run meets its equals."""
    to, (crowded, ways) = anchors % np.uint64(parts), crowds
    if len(crowded):
        known = np.minimum(np.searchsorted(crowded, anchors), len(crowded) - 1)
        many = np.flatnonzero(crowded[known] == anchors)
        to[many] = (to[many] + runs[many] % ways[known[many]]) % np.uint64(parts)
    return to.astype(np.int32)


@tidy
def _hash_runs(batches: Iterator[pa.RecordBatch], window: int, anchor: int, crowds: tuple[np.ndarray, np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Repeats inside the batch as spans, and one copy of every run, packed by part."""
    for spans, docs, row, start, runs, anchors in _own_runs(batches, window, anchor):
        packed: dict[int, list[bytes]] = {}
        if len(runs):
            to = _parts_of_runs(runs, anchors, crowds, parts)
            new = np.flatnonzero(np.r_[True, (to[1:] != to[:-1]) | (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])
            stretches = np.zeros(len(new), _STRETCH)
            stretches["doc"], stretches["start"] = docs[new], start[new]
            stretches["runs"] = np.diff(np.r_[new, len(runs)])
            hashes = dict(split_by(to, runs))
            for part, (own,) in split_by(to[new], stretches):
                packed[part] = [own.tobytes(), hashes[part][0].tobytes(), b""]
        for part, (own,) in split_by(spans["doc"] % parts, spans):
            packed.setdefault(part, [b"", b"", b""])[2] = own.tobytes()
        if packed:
            yield pa.RecordBatch.from_arrays([pa.array(list(packed), pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*packed.values()))], schema=_PACKED)


@tidy
def _meet(table: pa.Table, window: int, parts: int) -> pa.Table:
    """Repeats among the runs of one part, with the spans already known, by the documents' parts."""
    stretches, hashes = unpack(table["stretches"], _STRETCH), unpack(table["hashes"], np.uint64)
    begin = np.cumsum(stretches["runs"]) - stretches["runs"]
    order = np.lexsort((stretches["start"], stretches["doc"]))
    stretches, begin = stretches[order], begin[order]
    n = stretches["runs"]
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    repeat = _repeats(hashes[np.repeat(begin, n) + step])
    docs, starts = np.repeat(stretches["doc"], n)[repeat], (np.repeat(stretches["start"], n) + step)[repeat]
    spans = np.concatenate([unpack(table["spans"], _SPAN), _spans(docs, starts, window)])
    found = [(part, own.tobytes()) for part, (own,) in split_by(spans["doc"] % parts, spans)]
    return pa.table([pa.array([p for p, _ in found], pa.int32()), pa.array([s for _, s in found], pa.binary())], schema=_SPANS)


def _removed(docs: pa.Array, words: Words, spans: np.ndarray) -> np.ndarray:
    """Whether each word lies in a span of its document."""
    ids = docs.fill_null(0).to_numpy()
    known = np.flatnonzero(docs.is_valid().to_numpy(zero_copy_only=False))
    known = known[np.argsort(ids[known], kind="stable")]
    delta = np.zeros(len(words.starts) + 1, np.int64)
    low, high = (np.searchsorted(ids[known], spans["doc"], side) for side in ("left", "right"))
    while (more := low < high).any():  # once, unless an id repeats
        row = known[low[more]]
        first, end = words.first[row], words.first[row + 1]
        np.add.at(delta, np.minimum(first + spans["start"][more], end), 1)
        np.add.at(delta, np.minimum(first + spans["stop"][more], end), -1)
        spans, low, high = spans[more], low[more] + 1, high[more]
    return np.cumsum(delta[:-1]) > 0


def _kept_pieces(words: Words, removed: np.ndarray, row: int) -> list[tuple[int, int]]:
    """Byte ranges of the text that stay: each from a kept word to the next removed one."""
    low, high = words.first[row], words.first[row + 1]
    edges = np.flatnonzero(np.diff(np.r_[True, removed[low:high], True])) + low
    ends = np.append(words.starts[low:high], words.rows[row + 1])
    return [(int(words.starts[a]), int(ends[b - low])) for a, b in zip(edges[::2], edges[1::2])]


def _counts(words: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = np.r_[0, np.cumsum(removed)]
    return np.diff(words.first), total[words.first[1:]] - total[words.first[:-1]]


def _cut(table: pa.Table, spans: np.ndarray, id_col: str, text_col: str) -> pa.Table:
    """The rows with the removed words cut from their text; other texts stay as they are."""
    words = Words.of(table[text_col])
    removed = _removed(table[id_col].combine_chunks(), words, spans)
    texts, raw = table[text_col].to_pylist(), words.data.tobytes()
    for row in np.flatnonzero(_counts(words, removed)[1]):
        texts[row] = b"".join(raw[a:b] for a, b in _kept_pieces(words, removed, row)).decode().rstrip(" \t\n\v\f\r")
    return table.set_column(table.column_names.index(text_col), text_col, pa.array(texts, pa.string()))


def _digest(table: pa.Table, spans: np.ndarray, id_col: str, text_col: str) -> pa.Table:
    """Counts of all and of removed words, and a digest of the kept words joined by one space."""
    words = Words.of(table[text_col])
    removed = _removed(table[id_col].combine_chunks(), words, spans)
    n_words, n_removed = _counts(words, removed)
    raw = words.data.tobytes()
    kept = [
        b" ".join(x for a, b in _kept_pieces(words, removed, row) for x in raw[a:b].split()) if gone else b" ".join(raw[words.rows[row] : words.rows[row + 1]].split())
        for row, gone in enumerate(n_removed)
    ]
    return pa.table({id_col: table[id_col], "n_words": n_words, "n_removed": n_removed, "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]})


def _packed_runs(docs: DataFrame, window: int, parts: int) -> DataFrame:
    """The runs of all documents, given as id and text, by the part where they meet."""
    crowds = _crowds(docs, window) if parts > 1 else (np.zeros(0, np.uint64),) * 2
    return docs.mapInArrow(partial(_hash_runs, window=window, anchor=ANCHOR, crowds=crowds, parts=parts), "part int, stretches binary, hashes binary, spans binary")


def _applied(docs: DataFrame, finish: Callable, schema, window: int, id_col: str, text_col: str) -> DataFrame:
    if window < ANCHOR:
        raise ValueError(f"window must be at least {ANCHOR} words")
    parts = text_parts(docs, text_col)
    packed = _packed_runs(docs.where(f"`{id_col}` is not null and `{text_col}` is not null").select(id_col, text_col), window, parts)

    def met(table: pa.Table) -> pa.Table:
        return _meet(table, window, parts)

    spans = packed.groupBy("part").applyInArrow(met, "part int, spans binary")

    def finished(rows: pa.Table, found: pa.Table) -> pa.Table:
        return tidy(finish)(rows.select(range(1, rows.num_columns)), unpack(found["spans"], _SPAN), id_col, text_col)

    own = unused(docs, "part")
    placed = docs.select(part_of(id_col, text_col, parts).alias(own), "*")
    return placed.groupBy(own).cogroup(spans.groupBy("part")).applyInArrow(finished, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the words that repeat an earlier passage of ``window`` words.

    All rows and columns stay; only the text changes, and it keeps the white
    space between kept words. Texts that are null, empty or shorter than a
    window come back as they are, and so do rows without an id, which are not
    compared. A text that repeats an earlier one in full becomes empty. Ids are
    integers and should be unique: rows that share one share its removals.
    """
    return _applied(docs, _cut, docs.schema, window, id_col, text_col)


def repeat_digests(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, how many ``remove_repeats`` removes, and the SHA-256 of the kept words joined by one space."""
    return _applied(docs.select(id_col, text_col), _digest, f"`{id_col}` long, n_words long, n_removed long, kept_sha256 string", window, id_col, text_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier passage of 20 words, and a digest of what stays."""
    return repeat_digests(spark.read.parquet(f"{folder}/documents.parquet"))
