"""Quality scores of documents from boosted trees over text statistics.

Statistics of a bounded sample of labelled documents train histogram
gradient-boosted trees. The trees are flattened into arrays, which every task
walks for all documents of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.blocks import pieces, tidy
from newslens.llm.samples import held_out, labelled_sample
from newslens.llm.words import Words, window_hashes

#: Most labelled documents that the trees are fitted on.
TRAINING_ROWS = 20_000
#: Least score of a document that is kept.
GOOD = 0.7

TREES, DEPTH, BINS, RATE, RIDGE = 60, 3, 64, 0.2, 1.0

#: Classes of bytes whose share of a text is a statistic.
_CLASSES = [b"#*$%&|<>", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"\n"]


def _distinct(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many different values each range holds."""
    return np.array([len(np.unique(values[a:b])) if b > a else 0 for a, b in zip(first, last)])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; those of an empty text are 0."""
    words = Words.of(texts)
    n, size, hashes = np.diff(words.first), np.diff(words.rows), words.hashes()
    last = np.maximum(words.first[:-1], words.first[1:] - 4)
    columns = [np.log1p(n), size / np.maximum(n, 1), _distinct(hashes, words.first[:-1], words.first[1:]) / np.maximum(n, 1)]
    columns.append(_distinct(window_hashes(hashes, 5), words.first[:-1], last) / np.maximum(last - words.first[:-1], 1))
    for chars in _CLASSES:
        table = np.zeros(256, np.uint8)
        table[list(chars)] = 1
        total = np.r_[0, np.cumsum(table[words.data], dtype=np.int64)]
        columns.append((total[words.rows[1:]] - total[words.rows[:-1]]) / np.maximum(size, 1))
    return np.stack(columns, axis=1)


@dataclass
class Trees:
    """Complete binary trees as arrays: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    base: float
    feature: np.ndarray  # tree, inner node
    limit: np.ndarray  # tree, inner node: larger values go right
    leaf: np.ndarray  # tree, leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Trees for the chance of label 1. Without any label 0, everything counts as good."""
    inner, leaves = (1 << DEPTH) - 1, 1 << DEPTH
    share = np.clip((y.sum() + 1) / (len(y) + 1), 0.001, 0.999)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)))
    if not 0 < y.sum() < len(y):
        return model
    features = x.shape[1]
    limits = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(limits[f], x[:, f], "left") for f in range(features)], axis=1)
    total = np.full(len(x), model.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend, node = y - chance, chance * (1 - chance), np.zeros(len(x), np.int64)
        for depth in range(DEPTH):
            low, width = (1 << depth) - 1, 1 << depth
            keys = ((node - low)[:, None] * features + np.arange(features)) * BINS + binned
            g, h = (np.bincount(keys.ravel(), np.repeat(v, features), width * features * BINS).reshape(width, features, BINS).cumsum(2) for v in (slope, bend))
            gain = g**2 / (h + RIDGE) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + RIDGE)
            for f in range(features):
                gain[:, f, len(limits[f]) :] = -1  # no limit there
            best = gain.reshape(width, -1).argmax(1)
            feature, at = best // BINS, best % BINS
            model.feature[tree, low : low + width] = feature
            model.limit[tree, low : low + width] = [limits[f][b] if len(limits[f]) else np.inf for f, b in zip(feature, np.minimum(at, [max(0, len(limits[f]) - 1) for f in feature]))]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[tree, node]] > model.limit[tree, node])
        g, h = (np.bincount(node - inner, v, leaves) for v in (slope, bend))
        model.leaf[tree] = RATE * g / (h + RIDGE)
        total += model.leaf[tree, node - inner]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id") -> Trees:
    """Trees fitted on the ``quality`` labels of documents that aren't held out."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            x = statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column(2)], names=["x", "label"])

    sample = labelled_sample(docs, labels, "quality", held_out(id_col, 4, 2), rows, id_col)
    table = sample.select("id", "text", "label").mapInArrow(measured, "x array<double>, label int").toArrow()
    x = np.array(table["x"].to_pylist(), float).reshape(len(table), 4 + len(_CLASSES))
    return fit(x, table["label"].to_numpy())


def quality_scores(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``held_out``, ``score`` and ``predicted``; null and empty texts get a score like any other."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(model.score(statistics(batch.column(2))))], names=[id_col, "held_out", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.coalesce(held_out(id_col, 4, 2), F.lit(False)).alias("held_out"), text_col)
    scores = texts.mapInArrow(tidy(scored), f"`{id_col}` long, held_out boolean, score double")
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, model: Trees, least: float = GOOD, text_col: str = "text") -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            yield batch.filter(pa.array(model.score(statistics(batch.column(text_col))) >= least))

    return docs.mapInArrow(tidy(chosen), docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_scores(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
