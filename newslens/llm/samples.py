"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document's label is kept back for evaluation: one fold of ``folds`` by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, kept_back: Column, rows: int, id_col: str = "doc_id") -> DataFrame:
    """``id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents, the same ones every time.

    Rows with a null id, text or label, and those of ``kept_back``, are left out.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~kept_back)
    chosen = known.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "id")  # at most `rows` small rows
