"""Cutting a corpus into shards of near equal size that keep equal texts together.

Texts are ordered by a hash and summed up in ``BUCKETS`` ranges of it. Equal
texts share a bucket, so buckets are the atoms that a cut may not part. The
smallest capacity with which consecutive buckets fit into the shards is found by
binary search: for each trial, shards are filled greedily as far as it allows.
Cuts then lie as close to equal shares as that capacity permits. Only the bucket
sizes reach the driver, and there are never more than ``BUCKETS`` of them.

A bucket larger than an equal share of the data gets a shard of its own, and the
rest is cut as if it weren't there; otherwise its size would become everyone's
capacity and leave shards empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.columns import running_total, unused
from newslens.llm.components import cut_lineage

#: Ranges of the text hash: a shard is cut to within this fraction of the corpus.
BUCKETS = 1 << 16
#: Parts of a shard whose rows are numbered separately, so that no task orders a whole shard.
CHUNKS = 256


def fill(ends: np.ndarray, capacity: int) -> list[int]:
    """First group of each shard when shards take groups in order while they have room.

    ``ends`` are running totals of the group sizes from 0; no group exceeds ``capacity``.
    """
    starts, last = [0], len(ends) - 1
    while (after := int(np.searchsorted(ends, ends[starts[-1]] + capacity, "right")) - 1) < last:
        starts.append(after)
    return starts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least size of the largest shard over all ways to cut ``sizes`` into ``shards`` runs."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if len(fill(ends, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of each shard: cuts as close to equal shares as the smallest capacity allows."""
    ends, capacity = np.concatenate([[0], np.cumsum(sizes)]), smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # from here on, the groups still fit into the later shards
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity)))
    starts, shares = [0], ends[-1] * np.arange(shards) / shards
    for share, least in zip(shares[1:], earliest[:0:-1]):
        most = int(np.searchsorted(ends, ends[starts[-1]] + capacity, "right")) - 1
        near = int(np.searchsorted((ends[1:] + ends[:-1]) / 2, share))
        starts.append(min(max(near, least, starts[-1]), most))
    return starts


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group; groups larger than an equal share of what is left have the last shards for themselves."""
    shard, rest = np.zeros(len(sizes), np.int32), np.arange(len(sizes))
    while shards > 1 and len(rest) > 1 and sizes[rest].max() * shards > sizes[rest].sum():
        largest = rest[sizes[rest].argmax()]
        shards, rest = shards - 1, rest[rest != largest]
        shard[largest] = shards
    if len(rest):
        shard[rest] = np.searchsorted(even_cuts(sizes[rest], shards), np.arange(len(rest)), "right") - 1
    return shard


def _bucket(text: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 48).cast("int")


def _size(text: str, overhead: int) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def _shards_of_buckets(sized: DataFrame, shards: int) -> DataFrame:
    """``(bucket, shard)`` for rows of ``bucket`` and ``size``; at most ``BUCKETS`` rows."""
    sums = sized.groupBy("bucket").agg(F.sum("size").alias("size")).toPandas().sort_values("bucket")
    sums["shard"] = cut(sums["size"].to_numpy(np.int64), shards) if len(sums) else 0
    rows = list(zip(sums["bucket"].tolist(), sums["shard"].tolist()))
    return F.broadcast(sized.sparkSession.createDataFrame(rows, "bucket int, shard int"))


def with_shard(docs: DataFrame, shards: int, text_col: str = "text", overhead: int = 16, name: str = "shard") -> DataFrame:
    """The documents with the number of their shard, from 0, in a column ``name`` (replaced if there is one).

    A document weighs the UTF-8 bytes of its text plus ``overhead``. Equal texts
    share a shard, null and empty ones too. No row moves between machines.
    """
    bucket = unused(docs, "bucket")
    found = _shards_of_buckets(docs.select(_bucket(text_col).alias("bucket"), _size(text_col, overhead).alias("size")), shards)
    docs = docs.drop(name).withColumn(bucket, _bucket(text_col))
    return docs.join(found.select(F.col("bucket").alias(bucket), F.col("shard").alias(name)), bucket).drop(bucket)


def write_shards(docs: DataFrame, path: str, shards: int, text_col: str = "text", overhead: int = 16) -> None:
    """Writes the documents as Parquet, one folder ``shard=N`` each, replacing what is at ``path``.

    Several tasks write a shard, so its folder holds up to 16 files.
    """
    part = F.pmod(F.xxhash64(*docs.columns), F.lit(16))
    with_shard(docs, shards, text_col, overhead).repartition("shard", part).write.partitionBy("shard").mode("overwrite").parquet(path)


def shard_slots(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Per document its ``size``, the ``text_crc32`` of its text, its ``shard`` and its ``slot`` there, from 0 without gaps.

    Null texts count as empty. Equal rows get consecutive slots; rows without an
    id are numbered like any other. The order of rows and other columns play no part.
    """
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            _size(text_col, overhead).alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
            _bucket(text_col).alias("bucket"),
        )
    )
    rows = rows.join(_shards_of_buckets(rows, shards), "bucket")
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(CHUNKS))).withColumn("one", F.lit(1))
    rows = running_total(rows, "shard", "chunk", ["id", "text_crc32", "size"], "one", "slot")
    return rows.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal size."""
    found = shard_slots(spark.read.parquet(f"{folder}/documents.parquet"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
