"""What each of several document filters removes, in every order they could run.

A document is fully described by the set of filters it fails, so documents are
first counted per such set. For ``k`` filters, a matrix of the sets (0 where a
filter is failed, infinite elsewhere) and one of the filters' positions in each
order are combined by the minimum of sums: the step that removes the set's
documents in that order. Counts are then added up at those steps.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.columns import count_of, words

_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)


def removal_steps(sets: np.ndarray, filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each order removes each set; ``filters`` if never.

    ``sets`` are bit masks of failed filters. The result is indexed by set and order.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1)
    fails = sets[:, None] >> np.arange(filters) & 1
    cost = np.where(fails, 0, filters)
    return orders, np.minimum((cost[:, None, :] + position).min(axis=2), filters)


def _audit(table: pa.Table, letters: str) -> pa.Table:
    """Counts per order and step for one part, from its counts per set of failed filters."""
    k = len(letters)
    sets, rows, good, toxic = (table[c].to_numpy() for c in ("fails", "rows", "good", "toxic"))
    orders, step = removal_steps(sets, k)
    many = np.arange(len(orders))

    def removed(weights: np.ndarray) -> np.ndarray:
        found = np.zeros((len(orders), k + 1), np.int64)
        np.add.at(found, (many, step), weights[:, None])
        return found[:, :k]

    gone = removed(rows)
    failing = (sets[:, None, None] >> orders & 1).astype(bool)  # whether a set fails the filter of each order and step
    late = failing & (step[:, :, None] < np.arange(k))
    alone = np.array([rows[sets == 1 << f].sum() for f in range(k)])
    share = np.bincount(orders.ravel(), weights=gone.ravel(), minlength=k).astype(np.int64)
    counts = [rows.sum() - gone.cumsum(axis=1), gone, np.tensordot(rows, late, 1), alone[orders], removed(good), removed(toxic), share[orders]]
    names = np.repeat(["".join(letters[f] for f in order) for order in orders], k)
    part = pa.array([table["part"][0].as_py()] * len(names), pa.string())
    steps = pa.array(np.tile(np.arange(1, k + 1), len(orders)), pa.int32())
    return pa.table([part, pa.array(names, pa.string()), steps, *(pa.array(c.ravel(), pa.int64()) for c in counts)], names=["part", "filter_order", "step", *_COUNTS])


def removals_by_order(counts: DataFrame, letters: str) -> DataFrame:
    """What each step of each filter order does to each part of the corpus.

    ``counts`` has, per ``part`` and set of failed filters (``fails``, bit i for
    ``letters[i]``), the number of documents (``rows``) and how many of them are
    ``good`` and ``toxic``. There is one row per part, order and step, zeros
    included, with the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by it),
    and ``shapley``: what its filter removes, summed over all orders.
    """

    def audit(table: pa.Table) -> pa.Table:
        return _audit(table, letters)

    return counts.groupBy("part").applyInArrow(audit, _AUDIT)


def _fails(tests: list[Column]) -> Column:
    bits = [F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)]
    return sum(bits[1:], bits[0])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (source) and set of failed filters, five in this order:

    fewer than 200 words; fewer than half of the words distinct; over 2 per cent
    capital letters A-Z; a character of ``#$%&*|``; same text as a document of a smaller id.

    Null texts count as empty and null sources as an empty name. A row without an
    id repeats nothing and makes no other row a repeat. A document is good or
    toxic if any row of ``labels`` says so.

    Repeats are found from counts per text, not by joining documents, so a text
    that very many documents share costs no more than others.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    docs = docs.select("*", words(F.col("text")).alias("words"))
    tests = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * count_of("A-Z", F.col("text")) > 2 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    docs = docs.select("id", "part", F.unhex(F.md5("text")).alias("digest"), _fails(tests).alias("fails"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    alike = ["digest", "part", "fails", "good", "toxic"]
    docs = docs.join(known, "id", "left").na.fill(0, ["good", "toxic"]).groupBy("id", *alike).agg(F.count("*").alias("rows"))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "rows")))
    docs = docs.groupBy(*alike).agg(first.alias("first"), F.sum("rows").alias("rows"), F.sum(F.when(F.col("id").isNull(), F.col("rows")).otherwise(0)).alias("nameless"))
    docs = docs.withColumn("least", F.min("first.id").over(Window.partitionBy("digest")))  # few rows per text, however many documents
    original = F.col("nameless") + F.when(F.col("first.id") == F.col("least"), F.col("first.rows")).otherwise(0)
    split = F.array(F.struct("fails", original.alias("rows")), F.struct((F.col("fails") + 16).alias("fails"), (F.col("rows") - original).alias("rows")))
    docs = docs.select("part", "good", "toxic", F.explode(split).alias("of")).where("of.rows > 0")
    rows = F.col("of.rows")
    return docs.groupBy("part", F.col("of.fails").alias("fails")).agg(
        F.sum(rows).alias("rows"), F.sum(rows * F.col("good")).alias("good"), F.sum(rows * F.col("toxic")).alias("toxic")
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters (A to E) remove from each source, in all 120 orders."""
    counts = failure_counts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return removals_by_order(counts, "ABCDE")
