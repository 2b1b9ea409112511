"""A training mix that takes words from each source by weight.

The mix is a sequence of slots of equal length. Golden-ratio points, which
spread evenly over 0 to 1 at every length, are mapped through the sources'
cumulative shares, so each source turns up evenly all along the mix. The slots
of a source are ranked, its documents are shuffled and cut into blocks of equal
length, and slot ``n`` takes block ``n``, starting over when all are used.

Everything is Spark SQL. Ranks and positions are running totals over chunks,
so a source that holds a third of all words is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.columns import running_total, unused, words
from newslens.llm.components import cut_lineage

#: Words of one slot.
BLOCK = 256
#: Most times that the mix uses a source.
MOST_USES = 3
WEIGHTS = (5, 2, 1)

_GOLDEN = 0.6180339887498949
_CELLS = 4096
_CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_uses: int = MOST_USES) -> DataFrame:
    """Per source its ``source_size`` and ``target`` in words.

    Sources in code point order, null last, get the weights in turn and share as
    many words as there are. A target stops at ``most_uses`` times the source's
    size, and the others share the rest by weight until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight.cast("double")).withColumn("cap", (most_uses * F.col("source_size")).cast("double"))
    # Sources reach their caps in the order of cap to weight. With the earlier ones capped,
    # this is the level, in words per unit of weight, that the others would share.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    whole = F.sum("source_size").over(Window.partitionBy())
    totals = totals.withColumn("level", (whole - capped) / others)
    free = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return totals.select("source", "number", "source_size", F.least("cap", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def _slots(targets: DataFrame, block: int) -> DataFrame:
    """``slot``, source ``number``, the ``block`` it takes and the range of the source's words, ``low`` to ``high``."""
    size, blocks = F.col("source_size"), F.ceil(F.col("source_size") / block)
    wanted = F.floor(F.col("target") + 1e-6)
    uses, rest = F.floor(wanted / size), wanted % size
    sources = targets.where("source_size > 0").select("number", "source_size", "target", blocks.alias("blocks"), uses.alias("uses"), rest.alias("rest"))
    sources = sources.withColumn("needed", F.col("uses") * F.col("blocks") + F.ceil(F.col("rest") / block))
    share = F.sum("needed").over(Window.orderBy("number")) / F.sum("needed").over(Window.partitionBy())
    sources = cut_lineage(sources.withColumn("high", share).withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0))))
    count = int(sources.agg(F.sum("needed")).first()[0] or 0)
    # A point finds its source by its cell; a cell holds the few sources that reach into it.
    cells = F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))).alias("cell")
    point = (F.col("id") + 0.5) * _GOLDEN
    points = sources.sparkSession.range(count).withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * _CELLS))
    slots = points.join(sources.select("number", "low", "high", cells), "cell").where("point >= low and point < high")
    slots = slots.select(F.col("id").alias("slot"), "number", F.floor(F.col("id") / _CHUNK).alias("chunk"), F.lit(1).alias("one"))
    ranked = running_total(slots, "number", "chunk", ["slot"], "one", "rank").select("slot", "number", "rank")
    # The points miss a source's share by a few slots; those missing follow at the end.
    had = slots.groupBy("number").agg(F.count("*").alias("had"))
    missing = sources.join(had, "number", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < needed")
    missing = missing.select("number", F.explode(F.sequence("had", F.col("needed") - 1)).alias("rank"))
    ranked = ranked.unionByName(missing.select((F.lit(count) + F.col("rank")).alias("slot"), "number", "rank"))
    slots = ranked.join(sources.drop("low", "high"), "number").where("rank < needed").withColumn("block", F.col("rank") % F.col("blocks"))
    end = F.when(F.floor(F.col("rank") / F.col("blocks")) == F.col("uses"), F.col("rest")).otherwise(F.col("source_size"))
    return slots.select("slot", "number", "block", (F.col("block") * block).alias("low"), F.least((F.col("block") + 1) * block, end).alias("high"))


def _pieces(sizes: DataFrame, targets: DataFrame, block: int, seed: int) -> DataFrame:
    """``slot``, ``id`` of a document and the range of its words that the slot takes, ``first`` (from 0) and ``words``."""
    chunks = max(1, sizes.count() // 10_000)
    key = F.xxhash64("id", F.lit(seed))
    spread = F.floor((F.col("key").cast("double") / 2.0**64 + 0.5) * chunks)
    docs = sizes.where("size > 0").withColumn("key", key).withColumn("chunk", spread)
    docs = running_total(docs, "number", "chunk", ["key", "id"], "size", "start")
    reach = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    docs = docs.select("number", "id", "start", (F.col("start") + F.col("size")).alias("stop"), F.explode(reach).alias("block"))
    taken = _slots(targets, block).join(docs, ["number", "block"])
    first, stop = F.greatest("start", "low"), F.least("stop", "high")
    return taken.where(first < stop).select("slot", "id", (first - F.col("start")).alias("first"), (stop - first).alias("words"))


def _measured(docs: DataFrame, weights: tuple[int, ...], id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Sizes of the documents with their source's number, and the sources' targets."""
    size = F.size(words(F.col(text_col))).cast("long")
    sizes = cut_lineage(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), "source", size.alias("size")))
    targets = cut_lineage(source_targets(sizes, weights))
    named = targets.select(F.col("source").alias("name"), "number", "source_size", "target")
    return sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"), targets


def mixed_texts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: one row for each stretch of a document in a slot.

    Has the documents' columns, the text being the stretch's words joined by one
    space, and ``slot`` and ``first_word``; sorting by them gives the mix in order.
    Documents without an id or without words are not part of it. Ids should be
    unique. The same documents give the same mix.
    """
    sizes, targets = _measured(docs, weights, id_col, text_col)
    split, taken = unused(docs, "words"), unused(docs, "taken")
    pieces = _pieces(sizes, targets, block, seed).withColumnsRenamed({"id": id_col, "first": "first_word", "words": taken})
    texts = docs.withColumn(split, words(F.col(text_col))).drop("slot", "first_word")
    piece = F.array_join(F.slice(split, (F.col("first_word") + 1).cast("int"), F.col(taken).cast("int")), " ")
    columns = [piece.alias(text_col) if c == text_col else F.col(c) for c in texts.columns if c != split]
    return texts.join(pieces, id_col).select(*columns, "slot", "first_word")


def mix_shares(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``size`` in words, its source's ``source_size`` and ``target``, and the words that the mix takes from it."""
    sizes, targets = _measured(docs, weights, id_col, text_col)
    taken = _pieces(sizes, targets, block, seed).groupBy("id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "id", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def documents_by_source_weight(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    return mix_shares(spark.read.parquet(f"{folder}/documents.parquet"))
