"""Hard negatives for contrastive training: vectors of another label that score just below an anchor's positives.

Vectors are ordered along a Hilbert curve, which keeps near ones together, and
written as Parquet in blocks of ``BLOCK``, each with the least and greatest value of
every dimension. From these zone maps alone, interval arithmetic bounds the inner
product of an anchor with any vector of a block. So the search reads only

* for the positives, blocks that could beat those found in the anchor's own block;
* for the negatives, blocks whose bounds meet one of the anchor's score windows.

The result is exact. How many blocks can be left out depends on the data: tight
clusters leave few to read, while vectors spread evenly over many dimensions have
loose bounds, and then nearly every anchor meets nearly every block. That work
grows with anchors times vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.blocks import unpack
from newslens.llm.components import cut_lineage
from newslens.staging import new_work_dir

#: Vectors of a candidate block, and blocks that a task compares with one bundle of anchors.
BLOCK, TOGETHER = 1024, 64
#: Anchors that are bounded and compared together.
BUNDLE = 4096
#: Zone maps that are held against a bundle at once.
ZONES = 4096
#: Dimensions and bits of each that place a vector on the curve.
CURVE_DIMS, CURVE_BITS = 10, 6
#: Greatest magnitude of a component that takes part; scores of up to 1,000 dimensions stay exact in a double.
LARGEST = 4096
_NONE = -(1 << 62)

_BLOCKS = "block long, size int, low binary, high binary, ids binary, labels binary, vectors binary"
_ANCHORS = "anchor long, label long, place long, vector binary, floor long"
_FOUND = "anchor long, positive long, positive_score long, other long, score long"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whose values have ``bits`` bits (Skilling's transform)."""
    x, dims = cells.astype(np.int64).T.copy(), cells.shape[1]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dims):
            high = (x[i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            place = place << 1 | (x[i] >> bit & 1)
    return place


def _placed(batches: Iterator[pa.RecordBatch], dims: int, largest: float) -> Iterator[pa.RecordBatch]:
    """Each vector as whole 256ths, padded with zeros, and its place on the curve."""
    for batch in batches:
        vectors = np.zeros((batch.num_rows, dims))
        column = batch.column(2)
        values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
        at = np.repeat(np.arange(len(sizes)), sizes)
        vectors[at, np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
        cells = ((vectors[:, :CURVE_DIMS] / (largest or 1) + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64)
        rows = [v.tobytes() for v in np.floor(256 * vectors).astype(np.int32)]
        place = hilbert_places(cells, CURVE_BITS)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(place), pa.array(rows, pa.binary())], names=["id", "label", "place", "vector"])


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """A task's ordered vectors as rows of ``BLOCK`` vectors with their zone map."""
    number, held = TaskContext.get().partitionId() << 32, pa.table({"id": pa.array([], pa.int64()), "label": pa.array([], pa.int64()), "vector": pa.array([], pa.binary())})

    def packed(rows: pa.Table, number: int) -> pa.RecordBatch:
        rows = rows.sort_by("id")  # so that equal scores keep the order of ids
        vectors = unpack(rows["vector"], np.int32).reshape(rows.num_rows, dims)
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        columns = [x.tobytes() for x in (low, high, rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)]
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([rows.num_rows], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)],
            names=["block", "size", "low", "high", "ids", "labels", "vectors"],
        )

    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch]).select(["id", "label", "vector"])])
        while held.num_rows >= BLOCK:
            yield packed(held.slice(0, BLOCK), number)
            held, number = held.slice(BLOCK), number + 1
    if held.num_rows:
        yield packed(held, number)


@dataclass
class _Block:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Block:
        ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        low, high, vectors = (np.frombuffer(row[c], np.int32).astype(np.float64) for c in ("low", "high", "vectors"))
        return cls(ids, labels, vectors.reshape(len(ids), -1), low, high)


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high`` (one row per block)."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


class _Best:
    """The ``k`` best vectors for each anchor and window so far: higher scores first, then smaller ids."""

    def __init__(self, windows: int, k: int) -> None:
        self.k, self.scores, self.ids = k, np.full((windows, k), _NONE), np.zeros((windows, k), np.int64)

    def add(self, at: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` of the windows ``at`` with vectors in the order of their ids; only those that ``fits`` marks count."""
        n = len(ids)
        ranked = np.where(fits, scores.astype(np.int64) * BLOCK + np.arange(BLOCK - 1, BLOCK - 1 - n, -1), _NONE)
        if n > self.k:
            ranked = np.partition(ranked, n - self.k, axis=1)[:, n - self.k :]
        scores = np.where(ranked > _NONE, ranked // BLOCK, _NONE)
        scores = np.concatenate([self.scores[at], scores], axis=1)
        ids = np.concatenate([self.ids[at], ids[np.where(ranked > _NONE, BLOCK - 1 - ranked % BLOCK, 0)]], axis=1)
        order = np.lexsort((ids, -scores))[:, : self.k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, id and score of everything found."""
        window, place = np.nonzero(self.scores > _NONE)
        return window, self.ids[window, place], self.scores[window, place]


def _own_blocks(batches: Iterator[pa.RecordBatch], every: int, positives: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each block, with the score that a positive of another block must reach (``floor``)."""
    for batch in batches:
        for row in batch.to_pylist():
            block = _Block.of(row)
            at = np.flatnonzero(block.ids % every == 0)
            best = _Best(len(at), positives)
            same = (block.labels[at][:, None] == block.labels) & (block.ids[at][:, None] != block.ids)
            best.add(np.arange(len(at)), block.vectors[at] @ block.vectors.T, same, block.ids)
            vectors = [v.tobytes() for v in block.vectors[at].astype(np.int32)]
            columns = [block.ids[at], block.labels[at], np.full(len(at), row["block"])]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(vectors, pa.binary()), pa.array(best.scores[:, -1], pa.int64())],
                names=["anchor", "label", "place", "vector", "floor"],
            )


def _ranges(windows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector of each window's anchor, and the scores from and to which it looks."""
    vectors = unpack(windows["vector"], np.int32).reshape(windows.num_rows, -1).astype(np.float64)
    return vectors, windows["floor"].to_numpy(), windows["ceiling"].to_numpy()


def _plan(windows: pa.Table, zones: pa.Table) -> pa.Table:
    """The blocks that a bundle of anchors must read."""
    found = pa.array([], pa.int64())
    if windows.num_rows and zones.num_rows:
        vectors, floor, ceiling = _ranges(windows)
        low, high = (unpack(zones[c], np.int32).reshape(zones.num_rows, -1).astype(np.float64) for c in ("low", "high"))
        needed = np.zeros(zones.num_rows, bool)
        for at in range(0, len(vectors), 1024):
            least, most = bounds(vectors[at : at + 1024], low, high)
            needed |= ((most >= floor[at : at + 1024, None]) & (least <= ceiling[at : at + 1024, None])).any(axis=0)
        found = zones["block"].combine_chunks().filter(pa.array(needed))
    bundle = windows["bundle"][0].as_py() if len(found) else 0
    return pa.table({"bundle": pa.array([bundle] * len(found), pa.int64()), "block": found})


def _search(windows: pa.Table, blocks: pa.Table, k: int, same: bool) -> pa.Table:
    """The ``k`` best vectors of these blocks for each window, among those of the anchor's label or of the others."""
    vectors, floor, ceiling = _ranges(windows) if windows.num_rows else (np.zeros((0, 0)), *(np.zeros(0, np.int64),) * 2)
    anchor, label = windows["anchor"].to_numpy(), windows["label"].to_numpy()
    best = _Best(len(anchor), k)
    for row in blocks.to_pylist() if len(anchor) else []:
        block = _Block.of(row)
        least, most = bounds(vectors, block.low[None], block.high[None])
        use = np.flatnonzero((most[:, 0] >= np.maximum(floor, best.scores[:, -1])) & (least[:, 0] <= ceiling))
        for at in np.array_split(use, -(-len(use) // 1024)) if len(use) else []:
            scores = vectors[at] @ block.vectors.T
            alike = label[at][:, None] == block.labels
            fits = (alike & (anchor[at][:, None] != block.ids)) if same else ~alike
            best.add(at, scores, fits & (scores >= floor[at][:, None]) & (scores <= ceiling[at][:, None]), block.ids)
    at, ids, scores = best.rows()
    given = windows.select(["anchor", "positive", "positive_score"]).take(pa.array(at))
    return given.append_column("other", pa.array(ids)).append_column("score", pa.array(scores))


def _searched(windows: DataFrame, blocks: DataFrame, count: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows per window: ``(anchor, positive, positive_score, other, score, rank)``.

    ``windows`` has the anchors' ``place`` on the curve and the ``floor`` and
    ``ceiling`` of the scores they look for; ``count`` is the number of blocks.
    """
    # Anchors of a bundle lie close together on the curve, so that they need similar blocks.
    rows = windows.count()
    windows = windows.repartitionByRange(max(1, rows // BUNDLE), "place", "anchor").withColumn("bundle", F.spark_partition_id().cast("long"))
    windows = cut_lineage(windows)
    packs = -(-count // ZONES) or 1
    zones = blocks.select("block", "low", "high", F.pmod(F.xxhash64("block"), F.lit(packs)).alias("pack"))
    bundles = windows.select("bundle").distinct().select(F.col("bundle").alias("bundle"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(packs - 1).cast("long"))).alias("pack"))
    asked = windows.join(bundles, "bundle").groupBy("bundle", "pack")
    zones = zones.join(bundles, "pack").groupBy("bundle", "pack")
    plan = asked.cogroup(zones).applyInArrow(_plan, "bundle long, block long")
    # At least a few tasks share the blocks of a small table.
    stripes = max(-(-count // TOGETHER), min(count, 16)) or 1
    plan = cut_lineage(plan.withColumn("stripe", F.pmod(F.xxhash64("block"), F.lit(stripes))))
    tasks = plan.select("bundle", F.col("stripe").alias("stripe")).distinct()
    asked = windows.join(tasks, "bundle").groupBy("bundle", "stripe")
    read = blocks.join(plan, "block").groupBy("bundle", "stripe")
    found = asked.cogroup(read).applyInArrow(partial(_search, k=k, same=same), _FOUND)
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors_every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    from_percent: int = 30,
    to_percent: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and positive, the best-scoring vectors of other labels whose score lies in the positive's window.

    Anchors are the vectors whose id is divisible by ``anchors_every``; an
    anchor's positives are its best ``positives`` other vectors of the same label.
    Scores are inner products of the components in whole 256ths, rounded down.
    The window reaches from ``from_percent`` to ``to_percent`` per cent of the
    positive's score, both included. Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector take no part, nor do those with a component that is null, not finite or
    beyond ``LARGEST``. Shorter vectors count as filled up with zeros. Of rows
    that share an id, the one with the greatest label, then vector, stands.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    vectors = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("dims"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).first()
    dims = size.dims or 1
    placed = vectors.mapInArrow(partial(_placed, dims=dims, largest=size.largest or 1.0), "id long, label long, place long, vector binary")
    placed = placed.groupBy("id").agg(F.max(F.struct("label", "vector", "place")).alias("row")).select("id", "row.*")
    ordered = placed.repartitionByRange(-(-size.rows // (4 * BLOCK)) or 1, "place", "id").sortWithinPartitions("place", "id")
    path = new_work_dir(spark, "vector-blocks")
    ordered.mapInArrow(partial(_blocks, dims=dims), _BLOCKS).write.parquet(path)
    blocks = spark.read.parquet(path)
    count = blocks.count()

    anchors = blocks.mapInArrow(partial(_own_blocks, every=anchors_every, positives=positives), _ANCHORS)
    nothing = F.lit(None).cast("long")
    anchors = cut_lineage(anchors.withColumns({"ceiling": F.lit(-_NONE), "positive": nothing, "positive_score": nothing}))
    found = _searched(anchors, blocks, count, positives, same=True).select("anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score"))
    windows = found.join(anchors.select("anchor", "label", "place", "vector"), "anchor").where("positive_score >= 0")
    window = {"floor": f"(positive_score * {from_percent} + 99) div 100", "ceiling": f"positive_score * {to_percent} div 100"}
    windows = windows.withColumns({name: F.expr(limit) for name, limit in window.items()})
    return _searched(cut_lineage(windows), blocks, count, negatives, same=False).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def vector_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives among all vectors, after every seventh got a wrong label to make the task harder."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", wrong))
