"""Outlets that report the same events."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.coverage import R

#: Pairs of outlets that a task counts at a time.
PAIRS = 1 << 20
#: Reports by outlets that a task looks at together, and rows that it returns at a time.
REPORTED, ROWS = 1 << 18, 1 << 16
_COUNTED = "source_a int, source_b int, events_a long, events_b long, shared long"
#: Groups in which outlets are numbered, so that no task needs all of them.
NUMBERED = 1 << 16


def _pairs(sizes: np.ndarray, first: np.ndarray, ends: np.ndarray, least_ratio: float) -> Iterator[np.ndarray]:
    """Pairs of outlets ``(a << 32) | b`` for every event, in arrays of bounded size; ``first[i]:ends[i]`` are event i's outlets."""
    # One outlet of each event is paired with all that follow it, at a time.
    follow = np.repeat(ends, ends - first) - np.arange(len(sizes)) - 1
    total = np.cumsum(follow)
    low = 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + PAIRS, "right")))
        times = follow[low:high]
        a = np.repeat(np.arange(low, high), times)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times)
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        alike = small >= least_ratio * large
        yield a[alike], b[alike]
        low = high


def _event_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The lists of outlets of all events, in arrays of bounded size."""
    for batch in batches:
        lists, low = batch.column(0), 0
        total = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        while low < len(lists):
            high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + REPORTED, "right")))
            yield lists.slice(low, high - low)
            low = high


def _count_pairs(batches: Iterator[pa.RecordBatch], least_ratio: float) -> Iterator[pa.RecordBatch]:
    """How many events of a piece each two outlets share."""
    for lists in _event_pieces(batches):
        outlets = lists.flatten()
        if not len(outlets):
            continue
        names, sizes = outlets.field("source").dictionary_encode(), outlets.field("events").to_numpy(zero_copy_only=False)
        by_name = pc.sort_indices(names.dictionary)
        known, place = names.dictionary.take(by_name), np.argsort(by_name.to_numpy())
        outlet = place[names.indices.to_numpy()]
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        first = np.r_[0, ends[:-1]]
        event = np.repeat(np.arange(len(ends)), ends - first)
        order = np.lexsort((outlet, event))  # so that the smaller name comes first in each pair
        outlet, sizes = outlet[order], sizes[order]
        size_of = np.zeros(len(known), np.int64)
        size_of[outlet] = sizes
        for a, b in _pairs(sizes, first, ends, least_ratio):
            pairs, shared = np.unique(outlet[a].astype(np.int64) << 32 | outlet[b], return_counts=True)
            for low in range(0, len(pairs), ROWS):  # names take far more memory than numbers
                a, b = pairs[low : low + ROWS] >> 32, pairs[low : low + ROWS] & 0xFFFFFFFF
                yield pa.RecordBatch.from_arrays(
                    [known.take(pa.array(a)), known.take(pa.array(b)), pa.array(size_of[a]), pa.array(size_of[b]), pa.array(shared[low : low + ROWS].astype(np.int64))],
                    names=["source_a", "source_b", "events_a", "events_b", "shared"],
                )


def _numbered(outlets: DataFrame) -> DataFrame:
    """Outlets with a number of their own, the same whenever it is computed."""
    group = F.pmod(F.hash("source"), F.lit(NUMBERED))
    place = F.row_number().over(Window.partitionBy(group).orderBy("source")) - 1
    return outlets.withColumn("outlet", place * NUMBERED + group)


def outlet_overlap(relevant: DataFrame, min_shared: int = 5, min_similarity: float = 0.1) -> DataFrame:
    """Every two outlets that share at least ``min_shared`` events, with the cosine similarity of their sets of events.

    An outlet with fewer events can't be in any pair and is left out first, which
    spares most outlets. Since two sets share no more than the smaller one holds,
    pairs of very unequal outlets can't reach ``min_similarity`` and aren't counted.
    Shared events are added up within each batch of events before they are
    shuffled, so a story that every outlet reports costs no more than one row a pair.
    Pairs are counted by the outlets' numbers, since names would fill most of a task's memory.
    """
    reported = relevant.where("event_id IS NOT NULL AND source IS NOT NULL").select("event_id", "source").distinct()
    sizes = reported.groupBy("source").agg(F.count(F.lit(1)).alias("events")).where(F.col("events") >= min_shared)
    outlets = _numbered(sizes)
    # Sizes only leave out unequal pairs here, so a bound on them loses none. Rows as narrow as these keep Spark from broadcasting the reports instead.
    known = outlets.select("source", "outlet", F.least("events", F.lit(2**31 - 1)).cast("int").alias("events"))
    events = reported.join(known, "source").groupBy("event_id").agg(F.collect_list(F.struct(F.col("outlet").alias("source"), "events")).alias("outlets"))
    events = events.where(F.size("outlets") > 1).select("outlets")
    ratio = min_similarity * min_similarity * (1 - 1e-9)  # rounding must not lose a pair at the limit

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_pairs(batches, ratio)

    pairs = events.mapInArrow(count_pairs, _COUNTED).groupBy("source_a", "source_b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)
    for side in ("a", "b"):
        pairs = pairs.join(outlets.select(F.col("outlet").alias(f"source_{side}"), F.struct("source", "events").alias(side)), f"source_{side}")
    similarity = F.col("shared") / F.sqrt(F.col("a.events").cast("double") * F.col("b.events"))
    pairs = pairs.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
    first, second = F.least("a", "b"), F.greatest("a", "b")  # by name
    return pairs.select(
        first["source"].alias("source_a"), second["source"].alias("source_b"), first["events"].alias("events_a"), second["events"].alias("events_b"), "shared", "similarity"
    )


def outlet_speed(relevant: DataFrame) -> DataFrame:
    """Per outlet, how many of its events it reported first and its median lag behind the first report.

    Only events that at least two outlets report count. Outlets that share the
    first time are all first. Repeated reports are reduced to an outlet's earliest
    before anything is compared, so an event has one row per outlet in a task.
    """
    first = relevant.where("event_id IS NOT NULL AND source IS NOT NULL").groupBy("event_id", "source").agg(F.min(F.unix_seconds("mention_ts")).alias("second"))
    event = Window.partitionBy("event_id")
    lags = first.select("source", (F.col("second") - F.min("second").over(event)).alias("lag"), F.count(F.lit(1)).over(event).alias("outlets")).where("outlets > 1")
    speeds = lags.groupBy("source").agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("lag") == 0).alias("firsts"), F.percentile("lag", 0.5).alias("median_lag_seconds"))
    return speeds.select("source", "events", "firsts", (F.col("firsts") / F.col("events")).alias("first_share"), "median_lag_seconds")


# DuckDB SQL stating the results.
_REPORTED = f"SELECT DISTINCT event_id, source FROM {R} WHERE event_id IS NOT NULL AND source IS NOT NULL"

OUTLET_OVERLAP_SQL = f"""
WITH p AS ({_REPORTED}), s AS (SELECT source, count(*) AS n FROM p GROUP BY source),
shared AS (SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared
           FROM p a JOIN p b ON a.event_id = b.event_id AND a.source < b.source GROUP BY ALL)
SELECT source_a, source_b, a.n AS events_a, b.n AS events_b, shared, shared / sqrt(CAST(a.n AS DOUBLE) * b.n) AS similarity
FROM shared JOIN s a ON a.source = source_a JOIN s b ON b.source = source_b
WHERE shared >= 5 AND shared / sqrt(CAST(a.n AS DOUBLE) * b.n) >= 0.1
"""

OUTLET_SPEED_SQL = f"""
WITH f AS (SELECT event_id, source, epoch(min(mention_ts)) AS s FROM {R} WHERE event_id IS NOT NULL AND source IS NOT NULL GROUP BY ALL),
l AS (SELECT source, s - min(s) OVER (PARTITION BY event_id) AS lag, count(*) OVER (PARTITION BY event_id) AS outlets FROM f)
SELECT source, count(*) AS events, count(*) FILTER (WHERE lag = 0) AS firsts,
       count(*) FILTER (WHERE lag = 0) / CAST(count(*) AS DOUBLE) AS first_share, CAST(median(lag) AS DOUBLE) AS median_lag_seconds
FROM l WHERE outlets > 1 GROUP BY source
"""
