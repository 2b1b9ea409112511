"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents link when the sets of their shingles have at least ``percent``
per cent of their union in common; a group is everything reachable by links.

A set links only if ``percent`` per cent of its shingles occur in other sets of
similar size, so all shingles are first counted as short hashes, and the sets
that have too many of their own are left out. Most documents are.

Candidates among the others come from PartEnum signatures. Sets are first put into bands of
similar size, which bounds how many shingles two linked sets can differ in.
The shingle domain is then partitioned so finely that these differences cannot
reach every partition, and a set signs each chosen subset of partitions with
the shingles it has there. So any two linked sets share a signature, and no
pair needs to be guessed at.

Sets that share a signature, directly or through others, form a family, and
all links lie inside families. Most sets of a family only have some passage in
common, so they are first held against each other by sketches, and only texts
that could link are moved. A bit of a sketch tells whether an odd number of shingles fall
on it, so two sets differ in at least as many shingles as their sketches in bits,
and no link is lost. Equal sets count as one throughout.

The texts are then compared exactly, in blocks of ``BLOCK``, and a task reports only
which documents hang together, never all pairs:

* Every block first meets one block of representatives, which settles most near copies.
* Documents of a family that still hang apart are held against each other by
  sketches once more, block by block, and those that could link are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.blocks import PART_BYTES, likely_rows, pieces, split_by, text_parts, tidy, unpack
from newslens.llm.components import components, cut_lineage
from newslens.llm.words import Words, mix, window_hashes

#: Documents of one family that are compared together, and how many bytes their texts may have on average.
BLOCK, BLOCK_BYTES = 1000, PART_BYTES
#: Blocks whose sketches a task gets from each side.
WIDE = 8
#: A shingle in at most so many sets of a comparison is counted pair by pair.
FEW = 8

_LINK = np.dtype([("a", "i8"), ("b", "i8")])
_PACKED = pa.schema([("part", pa.int32()), ("signatures", pa.binary()), ("docs", pa.binary()), ("links", pa.binary())])

_SPREAD = pa.schema([("part", pa.int32()), ("shingles", pa.binary()), ("docs", pa.binary()), ("bands", pa.binary())])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingles as sorted hashes: A-Z in lower case, whole text if it has fewer words than a shingle."""
    words = Words.of(pc.ascii_lower(texts.cast(pa.large_string())))
    hashes = words.hashes()
    runs = window_hashes(hashes, size)
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= size:
            yield np.unique(runs[low : high - size + 1])
        elif high > low:
            yield mix(window_hashes(hashes[low:high], int(high - low)) + np.uint64(high - low))
        else:
            yield runs[:0]


def _sketch(shingles: np.ndarray) -> bytes:
    """Parities of the shingles on as many bits as there are shingles, rounded up to a power of two."""
    bits = max(64, 1 << int(len(shingles) - 1).bit_length()) if len(shingles) else 64
    at = (mix(shingles) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(bool)).tobytes()


@tidy
def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit digest and sketch of each document's set, and the bytes of its text."""
    for batch in pieces(batches):
        n, a, b, sketches = [], [], [], []
        for s in shingle_sets(batch.column(1), size):
            n.append(len(s))
            a.append(s.sum())
            b.append(mix(s).sum())
            sketches.append(_sketch(s))
        digests = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        length = pc.binary_length(batch.column(1)).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *digests, pa.array(sketches, pa.binary()), length], names=["id", "n", "a", "b", "sketch", "bytes"])


class _Band:
    """Signatures of the sets of one size band and of the band below it."""

    def __init__(self, number: int, largest: int, percent: int) -> None:
        apart = 2 * largest * (100 - percent) // (100 + percent)  # shingles in which two linked sets can differ
        self.spare = 0 if apart <= 4 else 1 + apart // 12
        parts = apart + 2 if apart <= 4 else apart + 1 + self.spare
        self.limits = (np.arange(1, parts, dtype=np.uint64)) * np.uint64((1 << 64) // parts)
        #: With few differences, two of the partitions that stay equal are signed together.
        self.chosen = np.array(list(combinations(range(parts), 2 if apart <= 4 else 1)))
        self.salts = mix(np.arange(len(self.chosen), dtype=np.uint64) + np.uint64((number + 1) << 40))

    def sign(self, shingles: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """``spread``: running sum of the mixed shingles, from 0."""
        cuts = np.r_[0, np.searchsorted(shingles, self.limits), len(shingles)]
        parts = spread[cuts[1:]] - spread[cuts[:-1]]
        signed, salts = parts[self.chosen[:, 0]], self.salts
        if self.chosen.shape[1] == 2:
            signed = mix(signed) + parts[self.chosen[:, 1]]
        elif self.spare:
            # Empty partitions say nothing. While a set has no more of them than there
            # are spare partitions, a linked set shares one that is not empty.
            full = cuts[1:] > cuts[:-1]
            if len(full) - np.count_nonzero(full) <= self.spare:
                signed, salts = signed[full], salts[full]
        return mix(signed + salts)


@lru_cache(None)
def _bands(percent: int) -> tuple[np.ndarray, dict[int, _Band]]:
    """The smallest size of each band, and the bands used so far."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows), {}


@tidy
def _spread(batches: Iterator[pa.RecordBatch], size: int, percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each document, packed by part as short hashes with its id and size band."""
    lows, _ = _bands(percent)
    for batch in pieces(batches):
        sets = list(shingle_sets(batch.column(1), size))
        if not sets:
            continue
        n, shingles = np.array([len(s) for s in sets]), mix(np.concatenate(sets))
        docs, bands = (np.repeat(x, n) for x in (batch.column(0).to_numpy(), np.searchsorted(lows, n, "right").astype(np.int16)))
        packed = split_by((shingles % np.uint64(parts)).astype(np.int32), (shingles >> np.uint64(32)).astype(np.uint32), docs, bands)
        found = [(part, *(x.tobytes() for x in columns)) for part, columns in packed]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), _SPREAD.types)], schema=_SPREAD)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set; sets of at least ``percent`` per cent similarity share one."""
    lows, known = _bands(percent)
    own = int(np.searchsorted(lows, len(shingles), "right")) - 1
    spread = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=spread[1:])
    found = []
    for number in (own, own + 1):
        if number not in known:
            known[number] = _Band(number, int(lows[number + 1]) - 1, percent)
        found.append(known[number].sign(shingles, spread))
    return np.concatenate(found)


def _links(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows come first for their key, and links from those to the other documents of the key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    links = np.zeros(len(keys), _LINK)
    links["a"], links["b"] = docs[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))], docs
    return order[first], np.unique(links[links["a"] != links["b"]])


@tidy
def _sign(batches: Iterator[pa.RecordBatch], size: int, percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    """One row per signature of the batch, and links between its documents that share one, packed by part."""
    for batch in pieces(batches):
        ids = batch.column(0).to_numpy()
        order = np.argsort(ids, kind="stable")
        seen, signed, docs = set(), [], []
        for doc, shingles in zip(ids[order], shingle_sets(batch.column(1).take(pa.array(order)), size)):
            if len(shingles) and (key := (len(shingles), int(shingles.sum()))) not in seen:
                seen.add(key)
                signed.append(signatures(shingles, percent))
                docs.append(np.full(len(signed[-1]), doc))
        if not signed:
            continue
        signed, docs = np.concatenate(signed), np.concatenate(docs)
        first, links = _links(signed, docs)
        first.sort()
        packed = {part: [s.tobytes(), d.tobytes(), b""] for part, (s, d) in split_by((signed[first] % np.uint64(parts)).astype(np.int32), signed[first], docs[first])}
        for part, (own,) in split_by(links["b"] % parts, links):
            packed.setdefault(part, [b"", b"", b""])[2] = own.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(list(packed), pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*packed.values()))], schema=_PACKED)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two different sets share."""
    m = len(sets)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, times = np.repeat(np.arange(m), [len(s) for s in sets]), times[column]
    order = np.lexsort((row, column, times))
    order = order[np.searchsorted(times[order], 2) :]
    row, column, times = row[order], column[order], times[order]
    common = np.zeros(m * m, np.int64)
    many = int(np.searchsorted(times, FEW, "right"))
    for n in np.unique(times[:many]):  # shingles in few sets: count their pairs of sets
        rows = row[slice(*np.searchsorted(times, (n, n + 1)))].reshape(-1, n)
        for i, j in combinations(range(n), 2):
            common += np.bincount(rows[:, i] * m + rows[:, j], minlength=m * m)
    common = common.reshape(m, m)
    common += common.T
    row, column = row[many:], np.cumsum(np.r_[False, column[many + 1 :] != column[many:-1]])[: len(row) - many]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # the others: multiply membership matrices
        at = slice(*np.searchsorted(column, (low, low + 4096)))
        has = np.zeros((m, min(4096, int(column[-1]) + 1 - low)), np.float32)
        has[row[at], column[at] - low] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def _first_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first one reachable."""
    first, before = np.arange(len(linked)), None
    np.fill_diagonal(linked, True)
    while before is None or (first != before).any():
        before, first = first, np.where(linked, first, len(linked)).min(axis=1)
        first = first[first]
    return first


def _hang_together(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one reachable by links, from exact similarities."""
    n, common = np.array([len(s) for s in sets]), _common(sets)
    return _first_reachable(100 * common >= percent * (n[:, None] + n - common))


@tidy
def _compare(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links from the first document to the others of each group, among the texts of each ``meeting``."""
    found = []
    for at in table.select(["meeting"]).to_pandas().groupby("meeting").indices.values():
        part = table.take(pa.array(at))
        ids, sets = part["id"].to_numpy(), list(shingle_sets(part["text"].combine_chunks(), size))
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        first = _hang_together([sets[i] for i in order], percent)
        other = first != np.arange(len(first))
        found.append(np.stack([ids[first[other]], ids[other]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


class _Sketches:
    """Sets known by their sizes and sketches."""

    def __init__(self, table: pa.Table) -> None:
        self.n, sketches = table["n"].to_numpy(), table["sketch"].to_pylist()
        self.width = np.array([len(s) // 8 for s in sketches], np.int64)
        self.words = {w: unpack(table["sketch"].filter(pa.array(self.width == w)), np.uint64).reshape(-1, w) for w in np.unique(self.width)}
        self.row = np.zeros(len(sketches), np.int64)
        for w in self.words:
            self.row[self.width == w] = np.arange(len(self.words[w]))

    def _folded(self, at: np.ndarray, width: int, to: int) -> np.ndarray:
        words = self.words[width][self.row[at]]
        while words.shape[1] > to:
            half = words.shape[1] // 2
            words = words[:, :half] ^ words[:, half:]
        return words

    def could_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets ``a`` could link with which of ``b``: a matrix."""
        could = np.zeros((len(a), len(b)), bool)
        for wide in np.unique(self.width[a]):
            rows = np.flatnonzero(self.width[a] == wide)
            for other in np.unique(self.width[b]):
                columns, width = np.flatnonzero(self.width[b] == other), min(wide, other)
                n, m = self.n[a[rows]][:, None], self.n[b[columns]]
                if 100 * min(n.max(), m.max()) < percent * max(n.min(), m.min()):
                    continue
                apart = np.zeros((len(rows), len(columns)), np.int64)
                for x, y in zip(self._folded(a[rows], wide, width).T, self._folded(b[columns], other, width).T):
                    apart += np.bitwise_count(x[:, None] ^ y)
                could[np.ix_(rows, columns)] = (100 + percent) * np.maximum(apart, np.abs(n - m)) <= (100 - percent) * (n + m)
        return could


@tidy
def _possible_groups(table: pa.Table, percent: int) -> pa.Table:
    """The documents of a meeting that could link with another one, and the first document that each could reach (``around``)."""
    every = np.arange(table.num_rows)
    first = _first_reachable(_Sketches(table).could_link(every, every, percent))
    at = pa.array(np.flatnonzero(np.bincount(first, minlength=len(first))[first] > 1))
    return table.select(["id", "meeting", "bytes"]).take(at).append_column("around", table["id"].take(pa.array(first)).take(at))


@tidy
def _possible_links(table: pa.Table, percent: int, block: int) -> pa.Table:
    """The documents of two sides of a family that could link to another group, by the two blocks (``around``) in which they could."""
    sketches, group, own = _Sketches(table), table["component"].to_numpy(), table["own"].to_numpy()
    low, high = (table[c][0].as_py() for c in ("low", "high"))
    sides = [np.array_split(at, -(-len(at) // block)) if len(at) else [] for at in (np.flatnonzero(own == low), np.flatnonzero(own == high))]
    rows, around = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, a in enumerate(sides[0]):
        for j, b in enumerate(sides[1]):
            if low == high and j < i:
                continue
            could = sketches.could_link(a, b, percent) & (group[a][:, None] != group[b])
            rows.append(np.union1d(a[could.any(axis=1)], b[could.any(axis=0)]))
            around.append(np.full(len(rows[-1]), i * len(sides[1]) + j))
    at = pa.array(np.concatenate(rows))
    return table.select(["id", "meeting", "bytes"]).take(at).append_column("around", pa.array(np.concatenate(around)))


def _with_representatives(family: DataFrame) -> DataFrame:
    """Documents with their ``meeting``: each block of a family meets the family's first block.

    ``family`` has the ``component`` and ``bytes`` of each document; other columns stay.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    members = family.join(family.groupBy("component").agg(F.greatest(blocks, F.lit(1)).alias("blocks")), "component")
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    meets = F.when((F.col("own") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("own"))
    members = members.withColumn("block", F.explode(meets)).withColumn("meeting", F.xxhash64("component", "block"))
    return members.withColumnRenamed("component", "family").drop("own", "block")


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of families that have documents of different groups, by the sides ``low`` and ``high`` that are to meet.

    The largest group of a family has sides of its own, which need not meet each other.
    """
    members = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("size"))
    top = sizes.groupBy("family").agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("all")).where("all > top.size")
    side = WIDE * BLOCK
    top = top.select("family", F.col("top.component").alias("largest"), F.ceil((F.col("all") - F.col("top.size")) / side).alias("others"), F.ceil(F.col("top.size") / side).alias("own_sides"))
    members, spread = members.join(top, "family"), F.xxhash64("id")
    large = F.col("component") == F.col("largest")
    members = members.withColumn("own", F.when(large, F.col("others") + F.pmod(spread, "own_sides")).otherwise(F.pmod(spread, "others")))
    last = F.col("others") - 1 + F.when(large, 0).otherwise(F.col("own_sides"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return members.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})


def _sharing(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``sets`` that have enough shingles in common with others of similar size to link with one of them.

    Hashes are short and some further documents may be read, so a few sets more may stay.
    """
    docs = likely_rows(docs, sets)
    parts = text_parts(docs, "text")

    def shared(table: pa.Table) -> pa.Table:
        shingles, ids, bands = (unpack(table[c], t) for c, t in (("shingles", np.uint32), ("docs", np.int64), ("bands", np.int16)))
        order = np.lexsort((bands, shingles))
        same = (np.diff(shingles[order]) == 0) & (np.diff(bands[order]) <= 1)  # linked sets are at most one band apart
        ids, times = np.unique(ids[order][np.r_[False, same] | np.r_[same, False]], return_counts=True)
        found = [(part, i.tobytes(), n.tobytes()) for part, (i, n) in split_by(ids % parts, ids, times.astype(np.uint32))]
        return pa.table({"part": pa.array([x[0] for x in found], pa.int32()), "docs": pa.array([x[1] for x in found], pa.binary()), "times": pa.array([x[2] for x in found], pa.binary())})

    def summed(table: pa.Table) -> pa.Table:
        ids, place = np.unique(unpack(table["docs"], np.int64), return_inverse=True)
        return pa.table({"id": ids, "shared": np.bincount(place, unpack(table["times"], np.uint32), len(ids)).astype(np.int64)})

    packed = docs.mapInArrow(partial(_spread, size=size, percent=percent, parts=parts), "part int, shingles binary, docs binary, bands binary")
    times = packed.groupBy("part").applyInArrow(shared, "part int, docs binary, times binary").groupBy("part").applyInArrow(summed, "id long, shared long")
    return cut_lineage(sets.join(times, "id").where(F.col("shared") * 100 >= F.col("n") * percent).drop("shared"))


def _families(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, component)`` of the documents that share a signature, directly or through others."""
    parts = text_parts(docs, "text")

    def met(table: pa.Table) -> pa.Table:
        _, links = _links(unpack(table["signatures"], np.uint64), unpack(table["docs"], np.int64))
        links = np.unique(np.concatenate([links, unpack(table["links"], _LINK)]))
        found = [(part, own.tobytes()) for part, (own,) in split_by(links["b"] % parts, links)]
        return pa.table({"part": pa.array([p for p, _ in found], pa.int32()), "links": pa.array([x for _, x in found], pa.binary())})

    def different(table: pa.Table) -> pa.Table:
        links = np.unique(unpack(table["links"], _LINK))
        return pa.table({"a": links["a"], "b": links["b"]})

    packed = docs.mapInArrow(partial(_sign, size=size, percent=percent, parts=parts), "part int, signatures binary, docs binary, links binary")
    # Two documents share many signatures, so their links gather once more before they become rows.
    return components(packed.groupBy("part").applyInArrow(met, "part int, links binary").groupBy("part").applyInArrow(different, "a long, b long"))


def _linked_documents(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, component)`` of every document that links with one of another set; ``sets`` describes one document of each set."""
    block, possible = BLOCK, "id long, meeting long, bytes long, around long"

    def possible_groups(table: pa.Table) -> pa.Table:
        return _possible_groups(table, percent)

    def possible_links(table: pa.Table) -> pa.Table:
        return _possible_links(table, percent, block)

    def compared(table: pa.Table) -> pa.Table:
        return _compare(table, size, percent)

    def linked(meetings: DataFrame) -> DataFrame:
        """Links among the texts of each meeting."""
        meetings = cut_lineage(meetings.select("id", F.xxhash64("meeting", "around").alias("meeting"), "bytes"))
        tasks = int((meetings.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES) | 1
        texts = likely_rows(docs, meetings.select("id")).join(meetings.select("id", "meeting"), "id")
        return texts.withColumn("task", F.pmod("meeting", F.lit(tasks))).groupBy("task").applyInArrow(compared, "a long, b long")

    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        """Over as many tasks as a shuffle has: sketches are few bytes but much work, so Spark would put them into one."""
        return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)

    # The second time, only sets that passed the first count as others.
    sets = _sharing(docs, _sharing(docs, sets, size, percent), size, percent)
    members = cut_lineage(_with_representatives(_families(likely_rows(docs, sets), size, percent).join(sets, "id")))
    links = cut_lineage(linked(dealt(members, "meeting").groupBy("meeting").applyInArrow(possible_groups, possible)))
    groups = components(links)
    large = members.where("blocks > 1").drop("meeting").dropDuplicates(["id", "family"])
    if large.isEmpty():
        return groups
    apart = _still_apart(large, groups).select("id", "n", "sketch", "bytes", "family", "component", "own", "low", "high")
    apart = apart.withColumn("meeting", F.xxhash64("family", "low", "high"))
    return components(links.union(linked(dealt(apart, "family", "low", "high").groupBy("family", "low", "high").applyInArrow(possible_links, possible))))


def similar_groups(docs: DataFrame, shingle: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of distinct shingles and the smallest id of its group.

    Returns ``id_col``, ``n_shingles`` and ``component_id``. A document without
    words (null, empty or blank text) has no shingles and is a group of its own.
    Ids are integers and should be unique; rows without an id are not compared
    and have no group. The order of rows and other columns play no part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    keys = cut_lineage(docs.mapInArrow(partial(_describe, size=shingle), "id long, n long, a long, b long, sketch binary, bytes long"))
    copies = keys.where("n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("first"))
    sets = keys.where("n > 0").join(copies.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    groups = _linked_documents(known, sets.select("id", "n", "sketch", "bytes"), shingle, percent).select(F.col("id").alias("first"), "component")
    copies = copies.join(groups, "first", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return keys.join(copies, ["n", "a", "b"], "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), group.alias("component_id"))


def keep_first_of_groups(docs: DataFrame, shingle: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that belong to the group of a smaller id; rows without an id stay."""
    groups = similar_groups(docs, shingle, percent, id_col, text_col)
    return docs.join(groups.where(F.col("component_id") < F.col(id_col)).select(id_col), id_col, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 per cent of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
