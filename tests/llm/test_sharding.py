"""Shards of near equal size that keep equal texts together."""

from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
import pytest

from newslens.llm.sharding import cut, even_cuts, shard_slots, smallest_capacity, with_shard, write_shards


def best_of_all_cuts(sizes: list[int], shards: int) -> int:
    @cache
    def best(at: int, left: int) -> int:
        if left == 1:
            return sum(sizes[at:])
        return min(max(sum(sizes[at:to]), best(to, left - 1)) for to in range(at, len(sizes) + 1))

    return best(0, shards)


@pytest.mark.parametrize("seed", range(8))
def test_capacity_matches_all_cuts(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 3, 16, 40]) for _ in range(rng.randint(1, 14))]
    for shards in (1, 2, 3, 5, 20):
        least = best_of_all_cuts(sizes, shards)
        assert smallest_capacity(np.array(sizes), shards) == least
        starts = even_cuts(np.array(sizes), shards)
        assert len(starts) == shards and starts == sorted(starts)
        assert max(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)])) == least


def test_a_huge_group_leaves_no_shard_empty():
    sizes = np.array([5] * 300 + [4000] + [5] * 300)
    shard = cut(sizes, 10)
    filled = np.bincount(shard, weights=sizes, minlength=10)
    assert filled[9] == 4000 and filled[:9].min() >= 330 and filled[:9].max() <= 335


def test_documents_keep_their_copies(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", "ü" * 30, *(f"{i} " * rng.randint(1, 60) for i in range(400))]
    texts += ["the same text"] * 300
    rows = [(i, text, "x", 5) for i, text in enumerate(texts)] + [(7, texts[7], "x", 5), (None, "no id", "x", 5), (None, "no id", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, bucket int").repartition(5)
    found = shard_slots(docs, 4).collect()
    assert len(found) == len(rows)
    wanted = sorted((i or -1, 16 + len((t or "").encode()), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == wanted
    by_shard = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    homes = {}
    for r in found:
        assert homes.setdefault(r.text_crc32, r.shard) == r.shard
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes)

    placed = with_shard(docs, 4, name="home")
    assert placed.columns == ["doc_id", "text", "shard", "bucket", "home"]
    write_shards(docs, f"{tmp_path}/out", 4)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted((r.doc_id or -1, r.shard) for r in back.collect()) == sorted((r.doc_id or -1, r.shard) for r in found)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shard_slots(none, 40).count() == with_shard(none, 40).count() == 0
