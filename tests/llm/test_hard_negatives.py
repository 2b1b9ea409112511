"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from newslens.llm.hard_negatives import bounds, hard_negatives, hilbert_places

SCHEMA = "vec_id long, embedding array<float>, label int, place string"


def scored_pairs(rows: list[tuple], every: int) -> list[tuple]:
    rows = sorted({r[0]: r for r in rows}.values())
    width = max(len(r[1]) for r in rows)
    v = np.array([[*np.floor(256 * np.array(r[1], np.float32).astype(float)), *[0] * (width - len(r[1]))] for r in rows]).astype(int)
    ids, labels, found = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), []
    for a in np.flatnonzero(ids % every == 0):
        score = v @ v[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("clusters", [None, 6])
def test_matches_all_pairs(spark, monkeypatch, clusters):
    monkeypatch.setattr("newslens.llm.hard_negatives.BLOCK", 32)
    monkeypatch.setattr("newslens.llm.hard_negatives.BUNDLE", 16)
    rng = np.random.default_rng(2)
    v = rng.normal(size=(600, 12))
    if clusters:  # tight groups, so that blocks can be left out
        v = rng.normal(size=(clusters, 12))[rng.integers(0, clusters, 600)] + v / 20
    v[100:180] = v[100]  # one very common vector: many ties
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = [(int(i), x.tolist(), int(rng.integers(0, 4)), "clash") for i, x in zip(rng.permutation(600), v)]
    rows += [rows[5], rows[5], (600, [0.5, 0.25], 1, None), (700, [], 2, None)]
    odd = [(None, [1.0] * 12, 1, ""), (800, None, 1, ""), (900, [1.0, None], 1, ""), (1000, [float("nan")], 1, ""), (1100, [float("inf")], 1, ""), (1200, [1.0] * 12, None, "")]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA).repartition(6), anchors_every=20)
    assert sorted(map(tuple, got.collect())) == scored_pairs(rows, 20)


def test_small_tables(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = [(0, [1.0, 0.0], 1, ""), (1, [0.5, 0.0], 2, "")]
    assert hard_negatives(spark.createDataFrame(alone, SCHEMA)).count() == 0  # no positive
    some = [*alone, (2, [1.0, 1.0], 1, ""), (3, [0.9, 0.0], 3, "")]
    assert [tuple(r)[1:4] for r in hard_negatives(spark.createDataFrame(some, SCHEMA)).orderBy("rank").collect()] == [(2, 1, 3), (2, 2, 1)]


def test_curve_visits_neighbours_once():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hilbert_places(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_product():
    rng = np.random.default_rng(1)
    block, anchors = rng.normal(size=(50, 6)), rng.normal(size=(20, 6))
    least, most = bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (least <= scores + 1e-9).all() and (scores <= most + 1e-9).all()
