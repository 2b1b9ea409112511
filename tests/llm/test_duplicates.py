"""Repeated passages and near-duplicate groups against brute force on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newslens.llm.components import components
from newslens.llm.similarity_join import _sharing, _with_representatives, keep_first_of_groups, similar_groups
from newslens.llm.substring_dedup import ANCHOR, _packed_runs, _sliding_min, remove_repeats, repeat_digests
from newslens.llm.words import WORD, Words, window_hashes

SCHEMA = "doc_id long, text string, part int, n_words string"


def corpus(seed: int) -> list[tuple]:
    """Random texts, copies, near copies and shared passages, with odd rows between them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two  Words"]
    for _ in range(30):
        own = [word() for _ in range(rng.choice([4, 25, 90, 300]))]
        texts.append(rng.choice([" ", "\n", " \x0b "]).join(own))
        if rng.random() < 0.6:
            texts += [" ".join(own)] * rng.randint(1, 3)
        for _ in range(rng.randint(0, 4)):
            near = list(own)
            for _ in range(rng.randint(1, 1 + len(own) // 60)):
                near[rng.randrange(len(near))] = word()
            texts.append(" ".join(near))
        if rng.random() < 0.4:
            texts.append(" ".join(own[:20] + passage + own[20:] + passage))
    rng.shuffle(texts)
    return [(3 * i, text, 7, "other column") for i, text in enumerate(texts)]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def kept_words(rows: list[tuple], window: int) -> dict[int, list[str]]:
    seen, out = set(), {}
    for i, text, *_ in sorted(rows):
        words, gone = words_of(text), set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            gone |= set(range(at, at + window)) if run in seen else set()
            seen.add(run)
        out[i] = [w for at, w in enumerate(words) if at not in gone]
    return out


def groups(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text, *_ in rows:
        words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} - {()}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), g) for i, g in group.items()}


@pytest.mark.parametrize(("seed", "window"), [(1, 20), (2, 6)])
def test_repeats_match_brute_force(spark, seed, window):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = kept_words(rows, window)
    got = {r[0]: tuple(r[1:]) for r in repeat_digests(docs, window).collect()}
    texts = {r[0]: r[1] for r in rows}
    assert got == {
        i: (len(words_of(texts[i])), len(words_of(texts[i])) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()) for i, kept in want.items()
    }
    cut = remove_repeats(docs, window)
    assert cut.schema == docs.schema
    left = {r.doc_id: r for r in cut.collect()}
    assert {i: words_of(r.text) for i, r in left.items()} == want
    assert all(r.part == 7 and r.n_words == "other column" for r in left.values())
    assert all(left[i].text == texts[i] for i, kept in want.items() if kept == words_of(texts[i]))


def test_repeats_of_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(none).count() == repeat_digests(none).count() == 0
    text = " ".join(map(str, range(30)))
    odd = spark.createDataFrame([(None, text, 1, None), (None, text, 1, None), (5, text, None, "x"), (5, text, None, "x")], SCHEMA)
    assert [r.text for r in remove_repeats(odd).where("doc_id is null").collect()] == [text, text]
    assert remove_repeats(odd).count() == 4


def test_passages_with_half_equal_hashes_stay(spark):
    """Texts that share an anchor and the lower half of their hash, but not their words, are no repeats."""
    texts = [f"{' '.join(f'p{i}' for i in range(14))} x{n} a b c d e" for n in range(400_000)]
    hashes = Words.of(pa.array(texts)).hashes()
    runs = window_hashes(hashes, 20)[::20] & np.uint64(0xFFFFFFFF)
    anchors = _sliding_min(window_hashes(hashes, ANCHOR), 20 - ANCHOR + 1)[::20]
    order = np.lexsort((anchors, runs))
    same = np.flatnonzero((runs[order[1:]] == runs[order[:-1]]) & (anchors[order[1:]] == anchors[order[:-1]]))
    pair = [texts[order[same[0] + i]] for i in (0, 1)]
    docs = spark.createDataFrame([(i, text, 0, None) for i, text in enumerate(pair)], SCHEMA)
    docs = docs.where("doc_id = 0").union(docs.where("doc_id = 1"))  # never in one batch
    assert [r.n_removed for r in repeat_digests(docs).collect()] == [0, 0]


def test_runs_around_a_common_passage_spread(spark, monkeypatch):
    monkeypatch.setattr("newslens.llm.substring_dedup.CROWD", 200)
    monkeypatch.setattr("newslens.llm.substring_dedup.text_parts", lambda *_: 7)
    passage = [f"p{i}" for i in range(19)]
    rows = [(i, " ".join([f"a{i}-{n}" for n in range(12)] + passage + [f"b{i % 150}-{n}" for n in range(12)]), 0, None) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    sizes = [r.size for r in _packed_runs(docs.select("doc_id", "text"), 20, 7).groupBy("part").agg(F.sum(F.octet_length("hashes")).alias("size")).collect()]
    assert max(sizes) < 2 * sum(sizes) / 7
    assert {r.doc_id: words_of(r.text) for r in remove_repeats(docs).collect()} == kept_words(rows, 20)


@pytest.mark.parametrize(("seed", "size", "percent"), [(1, 3, 90), (3, 5, 80), (4, 1, 60)])
def test_groups_match_brute_force(spark, seed, size, percent):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = groups(rows, size, percent)
    assert {r[0]: (r[1], r[2]) for r in similar_groups(docs, size, percent).collect()} == want
    kept = keep_first_of_groups(docs, size, percent)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, g) in want.items() if i == g)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (1, 60)])
def test_groups_larger_than_a_block(spark, monkeypatch, size, percent):
    monkeypatch.setattr("newslens.llm.similarity_join.BLOCK", 7)
    monkeypatch.setattr("newslens.llm.similarity_join.WIDE", 2)
    rows = corpus(5)
    assert {r[0]: (r[1], r[2]) for r in similar_groups(spark.createDataFrame(rows, SCHEMA), size, percent).collect()} == groups(rows, size, percent)


def test_texts_to_compare_grow_with_the_family(spark):
    family = spark.range(100_000).select("id", F.lit(0).cast("long").alias("component"), F.lit(100).alias("bytes"))
    assert _with_representatives(family).count() < 2.5 * 100_000


def test_groups_of_odd_tables(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d", 1, None), (4, "a b c d", 1, None), (4, "a b c d", 1, None)], SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_groups(odd).collect()) == [(0, 0), (4, 4), (4, 4)]


def test_corpus_drops_near_copies_of_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    near, other = (words[:-n] + [f"{n}-{i}" for i in range(n)] for n in (10, 13))  # 90 of 110 and 87 of 113 shingles in common
    docs = spark.createDataFrame([(i, " ".join(x), 0, None) for i, x in enumerate([words, near, other])], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200), (5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 200: 100, 300: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_passages_alone_are_not_compared(spark):
    # Texts made up for the test: all quote one passage, and only the last two are near copies.
    quoted = [f"q{i}" for i in range(40)]
    texts = [" ".join(quoted + [f"w{doc}x{i}" for i in range(60)]) for doc in range(30)]
    docs = spark.createDataFrame([*enumerate(texts), (30, texts[29] + " end")], "id long, text string")
    sets = spark.createDataFrame([(i, 98 + i // 30) for i in range(31)], "id long, n long")
    assert sorted(r.id for r in _sharing(docs, sets, 3, 80).collect()) == [29, 30]
