"""The whole way from raw documents to a mixed corpus, on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, _part int, part string, _words string, words int, slot string"
LABELS = "doc_id long, quality int, toxic int"


def tables(spark, folder: str, documents: list[tuple], labels: list[tuple], items: list[tuple]) -> None:
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    junk = lambda: " ".join(rng.choice(["#$%", "CLICK", "$$$", "&|&"]) for _ in range(60))
    good = [prose(rng.randint(60, 120)) for _ in range(120)] + [prose(60_000)]
    item, passage = prose(30), prose(60)
    good[10] = f"{good[3]} {word()}"  # a near copy
    good[11] = f"{prose(40)} {item} {prose(40)}"
    good[20], good[21] = f"{prose(70)} {passage} {prose(20)}", f"{prose(70)} {passage} {prose(20)}"
    texts = [*good, *(junk() for _ in range(60)), None, ""]
    clash = (1, "own part", "own words", 2, "own slot")
    documents = [(i, text, "en", rng.choice(["web", "web", "books", None]), *clash) for i, text in enumerate(texts)]
    labels = [(i, int(i < len(good)), 0) for i in range(len(good) + 60)]
    tables(spark, str(tmp_path), documents, labels, [(1, item), (2, None)])

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    rows = mixed.collect()
    kept = {r.doc_id for r in rows}
    assert kept <= set(range(len(good))) - {10, 11} and len(kept) > 0.8 * len(good)
    assert {tuple(r[c] for c in ("_part", "part", "_words", "words")) for r in rows} == {clash[:4]}
    assert not any(passage in r.text for r in rows if r.doc_id == 21)


def test_empty_tables(spark, tmp_path):
    tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
