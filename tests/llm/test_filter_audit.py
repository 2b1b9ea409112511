"""Removals of five filters in all orders, against running each order document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from newslens.llm.filter_audit import failure_counts, removals_by_order

DOCS = "doc_id long, text string, source string, part string, fails int"
LABELS = "doc_id long, quality int, toxic int"


def run_every_order(docs: list[tuple], labels: list[tuple]) -> dict[tuple, list[int]]:
    least, good, toxic = {}, Counter(), Counter()
    for i, text, *_ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, quality, bad in labels:
        good[i] |= i is not None and quality == 1
        toxic[i] |= i is not None and bad == 1
    found, shares = {}, Counter()
    for order in permutations(range(5)):
        name = "".join("ABCDE"[f] for f in order)
        for i, text, source, *_ in docs:
            text, part = text or "", source or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            fails = [
                len(words) < 200,
                100 * len(set(words)) < 50 * len(words),
                100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                bool(re.search(r"[#$%&*|]", text)),
                i is not None and i > least[text],
            ]
            gone = False
            for step, f in enumerate(order, 1):
                row = found.setdefault((part, name, step), [0] * 6)
                if fails[f]:
                    row[3] += sum(fails) == 1
                    if gone:
                        row[2] += 1
                    else:
                        row[1], row[4], row[5] = row[1] + 1, row[4] + good[i], row[5] + toxic[i]
                        shares[part, f] += 1
                        gone = True
                row[0] += not gone
    return {key: [*row, shares[key[0], "ABCDE".index(key[1][key[2] - 1])]] for key, row in found.items()}


def test_matches_running_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "Short TEXT", "one two # three"]
    for _ in range(40):
        words = [rng.choice(["a", "of", "the", "Big", "NEWS", "x%", *(f"w{i}" for i in range(rng.choice([3, 200])))]) for _ in range(rng.choice([5, 199, 200, 260]))]
        texts += [" ".join(words)] * rng.choice([1, 1, 2, 5])
    rng.shuffle(texts)
    docs = [(i, text, rng.choice([None, "", "web", "web", "books"]), "clash", 1) for i, text in enumerate(texts)]
    docs += [docs[3], docs[3], (None, docs[3][1], "web", "clash", 1), (None, "only without an id", "web", "clash", 1)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)] + [(4, 1, 1), (None, 1, 1), (10_000, 1, 1)]
    counts = failure_counts(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(labels, LABELS))
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in removals_by_order(counts, "ABCDE").collect()}
    assert got == run_every_order(docs, labels)


def test_no_documents(spark):
    counts = failure_counts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert removals_by_order(counts, "ABCDE").count() == 0
