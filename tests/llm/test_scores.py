"""Scores, rules and searches on small invented rows: brute force where a result is exact, held-out accuracy where it is learned."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newslens.llm import chat_format, language_id, quality_classifier, quality_rules, toxicity, url_filter
from newslens.llm.decontamination import aligned, benchmark_matches, without_benchmark
from newslens.llm.source_mix import mix_shares, mixed_texts
from newslens.llm.words import WORD

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = [None, "", " \n\t", "x", "?!", "12 34", "word " * 3000]
RNG = random.Random(7)


def prose(n: int, letters: str = "etaoinshr", rng: random.Random = RNG) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Ordinary, junk and toxic invented documents in two made-up languages, with labels."""
    rows, labels = [], []
    for i in range(600):
        junk, toxic, de = i % 4 == 0, i % 5 == 1, i % 3 == 0
        text = prose(RNG.randint(30, 90), "enirstüchg" if de else "etaoinshwy")
        if junk:
            text = text.replace(" ", "### ")
        if toxic:  # a made-up insult
            words = text.split(" ")
            text = " ".join([*words[:9], "vilegrub", *words[9:14], "Vilegrub!", *words[14:]])
        rows.append((i, text, "de" if de else "en", f"s{i % 7}", "own column"))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*labels, (None, 1, 1), (1000, None, None)], "doc_id long, quality int, toxic int")


def right(scores, labels, label) -> float:
    """Share of held-out documents whose prediction is the label."""
    rows = scores.where("held_out").join(labels.where(f"{label} is not null"), "doc_id").select("predicted", label).collect()
    assert len(rows) > 80
    return sum(a == b for a, b in rows) / len(rows)


def test_quality(corpus):
    docs, labels = corpus
    model = quality_classifier.train(docs, labels)
    scores = quality_classifier.quality_scores(docs, model)
    assert scores.count() == docs.count() and scores.where("score between 0 and 1").count() == docs.count()
    assert right(scores, labels, "quality") > 0.95
    kept = quality_classifier.keep_good(docs, model)
    assert kept.schema == docs.schema and kept.count() == scores.where("predicted = 1").count()


def test_toxicity(corpus):
    docs, labels = corpus
    scores = toxicity.toxicity_scores(docs, toxicity.train(docs, labels))
    assert scores.where("score between 0 and 1").count() == docs.count()
    assert right(scores, labels, "toxic") > 0.95


def test_languages(corpus):
    docs, _ = corpus
    found = {r.doc_id: r for r in language_id.languages(docs, language_id.train(docs)).collect()}
    true = {r.doc_id: r.lang for r in docs.collect()}
    held = [i for i, r in found.items() if r.held_out and i < 1000]
    assert sum(found[i].lang_pred == true[i] for i in held) > 0.95 * len(held)
    assert [found[1000 + i].lang_pred == "und" for i, _ in enumerate(ODD)] == [not re.search("[a-z]", t or "") for t in ODD]


def test_nothing_to_learn_from(spark, corpus):
    docs, labels = corpus
    none, no_labels = docs.limit(0), labels.limit(0)
    assert quality_classifier.quality_scores(docs, quality_classifier.train(docs, no_labels)).where("predicted = 0").count() == 0
    assert toxicity.toxicity_scores(docs, toxicity.train(docs, no_labels)).where("predicted = 1").count() == 0
    assert language_id.languages(docs, language_id.train(none)).where("lang_pred <> 'und'").count() == 0
    assert quality_rules.learn_rules(quality_rules.document_counts(docs), no_labels) == []
    assert quality_rules.document_counts(none).count() == mix_shares(none).count() == mixed_texts(none).count() == 0


def test_rules(corpus):
    docs, labels = corpus
    counts = quality_rules.document_counts(docs)
    rules = quality_rules.learn_rules(counts, labels)
    assert "symbols_per_word >" in str(rules[0][0])
    rows = counts.select("*", *quality_rules._features()).withColumn("good", quality_rules.verdict(rules)).join(labels.where("quality is not null"), "doc_id")
    assert rows.where("good <> (quality = 1)").count() < 0.05 * rows.count()


def test_counts_match_brute_force(spark):
    texts = [*ODD, "a b c d e\na b c d e\n\na b c d e f", "q r s t u v q r s t u", "é# $ é |x|\r\n é# $ é |x|", *(prose(40, "ab") for _ in range(20))]
    got = {r[0]: tuple(r[1:6]) for r in quality_rules.document_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        runs = Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))
        again = {k for at in range(len(words) - 4) if runs[tuple(words[at : at + 5])] > 1 for k in range(at, at + 5)}
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-3, 3), max_size=14))
def test_segments_are_maximal(scores):
    total = np.r_[0, np.cumsum(scores)] if scores else np.zeros(1)
    up = [i for i, x in enumerate(scores) if x > 0]
    got = [(up[a], up[b]) for a, b in toxicity.segments(total[up], total[np.array(up, int) + 1])]

    def search(low: int, high: int) -> list[tuple[int, int]]:
        """The best stretch, and those left and right of it."""
        options = [(total[b + 1] - total[a], a - b, -a, a, b) for a in range(low, high) for b in range(a, high)]
        if not options or (best := max(options))[0] <= 0:
            return []
        return search(low, best[3]) + [best[3:]] + search(best[4] + 1, high)

    value = lambda spans: sorted(total[b + 1] - total[a] for a, b in spans)
    assert value(got) == value(search(0, len(scores)))


def test_many_segments_take_linear_time():
    total = np.r_[0, np.cumsum(np.tile([1.0, -1.5], 300_000))]
    begun = time.process_time()
    assert len(toxicity.segments(total[:-1:2], total[1::2])) == 300_000
    assert time.process_time() - begun < 10  # hours if each segment looked at all earlier ones


def distance(a: bytes, b: bytes) -> int:
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("ab", min_size=1, max_size=12), st.text("ab", max_size=16), st.integers(0, 4))
def test_alignment(item, region, edits):
    want, got = distance(item.encode(), region.encode()), aligned(item.encode(), region.encode(), edits)
    # diagonals reach as far as `edits` from either end of the region
    assert got >= want
    if abs(len(region) - len(item)) <= edits and want <= edits and distance(item.encode(), region.encode()[: len(item) + edits]) == want:
        assert got == want


def test_benchmark(spark, monkeypatch):
    items = [prose(25) for _ in range(6)]
    texts = [f"{prose(30)}\n{items[0].upper()}  {prose(5)}", items[1].replace(" ", "\n", 3), prose(40) + " " + items[2][:70] + "xy" + items[2][72:], items[3][: len(items[3]) // 2], *ODD, prose(300)]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "tiny")], "item_id long, text string")
    for size, runs in ((1 << 20, 1 << 20), (1 << 20, 40), (300, 7)):
        monkeypatch.setattr("newslens.llm.decontamination.BLOCK_BYTES", size)
        monkeypatch.setattr("newslens.llm.decontamination.SHARED_RUNS", runs)
        assert sorted((r.doc_id, r.item_id, r.edits > 0) for r in benchmark_matches(docs, benchmark).collect()) == [(0, 0, False), (1, 1, False), (2, 2, True)]
        clean = without_benchmark(docs, benchmark)
        assert clean.schema == docs.schema and {r.doc_id for r in clean.collect()} == set(range(3, len(texts)))
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_mix(corpus):
    docs, _ = corpus
    shares = mix_shares(docs, block=16).collect()
    assert len(shares) == docs.count() and all(r.taken <= 3 * r.size for r in shares)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in shares:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) < 1 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r.size for r in shares)) < 1
    texts = mixed_texts(docs, block=16).collect()
    per_doc = Counter()
    for r in texts:
        assert r.score in ("own column", None)
        per_doc[r.doc_id] += len(re.findall(WORD, r.text))
    assert per_doc == Counter({r.doc_id: r.taken for r in shares if r.taken})
    assert sorted(map(str, texts)) == sorted(map(str, mixed_texts(docs.repartition(7), block=16).collect()))


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    labelled = [(f"http://{w}{n}.example.org/{n}", int(w == "casino-bets")) for n in range(30) for w in ("casino-bets", "city-library")]
    weights = url_filter.train(spark.createDataFrame(labelled, "url string, blocked int"))
    urls = {
        "HTTP://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://b.net/EN/": ("b.net", "/EN/", "net/", "block"),
        "http://city-library.net": ("city-library.net", "", None, "allow"),
        "http://subnet/": ("subnet", "/", None, "allow"),
        "https://casino-bets77.example.org/9#x://y/": ("casino-bets77.example.org", "/9", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, weights).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_chats(spark):
    # made-up transcripts in two styles
    def transcript(n: int) -> tuple[str, list[int]]:
        marks = ("User: ", "Assistant: ") if n % 2 else ("[Ann] ", "[Bob] ")
        lines, states = [], []
        for turn in range(4):
            lines += [marks[turn % 2] + prose(5), prose(4)]
            states += [2 + 2 * (turn % 2), 3 + 2 * (turn % 2)]
        return "\n".join(lines), states

    known = spark.createDataFrame([transcript(n) for n in range(40)], "text string, states array<int>")
    model = chat_format.train(known)
    texts = [transcript(100)[0], transcript(101)[0], None, " \n"]
    got = {r.conv_id: r for r in chat_format.format_chats(spark.createDataFrame(list(enumerate(texts)), "conv_id long, text string"), model).collect()}
    assert [[t.role for t in got[i].turns] for i in range(4)] == [["user", "assistant"] * 2] * 2 + [[], []]
    assert got[0].chat.startswith("<|user|>\n" + texts[0].split("\n")[0].removeprefix("[Ann] ")) and got[2].chat == ""
