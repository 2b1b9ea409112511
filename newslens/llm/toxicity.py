"""Toxic passages of documents, found as maximum-scoring segments of words.

Tokens are words and the stems of longer words. They get the log-odds of standing in a toxic rather than an ordinary labelled
document, smoothed by a Dirichlet prior that expects a word
in both alike. Only tokens whose log-odds are significant keep them; a word without
costs a little, so that a passage ends where toxic words stop. One pass over a
document finds all its maximal segments. How unlikely their scores are in an
ordinary text of the same length follows from the extreme-value distribution
of segment scores, and that gives the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.blocks import pieces
from newslens.llm.samples import held_out, labelled_sample
from newslens.llm.words import Words, mix

#: Most labelled documents that the word scores are learned from.
TRAINING_ROWS = 20_000
#: Weight of the prior of each word, in documents; it expects the word in both classes alike.
PRIOR = 5.0
#: Standard errors that a word's log-odds must exceed.
SIGNIFICANT = 4.0
#: Least size of the log-odds of a word that keeps them.
LEAST_ODDS = 1.0
#: What a word without a score costs a passage.
GAP = 0.05
#: Segments expected by chance at which a document is as likely toxic as not.
EVEN = 0.005

#: Bytes of a stem.
STEM = 7

_STRIP = np.zeros(256, bool)
_STRIP[list(b".,;:!?\"'()[]*#$%&")] = True


def tokens(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, their hashes in lower case without punctuation around them, and those of their stems (0: the word isn't longer)."""
    words = Words.of(pc.ascii_lower(texts.cast(pa.large_string())))
    starts, ends = words.starts.copy(), words.ends.copy()
    for edge, offset, step in ((ends, -1, -1), (starts, 0, 1)):
        more = np.arange(len(starts))
        while (more := more[_STRIP[words.data[edge[more] + offset]] & (ends[more] > starts[more] + 1)]).size:
            edge[more] += step
    long = np.flatnonzero(ends - starts > STEM)
    stems = np.zeros(len(starts), np.uint64)
    stems[long] = mix(Words(words.data, words.rows, starts[long], starts[long] + STEM, words.first).hashes())
    return words, Words(words.data, words.rows, starts, ends, words.first).hashes(), stems


def segments(before: np.ndarray, after: np.ndarray) -> list[tuple[int, int]]:
    """All maximal scoring segments as ranges of the positive words, by one pass.

    ``before`` and ``after`` are the running totals of all words' scores around
    each positive word. A segment is maximal if no part of it and no longer
    segment around it scores more.
    """
    # Start, end and totals of each segment, and the nearest earlier one with a smaller total before it. Following
    # these links skips segments that can't be joined, so the time grows with the words and not with their square.
    found: list[tuple[int, int, float, float, int]] = []
    for at, (low, high) in enumerate(zip(before.tolist(), after.tolist())):
        start, j = at, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, _, low, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append((start, at, low, high, j))
    return [(a, b) for a, b, *_ in found]


@dataclass
class WordScores:
    """Scores of significant words by hash, and the extreme-value distribution of segment scores in ordinary texts."""

    words: np.ndarray
    scores: np.ndarray
    decay: float = 1.0  # lambda: how fast large scores become rare
    density: float = 1.0  # K: segments that may start, per word

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """Row, its number of words, first and last word, and score of every maximal segment."""
        words, *hashes = tokens(texts)
        if not len(self.words) or not len(words.starts):
            return
        seen = np.zeros(1 << 16, bool)
        seen[self.words >> np.uint64(48)] = True
        maybe = np.flatnonzero(seen[hashes[0] >> np.uint64(48)] | seen[hashes[1] >> np.uint64(48)])
        gain = np.zeros(len(maybe))
        for own in hashes:  # of a word and its stem, what says more
            place = np.minimum(np.searchsorted(self.words, own[maybe]), len(self.words) - 1)
            score = np.where(self.words[place] == own[maybe], self.scores[place], 0)
            gain = np.where(np.abs(score) > np.abs(gain), score, gain)
        maybe, gain = maybe[gain != 0], gain[gain != 0] + GAP
        total, row = np.cumsum(gain), np.searchsorted(words.first, maybe, "right") - 1
        before, after = total - gain - GAP * maybe, total - GAP * (maybe + 1)
        up = gain > GAP
        maybe, row, before, after = maybe[up], row[up], before[up], after[up]
        rows, first = np.unique(row, return_index=True)
        for i, low, high in zip(rows, first, [*first[1:], len(row)]):
            begin = words.first[i]
            for a, b in segments(before[low:high], after[low:high]):
                yield int(i), int(words.first[i + 1] - begin), int(maybe[low + a] - begin), int(maybe[low + b] - begin), float(after[low + b] - before[low + a])

    def unlikely(self, words: int, score: float) -> float:
        """Minus the logarithm of how many segments of this score chance makes in an ordinary text."""
        return self.decay * score - math.log(self.density * words)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Per text 0 to 1, from all its passages that chance doesn't explain."""
        evidence = np.zeros(len(texts))
        for row, n, _, _, score in self.passages(texts):
            evidence[row] += max(0.0, self.unlikely(n, score))
        return 1 / (1 + np.exp(-(evidence + math.log(EVEN))))


def _decay(share: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of sum(share * exp(root * score)) = 1 over the words of ordinary texts."""
    rest, low, high = 1 - share.sum(), 1e-6, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        total = rest * math.exp(-middle * GAP) + float(np.sum(share * np.exp(np.minimum(middle * scores, 700))))
        low, high = (low, middle) if total > 1 else (middle, high)
    return low


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id") -> WordScores:
    """Word scores from the ``toxic`` labels of documents that aren't held out; without toxic ones no word scores."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, *hashes = tokens(batch.column(1))
            row = words.row_of_word()
            opening = np.zeros(len(row), np.uint64)
            for step in range(3):
                opening = mix(opening + hashes[0][np.minimum(words.first[row] + step, words.first[row + 1] - 1)])
            label = batch.column(2).to_numpy()[row]
            for own in hashes:
                once = np.unique(mix(own) + row.astype(np.uint64), return_index=True)[1]
                once = once[own[once] != 0]
                yield pa.RecordBatch.from_arrays([pa.array(x[once]) for x in (own.view(np.int64), opening.view(np.int64), label)], names=["word", "opening", "label"])

    sample = labelled_sample(docs, labels, "toxic", held_out(id_col, 5, 0), rows, id_col)
    # A word counts once for each way that its documents open, so that copies of a document add next to nothing.
    pairs = sample.select("id", "text", "label").mapInArrow(counted, "word long, opening long, label int").distinct()
    counts = pairs.groupBy("word").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("o"))
    totals = counts.agg(F.sum("t"), F.sum("o")).first()
    n_toxic, n_other = (float(x or 0) for x in totals)
    if not n_toxic or not n_other:
        return WordScores(np.zeros(0, np.uint64), np.zeros(0))
    toxic = n_toxic / (n_toxic + n_other)
    a, b = F.col("t") + PRIOR * toxic, F.col("o") + PRIOR * (1 - toxic)
    odds = F.log(a / b) - math.log(n_toxic / n_other)
    found = counts.select("word", odds.alias("odds"), F.sqrt(1 / a + 1 / b).alias("error"), (b / n_other).alias("share"))
    found = found.where(F.abs("odds") > F.greatest(F.lit(LEAST_ODDS), SIGNIFICANT * F.col("error"))).toPandas()  # words with much evidence, of a bounded sample
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    share, scores = found["share"].to_numpy(float)[order], found["odds"].to_numpy(float)[order]
    model = WordScores(words[order], scores, _decay(share, scores))
    length = sample.where("label = 0").select(F.avg(F.size(F.split("text", r"\s+")))).first()[0]
    model.density = 1 / max(1.0, length or 1.0)
    return model


def toxicity_scores(docs: DataFrame, model: WordScores, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``held_out``, ``score`` and ``predicted``; null and empty texts score lowest."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(model.score(batch.column(2)))], names=[id_col, "held_out", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.coalesce(held_out(id_col, 5, 0), F.lit(False)).alias("held_out"), text_col)
    scores = texts.mapInArrow(scored, f"`{id_col}` long, held_out boolean, score double")
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return toxicity_scores(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
