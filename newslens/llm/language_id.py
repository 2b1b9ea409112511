"""Language of documents: first the family, then the language within it.

Both steps vote among one-versus-one linear support vector machines over hashed
character n-grams: the first among language families, the second among the
languages of the winning family, which share much of their spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.blocks import pieces
from newslens.llm.ngrams import ngram_rows
from newslens.llm.samples import held_out

#: Labelled documents per language, about, that the machines are fitted on.
PER_LANGUAGE = 250
SIZES, BITS = (2, 3, 4), 12

#: Languages by family (ISO 639-1). Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tk tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def svm(x: np.ndarray, y: np.ndarray, rounds: int = 200, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss for labels -1 and 1; both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    x, y, share = (v.astype(np.float32) for v in (x, y, share))
    w, speed = np.zeros((2, x.shape[1]), np.float32)
    for _ in range(rounds):
        short = np.maximum(0, 1 - y * (x @ w))
        speed = 0.9 * speed + x.T @ (share * short * y) - ridge * w
        w = w + speed
    return w


@dataclass
class Vote:
    """One-versus-one machines among some labels."""

    labels: list[str]
    weights: np.ndarray  # pair, bucket

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Vote:
        names = sorted(set(labels))
        weights = [svm(x[both := (labels == a) | (labels == b)], np.where(labels[both] == a, 1.0, -1.0)) for a, b in combinations(names, 2)]
        return cls(names, np.array(weights).reshape(-1, x.shape[1]))

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's number for each row and how sure it is, 0 to 1: its closest contest."""
        support = np.full((len(x), len(self.labels)), 1.0)
        votes = np.zeros_like(support)
        for (a, b), margin in zip(combinations(range(len(self.labels)), 2), self.weights @ x.T):
            sure = 1 / (1 + np.exp(-3 * margin))
            votes[:, a] += sure
            votes[:, b] += 1 - sure
            support[:, a], support[:, b] = np.minimum(support[:, a], sure), np.minimum(support[:, b], 1 - sure)
        best = votes.argmax(1)
        return best, support[np.arange(len(x)), best]


@dataclass
class Languages:
    """The vote among families, and one within each."""

    families: Vote
    within: dict[str, Vote]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> Languages:
        family = np.array([_FAMILY.get(x, x) for x in languages], object)
        return cls(Vote.fit(x, family), {f: Vote.fit(x[family == f], languages[family == f]) for f in set(family)})

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` with score 0 without letters or anything learned."""
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        if self.families.labels:
            at = 0
            for x in ngram_rows(texts, SIZES, BITS):
                family, sure = self.families(x)
                for f in np.unique(family):
                    rows = np.flatnonzero(family == f)
                    vote = self.within[self.families.labels[f]]
                    own, more = vote(x[rows])
                    names[at + rows] = np.array(vote.labels, object)[own]
                    scores[at + rows] = sure[rows] * more
                at += len(x)
        blank = ~pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        names[blank], scores[blank] = "und", 0
        return names.tolist(), scores


def train(docs: DataFrame, per_language: int = PER_LANGUAGE, id_col: str = "doc_id") -> Languages:
    """Machines fitted on documents with a known language that aren't held out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col, 4, 2)).select(id_col, "lang", "text")
    counts = known.groupBy("lang").count().collect()  # a row for each language
    # Hashes run from -2**63 to 2**63 - 1; a language's documents below its limit are drawn.
    limits = {lang: min((1 << 63) - 1, int(per_language / n * (1 << 64)) - (1 << 63)) for lang, n in counts}
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if counts else F.create_map(F.lit(""), F.lit(0))
    chosen = known.where(F.xxhash64(id_col) < limit[F.col("lang")]).select("lang", "text")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [row.astype(np.float16).tobytes() for x in ngram_rows(batch.column(1), SIZES, BITS) for row in x]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "x"])

    table = chosen.mapInArrow(measured, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float16).reshape(-1, 1 << BITS).astype(np.float32)
    return Languages.fit(x, np.array(table["lang"].to_pylist(), object))


def languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``held_out``, ``lang_pred`` and ``score``; ``und`` where a text is null or has no letter."""

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2):
            names, scores = model.predict(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores)], names=[id_col, "held_out", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.coalesce(held_out(id_col, 4, 2), F.lit(False)).alias("held_out"), text_col)
    return texts.mapInArrow(predicted, f"`{id_col}` long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those whose language is known."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return languages(docs, train(docs))
