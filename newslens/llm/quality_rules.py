"""Readable rules that tell good documents from bad ones, learned from labels.

Every document gets a few counts. Rules are conjunctions of thresholds on
ratios of them, such as ``symbols_per_word > 0.31 and upper_share > 0.2``. They
are learned by sequential covering: a rule grows by the condition that gains
most on two thirds of the labelled documents, is pruned on the rest, and the
documents it covers are set aside before the next one is sought. The result is
an ordered Spark conditional expression. Everything runs as Spark SQL; each
step brings only counts per feature and bin to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.columns import count_of, words
from newslens.llm.components import cut_lineage
from newslens.llm.samples import held_out

#: Length of the windows of words whose repetition is counted.
WINDOW = 5
BINS, MOST_RULES, MOST_CONDITIONS = 32, 8, 3
#: Share of bad documents that a rule must reach on the pruning part.
LEAST_PRECISION = 0.9

#: What rules look at, as SQL over the counts.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "double(n_dup_lines)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "double(n_words)",
}


def _features() -> list[Column]:
    return [F.expr(x).alias(name) for name, x in FEATURES.items()]


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``n_upper``.

    ``n_repeat_words`` counts the words in windows of five that the text has
    twice or more, the first one included. All counts of a null text are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(F.col(id_col).cast("long").alias(id_col), text.alias("_text"), words(text).alias("_words"), lines.alias("_lines"))
    counts = counts.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count_of("#*$%&|<>", F.col("_text")).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        count_of("A-Z", F.col("_text")).alias("n_upper"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_one"),
    )

    def follow(left: str, right: str, step: int) -> Column:
        """Hashes of runs of words, each made from a run and the one ``step`` words on."""
        after = F.slice(right, step + 1, F.greatest(F.size(right) - step, F.lit(0)))
        return F.zip_with(left, after, lambda a, b: F.xxhash64(a, b))

    counts = counts.withColumn("_two", follow("_one", "_one", 1)).withColumn("_four", follow("_two", "_two", 2))
    counts = counts.withColumn("_five", F.slice(follow("_four", "_one", 4), 1, F.greatest(F.size("_one") - WINDOW + 1, F.lit(0))))
    # Most texts repeat nothing; only the others have their windows sorted.
    places = F.sort_array(F.transform("_five", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    none = F.array().cast("array<struct<run: bigint, at: int>>")
    counts = counts.withColumn("_sorted", F.when(F.size(F.array_distinct("_five")) < F.size("_five"), places).otherwise(none))
    counts = counts.withColumn("_runs", F.transform("_sorted", lambda x: x.run))
    again = F.filter("_sorted", lambda x, i: (x.run == F.get("_runs", i - 1)) | (x.run == F.get("_runs", i + 1)))
    counts = counts.withColumn("_at", F.sort_array(F.transform(again, lambda x: x.at)))
    # Each repeated window adds the words up to the next one's start, at most its own.
    steps = F.zip_with("_at", F.slice("_at", 2, F.greatest(F.size("_at") - 1, F.lit(0))), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    repeated = F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)
    return counts.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"), "n_upper")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.feature) > self.limit if self.above else F.col(self.feature) <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


def _all(conditions: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in conditions), F.lit(True))


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """What a condition adds: bad documents kept, times the information about them."""
    return bad * (math.log2((bad + 0.5) / (bad + good + 1)) - math.log2((bad_before + 0.5) / (bad_before + good_before + 1)))


def _grow(rows: DataFrame, limits: dict[str, list[float]]) -> list[Condition]:
    """A conjunction that covers mostly bad documents."""
    rule: list[Condition] = []
    bins = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), sum((F.col(f) > x).cast("int") for x in at).alias("bin")) for f, at in limits.items() if at)))
    while len(rule) < MOST_CONDITIONS:
        counts: dict[str, dict[int, list[int]]] = defaultdict(lambda: defaultdict(lambda: [0, 0]))
        for feature, at, label, n in rows.where(_all(rule)).select(bins.alias("x"), "label").groupBy("x.feature", "x.bin", "label").count().collect():
            counts[feature][at][label] += n
        options = []
        for feature, own in counts.items():
            total = [sum(x[k] for x in own.values()) for k in (0, 1)]
            if not total[0] or not total[1]:
                return rule
            below = [0, 0]
            for at, limit in enumerate(limits[feature]):
                below = [below[k] + own[at][k] for k in (0, 1)]
                options.append((_gain(*below, *total), Condition(feature, False, limit)))
                options.append((_gain(total[0] - below[0], total[1] - below[1], *total), Condition(feature, True, limit)))
        best = max(options, key=lambda x: (x[0], str(x[1])), default=(0, None))
        if best[0] <= 0 or best[1] in rule:
            return rule
        rule.append(best[1])
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The start of the rule that does best on other documents; none if it isn't precise there."""
    sums = [F.coalesce(F.sum((_all(rule[: n + 1]) & (F.col("label") == k)).cast("long")), F.lit(0)) for n in range(len(rule)) for k in (0, 1)]
    found = list(rows.agg(*sums).first()) if rule else []
    scored = [((bad - good) / (bad + good), -n, n) for n, (bad, good) in enumerate(zip(found[::2], found[1::2])) if bad + good and bad >= LEAST_PRECISION * (bad + good)]
    return rule[: max(scored)[2] + 1] if scored else []


def learn_rules(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> list[list[Condition]]:
    """Conjunctions that mark bad documents (``quality`` 0), in order; none without labels of both kinds."""
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull() & ~held_out(id_col, 4, 2))
    rows = counts.join(known.select(id_col, F.col("quality").cast("int").alias("label")), id_col)
    rows = cut_lineage(rows.select("label", (F.crc32(F.col(id_col).cast("string")) % 3 == 0).alias("pruning"), *_features()))
    shares = [n / BINS for n in range(1, BINS)]
    # Limits come from either class, since bad documents may be few.
    found = rows.groupBy("label").agg(*(F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES)).collect()
    limits = {f: sorted({x for row in found for x in row[f]}) for f in FEATURES}
    rules: list[list[Condition]] = []
    while found and len(rules) < MOST_RULES:
        rule = _prune(rows.where("pruning"), _grow(rows.where("not pruning"), limits))
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents to keep, as one ordered conditional expression over ``FEATURES``."""
    out = F.lit(True)
    for rule in reversed(rules):  # the first rule decides first
        out = F.when(_all(rule), False).otherwise(out)
    return out


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, whether it fails the fixed limits, and whether it is kept.

    A document of fewer than ten words, or with over a fifth of its words in
    repeated windows, fails in any case; the learned rules judge the others.
    """
    counts = cut_lineage(document_counts(spark.read.parquet(f"{folder}/documents.parquet")))
    rules = learn_rules(counts, spark.read.parquet(f"{folder}/labels.parquet"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = counts.select("*", failed.alias("base_failed"), *_features())
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~failed & verdict(rules)).alias("kept"))
