"""Allowing and blocking pages by their address.

Listed rules decide first: a rule names a host with all its subdomains and the
start of a path, and the longest fitting rule wins. Other addresses are judged
by logistic regression over hashed character n-grams of host and path, learned
from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.ngrams import ngram_rows

SIZES, BITS = (3, 4, 5), 14
#: Most labelled addresses that the regression is fitted on.
TRAINING_ROWS = 20_000
#: Score above which an address is blocked; one unlike any labelled address scores about 0.5.
BLOCKED = 0.6

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path without query and fragment; both are empty for null and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or null; rules look like ``example.org/news/``."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def logistic(blocks: Iterable[np.ndarray], y: np.ndarray, rounds: int = 300, ridge: float = 1e-3) -> np.ndarray:
    """Weights and, last, the constant of a logistic regression on rows given in blocks; both labels weigh the same.

    Only the rows' few numbers other than 0 are kept.
    """
    rows, columns, values, n, width = [], [], [], 0, 0
    for x in blocks:
        row, column = np.nonzero(x)
        rows, columns, values = [*rows, row + n], [*columns, column], [*values, x[row, column]]
        n, width = n + len(x), x.shape[1]
    row, column, value = (np.concatenate(part) for part in (rows, columns, values))
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y == 0).sum()))
    w, speed = np.zeros((2, width + 1))
    for _ in range(rounds):
        error = share * (y - 1 / (1 + np.exp(-np.bincount(row, value * w[column], n) - w[-1])))
        speed = 0.9 * speed + np.append(np.bincount(column, value * error[row], width), error.sum()) - ridge * w
        w = w + 2 * speed
    return w


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights from ``url`` and ``blocked`` (0 or 1); without both labels, nothing is ever blocked."""
    host, path = host_and_path(F.col("url"))
    known = labelled.where("url is not null and blocked is not null").select(F.concat(host, path).alias("address"), F.col("blocked").cast("double"))
    table = known.orderBy(F.xxhash64("address"), "address").limit(rows).toArrow()
    y = table["blocked"].to_numpy()
    if not 0 < y.sum() < len(y):
        return np.r_[np.zeros(1 << BITS), -10.0]
    return logistic(ngram_rows(table["address"].combine_chunks(), SIZES, BITS), y)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], weights: np.ndarray, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and the regression's ``score``.

    An address without a host is judged by the regression alone, which finds
    nothing to block in it. Repeated rows are judged alike.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [x @ weights[:-1] + np.where(x.any(axis=1), weights[-1], -10.0) for x in ngram_rows(batch.column(batch.num_columns - 1), SIZES, BITS)]
            score = 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *parts])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], names=[*batch.schema.names[:-1], "score"])

    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).cast("long").alias(id_col), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("verdict"), F.concat("host", "path").alias("address"))
    out = ruled.mapInArrow(scored, f"`{id_col}` long, host string, path string, rule string, verdict string, score double")
    return out.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") > BLOCKED, "block").otherwise("allow")))
