"""Words of texts and running totals as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLANK = " \t\n\v\f\r"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(_BLANK))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def count_of(chars: str, text: Column) -> Column:
    """How many characters of the class ``chars`` (as in a regular expression) a text has."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, f"[{chars}]+", "")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """The rows with the total of ``value`` over all earlier rows of their group.

    Rows are ordered by ``chunk`` and then ``order``. Totals run over chunks first
    and then within each one, so that no task needs a whole group.
    """
    chunks = rows.groupBy(group, chunk).agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(group, chunk, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_before"))
    return rows.join(chunks, [group, chunk]).withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_before")


def unused(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it while the table has such a column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
