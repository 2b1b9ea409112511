"""Reading the feed's raw tab-separated files.

Event files (``*.export.CSV``) carry 61 fields and mention files
(``*.mentions.CSV``) 16, with no header. Quoting is switched off: the feed
does not quote, and a field opening with an unclosed ``"`` would otherwise
swallow the tabs after it. Short rows are padded with NULL and a field that
does not parse as its type becomes NULL, without failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens import schemas


def _read_tsv(spark: SparkSession, paths: str | list[str], schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


def read_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw events from ``*.export.CSV`` files (a glob, folder or list of paths)."""
    return _read_tsv(spark, paths, schemas.RAW_EVENTS)


def read_mentions(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw mentions from ``*.mentions.CSV`` files (a glob, folder or list of paths)."""
    return _read_tsv(spark, paths, schemas.RAW_MENTIONS)
