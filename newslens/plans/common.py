"""Shared loading steps of the named jobs.

A folder holds either the raw tables or, written by :func:`stage_tables`, the
cleaned ones; jobs over clean events and relevant mentions run on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from newslens import schemas
from newslens.operators import prepare
from newslens.sources.tables import NewsTables, news_tables, table_path

LOOKUPS = ("country_codes", "code_labels", "watch_sources")


def tables(spark: SparkSession, folder: str) -> NewsTables:
    return news_tables(spark, folder)


def _staged(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())
    except AnalysisException:
        return None


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged(spark, folder, "clean_events", schemas.CLEAN_EVENTS)
    return staged if staged is not None else prepare.clean_events(tables(spark, folder).events)


def relevant_mentions(spark: SparkSession, folder: str, days: int = prepare.HORIZON_DAYS) -> DataFrame:
    staged = _staged(spark, folder, "relevant_mentions", schemas.CLEAN_MENTIONS) if days == prepare.HORIZON_DAYS else None
    return staged if staged is not None else prepare.relevant_from_raw(tables(spark, folder).mentions, days)


def stage_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Writes the clean events, the relevant mentions and the lookup tables of ``folder`` to ``out``, replacing earlier ones.

    Jobs given ``out`` as their folder then skip parsing the feed. Those that
    read raw tables (profiles before any filter, landed lines) still need
    ``folder``.
    """
    t = tables(spark, folder)
    for name in LOOKUPS:
        t.table(name).write.mode("overwrite").parquet(table_path(out, name))
    prepare.stage_mentions(spark, prepare.relevant_from_raw(t.mentions), table_path(out, "relevant_mentions"))
    prepare.stage_events(spark, prepare.clean_events(t.events), table_path(out, "clean_events"))
