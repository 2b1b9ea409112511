"""Access to the feed's tables stored as Parquet in one folder.

Each table is one Parquet dataset named ``<table>.parquet`` under the folder.
Reads are lazy: Catalyst prunes the columns each job needs and pushes its
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newslens import schemas

NEWS_TABLES = (
    "news_events",
    "news_mentions",
    "feed_lines",
    "country_codes",
    "code_labels",
    "watch_sources",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the feed, read lazily with its fixed schema.

    Passing the schema means no job runs to read file footers when the
    DataFrame is built; unknown tables fall back to the files' own schema.
    """
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class NewsTables:
    """The feed's tables in one folder, each read on first use."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def events(self) -> DataFrame:
        return self.table("news_events")

    @property
    def mentions(self) -> DataFrame:
        return self.table("news_mentions")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def country_codes(self) -> DataFrame:
        return self.table("country_codes")

    @property
    def code_labels(self) -> DataFrame:
        return self.table("code_labels")

    @property
    def watch_sources(self) -> DataFrame:
        return self.table("watch_sources")


def news_tables(spark: SparkSession, folder: str) -> NewsTables:
    return NewsTables(spark, folder)
