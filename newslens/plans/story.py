"""The tables behind a published data story, written in one run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import coverage, event_types, geography, outlets, prepare, profile, statistics, timeline
from newslens.sources import reports
from newslens.sources.tables import NewsTables

# The watch list whose outlets the story ranks countries for.
STORY_LIST = "world12"


def story_tables(spark: SparkSession, tables: NewsTables, out_dir: str, parallel: int = 8) -> dict[str, DataFrame]:
    """Writes the story's tables as CSV folders under ``out_dir`` and returns each as read back, by name.

    The clean events and relevant mentions are staged once and every table
    reads the staged copies. Running again replaces all tables.
    """
    mentions = prepare.clean_mentions(tables.mentions)
    e = prepare.stage_events(spark, prepare.clean_events(tables.events), f"{out_dir}/_staged/events")
    r = prepare.stage_mentions(spark, prepare.relevant_mentions(mentions), f"{out_dir}/_staged/mentions")
    labels, watched = tables.code_labels, tables.watch_sources
    story = {
        "confidence_distribution": profile.confidence_distribution(mentions),
        "mentions_by_type": profile.mentions_by_type(r, labels),
        "goldstein_distribution": event_types.goldstein_distribution(e),
        "coverage_by_goldstein": coverage.coverage_by_goldstein(e, r),
        "pearson": statistics.pearson(e, r),
        "spearman": statistics.spearman(e, r),
        "category_shares": event_types.category_shares(e, r, labels),
        "events_by_month": timeline.events_by_month(e),
        "mentions_by_month": timeline.mentions_by_month(r),
        "country_totals": geography.country_totals(e, r, tables.country_codes),
        "dense_month_grid": geography.dense_month_grid(e),
        "study_country_series": timeline.study_country_series(e, r),
        "class_activity": event_types.class_activity(e),
        "class_mean_coverage": event_types.class_mean_coverage(e, r),
        "source_top_countries": outlets.source_top_countries(e, r, watched, STORY_LIST),
        "source_top_relayed": outlets.source_top_relayed(e, r, watched, STORY_LIST),
    }
    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(lambda name: reports.write_report(story[name], f"{out_dir}/{name}"), story))
    return {name: reports.read_report(spark, f"{out_dir}/{name}", table.schema) for name, table in story.items()}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of the given tables, 0 for an empty one."""
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# DuckDB SQL stating the rows of each table.
STORY_SQL = {
    "confidence_distribution": profile.CONFIDENCE_DISTRIBUTION_SQL,
    "mentions_by_type": profile.MENTIONS_BY_TYPE_SQL,
    "goldstein_distribution": event_types.GOLDSTEIN_DISTRIBUTION_SQL,
    "coverage_by_goldstein": coverage.COVERAGE_BY_GOLDSTEIN_SQL,
    "pearson": statistics.PEARSON_SQL,
    "spearman": statistics.SPEARMAN_SQL,
    "category_shares": event_types.CATEGORY_SHARES_SQL,
    "events_by_month": timeline.EVENTS_BY_MONTH_SQL,
    "mentions_by_month": timeline.MENTIONS_BY_MONTH_SQL,
    "country_totals": geography.COUNTRY_TOTALS_SQL,
    "dense_month_grid": geography.DENSE_MONTH_GRID_SQL,
    "study_country_series": timeline.STUDY_COUNTRY_SERIES_SQL,
    "class_activity": event_types.CLASS_ACTIVITY_SQL,
    "class_mean_coverage": event_types.CLASS_MEAN_COVERAGE_SQL,
    "source_top_countries": outlets.SOURCE_TOP_COUNTRIES_SQL.replace("'big5'", f"'{STORY_LIST}'"),
    "source_top_relayed": outlets.SOURCE_TOP_RELAYED_SQL.replace("'big5'", f"'{STORY_LIST}'"),
}
STORY_TABLES_SQL = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in STORY_SQL.items())
