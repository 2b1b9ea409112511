"""Named jobs over a folder of feed tables.

Each function takes a SparkSession and the folder holding the tables
(``news_events``, ``news_mentions``, ``feed_lines``, ``country_codes``,
``code_labels``, ``watch_sources``, each ``<name>.parquet``) and returns a
lazy DataFrame; nothing runs until the caller acts on it, except in jobs
whose purpose is to write (staging, reports, merges), which write to a fresh
folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.functions.codes import STUDY_COUNTRIES
from newslens.operators import (
    attention,
    coverage,
    event_types,
    feed_merge,
    geography,
    indicators,
    joint_drivers,
    outlets,
    overlap,
    prepare,
    profile,
    reach,
    shifts,
    statistics,
)
from newslens.plans.common import clean_events as _events
from newslens.plans.common import relevant_mentions as _relevant
from newslens.plans.common import tables
from newslens.sources import feed_lines, reports
from newslens.staging import new_work_dir


def _er(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _events(spark, folder), _relevant(spark, folder)


# Cleaning and staging -------------------------------------------------------

def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events, staged as Parquet partitioned by month and read back."""
    return prepare.stage_events(spark, _events(spark, folder), new_work_dir(spark, "clean_events"))


def clean_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean mentions with parsed times and signed delays; no filter."""
    return prepare.clean_mentions(tables(spark, folder).mentions)


def relevant_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Relevant mentions, staged as Parquet and read back."""
    return prepare.stage_mentions(spark, _relevant(spark, folder), new_work_dir(spark, "relevant_mentions"))


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the ``events`` and ``mentions`` views and counts them through SQL."""
    from newslens.plans.views import register_views

    register_views(_events(spark, folder), _relevant(spark, folder))
    return spark.sql(
        "SELECT 'events' AS view_name, count(*) AS rows FROM events "
        "UNION ALL SELECT 'mentions', count(*) FROM mentions"
    )


# Profile ---------------------------------------------------------------------

def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return profile.row_counts(t.events, t.mentions)


def mention_period(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mention_period(clean_mentions(spark, folder))


def mentioned_event_period(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mentioned_event_period(clean_mentions(spark, folder))


def event_period(spark: SparkSession, folder: str) -> DataFrame:
    return profile.event_period(_events(spark, folder))


def mentions_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mentions_by_type(_relevant(spark, folder), tables(spark, folder).code_labels)


def source_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.source_count(_relevant(spark, folder))


def confidence_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.confidence_distribution(clean_mentions(spark, folder))


def confidence_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return profile.confidence_by_type(clean_mentions(spark, folder))


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_events(_relevant(spark, folder))


def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-break counts, also written as a validation report."""
    t = tables(spark, folder)
    checks = profile.validate_raw_tables(t.events, t.mentions)
    out = new_work_dir(spark, "validation")
    reports.write_report(checks, out)
    schema = "table_name string, rule string, rows long"
    return spark.read.schema(schema).option("header", "true").csv(out)


# Coverage ----------------------------------------------------------------------

def mentions_per_event(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.mentions_per_event(_relevant(spark, folder))


def event_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.event_coverage(*_er(spark, folder))


def event_coverage_all(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.event_coverage_all(*_er(spark, folder))


def enrich_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.enrich_mentions(*_er(spark, folder))


def country_attention(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.country_attention(*_er(spark, folder))


def top_countries_by_attention(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.top_countries_by_attention(*_er(spark, folder))


def coverage_by_attribute(spark: SparkSession, folder: str, attribute: str = "GoldsteinScale") -> DataFrame:
    return coverage.coverage_by_attribute(*_er(spark, folder), attribute=attribute)


def coverage_by_goldstein(spark: SparkSession, folder: str) -> DataFrame:
    """The second batch job: coverage by score, written as a CSV report and read back."""
    from newslens.plans.report_suite import goldstein_coverage_job

    t = tables(spark, folder)
    return goldstein_coverage_job(spark, t.events, t.mentions, new_work_dir(spark, "coverage_by_goldstein"))


def coverage_by_quad(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.coverage_by_quad(*_er(spark, folder), tables(spark, folder).code_labels)


# Time --------------------------------------------------------------------------


# Geography -----------------------------------------------------------------------

def events_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return geography.events_by_country(_events(spark, folder))


def events_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return geography.events_by_country_month(_events(spark, folder))


def mentions_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return geography.mentions_by_country_month(*_er(spark, folder))


def country_monthly_attention(spark: SparkSession, folder: str) -> DataFrame:
    return geography.country_monthly_attention(*_er(spark, folder))


def country_totals(spark: SparkSession, folder: str) -> DataFrame:
    return geography.country_totals(*_er(spark, folder), tables(spark, folder).country_codes)


def country_recode(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return geography.country_recode(t.events, t.country_codes)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return geography.top_countries(_events(spark, folder), tables(spark, folder).country_codes)


def country_threshold_split(spark: SparkSession, folder: str) -> DataFrame:
    return geography.country_threshold_split(*_er(spark, folder))


def magnitude_bands(spark: SparkSession, folder: str) -> DataFrame:
    return geography.magnitude_bands(*_er(spark, folder))


def extreme_cells(spark: SparkSession, folder: str) -> DataFrame:
    return geography.extreme_cells(*_er(spark, folder))


def log_rescale(spark: SparkSession, folder: str) -> DataFrame:
    return geography.log_rescale(*_er(spark, folder), tables(spark, folder).country_codes)


def linear_rescale(spark: SparkSession, folder: str) -> DataFrame:
    return geography.linear_rescale(_events(spark, folder))


def dense_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    return geography.dense_month_grid(_events(spark, folder))


def pivot_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return geography.pivot_country_month(_events(spark, folder))


def pivot_country_month_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return geography.pivot_country_month_mentions(*_er(spark, folder))


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per country written as a CSV report (twice: one copy remains) and read back."""
    out = new_work_dir(spark, "events_by_country")
    report = geography.events_by_country(_events(spark, folder))
    reports.write_report(report, out)
    reports.write_report(report, out)
    return reports.read_report(spark, out, "country string, human_activity long")


# Event types --------------------------------------------------------------------

def extreme_events(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.extreme_events(_events(spark, folder))


def goldstein_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.goldstein_distribution(_events(spark, folder))


def events_by_quad(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.events_by_quad(_events(spark, folder), tables(spark, folder).code_labels)


def quad_coverage_rate(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.quad_coverage_rate(*_er(spark, folder), tables(spark, folder).code_labels)


def root_code_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.root_code_distribution(_events(spark, folder), tables(spark, folder).code_labels)


def extreme_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.extreme_share_by_country(_events(spark, folder))


def extreme_events_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.extreme_events_by_month(_events(spark, folder))


def extreme_mean_coverage(spark: SparkSession, folder: str, countries: list[str] | None = None) -> DataFrame:
    return event_types.extreme_mean_coverage(*_er(spark, folder), countries=countries)


def event_coverage_by_type(spark: SparkSession, folder: str, countries: list[str] | None = None) -> DataFrame:
    return event_types.event_coverage_by_type(*_er(spark, folder), countries=countries)


def class_activity(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.class_activity(_events(spark, folder))


def class_mean_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.class_mean_coverage(*_er(spark, folder))


def pivot_country_type(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.pivot_country_type(_events(spark, folder))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return event_types.category_shares(*_er(spark, folder), tables(spark, folder).code_labels)


# Outlets --------------------------------------------------------------------------

def top_sources(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.top_sources(_relevant(spark, folder))


def selected_source_mentions(spark: SparkSession, folder: str, list_name: str = outlets.DEFAULT_LIST) -> DataFrame:
    return outlets.selected_source_mentions(*_er(spark, folder), tables(spark, folder).watch_sources, list_name)


def selected_source_events(spark: SparkSession, folder: str, list_name: str = outlets.DEFAULT_LIST) -> DataFrame:
    return outlets.selected_source_events(*_er(spark, folder), tables(spark, folder).watch_sources, list_name)


def source_relay_rate(spark: SparkSession, folder: str, list_name: str = outlets.DEFAULT_LIST) -> DataFrame:
    return outlets.source_relay_rate(*_er(spark, folder), tables(spark, folder).watch_sources, list_name)


def all_source_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.all_source_mentions(*_er(spark, folder))


def source_country_share(spark: SparkSession, folder: str, list_name: str = outlets.DEFAULT_LIST) -> DataFrame:
    return outlets.source_country_share(*_er(spark, folder), tables(spark, folder).watch_sources, list_name)


def source_country_bias(spark: SparkSession, folder: str, list_name: str = outlets.DEFAULT_LIST) -> DataFrame:
    return outlets.source_country_bias(*_er(spark, folder), tables(spark, folder).watch_sources, list_name)


def source_top_countries(spark: SparkSession, folder: str, list_name: str = outlets.DEFAULT_LIST) -> DataFrame:
    return outlets.source_top_countries(*_er(spark, folder), tables(spark, folder).watch_sources, list_name)


def source_top_relayed(spark: SparkSession, folder: str, list_name: str = outlets.DEFAULT_LIST) -> DataFrame:
    return outlets.source_top_relayed(*_er(spark, folder), tables(spark, folder).watch_sources, list_name)


def approx_sources_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.approx_sources_per_country(*_er(spark, folder))


# Attention ------------------------------------------------------------------------

def _staged_days(spark: SparkSession, folder: str) -> DataFrame:
    return attention.stage_mention_days(spark, _relevant(spark, folder), new_work_dir(spark, "mention_days"))


def mention_pool(spark: SparkSession, folder: str) -> DataFrame:
    return attention.pool_from_days(_staged_days(spark, folder))


def own_window_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return attention.own_from_days(_staged_days(spark, folder))


def event_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Per-event attention; the per-day mention table is staged once and read by every branch."""
    return attention.attention_from_days(_staged_days(spark, folder))


# Statistics -------------------------------------------------------------------------

def describe_column(spark: SparkSession, folder: str, measure: str = "goldstein") -> DataFrame:
    return statistics.describe_column(*_er(spark, folder), measure=measure)


def quartile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.quartile_summary(*_er(spark, folder))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.box_summary(*_er(spark, folder))


def coverage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.coverage_histogram(_relevant(spark, folder))


def sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.sigma_outliers(*_er(spark, folder))


def z_scores(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.z_scores(*_er(spark, folder))


def pearson(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.pearson(*_er(spark, folder))


def spearman(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.spearman(*_er(spark, folder))


def coverage_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.coverage_trend_fit(*_er(spark, folder))


def coverage_sample(spark: SparkSession, folder: str, n: int = statistics.SAMPLE_ROWS) -> DataFrame:
    return statistics.coverage_sample(*_er(spark, folder), n=n)


def approx_coverage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_coverage_quantiles(_relevant(spark, folder))


def event_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.event_lifespan(_relevant(spark, folder))


def coverage_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.coverage_drivers(*_er(spark, folder))


def joint_coverage_drivers(spark: SparkSession, folder: str) -> DataFrame:
    events = prepare.clean_events(tables(spark, folder).events, keep=("Actor1CountryCode", "Actor2CountryCode"))
    return joint_drivers.joint_coverage_drivers(events, _relevant(spark, folder))


def coverage_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.coverage_indicators(*_er(spark, folder))


def country_coverage_bias(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.country_coverage_bias(*_er(spark, folder))


def coverage_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.coverage_shifts(geography.mentions_by_country_month(*_er(spark, folder)))


def outlet_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.outlet_overlap(_relevant(spark, folder))


def outlet_speed(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.outlet_speed(_relevant(spark, folder))


def period_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one summary per day of coverage, and answers every month, quarter and year from the summaries."""
    out = new_work_dir(spark, "day_summaries")
    reach.write_day_summaries(_relevant(spark, folder), out)
    return reach.period_reach(spark, out)


# Landed feed lines ------------------------------------------------------------------

def ingest_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parses landed event lines, writes typed rows and quarantine, shows the key fields."""
    parsed = feed_lines.ingest_event_lines(tables(spark, folder).feed_lines)
    out = new_work_dir(spark, "ingest_event_lines")
    feed_lines.write_ingested(parsed, "export", f"{out}/rows", f"{out}/quarantine")
    return parsed.select("file_name", "line_no", "valid", *feed_lines.EVENT_LINE_COLUMNS)


def ingest_mention_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parses landed mention lines, writes typed rows and quarantine, shows the key fields."""
    parsed = feed_lines.ingest_mention_lines(tables(spark, folder).feed_lines)
    out = new_work_dir(spark, "ingest_mention_lines")
    feed_lines.write_ingested(parsed, "mentions", f"{out}/rows", f"{out}/quarantine")
    return parsed.select("file_name", "line_no", "valid", *feed_lines.MENTION_LINE_COLUMNS)


UPSERT_COLUMNS = [
    "GLOBALEVENTID", "DATEADDED", "Day_DATE", "EventRootCode", "GoldsteinScale",
    "ActionGeo_CountryCode", "NumMentions", "from_feed",
]


def upsert_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merges landed event lines into the stored events, writes the table, shows key fields."""
    t = tables(spark, folder)
    merged = feed_merge.upsert_feed_events(t.events, feed_lines.ingest_event_lines(t.feed_lines))
    out = new_work_dir(spark, "events_merged")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*UPSERT_COLUMNS)


HISTORY_COLUMNS = [
    "GLOBALEVENTID", "version", "valid_from", "valid_to", "Day_DATE", "EventRootCode", "GoldsteinScale",
    "ActionGeo_CountryCode", "NumMentions", "from_feed",
]


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every delivered version of each event, and the invalid lines, and shows when each version held."""
    t, out = tables(spark, folder), new_work_dir(spark, "event_history")
    parsed = feed_lines.ingest_event_lines(t.feed_lines)
    feed_lines.quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    feed_merge.event_history(t.events, parsed).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(*HISTORY_COLUMNS)


APPEND_COLUMNS = ["GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionSourceName", "Confidence", "origin"]


def append_feed_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Appends landed mention lines exactly once and shows the resulting mentions."""
    t = tables(spark, folder)
    table_dir = new_work_dir(spark, "mentions_table")
    feed_merge.append_feed_mentions(spark, feed_lines.ingest_mention_lines(t.feed_lines), table_dir)
    return feed_merge.mentions_with_feed(spark, t.mentions, table_dir).select(*APPEND_COLUMNS)


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the events and mentions as tables, applies the landed lines to them, and shows the country-month report."""
    from newslens.plans import refresh

    t, out = tables(spark, folder), new_work_dir(spark, "refresh")
    refresh.start_tables(spark, t.events, t.mentions, out)
    refresh.apply_landing(spark, t.feed_lines, out)
    return refresh.country_months(spark, out)


def landing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure of the country-month report that the landed lines change, before and after."""
    from newslens.plans import refresh

    t, out = tables(spark, folder), new_work_dir(spark, "landing")
    refresh.start_tables(spark, t.events, t.mentions, out)
    return refresh.apply_landing(spark, t.feed_lines, out)


# Batch report suite ------------------------------------------------------------------

def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job: every standard report written under a fresh folder; one row per report."""
    from newslens.plans.report_suite import run_report_suite

    t = tables(spark, folder)
    return run_report_suite(spark, t.events, t.mentions, t.watch_sources, t.code_labels, new_work_dir(spark, "reports"))


def story_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen tables of the data story written under a fresh folder; one row per table."""
    from newslens.plans import story

    return story.row_counts(story.story_tables(spark, tables(spark, folder), new_work_dir(spark, "story")))
