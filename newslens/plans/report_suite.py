"""The batch report suite and the score-coverage job.

The suite loads raw events and mentions, cleans both, stages the clean
tables once (events partitioned by month), and writes the thirty standard
reports as CSV folders, each replacing its earlier version. Reports read the
staged copies, so the raw feed is parsed once however many reports run.
Per-country series are computed once for all study countries and staged,
then split into their twelve reports; the per-day mention table behind the
attention report is staged too.

Reports are independent Spark jobs; a small thread pool submits several at a
time so that the cluster stays busy while small reports finish. Row counts
come from ``observe`` metrics gathered during each write, with no second pass
over the output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.codes import STUDY_COUNTRIES
from newslens.operators import attention, coverage, event_types, geography, outlets, prepare, profile, timeline
from newslens.sources import reports


# The watch list whose outlets the suite's two outlet reports follow.
SUITE_LIST = "big5"

Report = Callable[[], DataFrame]


def _series_reports(series: DataFrame, countries: list[str]) -> dict[str, Report]:
    out: dict[str, Report] = {}
    for c in countries:
        mine = series.where(F.col("country") == c)
        event_months = mine.where(F.col("events").isNotNull())
        mention_months = mine.where(F.col("mentions").isNotNull())
        out[f"events_{c}"] = lambda m=event_months: m.select(F.col("month").alias("event_month"), "events").orderBy(
            "event_month"
        )
        out[f"goldstein_{c}"] = lambda m=event_months: m.select(
            F.col("month").alias("event_month"), "mean_goldstein"
        ).orderBy("event_month")
        out[f"mentions_{c}"] = lambda m=mention_months: m.select(
            F.col("month").alias("mention_month"), "mentions"
        ).orderBy("mention_month")
    return out


def suite_reports(
    events: DataFrame,
    relevant: DataFrame,
    all_mentions: DataFrame,
    watch_sources: DataFrame,
    code_labels: DataFrame,
    series: DataFrame,
    mention_days: DataFrame,
    countries: list[str] = STUDY_COUNTRIES,
) -> dict[str, Report]:
    """The thirty standard reports, by name, over the staged tables."""
    e, r = events, relevant
    named: dict[str, Report] = {
        "confidence_distribution": lambda: profile.confidence_distribution(all_mentions),
        "event_coverage": lambda: coverage.event_coverage(e, r),
        "mentions_by_type": lambda: profile.mentions_by_type(r, code_labels),
        "top_sources": lambda: outlets.top_sources(r),
        "events_by_country_month": lambda: geography.events_by_country_month(e),
        "extreme_events_by_month": lambda: event_types.extreme_events_by_month(e),
        "mentions_by_country_month": lambda: geography.mentions_by_country_month(e, r),
        "events_by_month": lambda: timeline.events_by_month(e),
        "mentions_by_month": lambda: timeline.mentions_by_month(r),
        "top_events": lambda: timeline.top_events(r),
        "top_events_by_day": lambda: timeline.top_events_by_day(r),
        "root_code_distribution": lambda: event_types.root_code_distribution(e, code_labels),
        "selected_source_mentions": lambda: outlets.selected_source_mentions(e, r, watch_sources, SUITE_LIST),
        "selected_source_events": lambda: outlets.selected_source_events(e, r, watch_sources, SUITE_LIST),
        "all_source_mentions": lambda: outlets.all_source_mentions(e, r),
        "event_attention": lambda: attention.attention_from_days(mention_days),
        "event_coverage_by_type": lambda: event_types.event_coverage_by_type(e, r, countries),
        "extreme_mean_coverage": lambda: event_types.extreme_mean_coverage(e, r, countries),
    }
    named.update(_series_reports(series, countries))
    return named


# Sort keys of the reports whose size is bounded by a code list or the
# calendar; they are written in this order for readers of the CSV files.
# Reports with a row per event or per outlet stay unsorted: a global sort of
# those would cost a full shuffle for no analytical gain.
ORDER_BY = {
    "confidence_distribution": ["confidence"],
    "mentions_by_type": ["mention_type"],
    "top_sources": ["rank"],
    "events_by_country_month": ["event_month", "country"],
    "extreme_events_by_month": ["event_month", "root_code", "country"],
    "events_by_month": ["event_month"],
    "mentions_by_month": ["mention_month"],
    "top_events": ["rank"],
    "top_events_by_day": ["mention_day", "event_id"],
    "root_code_distribution": ["root_code"],
    "selected_source_mentions": ["source", "country"],
    "selected_source_events": ["source", "country"],
    "extreme_mean_coverage": ["country", "root_code"],
}


def ordered_report(name: str, df: DataFrame) -> DataFrame:
    """The report sorted by its keys when it is a bounded one; otherwise as is."""
    keys = ORDER_BY.get(name)
    return df.orderBy(*keys) if keys else df


def write_counted(name: str, df: DataFrame, folder: str) -> tuple[str, int]:
    """Writes one report and returns its row count, measured during the write."""
    obs = Observation(name)
    reports.write_report(df.observe(obs, F.count(F.lit(1)).alias("rows")), folder)
    return name, int(obs.get["rows"])


PERIODS = T.StructType([T.StructField("measure", T.StringType()), T.StructField("value", T.StringType())])


def measure_periods(all_mentions: DataFrame, events: DataFrame, relevant: DataFrame) -> dict:
    """The mention, mentioned-event and event periods and the outlet count."""
    spans = all_mentions.agg(
        F.min("mention_ts").alias("first_mention_ts"),
        F.max("mention_ts").alias("last_mention_ts"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    ).first().asDict()
    spans.update(profile.event_period(events).first().asDict())
    spans.update(profile.source_count(relevant).first().asDict())
    return spans


def run_report_suite(
    spark: SparkSession,
    raw_events: DataFrame,
    raw_mentions: DataFrame,
    watch_sources: DataFrame,
    code_labels: DataFrame,
    out_dir: str,
    countries: list[str] = STUDY_COUNTRIES,
    parallel_reports: int = 8,
) -> DataFrame:
    """Cleans, stages and writes every standard report under ``out_dir``.

    Returns ``(report_name, row_count)`` for the reports written. The periods
    that the feed covers and its number of outlets go to ``periods``. Rerunning
    with the same ``out_dir`` overwrites every report.
    """
    events = prepare.stage_events(spark, prepare.clean_events(raw_events), f"{out_dir}/_staged/events")
    all_mentions = prepare.clean_mentions(raw_mentions)
    relevant = prepare.stage_mentions(spark, prepare.relevant_mentions(all_mentions), f"{out_dir}/_staged/mentions")
    spans = measure_periods(all_mentions, events, relevant)
    rows = [(name, None if value is None else str(value)) for name, value in spans.items()]
    reports.write_report(spark.createDataFrame(rows, PERIODS).coalesce(1), f"{out_dir}/periods")

    series_dir = f"{out_dir}/_staged/country_series"
    timeline.study_country_series(events, relevant, countries).write.mode("overwrite").parquet(series_dir)
    series = spark.read.parquet(series_dir)
    mention_days = attention.stage_mention_days(spark, relevant, f"{out_dir}/_staged/mention_days")

    named = suite_reports(events, relevant, all_mentions, watch_sources, code_labels, series, mention_days, countries)
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        futures = [
            pool.submit(write_counted, name, ordered_report(name, build()), f"{out_dir}/{name}")
            for name, build in named.items()
        ]
        counts = [f.result() for f in futures]
    schema = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


GOLDSTEIN_REPORT = T.StructType(
    [
        T.StructField("goldstein", T.DecimalType(4, 2)),
        T.StructField("total_mentions", T.LongType()),
        T.StructField("mean_mentions", T.DoubleType()),
    ]
)


def goldstein_coverage_job(
    spark: SparkSession, raw_events: DataFrame, raw_mentions: DataFrame, out_dir: str
) -> DataFrame:
    """Coverage by stability score from raw tables, written as one CSV report.

    The number of relevant mentions is measured while the report is written,
    and goes to ``<out_dir>_counts``; the report is returned as read back.
    """
    events = prepare.clean_events(raw_events)
    obs = Observation("relevant_mentions")
    relevant = prepare.relevant_from_raw(raw_mentions).observe(obs, F.count(F.lit(1)).alias("rows"))
    report = coverage.coverage_by_goldstein(events, relevant)
    reports.write_report(report, out_dir)
    counts = spark.createDataFrame([("relevant_mentions", str(obs.get["rows"]))], PERIODS)
    reports.write_report(counts.coalesce(1), f"{out_dir.rstrip('/')}_counts")
    return reports.read_report(spark, out_dir, GOLDSTEIN_REPORT)


def _report_suite_sql() -> str:
    from newslens.operators import attention as at
    from newslens.operators import coverage as cv
    from newslens.operators import event_types as et
    from newslens.operators import geography as geo
    from newslens.operators import outlets as ol
    from newslens.operators import profile as pf
    from newslens.operators import timeline as tl

    study = ", ".join(f"'{c}'" for c in STUDY_COUNTRIES)
    parts = {
        "confidence_distribution": pf.CONFIDENCE_DISTRIBUTION_SQL,
        "event_coverage": cv.EVENT_COVERAGE_SQL,
        "mentions_by_type": pf.MENTIONS_BY_TYPE_SQL,
        "top_sources": ol.TOP_SOURCES_SQL,
        "events_by_country_month": geo.EVENTS_BY_COUNTRY_MONTH_SQL,
        "extreme_events_by_month": et.EXTREME_EVENTS_BY_MONTH_SQL,
        "mentions_by_country_month": geo.MENTIONS_BY_COUNTRY_MONTH_SQL,
        "events_by_month": tl.EVENTS_BY_MONTH_SQL,
        "mentions_by_month": tl.MENTIONS_BY_MONTH_SQL,
        "top_events": tl.TOP_EVENTS_SQL,
        "top_events_by_day": tl.TOP_EVENTS_BY_DAY_SQL,
        "root_code_distribution": et.ROOT_CODE_DISTRIBUTION_SQL,
        "selected_source_mentions": ol.SELECTED_SOURCE_MENTIONS_SQL,
        "selected_source_events": ol.SELECTED_SOURCE_EVENTS_SQL,
        "all_source_mentions": ol.ALL_SOURCE_MENTIONS_SQL,
        "event_attention": at.EVENT_ATTENTION_SQL,
        "event_coverage_by_type": f"SELECT * FROM ({et.EVENT_COVERAGE_BY_TYPE_SQL}) WHERE country IN ({study})",
        "extreme_mean_coverage": f"SELECT * FROM ({et.EXTREME_MEAN_COVERAGE_SQL}) WHERE country IN ({study})",
    }
    for c in STUDY_COUNTRIES:
        series = f"(SELECT * FROM ({tl.STUDY_COUNTRY_SERIES_SQL}) WHERE country = '{c}')"
        parts[f"events_{c}"] = f"SELECT * FROM {series} WHERE events IS NOT NULL"
        parts[f"goldstein_{c}"] = f"SELECT * FROM {series} WHERE events IS NOT NULL"
        parts[f"mentions_{c}"] = f"SELECT * FROM {series} WHERE mentions IS NOT NULL"
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql})" for name, sql in parts.items()
    )


# DuckDB SQL stating the results: the row count of every standard report.
REPORT_SUITE_SQL = _report_suite_sql()

# DuckDB SQL stating the results for the score-coverage job.
COVERAGE_BY_GOLDSTEIN_REPORT_SQL = coverage.COVERAGE_BY_GOLDSTEIN_SQL
