"""Cleaning of raw events and mentions, and the relevance filter.

Every report starts from two cleaned tables:

* clean events: 13 study columns, dates parsed, the stability score rounded
  to two places, limited to the study period;
* relevant mentions: six columns with parsed times and the signed delay
  between event and report, kept when the feed is confident about the match
  (confidence above 20) and the report came at most 60 days after the event.

Both are narrow projections plus filters, so Catalyst prunes the raw scan to
the columns used and pushes the confidence filter into Parquet. Staging
writes them once so that a suite of reports reads the small clean copies
instead of re-parsing the raw feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import schemas
from newslens.functions.dates import SECONDS_PER_DAY, parse_day, parse_feed_time, parse_month

# Study period of the events, inclusive.
STUDY_START = dt.date(2015, 2, 18)
STUDY_END = dt.date(2017, 9, 21)
# A relevant mention has confidence above this and comes at most this many days after its event.
MIN_CONFIDENCE = 20
HORIZON_DAYS = 60


def rounded_goldstein(col: str = "GoldsteinScale"):
    """The stability score rounded to two places, as an exact decimal."""
    return F.round(F.col(col).try_cast("decimal(20,12)"), 2).try_cast("decimal(4,2)")


def clean_events(
    raw: DataFrame,
    start: dt.date = STUDY_START,
    end: dt.date = STUDY_END,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Raw events to the 13 study columns and those to ``keep``, within ``start..end`` inclusive.

    Rows whose day is NULL, malformed or outside the period drop; repeated
    rows stay. The country stays a FIPS code.
    """
    event_date = parse_day("Day_DATE")
    out = raw.select(
        F.col("GLOBALEVENTID").alias("event_id"),
        event_date.alias("event_date"),
        F.dayofmonth(event_date).alias("day"),
        F.month(event_date).alias("month"),
        F.col("Year_Date").try_cast("int").alias("year"),
        parse_month("MonthYear_Date").alias("event_month"),
        F.col("FractionDate").alias("fraction_date"),
        F.col("EventCode").alias("event_code"),
        F.col("EventRootCode").alias("root_code"),
        F.col("QuadClass").alias("quad_class"),
        rounded_goldstein().alias("goldstein"),
        F.col("AvgTone").alias("avg_tone"),
        F.col("ActionGeo_CountryCode").alias("country"),
        *keep,
    )
    return out.where(F.col("event_date").between(F.lit(start), F.lit(end)))


def clean_mentions(raw: DataFrame, *keep: str) -> DataFrame:
    """Raw mentions to six columns plus the signed delay in seconds, and the columns to ``keep``; no filter."""
    event_ts = parse_feed_time("EventTimeDate")
    mention_ts = parse_feed_time("MentionTimeDate")
    return raw.select(
        F.col("GLOBALEVENTID").alias("event_id"),
        event_ts.alias("event_ts"),
        mention_ts.alias("mention_ts"),
        F.col("MentionType").alias("mention_type"),
        F.col("Confidence").alias("confidence"),
        F.col("MentionSourceName").alias("source"),
        (F.unix_seconds(mention_ts) - F.unix_seconds(event_ts)).alias("delay_seconds"),
        *keep,
    )


def confident(mentions: DataFrame, min_confidence: int = MIN_CONFIDENCE) -> DataFrame:
    """Mentions with confidence strictly above ``min_confidence``."""
    return mentions.where(F.col("confidence") > min_confidence)


def within_horizon(mentions: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Mentions made at most ``days`` after their event; earlier ones stay."""
    return mentions.where(F.col("delay_seconds") <= days * SECONDS_PER_DAY)


def relevant_mentions(
    clean: DataFrame,
    days: int = HORIZON_DAYS,
    min_confidence: int = MIN_CONFIDENCE,
) -> DataFrame:
    """Clean mentions that are confident and within the horizon."""
    return within_horizon(confident(clean, min_confidence), days)


def relevant_from_raw(raw: DataFrame, days: int = HORIZON_DAYS, *keep: str) -> DataFrame:
    """Raw mentions straight to relevant mentions, with further raw columns to ``keep``."""
    return relevant_mentions(clean_mentions(raw, *keep), days)


def stage_events(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Writes clean events as Parquet partitioned by event month; returns the staged copy.

    Month partitions let later jobs that filter on a period skip whole
    folders. The read-back uses the fixed schema, so types never depend on
    partition inference.
    """
    # Gathered by month first, so that the number of files follows the data and not tasks times months.
    clean.hint("rebalance", "event_month").write.mode("overwrite").partitionBy("event_month").parquet(path)
    staged = spark.read.schema(schemas.CLEAN_EVENTS).parquet(path)
    return staged.select(*schemas.CLEAN_EVENTS.fieldNames())


def stage_mentions(spark: SparkSession, mentions: DataFrame, path: str) -> DataFrame:
    """Writes mentions as Parquet and continues from the staged copy."""
    mentions.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.CLEAN_MENTIONS).parquet(path)


# DuckDB SQL stating the results for the two cleaned tables. Other queries' SQL
# embeds these as subqueries, so every check states the cleaning in full.
CLEAN_EVENTS_SQL = """
SELECT GLOBALEVENTID AS event_id,
       d AS event_date,
       CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) AS INTEGER) AS month,
       TRY_CAST(Year_Date AS INTEGER) AS year,
       CAST(try_strptime(MonthYear_Date, '%Y%m') AS DATE) AS event_month,
       FractionDate AS fraction_date,
       EventCode AS event_code,
       EventRootCode AS root_code,
       QuadClass AS quad_class,
       CAST(round(CAST(GoldsteinScale AS DECIMAL(20,12)), 2) AS DECIMAL(4,2)) AS goldstein,
       AvgTone AS avg_tone,
       ActionGeo_CountryCode AS country
FROM (SELECT *,
             CASE WHEN regexp_full_match(Day_DATE, '[0-9]{8}')
                  THEN CAST(try_strptime(Day_DATE, '%Y%m%d') AS DATE) END AS d
      FROM news_events)
WHERE d BETWEEN DATE '2015-02-18' AND DATE '2017-09-21'
"""

CLEAN_MENTIONS_SQL = """
SELECT GLOBALEVENTID AS event_id,
       et AS event_ts,
       mt AS mention_ts,
       MentionType AS mention_type,
       Confidence AS confidence,
       MentionSourceName AS source,
       date_diff('second', et, mt) AS delay_seconds
FROM (SELECT *,
             try_strptime(CAST(EventTimeDate AS VARCHAR), '%Y%m%d%H%M%S') AS et,
             try_strptime(CAST(MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S') AS mt
      FROM news_mentions)
"""

RELEVANT_MENTIONS_SQL = f"""
SELECT * FROM ({CLEAN_MENTIONS_SQL})
WHERE confidence > 20 AND delay_seconds <= 5184000
"""
