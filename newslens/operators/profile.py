"""Profile of the feed: sizes, periods, types, confidence and data-rule checks.

All of these are single-pass aggregates. Multi-number profiles compute every
figure in one aggregate per table (conditional counts), then unpivot the one
row into a report, so each table is scanned once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.codes import with_label
from newslens.functions.dates import SECONDS_PER_DAY, parse_day
from newslens.operators.coverage import R, with_share
from newslens.operators.prepare import (
    CLEAN_EVENTS_SQL,
    CLEAN_MENTIONS_SQL,
    HORIZON_DAYS,
    MIN_CONFIDENCE,
    STUDY_END,
    STUDY_START,
    clean_mentions,
)


def _rows(one_row: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Turns a one-row aggregate into (name, value) rows."""
    return one_row.unpivot([], one_row.columns, label_col, value_col)


def row_counts(raw_events: DataFrame, raw_mentions: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Rows before and after each cleaning and relevance filter."""
    day = parse_day("Day_DATE")
    ev = raw_events.agg(
        F.count(F.lit(1)).alias("raw_events"),
        F.count_if(day.between(F.lit(STUDY_START), F.lit(STUDY_END))).alias("clean_events"),
    )
    m = clean_mentions(raw_mentions)
    confident = F.col("confidence") > MIN_CONFIDENCE
    mn = m.agg(
        F.count(F.lit(1)).alias("raw_mentions"),
        F.count_if(confident).alias("confident_mentions"),
        F.count_if(confident & (F.col("delay_seconds") <= days * SECONDS_PER_DAY)).alias("relevant_mentions"),
    )
    return _rows(ev, "stage", "rows").unionByName(_rows(mn, "stage", "rows"))


def mention_period(mentions: DataFrame) -> DataFrame:
    """Earliest and latest valid report time over the given clean mentions."""
    return mentions.agg(
        F.min("mention_ts").alias("first_mention_ts"),
        F.max("mention_ts").alias("last_mention_ts"),
    )


def mentioned_event_period(mentions: DataFrame) -> DataFrame:
    """Earliest and latest valid event time that mentions refer to."""
    return mentions.agg(
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def event_period(events: DataFrame) -> DataFrame:
    """First and last event date among clean events."""
    return events.agg(
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )


def mentions_by_type(relevant: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Mentions with an id per mention type, with the type's name."""
    per_type = relevant.groupBy("mention_type").agg(F.count("event_id").alias("mentions"))
    return with_label(per_type, code_labels, "mention_type", F.col("mention_type").cast("string")).select(
        "mention_type", "mentions", "label"
    )


def source_count(relevant: DataFrame) -> DataFrame:
    """Exact number of distinct outlet names; NULL counts as one value."""
    return relevant.select("source").distinct().agg(F.count(F.lit(1)).alias("sources"))


def confidence_distribution(mentions: DataFrame) -> DataFrame:
    """Mentions per confidence value and the 0-1 share, before any filter."""
    per_value = mentions.groupBy("confidence").agg(F.count(F.lit(1)).alias("mentions"))
    return with_share(per_value, "mentions", "share")


def confidence_by_type(mentions: DataFrame) -> DataFrame:
    """Within each mention type, the share of mentions at each confidence value."""
    per_pair = mentions.groupBy("mention_type", "confidence").agg(F.count(F.lit(1)).alias("mentions"))
    return with_share(per_pair, "mentions", "share", over=["mention_type"])


def distinct_events(relevant: DataFrame) -> DataFrame:
    """Distinct (event id, event time) pairs; NULL id is a value."""
    return relevant.select("event_id", "event_ts").distinct()


def validate_raw_tables(raw_events: DataFrame, raw_mentions: DataFrame) -> DataFrame:
    """Number of raw rows breaking each data rule; every rule has a row.

    Per-id checks aggregate mentions to one row per id before comparing with
    the events, so a story with a huge number of mentions adds one row to the
    shuffle, not all of them.
    """
    day = parse_day("Day_DATE")
    root_ok = F.col("EventRootCode").isin([f"{i:02d}" for i in range(1, 21)])
    ev = raw_events.agg(
        F.count_if(day.isNull()).alias("bad_day"),
        F.count_if(day.isNotNull() & ~day.between(F.lit(STUDY_START), F.lit(STUDY_END))).alias("outside_period"),
        F.count_if(~F.coalesce(root_ok, F.lit(False))).alias("bad_root"),
        F.count_if(F.col("ActionGeo_CountryCode").isNull()).alias("null_country"),
    )
    repeated = (
        raw_events.groupBy("GLOBALEVENTID")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_id"))
    )
    m = clean_mentions(raw_mentions)
    mn = m.agg(
        F.count_if(F.col("event_id").isNull()).alias("null_id"),
        F.count_if(F.col("event_ts").isNull() | F.col("mention_ts").isNull()).alias("bad_time"),
        F.count_if(F.col("confidence").isNull()).alias("null_confidence"),
        F.count_if(F.col("delay_seconds") < 0).alias("negative_delay"),
    )
    per_id = raw_mentions.where(F.col("GLOBALEVENTID").isNotNull()).groupBy("GLOBALEVENTID").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = raw_events.select("GLOBALEVENTID").distinct()
    orphan = per_id.join(known, "GLOBALEVENTID", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphan")
    )
    exact = (
        raw_mentions.groupBy(*raw_mentions.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_repeat"))
    )

    def tagged(df: DataFrame, table: str) -> DataFrame:
        return _rows(df, "rule", "rows").select(F.lit(table).alias("table_name"), "rule", F.col("rows").cast("long"))

    return (
        tagged(ev, "news_events")
        .unionByName(tagged(repeated, "news_events"))
        .unionByName(tagged(mn, "news_mentions"))
        .unionByName(tagged(orphan, "news_mentions"))
        .unionByName(tagged(exact, "news_mentions"))
    )


# DuckDB SQL stating the results.
ROW_COUNTS_SQL = f"""
SELECT 'raw_events' AS stage, count(*) AS rows FROM news_events
UNION ALL SELECT 'clean_events', count(*) FROM ({CLEAN_EVENTS_SQL})
UNION ALL SELECT 'raw_mentions', count(*) FROM news_mentions
UNION ALL SELECT 'confident_mentions', count(*) FROM news_mentions WHERE Confidence > 20
UNION ALL SELECT 'relevant_mentions', count(*) FROM {R}
"""

MENTION_PERIOD_SQL = f"""
SELECT min(mention_ts) AS first_mention_ts, max(mention_ts) AS last_mention_ts FROM ({CLEAN_MENTIONS_SQL})
"""

MENTIONED_EVENT_PERIOD_SQL = f"""
SELECT min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts FROM ({CLEAN_MENTIONS_SQL})
"""

EVENT_PERIOD_SQL = f"""
SELECT min(event_date) AS first_event_date, max(event_date) AS last_event_date FROM ({CLEAN_EVENTS_SQL})
"""

MENTIONS_BY_TYPE_SQL = f"""
SELECT t.mention_type, t.mentions, l.label
FROM (SELECT mention_type, count(event_id) AS mentions FROM {R} GROUP BY mention_type) t
LEFT JOIN (SELECT code, label FROM code_labels WHERE code_kind = 'mention_type') l
  ON CAST(t.mention_type AS VARCHAR) = l.code
"""

SOURCE_COUNT_SQL = f"""
SELECT count(*) AS sources FROM (SELECT DISTINCT source FROM {R})
"""

CONFIDENCE_DISTRIBUTION_SQL = """
SELECT Confidence AS confidence, count(*) AS mentions, count(*) / sum(count(*)) OVER () AS share
FROM news_mentions GROUP BY Confidence
"""

CONFIDENCE_BY_TYPE_SQL = """
SELECT MentionType AS mention_type, Confidence AS confidence, count(*) AS mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY MentionType) AS share
FROM news_mentions GROUP BY MentionType, Confidence
"""

DISTINCT_EVENTS_SQL = f"""
SELECT DISTINCT event_id, event_ts FROM {R}
"""

VALIDATE_RAW_TABLES_SQL = f"""
WITH ev AS (
  SELECT *, CASE WHEN regexp_full_match(Day_DATE, '[0-9]{{8}}')
                 THEN CAST(try_strptime(Day_DATE, '%Y%m%d') AS DATE) END AS d
  FROM news_events),
m AS ({CLEAN_MENTIONS_SQL})
SELECT 'news_events' AS table_name, 'bad_day' AS rule, count(*) FILTER (WHERE d IS NULL) AS rows FROM ev
UNION ALL SELECT 'news_events', 'outside_period',
  count(*) FILTER (WHERE d IS NOT NULL AND NOT d BETWEEN DATE '2015-02-18' AND DATE '2017-09-21') FROM ev
UNION ALL SELECT 'news_events', 'bad_root',
  count(*) FILTER (WHERE EventRootCode IS NULL OR EventRootCode NOT IN
    ('01','02','03','04','05','06','07','08','09','10','11','12','13','14','15','16','17','18','19','20')) FROM ev
UNION ALL SELECT 'news_events', 'null_country', count(*) FILTER (WHERE ActionGeo_CountryCode IS NULL) FROM ev
UNION ALL SELECT 'news_events', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT GLOBALEVENTID, count(*) AS n FROM news_events GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'news_mentions', 'null_id', count(*) FILTER (WHERE event_id IS NULL) FROM m
UNION ALL SELECT 'news_mentions', 'bad_time', count(*) FILTER (WHERE event_ts IS NULL OR mention_ts IS NULL) FROM m
UNION ALL SELECT 'news_mentions', 'null_confidence', count(*) FILTER (WHERE confidence IS NULL) FROM m
UNION ALL SELECT 'news_mentions', 'negative_delay', count(*) FILTER (WHERE delay_seconds < 0) FROM m
UNION ALL SELECT 'news_mentions', 'orphan', count(*) FROM news_mentions
  WHERE GLOBALEVENTID IS NOT NULL AND GLOBALEVENTID NOT IN (SELECT GLOBALEVENTID FROM news_events WHERE GLOBALEVENTID IS NOT NULL)
UNION ALL SELECT 'news_mentions', 'exact_repeat', (SELECT count(*) FROM news_mentions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM news_mentions))
"""
