"""Event types: stability scores, quad classes, root codes and extreme events.

Extreme events are the peaceful (root codes 01-03) and violent (18-20) ones;
one filter tags both classes, so the two never overlap and the table is
scanned once. Shares of a worldwide total are computed on the aggregated
rows, which are bounded by the code lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.codes import EXTREME_ROOT_CODES, STUDY_COUNTRIES, event_class, with_label
from newslens.operators.filters import in_countries
from newslens.operators.coverage import (
    COVERAGE_BY_QUAD_SQL,
    EVENT_COVERAGE_ALL_SQL,
    E,
    R,
    coverage_by_quad,
    event_coverage_all,
    matched_counts,
    with_share,
)
from newslens.operators.profile import MENTIONS_BY_TYPE_SQL, mentions_by_type

EVENT_COLUMNS = ["event_id", "event_month", "country", "root_code", "event_class"]


def extreme_events(events: DataFrame) -> DataFrame:
    """Peaceful and violent clean events, each tagged with its class."""
    tagged = events.withColumn("event_class", event_class("root_code"))
    return tagged.where(F.col("event_class").isNotNull()).select(*EVENT_COLUMNS)


def _share_of_rows(events: DataFrame, key: str) -> DataFrame:
    """Events with an id per value, and their share of all event rows."""
    per_value = events.groupBy(key).agg(
        F.count("event_id").alias("events"), F.count(F.lit(1)).alias("_rows")
    )
    total_rows = F.sum("_rows").over(Window.partitionBy())
    return per_value.withColumn("share", F.try_divide(F.col("events"), total_rows)).drop("_rows")


def goldstein_distribution(events: DataFrame) -> DataFrame:
    """Events with an id per score, and their share of all clean event rows."""
    return _share_of_rows(events, "goldstein").select("goldstein", "events", "share")


def events_by_quad(events: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Clean events with an id per quad class, with the class name."""
    per_class = events.groupBy("quad_class").agg(F.count("event_id").alias("events"))
    return with_label(per_class, code_labels, "quad_class", F.col("quad_class").cast("string")).select(
        "quad_class", "events", "label"
    )


def root_code_distribution(events: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Share of clean events per root code, with the code's name."""
    shares = _share_of_rows(events, "root_code")
    return with_label(shares, code_labels, "root_code", F.col("root_code")).select(
        "root_code", "events", "share", "label"
    )


def quad_coverage_rate(events: DataFrame, relevant: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Per quad class: clean events, matched mentions and mentions per event.

    Classes differ widely in size, so mentions per event (not the raw
    mentions total) is what compares the attention a class receives. One
    pass over the event rows gives both counts per class.
    """
    per_class = (
        event_coverage_all(events, relevant)
        .groupBy("quad_class")
        .agg(F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("mentions"), F.lit(0)).alias("mentions"))
        .withColumn("mentions_per_event", F.try_divide(F.col("mentions").cast("double"), F.col("events")))
    )
    return with_label(per_class, code_labels, "quad_class", F.col("quad_class").cast("string")).select(
        "quad_class", "label", "events", "mentions", "mentions_per_event"
    )


def extreme_share_by_country(events: DataFrame) -> DataFrame:
    """Per country and extreme root code, the share of all extreme events."""
    per_pair = extreme_events(events).groupBy("country", "root_code").agg(F.count(F.lit(1)).alias("events"))
    return with_share(per_pair, "events", "share")


def extreme_events_by_month(events: DataFrame) -> DataFrame:
    """Extreme events per event month, root code and country."""
    return extreme_events(events).groupBy("event_month", "root_code", "country").agg(
        F.count(F.lit(1)).alias("events")
    )


def _in_countries(events: DataFrame, countries: list[str] | None) -> DataFrame:
    return events if countries is None else in_countries(events, countries)


def extreme_mean_coverage(events: DataFrame, relevant: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """Mean relevant mentions per mentioned extreme event, by country and root code.

    Mentions are counted per id before the join; an event id repeated in the
    events counts its mentions once per row, as a row-level pairing would.
    """
    ext = _in_countries(extreme_events(events), countries)
    per_event = (
        ext.select("event_id", "country", "root_code")
        .join(matched_counts(relevant), "event_id", "inner")
        .groupBy("country", "root_code", "event_id")
        .agg(F.sum("n").alias("n"))
    )
    return per_event.groupBy("country", "root_code").agg(F.avg("n").alias("mean_mentions"))


def event_coverage_by_type(events: DataFrame, relevant: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """Matched mentions per (event, country, root code), for every root code."""
    ev = _in_countries(events, countries).select("event_id", "country", "root_code")
    return (
        ev.join(matched_counts(relevant), "event_id", "inner")
        .groupBy("event_id", "country", "root_code")
        .agg(F.sum("n").alias("mentions"))
    )


def class_activity(events: DataFrame) -> DataFrame:
    """Peaceful and violent events per country and month, plus whole-period totals.

    One grouping-sets aggregate produces both levels in a single pass.
    """
    ext = extreme_events(events)
    grouped = ext.groupingSets(
        [["country", "event_class", "event_month"], ["country", "event_class"]],
        "country",
        "event_class",
        "event_month",
    ).agg(F.count(F.lit(1)).alias("events"), F.grouping("event_month").alias("_all"))
    level = F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("month"))
    return grouped.select("country", "event_class", level.alias("level"), "event_month", "events")


def class_mean_coverage(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per country and class, the unweighted mean of the per-root-code means."""
    means = extreme_mean_coverage(events, relevant)
    return (
        means.withColumn("event_class", event_class("root_code"))
        .groupBy("country", "event_class")
        .agg(F.avg("mean_mentions").alias("mean_of_means"))
    )


def pivot_country_type(events: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """Country × extreme root code matrix of worldwide extreme-event shares.

    Shares are computed over all countries first, then the chosen countries
    are kept. The pivot values are listed explicitly, so no extra job runs
    to discover them.
    """
    keep = STUDY_COUNTRIES if countries is None else countries
    shares = extreme_share_by_country(events).where(F.col("country").isin(keep))
    wide = shares.groupBy("country").pivot("root_code", EXTREME_ROOT_CODES).agg(F.first("share"))
    return wide.select("country", *[F.col(code).alias(f"r{code}") for code in EXTREME_ROOT_CODES])


def category_shares(
    events: DataFrame, relevant: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Labelled 0-100 shares behind three pie charts."""
    types = mentions_by_type(relevant, code_labels).select(
        F.lit("mention_types").alias("chart"), F.col("mention_type").cast("string").alias("code"), "label",
        F.col("mentions").alias("value"),
    )
    quad_events = events_by_quad(events, code_labels).select(
        F.lit("quad_events").alias("chart"), F.col("quad_class").cast("string").alias("code"), "label",
        F.col("events").alias("value"),
    )
    quad_mentions = coverage_by_quad(events, relevant, code_labels).select(
        F.lit("quad_mentions").alias("chart"), F.col("quad_class").cast("string").alias("code"), "label",
        F.col("mentions").alias("value"),
    )
    charts = types.unionByName(quad_events).unionByName(quad_mentions)
    return with_share(charts, "value", "pct", 100.0, over=["chart"])


# DuckDB SQL stating the results.
_EXTREME = f"""
(SELECT event_id, event_month, country, root_code,
        CASE WHEN TRY_CAST(root_code AS INTEGER) BETWEEN 1 AND 3 THEN 'peaceful'
             WHEN TRY_CAST(root_code AS INTEGER) BETWEEN 18 AND 20 THEN 'violent' END AS event_class
 FROM {E} WHERE TRY_CAST(root_code AS INTEGER) BETWEEN 1 AND 3 OR TRY_CAST(root_code AS INTEGER) BETWEEN 18 AND 20)
"""

EXTREME_EVENTS_SQL = f"SELECT * FROM {_EXTREME}"

GOLDSTEIN_DISTRIBUTION_SQL = f"""
SELECT goldstein, count(event_id) AS events, count(event_id) / sum(count(*)) OVER () AS share
FROM {E} GROUP BY goldstein
"""

EVENTS_BY_QUAD_SQL = f"""
SELECT q.quad_class, q.events, l.label
FROM (SELECT quad_class, count(event_id) AS events FROM {E} GROUP BY quad_class) q
LEFT JOIN (SELECT code, label FROM code_labels WHERE code_kind = 'quad_class') l
  ON CAST(q.quad_class AS VARCHAR) = l.code
"""

ROOT_CODE_DISTRIBUTION_SQL = f"""
SELECT q.root_code, q.events, q.share, l.label
FROM (SELECT root_code, count(event_id) AS events, count(event_id) / sum(count(*)) OVER () AS share
      FROM {E} GROUP BY root_code) q
LEFT JOIN (SELECT code, label FROM code_labels WHERE code_kind = 'root_code') l ON q.root_code = l.code
"""

EXTREME_SHARE_BY_COUNTRY_SQL = f"""
SELECT country, root_code, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM {_EXTREME} GROUP BY country, root_code
"""

EXTREME_EVENTS_BY_MONTH_SQL = f"""
SELECT event_month, root_code, country, count(*) AS events FROM {_EXTREME} GROUP BY 1, 2, 3
"""

EXTREME_MEAN_COVERAGE_SQL = f"""
SELECT country, root_code, avg(n) AS mean_mentions FROM (
  SELECT x.country, x.root_code, x.event_id, count(*) AS n
  FROM {_EXTREME} x JOIN {R} r ON r.event_id = x.event_id
  GROUP BY 1, 2, 3)
GROUP BY country, root_code
"""

EVENT_COVERAGE_BY_TYPE_SQL = f"""
SELECT e.event_id, e.country, e.root_code, count(*) AS mentions
FROM {E} e JOIN {R} r ON r.event_id = e.event_id GROUP BY 1, 2, 3
"""

CLASS_ACTIVITY_SQL = f"""
SELECT country, event_class, 'month' AS level, event_month, count(*) AS events
FROM {_EXTREME} GROUP BY country, event_class, event_month
UNION ALL
SELECT country, event_class, 'all', CAST(NULL AS DATE), count(*) FROM {_EXTREME} GROUP BY country, event_class
"""

CLASS_MEAN_COVERAGE_SQL = f"""
SELECT country,
       CASE WHEN TRY_CAST(root_code AS INTEGER) <= 3 THEN 'peaceful' ELSE 'violent' END AS event_class,
       avg(mean_mentions) AS mean_of_means
FROM ({EXTREME_MEAN_COVERAGE_SQL}) GROUP BY 1, 2
"""

PIVOT_COUNTRY_TYPE_SQL = f"""
SELECT country,
       max(share) FILTER (WHERE root_code = '01') AS r01, max(share) FILTER (WHERE root_code = '02') AS r02,
       max(share) FILTER (WHERE root_code = '03') AS r03, max(share) FILTER (WHERE root_code = '18') AS r18,
       max(share) FILTER (WHERE root_code = '19') AS r19, max(share) FILTER (WHERE root_code = '20') AS r20
FROM ({EXTREME_SHARE_BY_COUNTRY_SQL}) WHERE country IN ('US', 'AS', 'SY', 'PK') GROUP BY country
"""

CATEGORY_SHARES_SQL = f"""
WITH c AS (
  SELECT 'mention_types' AS chart, CAST(mention_type AS VARCHAR) AS code, label, mentions AS value
  FROM ({MENTIONS_BY_TYPE_SQL})
  UNION ALL
  SELECT 'quad_events', CAST(quad_class AS VARCHAR), label, events FROM ({EVENTS_BY_QUAD_SQL})
  UNION ALL
  SELECT 'quad_mentions', CAST(quad_class AS VARCHAR), label, mentions FROM ({COVERAGE_BY_QUAD_SQL}))
SELECT chart, code, label, value, 100.0 * value / sum(value) OVER (PARTITION BY chart) AS pct FROM c
"""

QUAD_COVERAGE_RATE_SQL = f"""
SELECT q.quad_class, l.label, q.events, q.mentions, CAST(q.mentions AS DOUBLE) / q.events AS mentions_per_event
FROM (SELECT quad_class, count(*) AS events, CAST(coalesce(sum(mentions), 0) AS BIGINT) AS mentions
      FROM ({EVENT_COVERAGE_ALL_SQL}) GROUP BY quad_class) q
LEFT JOIN (SELECT code, label FROM code_labels WHERE code_kind = 'quad_class') l
  ON CAST(q.quad_class AS VARCHAR) = l.code
"""
