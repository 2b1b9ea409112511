"""Coverage: how many relevant mentions events receive.

A mention matches every clean event row with its id; mentions of ids that
are not among the clean events drop. Wherever the report only needs counts,
mentions are first reduced to one row per event id (or per id and the
mention-side key) with a map-side partial aggregate, and only then joined to
the events. That keeps the shuffle to the size of the event table even when a
single story draws a third of all mentions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.codes import with_label
from newslens.operators.prepare import CLEAN_EVENTS_SQL, RELEVANT_MENTIONS_SQL


def mentions_per_event(relevant: DataFrame) -> DataFrame:
    """``(event_id, mentions)`` for every id among the mentions.

    Ids absent from the events count too. NULL ids form one group whose
    count is 0, because a NULL id is not counted.
    """
    return relevant.groupBy("event_id").agg(F.count("event_id").alias("mentions"))


def matched_counts(relevant: DataFrame, *mention_keys: Column | str) -> DataFrame:
    """Mentions with a non-NULL id, counted per id and optional mention keys."""
    keys = [F.col(k) if isinstance(k, str) else k for k in mention_keys]
    return (
        relevant.where(F.col("event_id").isNotNull())
        .groupBy(F.col("event_id"), *keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def matched_totals(
    events: DataFrame,
    relevant: DataFrame,
    event_keys: list[Column | str],
    mention_keys: list[Column | str] = (),
    out: str = "mentions",
) -> DataFrame:
    """Number of (mention, event row) matches per event and mention keys.

    Mentions are counted per id first, then joined to the event rows of that
    id, so each repeated event row counts its matches again, exactly as a
    row-level join would, but the join carries one row per id.
    """
    counts = matched_counts(relevant, *mention_keys)
    ev_keys = [F.col(k) if isinstance(k, str) else k for k in event_keys]
    ev = events.select("event_id", *ev_keys)
    joined = ev.join(counts, "event_id", "inner")
    group_cols = [c for c in ev.columns if c != "event_id"] + [
        c for c in counts.columns if c not in ("event_id", "n")
    ]
    return joined.groupBy(*group_cols).agg(F.sum("n").alias(out))


def with_share(df: DataFrame, value: str, out: str, scale: float = 1.0, over: list[str] = ()) -> DataFrame:
    """Adds ``scale × value ÷ total`` where the total is over ``over`` groups.

    Meant for aggregated reports whose row count is bounded by a code list
    (countries, types, scores): the window gathers those few rows, and no
    second pass over the facts is needed.
    """
    w = Window.partitionBy(*over)
    return df.withColumn(out, F.try_divide(F.lit(scale) * F.col(value), F.sum(value).over(w)))


def country_coverage_bias(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Mentions of each country's events beside what events of the same types get worldwide on average.

    A ratio below 1 means that the country is overlooked. Events are reduced to
    one row per country and root code, from which the worldwide means follow.
    """
    counted = events.select("event_id", "country", "root_code").join(matched_counts(relevant), "event_id", "left")
    cells = counted.groupBy("country", "root_code").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("n").isNull()).alias("unreported"), F.coalesce(F.sum("n"), F.lit(0)).alias("mentions")
    )
    alike = Window.partitionBy("root_code")
    cells = cells.withColumn("expected", F.col("events") * F.sum("mentions").over(alike) / F.sum("events").over(alike))
    sums = cells.groupBy("country").agg(*(F.sum(c).alias(c) for c in ("events", "unreported", "mentions", "expected")))
    return sums.withColumn("ratio", F.try_divide("mentions", "expected"))


def event_coverage(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per clean event row whose id has relevant mentions: its count and score."""
    counts = matched_counts(relevant)
    return (
        events.select("event_id", "goldstein")
        .join(counts, "event_id", "inner")
        .select("event_id", F.col("n").alias("mentions"), "goldstein")
    )


def event_coverage_all(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Every clean event row with its quad class and count; NULL when unmentioned."""
    counts = matched_counts(relevant)
    return (
        events.select("event_id", "quad_class")
        .join(counts, "event_id", "left")
        .select("event_id", "quad_class", F.col("n").alias("mentions"))
    )


def enrich_mentions(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """One row per (mention, event row) match, with the event's attributes.

    This is a row-level join. A story with a huge share of mentions makes one
    join key hot; adaptive execution splits that partition (skew join) since
    the event side of any one id is only a few rows.
    """
    ev = events.select("event_id", "country", "root_code", "goldstein", "event_month")
    m = relevant.where(F.col("event_id").isNotNull()).select(
        "event_id", "mention_ts", "source", "confidence"
    )
    return m.join(ev, "event_id", "inner").select(
        "event_id", "mention_ts", "source", "confidence", "country", "root_code", "goldstein", "event_month"
    )


def country_attention(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Coverage per country and its 0-100 share of all matched mentions.

    NULL country is a group of its own and part of the total.
    """
    per_country = matched_totals(events, relevant, ["country"], out="coverage")
    return with_share(per_country, "coverage", "attention", 100.0)


def top_countries_by_attention(events: DataFrame, relevant: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` countries with the most coverage, with their share of all matched mentions; ties to the smaller code, NULL last."""
    order = F.desc("coverage"), F.asc_nulls_last("country")
    top = country_attention(events, relevant).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "coverage", "attention")


# Event attributes a coverage total can be grouped by, each rendered as text.
ATTRIBUTES = {
    "EventRootCode": lambda: F.col("root_code"),
    "QuadClass": lambda: F.col("quad_class").cast("string"),
    "ActionGeo_CountryCode": lambda: F.col("country"),
    "GoldsteinScale": lambda: F.col("goldstein").cast("string"),
    "MonthYear_Date": lambda: F.date_format("event_month", "yyyyMM"),
}


def coverage_by_attribute(events: DataFrame, relevant: DataFrame, attribute: str = "GoldsteinScale") -> DataFrame:
    """Total matched mentions per value of one event attribute, shown as text."""
    if attribute not in ATTRIBUTES:
        raise ValueError(f"unknown attribute {attribute!r}; expected one of {sorted(ATTRIBUTES)}")
    ev = events.select("event_id", ATTRIBUTES[attribute]().alias("attribute_value"))
    return matched_totals(ev, relevant, ["attribute_value"])


def coverage_by_goldstein(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per score: total mentions and mean mentions per mentioned event row."""
    return (
        event_coverage(events, relevant)
        .groupBy("goldstein")
        .agg(
            F.sum("mentions").alias("total_mentions"),
            F.avg("mentions").alias("mean_mentions"),
        )
    )


def coverage_by_quad(events: DataFrame, relevant: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Total mentions per quad class; a class whose events drew none shows NULL."""
    per_class = (
        event_coverage_all(events, relevant)
        .groupBy("quad_class")
        .agg(F.sum("mentions").alias("mentions"))
    )
    return with_label(per_class, code_labels, "quad_class", F.col("quad_class").cast("string")).select(
        "quad_class", "mentions", "label"
    )


# DuckDB SQL stating the results for the queries above. E and R are the clean events
# and the relevant mentions as parenthesised subqueries, shared by the SQL of
# every operator module.
E = f"({CLEAN_EVENTS_SQL})"
R = f"({RELEVANT_MENTIONS_SQL})"

COUNTRY_COVERAGE_BIAS_SQL = f"""
WITH n AS (SELECT event_id, count(*) AS n FROM {R} GROUP BY event_id),
c AS (SELECT country, root_code, coalesce(n, 0) AS n FROM ({CLEAN_EVENTS_SQL}) LEFT JOIN n USING (event_id)),
x AS (SELECT *, avg(n) OVER (PARTITION BY root_code) AS typical FROM c)
SELECT country, count(*) AS events, count(*) FILTER (WHERE n = 0) AS unreported, CAST(sum(n) AS BIGINT) AS mentions,
       sum(typical) AS expected, CASE WHEN sum(typical) > 0 THEN sum(n) / sum(typical) END AS ratio
FROM x GROUP BY country
"""

MENTIONS_PER_EVENT_SQL = f"""
SELECT event_id, count(event_id) AS mentions FROM {R} GROUP BY event_id
"""

EVENT_COVERAGE_SQL = f"""
SELECT e.event_id, c.mentions, e.goldstein
FROM {E} e JOIN (SELECT event_id, count(*) AS mentions FROM {R} GROUP BY event_id) c
  ON e.event_id = c.event_id
"""

EVENT_COVERAGE_ALL_SQL = f"""
SELECT e.event_id, e.quad_class, c.mentions
FROM {E} e LEFT JOIN (SELECT event_id, count(*) AS mentions FROM {R} GROUP BY event_id) c
  ON e.event_id = c.event_id
"""

ENRICH_MENTIONS_SQL = f"""
SELECT r.event_id, r.mention_ts, r.source, r.confidence, e.country, e.root_code, e.goldstein, e.event_month
FROM {R} r JOIN {E} e ON r.event_id = e.event_id
"""

COUNTRY_ATTENTION_SQL = f"""
SELECT country, CAST(coverage AS BIGINT) AS coverage,
       100.0 * coverage / sum(coverage) OVER () AS attention
FROM (SELECT e.country, count(*) AS coverage
      FROM {R} r JOIN {E} e ON r.event_id = e.event_id
      GROUP BY e.country)
"""

COVERAGE_BY_GOLDSTEIN_ATTRIBUTE_SQL = f"""
SELECT CAST(e.goldstein AS VARCHAR) AS attribute_value, count(*) AS mentions
FROM {R} r JOIN {E} e ON r.event_id = e.event_id
GROUP BY 1
"""

COVERAGE_BY_GOLDSTEIN_SQL = f"""
SELECT goldstein, CAST(sum(mentions) AS BIGINT) AS total_mentions, avg(mentions) AS mean_mentions
FROM ({EVENT_COVERAGE_SQL}) GROUP BY goldstein
"""

COVERAGE_BY_QUAD_SQL = f"""
SELECT q.quad_class, q.mentions, l.label
FROM (SELECT quad_class, CAST(sum(mentions) AS BIGINT) AS mentions
      FROM ({EVENT_COVERAGE_ALL_SQL}) GROUP BY quad_class) q
LEFT JOIN (SELECT code, label FROM code_labels WHERE code_kind = 'quad_class') l
  ON CAST(q.quad_class AS VARCHAR) = l.code
"""

TOP_COUNTRIES_BY_ATTENTION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY coverage DESC, country NULLS LAST) AS INTEGER) AS rank, country, coverage, attention
FROM ({COUNTRY_ATTENTION_SQL}) ORDER BY coverage DESC, country NULLS LAST LIMIT 20
"""
