"""Per-event media attention: an event's share of all mentions in its window.

An event instance is a distinct (event id, event time) pair among relevant
mentions. Its window runs from its UTC day ``e`` to ``add_months(e, 2)``
(day clamped to the month end); when ``e`` is the last day of its month, the
last day of the month two months later is inside too. Time of day is
ignored, so the window depends on the event day alone.

* own window mentions: relevant mentions of the same id inside the window;
* mention pool: relevant mentions of any event inside the window;
* attention: own ÷ pool.

A literal formulation compares every event with every mention. Here both
counts become lookups in running totals instead: mentions are counted per day
(per id and day for the own counts), and each window is the difference of two
cumulative totals, plus the count of one extra day for month-end events. The
lookups are rows unioned into the daily counts and resolved by one running
sum. Per-id work is bounded by the number of days an id has mentions, so a
story with a huge number of mentions costs no more than its days; the global
table is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.dates import utc_date
from newslens.operators.coverage import R

# Length of an event's attention window, in calendar months.
WINDOW_MONTHS = 2


def _probes(e_date: Column, months: int) -> Column:
    """Signed cumulative-total lookups whose sum is the count inside the window."""
    upper = F.add_months(e_date, months)
    last = F.last_day(upper)
    base = F.array(
        F.struct(upper.alias("at"), F.lit(1).alias("sign")),
        F.struct(F.date_sub(e_date, 1).alias("at"), F.lit(-1).alias("sign")),
    )
    extra = F.array(
        F.struct(last.alias("at"), F.lit(1).alias("sign")),
        F.struct(F.date_sub(last, 1).alias("at"), F.lit(-1).alias("sign")),
    )
    month_end = (e_date == F.last_day(e_date)) & (last > upper)
    return F.when(month_end, F.concat(base, extra)).otherwise(base)


def mention_days(relevant: DataFrame) -> DataFrame:
    """``(event_id, event_ts, m_date, n)``: relevant mentions per event time and report day.

    Every later step reads this reduced table instead of the mentions. It
    is combined map-side and shuffled on all three keys, so a story with a
    huge number of mentions spreads over its days rather than landing in
    one task.
    """
    return relevant.groupBy("event_id", "event_ts", utc_date("mention_ts").alias("m_date")).agg(
        F.count(F.lit(1)).alias("n")
    )


def instance_days(days: DataFrame) -> DataFrame:
    """``(event_id, e_date, instances)``: distinct event times per id and UTC day."""
    pairs = days.select("event_id", "event_ts").distinct()
    return pairs.groupBy("event_id", utc_date("event_ts").alias("e_date")).agg(
        F.count(F.lit(1)).alias("instances")
    )


def daily_pool(days: DataFrame, instances: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """``(e_date, pool)``: relevant mentions with an id inside each event day's window.

    Bounded by the number of distinct event days (the calendar), whatever
    the number of mentions.
    """
    daily = days.where(F.col("event_id").isNotNull()).groupBy(F.col("m_date").alias("at")).agg(F.sum("n").alias("n"))
    event_days = instances.select("e_date").distinct()
    probes = event_days.select("e_date", F.explode(_probes(F.col("e_date"), months)).alias("p")).select(
        "e_date", F.col("p.at").alias("at"), F.col("p.sign").cast("long").alias("weight")
    )
    data = daily.select(
        "at", "n", F.lit(0).alias("_kind"), F.lit(None).cast("date").alias("e_date"), F.lit(None).cast("long").alias("weight")
    )
    asks = probes.select("at", F.lit(0).cast("long").alias("n"), F.lit(1).alias("_kind"), "e_date", "weight")
    # One ordered pass over a table with a few rows per calendar day.
    w = Window.orderBy("at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = (
        data.unionByName(asks)
        .select("e_date", "_kind", "weight", F.sum("n").over(w).alias("running"))
        .where(F.col("_kind") == 1)
    )
    return looked_up.groupBy("e_date").agg(F.sum(F.col("weight") * F.col("running")).alias("pool"))


def _pool_per_id(days: DataFrame, instances: DataFrame, months: int) -> DataFrame:
    pool = F.broadcast(daily_pool(days, instances, months))
    return (
        instances.join(pool, "e_date", "inner")
        .groupBy("event_id")
        .agg(F.sum(F.col("instances") * F.col("pool")).alias("mentions_pool"))
    )


def _own_per_id(days: DataFrame, instances: DataFrame, months: int) -> DataFrame:
    # Rows of several event times on one day simply add up in the running sum,
    # so the per-day table feeds the window without another aggregation.
    daily = days.where(F.col("event_id").isNotNull()).select("event_id", F.col("m_date").alias("at"), "n")
    probes = (
        instances.where(F.col("event_id").isNotNull())
        .select("event_id", "instances", F.explode(_probes(F.col("e_date"), months)).alias("p"))
        .select("event_id", F.col("p.at").alias("at"), (F.col("p.sign") * F.col("instances")).cast("long").alias("weight"))
    )
    data = daily.select("event_id", "at", "n", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("weight"))
    asks = probes.select("event_id", "at", F.lit(0).cast("long").alias("n"), F.lit(1).alias("_kind"), "weight")
    w = Window.partitionBy("event_id").orderBy("at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = (
        data.unionByName(asks)
        .select("event_id", "_kind", "weight", F.sum("n").over(w).alias("running"))
        .where(F.col("_kind") == 1)
    )
    totals = looked_up.groupBy("event_id").agg(F.sum(F.col("weight") * F.col("running")).alias("mentions_count"))
    return totals.where(F.col("mentions_count") > 0)


def stage_mention_days(spark: SparkSession, relevant: DataFrame, path: str) -> DataFrame:
    """Writes :func:`mention_days` to ``path`` and continues from the written table.

    The pool and own-count branches each read the per-day table. Written
    once to shared storage, it is aggregated and shuffled once instead of
    once per branch, and its lineage is cut.
    """
    mention_days(relevant).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pool_from_days(days: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """``(event_id, mentions_pool)`` from a per-day mention table."""
    return _pool_per_id(days, instance_days(days), months)


def own_from_days(days: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """``(event_id, mentions_count)`` from a per-day mention table."""
    return _own_per_id(days, instance_days(days), months)


def attention_from_days(days: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Own mentions, pool and their ratio from a per-day mention table, for ids in both."""
    instances = instance_days(days)
    own = _own_per_id(days, instances, months)
    pool = _pool_per_id(days, instances, months)
    return own.join(pool, "event_id", "inner").select(
        "event_id",
        "mentions_count",
        "mentions_pool",
        F.try_divide(F.col("mentions_count").cast("double"), F.col("mentions_pool")).alias("attention"),
    )


def mention_pool(relevant: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """``(event_id, mentions_pool)`` summed over each id's instances; NULL id included."""
    return pool_from_days(mention_days(relevant), months)


def own_window_mentions(relevant: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """``(event_id, mentions_count)``: own mentions inside each instance's window, summed.

    Ids whose total is zero are left out; NULL ids have no own mentions.
    """
    return own_from_days(mention_days(relevant), months)


def event_attention(relevant: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Own mentions, pool and their ratio, for ids present in both."""
    return attention_from_days(mention_days(relevant), months)


# DuckDB SQL stating the results: the literal window comparison of every instance
# with every mention, which the operators above avoid.
_WINDOWED = f"""
WITH r AS (SELECT *, CAST(event_ts AS DATE) AS e_day, CAST(mention_ts AS DATE) AS m_day FROM {R}),
inst AS (SELECT DISTINCT event_id, event_ts, CAST(event_ts AS DATE) AS e FROM r)
"""

_INSIDE = """
(r.m_day BETWEEN i.e AND CAST(i.e + INTERVAL 2 MONTH AS DATE)
 OR (i.e = last_day(i.e) AND r.m_day = last_day(CAST(i.e + INTERVAL 2 MONTH AS DATE))))
"""

MENTION_POOL_SQL = f"""
{_WINDOWED}
SELECT i.event_id, CAST(count(r.event_id) AS BIGINT) AS mentions_pool
FROM inst i LEFT JOIN r ON r.event_id IS NOT NULL AND {_INSIDE}
GROUP BY i.event_id
"""

OWN_WINDOW_MENTIONS_SQL = f"""
{_WINDOWED}
SELECT i.event_id, count(*) AS mentions_count
FROM inst i JOIN r ON r.event_id = i.event_id AND {_INSIDE}
GROUP BY i.event_id
"""

EVENT_ATTENTION_SQL = f"""
SELECT o.event_id, o.mentions_count, p.mentions_pool,
       CAST(o.mentions_count AS DOUBLE) / p.mentions_pool AS attention
FROM ({OWN_WINDOW_MENTIONS_SQL}) o JOIN ({MENTION_POOL_SQL}) p ON o.event_id = p.event_id
"""
