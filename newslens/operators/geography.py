"""Activity and coverage by country, country codes, and map scales.

Countries are FIPS 10-4 codes as the feed writes them; ISO codes and names
come from a broadcast join with the small ``country_codes`` table. Reports
whose rows are countries (or country-months) are bounded by the list of
codes, so their global statistics (totals, extremes, bounds) use windows
over those few aggregated rows, never over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.codes import UNMAPPABLE_FIPS, is_mappable, with_iso
from newslens.functions.dates import month_end_epoch, utc_month
from newslens.operators.coverage import COUNTRY_ATTENTION_SQL, E, R, country_attention, matched_totals, with_share

# Size of the country ranking.
TOP_COUNTRIES = 10
# Cuts splitting countries into low and high groups: events, and attention on the 0-100 scale.
ACTIVITY_CUT = 33
ATTENTION_CUT = 0.05431
# Left-closed band edges of country coverage for map legends.
MAGNITUDE_EDGES = [0, 24_000, 240_000, 2_400_000, 24_000_000, 240_000_000]
# The study's months: 2015-02 through 2017-09.
GRID_FIRST_MONTH = "2015-02-01"
GRID_MONTHS = 32


def events_by_country(events: DataFrame) -> DataFrame:
    """Activity: clean events with an id, per country (NULL is a group)."""
    return events.groupBy("country").agg(F.count("event_id").alias("human_activity"))


def events_by_country_month(events: DataFrame) -> DataFrame:
    """Clean events per event month and country."""
    return events.groupBy("event_month", "country").agg(F.count(F.lit(1)).alias("events"))


def mentions_by_country_month(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Matched mentions per event country and UTC month of the report."""
    return matched_totals(events, relevant, ["country"], [utc_month("mention_ts").alias("mention_month")]).select(
        "country", "mention_month", "mentions"
    )


def country_monthly_attention(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per country and report month: matched mentions and their 0-100 share of that month's matches.

    Attention over time: each month's coverage of a country relative to all
    matched coverage of the same month, so months with more reporting overall
    do not look like more attention. The share is a window over one month's
    country rows, bounded by the number of countries.
    """
    cells = mentions_by_country_month(events, relevant)
    return with_share(cells, "mentions", "attention", 100.0, over=["mention_month"]).select(
        "country", "mention_month", "mentions", "attention"
    )


def country_totals(events: DataFrame, relevant: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Events and mentions per mappable country over the whole period, with ISO codes."""
    ev = (
        events_by_country_month(events)
        .where(is_mappable("country"))
        .groupBy("country")
        .agg(F.sum("events").alias("events"))
    )
    mn = (
        mentions_by_country_month(events, relevant)
        .where(is_mappable("country"))
        .groupBy("country")
        .agg(F.sum("mentions").alias("mentions"))
    )
    both = ev.join(mn, "country", "full").select(
        "country",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("mentions", F.lit(0)).alias("mentions"),
    )
    return with_iso(both, country_codes).select("country", "iso2", "iso3", "country_name", "events", "mentions")


def country_recode(raw_events: DataFrame, country_codes: DataFrame) -> DataFrame:
    """ISO alpha-2, alpha-3 and name for every distinct FIPS code in the events."""
    codes = raw_events.select(F.col("ActionGeo_CountryCode").alias("country")).distinct()
    return with_iso(codes, country_codes)


def top_countries(events: DataFrame, country_codes: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries with most clean events, ties to the smaller code."""
    counts = events.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("country")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("country")))
    ranked = top.select(rank.cast("int").alias("rank"), "country", "events")
    return with_iso(ranked, country_codes).select("rank", "country", "iso2", "events")


def _band(value, cut, ):
    return F.when(value < cut, F.lit("low")).when(value > cut, F.lit("high"))


def country_threshold_split(
    events: DataFrame,
    relevant: DataFrame,
    activity_cut: float = ACTIVITY_CUT,
    attention_cut: float = ATTENTION_CUT,
) -> DataFrame:
    """Low and high groups by activity and by attention; ties join neither."""
    act = events_by_country(events)
    att = country_attention(events, relevant).select(F.col("country").alias("_a_country"), "attention")
    joined = act.join(att, F.col("country").eqNullSafe(F.col("_a_country")), "left")
    return joined.select(
        "country",
        F.col("human_activity").alias("events"),
        F.col("attention"),
        _band(F.col("human_activity"), activity_cut).alias("events_band"),
        _band(F.col("attention"), attention_cut).alias("attention_band"),
    )


def magnitude_bands(events: DataFrame, relevant: DataFrame, edges: list[int] = MAGNITUDE_EDGES) -> DataFrame:
    """Each country's coverage banded by fixed, left-closed magnitude edges."""
    cov = country_attention(events, relevant).where(F.col("country").isNotNull())
    lower = F.lit(None).cast("long")
    upper = F.lit(None).cast("long")
    for i, edge in enumerate(edges):
        nxt = F.lit(edges[i + 1]) if i + 1 < len(edges) else F.lit(None).cast("long")
        lower = F.when(F.col("coverage") >= edge, F.lit(edge)).otherwise(lower)
        upper = F.when(F.col("coverage") >= edge, nxt).otherwise(upper)
    return cov.select("country", "coverage", lower.cast("long").alias("band_lower"), upper.cast("long").alias("band_upper"))


def _cells(events: DataFrame, relevant: DataFrame) -> DataFrame:
    ev = events_by_country_month(events).select(
        F.lit("events").alias("measure"), "country", F.col("event_month").alias("month"), F.col("events").alias("value")
    )
    mn = mentions_by_country_month(events, relevant).select(
        F.lit("mentions").alias("measure"), "country", F.col("mention_month").alias("month"), F.col("mentions").alias("value")
    )
    return ev.unionByName(mn).where(F.col("country").isNotNull() & F.col("month").isNotNull())


def extreme_cells(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Busiest and quietest country-month for events and for mentions.

    Ties go to the smaller country, then the earlier month. The cells are
    bounded by countries × months, so a window per measure is cheap.
    """
    cells = _cells(events, relevant)
    hi = F.row_number().over(Window.partitionBy("measure").orderBy(F.desc("value"), "country", "month"))
    lo = F.row_number().over(Window.partitionBy("measure").orderBy(F.asc("value"), "country", "month"))
    ranked = cells.select("*", hi.alias("_hi"), lo.alias("_lo")).where((F.col("_hi") == 1) | (F.col("_lo") == 1))
    # A cell can be both the busiest and the quietest (one cell per measure): emit one row per role.
    roles = F.array(
        F.when(F.col("_hi") == 1, F.lit("max")),
        F.when(F.col("_lo") == 1, F.lit("min")),
    )
    return (
        ranked.select("measure", F.explode(roles).alias("which"), "country", "month", "value")
        .where(F.col("which").isNotNull())
    )


def log_rescale(events: DataFrame, relevant: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Log scale of each mappable country's mentions keeping both ends fixed."""
    totals = country_totals(events, relevant, country_codes).select("country", "mentions")
    everything = Window.partitionBy()
    positive = F.when(F.col("mentions") > 0, F.col("mentions"))
    lo = F.min(positive).over(everything).cast("double")
    hi = F.max(positive).over(everything).cast("double")
    k = F.try_divide(hi - lo, F.log(hi / lo))
    c = lo - k * F.log(lo)
    scaled = F.when((F.col("mentions") > 0) & (hi != lo), k * F.log(F.col("mentions").cast("double")) + c)
    return totals.select("country", "mentions", scaled.alias("scaled"))


def linear_rescale(events: DataFrame) -> DataFrame:
    """Each country-month event count placed between the global min and max."""
    cells = events_by_country_month(events).where(F.col("country").isNotNull() & F.col("event_month").isNotNull())
    everything = Window.partitionBy()
    lo = F.min("events").over(everything)
    hi = F.max("events").over(everything)
    position = F.when(hi != lo, (F.col("events") - lo).cast("double") / (hi - lo).cast("double"))
    return cells.select("country", "event_month", "events", position.alias("position"))


def dense_month_grid(
    events: DataFrame, first_month: str = GRID_FIRST_MONTH, months: int = GRID_MONTHS
) -> DataFrame:
    """A complete monthly event series per country; empty months stay NULL.

    The grid is generated per country from a month sequence (no cross
    join), then left-joined to the counts.
    """
    countries = events.where(F.col("country").isNotNull()).select("country").distinct()
    start = F.lit(first_month).cast("date")
    grid = countries.select(
        "country",
        F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("INTERVAL 1 MONTH"))).alias("event_month"),
    )
    counts = events_by_country_month(events).where(F.col("country").isNotNull())
    joined = grid.join(counts, ["country", "event_month"], "left")
    month_end = F.last_day("event_month")
    return joined.select(
        "country",
        month_end.alias("month_end"),
        month_end_epoch(month_end).alias("month_end_epoch"),
        "events",
    )


def grid_months(first_month: str = GRID_FIRST_MONTH, months: int = GRID_MONTHS) -> list[str]:
    """``yyyy-MM`` labels of the study's months."""
    year, month = int(first_month[:4]), int(first_month[5:7])
    out = []
    for i in range(months):
        y, m = divmod(month - 1 + i, 12)
        out.append(f"{year + y:04d}-{m + 1:02d}")
    return out


def pivot_country_month(events: DataFrame) -> DataFrame:
    """Country × month matrix of clean events; gaps stay NULL.

    One column per study month, named ``m_yyyy_MM``; clean events lie inside
    the study, so its months are listed and no job runs to discover them. NULL
    country drops.
    """
    labels = grid_months()
    cells = events_by_country_month(events).where(F.col("country").isNotNull())
    keyed = cells.select("country", F.date_format("event_month", "yyyy-MM").alias("label"), "events")
    wide = keyed.groupBy("country").pivot("label", labels).agg(F.avg("events"))
    return wide.select("country", *[F.col(m).alias("m_" + m.replace("-", "_")) for m in labels])


def pivot_country_month_mentions(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Country × month matrix of matched mentions: every report month found, and each country's count in it.

    Reports go on after the last event, so the months come from the data and
    the matrix is a pair of lists. Gaps stay NULL; NULL country drops.
    """
    cells = mentions_by_country_month(events, relevant).where(F.col("country").isNotNull())
    month = F.date_format("mention_month", "yyyyMM")
    keyed = cells.select("country", month.alias("month"), "mentions")
    months = F.sort_array(F.collect_set("month").over(Window.partitionBy()))  # over the counted cells, not the reports
    wide = keyed.withColumn("months", months).groupBy("country", "months")
    by_month = wide.agg(F.map_from_entries(F.collect_list(F.struct("month", "mentions"))).alias("_by_month"))
    return by_month.select("country", "months", F.transform("months", lambda m: F.try_element_at("_by_month", m)).alias("mentions"))


# DuckDB SQL stating the results.
_UNMAPPABLE = ", ".join(f"'{c}'" for c in UNMAPPABLE_FIPS)

EVENTS_BY_COUNTRY_SQL = f"SELECT country, count(event_id) AS human_activity FROM {E} GROUP BY country"

EVENTS_BY_COUNTRY_MONTH_SQL = f"SELECT event_month, country, count(*) AS events FROM {E} GROUP BY 1, 2"

MENTIONS_BY_COUNTRY_MONTH_SQL = f"""
SELECT e.country, CAST(date_trunc('month', r.mention_ts) AS DATE) AS mention_month, count(*) AS mentions
FROM {R} r JOIN {E} e ON r.event_id = e.event_id GROUP BY 1, 2
"""

COUNTRY_MONTHLY_ATTENTION_SQL = f"""
SELECT country, mention_month, mentions,
       100.0 * mentions / sum(mentions) OVER (PARTITION BY mention_month) AS attention
FROM ({MENTIONS_BY_COUNTRY_MONTH_SQL})
"""

COUNTRY_TOTALS_SQL = f"""
WITH ev AS (SELECT country, sum(events) AS events FROM ({EVENTS_BY_COUNTRY_MONTH_SQL})
            WHERE country IS NOT NULL AND country NOT IN ({_UNMAPPABLE}) GROUP BY country),
mn AS (SELECT country, sum(mentions) AS mentions FROM ({MENTIONS_BY_COUNTRY_MONTH_SQL})
       WHERE country IS NOT NULL AND country NOT IN ({_UNMAPPABLE}) GROUP BY country),
b AS (SELECT coalesce(ev.country, mn.country) AS country, CAST(coalesce(events, 0) AS BIGINT) AS events,
             CAST(coalesce(mentions, 0) AS BIGINT) AS mentions
      FROM ev FULL JOIN mn ON ev.country = mn.country)
SELECT b.country, coalesce(c.iso2, b.country) AS iso2, coalesce(c.iso3, b.country) AS iso3,
       c.country_name, b.events, b.mentions
FROM b LEFT JOIN country_codes c ON c.fips = b.country
"""

COUNTRY_RECODE_SQL = """
SELECT d.country, coalesce(c.iso2, d.country) AS iso2, coalesce(c.iso3, d.country) AS iso3, c.country_name
FROM (SELECT DISTINCT ActionGeo_CountryCode AS country FROM news_events) d
LEFT JOIN country_codes c ON c.fips = d.country
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, country) AS INTEGER) AS rank, t.country,
       coalesce(c.iso2, t.country) AS iso2, events
FROM (SELECT country, count(*) AS events FROM {E} WHERE country IS NOT NULL
      GROUP BY country ORDER BY events DESC, country LIMIT 10) t
LEFT JOIN country_codes c ON c.fips = t.country
"""

COUNTRY_THRESHOLD_SPLIT_SQL = f"""
SELECT a.country, a.human_activity AS events, t.attention,
       CASE WHEN a.human_activity < 33 THEN 'low' WHEN a.human_activity > 33 THEN 'high' END AS events_band,
       CASE WHEN t.attention < 0.05431 THEN 'low' WHEN t.attention > 0.05431 THEN 'high' END AS attention_band
FROM ({EVENTS_BY_COUNTRY_SQL}) a
LEFT JOIN ({COUNTRY_ATTENTION_SQL}) t ON a.country IS NOT DISTINCT FROM t.country
"""

MAGNITUDE_BANDS_SQL = f"""
SELECT country, coverage,
       CAST(CASE WHEN coverage >= 240000000 THEN 240000000 WHEN coverage >= 24000000 THEN 24000000
            WHEN coverage >= 2400000 THEN 2400000 WHEN coverage >= 240000 THEN 240000
            WHEN coverage >= 24000 THEN 24000 WHEN coverage >= 0 THEN 0 END AS BIGINT) AS band_lower,
       CAST(CASE WHEN coverage >= 240000000 THEN NULL WHEN coverage >= 24000000 THEN 240000000
            WHEN coverage >= 2400000 THEN 24000000 WHEN coverage >= 240000 THEN 2400000
            WHEN coverage >= 24000 THEN 240000 WHEN coverage >= 0 THEN 24000 END AS BIGINT) AS band_upper
FROM ({COUNTRY_ATTENTION_SQL}) WHERE country IS NOT NULL
"""

EXTREME_CELLS_SQL = f"""
WITH cells AS (
  SELECT 'events' AS measure, country, event_month AS month, events AS value FROM ({EVENTS_BY_COUNTRY_MONTH_SQL})
  UNION ALL
  SELECT 'mentions', country, mention_month, mentions FROM ({MENTIONS_BY_COUNTRY_MONTH_SQL})),
c AS (SELECT * FROM cells WHERE country IS NOT NULL AND month IS NOT NULL)
SELECT measure, 'max' AS which, country, month, value FROM
  (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, country, month) AS rn FROM c) WHERE rn = 1
UNION ALL
SELECT measure, 'min', country, month, value FROM
  (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value ASC, country, month) AS rn FROM c) WHERE rn = 1
"""

LOG_RESCALE_SQL = f"""
WITH t AS (SELECT country, mentions FROM ({COUNTRY_TOTALS_SQL})),
b AS (SELECT CAST(min(mentions) AS DOUBLE) AS lo, CAST(max(mentions) AS DOUBLE) AS hi FROM t WHERE mentions > 0)
SELECT t.country, t.mentions,
       CASE WHEN t.mentions > 0 AND b.hi <> b.lo THEN
         (b.hi - b.lo) / ln(b.hi / b.lo) * ln(t.mentions) + (b.lo - (b.hi - b.lo) / ln(b.hi / b.lo) * ln(b.lo)) END AS scaled
FROM t, b
"""

LINEAR_RESCALE_SQL = f"""
WITH c AS (SELECT * FROM ({EVENTS_BY_COUNTRY_MONTH_SQL}) WHERE country IS NOT NULL AND event_month IS NOT NULL)
SELECT country, event_month, events,
       CASE WHEN max(events) OVER () <> min(events) OVER () THEN
         CAST(events - min(events) OVER () AS DOUBLE) / (max(events) OVER () - min(events) OVER ()) END AS position
FROM c
"""

DENSE_MONTH_GRID_SQL = f"""
WITH countries AS (SELECT DISTINCT country FROM {E} WHERE country IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS event_month FROM range(DATE '2015-02-01', DATE '2017-10-01', INTERVAL 1 MONTH) t(m)),
counts AS (SELECT country, event_month, count(*) AS events FROM {E} WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT c.country, last_day(m.event_month) AS month_end,
       CAST(epoch(CAST(last_day(m.event_month) AS TIMESTAMP)) AS BIGINT) AS month_end_epoch, k.events
FROM countries c CROSS JOIN months m
LEFT JOIN counts k ON k.country = c.country AND k.event_month = m.event_month
"""

PIVOT_COUNTRY_MONTH_SQL = "SELECT country, " + ", ".join(
    f"avg(events) FILTER (WHERE strftime(event_month, '%Y-%m') = '{m}') AS m_{m.replace('-', '_')}"
    for m in grid_months()
) + f" FROM ({EVENTS_BY_COUNTRY_MONTH_SQL}) WHERE country IS NOT NULL GROUP BY country"

PIVOT_COUNTRY_MONTH_MENTIONS_SQL = f"""
WITH c AS (SELECT country, strftime(mention_month, '%Y%m') AS month, mentions
           FROM ({MENTIONS_BY_COUNTRY_MONTH_SQL}) WHERE country IS NOT NULL),
m AS (SELECT DISTINCT month FROM c), g AS (SELECT DISTINCT country FROM c)
SELECT g.country, list(m.month ORDER BY m.month) AS months, list(c.mentions ORDER BY m.month) AS mentions
FROM g CROSS JOIN m LEFT JOIN c ON c.country = g.country AND c.month = m.month GROUP BY g.country
"""
