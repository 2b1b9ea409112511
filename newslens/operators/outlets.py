"""Outlets: which sources cover which countries, and how often they relay them.

Watch lists of outlets come from the small ``watch_sources`` table and are
applied as a broadcast semi-join (a list holds a handful of names), so the
mentions are filtered where they are scanned. Outlet names compare exactly:
case and surrounding spaces make names different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.codes import UNMAPPABLE_FIPS, is_mappable
from newslens.operators.coverage import E, R, matched_totals, with_share

# Size of the outlet ranking, and of each listed outlet's country ranking.
TOP_SOURCES = 1000
TOP_PER_SOURCE = 30
# Watch list used when none is named.
DEFAULT_LIST = "big5"


def top_sources(relevant: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """The ``k`` outlets with most relevant mentions; ties to the smaller name, NULL last."""
    counts = relevant.groupBy("source").agg(F.count(F.lit(1)).alias("mentions"))
    order = [F.desc("mentions"), F.asc_nulls_last("source")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "source", "mentions")


def watch_list(watch_sources: DataFrame, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Distinct outlet names of one watch list."""
    return watch_sources.where(F.col("list_name") == list_name).select(F.col("source_name").alias("source")).distinct()


def from_sources(relevant: DataFrame, sources: DataFrame) -> DataFrame:
    """Mentions whose outlet is one of ``sources`` (exact match)."""
    return relevant.join(sources, "source", "left_semi")


def selected_source_mentions(
    events: DataFrame, relevant: DataFrame, watch_sources: DataFrame, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Matched mentions per (listed outlet, event country)."""
    listed = from_sources(relevant, watch_list(watch_sources, list_name))
    return matched_totals(events, listed, ["country"], ["source"]).select("source", "country", "mentions")


def selected_source_events(
    events: DataFrame, relevant: DataFrame, watch_sources: DataFrame, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Distinct events each listed outlet mentioned per country, beside the country's events.

    A source mentioning an event several times counts it once. Rows with a
    NULL country are dropped.
    """
    listed = from_sources(relevant, watch_list(watch_sources, list_name))
    pairs = listed.where(F.col("event_id").isNotNull()).select("source", "event_id").distinct()
    ev = events.where(F.col("country").isNotNull()).select("event_id", "country")
    per_source = pairs.join(ev, "event_id", "inner").groupBy("source", "country").agg(
        F.count(F.lit(1)).alias("events_source")
    )
    per_country = ev.groupBy("country").agg(F.count(F.lit(1)).alias("events_country"))
    return per_source.join(per_country, "country", "inner").select(
        "source", "country", "events_country", "events_source"
    )


def source_relay_rate(
    events: DataFrame, relevant: DataFrame, watch_sources: DataFrame, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Percentage of a country's events that a listed outlet mentioned."""
    rows = selected_source_events(events, relevant, watch_sources, list_name)
    pct = F.try_divide(F.lit(100.0) * F.col("events_source"), F.col("events_country"))
    return rows.select("source", "country", "events_source", "events_country", pct.alias("relay_pct"))


def all_source_mentions(events: DataFrame, relevant: DataFrame) -> DataFrame:
    """Matched mentions per event country and outlet, for every outlet.

    Mentions are counted per (event id, outlet) before the join, so the
    shuffle carries one row per pair rather than one per mention.
    """
    return matched_totals(events, relevant, ["country"], ["source"]).select("country", "source", "mentions")


def source_country_bias(events: DataFrame, relevant: DataFrame, watch_sources: DataFrame, list_name: str = DEFAULT_LIST) -> DataFrame:
    """How far each listed outlet's attention to a country departs from that of all outlets together.

    ``bias`` is the country's share of the outlet's matched mentions divided by
    its share of everyone's: above 1 the outlet over-reports it, 0 means it
    ignores it. Every listed outlet with a match has a row for every country.
    """
    listed = watch_list(watch_sources, list_name).withColumn("_listed", F.lit(True))
    matches = all_source_mentions(events, relevant).join(listed, "source", "left")
    own = F.collect_list(F.when(F.col("_listed"), F.struct("source", "mentions")))  # an entry for each listed outlet at most
    countries = matches.groupBy("country").agg(F.sum("mentions").alias("_world"), F.map_from_entries(own).alias("_own"))
    outlets = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_own")).over(Window.partitionBy())))
    pairs = countries.withColumn("_outlets", outlets).select("country", "_world", "_own", F.explode("_outlets").alias("source"))
    pairs = pairs.withColumn("mentions", F.coalesce(F.try_element_at("_own", "source"), F.lit(0)).cast("long"))
    outlet = Window.partitionBy("source")
    shares = pairs.select(
        "source", "country", "mentions",
        (F.col("mentions") / F.sum("mentions").over(outlet)).alias("source_share"),
        (F.col("_world") / F.sum("_world").over(outlet)).alias("world_share"),
    )
    return shares.withColumn("bias", F.col("source_share") / F.col("world_share"))


def source_country_share(
    events: DataFrame, relevant: DataFrame, watch_sources: DataFrame, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Each country's 0-100 share of one listed outlet's mentions."""
    rows = selected_source_mentions(events, relevant, watch_sources, list_name)
    return with_share(rows, "mentions", "pct", 100.0, over=["source"])


def _top_per_source(df: DataFrame, value: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc(value), F.asc("country")))
    return df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def source_top_countries(
    events: DataFrame,
    relevant: DataFrame,
    watch_sources: DataFrame,
    list_name: str = DEFAULT_LIST,
    k: int = TOP_PER_SOURCE,
) -> DataFrame:
    """Per listed outlet, the ``k`` mappable countries with the largest share of its mentions."""
    rows = selected_source_mentions(events, relevant, watch_sources, list_name).where(is_mappable("country"))
    shares = with_share(rows, "mentions", "pct", 100.0, over=["source"])
    return _top_per_source(shares, "pct", k).select("source", "rank", "country", "mentions", "pct")


def source_top_relayed(
    events: DataFrame,
    relevant: DataFrame,
    watch_sources: DataFrame,
    list_name: str = DEFAULT_LIST,
    k: int = TOP_PER_SOURCE,
) -> DataFrame:
    """Per listed outlet, the ``k`` mappable countries it relays at the highest rate."""
    rows = source_relay_rate(events, relevant, watch_sources, list_name).na.drop().where(is_mappable("country"))
    return _top_per_source(rows, "relay_pct", k).select("source", "rank", "country", "relay_pct")


def approx_sources_per_country(events: DataFrame, relevant: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct outlets covering each country's events (HyperLogLog++).

    Mentions are reduced to distinct (event id, outlet) pairs before the
    join; the sketch is merged partially per task, so a country holding a
    third of all events does not concentrate work in one task.
    """
    pairs = relevant.where(F.col("event_id").isNotNull()).select("event_id", "source").distinct()
    ev = events.select("event_id", "country")
    return (
        ev.join(pairs, "event_id", "inner")
        .groupBy("country")
        .agg(F.approx_count_distinct("source", rsd).alias("sources"))
    )


# DuckDB SQL stating the results.
_UNMAPPABLE = ", ".join(f"'{c}'" for c in UNMAPPABLE_FIPS)
_LISTED = "(SELECT DISTINCT source_name FROM watch_sources WHERE list_name = 'big5')"

TOP_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, source ASC NULLS LAST) AS INTEGER) AS rank, source, mentions
FROM (SELECT source, count(*) AS mentions FROM {R} GROUP BY source
      ORDER BY mentions DESC, source ASC NULLS LAST LIMIT 1000)
"""

SELECTED_SOURCE_MENTIONS_SQL = f"""
SELECT r.source, e.country, count(*) AS mentions
FROM {R} r JOIN {E} e ON r.event_id = e.event_id
WHERE r.source IN {_LISTED} GROUP BY 1, 2
"""

SELECTED_SOURCE_EVENTS_SQL = f"""
WITH ev AS (SELECT event_id, country FROM {E} WHERE country IS NOT NULL),
p AS (SELECT DISTINCT source, event_id FROM {R} WHERE source IN {_LISTED} AND event_id IS NOT NULL),
ps AS (SELECT p.source, ev.country, count(*) AS events_source FROM p JOIN ev ON p.event_id = ev.event_id GROUP BY 1, 2),
pc AS (SELECT country, count(*) AS events_country FROM ev GROUP BY 1)
SELECT ps.source, ps.country, pc.events_country, ps.events_source FROM ps JOIN pc ON ps.country = pc.country
"""

SOURCE_RELAY_RATE_SQL = f"""
SELECT source, country, events_source, events_country, 100.0 * events_source / events_country AS relay_pct
FROM ({SELECTED_SOURCE_EVENTS_SQL})
"""

ALL_SOURCE_MENTIONS_SQL = f"""
SELECT e.country, r.source, count(*) AS mentions FROM {R} r JOIN {E} e ON r.event_id = e.event_id GROUP BY 1, 2
"""

SOURCE_COUNTRY_SHARE_SQL = f"""
SELECT source, country, mentions, 100.0 * mentions / sum(mentions) OVER (PARTITION BY source) AS pct
FROM ({SELECTED_SOURCE_MENTIONS_SQL})
"""

SOURCE_TOP_COUNTRIES_SQL = f"""
SELECT source, rank, country, mentions, pct FROM (
  SELECT source, country, mentions, pct,
         CAST(row_number() OVER (PARTITION BY source ORDER BY pct DESC, country) AS INTEGER) AS rank
  FROM (SELECT source, country, mentions, 100.0 * mentions / sum(mentions) OVER (PARTITION BY source) AS pct
        FROM ({SELECTED_SOURCE_MENTIONS_SQL})
        WHERE country IS NOT NULL AND country NOT IN ({_UNMAPPABLE})))
WHERE rank <= 30
"""

SOURCE_TOP_RELAYED_SQL = f"""
SELECT source, rank, country, relay_pct FROM (
  SELECT source, country, relay_pct,
         CAST(row_number() OVER (PARTITION BY source ORDER BY relay_pct DESC, country) AS INTEGER) AS rank
  FROM ({SOURCE_RELAY_RATE_SQL})
  WHERE source IS NOT NULL AND country IS NOT NULL AND events_source IS NOT NULL
    AND events_country IS NOT NULL AND relay_pct IS NOT NULL AND country NOT IN ({_UNMAPPABLE}))
WHERE rank <= 30
"""

SOURCE_COUNTRY_BIAS_SQL = f"""
WITH m AS ({ALL_SOURCE_MENTIONS_SQL}),
o AS (SELECT source, sum(mentions) AS n FROM m
      WHERE source IN (SELECT source_name FROM watch_sources WHERE list_name = 'big5') GROUP BY source),
w AS (SELECT country, sum(mentions) AS n FROM m GROUP BY country),
p AS (SELECT o.source, w.country, CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions,
             coalesce(m.mentions, 0) / o.n AS source_share, w.n / (SELECT sum(n) FROM w) AS world_share
      FROM o CROSS JOIN w LEFT JOIN m ON m.source = o.source AND m.country IS NOT DISTINCT FROM w.country)
SELECT *, source_share / world_share AS bias FROM p
"""
