"""Applying newly landed feed files to the stored events and mentions, and to the country-month report.

A refresh must not read the feed's whole history again, and a stop halfway must
leave nothing counted twice. So the tables are partitioned by ranges of event
ids, and each range has its own part of the report:

* ``events``: the latest delivery of each event, with its origin;
* ``reported``: relevant mentions per event and report month, and one row per landed line;
* ``part_months``: events and mentions per country and month of each range;
* ``country_months``: the published report, the sum of the parts;
* ``changes``: what the last landing changed in it;
* ``mentions`` and ``quarantine``: landed mentions and invalid lines as they came.

A landing recounts only the ranges it has ids in. When a later delivery moves an
event to another country, the recount takes the event and all its mentions out of
the old country's figures and adds them to the new one's. Every step replaces
its output or adds only what is missing, so a landing can be applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import schemas
from newslens.functions.dates import utc_month
from newslens.operators import feed_merge, prepare
from newslens.operators.feed_merge import id_part, write_id_parts
from newslens.operators.prepare import CLEAN_EVENTS_SQL, HORIZON_DAYS, RELEVANT_MENTIONS_SQL
from newslens.sources import reports
from newslens.sources.feed_lines import KINDS, LINE_KEYS, PARSED_MENTION_LINES_ALL_SQL, parse_lines, quarantine, valid_rows

COUNTRY_MONTHS = "country string, month date, events long, mentions long"
CHANGES = "country string, month date, events_before long, events_after long, mentions_before long, mentions_after long"
_REPORTED = "event_id long, month date, file_name string, line_no long, mentions long, id_part long"
_PART_MONTHS = f"{COUNTRY_MONTHS}, id_part long"


def _count_parts(events: DataFrame, reported: DataFrame, parts: DataFrame) -> DataFrame:
    """Events per country and event month, and mentions of that country's events per report month, for each range of ids."""
    events = prepare.clean_events(events, end=dt.date.max).select("event_id", "country", F.col("event_month").alias("month"))
    mentions = reported.groupBy("event_id", "month").agg(F.sum("mentions").alias("mentions"))
    mentions = events.drop("month").join(mentions, "event_id").withColumn("events", F.lit(0))
    both = events.withColumns({"events": F.lit(1), "mentions": F.lit(0)}).unionByName(mentions).withColumn("id_part", id_part("event_id"))
    # A range that has lost all its rows needs one, so that writing the others replaces it too.
    none = parts.select("id_part", *(F.lit(None).alias(c) for c in ("event_id", "country", "month")), F.lit(0).alias("events"), F.lit(0).alias("mentions"))
    return both.unionByName(none).groupBy("id_part", "country", "month").agg(F.sum("events").alias("events"), F.sum("mentions").alias("mentions"))


def _current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.schema(_PART_MONTHS).parquet(f"{out_dir}/part_months")
    sums = parts.groupBy("country", "month").agg(F.sum("events").alias("events"), F.sum("mentions").alias("mentions"))
    return sums.where("events > 0 OR mentions > 0")


def country_months(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published report: events per country and event month beside the mentions of the country's events per report month."""
    return reports.read_report(spark, f"{out_dir}/country_months", COUNTRY_MONTHS)


def start_tables(spark: SparkSession, events: DataFrame, mentions: DataFrame, out_dir: str) -> None:
    """Builds the tables and the report under ``out_dir`` from all events and mentions so far.

    Events count from the start of the study period, without an end.
    """
    feed_merge.write_events_table(events, f"{out_dir}/events")
    relevant = prepare.relevant_from_raw(mentions).where(F.col("event_id").isNotNull())
    counts = relevant.groupBy("event_id", utc_month("mention_ts").alias("month")).agg(F.count(F.lit(1)).alias("mentions"))
    origin = {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long"), "id_part": id_part("event_id")}
    write_id_parts(counts.withColumns(origin), f"{out_dir}/reported", "static")
    stored, reported = feed_merge.read_events_table(spark, f"{out_dir}/events"), spark.read.schema(_REPORTED).parquet(f"{out_dir}/reported")
    write_id_parts(_count_parts(stored, reported, stored.select("id_part").distinct()), f"{out_dir}/part_months", "static")
    reports.write_report(_current_report(spark, out_dir), f"{out_dir}/country_months")


def apply_landing(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Applies landed lines to the tables under ``out_dir`` and publishes the corrected report; returns what changed in it.

    One row per country and month whose figures differ from the report published
    before, with both figures, 0 where a report has no such row. Lines that were
    already applied change nothing.
    """
    landed = {kind: parse_lines(lines, kind).checkpoint() for kind in KINDS}  # each is read several times
    for kind, parsed in landed.items():
        feed_merge.append_lines(spark, quarantine(parsed), f"{out_dir}/quarantine/{kind}")
    feed_merge.merge_events_table(spark, landed["export"], f"{out_dir}/events")
    feed_merge.append_feed_mentions(spark, landed["mentions"], f"{out_dir}/mentions")

    new = prepare.relevant_from_raw(valid_rows(landed["mentions"], "mentions"), HORIZON_DAYS, *LINE_KEYS).where(F.col("event_id").isNotNull())
    new = new.select("event_id", utc_month("mention_ts").alias("month"), *LINE_KEYS, F.lit(1).cast("long").alias("mentions"), id_part("event_id"))
    parts = new.select("id_part").union(valid_rows(landed["export"], "export").where("GLOBALEVENTID IS NOT NULL").select(id_part()))
    parts = F.broadcast(parts.distinct().checkpoint())  # one row per million ids

    def of_parts(table: DataFrame) -> DataFrame:
        return table.join(parts, "id_part", "left_semi")

    reported = spark.read.schema(_REPORTED).parquet(f"{out_dir}/reported")
    merged = of_parts(reported).unionByName(new).dropDuplicates(["event_id", "month", *LINE_KEYS])
    write_id_parts(merged.checkpoint(), f"{out_dir}/reported", "dynamic")  # read before it is replaced
    events = feed_merge.read_events_table(spark, f"{out_dir}/events")
    reported = spark.read.schema(_REPORTED).parquet(f"{out_dir}/reported")
    write_id_parts(_count_parts(of_parts(events), of_parts(reported), parts), f"{out_dir}/part_months", "dynamic")

    # The changes are written before the report they refer to is replaced.
    reports.write_report(changed_figures(country_months(spark, out_dir), _current_report(spark, out_dir)), f"{out_dir}/changes")
    reports.write_report(_current_report(spark, out_dir), f"{out_dir}/country_months")
    return reports.read_report(spark, f"{out_dir}/changes", CHANGES)


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """The figures of two country-month reports side by side where they differ."""
    sides = {"before": before, "after": after}
    rows = [
        report.select("country", "month", *(F.when(F.lit(side == own), F.col(f)).otherwise(0).alias(f"{f}_{side}") for f in ("events", "mentions") for side in sides))
        for own, report in sides.items()
    ]
    figures = [f"{f}_{side}" for f in ("events", "mentions") for side in sides]
    both = rows[0].unionByName(rows[1]).groupBy("country", "month").agg(*(F.sum(f).alias(f) for f in figures))
    return both.where("events_before <> events_after OR mentions_before <> mentions_after")


# DuckDB SQL stating the result: the cleaning of the stored tables, over the merged ones.
_EVENTS = ", ".join(schemas.RAW_EVENTS.fieldNames())
_MENTIONS = ", ".join(schemas.RAW_MENTIONS.fieldNames())

REFRESH_REPORTS_SQL = f"""
WITH merged_events AS (
  SELECT {_EVENTS} FROM ({feed_merge.MERGED_EVENTS_SQL})),
merged_mentions AS (
  SELECT {_MENTIONS} FROM news_mentions UNION ALL
  SELECT {_MENTIONS} FROM ({PARSED_MENTION_LINES_ALL_SQL}) WHERE valid),
e AS ({CLEAN_EVENTS_SQL.replace("FROM news_events", "FROM merged_events").replace("BETWEEN DATE '2015-02-18' AND DATE '2017-09-21'", ">= DATE '2015-02-18'")}),
r AS ({RELEVANT_MENTIONS_SQL.replace("FROM news_mentions", "FROM merged_mentions")}),
c AS (SELECT country, event_month AS month, 1 AS events, 0 AS mentions FROM e
      UNION ALL SELECT country, CAST(date_trunc('month', mention_ts) AS DATE), 0, 1 FROM r JOIN e USING (event_id))
SELECT country, month, CAST(sum(events) AS BIGINT) AS events, CAST(sum(mentions) AS BIGINT) AS mentions FROM c GROUP BY ALL
"""

_BEFORE = REFRESH_REPORTS_SQL.replace("FROM feed_lines", "FROM (SELECT * FROM feed_lines WHERE false)")

LANDING_CHANGES_SQL = f"""
SELECT country, month, CAST(sum(eb) AS BIGINT) AS events_before, CAST(sum(ea) AS BIGINT) AS events_after,
       CAST(sum(mb) AS BIGINT) AS mentions_before, CAST(sum(ma) AS BIGINT) AS mentions_after
FROM (SELECT country, month, events AS eb, 0 AS ea, mentions AS mb, 0 AS ma FROM ({_BEFORE})
      UNION ALL SELECT country, month, 0, events, 0, mentions FROM ({REFRESH_REPORTS_SQL}))
GROUP BY country, month HAVING sum(eb) <> sum(ea) OR sum(mb) <> sum(ma)
"""
