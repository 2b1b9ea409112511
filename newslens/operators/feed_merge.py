"""Merging newly landed feed lines into the stored tables.

* Events are upserted: each event id keeps its latest delivery. The winner
  per id is one ``max`` over a struct whose leading fields are the ordering
  keys, an aggregate that Spark combines partially in every task. A
  frequently re-delivered id is reduced before the shuffle, with no window
  gathering all of its rows in one task.
* Mentions are appended exactly once per landed line. New lines are found by
  an anti-join against the lines already appended, so a line that landed
  twice, or a rerun after a failure, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from newslens import schemas
from newslens.functions.dates import parse_feed_time
from newslens.sources.feed_lines import (
    EVENT_MERGE_FIELDS,
    LINE_KEYS,
    MENTION_MERGE_FIELDS,
    PARSED_EVENT_LINES_ALL_SQL,
    PARSED_MENTION_LINES_SQL,
    file_day,
    valid_rows,
)

ORDER_KEYS = ["DATEADDED", "from_feed", "received_at", "file_name", "line_no"]


#: Event ids that share a partition of the stored events. Ids rise with time, so a landing touches few partitions.
IDS_PER_PART = 1_000_000


#: Where a stored event came from, so that later deliveries can be compared with it; NULL but for ``from_feed`` if it didn't land as a line.
ORIGIN = T.StructType(
    [
        T.StructField("from_feed", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def _stored_candidates(stored: DataFrame) -> DataFrame:
    """Stored rows with their origin; without one they count as not landed."""
    known = [F.col(f.name) if f.name in stored.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ORIGIN]
    return stored.select(*schemas.RAW_EVENTS.fieldNames(), *known).na.fill(False, ["from_feed"])


def _latest(candidates: DataFrame, *version: str) -> DataFrame:
    """The standing candidate of each event id, or of each version of it."""
    fields = schemas.RAW_EVENTS.fieldNames()
    rest = [f for f in fields if f not in ORDER_KEYS and f != "GLOBALEVENTID"]
    winner = F.max(F.struct(*ORDER_KEYS, *rest))
    best = candidates.where(F.col("GLOBALEVENTID").isNotNull()).groupBy("GLOBALEVENTID", *(F.col(v).alias(f"_{v}") for v in version)).agg(winner.alias("w"))
    return best.select("GLOBALEVENTID", "w.*").select(*fields, *ORIGIN.names)


def upsert_feed_events(stored: DataFrame, parsed_lines: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Stored events merged with valid landed event lines, one row per event id.

    The greatest DATEADDED wins (NULL lowest). On equal DATEADDED a landed
    line beats a stored row; among lines the later received_at, then the
    greater file name, then the greater line number wins; among stored rows
    identical copies collapse. Stored rows that landed earlier compare as lines
    if they carry their origin. Output: the 61 event fields and the origin.

    With ``in_ranges``, for ``stored`` that holds each id once, every task gets a
    range of ids, and the result can be written by id without moving it again.
    """
    new = valid_rows(parsed_lines, "export").withColumn("from_feed", F.lit(True))
    if in_ranges:
        # An id that landed many times is reduced to one row first, so no range grows with its deliveries.
        return _latest(_stored_candidates(stored).unionByName(_latest(new)).repartitionByRange("GLOBALEVENTID"))
    return _latest(_stored_candidates(stored).unionByName(new))


def event_history(stored: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Every delivered version of each event, with the time in which it held.

    A version is a distinct DATEADDED of an event id; deliveries that share one
    are settled as in :func:`upsert_feed_events`. It holds from that time
    (``valid_from``, UTC) until the next version's (``valid_to``, NULL for the last),
    so the events as of a moment are the rows that hold then. Output: ``version``
    (from 1), both times, the 61 event fields and the origin. Deliveries without an
    id or a valid DATEADDED have no place in the history.
    """
    new = valid_rows(parsed_lines, "export").withColumn("from_feed", F.lit(True))
    dated = _stored_candidates(stored).unionByName(new).where(parse_feed_time("DATEADDED").isNotNull())
    versions = _latest(dated, "DATEADDED").withColumn("valid_from", parse_feed_time("DATEADDED"))
    event = Window.partitionBy("GLOBALEVENTID").orderBy("DATEADDED")
    return versions.select(
        F.row_number().over(event).alias("version"), "valid_from", F.lead("valid_from").over(event).alias("valid_to"), *schemas.RAW_EVENTS.fieldNames(), *ORIGIN.names
    )


def id_part(event_id: str = "GLOBALEVENTID") -> Column:
    """The partition of an event id in tables that landings update; ids that are NULL have none."""
    return F.floor(F.col(event_id) / IDS_PER_PART).cast("long").alias("id_part")


def write_id_parts(rows: DataFrame, path: str, replace: str, in_ranges: bool = False) -> None:
    """Writes rows partitioned by their ``id_part``; with ``replace`` as 'dynamic', other partitions stay.

    Rows are gathered by partition first, unless they come ``in_ranges`` of ids and so lie together already.
    """
    rows = rows if in_ranges else rows.hint("rebalance", "id_part")
    rows.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy("id_part").parquet(path)


def _write_parts(events: DataFrame, path: str, replace: str, in_ranges: bool = False) -> None:
    write_id_parts(events.select(*schemas.RAW_EVENTS.fieldNames(), *ORIGIN.names, id_part()), path, replace, in_ranges)


def write_events_table(stored: DataFrame, path: str) -> None:
    """Writes the latest delivery of each event id as a table that :func:`merge_events_table` keeps up to date."""
    _write_parts(_latest(_stored_candidates(stored)), path, "static")


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's events with their origin and the id partition they lie in."""
    return spark.read.schema(T.StructType([*schemas.RAW_EVENTS, *ORIGIN, T.StructField("id_part", T.LongType())])).parquet(path)


def merge_events_table(spark: SparkSession, parsed_lines: DataFrame, path: str) -> None:
    """Upserts valid landed event lines into the table at ``path``.

    Only the partitions that hold a landed id are read and replaced; there is
    one per million ids, so the list of them is small enough to broadcast. Their
    rows are dealt out once, by ranges of ids, both to merge and to write them. The
    merged rows are checkpointed before they replace what they were read from.
    Landing the same lines again changes nothing.
    """
    touched = F.broadcast(valid_rows(parsed_lines, "export").select(id_part()).distinct())
    stored = read_events_table(spark, path).join(touched, "id_part", "left_semi")
    _write_parts(upsert_feed_events(stored, parsed_lines, in_ranges=True).checkpoint(), path, "dynamic", in_ranges=True)


def _stored_keys(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select("file_day", *LINE_KEYS)
    except AnalysisException:
        return None


def append_lines(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Appends the rows whose (file name, line number) is not yet stored at ``path``.

    Stored rows are partitioned by the day of their file. Only the days the
    new rows touch are read back for the comparison: the semi-join with the
    touched days (one row per calendar day, so a safe broadcast) lets dynamic
    partition pruning skip every other day, and the cost of an append does
    not grow with the history already stored. The new rows are checkpointed
    first, so what is written and what is returned are the same rows even
    though the comparison reads the folder being appended to.
    """
    rows = rows.withColumn("file_day", file_day(F.col("file_name")))
    keys = _stored_keys(spark, path)
    if keys is not None:
        touched = F.broadcast(rows.select("file_day").distinct())
        keys = keys.join(touched, "file_day", "left_semi")
        rows = rows.join(keys, ["file_day", *LINE_KEYS], "left_anti")
    new = rows.checkpoint(eager=True)
    new.write.mode("append").partitionBy("file_day").parquet(path)
    return new


def append_feed_mentions(spark: SparkSession, parsed_lines: DataFrame, table_dir: str) -> DataFrame:
    """Appends valid landed mention lines not yet in ``table_dir``; returns what was added.

    The ledger of applied files is rebuilt from the appended rows of the days
    that the lines touch, so it stays exact after any restart and other days
    are neither read nor written.
    """
    rows = valid_rows(parsed_lines, "mentions")
    new = append_lines(spark, rows, f"{table_dir}/appended")
    touched = F.broadcast(rows.select(file_day(F.col("file_name")).alias("file_day")).distinct())
    appended = spark.read.schema(new.schema).parquet(f"{table_dir}/appended").join(touched, "file_day", "left_semi")
    applied = appended.groupBy("file_day", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("last_received")
    )
    applied.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_day").parquet(
        f"{table_dir}/applied_files"
    )
    return new


def mentions_with_feed(spark: SparkSession, stored: DataFrame, table_dir: str) -> DataFrame:
    """Stored mentions plus every appended landed line, tagged with its origin."""
    fields = schemas.RAW_MENTIONS.fieldNames()
    out = stored.select(*fields, F.lit("stored").alias("origin"))
    try:
        done = spark.read.parquet(f"{table_dir}/appended")
    except AnalysisException:
        return out
    return out.unionByName(done.select(*fields, F.lit("feed").alias("origin")))


# DuckDB SQL stating the results for the fields the merge reports show.
_EV = ", ".join(EVENT_MERGE_FIELDS)
_MN = ", ".join(MENTION_MERGE_FIELDS)

_ALL = ", ".join(schemas.RAW_EVENTS.fieldNames())
# After the merge keys, ties fall to the remaining fields in feed order, each
# descending with NULL lowest, the order the Spark merge compares them in.
_TIE_BREAK = ", ".join(f"{f} DESC NULLS LAST" for f in schemas.RAW_EVENTS.fieldNames() if f not in ORDER_KEYS and f != "GLOBALEVENTID")

MERGED_EVENTS_SQL = f"""
WITH c AS (
  SELECT {_ALL}, false AS from_feed, CAST(NULL AS TIMESTAMPTZ) AS received_at,
         CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
  FROM news_events
  UNION ALL
  SELECT {_ALL}, true, received_at, file_name, line_no FROM ({PARSED_EVENT_LINES_ALL_SQL}) WHERE valid)
SELECT {_ALL}, from_feed FROM (
  SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED DESC NULLS LAST, from_feed DESC,
         received_at DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM c WHERE GLOBALEVENTID IS NOT NULL)
WHERE rn = 1
"""

_HISTORY = MERGED_EVENTS_SQL.replace("PARTITION BY GLOBALEVENTID", "PARTITION BY GLOBALEVENTID, DATEADDED").replace(
    "WHERE GLOBALEVENTID IS NOT NULL", "WHERE GLOBALEVENTID IS NOT NULL AND try_strptime(CAST(DATEADDED AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL"
)
EVENT_HISTORY_SQL = f"""
SELECT GLOBALEVENTID, CAST(row_number() OVER event AS INTEGER) AS version, valid_from, lead(valid_from) OVER event AS valid_to,
       Day_DATE, EventRootCode, GoldsteinScale, ActionGeo_CountryCode, NumMentions, from_feed
FROM (SELECT *, try_strptime(CAST(DATEADDED AS VARCHAR), '%Y%m%d%H%M%S') AS valid_from FROM ({_HISTORY}))
WINDOW event AS (PARTITION BY GLOBALEVENTID ORDER BY valid_from)
"""

UPSERT_FEED_EVENTS_SQL = f"SELECT {_EV}, from_feed FROM ({MERGED_EVENTS_SQL})"

APPEND_FEED_MENTIONS_SQL = f"""
SELECT {_MN}, 'stored' AS origin FROM news_mentions
UNION ALL
SELECT {_MN}, 'feed' FROM ({PARSED_MENTION_LINES_SQL}) WHERE valid
"""
