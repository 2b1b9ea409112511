"""Continuous ingest of landed feed lines.

Every micro-batch of landed lines is parsed with the batch parser; valid
rows are appended to typed event and mention tables and invalid lines to a
quarantine table. Each append first removes (file name, line number) keys
already present in its target, so a line that lands twice, in one batch or
in two, is stored once, and a batch replayed after a failure adds nothing.
Per-file statistics are read from those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from newslens import schemas
from newslens.operators.feed_merge import append_lines
from newslens.sources.feed_lines import KINDS, LINE_KEYS, file_kind, parse_lines, quarantine, valid_rows

FEED_LINE_SCHEMA = schemas.FEED_LINES


def ingest_batch(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Stores one batch of landed lines: typed rows, quarantine and the landing log."""
    lines = lines.persist()
    landed = lines.dropDuplicates(LINE_KEYS).select(
        "file_name", "line_no", "received_at", (F.coalesce(F.col("line"), F.lit("")).isin("", "\r")).alias("empty")
    )
    append_lines(spark, landed, f"{out_dir}/landed")
    for kind in KINDS:
        parsed = parse_lines(lines, kind)
        append_lines(spark, valid_rows(parsed, kind), f"{out_dir}/{kind}/rows")
        append_lines(spark, quarantine(parsed), f"{out_dir}/{kind}/quarantine")
    lines.unpersist()


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the ingest stream over Parquet files of landed lines.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps polling. Progress is kept in ``checkpoint_dir``.
    """
    stream = (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: ingest_batch(spark, df, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per landed file: kind, distinct non-empty lines, valid and invalid lines, arrival span."""
    landed = spark.read.parquet(f"{out_dir}/landed")
    parts = []
    for kind in KINDS:
        for table, flag in (("rows", True), ("quarantine", False)):
            try:
                part = spark.read.parquet(f"{out_dir}/{kind}/{table}").select(*LINE_KEYS, F.lit(flag).alias("valid"))
            except AnalysisException:
                continue
            parts.append(part)
    outcome = parts[0]
    for part in parts[1:]:
        outcome = outcome.unionByName(part)
    joined = landed.join(outcome, LINE_KEYS, "left")
    return joined.groupBy("file_name").agg(
        file_kind(F.col("file_name")).alias("kind"),
        F.count_if(~F.col("empty")).alias("lines"),
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


# DuckDB SQL stating the results for the per-file statistics over the whole table.
def _feed_stats_sql() -> str:
    from newslens.sources.feed_lines import INGEST_EVENT_LINES_SQL, INGEST_MENTION_LINES_SQL

    return f"""
WITH v AS (SELECT file_name, line_no, valid FROM ({INGEST_EVENT_LINES_SQL})
           UNION ALL SELECT file_name, line_no, valid FROM ({INGEST_MENTION_LINES_SQL})),
l AS (SELECT DISTINCT file_name, line_no, line, received_at FROM feed_lines)
SELECT l.file_name,
       CASE WHEN suffix(l.file_name, '.export.CSV') THEN 'export'
            WHEN suffix(l.file_name, '.mentions.CSV') THEN 'mentions' END AS kind,
       count(*) FILTER (WHERE coalesce(l.line, '') NOT IN ('', chr(13))) AS lines,
       count(*) FILTER (WHERE v.valid) AS valid_lines,
       count(*) FILTER (WHERE NOT v.valid) AS invalid_lines,
       min(l.received_at) AS first_received, max(l.received_at) AS last_received
FROM l LEFT JOIN v ON v.file_name = l.file_name AND v.line_no = l.line_no
GROUP BY l.file_name
"""


STREAM_FEED_INGEST_SQL = _feed_stats_sql()
