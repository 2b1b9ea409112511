"""Running counts maintained as feed files land.

All jobs are streaming aggregations whose state lives in the checkpoint.
Activity and coverage have no watermark, so a record arriving late still
counts; attention closes a day of mentions some time after it. Every micro-batch
writes the groups it changed to its own folder, ``updates/batch_id=N``,
replacing that folder if the batch is replayed after a failure; the current
value of a group is the one from its latest batch. State is bounded by the
number of groups: months for activity, event ids for coverage (kept in
RocksDB rather than in executor memory). :func:`compact`
folds the update log into a snapshot so that reads stay proportional to the
groups, not to the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from newslens import schemas
from newslens.functions.dates import utc_date
from newslens.operators.attention import attention_from_days
from newslens.operators.coverage import mentions_per_event
from newslens.operators.prepare import HORIZON_DAYS, clean_events, relevant_from_raw
from newslens.operators.timeline import events_by_month


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    return write


def start_updates(
    counts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_updates(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[DataFrame | None, int]:
    try:
        snapshots = spark.read.parquet(f"{out_dir}/snapshots")
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    return snapshots.where(F.col("upto") == upto).drop("upto"), int(upto)


def latest_values(spark: SparkSession, out_dir: str, keys: list[str], value: str) -> DataFrame:
    """The current value of every group: its value from the latest batch that changed it.

    Reads the newest snapshot, if any, and only the update batches written
    after it (the batch number is a partition column, so older batches are
    pruned from the scan).
    """
    snapshot, upto = _latest_snapshot(spark, out_dir)
    updates = spark.read.parquet(f"{out_dir}/updates").where(F.col("batch_id") > upto)
    if snapshot is not None:
        updates = updates.unionByName(snapshot.withColumn("batch_id", F.lit(upto)))
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def compact(spark: SparkSession, out_dir: str, keys: list[str], value: str) -> int:
    """Folds every update batch written so far into a new snapshot; returns its last batch.

    Safe to run while the stream is writing: the snapshot covers the batches
    up to the newest one it saw, and later reads add the batches after it.
    Earlier snapshots and update folders are left in place.
    """
    last = spark.read.parquet(f"{out_dir}/updates").agg(F.max("batch_id")).first()[0]
    if last is None:
        return -1
    snapshot, upto = _latest_snapshot(spark, out_dir)
    if int(last) <= upto:
        return upto
    bounded = spark.read.parquet(f"{out_dir}/updates").where(
        (F.col("batch_id") > upto) & (F.col("batch_id") <= int(last))
    )
    if snapshot is not None:
        bounded = bounded.unionByName(snapshot.withColumn("batch_id", F.lit(upto)))
    current = bounded.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
    current.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={int(last)}")
    return int(last)


def start_monthly_activity(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps clean events per event month up to date as raw event files land."""
    raw = (
        spark.readStream.schema(schemas.RAW_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return start_updates(events_by_month(clean_events(raw)), out_dir, checkpoint_dir, available_now)


def monthly_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current events per event month maintained by :func:`start_monthly_activity`."""
    return latest_values(spark, out_dir, ["event_month"], "events")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_event_coverage(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    days: int = HORIZON_DAYS,
    files_per_batch: int = 1000,
    available_now: bool = True,
    rocksdb_state: bool = True,
) -> StreamingQuery:
    """Keeps each event's count of relevant mentions up to date as mention files land.

    The state holds one row per event id. With ``rocksdb_state``, the default,
    the session keeps streaming state in RocksDB (on local disk, checkpointed to
    the shared folder) instead of executor memory; the choice is recorded in the
    checkpoint on the first start and must stay the same afterwards.
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    raw = (
        spark.readStream.schema(schemas.RAW_MENTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return start_updates(mentions_per_event(relevant_from_raw(raw, days)), out_dir, checkpoint_dir, available_now)


def event_coverage(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current relevant mentions per event id maintained by :func:`start_event_coverage`."""
    return latest_values(spark, out_dir, ["event_id"], "mentions")


def start_event_attention(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "62 days",
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps what :func:`event_attention` needs up to date as mention files land.

    That is the number of relevant mentions per event and day of the report. A day
    closes once mentions made ``lateness`` after it have arrived: its counts leave
    the state, which so holds the open attention windows and not all history, and
    mentions of that day that arrive even later no longer count.
    """
    raw = spark.readStream.schema(schemas.RAW_MENTIONS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    relevant = relevant_from_raw(raw).withWatermark("mention_ts", lateness)
    days = relevant.groupBy("event_id", "event_ts", F.window("mention_ts", "1 day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = days.select("event_id", "event_ts", utc_date(F.col("day.start")).alias("m_date"), "n")
    return start_updates(days, out_dir, checkpoint_dir, available_now)


def event_attention(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each event's current share of all mentions in its two-month window, maintained by :func:`start_event_attention`."""
    return attention_from_days(latest_values(spark, out_dir, ["event_id", "event_ts", "m_date"], "n"))
