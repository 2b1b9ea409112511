"""Streaming jobs: files landing in two rounds with a restart equal the batch result."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from newslens.operators import attention, coverage
from newslens.plans.common import relevant_mentions
from newslens.sources.feed_lines import ingest_event_lines, ingest_mention_lines
from newslens.sources.tables import read_table
from newslens.staging import shared_dir
from newslens.streaming import alerts, counters, feed_ingest
from tests.conftest import assert_same, duck, raw_mentions


def _dirs(spark):
    base = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    return f"{base}/landing", f"{base}/out", f"{base}/checkpoint"


def _land_and_run(spark, table, order_col, start, rounds=2, files=3):
    landing, out, checkpoint = _dirs(spark)
    # Rows land in two rounds by their arrival column; the tables already hold late rows.
    cut = table.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    first = table.where(F.col(order_col) <= cut)
    rest = table.where(~(F.col(order_col) <= cut) | F.col(order_col).isNull())
    for part in (first, rest)[:rounds]:
        part.repartitionByRange(files, order_col).write.mode("append").parquet(landing)
        start(spark, landing, out, checkpoint).awaitTermination()
    # A restart with nothing new changes nothing.
    start(spark, landing, out, checkpoint).awaitTermination()
    return out


def test_event_coverage_stream(spark, tiny_dir):
    mentions = read_table(spark, tiny_dir, "news_mentions")
    out = _land_and_run(spark, mentions, "MentionTimeDate", counters.start_event_coverage)
    got = sorted(map(tuple, counters.event_coverage(spark, out).collect()), key=str)
    want = sorted(map(tuple, coverage.mentions_per_event(relevant_mentions(spark, tiny_dir)).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_event_attention_stream(spark, request, folder):
    folder = request.getfixturevalue(folder)
    out = _land_and_run(spark, read_table(spark, folder, "news_mentions"), "MentionTimeDate", counters.start_event_attention)
    assert_same(counters.event_attention(spark, out), duck(folder), attention.EVENT_ATTENTION_SQL)


def test_attention_closes_old_days(spark):
    # Mentions made up for the test: the last one comes a year after its day has closed.
    landing, out, checkpoint = _dirs(spark)
    for event, day in [(1, 20160101), (1, 20160102), (2, 20170101), (3, 20170102), (1, 20160102)]:
        at = day * 1_000_000
        raw_mentions(spark, [{"GLOBALEVENTID": event, "EventTimeDate": at, "MentionTimeDate": at, "Confidence": 50}]).write.mode("append").parquet(landing)
        counters.start_event_attention(spark, landing, out, checkpoint).awaitTermination()
    got = {r.event_id: (r.mentions_count, r.mentions_pool) for r in counters.event_attention(spark, out).collect()}
    assert got == {1: (3, 3), 2: (1, 2), 3: (1, 1)}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_breaking_events_stream(spark, request, folder):
    folder = request.getfixturevalue(folder)
    out = _land_and_run(spark, read_table(spark, folder, "news_mentions"), "MentionTimeDate", alerts.start_breaking_events)
    assert_same(alerts.breaking_events(spark, out), duck(folder), alerts.STREAM_BREAKING_EVENTS_SQL)


def test_late_reports_move_an_alert(spark):
    # Reports made up for the test; they land in random order, three at a time.
    start, rng = dt.datetime(2017, 1, 1), random.Random(4)
    hours = [0, 1, 2, 3, 20, 23, 24, 24, 24, 25, 26, 40, 60, 61]
    reports = [{"GLOBALEVENTID": 5, "EventTimeDate": 20170101000000, "MentionTimeDate": int((start + dt.timedelta(hours=h)).strftime("%Y%m%d%H%M%S")),
                "Confidence": 50, "MentionSourceName": rng.choice([None, "a", "b", "B"])} for h in hours]
    # The first window of 24 hours with 7 reports ends at hour 24, without the report of hour 0.
    inside = [r["MentionSourceName"] for r, h in zip(reports, hours) if 0 < h <= 24]
    rng.shuffle(reports)
    landing, out, checkpoint = _dirs(spark)
    for at in range(0, len(reports), 5):
        raw_mentions(spark, reports[at : at + 5]).write.mode("append").parquet(landing)
        alerts.start_breaking_events(spark, landing, out, checkpoint, reports=7).awaitTermination()
    rows = alerts.breaking_events(spark, out).selectExpr("event_id", "unix_seconds(alert_ts)", "mentions", "outlets").collect()
    assert list(map(tuple, rows)) == [(5, 1483228800 + 24 * 3600, 8, len(set(inside) - {None}))]


def test_feed_ingest_stream(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "feed_lines")
    out = _land_and_run(spark, lines, "received_at", feed_ingest.start_feed_ingest)
    stats = {r.file_name: r for r in feed_ingest.file_statistics(spark, out).collect()}
    parsed = ingest_event_lines(lines).select("file_name", "valid").unionByName(
        ingest_mention_lines(lines).select("file_name", "valid")
    )
    want = {r.file_name: (r.v, r.i) for r in parsed.groupBy("file_name").agg(
        F.count_if("valid").alias("v"), F.count_if(~F.col("valid")).alias("i")).collect()}
    for name, (v, i) in want.items():
        assert (stats[name].valid_lines, stats[name].invalid_lines) == (v, i)
        assert stats[name].lines == v + i
    assert set(stats) == {r.file_name for r in lines.select("file_name").distinct().collect()}
    rows = spark.read.parquet(f"{out}/mentions/rows")
    assert rows.count() == rows.select("file_name", "line_no").distinct().count()


def test_compaction_keeps_current_values(spark, tiny_dir):
    mentions = read_table(spark, tiny_dir, "news_mentions")
    landing, out, checkpoint = _dirs(spark)
    cut = mentions.agg(F.percentile_approx("MentionTimeDate", 0.5)).first()[0]
    first = mentions.where(F.col("MentionTimeDate") <= cut)
    rest = mentions.where(~(F.col("MentionTimeDate") <= cut) | F.col("MentionTimeDate").isNull())
    first.repartitionByRange(3, "MentionTimeDate").write.mode("append").parquet(landing)
    counters.start_event_coverage(spark, landing, out, checkpoint).awaitTermination()
    upto = counters.compact(spark, out, ["event_id"], "mentions")
    assert upto >= 0
    rest.repartitionByRange(3, "MentionTimeDate").write.mode("append").parquet(landing)
    counters.start_event_coverage(spark, landing, out, checkpoint).awaitTermination()
    want = sorted(map(tuple, coverage.mentions_per_event(relevant_mentions(spark, tiny_dir)).collect()), key=str)
    assert sorted(map(tuple, counters.event_coverage(spark, out).collect()), key=str) == want
    assert counters.compact(spark, out, ["event_id"], "mentions") > upto
    assert sorted(map(tuple, counters.event_coverage(spark, out).collect()), key=str) == want


def test_event_coverage_with_rocksdb_state(spark, tiny_dir):
    mentions = read_table(spark, tiny_dir, "news_mentions")
    landing, out, checkpoint = _dirs(spark)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    try:
        mentions.repartitionByRange(3, "MentionTimeDate").write.mode("append").parquet(landing)
        counters.start_event_coverage(spark, landing, out, checkpoint, rocksdb_state=True).awaitTermination()
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    want = sorted(map(tuple, coverage.mentions_per_event(relevant_mentions(spark, tiny_dir)).collect()), key=str)
    assert sorted(map(tuple, counters.event_coverage(spark, out).collect()), key=str) == want
