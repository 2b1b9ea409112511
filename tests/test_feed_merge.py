"""Upsert of landed events and exactly-once append of landed mentions."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from newslens.operators import feed_merge
from newslens.plans import queries as q
from newslens.sources import feed_lines
from newslens.staging import shared_dir
from tests.conftest import assert_same, duck, raw_events, raw_mentions

T0 = dt.datetime(2017, 11, 20, 10, 0)


def _event_line(event_id, dateadded, root="04", n_fields=61):
    fields = [""] * n_fields
    fields[0] = str(event_id)
    fields[28] = root
    fields[59] = str(dateadded)
    return "\t".join(fields)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp")


def test_latest_delivery_wins_and_ties_prefer_lines(spark):
    # Stored rows and landed lines made up for the test; the last line is one field short.
    stored = raw_events(
        spark,
        [
            {"GLOBALEVENTID": 1, "DATEADDED": 20171101000000, "EventRootCode": "01"},
            {"GLOBALEVENTID": 2, "DATEADDED": 20171101000000, "EventRootCode": "01"},
            {"GLOBALEVENTID": 3, "DATEADDED": 20171101000000, "EventRootCode": "01"},
            {"GLOBALEVENTID": 3, "DATEADDED": 20171101000000, "EventRootCode": "01"},
        ],
    )
    lines = _lines(
        spark,
        [
            ("20171120100000-00.export.CSV", 1, _event_line(1, 20171120100000, "05"), T0),
            ("20171120100000-00.export.CSV", 2, _event_line(2, 20171101000000, "06"), T0),
            ("20171120101500-00.export.CSV", 1, _event_line(2, 20171101000000, "07"), T0 + dt.timedelta(minutes=1)),
            ("20171120101500-00.export.CSV", 2, _event_line(4, 20171120101500, "08"), T0),
            ("20171120101500-00.export.CSV", 3, _event_line(5, 20171120101500, "09", n_fields=60), T0),
        ],
    )
    merged = feed_merge.upsert_feed_events(stored, feed_lines.ingest_event_lines(lines))
    got = {r.GLOBALEVENTID: (r.EventRootCode, r.from_feed) for r in merged.collect()}
    assert got == {1: ("05", True), 2: ("07", True), 3: ("01", False), 4: ("08", True)}
    again = feed_merge.upsert_feed_events(merged.drop("from_feed"), feed_lines.ingest_event_lines(lines))
    assert sorted(r.asDict().items() for r in again.drop("from_feed").collect()) == sorted(
        r.asDict().items() for r in merged.drop("from_feed").collect()
    )


def test_upsert_matches_sql(spark, tiny_dir, odd_dir):
    # The odd tables hold differing stored rows of one id with equal DATEADDED;
    # both sides then break the tie on the remaining fields in feed order.
    for folder in (tiny_dir, odd_dir):
        con = duck(folder)
        got = _rounded(tuple(r) for r in q.upsert_feed_events(spark, folder).collect())
        want = _rounded(con.execute(feed_merge.UPSERT_FEED_EVENTS_SQL).fetchall())
        assert got == want


def test_history_matches_sql(spark, tiny_dir, odd_dir):
    for folder in (tiny_dir, odd_dir):
        assert_same(q.event_history(spark, folder), duck(folder), feed_merge.EVENT_HISTORY_SQL)


def test_history_tells_what_held_when(spark):
    # Deliveries made up for the test: two stored, one of them twice, then two lines, the second without a valid time.
    stored = [{"GLOBALEVENTID": 1, "DATEADDED": day * 1_000_000, "EventRootCode": code} for day, code in ((20171101, "01"), (20171101, "01"), (20171103, "03"))]
    lines = _lines(
        spark,
        [
            ("20171102000000-00.export.CSV", 1, _event_line(1, 20171102000000, "02"), T0),
            ("20171102000000-00.export.CSV", 2, _event_line(1, 20171301000000, "09"), T0),
            ("20171103000000-00.export.CSV", 1, _event_line(1, 20171103000000, "04"), T0),
        ],
    )
    history = feed_merge.event_history(raw_events(spark, stored), feed_lines.ingest_event_lines(lines))
    assert [r.EventRootCode for r in history.orderBy("version").collect()] == ["01", "02", "04"]
    for moment, code in (("2017-10-31 00:00:00", None), ("2017-11-01 00:00:00", "01"), ("2017-11-02 12:00:00", "02"), ("2017-11-03 00:00:00", "04"), ("2020-01-01 00:00:00", "04")):
        held = history.where(f"valid_from <= timestamp'{moment} UTC' AND (valid_to IS NULL OR valid_to > timestamp'{moment} UTC')")
        assert [r.EventRootCode for r in held.collect()] == [code] * (code is not None)


def _rounded(rows):
    return {tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows}


def _mention_line(event_id, n_fields=16):
    fields = [""] * n_fields
    fields[0] = str(event_id)
    fields[1] = "20171120100000"
    fields[2] = "20171120101500"
    fields[3] = "1"
    fields[4] = "example.org"
    fields[11] = "50"
    return "\t".join(fields)


def test_append_is_exactly_once(spark):
    # Landed mention lines made up for the test, one of them landed twice.
    table_dir = f"{shared_dir(spark)}/test-append-{uuid.uuid4().hex[:8]}"
    name = "20171120101500-00.mentions.CSV"
    first = _lines(spark, [(name, 1, _mention_line(1), T0), (name, 1, _mention_line(1), T0), (name, 2, _mention_line(2), T0)])
    added = feed_merge.append_feed_mentions(spark, feed_lines.ingest_mention_lines(first), table_dir)
    assert added.count() == 2
    # A rerun over the same lines adds nothing; a later line of the same file is added once.
    again = feed_merge.append_feed_mentions(spark, feed_lines.ingest_mention_lines(first), table_dir)
    assert again.count() == 0
    later = _lines(spark, [(name, 2, _mention_line(2), T0), (name, 3, _mention_line(3), T0)])
    assert feed_merge.append_feed_mentions(spark, feed_lines.ingest_mention_lines(later), table_dir).count() == 1
    stored = raw_mentions(spark, [{"GLOBALEVENTID": 9, "EventTimeDate": 20171101000000}])
    result = feed_merge.mentions_with_feed(spark, stored, table_dir)
    assert sorted((r.GLOBALEVENTID, r.origin) for r in result.collect()) == [(1, "feed"), (2, "feed"), (3, "feed"), (9, "stored")]
    applied = spark.read.parquet(f"{table_dir}/applied_files").collect()
    assert [(r.file_name, r.lines) for r in applied] == [(name, 3)]
    assert result.where(F.col("origin") == "feed").select("GLOBALEVENTID").distinct().count() == 3


def test_merge_leaves_other_partitions_alone(spark):
    # Stored rows and one landed line made up for the test.
    path = f"{shared_dir(spark)}/test-merge-{uuid.uuid4().hex[:8]}"
    ids = [1, 2, 2, feed_merge.IDS_PER_PART + 1, 5 * feed_merge.IDS_PER_PART]
    stored = raw_events(spark, [{"GLOBALEVENTID": i, "DATEADDED": 20171101000000, "EventRootCode": "01"} for i in ids])
    feed_merge.write_events_table(stored, path)

    def files():
        return set(feed_merge.read_events_table(spark, path).select("id_part", F.input_file_name()).collect())

    before = files()
    lines = _lines(spark, [("20171120100000-00.export.CSV", 1, _event_line(2, 20171120100000, "05"), T0)])
    for _ in range(2):
        feed_merge.merge_events_table(spark, feed_lines.ingest_event_lines(lines), path)
        after = files()
        assert {part for part, _ in before ^ after} == {0}
        got = sorted((r.GLOBALEVENTID, r.EventRootCode) for r in feed_merge.read_events_table(spark, path).collect())
        assert got == [(i, "05" if i == 2 else "01") for i in sorted(set(ids))]


def test_merge_moves_stored_rows_once(spark):
    # Stored rows and landed lines made up for the test: ids from 2 on landed, id 6 three times, ids 7 and 8 are new.
    name = "20171120100000-00.export.CSV"
    stored = [{"GLOBALEVENTID": i, "DATEADDED": 20171101000000 if i != 5 else None, "EventRootCode": "01"} for i in (None, 1, 2, 3, 4, 5, 6)]
    landed = [(2, 20171120100000), (3, 20171101000000), (4, 20161101000000), (5, ""), (6, 20171120100000), (6, 20171120100000), (6, 20171119100000), (7, ""), (8, 1), ("", 1)]
    lines = _lines(spark, [(name, no, _event_line(event_id, added, f"1{no}"), T0) for no, (event_id, added) in enumerate(landed)])
    parsed = feed_lines.ingest_event_lines(lines).checkpoint()
    for rows in (stored, []):
        events = raw_events(spark, rows)
        merged = feed_merge.upsert_feed_events(events, parsed, in_ranges=True)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        # Only the landed lines are reduced by id before all rows are dealt out by ranges.
        assert (plan.count("Exchange rangepartitioning(GLOBALEVENTID"), plan.count("Exchange hashpartitioning")) == (1, 1)
        want = feed_merge.upsert_feed_events(events, parsed)
        assert sorted(map(str, merged.collect())) == sorted(map(str, want.collect()))


def test_append_of_nothing(spark):
    table_dir = f"{shared_dir(spark)}/test-append-{uuid.uuid4().hex[:8]}"
    assert feed_merge.append_feed_mentions(spark, feed_lines.ingest_mention_lines(_lines(spark, [])), table_dir).count() == 0
    stored = raw_mentions(spark, [{"GLOBALEVENTID": 9}])
    assert feed_merge.mentions_with_feed(spark, stored, table_dir).count() == 1
