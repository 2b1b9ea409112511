"""The refresh after a landing and the tables of the data story, over whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

from newslens import schemas
from newslens.operators import feed_merge
from newslens.plans import refresh, story
from newslens.plans.common import tables
from newslens.sources.feed_lines import INGEST_EVENT_LINES_SQL, INGEST_MENTION_LINES_SQL, KINDS
from newslens.staging import new_work_dir
from tests.conftest import assert_same, duck, raw_events, raw_mentions, rows


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_landing_matches_sql_and_can_be_applied_again(spark, folder):
    t, out = tables(spark, folder), new_work_dir(spark, "test-refresh")
    con = duck(folder)

    refresh.start_tables(spark, t.events, t.mentions, out)
    schema = "file_name string, line_no long, line string"

    def read(part):
        return spark.read.schema(schema).parquet(f"{out}/{part}").drop("file_day").collect()

    def state():
        events = feed_merge.read_events_table(spark, f"{out}/events").collect()
        return sorted(map(str, events)), *(sorted(map(str, read(part))) for part in ("mentions/appended", "reported", *quarantines))

    quarantines = [f"quarantine/{kind}" for kind in KINDS]
    assert_same(refresh.apply_landing(spark, t.feed_lines, out), con, refresh.LANDING_CHANGES_SQL)
    assert_same(refresh.country_months(spark, out), con, refresh.REFRESH_REPORTS_SQL)
    before = state()
    assert refresh.apply_landing(spark, t.feed_lines, out).count() == 0
    assert_same(refresh.country_months(spark, out), con, refresh.REFRESH_REPORTS_SQL)
    assert state() == before
    landed = set(con.execute("SELECT file_name, line_no, line FROM feed_lines").fetchall())
    bad = [r for part in quarantines for r in read(part)]
    assert set(map(tuple, bad)) <= landed
    parsed = INGEST_EVENT_LINES_SQL, INGEST_MENTION_LINES_SQL
    assert len(bad) == sum(con.execute(f"SELECT count(*) FROM ({sql}) WHERE NOT valid").fetchone()[0] for sql in parsed)


# Events, mentions and landed lines made up for the test.
DAY, NOON = "20170301", 20170301120000


def landed_event(spark, minute, country, day=DAY, added=NOON):
    line = [""] * 61
    line[0], line[1], line[2], line[53], line[59] = "7", day, day[:6], country, str(added)
    assert schemas.RAW_EVENTS.fieldNames()[53] == "ActionGeo_CountryCode"
    received = dt.datetime(2017, 3, 1, 12, minute)
    return spark.createDataFrame([(f"2017030112{minute:02}00-00.export.CSV", 1, "\t".join(line), received)], schemas.FEED_LINES)


def landed_mention(spark, number):
    line = ["7", str(NOON), str(NOON), "1", "example.org", *[""] * 6, "50", *[""] * 4]
    return spark.createDataFrame([("20170301123000-00.mentions.CSV", number, "\t".join(line), dt.datetime(2017, 3, 1, 12, 30))], schemas.FEED_LINES)


def test_an_event_that_moves_takes_its_mentions_along(spark):
    out, march = new_work_dir(spark, "test-moves"), dt.date(2017, 3, 1)
    stored = [{"GLOBALEVENTID": i, "DATEADDED": NOON, "Day_DATE": DAY, "MonthYear_Date": "201703", "ActionGeo_CountryCode": "FR"} for i in (7, 8)]
    mentions = [{"GLOBALEVENTID": 7, "EventTimeDate": NOON, "MentionTimeDate": NOON, "Confidence": 50}] * 3
    refresh.start_tables(spark, raw_events(spark, stored), raw_mentions(spark, mentions), out)

    def land(lines):
        return set(map(tuple, refresh.apply_landing(spark, lines, out).collect()))

    assert land(landed_mention(spark, 1)) == {("FR", march, 2, 2, 3, 4)}
    first, second = landed_event(spark, 10, "GM"), landed_event(spark, 20, "")
    assert land(first) == {("FR", march, 2, 1, 4, 0), ("GM", march, 0, 1, 0, 4)}
    assert land(second) == {(None, march, 0, 1, 0, 4), ("GM", march, 1, 0, 4, 0)}
    # An older delivery that lands again, or late, brings nothing back.
    assert land(first) == land(landed_event(spark, 5, "UK")) == land(landed_mention(spark, 1)) == set()
    assert land(landed_mention(spark, 2)) == {(None, march, 1, 1, 4, 5)}
    # An event without a valid day leaves the report, with its mentions.
    assert land(landed_event(spark, 30, "GM", day="20170231")) == {(None, march, 1, 0, 5, 0)}


def test_a_stop_before_publishing_loses_no_change(spark, monkeypatch):
    out = new_work_dir(spark, "test-stop")
    stored = [{"GLOBALEVENTID": 7, "DATEADDED": NOON, "Day_DATE": DAY, "MonthYear_Date": "201703", "ActionGeo_CountryCode": "FR"}]
    refresh.start_tables(spark, raw_events(spark, stored), raw_mentions(spark, []), out)
    lines = landed_event(spark, 10, "GM").union(landed_mention(spark, 1))
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "changed_figures", None)
        with pytest.raises(TypeError):
            refresh.apply_landing(spark, lines, out)
    march = dt.date(2017, 3, 1)
    assert sorted(map(tuple, refresh.apply_landing(spark, lines, out).collect())) == [("FR", march, 1, 0, 0, 0), ("GM", march, 0, 1, 0, 1)]


def test_story_tables_come_back_as_stated(spark, folder):
    out, con = new_work_dir(spark, "test-story"), duck(folder)
    written = story.story_tables(spark, tables(spark, folder), out)
    assert set(written) == set(story.STORY_SQL) and len(written) == 16
    for name, table in written.items():
        sql = story.STORY_SQL[name]
        # SQL has no t distribution, so it doesn't state the p-value
        assert rows(table.drop("p_value").collect()) == rows(con.execute(sql).fetchall()), name
    assert_same(story.row_counts(written), con, story.STORY_TABLES_SQL)
