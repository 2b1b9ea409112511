"""Cleaning and relevance filter: boundaries, NULLs and whole-table agreement with SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from newslens.operators import prepare
from newslens.plans import queries
from tests.conftest import assert_same, duck, raw_events, raw_mentions


def test_study_period_bounds_and_bad_days(spark):
    days = ["20150217", "20150218", "20170921", "20170922", "20150231", None, "2016-05-03", "0"]
    ev = raw_events(spark, [{"GLOBALEVENTID": i, "Day_DATE": d} for i, d in enumerate(days)])
    kept = sorted(r.event_id for r in prepare.clean_events(ev).collect())
    assert kept == [1, 2]


def test_clean_event_columns(spark):
    ev = raw_events(
        spark,
        [{"GLOBALEVENTID": 7, "Day_DATE": "20160229", "MonthYear_Date": "201602", "Year_Date": "2016",
          "GoldsteinScale": 1.9, "EventRootCode": "04", "QuadClass": 1, "ActionGeo_CountryCode": "AS"}],
    )
    row = prepare.clean_events(ev).first()
    assert row.event_date == dt.date(2016, 2, 29)
    assert (row.day, row.month, row.year) == (29, 2, 2016)
    assert row.event_month == dt.date(2016, 2, 1)
    assert str(row.goldstein) == "1.90"
    assert row.country == "AS"


def _mention(i, event_ts, mention_ts, confidence=50):
    return {"GLOBALEVENTID": i, "EventTimeDate": event_ts, "MentionTimeDate": mention_ts, "Confidence": confidence}


def test_horizon_keeps_negative_and_exact_sixty_days(spark):
    base = 20150301000000
    rows = [
        _mention(1, base, 20150228234500),  # 900 s before the event
        _mention(2, base, base),
        _mention(3, base, 20150430000000),  # exactly 60 days
        _mention(4, base, 20150430000001),  # one second past
        _mention(5, base, None),
    ]
    kept = sorted(r.event_id for r in prepare.relevant_from_raw(raw_mentions(spark, rows)).collect())
    assert kept == [1, 2, 3]


def test_confidence_strictly_above_twenty(spark):
    rows = [_mention(i, 20150301000000, 20150301000000, c) for i, c in enumerate([10, 20, 30, None])]
    kept = [r.confidence for r in prepare.relevant_from_raw(raw_mentions(spark, rows)).collect()]
    assert kept == [30]


def test_invalid_feed_times_are_null(spark):
    rows = [_mention(1, 20160231120000, 20160301000000), _mention(2, 123, 20160301000000)]
    clean = prepare.clean_mentions(raw_mentions(spark, rows)).orderBy("event_id").collect()
    assert clean[0].event_ts is None and clean[0].delay_seconds is None
    assert clean[1].event_ts is None


def test_times_ignore_session_time_zone(spark):
    rows = [_mention(1, 20151231230000, 20160101010000)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = prepare.clean_mentions(raw_mentions(spark, rows)).selectExpr("delay_seconds", "unix_seconds(event_ts) AS s").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.delay_seconds == 7200
    assert row.s == int(dt.datetime(2015, 12, 31, 23, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_clean_tables_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    con = duck(folder)
    assert_same(queries.clean_events(spark, folder), con, prepare.CLEAN_EVENTS_SQL)
    assert_same(queries.clean_mentions(spark, folder), con, prepare.CLEAN_MENTIONS_SQL)
    assert_same(queries.relevant_mentions(spark, folder), con, prepare.RELEVANT_MENTIONS_SQL)
