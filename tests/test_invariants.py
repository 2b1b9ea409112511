"""Relations that must hold between reports, over whole tables."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslens.functions.dates import parse_feed_time, utc_date
from newslens.plans import queries as q


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_shares_add_up(spark, folder):
    assert abs(_total(q.confidence_distribution(spark, folder), "share") - 1) < 1e-9
    assert abs(_total(q.goldstein_distribution(spark, folder), "share") - 1) < 1e-9
    assert abs(_total(q.root_code_distribution(spark, folder), "share") - 1) < 1e-9
    assert abs(_total(q.extreme_share_by_country(spark, folder), "share") - 1) < 1e-9
    assert abs(_total(q.country_attention(spark, folder), "attention") - 100) < 1e-9
    per_chart = q.category_shares(spark, folder).groupBy("chart").agg(F.sum("pct").alias("p")).collect()
    assert all(abs(r.p - 100) < 1e-9 for r in per_chart)
    per_source = q.source_country_share(spark, folder).groupBy("source").agg(F.sum("pct").alias("p")).collect()
    assert all(abs(r.p - 100) < 1e-9 for r in per_source)


def test_coverage_totals_agree(spark, folder):
    by_country = _total(q.country_attention(spark, folder), "coverage")
    by_score = _total(q.coverage_by_attribute(spark, folder), "mentions")
    by_quad = _total(q.coverage_by_quad(spark, folder), "mentions")
    by_country_month = _total(q.mentions_by_country_month(spark, folder), "mentions")
    assert by_country == by_score == by_quad == by_country_month == q.enrich_mentions(spark, folder).count()


def test_selected_sources_are_a_cut_of_all_sources(spark, folder):
    selected = {(r.source, r.country): r.mentions for r in q.selected_source_mentions(spark, folder).collect()}
    everything = {(r.source, r.country): r.mentions for r in q.all_source_mentions(spark, folder).collect()}
    assert selected and all(everything[k] == v for k, v in selected.items())


def test_relay_rate_and_attention_bounds(spark, folder):
    assert q.source_relay_rate(spark, folder).where("relay_pct > 100").count() == 0
    att = q.event_attention(spark, folder).agg(F.min("attention"), F.max("attention")).first()
    assert 0 < att[0] and att[1] <= 1


def test_class_totals_match_month_rows(spark, folder):
    rows = q.class_activity(spark, folder)
    months = rows.where("level = 'month'").groupBy("country", "event_class").agg(F.sum("events").alias("m"))
    totals = rows.where("level = 'all'").select("country", "event_class", "events")
    joined = months.join(totals, [months.country.eqNullSafe(totals.country), months.event_class == totals.event_class])
    assert joined.where("m <> events").count() == 0
    assert joined.count() == totals.count()


FEED_TIMES = st.integers(min_value=10**13 - 5, max_value=10**14 + 5) | st.builds(
    lambda d, h, m, s: int(f"{d:%Y%m%d}{h:02d}{m:02d}{s:02d}"),
    st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
)


def _python_parse(v: int):
    s = str(v)
    if len(s) != 14:
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d%H%M%S")
    except ValueError:
        return None


@settings(max_examples=30, deadline=None)
@given(st.lists(FEED_TIMES, min_size=1, max_size=40))
def test_feed_time_parser_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.select("v", parse_feed_time("v").alias("ts"), utc_date(parse_feed_time("v")).alias("d")).collect()
    for row in got:
        want = _python_parse(row.v)
        if want is None:
            assert row.ts is None
        else:
            assert row.ts.replace(tzinfo=None) == want
            assert row.d == want.date()


def test_monthly_attention_adds_up_per_month(spark, folder):
    per_month = q.country_monthly_attention(spark, folder).groupBy("mention_month").agg(F.sum("attention").alias("a"))
    assert all(abs(r.a - 100) < 1e-9 for r in per_month.collect())
