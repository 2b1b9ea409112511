"""Outlet reports and code lookups on built rows."""

from __future__ import annotations

from newslens.operators import event_types, geography, outlets, prepare, profile
from newslens.plans.common import tables
from tests.conftest import raw_events, raw_mentions


def _mention(event_id, source):
    return {"GLOBALEVENTID": event_id, "EventTimeDate": 20160101000000, "MentionTimeDate": 20160101001500,
            "Confidence": 50, "MentionSourceName": source}


def test_one_source_one_event_three_times(spark):
    ev = prepare.clean_events(raw_events(spark, [
        {"GLOBALEVENTID": 1, "Day_DATE": "20160101", "ActionGeo_CountryCode": "SY"},
        {"GLOBALEVENTID": 2, "Day_DATE": "20160101", "ActionGeo_CountryCode": None},
    ]))
    rel = prepare.relevant_from_raw(raw_mentions(spark, [_mention(1, "a.org")] * 3 + [_mention(2, "a.org")]))
    watch = spark.createDataFrame([("big5", "a.org", 1)], "list_name string, source_name string, position long")
    mentions = {(r.source, r.country): r.mentions for r in outlets.selected_source_mentions(ev, rel, watch).collect()}
    assert mentions == {("a.org", "SY"): 3, ("a.org", None): 1}
    events = [(r.source, r.country, r.events_source, r.events_country) for r in outlets.selected_source_events(ev, rel, watch).collect()]
    assert events == [("a.org", "SY", 1, 1)]
    relay = outlets.source_relay_rate(ev, rel, watch).first()
    assert relay.relay_pct == 100.0


def test_source_names_compare_exactly(spark):
    rel = prepare.relevant_from_raw(raw_mentions(spark, [_mention(1, "a"), _mention(1, "a"), _mention(1, "b"),
                                                         _mention(1, None), _mention(1, " a"), _mention(1, "A")]))
    assert profile.source_count(rel).first().sources == 5


def test_top_sources_tie_goes_to_smaller_name_and_null_last(spark):
    rows = [_mention(1, s) for s in ["b", "a", None, "c", "c"]]
    rel = prepare.relevant_from_raw(raw_mentions(spark, rows))
    top = [(r.rank, r.source) for r in outlets.top_sources(rel, k=3).collect()]
    assert top == [(1, "c"), (2, "a"), (3, "b")]


def test_country_recode(spark, tiny_dir):
    codes = tables(spark, tiny_dir).country_codes
    ev = raw_events(spark, [{"GLOBALEVENTID": i, "ActionGeo_CountryCode": c}
                            for i, c in enumerate(["AS", "AU", "UK", "WA", "US", None, "ZZ"])])
    got = {r.country: (r.iso2, r.iso3) for r in geography.country_recode(ev, codes).collect()}
    assert got["AS"][0] == "AU" and got["AU"][0] == "AT" and got["UK"][0] == "GB" and got["WA"][0] == "NA"
    assert got[None] == (None, None)
    assert got["ZZ"] == ("ZZ", "ZZ")


def test_root_code_labels(spark, tiny_dir):
    labels = tables(spark, tiny_dir).code_labels
    ev = prepare.clean_events(raw_events(spark, [
        {"GLOBALEVENTID": i, "Day_DATE": "20160101", "EventRootCode": c} for i, c in enumerate(["00", "01", "20", "21"])
    ]))
    got = {r.root_code: r.label for r in event_types.root_code_distribution(ev, labels).collect()}
    assert got["00"] is None and got["21"] is None
    assert got["01"] is not None and got["20"] is not None


def test_extreme_classes(spark):
    ev = prepare.clean_events(raw_events(spark, [
        {"GLOBALEVENTID": i, "Day_DATE": "20160101", "EventRootCode": c}
        for i, c in enumerate(["03", "04", "17", "18", "--", None])
    ]))
    got = sorted((r.root_code, r.event_class) for r in event_types.extreme_events(ev).collect())
    assert got == [("03", "peaceful"), ("18", "violent")]


def test_unweighted_mean_of_means(spark):
    ev = prepare.clean_events(raw_events(spark, [
        {"GLOBALEVENTID": i, "Day_DATE": "20160101", "EventRootCode": c, "ActionGeo_CountryCode": "US"}
        for i, c in enumerate(["01", "01", "01", "02"])
    ]))
    rel = prepare.relevant_from_raw(raw_mentions(spark, [_mention(0, "x"), _mention(1, "x"), _mention(2, "x")] + [_mention(3, "x")] * 5))
    row = event_types.class_mean_coverage(ev, rel).first()
    assert (row.event_class, row.mean_of_means) == ("peaceful", 3.0)


def test_threshold_ties_join_neither(spark):
    ev = prepare.clean_events(raw_events(spark, [
        {"GLOBALEVENTID": i, "Day_DATE": "20160101", "ActionGeo_CountryCode": "US"} for i in range(33)
    ]))
    rel = prepare.relevant_from_raw(raw_mentions(spark, [_mention(0, "x")]))
    row = geography.country_threshold_split(ev, rel).first()
    assert row.events == 33 and row.events_band is None and row.attention_band == "high"
