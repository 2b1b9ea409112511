"""Raw feed files, landed lines and report files."""

from __future__ import annotations

import datetime as dt
import uuid

from newslens.operators import geography, prepare
from newslens.plans.common import clean_events
from newslens.sources import feed_files, feed_lines, reports
from newslens.staging import shared_dir


def _folder(spark, name):
    return f"{shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _write_text(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_raw_mentions_file_without_quoting(spark):
    # Made-up feed rows: a short row, text in a number field, an unclosed quote.
    path = _folder(spark, "raw-mentions")
    good = "\t".join(["5", "20160101000000", "20160101001500", "1", "a.org", "u", "1", "-1", "-1", "-1", "1", "50", "900", "1.5", "", ""])
    short = "6\t20160101000000"
    text_in_number = good.replace("\t50\t", "\tfifty\t").replace("5\t", "7\t", 1)
    quoted = good.replace("a.org", '"b.org').replace("5\t", "8\t", 1)
    _write_text(spark, path, [good, short, text_in_number, quoted])
    rows = {r.GLOBALEVENTID: r for r in feed_files.read_mentions(spark, path).collect()}
    assert rows[5].Confidence == 50 and rows[5].MentionDocTone == 1.5
    assert rows[6].MentionTimeDate is None and rows[6].Extras is None
    assert rows[7].Confidence is None and rows[7].MentionDocLen == 900
    assert rows[8].MentionSourceName == '"b.org' and rows[8].Confidence == 50


def test_landed_line_rules(spark):
    # Landed lines made up for the test, several deliberately malformed.
    t = dt.datetime(2017, 11, 20, 10)
    fields = ["1", "20171120100000", "20171120101500", "1", "a.org"] + [""] * 6 + ["50", "", "", "", ""]
    ok = "\t".join(fields)
    rows = [
        ("x.mentions.CSV", 1, ok, t),
        ("x.mentions.CSV", 1, ok, t),  # landed twice
        ("x.mentions.CSV", 2, ok + "\r", t),
        ("x.mentions.CSV", 3, ok + "\textra", t),
        ("x.mentions.CSV", 4, "\t".join(fields[:10]), t),
        ("x.mentions.CSV", 5, ok.replace("\t50\t", "\tabc\t"), t),
        ("x.mentions.CSV", 6, "", t),
        ("x.mentions.CSV", 7, ok.replace("a.org", '"a.org'), t),
        ("y.export.CSV", 1, "not a mention", t),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp")
    parsed = {r.line_no: r for r in feed_lines.ingest_mention_lines(lines).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 5, 7]
    assert parsed[1].valid and parsed[2].valid and parsed[7].valid
    assert parsed[2].Extras is None
    assert not parsed[3].valid and parsed[3].Confidence == 50
    assert not parsed[4].valid and parsed[4].Confidence is None
    assert not parsed[5].valid and parsed[5].Confidence is None
    assert parsed[7].MentionSourceName == '"a.org'


def test_write_report_twice_keeps_one_copy(spark, tiny_dir):
    path = _folder(spark, "report")
    report = geography.events_by_country(clean_events(spark, tiny_dir))
    reports.write_report(report, path)
    reports.write_report(report, path)
    back = reports.read_report(spark, path, "country string, human_activity long")
    assert sorted(back.collect(), key=str) == sorted(report.collect(), key=str)
    assert back.where("country IS NULL").count() == report.where("country IS NULL").count()


def test_country_counts_file(spark):
    # A made-up counts file with a NULL code and a non-numeric count.
    path = _folder(spark, "counts")
    _write_text(spark, path, ["US,10", ",3", "SY,x"])
    got = sorted(((r.code, r["count"]) for r in reports.read_country_counts(spark, path).collect()), key=str)
    assert got == sorted([("US", 10), (None, 3), ("SY", None)], key=str)


def test_merged_report_drops_repeated_headers(spark):
    # A made-up merged report with repeated headers and a non-numeric count.
    path = _folder(spark, "merged")
    header = "MonthYear_Date,ActionGeo_CountryCode,count"
    _write_text(spark, path, [header, "201601,US,4", header, "201602,,2", "201603,SY,n/a", header])
    got = sorted((r.event_month, r.country, r.events) for r in reports.read_merged_country_months(spark, path).collect())
    assert got == [
        (dt.date(2016, 1, 1), "US", 4),
        (dt.date(2016, 2, 1), None, 2),
        (dt.date(2016, 3, 1), "SY", None),
    ]


def test_staged_events_keep_types_and_rows(spark, tiny_dir):
    clean = clean_events(spark, tiny_dir)
    staged = prepare.stage_events(spark, clean, _folder(spark, "staged"))
    assert staged.schema == clean.schema
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
