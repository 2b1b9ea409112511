"""Nothing is lost or changed on the way: report text, invalid lines, undated files, late months, extreme statistics."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import functions as F

from newslens.functions.stats import t_two_sided
from newslens.operators.feed_merge import append_feed_mentions
from newslens.operators.statistics import _correlation
from newslens.plans import queries as q
from newslens.schemas import FEED_LINES
from newslens.sources import feed_lines, reports
from newslens.staging import shared_dir


def new_dir(spark) -> str:
    return f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:10]}"


def test_reports_keep_outer_spaces(spark):
    rows = [(" a.com", 1), ("a.com", 2), ("a.com ", 3)]
    folder = new_dir(spark)
    reports.write_report(spark.createDataFrame(rows, "source string, n long"), folder)
    assert sorted(map(tuple, reports.read_report(spark, folder, "source string, n long").collect())) == sorted(rows)


def landed(spark, *lines: tuple[str, int, str]):
    return spark.createDataFrame([(f, n, line, dt.datetime(2017, 1, 1)) for f, n, line in lines], "file_name string, line_no long, line string, received_at timestamp").to(FEED_LINES)


def test_quarantine_has_the_line(spark):
    # made-up feed lines: too few fields, and numbers that only a programming language would take
    good = "\t".join(["1", "20170101000000", "20170101000000", "1", "a.com", "u", "1", "1", "1", "1", "1", "50", "9", "-1.5e0", "", ""])
    bad = [good.replace("-1.5e0", x) for x in ("1.5f", "1d", "0x1p3")] + ["short\tline\r"]
    name = "20170101000000-01.mentions.CSV"
    parsed = feed_lines.parse_lines(landed(spark, (name, 0, good), *((name, n, x) for n, x in enumerate(bad, 1))), "mentions")
    assert [r.MentionDocTone for r in feed_lines.valid_rows(parsed, "mentions").collect()] == [-1.5]
    assert sorted((r.file_name, r.line_no, r.line) for r in feed_lines.quarantine(parsed).collect()) == [(name, n, x) for n, x in enumerate(bad, 1)]


def test_undated_files_are_appended_once(spark):
    line = "\t".join(["1", "20170101000000", "20170101000000", "1", "a.com", "u"] + ["1"] * 8 + ["", ""])
    parsed = feed_lines.parse_lines(landed(spark, *(("batch_20150301.mentions.CSV", n, line) for n in range(3))), "mentions")
    folder = new_dir(spark)
    assert [append_feed_mentions(spark, parsed, folder).count() for _ in range(2)] == [3, 0]


def test_mention_matrix_has_every_month(spark, tiny_dir):
    cells = q.mentions_by_country_month(spark, tiny_dir).where("country is not null").agg(F.sum("mentions")).first()[0]
    matrix = q.pivot_country_month_mentions(spark, tiny_dir)
    assert matrix.select(F.explode("mentions").alias("n")).agg(F.sum("n")).first()[0] == cells


def test_perfect_and_huge_correlations(spark):
    pairs = spark.createDataFrame([(1.0, 2.0, 1), (2.0, 4.0, 2), (3.0, 6.0, 1)], "x double, y double, weight long")
    assert tuple(_correlation(pairs, "r").first()) == (4, 1.0, math.inf, 0.0)
    below, above = (t_two_sided(1.3, n) for n in (999_999.0, 1_000_001.0))
    assert abs(below - above) < 1e-9
    assert abs(t_two_sided(1.3, 1e11) - math.erfc(1.3 / math.sqrt(2))) < 1e-10
