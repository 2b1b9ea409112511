"""The report suite's files hold the same rows as the named jobs."""

from __future__ import annotations

import uuid
from newslens.plans.report_suite import run_report_suite
from newslens.sources.reports import read_report
from newslens.sources.tables import news_tables
from newslens.staging import shared_dir
from tests.conftest import rows


def test_bounded_reports_are_written_in_order(spark, tiny_dir):
    out = f"{shared_dir(spark)}/test-suite-order-{uuid.uuid4().hex[:8]}"
    t = news_tables(spark, tiny_dir)
    run_report_suite(spark, t.events, t.mentions, t.watch_sources, t.code_labels, out)
    months = [r[0] for r in spark.read.text(f"{out}/events_by_month").collect() if not r[0].startswith("event_month")]
    files = sorted(spark.read.text(f"{out}/events_by_month").inputFiles())
    lines = []
    for f in files:
        lines += [r[0] for r in spark.read.text(f).collect() if not r[0].startswith("event_month")]
    keys = [line.split(",")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: (k != "", k))
    assert len(months) == len(lines)
    ranks = []
    for f in sorted(spark.read.text(f"{out}/top_sources").inputFiles()):
        ranks += [int(r[0].split(",")[0]) for r in spark.read.text(f).collect() if not r[0].startswith("rank")]
    assert ranks == sorted(ranks)
