"""The command line runs a named job and writes its result."""

from __future__ import annotations

import uuid

from newslens.__main__ import job_names, main
from newslens.staging import shared_dir


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "country_attention" in names and "report_suite" in names and "event_attention" in names
    assert not any(n.startswith("_") for n in names)


def test_suite_from_raw_files(spark, tiny_dir, capsys):
    base = f"{shared_dir(spark)}/test-cli-raw-{uuid.uuid4().hex[:8]}"
    for table, name in (("news_events", "events"), ("news_mentions", "mentions")):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").write.option("sep", "\t").option("quote", "").csv(f"{base}/{name}")
    assert main(["suite", tiny_dir, f"{base}/reports", "--event-files", f"{base}/events",
                 "--mention-files", f"{base}/mentions"]) == 0
    from_raw = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert main(["suite", tiny_dir, f"{base}/reports-tables"]) == 0
    from_tables = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert len(from_raw) == 30 + 7 and from_raw == from_tables
