"""Command line: run one named job, or the whole report suite, over a table folder.

    spark-submit --py-files newslens.zip -m newslens job country_attention /data/feed /out/country_attention
    spark-submit ... -m newslens suite /data/feed /out/reports
    spark-submit ... -m newslens suite /data/lookups /out/reports \
        --event-files '/feed/*.export.CSV' --mention-files '/feed/*.mentions.CSV'

``job`` writes the job's result as Parquet to the output folder (replacing
it); ``suite`` writes the thirty CSV reports under the output folder and
prints one line per report with its row count, then the periods covered.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from newslens.plans import queries


def job_names() -> list[str]:
    """Every named job of :mod:`newslens.plans.queries`."""
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newslens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    one = sub.add_parser("job", help="run one named job and write its result as Parquet")
    one.add_argument("name", choices=job_names())
    one.add_argument("tables", help="folder holding <table>.parquet datasets")
    one.add_argument("out", help="output folder (replaced)")
    suite = sub.add_parser("suite", help="write every standard report as CSV")
    suite.add_argument("tables", help="folder holding the tables (lookups, and the feed unless raw files are given)")
    suite.add_argument("out")
    suite.add_argument("--event-files", help="raw tab-separated event files (glob) to read instead of news_events")
    suite.add_argument("--mention-files", help="raw tab-separated mention files (glob) to read instead of news_mentions")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"newslens-{args.command}").getOrCreate()
    if args.command == "job":
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    from newslens.plans.report_suite import PERIODS, run_report_suite
    from newslens.sources import feed_files, reports
    from newslens.sources.tables import news_tables

    t = news_tables(spark, args.tables)
    events = feed_files.read_events(spark, args.event_files) if args.event_files else t.events
    mentions = feed_files.read_mentions(spark, args.mention_files) if args.mention_files else t.mentions
    counts = run_report_suite(spark, events, mentions, t.watch_sources, t.code_labels, args.out)
    for row in counts.orderBy("report_name").collect():
        print(f"{row.report_name}\t{row.row_count}")
    for row in reports.read_report(spark, f"{args.out}/periods", PERIODS).collect():
        print(f"{row.measure}\t{row.value}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
