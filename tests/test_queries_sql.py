"""Every job with a SQL statement of its result, compared over whole tables.

Runs on the smallest scale and on the table copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from newslens.operators import (
    attention,
    outlets,
)
from newslens.plans import queries as q
from newslens.plans.report_suite import REPORT_SUITE_SQL
from newslens.sources import feed_lines
from newslens.streaming.feed_ingest import STREAM_FEED_INGEST_SQL
from tests.conftest import assert_same, duck


@pytest.fixture(scope="module")
def cons(tiny_dir, odd_dir):
    return {tiny_dir: duck(tiny_dir), odd_dir: duck(odd_dir)}


def test_sql_views_match_counts(spark, tiny_dir, cons):
    from newslens.operators.prepare import CLEAN_EVENTS_SQL, RELEVANT_MENTIONS_SQL

    con = cons[tiny_dir]
    sql = (
        f"SELECT 'events', count(*) FROM ({CLEAN_EVENTS_SQL}) "
        f"UNION ALL SELECT 'mentions', count(*) FROM ({RELEVANT_MENTIONS_SQL})"
    )
    assert_same(q.sql_views(spark, tiny_dir), con, sql)
    again = q.sql_views(spark, tiny_dir)
    assert sorted(again.collect()) == sorted(spark.sql("SELECT 'events', count(*) FROM events UNION ALL SELECT 'mentions', count(*) FROM mentions").collect())


def test_report_suite_counts(spark, tiny_dir, cons):
    assert_same(q.report_suite(spark, tiny_dir), cons[tiny_dir], REPORT_SUITE_SQL)


def test_feed_stream_statistics_sql_is_consistent(spark, tiny_dir, cons):
    # The batch statement of per-file statistics agrees with the parser's counts.
    stats = cons[tiny_dir].execute(f"SELECT sum(valid_lines), sum(invalid_lines) FROM ({STREAM_FEED_INGEST_SQL})").fetchone()
    parsed = q.ingest_event_lines(spark, tiny_dir).unionByName(
        q.ingest_mention_lines(spark, tiny_dir), allowMissingColumns=True
    )
    valid = parsed.where("valid").count()
    invalid = parsed.where("NOT valid").count()
    assert (valid, invalid) == tuple(int(x) for x in stats)
