"""Plan shape: no pairing of facts, no Python in the hot path, nothing runs while building."""

from __future__ import annotations

import inspect

import pytest

from newslens.plans import queries as q

# Jobs that write while they are built (staging, reports, merges, ingest).
WRITING = {
    "clean_events", "relevant_mentions", "validate_raw_tables", "coverage_by_goldstein", "write_report",
    "ingest_event_lines", "ingest_mention_lines", "upsert_feed_events", "append_feed_mentions",
    "report_suite", "mention_pool", "own_window_mentions", "event_attention", "sql_views",
    "refresh_reports", "landing_changes", "story_tables", "period_reach", "event_history",
}
# The only Python step: the two-sided Student-t p-value of a correlation, one row or a few per country.
PYTHON_ALLOWED = {"pearson", "spearman", "coverage_indicators"}

JOBS = sorted(
    name for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_")
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_fact_pairing_and_no_python(spark, tiny_dir, name):
    plan = _plan(getattr(q, name)(spark, tiny_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", [n for n in JOBS if n not in WRITING])
def test_building_starts_no_job(spark, tiny_dir, name):
    tracker = spark.sparkContext.statusTracker()
    group = f"build-{name}"
    spark.sparkContext.setJobGroup(group, "building only")
    try:
        getattr(q, name)(spark, tiny_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup(group) == []
