"""Jobs over a staged folder return what they return over the raw tables."""

from __future__ import annotations

import pytest

from newslens.operators import coverage, geography, outlets
from newslens.plans import queries as q
from newslens.plans.common import stage_tables
from newslens.staging import new_work_dir
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder_fixture", ["tiny_dir", "odd_dir"])
def test_jobs_run_from_the_staged_copy(spark, request, folder_fixture):
    folder, out = request.getfixturevalue(folder_fixture), new_work_dir(spark, "test-staged")
    stage_tables(spark, folder, out)
    con = duck(folder)
    for job, sql in (
        (q.event_coverage, coverage.EVENT_COVERAGE_SQL),
        (q.country_totals, geography.COUNTRY_TOTALS_SQL),
        (q.source_relay_rate, outlets.SOURCE_RELAY_RATE_SQL),
    ):
        staged = job(spark, out)
        assert all(out.split("/")[-1] in path for path in staged.inputFiles())
        assert_same(staged, con, sql)
