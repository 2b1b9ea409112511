"""Jobs whose result SQL cannot state, checked over whole tables against brute force."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from newslens.functions.stats import t_two_sided
from newslens.operators import coverage
from newslens.plans import queries as q
from tests.conftest import duck


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _pairs(folder) -> pd.DataFrame:
    sql = f"SELECT CAST(mentions AS DOUBLE) AS m, CAST(goldstein AS DOUBLE) AS g FROM ({coverage.EVENT_COVERAGE_SQL}) WHERE goldstein IS NOT NULL"
    return duck(folder).execute(sql).df()


def _check(row, coefficient, n):
    t = coefficient * math.sqrt((n - 2) / (1 - coefficient**2))
    assert math.isclose(row.t, t, rel_tol=1e-9)
    assert math.isclose(row.p_value, t_two_sided(t, n - 2), rel_tol=1e-9, abs_tol=1e-300)


def test_pearson_matches_pandas(spark, folder):
    pairs = _pairs(folder)
    row = q.pearson(spark, folder).first()
    assert row.n == len(pairs)
    r = pairs["m"].corr(pairs["g"])
    assert math.isclose(row.r, r, rel_tol=1e-9)
    _check(row, r, len(pairs))


def test_spearman_matches_pandas(spark, folder):
    pairs = _pairs(folder)
    row = q.spearman(spark, folder).first()
    ranks = pairs.rank()
    rho = ranks["m"].corr(ranks["g"])
    assert row.n == len(pairs)
    assert math.isclose(row.rho, rho, rel_tol=1e-9)
    _check(row, rho, len(pairs))


def test_approx_sources_within_five_percent(spark, folder):
    exact = dict(duck(folder).execute(
        f"SELECT e.country, count(DISTINCT r.source) FROM {coverage.R} r JOIN {coverage.E} e ON r.event_id = e.event_id GROUP BY 1"
    ).fetchall())
    approx = {r.country: r.sources for r in q.approx_sources_per_country(spark, folder).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_band(spark, folder):
    values = sorted(v for (v,) in duck(folder).execute(
        f"SELECT mentions FROM ({coverage.MENTIONS_PER_EVENT_SQL}) WHERE event_id IS NOT NULL"
    ).fetchall())
    n = len(values)
    for row in q.approx_coverage_quantiles(spark, folder).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
