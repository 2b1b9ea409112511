"""Statistics on built rows: quartiles, whiskers, constant columns, ranks, p-values."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newslens.functions.stats import t_two_sided
from newslens.operators import statistics
from tests.conftest import raw_events, raw_mentions


def _world(spark, scores_and_counts, countries=None):
    """Events with given scores, each with the given number of relevant mentions."""
    events, mentions = [], []
    for i, (score, count) in enumerate(scores_and_counts):
        country = countries[i] if countries else "US"
        events.append({"GLOBALEVENTID": i, "Day_DATE": "20160101", "GoldsteinScale": score, "QuadClass": 1,
                       "ActionGeo_CountryCode": country})
        mentions += [{"GLOBALEVENTID": i, "EventTimeDate": 20160101000000, "MentionTimeDate": 20160101001500,
                      "Confidence": 50}] * count
    from newslens.operators.prepare import clean_events, relevant_from_raw

    return clean_events(raw_events(spark, events)), relevant_from_raw(raw_mentions(spark, mentions))


def test_quartiles_interpolate(spark):
    # Activity per country of 1, 2, 4 and 10 events.
    countries = ["A"] + ["B"] * 2 + ["C"] * 4 + ["D"] * 10
    e, r = _world(spark, [(1.0, 1)] * 17, countries)
    row = statistics.quartile_summary(e, r).where("measure = 'activity'").first()
    assert (row.q1, row.median, row.q3) == (1.75, 3.0, 5.5)
    assert (row.min, row.max, row.n) == (1.0, 10.0, 4)


def test_box_whiskers_and_outliers(spark):
    countries = sum([[c] * n for c, n in zip("ABCDEF", [1, 2, 2, 3, 3, 40])], [])
    e, r = _world(spark, [(1.0, 1)] * len(countries), countries)
    row = statistics.box_summary(e, r).where("measure = 'activity'").first()
    values = pd.Series([1, 2, 2, 3, 3, 40], dtype=float)
    q1, q3 = values.quantile(0.25), values.quantile(0.75)
    inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
    assert (row.lower_whisker, row.upper_whisker) == (inside.min(), inside.max())
    assert row.outliers == 1


def test_constant_columns_give_null(spark):
    e, r = _world(spark, [(2.0, 3), (2.0, 3), (2.0, 3), (2.0, 3)])
    p = statistics.pearson(e, r).first()
    assert p.n == 4 and p.r is None and p.t is None and p.p_value is None
    s = statistics.spearman(e, r).first()
    assert s.rho is None
    fit = statistics.coverage_trend_fit(e, r).first()
    assert fit.slope is None and fit.intercept is None and fit.r2 is None
    z = statistics.z_scores(e, r).collect()
    assert all(x.mentions_z is None and x.goldstein_z is None for x in z)
    hist = statistics.coverage_histogram(r).collect()
    assert [(h.bin, h.bin_start, h.bin_end, h.events) for h in hist] == [(1, 3.0, 3.0, 4)]


def test_histogram_bins_cover_lo_to_hi(spark):
    e, r = _world(spark, [(1.0, c) for c in (1, 2, 2, 5, 10)])
    hist = statistics.coverage_histogram(r).orderBy("bin").collect()
    assert len(hist) == 10
    assert sum(h.events for h in hist) == 5
    assert hist[0].bin_start == 1.0 and hist[-1].bin_end == 10.0
    assert hist[-1].events == 1


def test_correlations_match_pandas(spark):
    pairs = [(-5.0, 1), (-2.0, 2), (0.0, 2), (1.0, 5), (3.4, 3), (3.4, 9), (7.0, 4), (7.0, 4), (10.0, 12)]
    e, r = _world(spark, pairs)
    df = pd.DataFrame(pairs, columns=["g", "m"])
    p = statistics.pearson(e, r).first()
    assert math.isclose(p.r, df["m"].corr(df["g"]), rel_tol=1e-9)
    s = statistics.spearman(e, r).first()
    ranks = df.rank()
    assert math.isclose(s.rho, ranks["m"].corr(ranks["g"]), rel_tol=1e-9)
    n = len(pairs)
    t = s.rho * math.sqrt((n - 2) / (1 - s.rho**2))
    assert math.isclose(s.t, t, rel_tol=1e-9)
    assert math.isclose(s.p_value, t_two_sided(t, n - 2), rel_tol=1e-9)
    fit = statistics.coverage_trend_fit(e, r).first()
    slope = df["m"].cov(df["g"]) / df["g"].var()
    assert math.isclose(fit.slope, slope, rel_tol=1e-9)
    assert math.isclose(fit.intercept, df["m"].mean() - slope * df["g"].mean(), rel_tol=1e-9)
    assert math.isclose(fit.r2, df["m"].corr(df["g"]) ** 2, rel_tol=1e-9)


@pytest.mark.parametrize("t,dof,expected", [(2.0, 10, 0.0733880348), (0.5, 3, 0.6514479648), (1.96, 10**6, 0.0499960676)])
def test_t_distribution_tail(t, dof, expected):
    assert math.isclose(t_two_sided(t, dof), expected, rel_tol=1e-8)


def test_describe_column(spark):
    e, r = _world(spark, [(1.5, 1), (None, 2), (-2.5, 3)])
    row = statistics.describe_column(e, r, "goldstein").first()
    assert (row.n, row.mean, row.min, row.max) == (2, -0.5, -2.5, 1.5)
    row = statistics.describe_column(e, r, "mentions").first()
    assert (row.n, row.mean, row.stddev) == (3, 2.0, 1.0)


def test_sample_is_repeatable(spark):
    e, r = _world(spark, [(1.0, 1 + i % 4) for i in range(30)])
    first = [tuple(x) for x in statistics.coverage_sample(e, r, n=7).collect()]
    assert first == [tuple(x) for x in statistics.coverage_sample(e, r, n=7).collect()]
    assert len(first) == 7


def test_approx_quantiles_within_rank_band(spark):
    e, r = _world(spark, [(1.0, c) for c in range(1, 101)])
    got = {x.p: x.value for x in statistics.approx_coverage_quantiles(r).collect()}
    values = sorted(range(1, 101))
    for p, v in got.items():
        rank = values.index(v) + 1
        assert abs(rank - math.ceil(p * 100)) <= 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=40))
def test_histogram_matches_numpy(spark, counts):
    import numpy as np

    e, r = _world(spark, [(1.0, c) for c in counts])
    got = [(h.bin, h.events) for h in statistics.coverage_histogram(r).orderBy("bin").collect()]
    lo, hi = min(counts), max(counts)
    if lo == hi:
        assert got == [(1, len(counts))]
        return
    want, _ = np.histogram(counts, bins=hi, range=(lo, hi))
    assert got == [(i + 1, int(n)) for i, n in enumerate(want)]
