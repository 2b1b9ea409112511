"""Turning points of coverage against every possible cut, and the reach of periods from summaries of days."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.operators import geography, reach, shifts
from newslens.plans import queries as q
from newslens.plans.common import relevant_mentions
from newslens.staging import new_work_dir
from tests.conftest import duck


def every_cut(n: int, at: int = 0):
    if n - at >= 3:
        yield [at]
    for to in range(at + 3, n - 2):
        for rest in every_cut(n, to):
            yield [at, *rest]


def best_of_all(series: list[int]) -> list[int]:
    n = len(series)
    if n < 3:
        return [0]
    squares = Fraction(sum((b - a) ** 2 for a, b in zip(series, series[1:])), n - 1)
    price = Fraction(math.log(n)) * squares

    def cost(starts):
        parts = [series[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) + price for p in parts)

    return min(every_cut(n), key=lambda starts: (cost(starts), len(starts), starts))


def test_cut_matches_all_cuts():
    rng = random.Random(2)
    cases = [[], [4], [4, 9], [1, 5, 9], [7] * 15, [0] * 6 + [90] * 6, [1, 1, 1, 9, 9, 9, 1, 1, 1], [0, 0, 0, 0, 5, 5, 5, 5, 0, 0, 0, 0, 5, 5, 5, 5]]
    for _ in range(60):
        level = [rng.choice([0, 3, 40]) for _ in range(rng.randint(1, 5))]
        cases.append([x + rng.randint(0, 4) for x in level for _ in range(rng.randint(1, 5))][:16])
    for series in cases:
        assert shifts.cheapest_cut(np.array(series, float)) == best_of_all(series), series


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_shifts_over_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    cells = duck(folder).execute(geography.MENTIONS_BY_COUNTRY_MONTH_SQL).fetchall()
    months = sorted({m for _, m, _ in cells})
    months = [dt.date(y, m, 1) for y in range(months[0].year, months[-1].year + 1) for m in range(1, 13) if months[0] <= dt.date(y, m, 1) <= months[-1]]
    want = {}
    for country in {c for c, *_ in cells if c is not None}:
        counts = {m: n for c, m, n in cells if c == country}
        series, before = [counts.get(m, 0) for m in months], None
        starts = shifts.cheapest_cut(np.array(series, float))
        for a, b in zip(starts, [*starts[1:], len(series)]):
            mean = sum(series[a:b]) / (b - a)
            want[country, months[a]] = (months[b - 1], pytest.approx(mean), None if before is None else pytest.approx(mean - before))
            before = mean
    assert {(r[0], r[1]): tuple(r[2:]) for r in q.coverage_shifts(spark, folder).collect()} == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reach_is_close_and_grows_by_days(spark, request, folder):
    folder = request.getfixturevalue(folder)
    out, relevant = new_work_dir(spark, "test-reach"), relevant_mentions(spark, folder)
    late = F.col("mention_ts") >= "2017-05-10"
    reach.write_day_summaries(relevant.where(~late), out)
    reach.write_day_summaries(relevant.where(late), out)
    reach.write_day_summaries(relevant.where(late), out)  # days summed up again count once
    got = {(r.period_kind, r.period_start): r for r in reach.period_reach(spark, out).collect()}
    want = duck(folder).execute(reach.PERIOD_REACH_SQL).fetchall()
    assert len(got) == len(want)
    for kind, start, mentions, outlets, events, low, high in want:
        row = got[kind, start]
        assert row.mentions == mentions
        assert abs(row.outlets - outlets) <= 0.05 * outlets and abs(row.events - events) <= 0.05 * events
        assert low <= row.delay_p90_seconds <= high
