"""Shares of explained coverage against least squares over every event."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from newslens.operators.coverage import R
from newslens.operators.joint_drivers import joint_coverage_drivers
from newslens.operators.prepare import CLEAN_EVENTS_SQL, clean_events, relevant_from_raw
from newslens.plans import queries as q
from tests.conftest import duck, raw_events, raw_mentions

FEATURES = ["country", "root_code", "goldstein", "international"]
ACTORS = ("Actor1CountryCode", "Actor2CountryCode")


def explained(rows: pd.DataFrame, features: list[str]) -> float:
    terms = [np.ones((len(rows), 1))]
    for f in features:
        terms.append(rows[[f]].to_numpy(float) if f == "goldstein" else pd.get_dummies(rows[f].fillna("(null)")).to_numpy(float))
    x, y = np.concatenate(terms, axis=1), rows["n"].to_numpy(float)
    return 1 - ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_least_squares_over_all_events(spark, request, folder):
    folder = request.getfixturevalue(folder)
    clean = CLEAN_EVENTS_SQL.replace("AS country", f"AS country, {', '.join(ACTORS)}")
    rows = duck(folder).execute(f"""
        SELECT country, root_code, CAST(goldstein AS DOUBLE) AS goldstein, n,
               CASE WHEN Actor1CountryCode = Actor2CountryCode THEN 'same' WHEN Actor1CountryCode <> Actor2CountryCode THEN 'differ' END AS international
        FROM ({clean}) JOIN (SELECT event_id, count(*) AS n FROM {R} GROUP BY event_id) USING (event_id) WHERE goldstein IS NOT NULL""").df()
    together = explained(rows, FEATURES)
    got = {r.feature: r for r in q.joint_coverage_drivers(spark, folder).collect()}
    assert set(got) == set(FEATURES)
    for f, r in got.items():
        want = explained(rows, [f]), together - explained(rows, [x for x in FEATURES if x != f]), together
        assert r.n == len(rows) and (r.alone, r.added, r.together) == pytest.approx(want, abs=2e-9)
        assert 0 <= r.added and r.alone <= r.together


@pytest.mark.parametrize("reports", [0, 2])
def test_nothing_to_explain(spark, reports):
    # Events and reports made up for the test: none reported, or both reported once.
    day = {"Day_DATE": "20170301", "GoldsteinScale": 1.0}
    events = clean_events(raw_events(spark, [{"GLOBALEVENTID": i, **day} for i in range(2)]), keep=ACTORS)
    made = {"EventTimeDate": 20170301000000, "MentionTimeDate": 20170301000000, "Confidence": 50}
    mentions = relevant_from_raw(raw_mentions(spark, [{"GLOBALEVENTID": i, **made} for i in range(reports)]))
    got = joint_coverage_drivers(events, mentions).collect()
    assert sorted(map(tuple, got)) == [(f, reports, None, None, None) for f in sorted(FEATURES)]
