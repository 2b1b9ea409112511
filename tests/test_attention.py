"""Per-event attention against a brute-force window check on built rows."""

from __future__ import annotations

import calendar
import datetime as dt
import random

from newslens.operators import attention, prepare
from tests.conftest import raw_mentions


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def _last_day(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


def _inside(e: dt.date, m: dt.date) -> bool:
    upper = _add_months(e, 2)
    return e <= m <= upper or (e == _last_day(e) and m == _last_day(upper))


def _feed(ts: dt.datetime) -> int:
    return int(ts.strftime("%Y%m%d%H%M%S"))


def _brute_force(rows):
    """Own and pool counts by comparing every instance with every mention."""
    rel = [r for r in rows if r["Confidence"] > 20 and (r["m"] - r["e"]).total_seconds() <= 60 * 86400]
    instances = {(r["GLOBALEVENTID"], r["e"]) for r in rel}
    own, pool = {}, {}
    for event_id, e in instances:
        inside = [r for r in rel if r["GLOBALEVENTID"] is not None and _inside(e.date(), r["m"].date())]
        pool[event_id] = pool.get(event_id, 0) + len(inside)
        if event_id is not None:
            own[event_id] = own.get(event_id, 0) + sum(1 for r in inside if r["GLOBALEVENTID"] == event_id)
    return {k: v for k, v in own.items() if v > 0}, pool


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    month_ends = [dt.datetime(2015, m, calendar.monthrange(2015, m)[1], 18) for m in range(1, 13)]
    events = []
    for i in range(60):
        base = rng.choice(month_ends) if i % 3 == 0 else dt.datetime(2015, 1, 1) + dt.timedelta(days=rng.randrange(400))
        event_id = None if i == 5 else 1000 + i % 45  # some ids get two event times
        events.append((event_id, base + dt.timedelta(minutes=15 * rng.randrange(90))))
    out = []
    for _ in range(n):
        event_id, e = rng.choice(events)
        m = e + dt.timedelta(days=rng.randrange(-2, 75), minutes=15 * rng.randrange(96))
        out.append({"GLOBALEVENTID": event_id, "e": e, "m": m, "Confidence": rng.choice([10, 20, 30, 90])})
    return out


def _frame(spark, rows):
    return raw_mentions(
        spark,
        [{"GLOBALEVENTID": r["GLOBALEVENTID"], "EventTimeDate": _feed(r["e"]), "MentionTimeDate": _feed(r["m"]),
          "Confidence": r["Confidence"]} for r in rows],
    )


def test_matches_brute_force(spark):
    for seed in (1, 2):
        rows = _rows(seed)
        rel = prepare.relevant_from_raw(_frame(spark, rows))
        own, pool = _brute_force(rows)
        got_own = {r.event_id: r.mentions_count for r in attention.own_window_mentions(rel).collect()}
        got_pool = {r.event_id: r.mentions_pool for r in attention.mention_pool(rel).collect()}
        assert got_own == own
        assert got_pool == pool
        att = {r.event_id: r.attention for r in attention.event_attention(rel).collect()}
        assert set(att) == set(own) & set(pool)
        for k, v in att.items():
            assert abs(v - own[k] / pool[k]) < 1e-12


def test_month_end_window_has_a_hole(spark):
    e = dt.datetime(2015, 2, 28, 12)
    days = [dt.datetime(2015, 4, d, 9) for d in (28, 29, 30)]
    rows = [{"GLOBALEVENTID": 1, "e": e, "m": e, "Confidence": 90}] + [
        {"GLOBALEVENTID": 2, "e": dt.datetime(2015, 4, 1), "m": d, "Confidence": 90} for d in days
    ]
    rel = prepare.relevant_from_raw(_frame(spark, rows))
    pool = {r.event_id: r.mentions_pool for r in attention.mention_pool(rel).collect()}
    # Inside for the February event: its own mention, April 28 and April 30, not April 29.
    assert pool[1] == 3


def test_two_event_times_on_one_day_count_twice(spark):
    rows = [
        {"GLOBALEVENTID": 7, "e": dt.datetime(2016, 3, 3, 8), "m": dt.datetime(2016, 3, 3, 9), "Confidence": 50},
        {"GLOBALEVENTID": 7, "e": dt.datetime(2016, 3, 3, 10), "m": dt.datetime(2016, 3, 3, 11), "Confidence": 50},
    ]
    rel = prepare.relevant_from_raw(_frame(spark, rows))
    own = {r.event_id: r.mentions_count for r in attention.own_window_mentions(rel).collect()}
    assert own == {7: 4}


def test_earlier_mention_on_the_event_day_is_inside(spark):
    rows = [{"GLOBALEVENTID": 3, "e": dt.datetime(2016, 5, 5, 20), "m": dt.datetime(2016, 5, 5, 1), "Confidence": 50}]
    rel = prepare.relevant_from_raw(_frame(spark, rows))
    assert [(r.event_id, r.mentions_count) for r in attention.own_window_mentions(rel).collect()] == [(3, 1)]
