"""Pairs of outlets and breaking events, on small invented rows."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from newslens.operators import overlap
from newslens.streaming import alerts


def test_pairs_of_outlets_come_in_bounded_batches():
    names = [f"outlet{i:03}" for i in range(500)]
    events = pa.array([[{"source": n, "events": 9} for n in names]] * 2, pa.list_(pa.struct([("source", pa.string()), ("events", pa.int64())])))
    found = list(overlap._count_pairs(iter([pa.RecordBatch.from_arrays([events], names=["outlets"])]), 0.01))
    assert max(b.num_rows for b in found) <= 1 << 16
    table = pa.Table.from_batches(found)
    assert sum(table["shared"].to_pylist()) == 2 * 500 * 499 // 2
    pairs = set(zip(table["source_a"].to_pylist(), table["source_b"].to_pylist()))
    assert pairs == {(a, b) for a in names for b in names if a < b}


def test_pairs_are_counted_by_number_and_named_by_code_point(spark, monkeypatch):
    monkeypatch.setattr(overlap, "NUMBERED", 2)  # so that outlets share groups
    # Reports made up for the test: names that differ by case or spaces, an empty one, repeated reports, missing names and ids.
    events = {"b.org": range(6), "B.org": range(6), " b.org": range(1, 7), "": range(5), "é.org": range(2, 8), "few.org": range(4), None: range(9)}
    reports = [(i, name) for name, ids in events.items() for i in ids] * 2 + [(None, "b.org"), (None, "B.org")]
    found = overlap.outlet_overlap(spark.createDataFrame(reports, "event_id long, source string"))
    want = set()
    for a in events:
        for b in events:
            if a is not None and b is not None and a < b and len(shared := {*events[a]} & {*events[b]}) >= 5:
                want.add((a, b, len(events[a]), len(events[b]), len(shared), round(len(shared) / (len(events[a]) * len(events[b])) ** 0.5, 9)))
    got = [(*r[:5], round(r.similarity, 9)) for r in found.collect()]
    assert len(got) == len(want) == 6 and {*got} == want
    assert "string" not in overlap._COUNTED  # names would fill the memory of tasks that add up pairs
    assert overlap.outlet_overlap(spark.createDataFrame([], "event_id long, source string")).count() == 0


def test_events_of_a_group_break_apart_from_each_other():
    day = 86400
    made = pd.DataFrame({"event_id": [1, 1, 2, 2, 2, 3], "second": [0, day, day, day + 5, 2 * day + 4, 7], "n": [1, 1, 1, 1, 1, 3]})
    assert alerts.first_breaks(made, 2).to_dict() == {2: day + 5, 3: 7}
    assert alerts.first_breaks(made, 3).to_dict() == {3: 7}
