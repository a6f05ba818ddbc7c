"""First claims and first visits of many devices at once.  All rows are invented."""

import datetime
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa

from riverbed.streaming import visitors


def kept_claims(chunks, state):
    frames = [pd.DataFrame({"seq": [s for s, _ in rows], "mid": [m for _, m in rows], "value": "{}", "arrived_at": pd.Timestamp(0)})
              for rows in chunks]
    out = pd.concat(visitors.decide_claims((1,), iter(frames), state))
    assert sorted(out["seq"]) == sorted(s for rows in chunks for s, _ in rows)
    return sorted(out["seq"][out["is_new"] == "1"])


def test_one_call_decides_the_claims_of_many_devices():
    state = SimpleNamespace(exists=False, get=None)

    def update(value):
        state.exists, state.get = True, value

    state.update = update
    assert kept_claims([[(5, "a"), (7, "b"), (3, "a")], [(6, "b"), (1, "a"), (9, "c")]], state) == [1, 6, 9]
    assert kept_claims([[(11, "a"), (13, "d"), (12, "d")]], state) == [12]
    assert state.get == (["a", "b", "c", "d"],)


def test_smallest_entry_of_each_device_and_day():
    days = [datetime.date(2024, 1, d) for d in (1, 1, 2)]
    batches = [pa.RecordBatch.from_pydict({"mid": ["a", "b", "a"], "day": days, "seq": seqs, "page_id": pages})
               for seqs, pages in (([5, 2, 9], ["p5", None, "p9"]), ([4, 3, 10], ["p4", "p3", "p10"]))]
    rows = [row for batch in visitors.smallest_entries(iter(batches)) for row in batch.to_pylist()]
    assert [(r["mid"], r["day"].day, r["seq"], r["page_id"]) for r in rows] == [("a", 1, 4, "p4"), ("b", 1, 2, None), ("a", 2, 9, "p9")]
