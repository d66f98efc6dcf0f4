"""Groups that span batches stay whole."""

from __future__ import annotations

import random

import pyarrow as pa

from matchday.llm.grouped import whole_groups


def test_whole_groups_for_any_cut():
    rnd = random.Random(1)
    for _ in range(200):
        keys = sorted(rnd.randrange(6) for _ in range(rnd.randrange(20)))
        table, batches, start = pa.table({"k": pa.array(keys, pa.int64()), "v": range(len(keys))}), [], 0
        while start < len(keys):
            size = rnd.randrange(5)
            batches += table.slice(start, size).to_batches()
            start += size
        pieces = list(whole_groups(iter(batches), "k"))
        assert [v for p in pieces for v in p["v"].to_pylist()] == list(range(len(keys)))
        assert sum(len(set(p["k"].to_pylist())) for p in pieces) == len(set(keys))
