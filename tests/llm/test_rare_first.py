"""The exact join by rare members against all pairs, with frequent members in blocks."""

from __future__ import annotations

import itertools
import random

import pytest

from matchday.llm.rare_first import links_between


@pytest.mark.parametrize("block", [7, 500_000])
def test_links_equal_all_pairs_when_all_sets_share_a_passage(spark, block):
    rnd = random.Random(9)
    passage, sets = list(range(30)), []
    for _ in range(60):
        own = [rnd.randrange(100, 100_000) for _ in range(rnd.choice((4, 8, 9, 20)))]
        sets.append(passage + own)
        if rnd.random() < 0.3:
            sets.append(passage + own[:-2] + [rnd.randrange(100, 100_000)])
    sets += [passage] * 3 + [[7], [7], [100_001]]
    rows = [(3 * i - 50, i % 5 if i < 20 else 1000 + i, sorted(set(s))) for i, s in enumerate(sets)]
    expected = {(a, b) for (a, one, x), (b, other, y) in itertools.combinations(rows, 2)
                if one != other and 100 * len(set(x) & set(y)) >= 75 * len(set(x) | set(y))}
    found = links_between(spark.createDataFrame(rows, "doc_id long, component long, shingles array<long>"), 75, block).collect()
    assert len(found) == len(expected) > 100 and {(r["a"], r["b"]) for r in found} == expected
