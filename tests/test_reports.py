"""Every table report equals its DuckDB reference SQL on real and odd tables."""

from __future__ import annotations

import math

import pytest

from matchday.operators import approx, league
from matchday.plans import reports

from .oracle import duckdb_rows


def _by_key(cols, rows, key):
    idx = [cols.index(k) for k in key]
    return {tuple(r[i] for i in idx): dict(zip(cols, r)) for r in rows}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,value", [
    ("approx_distinct_teams_per_season", approx.DISTINCT_TEAMS_PER_SEASON_SQL, "teams_estimate"),
    ("approx_distinct_match_ids", approx.DISTINCT_MATCH_IDS_PER_SEASON_SQL, "match_ids_estimate"),
])
def test_distinct_estimates_within_five_percent(spark, tables, table_set, name, sql, value):
    cols, rows = duckdb_rows(tables[table_set], sql)
    exact = {k[0]: v for k, v in _by_key(cols, rows, ["season"]).items()}
    got = {r["season"]: r.asDict() for r in getattr(reports, name)(spark, tables[table_set]).collect()}
    assert set(got) == set(exact)
    misses = 0
    for season, row in got.items():
        target = exact[season]
        count_col = [c for c in cols if c not in ("season", value)][0]
        assert row[count_col] == target[count_col]
        if abs(row[value] - target[value]) > 0.05 * target[value]:
            misses += 1
        assert row[value] >= 1 or target[value] == 0
    assert misses <= len(got) // 20


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quantile_positions_within_one_percent(spark, tables, table_set):
    cols, rows = duckdb_rows(tables[table_set], f"SELECT league, matches_played FROM ({league.JOINED_SQL}) j")
    values: dict[str, list[int]] = {}
    for lg, mp in rows:
        values.setdefault(lg, []).append(mp)
    got = reports.approx_matches_played_quantiles(spark, tables[table_set]).collect()
    assert {r["league"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["league"]])
        n = len(vals)
        assert r["team_seasons"] == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - target) <= slack for p in positions), (r, q)
