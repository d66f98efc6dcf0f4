"""Runs, overlaps and forecasts against plain loops; all matches are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from matchday.operators import fixtures, forecast
from matchday.plans import reports
from matchday.sources.tables import match_rows

SCHEMA = ("match_id string, home_team_id string, away_team_id string, home_score int, away_score int, "
          "season int, kickoff timestamp")
START = dt.datetime(2015, 8, 1, tzinfo=dt.timezone.utc)


def _matches(n, seed):
    """Half of all matches are those of one team, and many kick off together."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        teams = rnd.choice("AAABCDE"), rnd.choice("BCDE") if rnd.random() < 0.97 else rnd.choice(("A", ""))
        kickoff = START + dt.timedelta(minutes=30 * rnd.randrange(40 * n))
        rows.append((f"m{i:04}", *teams, rnd.randrange(4), rnd.randrange(3), kickoff.year + (kickoff.month >= 8), kickoff))
    return rows


def _sides(rows):
    for m, h, a, x, y, _, k in rows:
        yield from {(h, a, m, k, x - y), (a, h, m, k, y - x)} if h != a else {(h, a, m, k, 0)}


def test_longest_runs_equal_a_plain_loop(spark):
    rows = _matches(700, 1)
    expected = set()
    for team in "ABCDE":
        played = sorted((k, m, margin) for t, o, m, k, margin in _sides(rows) if t == team and o != team)
        for kind, least in (("winning", 1), ("unbeaten", 0)):
            best, run = [], []
            for k, _, margin in played:
                run = [*run, k] if margin >= least else []
                best = run if len(run) > len(best) else best
            if best:
                expected.add((team, kind, len(best), best[0], best[-1]))
    got = fixtures.team_longest_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r)[:3] + tuple(k.astimezone(dt.timezone.utc) for k in tuple(r)[3:]) for r in got} == expected
    assert len(got) == len(expected) == 10
    assert fixtures.team_longest_runs(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("minutes", [1, 90, 60 * 24 * 200])
def test_overlaps_equal_a_comparison_of_all_pairs(spark, minutes):
    rows = _matches(150, 2)
    expected = set()
    for team, opponent, match, kickoff, _ in _sides(rows):
        near = [o for t, o, m, k, _ in _sides(rows) if t == team and m != match and abs(k - kickoff) < dt.timedelta(minutes=minutes)]
        if near and team:
            expected.add((team, match, len(near), near.count(opponent)))
    got = fixtures.overlapping_team_matches(spark.createDataFrame(rows, SCHEMA), minutes)
    rows = [tuple(r) for r in got.select("team_id", "match_id", "overlaps", "same_opponent").collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _mean_loss(rows):
    return -sum(math.log(r[f"p_{r['outcome']}"]) for r in rows) / len(rows)


def test_forecasts_know_earlier_seasons_only_and_learn_from_them(spark):
    rnd = random.Random(3)
    rows = [(f"{s}-{i}", h, a, *((3, 0) if "A" == h else (0, 2) if "A" == a else (rnd.randrange(3), rnd.randrange(3))), s, START)
            for s in (2016, 2017, 2018) for i in range(60) for h, a in [rnd.sample("ABCD", 2)]]
    rows += [("new", "X", "Y", 1, 0, 2018, START), ("same", "A", "A", 1, 0, 2018, START)]
    got = {r["match_id"]: r for r in forecast.season_forecast_backtest(spark.createDataFrame(rows, SCHEMA)).collect()}
    changed = [(*r[:3], 9, 0, *r[5:]) if r[5] == 2017 else r for r in rows]
    other = {r["match_id"]: r for r in forecast.season_forecast_backtest(spark.createDataFrame(changed, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[5] > 2016} - {"same"}
    for m, r in got.items():
        assert (tuple(r)[5:] == tuple(other[m])[5:]) == (r["season"] == 2017)
    strong = next(r for m, r in got.items() if r["season"] == 2018 and r["home_team_id"] == "A")
    assert strong["p_home"] > got["new"]["p_home"] + 0.05


def test_every_match_side_is_accounted_for(spark, tables):
    for name in ("sf0.01", "odd"):
        account = reports.league_report_reconciliation(spark, tables[name]).groupBy().sum("sides", "report_sides").first()
        assert account[0] == 2 * match_rows(spark, tables[name]).count()
        assert account[1] == reports.team_season_ranking(spark, tables[name]).groupBy().sum("matches_played").first()[0]


def test_runs_are_put_together_without_reading_matches_again(spark, tables):
    files = reports.team_longest_runs(spark, tables["sf0.001"]).inputFiles()
    assert files and not [f for f in files if "match_csv" in f]
