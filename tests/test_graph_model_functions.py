"""Components against a brute-force union-find, the goal model on held-out
matches, and the column functions on their edge cases. Inputs are made up
for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from matchday.functions import (
    float32_average,
    is_calendar_date_prefix,
    kickoff_time,
    season_of,
    strict_int,
    team_key_norm,
    usable_attendance,
)
from matchday.operators.goal_model import expected_goals, fit_goal_rates
from matchday.operators.graph import lower_labels, team_match_components

CLEAN = ("home_team_id string, away_team_id string, home_score int, away_score int, season int")


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_equal_union_find(spark):
    rnd = random.Random(7)
    teams = [f"t{i:03d}" for i in range(120)] + ["", " t001"]
    pairs = [(rnd.choice(teams), rnd.choice(teams)) for _ in range(150)]
    pairs += [("solo", "solo"), ("chain0", "chain1"), ("chain1", "chain2"), ("chain2", "chain3")]
    rows = [(a, b, 1, 0, 2018) for a, b in pairs]
    got = {r["team_id"]: (r["component"], r["component_size"])
           for r in team_match_components(spark.createDataFrame(rows, CLEAN)).collect()}
    vertices = {v for p in pairs for v in p}
    want = _union_find([p for p in pairs if p[0] != p[1]], vertices)
    assert got == want
    assert got["solo"] == ("solo", 1)
    assert got["chain3"] == ("chain0", 4)


def test_a_long_chain_settles_in_few_rounds(spark):
    names = ["a", *(f"t{i:03d}" for i in range(499, 0, -1))]
    labels = spark.createDataFrame([(n, n) for n in names], "id string, label string")
    ways = spark.createDataFrame([p for a, b in zip(names, names[1:]) for p in ((a, b), (b, a))], "src string, dst string").cache()
    for rounds in range(1, 20):
        labels = lower_labels(labels, ways).checkpoint()
        if labels.where("changed").isEmpty():
            break
        labels = labels.drop("changed")
    assert rounds < 19 and {r["label"] for r in labels.collect()} == {"a"}


def test_goal_model_beats_constant_on_held_out_matches(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    teams = [f"T{i}" for i in range(16)]
    attack = dict(zip(teams, rng.uniform(0.5, 1.8, len(teams))))
    defence = dict(zip(teams, rng.uniform(0.5, 1.8, len(teams))))
    rows = []
    for _ in range(12):
        for h in teams:
            for a in teams:
                if h != a:
                    rows.append((h, a, int(rng.poisson(1.1 * 1.3 * attack[h] * defence[a])),
                                 int(rng.poisson(1.1 * attack[a] * defence[h])), 2020))
    rng.shuffle(rows)
    split = int(len(rows) * 0.8)
    train = spark.createDataFrame(rows[:split], CLEAN)
    test = spark.createDataFrame(rows[split:], CLEAN)
    model = fit_goal_rates(train)
    pred = expected_goals(model, test.select("season", "home_team_id", "away_team_id").distinct())
    scored = test.join(pred, ["season", "home_team_id", "away_team_id"])
    mean_home = train.agg(F.avg("home_score")).first()[0]
    err = scored.agg(F.avg((F.col("home_score") - F.col("expected_home_goals")) ** 2).alias("m"),
                     F.avg((F.col("home_score") - F.lit(mean_home)) ** 2).alias("b")).first()
    assert err["m"] < 0.9 * err["b"]
    fitted = {r["team_id"]: r for r in model.collect()}
    best = max(teams, key=lambda t: attack[t])
    worst = min(teams, key=lambda t: attack[t])
    assert fitted[best]["attack"] > fitted[worst]["attack"]
    assert 1.1 < fitted[best]["home_factor"] < 1.5


def test_goal_model_allows_for_hard_fixture_lists(spark):
    """P and Q attack equally well, but P mostly meets the team that concedes least."""
    attack = {"P": 2, "Q": 2, "wall": 1, "sieve": 1}
    defence = {"P": 1, "Q": 1, "wall": 1, "sieve": 4}
    played = {("P", "wall"): 9, ("P", "sieve"): 1, ("Q", "wall"): 1, ("Q", "sieve"): 9, ("P", "Q"): 2, ("wall", "sieve"): 2}
    rows = [(a, b, attack[a] * defence[b], attack[b] * defence[a], 2020)
            for (one, other), times in played.items() for a, b in ((one, other), (other, one)) for _ in range(times)]
    rows += [("P", "P", 50, 50, 2020), ("idle", "still", 0, 0, 2021)]
    fitted = {r["team_id"]: r for r in fit_goal_rates(spark.createDataFrame(rows, CLEAN), turns=12).collect()}
    assert fitted["P"]["attack"] == pytest.approx(fitted["Q"]["attack"], rel=0.01)
    assert fitted["sieve"]["defence"] == pytest.approx(4 * fitted["wall"]["defence"], rel=0.01)
    assert (fitted["P"]["matches"], fitted["P"]["goals_for"], fitted["P"]["goals_against"]) == (24, 18 * 2 + 2 * 8 + 4 * 2, 20 + 8)
    assert (fitted["idle"]["attack"], fitted["idle"]["defence"]) == (1.0, 1.0)


def test_goal_model_turns_store_numbers_instead_of_names(spark, tmp_path, monkeypatch):
    from matchday import session
    monkeypatch.setattr(session, "checkpoint_root", lambda _: str(tmp_path))
    rows = [("A", "B", 2, 1, 2020), ("B", "C", 0, 0, 2020), ("C", "A", 1, 3, 2020)]
    assert fit_goal_rates(spark.createDataFrame(rows, CLEAN)).count() == 3
    turns = list(tmp_path.glob("defences-*"))
    assert len(turns) == 5
    assert {kind for turn in turns for _, kind in spark.read.parquet(str(turn)).dtypes} <= {"bigint", "double"}


@pytest.mark.parametrize("text,value", [
    ("3", 3), ("+2", 2), ("-1", -1), ("007", 7), ("-0", 0), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), (" 3", None), ("3 ", None), ("3.0", None),
    ('"1"', None), ("x", None), ("", None), (None, None), ("１", None), ("+", None), ("--1", None),
    ("3\n", None), ("3\r", None),
])
def test_strict_int(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(strict_int("t").alias("v")).first()["v"]
    assert got == value


def test_season_labels_and_float_average(spark):
    df = spark.createDataFrame([(2018, 7), (2018, 8), (2018, 12), (2019, 1)], "y int, m int")
    got = df.select(season_of(F.col("y"), F.col("m"), "end").alias("e"),
                    season_of(F.col("y"), F.col("m"), "start").alias("s")).collect()
    assert [(r["e"], r["s"]) for r in got] == [(2018, 2017), (2019, 2018), (2019, 2018), (2019, 2018)]
    avgs = spark.createDataFrame([(4, 3), (7, 3), (0, 5), (-1, 2), (1, 10000)], "g long, n long")
    vals = [r[0] for r in avgs.select(float32_average("g", "n")).collect()]
    assert vals == [1.3333334, 2.3333333, 0.0, -0.5, 1.0e-4]


def test_calendar_dates_kickoffs_attendance_and_id_norm(spark):
    rows = [("2018-03-19T16:15",), ("2019-02-29T10:00",), ("2020-02-29T10:00",), ("2018-13-45",),
            ("2018-03",), ("2018/03/19",), ("2018-03-19",), ("2018-03-19T24:00",), (None,)]
    got = spark.createDataFrame(rows, "d string").select(
        is_calendar_date_prefix("d").alias("ok"), kickoff_time("d").alias("k")).collect()
    assert [r["ok"] for r in got] == [True, False, True, False, False, False, True, True, False]
    assert [r["k"] is not None for r in got] == [True, False, True, False, False, False, False, False, False]
    att = spark.createDataFrame([("12500",), ("+7",), ("12 500",), ("-3",), ("n/a",), ("99999999999",)],
                                "a string").select(usable_attendance("a")).collect()
    assert [r[0] for r in att] == [12500, 7, None, None, None, None]
    ids = spark.createDataFrame([(' "AbC" ',), ("abc",), ('"x',)], "t string").select(team_key_norm("t")).collect()
    assert [r[0] for r in ids] == ["abc", "abc", '"x']
