"""Reports on team ids that no team row lists. All rows are made up for the tests."""

from __future__ import annotations

from matchday.operators import quality


def test_match_sides_are_counted_before_they_meet_the_team_list(spark):
    clean = spark.createDataFrame([("A", "B", 1, 0, 2018), ("A", "a ", 2, 2, 2019), ("X", "X", 0, 0, 2019)],
                                  "home_team_id string, away_team_id string, home_score int, away_score int, season int")
    teams = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "team_id string")
    unknown = quality.unknown_team_references(clean, teams)
    assert sorted(map(tuple, unknown.collect())) == [("X", 2, 1, 2019, 2019), ("a ", 1, 1, 2019, 2019)]
    assert [tuple(r) for r in quality.team_id_variants(clean, teams).collect()] == [("a ", "A", 1)]
    plan = unknown._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
