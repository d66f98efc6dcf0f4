"""Rows that stand alone aren't grouped; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from matchday.functions import kickoff_time
from matchday.operators import forecast
from matchday.streaming.match_stream import MATCH_ROW_SCHEMA

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _rows(spark):
    def row(match, line, home="1"):
        return (match, "A", "B", home, "0", "2019-12-31T15:00", None, f"f{line % 3}", line, T0 + dt.timedelta(days=line % 3))
    rows = [row(f"m{i}", i) for i in range(40)] + [row("m1", 41), row("m1", 42, "2"), row("m7", 43), row(None, 44), row(None, 45)]
    return spark.createDataFrame(rows, MATCH_ROW_SCHEMA)


def test_outcome_shares_do_not_move_the_matches(spark):
    matches = spark.createDataFrame([("m", 2020, "A", "B", 1, 0), ("n", 2021, "A", "B", 1, 0)],
                                    "match_id string, season int, home_team_id string, away_team_id string, home_score int, away_score int")
    plan = forecast.season_forecast_backtest(matches)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 3


def test_kickoff_is_a_short_expression(spark):
    rows = spark.createDataFrame([("2019-12-31T15:00",)], "day_text string")
    plan = rows.select(kickoff_time("day_text").alias("k"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("day_text") <= 4
