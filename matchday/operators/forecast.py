"""Forecasts of match outcomes, and their test on seasons that have been played.

A forecast for a season knows earlier seasons only. It starts from the shares of home
wins, draws and away wins so far. How often the home team got each outcome at home, and
the away team away, then shifts these shares. Both records are filled up with
``PRIOR`` average matches, so a team with few matches changes little, and one that has
never played nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

#: Average matches added to a team's own record.
PRIOR = 100.0
OUTCOMES = ("home", "draw", "away")


def outcome_of(home_score: str = "home_score", away_score: str = "away_score") -> Column:
    home, away = F.col(home_score), F.col(away_score)
    return F.when(home > away, "home").when(home < away, "away").otherwise("draw")


def _earlier(window: WindowSpec) -> list[Column]:
    return [F.coalesce(F.sum(o).over(window), F.lit(0)).alias(o) for o in OUTCOMES]


def season_forecast_backtest(matches: DataFrame, prior: float = PRIOR) -> DataFrame:
    """A forecast beside the outcome of each match of every season but the first.

    ``matches`` has one row per match: ``match_id``, ``season``, both team ids and
    scores. Returned are ``p_home``, ``p_draw`` and ``p_away``, all above 0 and together
    1. They depend on the season and the two teams only. Matches of a team against itself
    are left out. What is learned is summed per team and season before any join or window.
    """
    played = (matches.where("home_team_id <> away_team_id and season is not null")
              .select("match_id", "season", "home_team_id", "away_team_id", outcome_of().alias("outcome")))
    tally = [F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES]
    per_season = played.groupBy("season").agg(*tally)
    before = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    # One row per season, so a window over all of them is small.
    total = sum(F.col(o) for o in OUTCOMES)
    shares = F.broadcast(per_season.select("season", *_earlier(before)).where(total > 0)
                         .select("season", *[((F.col(o) + 1) / (total + 3)).alias(f"share_{o}") for o in OUTCOMES]))

    def records(team: str) -> DataFrame:
        """How a team's matches on this side ended in earlier seasons, against the shares."""
        per_team = played.groupBy(team, "season").agg(*tally)
        seasons = Window.partitionBy(team).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
        known = per_team.select(team, "season", *_earlier(seasons)).join(shares, "season")
        return known.select(team, "season", *[
            ((F.col(o) + prior * F.col(f"share_{o}")) / ((total + prior) * F.col(f"share_{o}"))).alias(f"{team}_{o}")
            for o in OUTCOMES])

    rated = (played.join(shares, "season").join(records("home_team_id"), ["season", "home_team_id"])
             .join(records("away_team_id"), ["season", "away_team_id"]))
    weights = {o: F.col(f"share_{o}") * F.col(f"home_team_id_{o}") * F.col(f"away_team_id_{o}") for o in OUTCOMES}
    return rated.select("match_id", "season", "home_team_id", "away_team_id", "outcome",
                        *[(w / sum(weights.values())).alias(f"p_{o}") for o, w in weights.items()])
