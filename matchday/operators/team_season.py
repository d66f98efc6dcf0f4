"""Stage one and its relatives: figures per team and season.

Every job here aggregates match sides by team (and season). Spark plans a
partial aggregate inside each scan task and a final one after the shuffle,
so a team that appears in a third of all rows costs one partial row per
task, not a hot shuffle partition. The results are bounded by
teams x seasons, not by matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import float32_average
from .validation import SIDES_SQL, match_sides


def team_season_totals(sides: DataFrame) -> DataFrame:
    """Appearances (``matches``, 64-bit) and goal sums (``goals``) per team and season."""
    return sides.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals_for").alias("goals"))


def team_season_stats(clean: DataFrame) -> DataFrame:
    """Matches played and average goals scored per team and season.

    ``avg_goals_per_match`` is computed in 32-bit float and handed on as its
    shortest decimal (see :func:`matchday.functions.float32_average`).
    """
    totals = team_season_totals(match_sides(clean))
    return totals.select(
        "team_id", "season",
        F.col("matches").cast("int").alias("matches_played"),
        float32_average("goals", "matches").alias("avg_goals_per_match"))


def team_season_home_away(clean: DataFrame) -> DataFrame:
    """Each team-season split into home and away matches, goals for and against."""
    return (match_sides(clean)
            .groupBy("team_id", "season", "side")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum("goals_for").alias("goals_for"),
                 F.sum("goals_against").alias("goals_against")))


def team_career_stats(clean: DataFrame) -> DataFrame:
    """Per team over all seasons: seasons, matches, goals, average, first and last season.

    Aggregates to team-season first (partial aggregation absorbs hot teams),
    then to team, so the distinct season count needs no extra shuffle.
    """
    per_season = team_season_totals(match_sides(clean))
    return (per_season.groupBy("team_id")
            .agg(F.count(F.lit(1)).alias("seasons"),
                 F.sum("matches").alias("matches_played"),
                 F.sum("goals").alias("goals"),
                 F.min("season").alias("first_season"),
                 F.max("season").alias("last_season"))
            .select("team_id", "seasons", "matches_played", "goals",
                    (F.col("goals").cast("double") / F.col("matches_played")).alias("avg_goals_per_match"),
                    "first_season", "last_season"))


def cumulative_team_matches(clean: DataFrame) -> DataFrame:
    """Running totals of matches and goals per team, season by season.

    The window runs over team-season rows (a handful per team), never over
    matches.
    """
    per_season = team_season_totals(match_sides(clean))
    upto = (Window.partitionBy("team_id").orderBy("season")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_season.select(
        "team_id", "season",
        F.col("matches").alias("matches_played"),
        F.sum("matches").over(upto).alias("cumulative_matches"),
        F.sum("goals").over(upto).alias("cumulative_goals"))


def team_season_trend(team_season: DataFrame) -> DataFrame:
    """Change in matches played and average goals against the previous season with data."""
    by_season = Window.partitionBy("team_id").orderBy("season")
    prev_season = F.lag("season").over(by_season)
    prev_avg = F.lag("avg_goals_per_match").over(by_season)
    prev_matches = F.lag("matches_played").over(by_season)
    return team_season.select(
        "team_id", "season", "avg_goals_per_match",
        prev_season.alias("prev_season"),
        prev_avg.alias("prev_avg_goals"),
        (F.col("avg_goals_per_match") - prev_avg).alias("avg_change"),
        (F.col("matches_played") - prev_matches).cast("int").alias("matches_change"))


def team_season_stats_sql(sides: str) -> str:
    """Reference SQL (DuckDB) for stage one over a sides fragment. Dividing in
    double and rounding to float gives the correctly rounded float quotient."""
    return f"""
SELECT team_id, season, CAST(count(*) AS INTEGER) AS matches_played,
       CAST(CAST(CAST(CAST(sum(goals_for) AS FLOAT) / CAST(count(*) AS FLOAT) AS FLOAT) AS VARCHAR) AS DOUBLE)
         AS avg_goals_per_match
FROM ({sides}) s GROUP BY team_id, season
"""


# Reference SQL (DuckDB) for stage one.
TEAM_SEASON_STATS_SQL = team_season_stats_sql(SIDES_SQL)

# Reference SQL (DuckDB) for stage one with seasons named by their start year.
TEAM_SEASON_STATS_START_YEAR_SQL = f"""
SELECT team_id, season - 1 AS season, matches_played, avg_goals_per_match
FROM ({TEAM_SEASON_STATS_SQL}) t
"""

# Reference SQL (DuckDB) for the home/away split.
TEAM_SEASON_HOME_AWAY_SQL = f"""
SELECT team_id, season, side, count(*) AS matches, sum(goals_for)::BIGINT AS goals_for,
       sum(goals_against)::BIGINT AS goals_against
FROM ({SIDES_SQL}) s GROUP BY team_id, season, side
"""

# Reference SQL (DuckDB) for career figures per team.
TEAM_CAREER_STATS_SQL = f"""
SELECT team_id, count(DISTINCT season) AS seasons, count(*) AS matches_played,
       sum(goals_for)::BIGINT AS goals, sum(goals_for)::DOUBLE / count(*) AS avg_goals_per_match,
       min(season) AS first_season, max(season) AS last_season
FROM ({SIDES_SQL}) s GROUP BY team_id
"""

# Reference SQL (DuckDB) for running totals per team.
CUMULATIVE_TEAM_MATCHES_SQL = f"""
WITH t AS (SELECT team_id, season, count(*) AS n, sum(goals_for) AS g
           FROM ({SIDES_SQL}) s GROUP BY team_id, season)
SELECT team_id, season, n AS matches_played,
       sum(n) OVER (PARTITION BY team_id ORDER BY season)::BIGINT AS cumulative_matches,
       sum(g) OVER (PARTITION BY team_id ORDER BY season)::BIGINT AS cumulative_goals
FROM t
"""

# Reference SQL (DuckDB) for season-over-season change.
TEAM_SEASON_TREND_SQL = f"""
WITH t AS ({TEAM_SEASON_STATS_SQL})
SELECT team_id, season, avg_goals_per_match,
       lag(season) OVER w AS prev_season,
       lag(avg_goals_per_match) OVER w AS prev_avg_goals,
       avg_goals_per_match - lag(avg_goals_per_match) OVER w AS avg_change,
       CAST(matches_played - lag(matches_played) OVER w AS INTEGER) AS matches_change
FROM t WINDOW w AS (PARTITION BY team_id ORDER BY season)
"""

__all__ = [
    "team_season_totals", "team_season_stats", "team_season_home_away",
    "team_career_stats", "cumulative_team_matches", "team_season_trend",
]
