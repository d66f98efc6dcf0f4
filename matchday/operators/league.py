"""Stage two: team-seasons joined to their leagues and summarised per league.

The join is an exact inner equi-join on ``team_id``: unknown teams vanish
and a team id listed twice gives one joined row per team row, possibly in
two leagues. Rows whose league is null are dropped before the join, so the
filter reaches the team scan.

No join hint is given: with adaptive execution Spark measures the team side
at run time and broadcasts it only when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; above it the join stays a
shuffled sort-merge join. Both inputs are bounded by teams x seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .team_season import TEAM_SEASON_STATS_SQL


def league_team_seasons(team_season: DataFrame, teams: DataFrame) -> DataFrame:
    """Every team-season with the league of each team row listing its id."""
    listed = teams.select("team_id", "league").where(F.col("league").isNotNull())
    return team_season.join(listed, "team_id", "inner")


def _half(appearances: Column) -> Column:
    return appearances / F.lit(2)


def _league_totals(appearances: Column, goals: Column) -> list[Column]:
    """Total matches (half the appearances, rounded down) and weighted average."""
    return [
        F.floor(_half(appearances)).cast("int").alias("total_matches"),
        F.try_divide(goals, _half(appearances)).alias("avg_goals_per_match"),
    ]


def _ranked_entries(ordered: str) -> Column:
    """Turn a sorted array of (sort keys..., team_id) into (team_id, rank) entries."""
    def entry(e, i):
        return F.struct(e["team_id"].alias("team_id"), (i + 1).alias("rank_in_league"))
    return F.transform(F.col(ordered), entry)


def league_summary(joined: DataFrame) -> DataFrame:
    """Per league: total matches, weighted average goals and the nested ranking.

    The ranking orders team-seasons by matches played (descending), then
    team id and season (ascending, binary). It is built in the same
    aggregation as the totals: collecting (−matches, team_id, season) and
    sorting the array gives the rank order with no window and one shuffle.
    """
    entry = F.struct((-F.col("matches_played")).alias("key"), "team_id", "season")
    per_league = joined.groupBy("league").agg(
        F.sum("matches_played").alias("_appearances"),
        F.sum(F.col("matches_played") * F.col("avg_goals_per_match")).alias("_goals"),
        F.array_sort(F.collect_list(entry)).alias("_ordered"))
    return per_league.select(
        "league",
        *_league_totals(F.col("_appearances"), F.col("_goals")),
        _ranked_entries("_ordered").alias("teams_ranking"))


def league_summary_team_rank(joined: DataFrame) -> DataFrame:
    """League summary that ranks each team once, by matches summed over seasons.

    A team row repeated in the team table counts each time. Totals are
    summed from the per-team sums, so they equal :func:`league_summary`'s.
    """
    per_team = joined.groupBy("league", "team_id").agg(
        F.sum("matches_played").alias("_appearances"),
        F.sum(F.col("matches_played") * F.col("avg_goals_per_match")).alias("_goals"))
    entry = F.struct((-F.col("_appearances")).alias("key"), "team_id")
    per_league = per_team.groupBy("league").agg(
        F.sum("_appearances").alias("_appearances"),
        F.sum("_goals").alias("_goals"),
        F.array_sort(F.collect_list(entry)).alias("_ordered"))
    return per_league.select(
        "league",
        *_league_totals(F.col("_appearances"), F.col("_goals")),
        _ranked_entries("_ordered").alias("teams_ranking"))


def _rank_window() -> Window:
    return Window.partitionBy("league").orderBy(
        F.col("matches_played").desc(), F.col("team_id").asc(), F.col("season").asc())


def team_season_ranking(joined: DataFrame) -> DataFrame:
    """Flat ranking: every joined team-season with its league rank.

    A sort-based window (it spills) rather than a collected array, so a
    large league never has to fit in one row.
    """
    return joined.select(
        "league",
        F.row_number().over(_rank_window()).cast("int").alias("rank_in_league"),
        "team_id", "season", "matches_played", "avg_goals_per_match")


def top_team_seasons(joined: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` team-seasons with the most matches in each league.

    Filtering ``row_number() <= k`` lets Spark apply the limit per group
    before the window's shuffle as well as after it.
    """
    ranked = joined.select(
        "league", F.row_number().over(_rank_window()).cast("int").alias("rank_in_league"),
        "team_id", "season", "matches_played")
    return ranked.where(F.col("rank_in_league") <= k)


def league_season_summary(joined: DataFrame) -> DataFrame:
    """League totals and weighted average goals per league and season."""
    return (joined.groupBy("league", "season")
            .agg(F.sum("matches_played").alias("_appearances"),
                 F.sum(F.col("matches_played") * F.col("avg_goals_per_match")).alias("_goals"),
                 F.count(F.lit(1)).alias("team_seasons"))
            .select("league", "season",
                    *_league_totals(F.col("_appearances"), F.col("_goals")),
                    "team_seasons"))


def league_team_counts(joined: DataFrame) -> DataFrame:
    """Per league: joined team-season rows, distinct teams and distinct seasons."""
    return joined.groupBy("league").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        F.countDistinct("team_id").alias("teams"),
        F.countDistinct("season").alias("seasons"))


def joined_sql(team_season: str) -> str:
    """Reference SQL (DuckDB) fragment: team-seasons joined to their leagues."""
    return f"""
SELECT t.team_id, t.season, t.matches_played, t.avg_goals_per_match, c.league
FROM ({team_season}) t JOIN team_csv c ON t.team_id = c.team_id
WHERE c.league IS NOT NULL
"""


def ranking_sql(joined: str) -> str:
    """Reference SQL (DuckDB) for the flat league ranking."""
    return f"""
SELECT league,
       CAST(row_number() OVER (PARTITION BY league ORDER BY matches_played DESC, team_id, season)
            AS INTEGER) AS rank_in_league,
       team_id, season, matches_played, avg_goals_per_match
FROM ({joined}) j
"""


def league_summary_sql(joined: str) -> str:
    """Reference SQL (DuckDB) for stage two over a joined fragment."""
    return f"""
SELECT league,
       CAST(sum(matches_played) // 2 AS INTEGER) AS total_matches,
       sum(matches_played * avg_goals_per_match) / (sum(matches_played) / 2) AS avg_goals_per_match,
       list({{'team_id': team_id, 'rank_in_league': rank_in_league}} ORDER BY rank_in_league)
         AS teams_ranking
FROM ({ranking_sql(joined)}) r
GROUP BY league
"""


# Reference SQL (DuckDB) fragment: team-seasons joined to their leagues.
JOINED_SQL = joined_sql(TEAM_SEASON_STATS_SQL)

# Reference SQL (DuckDB) for the flat league ranking.
TEAM_SEASON_RANKING_SQL = ranking_sql(JOINED_SQL)

# Reference SQL (DuckDB) for stage two.
LEAGUE_SUMMARY_SQL = league_summary_sql(JOINED_SQL)

# Reference SQL (DuckDB) for stage two ranking each team once.
LEAGUE_SUMMARY_TEAM_RANK_SQL = f"""
WITH per_team AS (
  SELECT league, team_id, sum(matches_played) AS n
  FROM ({JOINED_SQL}) j GROUP BY league, team_id),
ranked AS (
  SELECT league, team_id,
         CAST(row_number() OVER (PARTITION BY league ORDER BY n DESC, team_id) AS INTEGER) AS r
  FROM per_team),
totals AS (
  SELECT league, CAST(sum(matches_played) // 2 AS INTEGER) AS total_matches,
         sum(matches_played * avg_goals_per_match) / (sum(matches_played) / 2) AS avg_goals_per_match
  FROM ({JOINED_SQL}) j2 GROUP BY league)
SELECT t.league, t.total_matches, t.avg_goals_per_match,
       (SELECT list({{'team_id': r.team_id, 'rank_in_league': r.r}} ORDER BY r.r)
        FROM ranked r WHERE r.league = t.league) AS teams_ranking
FROM totals t
"""

# Reference SQL (DuckDB) for the top three team-seasons per league.
TOP_TEAM_SEASONS_SQL = f"""
SELECT league, rank_in_league, team_id, season, matches_played
FROM ({TEAM_SEASON_RANKING_SQL}) r WHERE rank_in_league <= 3
"""

# Reference SQL (DuckDB) for league figures per season.
LEAGUE_SEASON_SUMMARY_SQL = f"""
SELECT league, season,
       CAST(sum(matches_played) // 2 AS INTEGER) AS total_matches,
       sum(matches_played * avg_goals_per_match) / (sum(matches_played) / 2) AS avg_goals_per_match,
       count(*) AS team_seasons
FROM ({JOINED_SQL}) j GROUP BY league, season
"""

# Reference SQL (DuckDB) for the rows behind each league summary.
LEAGUE_TEAM_COUNTS_SQL = f"""
SELECT league, count(*) AS team_seasons, count(DISTINCT team_id) AS teams,
       count(DISTINCT season) AS seasons
FROM ({JOINED_SQL}) j GROUP BY league
"""
