"""Match-level statistics over accepted matches.

Each report is one or two aggregations with map-side combining. Where a
report needs team leagues, matches are first aggregated to (team, ...)
grain and only then joined, so the join input is bounded by the number of
teams rather than by the number of matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import usable_attendance
from .validation import CLEAN_MATCHES_SQL, SIDES_SQL, match_sides


def team_leagues(teams: DataFrame) -> DataFrame:
    """Distinct (team_id, league) pairs of team rows with a league."""
    return (teams.select("team_id", "league")
            .where(F.col("team_id").isNotNull() & F.col("league").isNotNull())
            .distinct())


def season_totals(clean: DataFrame) -> DataFrame:
    """Per season: accepted matches, goals, goals per match and distinct teams.

    Sides are reduced to (season, team) first, which both de-duplicates the
    teams and carries the match and goal sums, so one more tiny aggregation
    finishes the job.
    """
    per_team = (match_sides(clean).groupBy("season", "team_id")
                .agg(F.count(F.lit(1)).alias("sides"), F.sum("goals_for").alias("goals")))
    return (per_team.groupBy("season")
            .agg((F.sum("sides") / 2).cast("long").alias("matches"),
                 F.sum("goals").alias("goals"),
                 F.count(F.lit(1)).alias("teams"))
            .select("season", "matches", "goals",
                    (F.col("goals").cast("double") / F.col("matches")).alias("avg_goals_per_match"),
                    "teams"))


def season_result_split(clean: DataFrame) -> DataFrame:
    """Per season: home and away goals and counts of home wins, draws, away wins."""
    home, away = F.col("home_score"), F.col("away_score")
    return clean.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(home.cast("long")).alias("home_goals"),
        F.sum(away.cast("long")).alias("away_goals"),
        F.count(F.when(home > away, 1)).alias("home_wins"),
        F.count(F.when(home == away, 1)).alias("draws"),
        F.count(F.when(home < away, 1)).alias("away_wins"))


def goals_distribution(clean: DataFrame) -> DataFrame:
    """How often a side scores each number of goals, with its share of all sides.

    The total is a scalar subquery over the (tiny) grouped result, so no
    single-partition window or cross join is needed.
    """
    counts = (match_sides(clean).groupBy(F.col("goals_for").alias("goals"))
              .agg(F.count(F.lit(1)).alias("sides")))
    total = counts.select(F.sum("sides")).scalar()
    return counts.select("goals", "sides", (F.col("sides") / total).alias("share"))


def scoreline_frequencies(clean: DataFrame) -> DataFrame:
    """How often each (home_score, away_score) final score occurs."""
    return clean.groupBy("home_score", "away_score").agg(F.count(F.lit(1)).alias("matches"))


def head_to_head(clean: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, the pair in binary order.

    Matches of a team against itself are left out. One aggregation keyed
    by the ordered pair; a popular pair is absorbed by partial aggregation.
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    hs, as_ = F.col("home_score"), F.col("away_score")
    home_is_a = home < away
    a_goals = F.when(home_is_a, hs).otherwise(as_)
    b_goals = F.when(home_is_a, as_).otherwise(hs)
    pairs = clean.where(home != away).select(
        F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b"),
        a_goals.alias("a"), b_goals.alias("b"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("a") > F.col("b"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("a") < F.col("b"), 1)).alias("team_b_wins"),
        F.count(F.when(F.col("a") == F.col("b"), 1)).alias("draws"),
        F.sum(F.col("a").cast("long")).alias("team_a_goals"),
        F.sum(F.col("b").cast("long")).alias("team_b_goals"))


def cross_league_matches(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Accepted matches between teams of different leagues, per league pair.

    Matches are first counted per (home team, away team), then joined to
    each team's leagues; every combination of a home league and an away
    league counts the pair's matches.
    """
    pairs = clean.groupBy("home_team_id", "away_team_id").agg(F.count(F.lit(1)).alias("n"))
    leagues = team_leagues(teams)
    home_l = leagues.select(F.col("team_id").alias("home_team_id"), F.col("league").alias("home_league"))
    away_l = leagues.select(F.col("team_id").alias("away_team_id"), F.col("league").alias("away_league"))
    return (pairs.join(home_l, "home_team_id").join(away_l, "away_team_id")
            .where(F.col("home_league") != F.col("away_league"))
            .groupBy("home_league", "away_league")
            .agg(F.sum("n").alias("matches")))


def attendance_by_league_season(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Average and total usable attendance per home team's league and season.

    Attendance counts only when it is ``+``/ASCII digits within 32-bit
    range. A match counts once in each distinct league its home team is
    listed in. Aggregated to (home team, season) before the join.
    """
    att = usable_attendance("attendance")
    per_home = clean.groupBy("home_team_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(att).alias("reported"),
        F.sum(att).alias("total"))
    leagues = team_leagues(teams).withColumnRenamed("team_id", "home_team_id")
    return (per_home.join(leagues, "home_team_id")
            .groupBy("league", "season")
            .agg(F.sum("matches").alias("matches"),
                 F.sum("reported").alias("reported"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total_attendance"))
            .select("league", "season", "matches", "reported", "total_attendance",
                    F.when(F.col("reported") > 0,
                           F.col("total_attendance").cast("double") / F.col("reported"))
                    .alias("avg_attendance")))


# Reference SQL (DuckDB) for per-season totals.
SEASON_TOTALS_SQL = f"""
WITH c AS ({CLEAN_MATCHES_SQL}), s AS ({SIDES_SQL})
SELECT c.season, count(*) AS matches, sum(home_score + away_score)::BIGINT AS goals,
       sum(home_score + away_score)::DOUBLE / count(*) AS avg_goals_per_match,
       (SELECT count(DISTINCT team_id) FROM s WHERE s.season = c.season) AS teams
FROM c GROUP BY c.season
"""

# Reference SQL (DuckDB) for per-season results.
SEASON_RESULT_SPLIT_SQL = f"""
SELECT season, count(*) AS matches, sum(home_score)::BIGINT AS home_goals,
       sum(away_score)::BIGINT AS away_goals,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins
FROM ({CLEAN_MATCHES_SQL}) c GROUP BY season
"""

# Reference SQL (DuckDB) for the distribution of goals per side.
GOALS_DISTRIBUTION_SQL = f"""
SELECT goals_for AS goals, count(*) AS sides,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ({SIDES_SQL}) s GROUP BY goals_for
"""

# Reference SQL (DuckDB) for scoreline counts.
SCORELINE_FREQUENCIES_SQL = f"""
SELECT home_score, away_score, count(*) AS matches
FROM ({CLEAN_MATCHES_SQL}) c GROUP BY home_score, away_score
"""

# Reference SQL (DuckDB) for head-to-head records.
HEAD_TO_HEAD_SQL = f"""
WITH p AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_score ELSE away_score END AS a,
         CASE WHEN home_team_id < away_team_id THEN away_score ELSE home_score END AS b
  FROM ({CLEAN_MATCHES_SQL}) c WHERE home_team_id <> away_team_id)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE a > b) AS team_a_wins,
       count(*) FILTER (WHERE a < b) AS team_b_wins,
       count(*) FILTER (WHERE a = b) AS draws,
       sum(a)::BIGINT AS team_a_goals, sum(b)::BIGINT AS team_b_goals
FROM p GROUP BY team_a, team_b
"""

# Reference SQL (DuckDB) for matches between leagues.
CROSS_LEAGUE_MATCHES_SQL = f"""
WITH tl AS (SELECT DISTINCT team_id, league FROM team_csv
            WHERE team_id IS NOT NULL AND league IS NOT NULL)
SELECT h.league AS home_league, a.league AS away_league, count(*) AS matches
FROM ({CLEAN_MATCHES_SQL}) c
JOIN tl h ON c.home_team_id = h.team_id
JOIN tl a ON c.away_team_id = a.team_id
WHERE h.league <> a.league
GROUP BY h.league, a.league
"""

# Reference SQL (DuckDB) for attendance per league and season.
ATTENDANCE_BY_LEAGUE_SEASON_SQL = f"""
WITH tl AS (SELECT DISTINCT team_id, league FROM team_csv
            WHERE team_id IS NOT NULL AND league IS NOT NULL),
c AS (SELECT *, CASE WHEN regexp_full_match(attendance, '[+]?[0-9]+')
                     THEN TRY_CAST(attendance AS INTEGER) END::BIGINT AS att
      FROM ({CLEAN_MATCHES_SQL}) x)
SELECT tl.league, c.season, count(*) AS matches, count(att) AS reported,
       coalesce(sum(att), 0)::BIGINT AS total_attendance,
       CASE WHEN count(att) > 0 THEN sum(att)::DOUBLE / count(att) END AS avg_attendance
FROM c JOIN tl ON c.home_team_id = tl.team_id
GROUP BY tl.league, c.season
"""
