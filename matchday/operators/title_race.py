"""Who led each league season, from when to when, and by how many points.

A match counts in every league that lists both of its teams. The results of a league
season are brought together once, and its tables of every match day are made in place:
with all days written out they are many times larger than the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import packed_id, unpacked_id
from .match_stats import team_leagues
from .training_table import between_teams, points_of

#: Parts for each usual one, as the tables of all match days have to be sorted in place.
PARTS = 4


def league_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches between two teams, once for each league that lists both, with packed team ids."""
    listed = team_leagues(teams).withColumn("team_id", packed_id("team_id"))
    home = listed.select(F.col("team_id").alias("home_team_id"), "league")
    away = listed.select(F.col("team_id").alias("away_team_id"), "league")
    packed = between_teams(matches).withColumns({c: packed_id(c) for c in ("home_team_id", "away_team_id")})
    return packed.join(home, "home_team_id").join(away, ["away_team_id", "league"])


def title_race(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """``(league, season, from_day, to_day, team_id, match_days, lead)``.

    One row per unbroken series of match days with the same team on top at the end of the
    day. Teams are ordered by points, goal difference and goals scored, all descending, then
    by id. ``match_days`` counts the days of the series, and ``lead`` is how many points the
    team was ahead of the second at its end.
    """
    season = ["league", "season"]

    def side(name: str, opponent: str):
        scored, conceded = F.col(f"{name}_score").cast("long"), F.col(f"{opponent}_score").cast("long")
        return F.struct(F.col(f"{name}_team_id").alias("team_id"), points_of(scored, conceded).alias("points"),
                        (scored - conceded).alias("difference"), scored.alias("goals"))
    results = (league_matches(matches, teams)
               .select(*season, F.to_date("kickoff").alias("day"), F.inline(F.array(side("home", "away"), side("away", "home"))))
               .repartition(PARTS * int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions")), *season)
               .groupBy(*season, "day", "team_id")
               .agg(*[F.sum(c).alias(c) for c in ("points", "difference", "goals")]))
    # A team's standing holds until its next match.
    history = Window.partitionBy(*season, "team_id").orderBy("day")
    standing = results.select(*season, "team_id", "day", F.lead("day").over(history).alias("next"),
                              *[F.sum(c).over(history).alias(c) for c in ("points", "difference", "goals")])
    # Every row has points. Asking for them keeps this step behind the sort by team, which then has no lists to move.
    match_days = F.collect_set(F.when(F.col("points").isNotNull(), F.col("day"))).over(Window.partitionBy(*season))
    held = F.filter("match_days", lambda d: (d >= F.col("day")) & (F.col("next").isNull() | (d < F.col("next"))))
    standing = (standing.withColumn("match_days", match_days)
                .select(*season, F.explode(held).alias("day"), unpacked_id("team_id").alias("team_id"), "points", "difference", "goals"))
    table = Window.partitionBy(*season, "day").orderBy(F.desc("points"), F.desc("difference"), F.desc("goals"), "team_id")
    top = standing.withColumn("place", F.row_number().over(table)).where("place <= 2").groupBy(*season, "day").agg(
        F.max(F.when(F.col("place") == 1, F.col("team_id"))).alias("team_id"),
        (F.max("points") - F.min("points")).alias("lead"))
    order = Window.partitionBy(*season).orderBy("day")
    changed = F.coalesce((F.col("team_id") != F.lag("team_id").over(order)).cast("int"), F.lit(0))
    return (top.withColumn("changed", changed).withColumn("series", F.sum("changed").over(order))
            .groupBy(*season, "series", "team_id")
            .agg(F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.count("*").alias("match_days"),
                 F.max_by("lead", "day").alias("lead"))
            .select(*season, "from_day", "to_day", "team_id", "match_days", "lead"))


def title_race_sql(matches: str) -> str:
    """Reference SQL (DuckDB): the whole table of every match day from all results until then."""
    return f"""
WITH l AS (SELECT DISTINCT team_id, league FROM team_csv WHERE league IS NOT NULL),
m AS (SELECT h.league, x.*, CAST(timezone('UTC', kickoff) AS DATE) AS day FROM ({matches}) x
      JOIN l h ON h.team_id = home_team_id JOIN l a ON a.team_id = away_team_id AND a.league = h.league
      WHERE home_team_id <> away_team_id AND home_team_id <> '' AND away_team_id <> ''),
s AS (SELECT league, season, day, home_team_id AS team_id, home_score AS f, away_score AS c FROM m
      UNION ALL SELECT league, season, day, away_team_id, away_score, home_score FROM m),
d AS (SELECT DISTINCT league, season, day FROM m),
t AS (SELECT d.league, d.season, d.day, team_id, sum(CASE WHEN f > c THEN 3 WHEN f = c THEN 1 ELSE 0 END)::BIGINT AS points,
             sum(f - c) AS difference, sum(f) AS goals
      FROM d JOIN s ON s.league = d.league AND s.season = d.season AND s.day <= d.day GROUP BY ALL),
o AS (SELECT *, row_number() OVER w AS place, points - lead(points) OVER w AS ahead FROM t
      WINDOW w AS (PARTITION BY league, season, day ORDER BY points DESC, difference DESC, goals DESC, team_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY day)
             - row_number() OVER (PARTITION BY league, season, team_id ORDER BY day) AS series FROM o WHERE place = 1)
SELECT league, season, min(day) AS from_day, max(day) AS to_day, team_id, count(*) AS match_days, arg_max(ahead, day) AS lead
FROM r GROUP BY league, season, team_id, series
"""
