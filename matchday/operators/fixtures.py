"""What a team's matches say in the order of their kick-offs.

Input are current matches: one row per match id with ``home_team_id``,
``away_team_id``, scores and a ``kickoff`` (see
:func:`matchday.plans.incremental.current_matches`).

A few teams may have a large share of all matches. So a team's matches are never put
into one window: they are dealt into periods of kick-off time, each period is worked
off on its own, and the periods' results are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import packed_id, unpacked_id
from ..session import stored

#: Days of kick-offs that one window holds.
PERIOD_DAYS = 90


def overlapping_team_matches(matches: DataFrame, minutes: int = 90) -> DataFrame:
    """Matches for which a team has another one less than ``minutes`` apart.

    ``(team_id, match_id, kickoff, overlaps, same_opponent)``: how many others there are,
    and how many of them are between the same two teams. A team that is on both sides of
    a match has it once; the empty id is no team.
    """
    reach, period = 60 * minutes - 1, max(PERIOD_DAYS * 86400, 60 * minutes)
    second = F.unix_seconds("kickoff")
    sides = matches.select("match_id", "kickoff", second.alias("second"), F.explode(F.array_distinct(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent"))))).alias("s")
    ).select("match_id", "kickoff", "second", "s.*").where("team_id <> ''")
    own = F.floor(F.col("second") / period)
    # A match near the edge of a period is a guest in the next one, where it is only counted.
    dealt = sides.withColumn("own", own).withColumn("period", F.explode(F.array_distinct(F.array(
        "own", F.floor((F.col("second") - reach) / period), F.floor((F.col("second") + reach) / period)))))
    near = Window.partitionBy("team_id", "period").orderBy("second").rangeBetween(-reach, reach)
    same = Window.partitionBy("team_id", "period", "opponent").orderBy("second").rangeBetween(-reach, reach)
    return (dealt.withColumn("overlaps", F.count("*").over(near) - 1).withColumn("same_opponent", F.count("*").over(same) - 1)
            .where("period = own and overlaps > 0").select("team_id", "match_id", "kickoff", "overlaps", "same_opponent"))


def team_longest_runs(matches: DataFrame) -> DataFrame:
    """Each team's longest winning and longest unbeaten run over all its matches.

    ``(team_id, run_type, length, first_kickoff, last_kickoff)``. Matches count in the
    order of kick-off and match id; of equally long runs the first is taken. Matches of a
    team against itself and the empty team id are left out.
    """
    def side(team: str, scored: str, conceded: str):
        return F.struct(packed_id(team).alias("team_id"), (F.col(scored) > F.col(conceded)).alias("won"),
                        (F.col(scored) >= F.col(conceded)).alias("unbeaten"))
    period = F.floor(F.unix_seconds("kickoff") / (PERIOD_DAYS * 86400)).alias("period")
    played = (matches.where("home_team_id <> away_team_id").select(packed_id("match_id").alias("match"), "kickoff", period, F.inline(F.array(
        side("home_team_id", "home_score", "away_score"), side("away_team_id", "away_score", "home_score"))))
        .where(F.col("team_id") != packed_id(F.lit(""))).repartition("team_id", "period").withColumn("match_id", unpacked_id("match")))
    # Between two matches that end a run, all others have seen the same number of them.
    ordered = (Window.partitionBy("team_id", "period").orderBy("kickoff", "match_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = played.select(
        "team_id", "period", "kickoff",
        *[F.count(F.when(~F.col(c), 1)).over(ordered).alias(f"ends_{c}") for c in ("won", "unbeaten")], "won", "unbeaten")
    kinds = F.explode(F.array(
        F.struct(F.lit("winning").alias("run_type"), F.col("ends_won").alias("ends"), F.col("won").alias("inside")),
        F.struct(F.lit("unbeaten").alias("run_type"), F.col("ends_unbeaten").alias("ends"), F.col("unbeaten").alias("inside"))))
    # Stored, as the numbers of ends and the runs themselves are both read from them.
    pieces = stored(numbered.select("team_id", "period", "kickoff", kinds.alias("k")).select("team_id", "period", "kickoff", "k.*")
              .groupBy("team_id", "run_type", "period", "ends")
              .agg(F.count(F.when(F.col("inside"), 1)).alias("length"), F.min(F.when(F.col("inside"), F.col("kickoff"))).alias("first"),
                   F.max(F.when(F.col("inside"), F.col("kickoff"))).alias("last")), "run-pieces")
    # Add the ends of all earlier periods, so that a run has one number in all of its periods.
    totals = pieces.groupBy("team_id", "run_type", "period").agg(F.max("ends").alias("ends_there"))
    before = Window.partitionBy("team_id", "run_type").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("team_id", "run_type", "period", F.coalesce(F.sum("ends_there").over(before), F.lit(0)).alias("earlier"))
    runs = (pieces.where("length > 0").join(offsets, ["team_id", "run_type", "period"])
            .groupBy("team_id", "run_type", (F.col("earlier") + F.col("ends")).alias("run"))
            .agg(F.sum("length").alias("length"), F.min("first").alias("first"), F.max("last").alias("last")))
    best = runs.groupBy("team_id", "run_type").agg(F.min(F.struct((-F.col("length")).alias("rank"), "run", "first", "last")).alias("b"))
    return best.select(unpacked_id("team_id").alias("team_id"), "run_type", (-F.col("b.rank")).alias("length"), F.col("b.first").alias("first_kickoff"),
                       F.col("b.last").alias("last_kickoff"))


def overlapping_team_matches_sql(matches: str, minutes: int = 90) -> str:
    """Reference SQL (DuckDB) for overlapping matches, by a join of a team's matches."""
    return f"""
WITH m AS ({matches}),
s AS (SELECT match_id, kickoff, home_team_id AS team_id, away_team_id AS opponent FROM m
      UNION SELECT match_id, kickoff, away_team_id, home_team_id FROM m)
SELECT a.team_id, a.match_id, a.kickoff, count(*) AS overlaps,
       count(*) FILTER (WHERE a.opponent = b.opponent) AS same_opponent
FROM s a JOIN s b ON a.team_id = b.team_id AND a.match_id <> b.match_id
  AND abs(epoch(a.kickoff) - epoch(b.kickoff)) < {60 * minutes}
WHERE a.team_id <> ''
GROUP BY 1, 2, 3
"""


def team_longest_runs_sql(matches: str) -> str:
    """Reference SQL (DuckDB) for the longest runs, by one ordered pass over each team."""
    return f"""
WITH m AS ({matches}),
s AS (SELECT match_id, kickoff, home_team_id AS team_id, home_score - away_score AS margin
      FROM m WHERE home_team_id <> away_team_id
      UNION ALL SELECT match_id, kickoff, away_team_id, away_score - home_score
      FROM m WHERE home_team_id <> away_team_id),
t AS (SELECT *, 'winning' AS run_type, margin > 0 AS inside FROM s WHERE team_id <> ''
      UNION ALL SELECT *, 'unbeaten', margin >= 0 FROM s WHERE team_id <> ''),
r AS (SELECT *, count(*) FILTER (WHERE NOT inside) OVER (
        PARTITION BY team_id, run_type ORDER BY kickoff, match_id ROWS UNBOUNDED PRECEDING) AS run FROM t),
g AS (SELECT team_id, run_type, run, count(*) AS length, min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff
      FROM r WHERE inside GROUP BY ALL)
SELECT team_id, run_type, length, first_kickoff, last_kickoff FROM g
QUALIFY row_number() OVER (PARTITION BY team_id, run_type ORDER BY length DESC, run) = 1
"""
