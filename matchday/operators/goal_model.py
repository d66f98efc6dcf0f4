"""Attacking and defending strengths per team and season from scores.

Model: in season ``s`` the goals team ``i`` scores against ``j`` have mean
``base_s * home_s^[i at home] * attack_i * defence_j``. ``attack`` above 1
scores more than an average team would against the same opponents; ``defence``
above 1 concedes more.

``base_s`` is the mean of away goals per match and ``home_s`` the ratio of home
to away goals. The strengths are fitted in turns: each attack so that the
team's goals equal those expected against its opponents' defences, then each
defence likewise against the attacks. A few turns settle a usual fixture list,
so a team that meets strong opponents isn't taken for a weak one.

Matches are summed once by season and pair of teams. Each team of a season then gets a
number, and the sums lie with the team they belong to, so that a turn moves no more than
one number for each opponent of each team. Matches of a team against itself carry no
strength information and are left out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import packed_id, unpacked_id
from ..session import stored

TURNS = 5


def _pairs(played: DataFrame) -> DataFrame:
    """Per season and pair of teams: matches at the ground of each, goals of each, and home goals."""
    at_one = F.col("home") < F.col("away")
    goals = [F.col(c).cast("long") for c in ("home_score", "away_score")]
    return (played.select("season", F.least("home", "away").alias("one"), F.greatest("home", "away").alias("other"), at_one.alias("at_one"),
                          F.when(at_one, goals[0]).otherwise(goals[1]).alias("one_goals"),
                          F.when(at_one, goals[1]).otherwise(goals[0]).alias("other_goals"), goals[0].alias("home_goals"))
            .groupBy("season", "one", "other")
            .agg(F.count(F.when(F.col("at_one"), 1)).alias("at_one"), F.count(F.when(~F.col("at_one"), 1)).alias("at_other"),
                 *[F.sum(c).alias(c) for c in ("one_goals", "other_goals", "home_goals")]))


def _strength(goals: str, expected: Column) -> Column:
    """Goals over expected ones; 1 where none could be expected."""
    return F.coalesce(F.try_divide(F.col(goals).cast("double"), expected), F.lit(1.0))


def fit_goal_rates(clean: DataFrame, turns: int = TURNS) -> DataFrame:
    """Fitted strengths per team and season.

    Columns: team_id, season, attack, defence, base_rate, home_factor,
    matches (sides in the fit), goals_for, goals_against.
    """
    played = (clean.where((F.col("home_team_id") != F.col("away_team_id")) & F.col("season").isNotNull())
              .select("season", packed_id("home_team_id").alias("home"), packed_id("away_team_id").alias("away"), "home_score", "away_score"))
    pairs = stored(_pairs(played), "team-pairs")
    numbers = stored(played.select("season", F.explode(F.array("home", "away")).alias("id")).distinct()
                     .withColumn("team", F.monotonically_increasing_id()), "team-numbers")
    matches, home_goals = F.sum(F.col("at_one") + F.col("at_other")), F.sum("home_goals")
    rates = stored(pairs.groupBy("season").agg(
        ((F.sum(F.col("one_goals") + F.col("other_goals")) - home_goals).cast("double") / matches).alias("base_rate"),
        (home_goals.cast("double") / matches).alias("home_rate")), "season-rates")

    def average(at_home: str, away: str) -> Column:
        return F.col(at_home) * F.col("home_rate") + F.col(away) * F.col("base_rate")

    def side(team: str, opponent: str) -> Column:
        """What an average team would score and concede in its place, beside its real goals."""
        return F.struct(F.col(f"{team}_team").alias("team"), F.col(f"{opponent}_team").alias("opponent"),
                        average(f"at_{team}", f"at_{opponent}").alias("scored"), average(f"at_{opponent}", f"at_{team}").alias("conceded"),
                        F.col(f"{team}_goals").alias("goals_for"), F.col(f"{opponent}_goals").alias("goals_against"),
                        (F.col("at_one") + F.col("at_other")).alias("matches"))

    numbered = pairs.join(F.broadcast(rates), "season")
    for team in ("one", "other"):
        numbered = numbered.join(numbers.select("season", F.col("id").alias(team), F.col("team").alias(f"{team}_team")), ["season", team]).drop(team)
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Kept as dealt out by team: so only the strengths come to the sums, not the sums to the strengths.
    meetings = numbered.select(F.inline(F.array(side("one", "other"), side("other", "one")))).repartition(parts, "team").persist(StorageLevel.DISK_ONLY)
    try:
        totals = stored(meetings.groupBy("team").agg(*[F.sum(c).alias(c) for c in ("scored", "goals_for", "goals_against", "matches")]), "team-totals")

        def fitted(strengths: DataFrame, average_goals: str, goals: str) -> DataFrame:
            """Strengths that bring the expected goals of each team's matches to its real ones."""
            expected = (meetings.join(strengths, "team").groupBy(F.col("opponent").alias("team"))
                        .agg(F.sum(F.col(average_goals) * F.col("strength")).alias("expected")))
            return totals.join(expected, "team").select("team", _strength(goals, F.col("expected")).alias("strength"))

        attacks = totals.select("team", _strength("goals_for", F.col("scored")).alias("strength"))
        for _ in range(turns):
            defences = stored(fitted(attacks, "scored", "goals_against"), "defences")
            attacks = stored(fitted(defences, "conceded", "goals_for"), "attacks")
    finally:
        meetings.unpersist()
    return (numbers.join(totals.drop("scored"), "team").join(attacks.withColumnRenamed("strength", "attack"), "team")
            .join(defences.withColumnRenamed("strength", "defence"), "team").join(F.broadcast(rates), "season")
            .select(unpacked_id("id").alias("team_id"), "season", "attack", "defence", "base_rate",
                    F.try_divide("home_rate", "base_rate").alias("home_factor"), "matches", "goals_for", "goals_against"))


def expected_goals(model: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Expected home and away goals for fixtures (season, home_team_id, away_team_id)."""
    home = model.select("season", F.col("team_id").alias("home_team_id"),
                        F.col("attack").alias("ha"), F.col("defence").alias("hd"),
                        "base_rate", "home_factor")
    away = model.select("season", F.col("team_id").alias("away_team_id"),
                        F.col("attack").alias("aa"), F.col("defence").alias("ad"))
    return (fixtures.join(home, ["season", "home_team_id"]).join(away, ["season", "away_team_id"])
            .select("season", "home_team_id", "away_team_id",
                    (F.col("base_rate") * F.col("home_factor") * F.col("ha") * F.col("ad"))
                    .alias("expected_home_goals"),
                    (F.col("base_rate") * F.col("aa") * F.col("hd")).alias("expected_away_goals")))
