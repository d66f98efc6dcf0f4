"""Cheap estimates for very large inputs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
which merge map-side and shuffle a fixed-size register array per group
rather than the distinct values. Quantiles use Spark's mergeable
quantile summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .league import JOINED_SQL
from .validation import CLEAN_MATCHES_SQL, SIDES_SQL, match_sides

# Relative standard deviation of the distinct-count sketches: 1% keeps a 5%
# error bound five standard deviations away.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10000


def approx_distinct_teams_per_season(clean: DataFrame) -> DataFrame:
    """Per season: exact side count and an estimate of distinct team ids."""
    return (match_sides(clean).groupBy("season")
            .agg(F.count(F.lit(1)).alias("sides"),
                 F.greatest(F.approx_count_distinct("team_id", DISTINCT_RSD), F.lit(1))
                 .alias("teams_estimate")))


def approx_distinct_match_ids(clean: DataFrame) -> DataFrame:
    """Per season: exact accepted rows and an estimate of distinct match ids."""
    return clean.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("match_id", DISTINCT_RSD).alias("match_ids_estimate"))


def approx_top_home_teams(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Team ids hosting at least ``share`` of all accepted matches.

    Counting per home team id is itself cheap: map-side combining leaves at
    most one row per team per task, so the counts are exact and the
    threshold is applied with a scalar subquery over the per-team counts.
    """
    per_team = clean.groupBy("home_team_id").agg(F.count(F.lit(1)).alias("home_matches_estimate"))
    total = per_team.select(F.sum("home_matches_estimate")).scalar()
    return (per_team.where(F.col("home_matches_estimate") >= total * F.lit(share))
            .select(F.col("home_team_id").alias("team_id"), "home_matches_estimate"))


def approx_matches_played_quantiles(joined: DataFrame) -> DataFrame:
    """Per league: joined team-season rows and estimated p50 and p90 of matches played."""
    q = F.percentile_approx("matches_played", [0.5, 0.9], QUANTILE_ACCURACY)
    return (joined.groupBy("league")
            .agg(F.count(F.lit(1)).alias("team_seasons"), q.alias("_q"))
            .select("league", "team_seasons",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


# Reference SQL (DuckDB): exact distinct team ids per season, the target of the estimate.
DISTINCT_TEAMS_PER_SEASON_SQL = f"""
SELECT season, count(*) AS sides, count(DISTINCT team_id) AS teams_estimate
FROM ({SIDES_SQL}) s GROUP BY season
"""

# Reference SQL (DuckDB): exact distinct match ids per season, the target of the estimate.
DISTINCT_MATCH_IDS_PER_SEASON_SQL = f"""
SELECT season, count(*) AS rows, count(DISTINCT match_id) AS match_ids_estimate
FROM ({CLEAN_MATCHES_SQL}) c GROUP BY season
"""

# Reference SQL (DuckDB): exact home counts of teams hosting at least 1% of matches.
TOP_HOME_TEAMS_SQL = f"""
WITH c AS ({CLEAN_MATCHES_SQL})
SELECT home_team_id AS team_id, count(*) AS home_matches_estimate
FROM c GROUP BY home_team_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)
"""

# Reference SQL (DuckDB): exact lower quantiles of matches played per league.
MATCHES_PLAYED_QUANTILES_SQL = f"""
SELECT league, count(*) AS team_seasons,
       CAST(quantile_disc(matches_played, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(matches_played, 0.9) AS INTEGER) AS p90
FROM ({JOINED_SQL}) j GROUP BY league
"""
