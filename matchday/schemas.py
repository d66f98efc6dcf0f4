"""Schemas of the datasets the jobs read and write.

Text inputs are always read with an explicit schema; nothing is inferred.
"""

from pyspark.sql import types as T

MATCH_FIELDS = ("match_id", "home_team_id", "away_team_id", "home_score",
                "away_score", "date", "attendance")

TEAM_FIELDS = ("team_id", "name", "city", "league", "coach")

# Seven raw text fields of a match record, as split from a match CSV line.
RAW_MATCH = T.StructType([T.StructField(name, T.StringType()) for name in MATCH_FIELDS])

# The five text fields of a team record.
TEAM = T.StructType([T.StructField(name, T.StringType()) for name in TEAM_FIELDS])

# Stage-one result as read back from its headerless TSV.
TEAM_SEASON_TSV = T.StructType([
    T.StructField("team_id", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("matches_played", T.IntegerType()),
    T.StructField("avg_goals_per_match", T.DoubleType()),
])

RANKING_ENTRY = T.StructType([
    T.StructField("team_id", T.StringType()),
    T.StructField("rank_in_league", T.IntegerType()),
])

# Stage-two result, one JSON object per league, fields in this order.
LEAGUE_SUMMARY = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("total_matches", T.IntegerType()),
    T.StructField("avg_goals_per_match", T.DoubleType()),
    T.StructField("teams_ranking", T.ArrayType(RANKING_ENTRY)),
])
