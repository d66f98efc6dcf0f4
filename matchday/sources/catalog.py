"""SQL tables over the job's folders.

The tables are external (``LOCATION``), so dropping one never deletes its
files; recreating them on each run points SQL users at the latest output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEAM_SEASON_TABLE = "mr_output_external"
TEAMS_TABLE = "teams_csv_external"
LEAGUE_TABLE = "final_league_summary_json"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_result_tables(spark: SparkSession, team_season_folder: str, teams_folder: str,
                           league_folder: str) -> list[str]:
    """Drop and recreate the three tables over the given folders; return their names.

    The team table reads both ``\\"`` and ``""`` as a quote, like
    :func:`matchday.sources.files.read_team_files`; a doubled backslash stays doubled.
    """
    for name in (TEAM_SEASON_TABLE, TEAMS_TABLE, LEAGUE_TABLE):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"""
        CREATE TABLE {TEAM_SEASON_TABLE} (
          team_id STRING, season STRING, matches_played INT, avg_goals_per_match DOUBLE)
        USING csv OPTIONS (sep '\\t', quote '', escape '', nullValue '\\\\N')
        LOCATION {_sql_text(team_season_folder)}""")
    spark.sql(f"""
        CREATE TABLE {TEAMS_TABLE} (
          team_id STRING, name STRING, city STRING, league STRING, coach STRING)
        USING csv OPTIONS (header 'true', quote '"', escape '"', charToEscapeQuoteEscaping '\\\\',
                           unescapedQuoteHandling 'STOP_AT_CLOSING_QUOTE', nullValue '\\u0000',
                           recursiveFileLookup 'true')
        LOCATION {_sql_text(teams_folder)}""")
    spark.sql(f"""
        CREATE TABLE {LEAGUE_TABLE} (
          league STRING, total_matches INT, avg_goals_per_match DOUBLE,
          teams_ranking ARRAY<STRUCT<team_id: STRING, rank_in_league: INT>>)
        USING json
        LOCATION {_sql_text(league_folder)}""")
    return [TEAM_SEASON_TABLE, TEAMS_TABLE, LEAGUE_TABLE]


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table: its name and the rows a full scan returns."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
