"""The file-to-file jobs: stage one, stage two and both together.

Every job checks that its input folders exist and hold files before it
writes anything, so a missing input fails the run and leaves earlier
output in place. Outputs are replaced with Spark's overwrite mode.

Stage one writes its result as TSV and stage two reads it back with
types, so the two stages can run as separate applications; the whole job
runs both in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import league, team_season, validation
from ..operators.league import LEAGUE_SUMMARY_SQL, joined_sql, league_summary_sql
from ..operators.team_season import TEAM_SEASON_STATS_SQL, team_season_stats_sql
from ..operators.validation import sides_sql
from ..sources import catalog
from ..sources.files import (
    read_league_json,
    read_match_files,
    read_team_files,
    read_team_season_tsv,
    require_files,
    write_league_json,
    write_team_season_tsv,
)

# Sub-folders of a job input folder: match files and team files.
MATCH_SUBFOLDER = "datasource1"
TEAM_SUBFOLDER = "datasource4"


def team_season_from_files(spark: SparkSession, match_folder: str,
                           season_label: str = "end") -> DataFrame:
    """Stage one over a folder of match CSV files."""
    records = read_match_files(spark, match_folder)
    return team_season.team_season_stats(validation.clean_matches(records, season_label, keep=()))


def team_season_tsv_job(spark: SparkSession, match_folder: str, team_season_folder: str,
                        season_label: str = "end") -> str:
    """Stage one: match CSV folder in, headerless team-season TSV folder out."""
    stats = team_season_from_files(spark, match_folder, season_label)
    write_team_season_tsv(stats, team_season_folder)
    return team_season_folder


def league_summary_from_files(spark: SparkSession, team_season_folder: str, team_folder: str,
                              team_escape: str | None = None, rank_teams: bool = False) -> DataFrame:
    """Stage two over a team-season TSV folder and a team CSV folder.

    ``team_escape`` is the only character that may stand before a quote inside a quoted
    team field; by default ``\\"`` and ``""`` are both read as a quote. ``rank_teams`` ranks each team once
    by its matches over all seasons, instead of every team-season.
    """
    require_files(spark, team_season_folder)
    require_files(spark, team_folder)
    stats = read_team_season_tsv(spark, team_season_folder)
    teams = read_team_files(spark, team_folder, team_escape)
    summary = league.league_summary_team_rank if rank_teams else league.league_summary
    return summary(league.league_team_seasons(stats, teams))


def league_json_job(spark: SparkSession, team_season_folder: str, team_folder: str,
                    output_folder: str, team_escape: str | None = None, rank_teams: bool = False) -> str:
    """Stage two: team-season TSV and team CSV folders in, league JSON lines out."""
    summary = league_summary_from_files(spark, team_season_folder, team_folder, team_escape, rank_teams)
    write_league_json(summary, output_folder)
    return output_folder


def run_league_report(spark: SparkSession, match_folder: str, team_folder: str,
                      team_season_folder: str, output_folder: str, season_label: str = "end",
                      team_escape: str | None = None, rank_teams: bool = False) -> str:
    """Both stages: match and team CSV folders in, team-season TSV and league
    JSON folders out. Both inputs are checked before either output is replaced."""
    require_files(spark, match_folder)
    require_files(spark, team_folder)
    team_season_tsv_job(spark, match_folder, team_season_folder, season_label)
    return league_json_job(spark, team_season_folder, team_folder, output_folder, team_escape, rank_teams)


def league_report_job(spark: SparkSession, input_folder: str, team_season_folder: str,
                      output_folder: str, season_label: str = "end", team_escape: str | None = None,
                      rank_teams: bool = False) -> str:
    """The whole job over an input folder holding ``datasource1`` (match
    files) and ``datasource4`` (team files)."""
    root = input_folder.rstrip("/")
    return run_league_report(spark, f"{root}/{MATCH_SUBFOLDER}", f"{root}/{TEAM_SUBFOLDER}",
                             team_season_folder, output_folder, season_label, team_escape, rank_teams)


def read_league_result(spark: SparkSession, output_folder: str) -> DataFrame:
    return read_league_json(spark, output_folder)


def read_team_season_lines(spark: SparkSession, team_season_folder: str) -> DataFrame:
    """Every written team-season TSV line, one row each (column ``line``)."""
    require_files(spark, team_season_folder)
    return spark.read.text(team_season_folder).withColumnRenamed("value", "line")


def merged_result_preview(spark: SparkSession, league_summary: DataFrame, folder: str,
                          n: int = 10) -> DataFrame:
    """Write the league result as exactly one JSON-lines file, then return its
    first ``n`` rows by league name (binary order)."""
    write_league_json(league_summary, folder, single_file=True)
    return read_league_json(spark, folder).orderBy("league").limit(n)


def result_tables(spark: SparkSession, input_folder: str, team_season_folder: str,
                  output_folder: str) -> DataFrame:
    """Register the job's three folders as SQL tables and count their rows."""
    names = catalog.register_result_tables(
        spark, team_season_folder, f"{input_folder.rstrip('/')}/{TEAM_SUBFOLDER}", output_folder)
    return catalog.table_row_counts(spark, names)


def league_workflow(spark: SparkSession, input_folder: str, team_season_folder: str, output_folder: str,
                    merged_folder: str | None = None, season_label: str = "end", team_escape: str | None = None,
                    rank_teams: bool = False, n: int = 10) -> DataFrame:
    """The whole workflow: both stages, SQL tables over their folders, the league result
    merged into one file, and its first ``n`` rows by league, which are returned.

    The merged file goes to ``merged_folder``, by default beside the result. Nothing is
    written before both inputs are found. A run that stopped half-way is simply started
    again, as every step replaces what it wrote.
    """
    league_report_job(spark, input_folder, team_season_folder, output_folder, season_label, team_escape, rank_teams)
    catalog.register_result_tables(
        spark, team_season_folder, f"{input_folder.rstrip('/')}/{TEAM_SUBFOLDER}", output_folder)
    merged = merged_folder or f"{output_folder.rstrip('/')}_merged"
    return merged_result_preview(spark, read_league_result(spark, output_folder), merged, n)


# Reference SQL (DuckDB) for the whole job on landed raw files: stage two
# over the accepted records of the landed files.
def _landing_league_sql() -> str:
    from ..streaming.landing_ingest import INGEST_LANDING_FILES_SQL
    return league_summary_sql(joined_sql(team_season_stats_sql(
        sides_sql(INGEST_LANDING_FILES_SQL, keep=""))))


LANDING_LEAGUE_REPORT_SQL = _landing_league_sql()

# Reference SQL (DuckDB) for the lines of the team-season TSV: tab-separated
# fields, the average as the shortest decimal of its float.
TEAM_SEASON_TSV_LINES_SQL = f"""
SELECT team_id || chr(9) || CAST(season AS VARCHAR) || chr(9) || CAST(matches_played AS VARCHAR)
       || chr(9) || CAST(CAST(avg_goals_per_match AS FLOAT) AS VARCHAR) AS line
FROM ({TEAM_SEASON_STATS_SQL}) t
"""

# Reference SQL (DuckDB) for the row counts of the three registered tables.
RESULT_TABLES_SQL = f"""
SELECT 'mr_output_external' AS table_name, (SELECT count(*) FROM ({TEAM_SEASON_STATS_SQL}) t) AS row_count
UNION ALL SELECT 'teams_csv_external', (SELECT count(*) FROM team_csv)
UNION ALL SELECT 'final_league_summary_json', (SELECT count(*) FROM ({LEAGUE_SUMMARY_SQL}) l)
"""

# Reference SQL (DuckDB) for the first ten league rows by name.
MERGED_RESULT_PREVIEW_SQL = f"""
SELECT * FROM ({LEAGUE_SUMMARY_SQL}) l ORDER BY league LIMIT 10
"""
