"""Reports over the stored landing tables.

Each function takes a session and the folder holding the ``match_csv``,
``team_csv`` and ``match_lines`` tables and returns a lazy DataFrame; the
caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    approx,
    fixtures,
    forecast,
    goal_model,
    graph,
    landing,
    league,
    match_stats,
    quality,
    repair,
    standings,
    team_season,
    training_table,
    validation,
)
from ..operators import title_race as race
from ..sources.tables import landed_lines, match_rows, team_rows
from . import incremental


def _clean(spark: SparkSession, tables_dir: str, season_label: str = "end",
           keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    return validation.clean_matches(match_rows(spark, tables_dir), season_label, keep)


def _joined(spark: SparkSession, tables_dir: str, season_label: str = "end") -> DataFrame:
    stats = team_season.team_season_stats(_clean(spark, tables_dir, season_label, keep=()))
    return league.league_team_seasons(stats, team_rows(spark, tables_dir))


# Validation ---------------------------------------------------------------

def clean_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, season-labelled match table keyed by file and line."""
    return _clean(spark, tables_dir)


def quarantine_malformed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows validation drops, with the first field that failed."""
    return validation.quarantine_malformed_matches(match_rows(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, accepted and rejected."""
    return validation.validation_summary(match_rows(spark, tables_dir))


# Stage one and team-season figures ----------------------------------------

def team_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches played and average goals per team and season (season by end year)."""
    return team_season.team_season_stats(_clean(spark, tables_dir, keep=()))


def team_season_stats_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one with seasons named by the year they start."""
    return team_season.team_season_stats(_clean(spark, tables_dir, "start", keep=()))


def team_season_home_away(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_season.team_season_home_away(_clean(spark, tables_dir, keep=()))


def team_career_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_season.team_career_stats(_clean(spark, tables_dir, keep=()))


def cumulative_team_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_season.cumulative_team_matches(_clean(spark, tables_dir, keep=()))


def team_season_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_season.team_season_trend(team_season_stats(spark, tables_dir))


# Stage two and league figures ----------------------------------------------

def league_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league: total matches, weighted average goals, nested team-season ranking."""
    return league.league_summary(_joined(spark, tables_dir))


def ranked_league_summary(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """League summary of raw match rows that ranks each team once."""
    stats = team_season.team_season_stats(validation.clean_matches(matches, keep=()))
    return league.league_summary_team_rank(league.league_team_seasons(stats, teams))


def league_summary_team_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League summary ranking each team once by matches summed over seasons."""
    return league.league_summary_team_rank(_joined(spark, tables_dir))


def team_season_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.team_season_ranking(_joined(spark, tables_dir))


def top_team_seasons(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return league.top_team_seasons(_joined(spark, tables_dir), k)


def league_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.league_season_summary(_joined(spark, tables_dir))


def league_team_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.league_team_counts(_joined(spark, tables_dir))


def league_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points table per league and season (3 for a win, 1 for a draw)."""
    return standings.league_standings(_clean(spark, tables_dir, keep=()), team_rows(spark, tables_dir))


def team_season_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of each team-season's last five matches, oldest first."""
    return standings.team_season_form(_clean(spark, tables_dir))


# Match statistics ----------------------------------------------------------

def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_stats.season_totals(_clean(spark, tables_dir, keep=()))


def season_result_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_stats.season_result_split(_clean(spark, tables_dir, keep=()))


def goals_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_stats.goals_distribution(_clean(spark, tables_dir, keep=()))


def scoreline_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_stats.scoreline_frequencies(_clean(spark, tables_dir, keep=()))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_stats.head_to_head(_clean(spark, tables_dir, keep=()))


def cross_league_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_stats.cross_league_matches(_clean(spark, tables_dir, keep=()), team_rows(spark, tables_dir))


def attendance_by_league_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_stats.attendance_by_league_season(
        _clean(spark, tables_dir, keep=()), team_rows(spark, tables_dir))


# Data quality --------------------------------------------------------------

def unknown_team_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_team_references(_clean(spark, tables_dir, keep=()), team_rows(spark, tables_dir))


def duplicate_team_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_team_ids(team_rows(spark, tables_dir))


def teams_without_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.teams_without_league(_clean(spark, tables_dir, keep=()), team_rows(spark, tables_dir))


def idle_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.idle_teams(_clean(spark, tables_dir, keep=()), team_rows(spark, tables_dir))


def repeated_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_match_rows(match_rows(spark, tables_dir))


def conflicting_match_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_match_versions(match_rows(spark, tables_dir))


def league_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.league_name_variants(team_rows(spark, tables_dir))


def team_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.team_id_variants(_clean(spark, tables_dir, keep=()), team_rows(spark, tables_dir))


def self_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.self_matches(_clean(spark, tables_dir))


def impossible_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.impossible_dates(_clean(spark, tables_dir))


def late_loaded_matches(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    clean = _clean(spark, tables_dir, keep=("src_file", "line_no", "loaded_at"))
    return quality.late_loaded_matches(clean, lag_days)


# Estimates -----------------------------------------------------------------

def approx_distinct_teams_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_teams_per_season(_clean(spark, tables_dir, keep=()))


def approx_distinct_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_match_ids(_clean(spark, tables_dir, keep=()))


def approx_top_home_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_home_teams(_clean(spark, tables_dir, keep=()))


def approx_matches_played_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_matches_played_quantiles(_joined(spark, tables_dir))


# Corrections, graph and model ----------------------------------------------

def corrected_team_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one after re-sent and corrected matches collapse to their latest version."""
    return incremental.corrected_team_season(match_rows(spark, tables_dir))


def team_match_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of teams connected through accepted matches."""
    return graph.team_match_components(_clean(spark, tables_dir, keep=()))


def goal_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacking and defending strengths per team and season."""
    return goal_model.fit_goal_rates(_clean(spark, tables_dir, keep=()))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed raw file: header, line endings and line counts by kind."""
    return landing.landing_file_audit(landed_lines(spark, tables_dir))


# Current matches and repaired input -----------------------------------------

def overlapping_team_matches(spark: SparkSession, tables_dir: str, minutes: int = 90) -> DataFrame:
    """Matches that a team would have had to play at the same time."""
    matches = incremental.current_matches(match_rows(spark, tables_dir)).where("kickoff is not null")
    return fixtures.overlapping_team_matches(matches, minutes)


def team_longest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's longest winning and longest unbeaten run."""
    matches = incremental.current_matches(match_rows(spark, tables_dir)).where("kickoff is not null")
    return fixtures.team_longest_runs(matches)


def season_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match of a season as forecast from earlier seasons, beside its outcome."""
    return forecast.season_forecast_backtest(incremental.current_matches(match_rows(spark, tables_dir)))


def match_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match with what both teams had shown before its kick-off."""
    return training_table.match_training_table(incremental.current_matches(match_rows(spark, tables_dir)))


def title_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who led each league season, from when to when, and by how many points."""
    return race.title_race(incremental.current_matches(match_rows(spark, tables_dir)), team_rows(spark, tables_dir))


def repaired_league_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League summary with each match and team counted once, under one name."""
    return repair.repaired_league_summary(match_rows(spark, tables_dir), team_rows(spark, tables_dir))


def league_report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, what became of every match side in the league report."""
    return repair.league_report_reconciliation(match_rows(spark, tables_dir), team_rows(spark, tables_dir))


#: Reference SQL (DuckDB) for reports on current matches.
OVERLAPPING_TEAM_MATCHES_SQL = fixtures.overlapping_team_matches_sql(incremental.CURRENT_MATCHES_SQL)
TEAM_LONGEST_RUNS_SQL = fixtures.team_longest_runs_sql(incremental.CURRENT_MATCHES_SQL)
MATCH_TRAINING_TABLE_SQL = training_table.match_training_table_sql(incremental.CURRENT_MATCHES_SQL)
TITLE_RACE_SQL = race.title_race_sql(incremental.CURRENT_MATCHES_SQL)
