"""Data-quality reports: rows the league figures lose, multiply or mislabel.

Every report that relates matches to teams aggregates the match sides to
team-id grain first and joins afterwards, so the joins see at most one row
per team id, never one per match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_calendar_date_prefix, kickoff_time, league_norm, team_key_norm
from ..schemas import MATCH_FIELDS
from .repeats import repeated_keys, with_repeated
from .validation import CLEAN_MATCHES_SQL, SIDES_SQL, match_sides


def listed_team_ids(teams: DataFrame) -> DataFrame:
    """Distinct non-null team ids of the team table."""
    return teams.select("team_id").where(F.col("team_id").isNotNull()).distinct()


def _unlisted(counts: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose team id is in no team row.

    Spark would move an anti join below the counting, and so shuffle every match side
    once the team list is too large to broadcast. An outer join stays above it.
    """
    listed = listed_team_ids(teams).withColumn("_listed", F.lit(True))
    return counts.join(listed, "team_id", "left").where(F.col("_listed").isNull()).drop("_listed")


def _side_counts(clean: DataFrame) -> DataFrame:
    """Per side team id: sides, distinct matches, first and last season.

    A match counts once even when the team stands on both sides of it.
    """
    sides = match_sides(clean.withColumn("_self", F.col("home_team_id") == F.col("away_team_id")),
                        keep=("_self",))
    return sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count(F.when((F.col("side") == "home") | ~F.col("_self"), 1)).alias("matches"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))


def unknown_team_references(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Side team ids that match no team row exactly, with their usage."""
    return _unlisted(_side_counts(clean), teams)


def duplicate_team_ids(teams: DataFrame) -> DataFrame:
    """Team ids listed in more than one team row."""
    whole_row = F.struct(*[F.col(c) for c in ("team_id", "name", "city", "league", "coach")])
    return (teams.where(F.col("team_id").isNotNull())
            .groupBy("team_id")
            .agg(F.count(F.lit(1)).alias("team_rows"),
                 F.countDistinct(whole_row).alias("distinct_rows"),
                 F.countDistinct("league").alias("leagues"))
            .where(F.col("team_rows") > 1))


def teams_without_league(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Team rows with a null or empty league and the match sides they would carry."""
    counts = match_sides(clean).groupBy("team_id").agg(F.count(F.lit(1)).alias("appearances"))
    orphan = teams.where(F.col("league").isNull() | (F.col("league") == "")).select(
        "team_id", "name", "league")
    return (orphan.join(counts, "team_id", "left")
            .select("team_id", "name", "league",
                    F.coalesce("appearances", F.lit(0)).alias("appearances")))


def idle_teams(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Listed team ids with no accepted match side, with their sorted leagues."""
    played = match_sides(clean).select("team_id").distinct()
    listed = (teams.where(F.col("team_id").isNotNull())
              .groupBy("team_id")
              .agg(F.array_sort(F.collect_set("league")).alias("leagues")))
    return listed.join(played, "team_id", "left_anti")


def repeated_match_rows(raw: DataFrame) -> DataFrame:
    """Raw match records that arrived more than once with identical fields.

    Grouping treats null as equal to null. Records that arrived once are left out before
    that, so they aren't moved. The distinct-file count is
    planned as a two-level aggregate keyed first by (fields, file), so a
    record re-sent in very many files is spread over many tasks.
    """
    return (with_repeated(raw, repeated_keys(raw, *MATCH_FIELDS), *MATCH_FIELDS).groupBy(*MATCH_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("src_file").alias("files"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") > 1))


def conflicting_match_versions(raw: DataFrame) -> DataFrame:
    """Match ids that arrived with two or more different contents."""
    content = F.struct(*[F.col(c) for c in MATCH_FIELDS[1:]])
    return (raw.where(F.col("match_id").isNotNull())
            .groupBy("match_id")
            .agg(F.countDistinct(content).alias("versions"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("versions") > 1))


def league_name_variants(teams: DataFrame) -> DataFrame:
    """League names that differ only in case or surrounding spaces."""
    per_league = (teams.where(F.col("league").isNotNull())
                  .groupBy("league").agg(F.count(F.lit(1)).alias("team_rows"))
                  .withColumn("canonical", league_norm("league")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (per_league.select("league", "canonical", "team_rows", variants.alias("variants"))
            .where(F.col("variants") > 1))


def team_id_variants(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Unmatched side ids that equal a listed id once quotes, spaces and case are ignored."""
    counts = match_sides(clean).groupBy("team_id").agg(F.count(F.lit(1)).alias("appearances"))
    listed = listed_team_ids(teams)
    unmatched = _unlisted(counts, teams).withColumn("_key", team_key_norm("team_id"))
    candidates = listed.select(F.col("team_id").alias("listed_team_id"),
                               team_key_norm("team_id").alias("_key"))
    return (unmatched.join(candidates, "_key")
            .where(F.col("team_id") != F.col("listed_team_id"))
            .select("team_id", "listed_team_id", "appearances"))


def self_matches(clean: DataFrame) -> DataFrame:
    """Accepted matches with the same team id on both sides."""
    return clean.where(F.col("home_team_id") == F.col("away_team_id")).select(
        "src_file", "line_no", "match_id", F.col("home_team_id").alias("team_id"), "season")


def impossible_dates(clean: DataFrame) -> DataFrame:
    """Accepted matches whose date does not start with a real calendar date."""
    return clean.where(~is_calendar_date_prefix("date")).select("src_file", "line_no", "date", "season")


def late_loaded_matches(clean_with_load: DataFrame, lag_days: int = 30) -> DataFrame:
    """Accepted matches whose file landed more than ``lag_days`` days after kick-off."""
    kickoff = kickoff_time("date")
    lag_seconds = (F.unix_micros("loaded_at") - F.unix_micros("kickoff")) / 1e6
    return (clean_with_load.select("src_file", "line_no", "match_id", "loaded_at", kickoff.alias("kickoff"))
            .where(F.col("kickoff").isNotNull())
            .where(lag_seconds > lag_days * 86400)
            .select("src_file", "line_no", "match_id", "kickoff", "loaded_at",
                    F.floor(lag_seconds / 86400).cast("int").alias("lag_days_seen")))


# Reference SQL (DuckDB) for unknown team references.
UNKNOWN_TEAM_REFERENCES_SQL = f"""
SELECT team_id, count(*) AS appearances,
       count(DISTINCT (src_file, line_no)) AS matches,
       min(season) AS first_season, max(season) AS last_season
FROM ({SIDES_SQL}) s
WHERE team_id NOT IN (SELECT team_id FROM team_csv WHERE team_id IS NOT NULL)
GROUP BY team_id
"""

# Reference SQL (DuckDB) for repeated team ids.
DUPLICATE_TEAM_IDS_SQL = """
SELECT team_id, count(*) AS team_rows,
       count(DISTINCT (team_id, name, city, league, coach)) AS distinct_rows,
       count(DISTINCT league) AS leagues
FROM team_csv WHERE team_id IS NOT NULL
GROUP BY team_id HAVING count(*) > 1
"""

# Reference SQL (DuckDB) for team rows without a league.
TEAMS_WITHOUT_LEAGUE_SQL = f"""
WITH n AS (SELECT team_id, count(*) AS c FROM ({SIDES_SQL}) s GROUP BY team_id)
SELECT t.team_id, t.name, t.league, coalesce(n.c, 0) AS appearances
FROM team_csv t LEFT JOIN n ON t.team_id = n.team_id
WHERE t.league IS NULL OR t.league = ''
"""

# Reference SQL (DuckDB) for listed teams that never played.
IDLE_TEAMS_SQL = f"""
SELECT team_id,
       coalesce(list_sort(list(DISTINCT league) FILTER (WHERE league IS NOT NULL)), []::VARCHAR[])
         AS leagues
FROM team_csv
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM ({SIDES_SQL}) s)
GROUP BY team_id
"""

# Reference SQL (DuckDB) for records that arrived more than once.
REPEATED_MATCH_ROWS_SQL = """
SELECT match_id, home_team_id, away_team_id, home_score, away_score, date, attendance,
       count(*) AS copies, count(DISTINCT src_file) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM match_csv
GROUP BY match_id, home_team_id, away_team_id, home_score, away_score, date, attendance
HAVING count(*) > 1
"""

# Reference SQL (DuckDB) for match ids with several contents.
CONFLICTING_MATCH_VERSIONS_SQL = """
SELECT match_id,
       count(DISTINCT (home_team_id, away_team_id, home_score, away_score, date, attendance)) AS versions,
       count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM match_csv WHERE match_id IS NOT NULL
GROUP BY match_id
HAVING count(DISTINCT (home_team_id, away_team_id, home_score, away_score, date, attendance)) > 1
"""

# Reference SQL (DuckDB) for league names that differ only in case or spaces.
LEAGUE_NAME_VARIANTS_SQL = """
WITH l AS (SELECT league, lower(trim(league, ' ')) AS canonical, count(*) AS team_rows
           FROM team_csv WHERE league IS NOT NULL GROUP BY league),
v AS (SELECT *, count(*) OVER (PARTITION BY canonical) AS variants FROM l)
SELECT league, canonical, team_rows, variants FROM v WHERE variants > 1
"""

_SQL_NORM = ("lower(trim(CASE WHEN regexp_full_match(trim({x}, ' '), '\".*\"', 's') "
             "AND length(trim({x}, ' ')) >= 2 "
             "THEN substr(trim({x}, ' '), 2, length(trim({x}, ' ')) - 2) "
             "ELSE trim({x}, ' ') END, ' '))")

# Reference SQL (DuckDB) for loosely matching team ids.
TEAM_ID_VARIANTS_SQL = f"""
WITH n AS (SELECT team_id, count(*) AS appearances FROM ({SIDES_SQL}) s
           WHERE team_id NOT IN (SELECT team_id FROM team_csv WHERE team_id IS NOT NULL)
           GROUP BY team_id),
l AS (SELECT DISTINCT team_id AS listed_team_id FROM team_csv WHERE team_id IS NOT NULL)
SELECT n.team_id, l.listed_team_id, n.appearances
FROM n JOIN l ON {_SQL_NORM.format(x='n.team_id')} = {_SQL_NORM.format(x='l.listed_team_id')}
WHERE n.team_id <> l.listed_team_id
"""

# Reference SQL (DuckDB) for teams playing themselves.
SELF_MATCHES_SQL = f"""
SELECT src_file, line_no, match_id, home_team_id AS team_id, season
FROM ({CLEAN_MATCHES_SQL}) c WHERE home_team_id = away_team_id
"""

# Reference SQL (DuckDB) for accepted matches without a real calendar date.
IMPOSSIBLE_DATES_SQL = f"""
SELECT src_file, line_no, date, season FROM ({CLEAN_MATCHES_SQL}) c
WHERE NOT coalesce(regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
"""

# Reference SQL (DuckDB) for matches loaded more than 30 days after kick-off.
LATE_LOADED_MATCHES_SQL = f"""
WITH k AS (
  SELECT c.src_file, c.line_no, c.match_id, m.loaded_at,
         CASE WHEN regexp_matches(c.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(substr(c.date, 1, 16), '%Y-%m-%dT%H:%M') END AS ko
  FROM ({CLEAN_MATCHES_SQL}) c JOIN match_csv m USING (src_file, line_no))
SELECT src_file, line_no, match_id, timezone('UTC', ko) AS kickoff, loaded_at,
       CAST(floor((epoch(loaded_at) - epoch(timezone('UTC', ko))) / 86400) AS INTEGER) AS lag_days_seen
FROM k
WHERE ko IS NOT NULL AND epoch(loaded_at) - epoch(timezone('UTC', ko)) > 30 * 86400
"""
