"""The league report over repaired input, and an account of what it counts and loses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import league_norm, team_key_norm, utc_date
from ..schemas import MATCH_FIELDS
from .league import league_summary, league_summary_sql, league_team_seasons
from .quality import _SQL_NORM
from .team_season import team_season_stats, team_season_stats_sql
from .validation import CLEAN_MATCHES_SQL, clean_matches, clean_sql, sides_sql, with_validation

_LANDED = ("loaded_at", "src_file", "line_no")


def repaired_matches(rows: DataFrame) -> DataFrame:
    """Raw match rows that count once, with team ids in their loose form.

    Of the acceptable rows of a match id the latest is kept. Rows without a match id are
    kept once for each combination of their other fields. Both are one aggregation, whose
    partial step absorbs rows that are sent again and again.
    """
    renamed = rows.withColumns({c: team_key_norm(c) for c in ("home_team_id", "away_team_id")})
    usable = with_validation(renamed).where("_reason is null")
    content = F.struct(*MATCH_FIELDS[1:])
    alone = F.when(F.col("match_id").isNull(), content)
    latest = usable.groupBy("match_id", alone.alias("alone")).agg(F.max(F.struct(*_LANDED, *MATCH_FIELDS)).alias("row"))
    return latest.select("row.*")


def team_homes(teams: DataFrame) -> DataFrame:
    """``(team_id, league)``: the league that most rows of a team name, both in loose form.

    Ties go to the first league in binary order. Rows without id or league don't count.
    """
    named = teams.select(team_key_norm("team_id").alias("team_id"), league_norm("league").alias("league"))
    votes = named.where("team_id <> '' and league <> ''").groupBy("team_id", "league").count()
    return votes.groupBy("team_id").agg(F.min(F.struct(-F.col("count"), "league"))["league"].alias("league"))


def repaired_league_summary(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """League summary after known damage is repaired: each match counts once in its latest
    version, and each team is in one league."""
    stats = team_season_stats(clean_matches(repaired_matches(rows), keep=()))
    return league_summary(league_team_seasons(stats, team_homes(teams)))


def league_report_reconciliation(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """What became of every landed match side: ``(day, fate, sides, report_sides)``.

    Per UTC load day, ``fate`` is ``malformed`` (validation drops the row),
    ``unknown_team``, ``no_league`` (the team has rows, but none with a league),
    ``counted`` or ``multiplied`` (several rows with a league, so the league report counts
    the side several times). ``report_sides`` says how often it counts these sides.
    Sides are summed per team before they meet the team table, so a team with very many
    matches is one row per day there.
    """
    validated = with_validation(rows)
    day, ok = utc_date("loaded_at").alias("day"), F.col("_reason").isNull().alias("accepted")
    team = F.explode(F.array(*[F.coalesce(c, F.lit("")) for c in ("home_team_id", "away_team_id")]))
    sides = (validated.select(day, ok, team.alias("team_id"))
             .groupBy("day", F.when(F.col("accepted"), F.col("team_id")).alias("team_id"), "accepted").agg(F.count("*").alias("sides")))
    listed = teams.where("team_id is not null").groupBy("team_id").agg(F.count("league").alias("listings"))
    listings = F.col("listings")
    fate = (F.when(~F.col("accepted"), "malformed").when(listings.isNull(), "unknown_team").when(listings == 0, "no_league")
            .when(listings == 1, "counted").otherwise("multiplied"))
    return (sides.join(listed, "team_id", "left")
            .groupBy("day", fate.alias("fate"))
            .agg(F.sum("sides").alias("sides"), F.sum(F.col("sides") * F.coalesce(listings, F.lit(0))).alias("report_sides")))


def _norm(column: str) -> str:
    return _SQL_NORM.format(x=column)


# Reference SQL (DuckDB) for the league summary over repaired input.
_RENAMED = f"""(SELECT * REPLACE ({_norm('home_team_id')} AS home_team_id, {_norm('away_team_id')} AS away_team_id)
FROM match_csv)"""
_COUNTED = f"""(SELECT r.* FROM {_RENAMED} r SEMI JOIN ({CLEAN_MATCHES_SQL}) c USING (src_file, line_no)
QUALIFY row_number() OVER (
  PARTITION BY match_id, CASE WHEN match_id IS NULL THEN
    {{'a': home_team_id, 'b': away_team_id, 'c': home_score, 'd': away_score, 'e': date, 'f': attendance}} END
  ORDER BY loaded_at DESC, src_file DESC, line_no DESC) = 1)"""
_HOMES = f"""
SELECT team_id, league FROM (
  SELECT {_norm('team_id')} AS team_id, lower(trim(league, ' ')) AS league, count(*) AS n FROM team_csv GROUP BY 1, 2) v
WHERE team_id <> '' AND league <> ''
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY n DESC, league) = 1"""
REPAIRED_LEAGUE_SUMMARY_SQL = league_summary_sql(f"""
SELECT t.*, h.league FROM ({team_season_stats_sql(sides_sql(clean_sql(_COUNTED)))}) t JOIN ({_HOMES}) h USING (team_id)""")

# Reference SQL (DuckDB) for the account of landed match sides.
LEAGUE_REPORT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT src_file, line_no, loaded_at, coalesce(home_team_id, '') AS team_id FROM match_csv
           UNION ALL SELECT src_file, line_no, loaded_at, coalesce(away_team_id, '') FROM match_csv),
f AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day,
             EXISTS (SELECT 1 FROM ({CLEAN_MATCHES_SQL}) c WHERE c.src_file = s.src_file AND c.line_no = s.line_no) AS ok,
             (SELECT count(*) FROM team_csv t WHERE t.team_id = s.team_id) AS known,
             (SELECT count(league) FROM team_csv t WHERE t.team_id = s.team_id) AS listings
      FROM s)
SELECT day, CASE WHEN NOT ok THEN 'malformed' WHEN known = 0 THEN 'unknown_team' WHEN listings = 0 THEN 'no_league'
                 WHEN listings = 1 THEN 'counted' ELSE 'multiplied' END AS fate,
       count(*) AS sides, CAST(sum(CASE WHEN ok THEN listings ELSE 0 END) AS BIGINT) AS report_sides
FROM f GROUP BY 1, 2
"""
