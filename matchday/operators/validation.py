"""Match validation: typed, season-labelled matches and their rejects.

A match record is accepted when both scores and the year and month of its
date are integers (see :func:`matchday.functions.strict_int`). Nothing else
is checked, so negative scores, month 13, unknown teams and repeated rows
are kept: the league figures are defined over exactly these rows.

Validation is a narrow projection and filter, so it runs inside the scan's
stage with no shuffle, and only the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import date_month_text, date_year_text, season_of, strict_int

# Fields checked, in the order a reject reason is reported.
CHECKED_FIELDS = ("home_score", "away_score", "year", "month")


def with_validation(raw: DataFrame, season_label: str = "end") -> DataFrame:
    """Add parsed ``_home_goals``, ``_away_goals``, ``_season`` and ``_reason``.

    ``_reason`` is null for an accepted record, else the first field of
    :data:`CHECKED_FIELDS` that is not an integer.
    """
    home = strict_int("home_score")
    away = strict_int("away_score")
    year = strict_int(date_year_text("date"))
    month = strict_int(date_month_text("date"))
    reason = (F.when(home.isNull(), F.lit("home_score"))
              .when(away.isNull(), F.lit("away_score"))
              .when(year.isNull(), F.lit("year"))
              .when(month.isNull(), F.lit("month")))
    return raw.select(
        "*",
        home.alias("_home_goals"),
        away.alias("_away_goals"),
        season_of(year, month, season_label).alias("_season"),
        reason.alias("_reason"),
    )


def accepted(validated: DataFrame, keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """Accepted records of :func:`with_validation`, typed, null team ids as ``""``."""
    return validated.where(F.col("_reason").isNull()).select(
        *keep,
        "match_id",
        F.coalesce("home_team_id", F.lit("")).alias("home_team_id"),
        F.coalesce("away_team_id", F.lit("")).alias("away_team_id"),
        F.col("_home_goals").alias("home_score"),
        F.col("_away_goals").alias("away_score"),
        "date",
        "attendance",
        F.col("_season").alias("season"),
    )


def rejected(validated: DataFrame, keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """Rejected records with their raw fields unchanged and a ``reason``."""
    return validated.where(F.col("_reason").isNotNull()).select(
        *keep, "match_id", "home_team_id", "away_team_id", "home_score",
        "away_score", "date", "attendance", F.col("_reason").alias("reason"))


def clean_matches(raw: DataFrame, season_label: str = "end",
                  keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """Validated match table: one row per accepted raw row, keyed by ``keep``."""
    return accepted(with_validation(raw, season_label), keep)


def quarantine_malformed_matches(raw: DataFrame) -> DataFrame:
    """Every raw row validation drops, with the first field that failed."""
    return rejected(with_validation(raw))


def validation_summary(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, accepted and rejected counts, and its load time.

    One aggregation with map-side combining; a file's rows share one
    ``loaded_at``, so ``max`` just carries it.
    """
    ok = F.col("_reason").isNull().cast("long")
    return (with_validation(raw.select("src_file", "loaded_at", "home_score", "away_score", "date"))
            .groupBy("src_file")
            .agg(F.max("loaded_at").alias("loaded_at"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum(ok).alias("accepted"))
            .select("src_file", "loaded_at", "rows", "accepted",
                    (F.col("rows") - F.col("accepted")).alias("rejected")))


def match_sides(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per accepted match, one per side.

    Columns: ``keep``, ``team_id``, ``season``, ``side`` ('home'/'away'),
    ``goals_for`` and ``goals_against``. A single ``inline`` over a
    two-element array reads the input once, unlike a union of two scans.
    """
    home = F.struct(F.col("home_team_id").alias("team_id"), F.lit("home").alias("side"),
                    F.col("home_score").alias("goals_for"),
                    F.col("away_score").alias("goals_against"))
    away = F.struct(F.col("away_team_id").alias("team_id"), F.lit("away").alias("side"),
                    F.col("away_score").alias("goals_for"),
                    F.col("home_score").alias("goals_against"))
    return clean.select(*keep, "season", F.inline(F.array(home, away))).select(
        *keep, "team_id", "season", "side", "goals_for", "goals_against")


def _sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def clean_sql(source: str = "match_csv", keep: str = "src_file, line_no") -> str:
    """Reference SQL (DuckDB) for validated matches over a raw match source."""
    return f"""
SELECT {keep}, match_id,
       coalesce(home_team_id, '') AS home_team_id,
       coalesce(away_team_id, '') AS away_team_id,
       hs AS home_score, aw AS away_score, date, attendance,
       CAST(yr + CASE WHEN mo >= 8 THEN 1 ELSE 0 END AS INTEGER) AS season
FROM (
  SELECT *, {_sql_int('home_score')} AS hs, {_sql_int('away_score')} AS aw,
         {_sql_int("split_part(date, '-', 1)")} AS yr,
         {_sql_int("split_part(date, '-', 2)")} AS mo
  FROM {source}) p
WHERE hs IS NOT NULL AND aw IS NOT NULL AND yr IS NOT NULL AND mo IS NOT NULL
"""


# Reference SQL (DuckDB) for the validated match table over the raw table.
CLEAN_MATCHES_SQL = clean_sql()

# Reference SQL (DuckDB) for the rejected rows and their first failing field.
QUARANTINE_MALFORMED_MATCHES_SQL = f"""
SELECT src_file, line_no, match_id, home_team_id, away_team_id, home_score,
       away_score, date, attendance,
       CASE WHEN hs IS NULL THEN 'home_score' WHEN aw IS NULL THEN 'away_score'
            WHEN yr IS NULL THEN 'year' ELSE 'month' END AS reason
FROM (
  SELECT *, {_sql_int('home_score')} AS hs, {_sql_int('away_score')} AS aw,
         {_sql_int("split_part(date, '-', 1)")} AS yr,
         {_sql_int("split_part(date, '-', 2)")} AS mo
  FROM match_csv) p
WHERE hs IS NULL OR aw IS NULL OR yr IS NULL OR mo IS NULL
"""

# Reference SQL (DuckDB) for per-file validation counts.
VALIDATION_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_MATCHES_SQL})
SELECT m.src_file, max(m.loaded_at) AS loaded_at, count(*) AS rows,
       count(c.line_no) AS accepted, count(*) - count(c.line_no) AS rejected
FROM match_csv m LEFT JOIN clean c ON m.src_file = c.src_file AND m.line_no = c.line_no
GROUP BY m.src_file
"""


def sides_sql(clean: str, keep: str = "src_file, line_no") -> str:
    """Reference SQL (DuckDB) fragment: the two sides of every accepted match."""
    lead = f"{keep}, " if keep else ""
    return f"""
SELECT {lead}home_team_id AS team_id, season, 'home' AS side,
       home_score AS goals_for, away_score AS goals_against FROM ({clean}) c1
UNION ALL
SELECT {lead}away_team_id, season, 'away', away_score, home_score
FROM ({clean}) c2
"""


# Reference SQL (DuckDB) fragment: the two sides of every accepted match.
SIDES_SQL = sides_sql(CLEAN_MATCHES_SQL)
