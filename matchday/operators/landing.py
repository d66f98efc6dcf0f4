"""Landed raw match files as lines: audit per file and split into records.

The audit works on the stored landing lines (one row per line of a file),
so it can tell header, byte-order mark and line endings, which a CSV
reader hides. Records are split exactly as the match CSV reader splits
them: at every comma, no quote handling, first seven fields, empty fields
null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import MATCH_HEADER
from ..schemas import MATCH_FIELDS
from .validation import with_validation

BOM = "\ufeff"


def split_record(line: F.Column) -> list[F.Column]:
    """The seven match fields of a record line (missing or empty fields null)."""
    parts = F.split(line, ",", -1)
    return [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(MATCH_FIELDS)]


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: header state, line endings and how its lines split.

    A trailing carriage return is removed from each line first. Line 1 is
    always skipped by the match reader, so only later lines are blank or
    records; ``accepted`` counts records that validation accepts.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    first = F.col("line_no") == 1
    body = F.col("line_no") > 1
    prepared = lines.select(
        "src_file", "line_no", "loaded_at",
        text.alias("text"),
        F.col("line").endswith("\r").alias("cr"))
    records = prepared.select(
        "*", *split_record(F.col("text")))
    validated = with_validation(records)
    is_record = body & (F.col("text") != "")
    header_text = F.regexp_replace("text", f"^{BOM}", "")
    return (validated.groupBy("src_file")
            .agg(F.max("loaded_at").alias("loaded_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.max(F.when(first, header_text == MATCH_HEADER)), F.lit(False)).alias("header"),
                 F.coalesce(F.max(F.when(first, F.col("text").startswith(BOM))), F.lit(False)).alias("bom"),
                 F.min(F.col("cr")).alias("crlf"),
                 F.count(F.when(body & (F.col("text") == ""), 1)).alias("blank"),
                 F.count(F.when(is_record, 1)).alias("records"),
                 F.count(F.when(is_record & F.col("_reason").isNull(), 1)).alias("accepted")))


def _sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


# Reference SQL (DuckDB) for the per-file audit of landed lines.
LANDING_FILE_AUDIT_SQL = f"""
WITH l AS (
  SELECT src_file, line_no, loaded_at, regexp_replace(line, '\\r$', '') AS t,
         suffix(line, chr(13)) AS cr
  FROM match_lines),
r AS (
  SELECT *, nullif(split_part(t, ',', 4), '') AS hs_t, nullif(split_part(t, ',', 5), '') AS as_t,
         nullif(split_part(t, ',', 6), '') AS d_t
  FROM l),
v AS (
  SELECT *, line_no > 1 AND t <> '' AS is_record,
         {_sql_int('hs_t')} IS NOT NULL AND {_sql_int('as_t')} IS NOT NULL
         AND {_sql_int("split_part(d_t, '-', 1)")} IS NOT NULL
         AND {_sql_int("split_part(d_t, '-', 2)")} IS NOT NULL AS ok
  FROM r)
SELECT src_file, max(loaded_at) AS loaded_at, count(*) AS lines,
       coalesce(bool_or(line_no = 1 AND regexp_replace(t, '^' || chr(65279), '') = '{MATCH_HEADER}'), false) AS header,
       coalesce(bool_or(line_no = 1 AND starts_with(t, chr(65279))), false) AS bom,
       bool_and(cr) AS crlf,
       count(*) FILTER (WHERE line_no > 1 AND t = '') AS blank,
       count(*) FILTER (WHERE is_record) AS records,
       count(*) FILTER (WHERE is_record AND ok) AS accepted
FROM v GROUP BY src_file
"""
