"""Column expressions: parsing, season labels, averages and calendar checks."""

from .parsing import (
    INTEGER_TEXT,
    MATCH_HEADER,
    date_month_text,
    date_year_text,
    float32_average,
    float32_text,
    is_calendar_date_prefix,
    kickoff_time,
    league_norm,
    packed_id,
    season_of,
    strict_int,
    team_key_norm,
    unpacked_id,
    usable_attendance,
    utc_date,
)

__all__ = [
    "INTEGER_TEXT", "MATCH_HEADER", "date_month_text", "date_year_text",
    "float32_average", "float32_text", "is_calendar_date_prefix", "kickoff_time",
    "league_norm", "packed_id", "season_of", "strict_int", "team_key_norm", "unpacked_id",
    "usable_attendance", "utc_date",
]
