"""Column expressions shared by every job.

All of them are Spark built-ins, so they stay inside whole-stage code
generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only, no spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Header line of a landed match file, in its column order.
MATCH_HEADER = "match_id,home_team_id,away_team_id,home_score,away_score,date,attendance"

# Months from August on belong to the season that ends the next year.
SEASON_FIRST_MONTH = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """Parse text as a 32-bit integer, or null.

    Accepts an optional ``+``/``-`` and ASCII digits only; spaces, decimal
    points, quotes and non-ASCII digits give null, as does a value outside
    the signed 32-bit range.
    """
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def date_year_text(date: Column | str) -> Column:
    """The date text before its first ``-`` (all of it when there is none).

    ``substring_index`` scans bytes and builds no array, unlike a split.
    """
    return F.substring_index(_col(date), "-", 1)


def date_month_text(date: Column | str) -> Column:
    """The date text between its first and second ``-``; null without a ``-``."""
    c = _col(date)
    return F.when(F.instr(c, "-") > 0, F.substring_index(F.substring_index(c, "-", 2), "-", -1))


def season_of(year: Column, month: Column, label: str = "end") -> Column:
    """Season label of a match from its integer year and month.

    ``label="end"`` names a season by the year it ends in (August onwards
    counts for the next year); ``label="start"`` names it by the year it
    starts in (January to July count for the previous year). Both give the
    same groups.
    """
    if label == "end":
        return F.try_add(year, F.when(month >= SEASON_FIRST_MONTH, 1).otherwise(0))
    if label == "start":
        return F.try_subtract(year, F.when(month < SEASON_FIRST_MONTH, 1).otherwise(0))
    raise ValueError(f"season label must be 'end' or 'start', not {label!r}")


def float32_average(total: Column | str, count: Column | str) -> Column:
    """Average computed in 32-bit float, handed on as its shortest decimal.

    Both operands are rounded to float, divided, and the quotient's shortest
    decimal text is read back as a double, so 4/3 becomes 1.3333334.
    Rounding a double quotient of two floats to float gives the correctly
    rounded float quotient.
    """
    quotient = (_col(total).cast("float") / _col(count).cast("float")).cast("float")
    return quotient.cast("string").cast("double")


def float32_text(value: Column | str) -> Column:
    """Shortest decimal text of a value held as 32-bit float (``2.0``, ``1.0E-4``)."""
    return _col(value).cast("float").cast("string")


def _leading_int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def is_calendar_date_prefix(date: Column | str) -> Column:
    """True when the text starts with a real ``yyyy-MM-dd`` calendar date.

    Four-digit year, month 01-12 and a day that exists in that month of that
    (proleptic Gregorian) year. Null text gives false.
    """
    c = _col(date)
    year = _leading_int(c, 1, 4)
    month = _leading_int(c, 6, 2)
    day = _leading_int(c, 9, 2)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (F.when(month == 2, F.when(leap, 29).otherwise(28))
                     .when(month.isin(4, 6, 9, 11), 30)
                     .otherwise(31))
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.coalesce(
        shaped & month.between(1, 12) & day.between(F.lit(1), days_in_month),
        F.lit(False))


def kickoff_time(date: Column | str) -> Column:
    """Kick-off as a UTC timestamp from the first 16 characters of the date.

    The text must read ``yyyy-MM-dd'T'HH:mm`` with a real calendar date,
    hour 00-23 and minute 00-59; otherwise the result is null.
    """
    c = _col(date)
    # The cast checks the calendar and the clock. Spark repeats this expression wherever a
    # later step names the column, so it has to be short.
    shaped = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}")
    return F.when(shaped, F.concat(F.substring(c, 1, 16), F.lit(":00Z")).try_cast("timestamp"))


def utc_date(timestamp: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(timestamp)) / 86400).cast("int"))


def usable_attendance(text: Column | str) -> Column:
    """Attendance as a 64-bit integer when it is ``+``/digits within 32-bit range, else null."""
    c = _col(text)
    return F.when(c.rlike(r"^\+?[0-9]+\z"), c.try_cast("int")).cast("long")


def team_key_norm(team_id: Column | str) -> Column:
    """Loose form of a team id: spaces trimmed, one pair of enclosing quotes
    removed, trimmed again, lower-cased. Used only to suggest likely matches."""
    c = F.btrim(_col(team_id), F.lit(" "))
    unquoted = F.when(c.rlike(r'(?s)^".*"\z') & (F.length(c) >= 2),
                      F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)
    return F.lower(F.btrim(unquoted, F.lit(" ")))


def league_norm(league: Column | str) -> Column:
    """League name with surrounding spaces removed and lower-cased."""
    return F.lower(F.btrim(_col(league), F.lit(" ")))


def packed_id(text: Column | str) -> Column:
    """An id as binary that any text can be restored from with :func:`unpacked_id`.

    Lower-case UUIDs take 17 bytes instead of 36, which saves much of what a shuffle moves.
    Packed ids are equal exactly when the texts are, but don't sort like them.
    """
    c = _col(text)
    is_uuid = c.rlike(r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    return (F.when(is_uuid, F.concat(F.expr("X'01'"), F.unhex(F.translate(c, "-", ""))))
            .otherwise(F.concat(F.expr("X'00'"), c.cast("binary"))))


def unpacked_id(packed: Column | str) -> Column:
    """The text of a packed id."""
    c = _col(packed)
    rest = F.substring(c, 2, 2**31 - 1)
    digits = F.lower(F.hex(rest))
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.substring(c, 1, 1) == F.expr("X'01'"), F.concat_ws("-", *parts)).otherwise(rest.cast("string"))
