"""Publish the league report, and tell what changed since the one before.

Reports are stored as numbered versions. A run first stores the changes from the last
report to the new one under the next number, and then the new report itself, which makes
the number count. If a run stops in between, the last report is still in place and the
next run writes the same number again, so neither the report nor its changes get lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.versioned import VersionedTable


def ranked_teams(summary: DataFrame) -> DataFrame:
    """One row per league and team of a report that ranks each team once."""
    return (summary.select("league", "total_matches", F.explode("teams_ranking").alias("t"))
            .select("league", "t.team_id", F.col("t.rank_in_league").alias("rank"), "total_matches"))


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Teams that ``new`` ranks and ``old`` ranked differently or not at all.

    ``(league, team_id, old_rank, new_rank, rank_change, old_total_matches,
    new_total_matches)``; ``rank_change`` is positive for a climb. What the old report
    doesn't have is null.
    """
    before = ranked_teams(old).select("league", "team_id", F.col("rank").alias("old_rank"))
    totals = old.select("league", F.col("total_matches").alias("old_total_matches"))
    return (ranked_teams(new).join(before, ["league", "team_id"], "left").join(totals, "league", "left")
            .where(~F.col("rank").eqNullSafe(F.col("old_rank")))
            .select("league", "team_id", "old_rank", F.col("rank").alias("new_rank"),
                    (F.col("old_rank") - F.col("rank")).alias("rank_change"),
                    "old_total_matches", F.col("total_matches").alias("new_total_matches")))


class PublishedReport:
    """The league reports stored below a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._reports = VersionedTable(spark, f"{folder.rstrip('/')}/report")
        self._changes = VersionedTable(spark, f"{folder.rstrip('/')}/changes")

    def read(self) -> DataFrame | None:
        """The current report; ``None`` before the first."""
        return self._reports.read()

    def changes(self) -> DataFrame | None:
        """What the current report changed against the one before it."""
        version = self._reports.latest()
        return None if version is None else self._changes.read(version)

    def publish(self, summary: DataFrame) -> None:
        """Replace the report by ``summary``; all teams of a first report are new."""
        new = stored(summary, "league-report")
        last = self._reports.latest()
        version = 0 if last is None else last + 1
        self._changes.write(report_changes(new.limit(0) if last is None else self._reports.read(last), new), version)
        self._reports.write(new, version)


def report_changes_sql(old: str, new: str) -> str:
    """Reference SQL (DuckDB) for the changes between two league reports."""
    ranked = "SELECT league, total_matches, unnest(teams_ranking) AS t FROM ({}) r"
    return f"""
WITH n AS ({ranked.format(new)}), o AS ({ranked.format(old)}), l AS ({old})
SELECT n.league, n.t.team_id AS team_id, o.t.rank_in_league AS old_rank, n.t.rank_in_league AS new_rank,
       o.t.rank_in_league - n.t.rank_in_league AS rank_change,
       l.total_matches AS old_total_matches, n.total_matches AS new_total_matches
FROM n LEFT JOIN o ON n.league = o.league AND n.t.team_id = o.t.team_id LEFT JOIN l ON n.league = l.league
WHERE n.t.rank_in_league IS DISTINCT FROM o.t.rank_in_league
"""
