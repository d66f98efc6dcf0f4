"""Command-line entry point for spark-submit.

    spark-submit -m matchday.plans.cli workflow INPUT TEAM_SEASON_OUT LEAGUE_OUT
    spark-submit -m matchday.plans.cli report INPUT TEAM_SEASON_OUT LEAGUE_OUT
    spark-submit -m matchday.plans.cli stage1 MATCH_FOLDER TEAM_SEASON_OUT
    spark-submit -m matchday.plans.cli stage2 TEAM_SEASON_FOLDER TEAM_FOLDER LEAGUE_OUT
    spark-submit -m matchday.plans.cli ingest LANDING_FOLDER STORE CHECKPOINT
    spark-submit -m matchday.plans.cli table REPORT_NAME TABLES_FOLDER OUT
    spark-submit -m matchday.plans.cli preview LEAGUE_OUT MERGED_OUT
    spark-submit -m matchday.plans.cli register INPUT TEAM_SEASON_OUT LEAGUE_OUT

``report`` runs both stages over ``INPUT/datasource1`` (match files) and
``INPUT/datasource4`` (team files). ``--season-label start`` names seasons
by the year they start, ``--rank-teams`` ranks each team once per league, and
``--team-escape '"'`` reads team files in which a backslash is plain text. ``workflow``
does the same, then makes the SQL tables, merges the league result into the one file of
``LEAGUE_OUT_merged`` and prints its first rows. ``ingest`` takes up newly landed match files once
and stops. ``table`` runs one report of :mod:`matchday.plans.reports` over
the stored landing tables and writes it as Parquet, replacing ``OUT``.
``preview`` merges a league result into one file and prints its first rows;
``register`` makes SQL tables of the job's folders and prints their row counts.
"""

from __future__ import annotations

import argparse
import sys

from ..session import build_session
from ..streaming.landing_ingest import ingest_landing_files
from . import jobs, reports


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchday")
    parser.add_argument("job", choices=["workflow", "report", "stage1", "stage2", "ingest", "table", "preview", "register"])
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--season-label", choices=["end", "start"], default="end")
    parser.add_argument("--team-escape")
    parser.add_argument("--rank-teams", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(f"matchday-{args.job}")
    need = {"workflow": 3, "report": 3, "stage1": 2, "stage2": 3, "ingest": 3, "table": 3, "preview": 2, "register": 3}[args.job]
    if len(args.paths) != need:
        parser.error(f"{args.job} takes {need} folders")
    p = args.paths
    if args.job == "workflow":
        jobs.league_workflow(spark, p[0], p[1], p[2], season_label=args.season_label, team_escape=args.team_escape,
                             rank_teams=args.rank_teams).show(truncate=False)
    elif args.job == "report":
        jobs.league_report_job(spark, p[0], p[1], p[2], args.season_label, args.team_escape, args.rank_teams)
    elif args.job == "stage1":
        jobs.team_season_tsv_job(spark, p[0], p[1], args.season_label)
    elif args.job == "stage2":
        jobs.league_json_job(spark, p[0], p[1], p[2], args.team_escape, args.rank_teams)
    elif args.job == "preview":
        jobs.merged_result_preview(spark, jobs.read_league_result(spark, p[0]), p[1]).show(truncate=False)
    elif args.job == "register":
        jobs.result_tables(spark, p[0], p[1], p[2]).show(truncate=False)
    elif args.job == "table":
        report = getattr(reports, p[0], None)
        if report is None or p[0].startswith("_"):
            parser.error(f"no report named {p[0]}")
        report(spark, p[1]).write.mode("overwrite").parquet(p[2])
    else:
        ingest_landing_files(spark, p[0], p[1], p[2])
    return 0


if __name__ == "__main__":
    sys.exit(main())
