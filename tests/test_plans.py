"""Plan shape of the main jobs and the command line."""

from __future__ import annotations

import os

from matchday.plans import jobs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_league_summary_scans_matches_once_without_python(spark, tables):
    df = reports.league_summary(spark, tables["sf0.01"])
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [match_id") == 1
    executed = _plan(df)
    assert "EvalPython" not in executed and "ArrowEvalPython" not in executed
    assert "Window" not in executed


def test_ranking_window_is_partitioned_by_league(spark, tables):
    df = reports.team_season_ranking(spark, tables["sf0.01"])
    executed = _plan(df)
    assert "Window [" in executed
    assert "hashpartitioning(league" in executed


def test_scans_read_only_needed_columns(spark, tables):
    df = reports.team_season_stats(spark, tables["sf0.01"])
    executed = _plan(df)
    assert "src_file" not in executed and "attendance" not in executed and "loaded_at" not in executed


def test_command_line_runs_reports_and_the_whole_job(spark, tables, workdir, capsys):
    from matchday.plans.cli import main
    assert main(["table", "season_totals", tables["sf0.001"], f"{workdir}/totals"]) == 0
    want = reports.season_totals(spark, tables["sf0.001"]).collect()
    assert sorted(spark.read.parquet(f"{workdir}/totals").collect()) == sorted(want)
    # A made-up landing of one match between two teams of a league.
    for name, text in (("datasource1/m.csv", "header\nm1,A,B,2,1,2018-03-01,9\nm2,A,C,1,1,2018-09-01,9\n"),
                       ("datasource4/t.csv", "team_id,name,city,league,coach\nA,a,c,L,x\nB,b,c,L,y\n")):
        os.makedirs(os.path.dirname(f"{workdir}/in/{name}"))
        with open(f"{workdir}/in/{name}", "w") as out:
            out.write(text)
    folders = [f"{workdir}/ts", f"{workdir}/league"]
    assert main(["report", f"{workdir}/in", *folders, "--rank-teams"]) == 0
    row, = jobs.read_league_result(spark, folders[1]).collect()
    assert (row["league"], row["total_matches"], [tuple(e) for e in row["teams_ranking"]]) == ("L", 1, [("A", 1), ("B", 2)])
    assert main(["preview", folders[1], f"{workdir}/merged"]) == 0
    assert "|L     |1" in capsys.readouterr().out
