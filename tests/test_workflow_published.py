"""The whole workflow in one command, and published reports; all rows are made up."""

from __future__ import annotations

import os

import pytest

from matchday.plans import cli, jobs, published, reports
from matchday.schemas import LEAGUE_SUMMARY
from matchday.sources.catalog import TEAMS_TABLE
from matchday.sources.files import MissingInputError, read_team_files
from matchday.sources.tables import match_rows, team_rows

from .test_jobs import EXPECTED_TSV, job_input, _tsv_lines, _write

BOTH_FORMS = '''team_id,name,city,league,coach
A,"The ""Reds"", FC",Leeds,"No\\"rth\\", upper","Ann \\"Ace\\""
B,"""",,"","C:\\\\dir\\\\"
"C",plain,"a,b",South

D,"\\"""",x y, South,"""," , "\\"",more
'''


def test_team_file_with_both_forms_of_quotes(spark, workdir):
    _write(f"{workdir}/t/teams.csv", BOTH_FORMS)
    _write(f"{workdir}/t/sub/more.csv", "h\r\nE,,,\"\",\r\n")
    got = {r["team_id"]: tuple(r)[1:] for r in read_team_files(spark, f"{workdir}/t").collect()}
    assert got == {"A": ('The "Reds", FC', "Leeds", 'No"rth", upper', 'Ann "Ace"'), "B": ('"', None, "", "C:\\dir\\"),
                   "C": ("plain", "a,b", "South", None), "D": ('""', "x y", " South", '",'), "E": (None, None, "", None)}


def test_one_call_leaves_every_output(spark, job_input, workdir, capsys):
    out = [f"{workdir}/ts", f"{workdir}/league"]
    for _ in range(2):
        cli.main(["workflow", job_input, *out])
    assert "North" in capsys.readouterr().out
    assert {line for lines in _tsv_lines(out[0]) for line in lines} == EXPECTED_TSV
    assert len([f for f in os.listdir(f"{out[1]}_merged") if f.startswith("part-")]) == 1
    merged = jobs.read_league_result(spark, f"{out[1]}_merged")
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, jobs.read_league_result(spark, out[1]).collect()))
    assert merged.count() == 2
    coaches = {r["team_id"]: r["coach"] for r in spark.table(TEAMS_TABLE).collect()}
    assert coaches["A"] == 'Ann "Ace" Lee' and len(coaches) == 5


@pytest.mark.parametrize("missing", ["datasource1", "datasource4"])
def test_a_missing_input_replaces_no_output(spark, job_input, workdir, missing):
    out = [f"{workdir}/ts", f"{workdir}/league", f"{workdir}/merged"]
    jobs.league_workflow(spark, job_input, *out)
    before = {f: os.stat(f"{o}/{f}").st_mtime_ns for o in out for f in os.listdir(o)}
    os.rename(f"{job_input}/{missing}", f"{job_input}/elsewhere")
    with pytest.raises(MissingInputError):
        jobs.league_workflow(spark, job_input, *out)
    os.makedirs(f"{job_input}/{missing}")
    with pytest.raises(MissingInputError):
        jobs.league_workflow(spark, job_input, *out)
    assert before == {f: os.stat(f"{o}/{f}").st_mtime_ns for o in out for f in os.listdir(o)}


def _summary(spark, leagues):
    rows = [(name, total, 1.0, [(team, i + 1) for i, team in enumerate(teams)]) for name, total, teams in leagues]
    return spark.createDataFrame(rows, LEAGUE_SUMMARY)


def test_changes_are_stored_with_the_report_that_made_them(spark, workdir, monkeypatch):
    report = published.PublishedReport(spark, workdir)
    assert report.read() is None and report.changes() is None
    old = _summary(spark, [("N", 5, "ABC"), ("S", 2, "D")])
    new = _summary(spark, [("N", 7, "BAC"), ("S", 3, "DE"), ("n", 1, "A")])
    report.publish(old)
    assert report.changes().count() == 4
    expected = {("N", "A", 1, 2, -1, 5, 7), ("N", "B", 2, 1, 1, 5, 7), ("S", "E", None, 2, None, 2, 3), ("n", "A", None, 1, None, None, 1)}

    # A stop after the changes were stored leaves the last report and what it changed.
    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(report._reports, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            report.publish(new)
    assert report.changes().count() == 4 and report.read().count() == 2
    report.publish(new)
    assert {tuple(r) for r in report.changes().collect()} == expected and report.read().count() == 3
    report.publish(new)
    assert report.changes().count() == 0


def test_same_rows_change_nothing(spark, tables, workdir):
    report = published.PublishedReport(spark, workdir)
    rows, teams = match_rows(spark, tables["odd"]), team_rows(spark, tables["odd"])
    for _ in range(2):
        report.publish(reports.ranked_league_summary(rows, teams))
    assert report.changes().count() == 0
    assert report.read().count() == reports.league_summary(spark, tables["odd"]).count()
