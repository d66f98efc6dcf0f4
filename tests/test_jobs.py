"""The file jobs on a small hand-checkable input and on edge-case lines."""

from __future__ import annotations

import json
import os

import pytest

from matchday.plans import jobs
from matchday.sources.files import MissingInputError, read_match_files, read_team_files
from matchday.operators.validation import clean_matches

# A small hand-checkable landing, made up for the test: two match files and
# one team file.
PART_0 = """match_id,home_team_id,away_team_id,home_score,away_score,date,attendance
m1,A,B,2,1,2018-07-31T23:59,100
m2,B,A,0,3,2018-08-01T00:00,200
m3,A,C,1,1,2018-12-31T20:00,300
"""

PART_1 = """match_id,home_team_id,away_team_id,home_score,away_score,date,attendance
m4,C,A,2,0,2019-01-01T12:00,400
m5,C,D,4,2,2019-03-10T15:00,500
m6,B,X,1,0,2019-08-15T18:00,600
"""

TEAMS = """team_id,name,city,league,coach
A,"Alpha, FC",Leeds,North,"Ann \\"Ace\\" Lee"
B,Beta,York,North,Bo Kim
C,Gamma,Nice,South,Cy Roe
D,Delta,Pisa,South,Di Fox
E,Idle,Bonn,West,Ed Poe
"""

EXPECTED_TSV = {
    "A\t2018\t1\t2.0", "A\t2019\t3\t1.3333334", "B\t2018\t1\t1.0", "B\t2019\t1\t0.0",
    "B\t2020\t1\t1.0", "C\t2019\t3\t2.3333333", "D\t2019\t1\t2.0", "X\t2020\t1\t0.0",
}


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


@pytest.fixture()
def job_input(workdir):
    root = f"{workdir}/input"
    _write(f"{root}/datasource1/part-0.csv", PART_0)
    _write(f"{root}/datasource1/part-1.csv", PART_1)
    _write(f"{root}/datasource4/teams.csv", TEAMS)
    return root


def _tsv_lines(folder: str) -> list[list[str]]:
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [open(os.path.join(folder, f), encoding="utf-8").read().splitlines() for f in files]


def test_whole_job_on_hand_checkable_case(spark, job_input, workdir):
    out = jobs.league_report_job(spark, job_input, f"{workdir}/ts", f"{workdir}/league")
    per_file = _tsv_lines(f"{workdir}/ts")
    assert {line for lines in per_file for line in lines} == EXPECTED_TSV
    assert sum(len(lines) for lines in per_file) == len(EXPECTED_TSV)
    for lines in per_file:
        keys = [(line.split("\t")[0], int(line.split("\t")[1])) for line in lines]
        assert keys == sorted(keys)
    rows = {r["league"]: r for r in jobs.read_league_result(spark, out).collect()}
    assert set(rows) == {"North", "South"}
    north, south = rows["North"], rows["South"]
    assert north["total_matches"] == 3
    assert abs(north["avg_goals_per_match"] - 2.2857143428571427) < 1e-12
    assert [(e["team_id"], e["rank_in_league"]) for e in north["teams_ranking"]] == [
        ("A", 1), ("A", 2), ("B", 3), ("B", 4), ("B", 5)]
    assert south["total_matches"] == 2
    assert abs(south["avg_goals_per_match"] - 4.49999995) < 1e-12
    assert [(e["team_id"], e["rank_in_league"]) for e in south["teams_ranking"]] == [("C", 1), ("D", 2)]


def test_json_lines_keep_field_order_and_nulls(spark, workdir):
    _write(f"{workdir}/ts/part-0", "A\t2019\t0\t0.0\nB\t2019\t0\t\\N\n")
    _write(f"{workdir}/teams/t.csv", "team_id,name,city,league,coach\nA,a,c,Zero,x\nB,b,c,Zero,y\n")
    out = jobs.league_json_job(spark, f"{workdir}/ts", f"{workdir}/teams", f"{workdir}/league")
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.startswith("part-"))
    line = [ln for ln in text.splitlines() if ln][0]
    assert line.startswith('{"league":"Zero","total_matches":0,"avg_goals_per_match":null,"teams_ranking":[')
    assert list(json.loads(line)["teams_ranking"][0]) == ["team_id", "rank_in_league"]


def test_missing_or_empty_input_fails_before_replacing_output(spark, job_input, workdir):
    jobs.league_report_job(spark, job_input, f"{workdir}/ts", f"{workdir}/league")
    before = sorted(os.listdir(f"{workdir}/league"))
    os.makedirs(f"{workdir}/empty/datasource1")
    os.makedirs(f"{workdir}/empty/datasource4")
    with pytest.raises(MissingInputError):
        jobs.league_report_job(spark, f"{workdir}/empty", f"{workdir}/ts", f"{workdir}/league")
    with pytest.raises(MissingInputError):
        jobs.league_report_job(spark, f"{workdir}/absent", f"{workdir}/ts", f"{workdir}/league")
    assert sorted(os.listdir(f"{workdir}/league")) == before


def test_second_run_replaces_the_first(spark, job_input, workdir):
    jobs.league_report_job(spark, job_input, f"{workdir}/ts", f"{workdir}/league")
    _write(f"{job_input}/datasource1/part-1.csv", PART_1.splitlines()[0] + "\n")
    jobs.league_report_job(spark, job_input, f"{workdir}/ts", f"{workdir}/league")
    rows = {r["league"]: r["total_matches"] for r in jobs.read_league_result(spark, f"{workdir}/league").collect()}
    assert rows == {"North": 2, "South": 0}


# Edge-case lines of a match file, each after the header. Ids and values are
# made up for the test.
EDGE_LINES = [
    ("d1,A,B,x,1,2018-03-19T16:15,1", None),
    ("d2,A,B, 3,1,2018-03-19T16:15,1", None),
    ("d3,A,B,1,1,2018/03/19,1", None),
    ("d4,A,B,1,1,,1", None),
    ("d5,A,B,1,1,2018-13-45,1", 2019),
    ("d6,A,B,1,1,2018-03-19T16:15,n/a", 2018),
    ("d7,A,B,1,1,2018-03-19T16:15", 2018),
    ("d8,A,B,1,1,2018-03-19T16:15,1,extra", 2018),
    ("d9,A,B,-1,+2,2018-03-19T16:15,1", 2018),
    ("d10,,B,1,1,2018-03-19T16:15,1", 2018),
    ('d11,"A",B,1,1,2018-03-19T16:15,1', 2018),
    ('d12,A,B,"1",1,2018-03-19T16:15,1', None),
    ("d13,A,B,1", None),
    ("d14,A,B,1,1,,", None),
    ("d15,A,A,1,2,2018-03-19T16:15,1", 2018),
    ("match_id,home_team_id,away_team_id,home_score,away_score,date,attendance", None),
]


def test_edge_case_lines(spark, workdir):
    body = "\n".join(line for line, _ in EDGE_LINES)
    _write(f"{workdir}/m/f.csv", "match_id,home_team_id,away_team_id,home_score,away_score,date,attendance\n"
           + body + "\n\n")
    records = read_match_files(spark, f"{workdir}/m")
    assert records.count() == len(EDGE_LINES)
    got = {r["match_id"]: r for r in clean_matches(records, keep=("src_file",)).collect()}
    expected = {line.split(",")[0]: season for line, season in EDGE_LINES if season is not None}
    assert {k: r["season"] for k, r in got.items()} == expected
    assert got["d9"]["home_score"] == -1 and got["d9"]["away_score"] == 2
    assert got["d10"]["home_team_id"] == ""
    assert got["d11"]["home_team_id"] == '"A"'
    assert got["d8"]["attendance"] == "1"
    assert {r["src_file"] for r in got.values()} == {"f.csv"}


def test_headerless_file_loses_its_first_row_and_crlf_is_a_line_break(spark, workdir):
    _write(f"{workdir}/m/a.csv", "m1,A,B,1,0,2018-03-01T10:00,1\r\nm2,A,B,1,0,2018-03-01T10:00,1\r\n")
    rows = read_match_files(spark, f"{workdir}/m").collect()
    assert [(r["match_id"], r["attendance"]) for r in rows] == [("m2", "1")]


def test_exactly_the_first_line_is_skipped(spark, workdir):
    """Made-up files: a blank first line, a line of spaces, and one read in many splits."""
    from matchday.streaming.landing_ingest import landed_match_stream
    _write(f"{workdir}/m/blank.csv", "\nm1,A,B,1,0,2018-03-01,1\n\n   \nm2,A,B,1,0,2018-03-01,1\r\r\n")
    _write(f"{workdir}/m/long.csv", "".join(f"r{i},A,B,1,0,2018-03-01,1\n" for i in range(20_000)))
    _write(f"{workdir}/m/one.csv", "only,A\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        query = (landed_match_stream(spark, f"{workdir}/m").writeStream.trigger(availableNow=True)
                 .format("parquet").option("checkpointLocation", f"{workdir}/ck").start(f"{workdir}/out"))
        query.awaitTermination()
        for records in (read_match_files(spark, f"{workdir}/m"), spark.read.parquet(f"{workdir}/out")):
            found = records.collect()
            assert {r["match_id"] for r in found if r["src_file"] == "long.csv"} == {f"r{i}" for i in range(1, 20_000)}
            assert sorted((r["match_id"], r["attendance"]) for r in found if r["src_file"] == "blank.csv") == [
                ("   ", None), ("m1", "1"), ("m2", "1\r")] and len(found) == 20_002
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_league_files_with_doubled_quotes_and_ranked_teams(spark, job_input, workdir):
    _write(f"{job_input}/datasource4/teams.csv",
           'team_id,name,city,league,coach\nA,"The ""A"", FC",Leeds,North,Ann\nB,Beta,York,North,Bo\n')
    out = jobs.league_report_job(spark, job_input, f"{workdir}/ts", f"{workdir}/league",
                                 team_escape='"', rank_teams=True)
    rows = jobs.read_league_result(spark, out).collect()
    assert [(r["league"], [tuple(e) for e in r["teams_ranking"]]) for r in rows] == [("North", [("A", 1), ("B", 2)])]


def test_team_file_quotes_escapes_and_empty_values(spark, workdir):
    # Made-up team rows exercising quotes, escapes and empty fields.
    _write(f"{workdir}/t/teams.csv",
           'team_id,name,city,league,coach\n'
           '"T1","Be \\"T\\", FC","C\\\\D","",\n'
           ' T2 ,Plain,,West,"O\'Neil"\n')
    rows = {r["team_id"]: r for r in read_team_files(spark, f"{workdir}/t").collect()}
    assert rows["T1"]["name"] == 'Be "T", FC'
    assert rows["T1"]["city"] == "C\\D"
    assert rows["T1"]["league"] == ""
    assert rows["T1"]["coach"] is None
    assert rows[" T2 "]["city"] is None
    assert rows[" T2 "]["coach"] == "O'Neil"


def test_team_file_with_doubled_quotes_needs_quote_escape(spark, workdir):
    _write(f"{workdir}/t/teams.csv", 'team_id,name,city,league,coach\nT1,"Be ""T"", FC",C,L,K\n')
    row = read_team_files(spark, f"{workdir}/t", escape='"').collect()[0]
    assert row["name"] == 'Be "T", FC' and row["league"] == "L"


def test_padded_ids_survive_the_tsv_and_sort_binary(spark, workdir):
    _write(f"{workdir}/m/f.csv", "h\n"
           "1, A ,T10,1,0,2018-03-01T10:00,1\n"
           "2,T2,T10,2,0,2018-03-01T10:00,1\n")
    folder = jobs.team_season_tsv_job(spark, f"{workdir}/m", f"{workdir}/ts")
    lines = sorted(r["line"] for r in jobs.read_team_season_lines(spark, folder).collect())
    assert lines == [" A \t2018\t1\t1.0", "T10\t2018\t2\t0.0", "T2\t2018\t1\t2.0"]
    for per_file in _tsv_lines(folder):
        assert per_file == sorted(per_file)


def test_result_tables_are_recreated_and_keep_files(spark, job_input, workdir):
    out = jobs.league_report_job(spark, job_input, f"{workdir}/ts", f"{workdir}/league")
    counts = {r["table_name"]: r["row_count"]
              for r in jobs.result_tables(spark, job_input, f"{workdir}/ts", out).collect()}
    assert counts == {"mr_output_external": 8, "teams_csv_external": 5, "final_league_summary_json": 2}
    again = {r["table_name"]: r["row_count"]
             for r in jobs.result_tables(spark, job_input, f"{workdir}/ts", out).collect()}
    assert again == counts
    spark.sql("DROP TABLE final_league_summary_json")
    assert any(f.startswith("part-") for f in os.listdir(out))


def test_merged_preview_writes_one_file(spark, job_input, workdir):
    from matchday.operators import league as lg
    stats = jobs.team_season_from_files(spark, f"{job_input}/datasource1")
    summary = lg.league_summary(lg.league_team_seasons(stats, read_team_files(spark, f"{job_input}/datasource4")))
    rows = jobs.merged_result_preview(spark, summary, f"{workdir}/merged").collect()
    assert [r["league"] for r in rows] == ["North", "South"]
    parts = [f for f in os.listdir(f"{workdir}/merged") if f.startswith("part-")]
    assert len(parts) == 1


def test_task_text_options_on_hand_checkable_case(spark, job_input, workdir):
    from matchday.operators import league as lg
    stats_end = jobs.team_season_from_files(spark, f"{job_input}/datasource1")
    stats_start = jobs.team_season_from_files(spark, f"{job_input}/datasource1", season_label="start")
    end = {(r["team_id"], r["season"]): (r["matches_played"], r["avg_goals_per_match"]) for r in stats_end.collect()}
    start = {(r["team_id"], r["season"] + 1): (r["matches_played"], r["avg_goals_per_match"])
             for r in stats_start.collect()}
    assert start == end
    teams = read_team_files(spark, f"{job_input}/datasource4")
    by_team = {r["league"]: r for r in lg.league_summary_team_rank(lg.league_team_seasons(stats_end, teams)).collect()}
    assert [(e["team_id"], e["rank_in_league"]) for e in by_team["North"]["teams_ranking"]] == [("A", 1), ("B", 2)]
    assert [(e["team_id"], e["rank_in_league"]) for e in by_team["South"]["teams_ranking"]] == [("C", 1), ("D", 2)]
    assert by_team["North"]["total_matches"] == 3
    assert abs(by_team["South"]["avg_goals_per_match"] - 4.49999995) < 1e-12
    start_summary = {r["league"]: r for r in lg.league_summary(lg.league_team_seasons(stats_start, teams)).collect()}
    assert [(e["team_id"], e["rank_in_league"]) for e in start_summary["North"]["teams_ranking"]] == [
        ("A", 1), ("A", 2), ("B", 3), ("B", 4), ("B", 5)]


def test_league_summary_does_not_depend_on_partitioning(spark, tables):
    from matchday.operators import league as lg
    from matchday.operators.team_season import team_season_stats
    from matchday.sources.tables import match_rows, team_rows
    raw = match_rows(spark, tables["odd"])
    teams = team_rows(spark, tables["odd"])

    def summary(rows):
        stats = team_season_stats(clean_matches(rows, keep=()))
        return sorted((r["league"], r["total_matches"], round(r["avg_goals_per_match"] or 0, 9),
                       tuple((e["team_id"], e["rank_in_league"]) for e in r["teams_ranking"]))
                      for r in lg.league_summary(lg.league_team_seasons(stats, teams)).collect())

    base = summary(raw)
    assert summary(raw.repartition(13)) == base
    assert summary(raw.repartition(3, "home_team_id").sortWithinPartitions("date")) == base


def test_match_lines_are_split_before_rows_are_filtered(spark, job_input):
    accepted = clean_matches(read_match_files(spark, f"{job_input}/datasource1"), keep=())
    assert accepted.count() == 6
    above, _, below = accepted._jdf.queryExecution().executedPlan().toString().partition("MapInArrow")
    assert "split(" in below and "split(" not in above
