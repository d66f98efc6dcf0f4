"""Incremental and streaming jobs: equal to the batch results, idempotent and
restart-safe. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchday.operators.team_season import team_season_stats
from matchday.operators.validation import clean_matches
from matchday.sources.versioned import VersionedTable
from matchday.streaming import landing_ingest, match_stream

COLUMNS = ["match_id", "home_team_id", "away_team_id", "home_score", "away_score", "date",
           "attendance", "src_file", "line_no", "loaded_at"]

UTC = dt.timezone.utc

# Made-up landed rows over four load days, with a re-sent row, a corrected
# score, a late row for an older season, a malformed row and a null id.
ROWS = [
    ("m1", "A", "B", "2", "1", "2018-03-01T15:00", "10", "f1", 2, dt.datetime(2018, 3, 2, 2, tzinfo=UTC)),
    ("m2", "B", "C", "0", "0", "2018-03-02T15:00", "n/a", "f1", 3, dt.datetime(2018, 3, 2, 2, tzinfo=UTC)),
    ("m3", "C", "A", "x", "1", "2018-03-03T15:00", "5", "f2", 2, dt.datetime(2018, 3, 4, 2, tzinfo=UTC)),
    ("m1", "A", "B", "2", "1", "2018-03-01T15:00", "10", "f3", 2, dt.datetime(2018, 3, 9, 2, tzinfo=UTC)),
    ("m2", "B", "C", "3", "0", "2018-03-02T15:00", "n/a", "f3", 3, dt.datetime(2018, 3, 9, 2, tzinfo=UTC)),
    ("m4", "A", "C", "1", "4", "2017-01-05T15:00", "7", "f3", 4, dt.datetime(2018, 3, 9, 2, tzinfo=UTC)),
    (None, None, "D", "1", "1", "2018-09-01T15:00", "", "f4", 2, dt.datetime(2018, 9, 3, 2, tzinfo=UTC)),
    ("m5", "D", "A", "2", "2", "2018-09-02T15:00", "3", "f4", 3, dt.datetime(2018, 9, 3, 2, tzinfo=UTC)),
]


def rows_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'line_no' else 'timestamp' if c == 'loaded_at' else 'string'}"
        for c in COLUMNS))


def _sorted(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _write_row_files(folder, rows):
    os.makedirs(folder, exist_ok=True)
    frame = pd.DataFrame(rows, columns=COLUMNS)
    for name, part in frame.groupby("src_file", sort=True):
        path = os.path.join(folder, f"{name}.parquet")
        table = pa.Table.from_pandas(part, preserve_index=False).cast(pa.schema(
            [pa.field(c, pa.int64() if c == "line_no" else pa.timestamp("us", tz="UTC")
                      if c == "loaded_at" else pa.string()) for c in COLUMNS]))
        pq.write_table(table, path)
        stamp = part["loaded_at"].max().timestamp()
        os.utime(path, (stamp, stamp))


def test_streaming_team_season_and_league_equal_batch_across_restarts(spark, workdir):
    src = f"{workdir}/rows"
    _write_row_files(src, ROWS[:3])
    teams = spark.createDataFrame([("A", "n", "c", "L1", "x"), ("B", "n", "c", "L1", "x"),
                                   ("C", "n", "c", "L2", "x"), ("D", "n", "c", "L2", "x")],
                                  "team_id string, name string, city string, league string, coach string")
    args = (f"{workdir}/ts", f"{workdir}/lg", f"{workdir}/ck")
    q = match_stream.start_league_summary_stream(
        spark, match_stream.match_row_stream(spark, src, 1), teams, *args, once=True)
    q.awaitTermination()
    _write_row_files(src, ROWS)
    q = match_stream.start_league_summary_stream(
        spark, match_stream.match_row_stream(spark, src, 1), teams, *args, once=True)
    q.awaitTermination()
    from matchday.operators import league
    rows = rows_df(spark)
    stats = team_season_stats(clean_matches(rows, keep=()))
    got = match_stream.read_team_season_table(spark, f"{workdir}/ts")
    assert _sorted(got, stats.columns) == _sorted(stats)
    want = league.league_summary(league.league_team_seasons(stats, teams))
    got_l = match_stream.read_league_table(spark, f"{workdir}/lg")
    assert _sorted(got_l, ["league", "total_matches", "teams_ranking"]) == \
        _sorted(want, ["league", "total_matches", "teams_ranking"])


def _files_below(folder):
    return sum(len(files) for _, _, files in os.walk(folder))


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_small_team_season_batches_write_few_files(spark, workdir, many_partitions):
    _write_row_files(f"{workdir}/rows", ROWS)
    rows = match_stream.match_row_stream(spark, f"{workdir}/rows", 1)
    match_stream.start_team_season_stream(spark, rows, f"{workdir}/out/table", f"{workdir}/out/ck",
                                          once=True).awaitTermination()
    assert _files_below(f"{workdir}/out") < 120


def test_small_load_day_batches_write_few_files(spark, workdir, many_partitions):
    _write_row_files(f"{workdir}/rows", ROWS)
    rows = match_stream.match_row_stream(spark, f"{workdir}/rows", 1)
    match_stream.start_load_day_counts(spark, rows, f"{workdir}/out/table", f"{workdir}/out/ck",
                                       f"{workdir}/out/closed", once=True).awaitTermination()
    assert _files_below(f"{workdir}/out") < 120


def test_a_file_that_arrives_in_two_batches_counts_once(spark, workdir):
    table = VersionedTable(spark, workdir)
    for batch_id, part in enumerate((ROWS[3:4], ROWS[4:7], ROWS[7:])):
        match_stream.merge_load_days(table, rows_df(spark, part), batch_id)
    want = [(dt.date(2018, 3, 9), 1, 3, 3), (dt.date(2018, 9, 3), 1, 2, 2)]
    assert _sorted(match_stream.load_day_view(table.read())) == want


def test_load_day_counts_stream_equals_batch(spark, workdir):
    src = f"{workdir}/rows"
    _write_row_files(src, ROWS)
    q = match_stream.start_load_day_counts(spark, match_stream.match_row_stream(spark, src, 1),
                                           f"{workdir}/days", f"{workdir}/ck", f"{workdir}/closed", once=True)
    q.awaitTermination()
    got = _sorted(match_stream.read_load_day_counts(spark, f"{workdir}/days"))
    want = [(dt.date(2018, 3, 2), 1, 2, 2), (dt.date(2018, 3, 4), 1, 1, 0),
            (dt.date(2018, 3, 9), 1, 3, 3), (dt.date(2018, 9, 3), 1, 2, 2)]
    assert got == want
    # Every day but the still-open last one was emitted once, with final counts.
    closed = _sorted(match_stream.read_closed_load_days(spark, f"{workdir}/closed"))
    assert closed == want[:-1]


def test_weekly_goals_drop_rows_behind_the_watermark(spark, workdir):
    src = f"{workdir}/rows"
    on_time = [("w1", "A", "B", "1", "2", "2018-03-05T15:00", "1", "g1", 2,
                dt.datetime(2018, 3, 6, tzinfo=UTC)),
               ("w2", "A", "B", "3", "0", "2018-04-02T15:00", "1", "g2", 2,
                dt.datetime(2018, 4, 3, tzinfo=UTC))]
    late = [("w3", "A", "B", "5", "5", "2018-03-06T15:00", "1", "g3", 2,
             dt.datetime(2018, 4, 10, tzinfo=UTC))]
    closing = [("w4", "A", "B", "0", "0", "2018-06-04T15:00", "1", "g4", 2,
                dt.datetime(2018, 6, 5, tzinfo=UTC))]
    teams = spark.createDataFrame([("A", "n", "c", "L", "x"), ("B", "n", "c", "L", "x")],
                                  "team_id string, name string, city string, league string, coach string")
    for batch in (on_time, late, closing):
        _write_row_files(src, batch)
        q = match_stream.start_weekly_goals(spark, match_stream.match_row_stream(spark, src, 1), teams,
                                            f"{workdir}/weeks", f"{workdir}/ck", lateness="7 days", once=True)
        q.awaitTermination()
    got = {(r["week_start"].date(), r["league"]): (r["sides"], r["goals"])
           for r in spark.read.parquet(f"{workdir}/weeks").collect()}
    assert got == {(dt.date(2018, 3, 5), "L"): (2, 3), (dt.date(2018, 4, 2), "L"): (2, 3)}
    # The same files in one, two or four triggers give the same weeks.
    for files in (1, 2, 4):
        q = match_stream.start_weekly_goals(spark, match_stream.match_row_stream(spark, src, files), teams,
                                            f"{workdir}/weeks{files}", f"{workdir}/ck{files}", lateness="7 days", once=True)
        q.awaitTermination()
        again = spark.read.parquet(f"{workdir}/weeks{files}").collect()
        assert {(r["week_start"].date(), r["league"]): (r["sides"], r["goals"]) for r in again} == got


def test_landing_ingest_takes_each_file_once(spark, workdir):
    land = f"{workdir}/landing"
    os.makedirs(f"{land}/day1")
    header = "match_id,home_team_id,away_team_id,home_score,away_score,date,attendance\n"
    with open(f"{land}/day1/a.csv", "w") as out:
        out.write(header + "m1,A,B,1,0,2018-03-01T10:00,5\nm2,A,B,x,0,2018-03-01T10:00,5\n")
    store, ck = f"{workdir}/store", f"{workdir}/ck"
    landing_ingest.ingest_landing_files(spark, land, store, ck)
    os.makedirs(f"{land}/day2")
    with open(f"{land}/day2/b.csv", "w") as out:
        out.write(header + "m3,C,D,2,2,2018-09-01T10:00,\n\nm4,C,D,2\n")
    landing_ingest.ingest_landing_files(spark, land, store, ck)
    landing_ingest.ingest_landing_files(spark, land, store, ck)
    matches = _sorted(landing_ingest.read_ingested_matches(spark, store), ["src_file", "match_id", "season"])
    assert matches == [("day1/a.csv", "m1", 2018), ("day2/b.csv", "m3", 2019)]
    quarantine = _sorted(landing_ingest.read_quarantine(spark, store), ["src_file", "match_id", "reason"])
    assert quarantine == [("day1/a.csv", "m2", "home_score"), ("day2/b.csv", "m4", "away_score")]
