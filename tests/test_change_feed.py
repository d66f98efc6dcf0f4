"""The feed of match changes; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from matchday.streaming import change_feed, match_stream

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = match_stream.MATCH_ROW_SCHEMA


def _row(file, line, match_id, home="1", away="0", team="A", attendance=None):
    return (match_id, team, "B", home, away, "2019-12-31T15:00", attendance, f"f{file:03}", line, T0 + dt.timedelta(hours=file))


def _land(spark, folder, rows):
    """One Parquet file per landed file, its time set to the load time."""
    for name in sorted({r[7] for r in rows}):
        own = [r for r in rows if r[7] == name]
        spark.createDataFrame(own, SCHEMA).coalesce(1).write.parquet(f"{folder}/staged/{name}")
        part = next(f for f in os.listdir(f"{folder}/staged/{name}") if f.startswith("part-"))
        os.makedirs(f"{folder}/rows", exist_ok=True)
        os.link(f"{folder}/staged/{name}/{part}", f"{folder}/rows/{name}.parquet")
        os.utime(f"{folder}/rows/{name}.parquet", (own[0][9].timestamp(),) * 2)
    return f"{folder}/rows"


def _run(spark, folder, feed, files):
    stream = match_stream.match_row_stream(spark, folder, files)
    change_feed.start_match_change_feed(spark, stream, feed, f"{feed}/checkpoint", once=True).awaitTermination()
    return sorted(map(repr, change_feed.read_match_change_feed(spark, feed).collect()))


def test_events_of_one_match_in_order(spark):
    rows = [_row(1, 2, "m"), _row(1, 3, "m", "2"), _row(1, 4, "m", "2"), _row(1, 5, "m"), _row(2, 2, "m"),
            _row(3, 2, "m", None, team=None), _row(3, 3, "m", None, team=None), _row(4, 2, "m", "", attendance="9"),
            _row(1, 6, None), _row(1, 7, "match_id", "home_score"), _row(5, 2, "M")]
    got = change_feed.feed_rows(change_feed.match_changes(spark.createDataFrame(rows, SCHEMA)))
    assert [tuple(r)[:2] + tuple(r)[3:] for r in got.orderBy("match_id", "version").collect()] == [
        ("f005", 2, "M", 1, [], None, None, "1", "0"),
        ("f001", 2, "m", 1, [], None, None, "1", "0"),
        ("f001", 3, "m", 2, ["home_score"], "1", "0", "2", "0"),
        ("f001", 5, "m", 3, ["home_score"], "2", "0", "1", "0"),
        ("f003", 2, "m", 4, ["home_team_id", "home_score"], "1", "0", None, "0"),
        ("f004", 2, "m", 5, ["home_team_id", "home_score", "attendance"], None, "0", "", "0")]


def test_batches_and_restarts_give_the_same_events_once(spark, workdir):
    rnd = random.Random(1)
    rows = [_row(f, i + 2, f"m{rnd.randrange(9)}", str(rnd.randrange(2)), attendance=rnd.choice((None, "", "5")))
            for f in range(20) for i in range(4)]
    folder = _land(spark, workdir, rows[:44])
    expected = sorted(map(repr, change_feed.feed_rows(
        change_feed.match_changes(spark.createDataFrame(rows, SCHEMA))).collect()))
    _run(spark, folder, f"{workdir}/one", 1)
    _run(spark, folder, f"{workdir}/many", 5)
    _land(spark, workdir, rows[44:])
    assert _run(spark, folder, f"{workdir}/one", 1) == expected  # more than 16 commits
    assert _run(spark, folder, f"{workdir}/many", 5) == expected
    assert _run(spark, folder, f"{workdir}/many", 5) == expected
    # A stop after the events were written, but before the batch counts as done, repeats the batch.
    commits = f"{workdir}/many/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.makedirs(f"{workdir}/again/checkpoint")
    for name in os.listdir(f"{workdir}/many/checkpoint"):
        os.symlink(f"{workdir}/many/checkpoint/{name}", f"{workdir}/again/checkpoint/{name}") if name != "commits" else None
    os.makedirs(f"{workdir}/again/checkpoint/commits")
    for n in range(last):
        os.link(f"{commits}/{n}", f"{workdir}/again/checkpoint/commits/{n}")
    for part in ("events", "last"):
        os.symlink(f"{workdir}/many/{part}", f"{workdir}/again/{part}")
    assert _run(spark, folder, f"{workdir}/again", 5) == expected


def test_nothing_landed(spark, workdir):
    assert change_feed.read_match_change_feed(spark, f"{workdir}/feed").count() == 0
    assert change_feed.match_changes(spark.createDataFrame([], SCHEMA)).count() == 0
