"""Training rows and title races against reference SQL; the small matches are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from matchday.functions import packed_id, unpacked_id
from matchday.plans import reports
from tests.oracle import assert_same_rows

SCHEMA = ("match_id string, home_team_id string, away_team_id string, home_score int, away_score int, "
          "season int, kickoff timestamp")
START = dt.datetime(2015, 8, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_history_reports_equal_their_sql(spark, tables, name):
    assert assert_same_rows(reports.match_training_table(spark, tables[name]), tables[name], reports.MATCH_TRAINING_TABLE_SQL) > 0
    assert assert_same_rows(reports.title_race(spark, tables[name]), tables[name], reports.TITLE_RACE_SQL) > 0


def _some_matches(n):
    """One team is in most matches, gaps last for years, and many matches kick off together."""
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        home, away = rnd.sample("AAAAAABCDE", 2)
        kickoff = START + dt.timedelta(hours=12 * rnd.choice((rnd.randrange(60), rnd.randrange(5000))))
        rows.append((f"m{i:03}", home, away, rnd.randrange(4), rnd.randrange(3), kickoff.year, kickoff))
    return rows


def _shuffle_keys(df):
    """The keys of every shuffle in the plan."""
    return re.findall(r"Exchange hashpartitioning\((.*)", df._jdf.queryExecution().executedPlan().toString())


def test_tables_of_every_match_day_are_not_shuffled(spark, tables):
    keys = _shuffle_keys(reports.title_race(spark, tables["sf0.001"]))
    assert keys and not [k for k in keys if "day#" in k]


def test_training_rows_take_few_shuffles(spark, tables):
    assert len(_shuffle_keys(reports.match_training_table(spark, tables["sf0.001"]))) <= 12


def test_packed_ids_give_back_any_text(spark):
    uuid = "0f5cf38c-258f-49a1-888a-2b19355c2e7d"
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), f" {uuid}", "", "T1", "Köln", "\x01", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", packed_id("id").alias("p"))
    got = rows.select("id", "p", unpacked_id("p").alias("back")).collect()
    assert [r["back"] for r in got] == texts
    assert len({None if r["p"] is None else bytes(r["p"]) for r in got}) == len(texts) and len(got[0]["p"]) == 17
