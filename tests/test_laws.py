"""Laws the results must satisfy on the real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchday.plans import reports
from matchday.sources.tables import match_rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_counts_ranks_and_partition_of_rows(spark, tables, table_set):
    d = tables[table_set]
    accepted = reports.clean_matches(spark, d).count()
    rejected = reports.quarantine_malformed_matches(spark, d).count()
    assert accepted + rejected == match_rows(spark, d).count()
    stats = reports.team_season_stats(spark, d)
    assert stats.agg(F.sum("matches_played")).first()[0] == 2 * accepted
    home_away = reports.team_season_home_away(spark, d).agg(F.sum("matches")).first()[0]
    assert home_away == 2 * accepted
    counts = {r["league"]: r["team_seasons"] for r in reports.league_team_counts(spark, d).collect()}
    for row in reports.league_summary(spark, d).collect():
        ranks = [e["rank_in_league"] for e in row["teams_ranking"]]
        assert ranks == list(range(1, len(ranks) + 1))
        assert len(ranks) == counts[row["league"]]
    shares = reports.goals_distribution(spark, d).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
    split = reports.season_result_split(spark, d).collect()
    assert all(r["home_wins"] + r["draws"] + r["away_wins"] == r["matches"] for r in split)
    corrected = {(r["team_id"], r["season"]): r["matches_played"]
                 for r in reports.corrected_team_season(spark, d).collect()}
    full = {(r["team_id"], r["season"]): r["matches_played"] for r in stats.collect()}
    assert all(n <= full[k] for k, n in corrected.items())
