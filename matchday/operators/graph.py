"""Connected components, and the graph of teams linked by accepted matches.

Every vertex starts with its own id as label. In each round a vertex takes
the smallest label among its neighbours, hands it on to the vertex that its
old label names, and then takes the label of its label. Labels only decrease
and stay inside the component, so they settle on the smallest id of each
component. Handing labels on merges whole trees at once, so the rounds grow
with the logarithm of the number of vertices, also on long chains.

Each round's labels are checkpointed (reliably, to ``spark.checkpoint.dir``),
which cuts the lineage and lets a lost executor recompute one round instead
of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .validation import CLEAN_MATCHES_SQL


def team_edges(clean: DataFrame) -> DataFrame:
    """Distinct team pairs that met in a match, as ``(a, b)`` with a < b."""
    return (clean.where(F.col("home_team_id") != F.col("away_team_id"))
            .select(F.least("home_team_id", "away_team_id").alias("a"),
                    F.greatest("home_team_id", "away_team_id").alias("b"))
            .distinct())


def team_vertices(clean: DataFrame) -> DataFrame:
    return (clean.select(F.explode(F.array("home_team_id", "away_team_id")).alias("id"))
            .distinct())


def lower_labels(labels: DataFrame, both_ways: DataFrame) -> DataFrame:
    """One round over ``labels`` (id, label) and directed edges ``(src, dst)``.

    Returns ``(id, label, changed)``.
    """
    heard = (both_ways.join(labels.select(F.col("id").alias("src"), "label"), "src")
             .select(F.col("dst").alias("id"), "label", F.lit(None).alias("own")))
    lowest = (labels.select("id", "label", F.col("label").alias("own")).unionByName(heard)
              .groupBy("id").agg(F.min("label").alias("label"), F.max("own").alias("own")))
    handed_on = lowest.select(F.explode(F.array(
        F.struct("id", "label", "own"),
        F.struct(F.col("own").alias("id"), "label", F.lit(None).cast(labels.schema["id"].dataType).alias("own")),
    )).alias("v")).select("v.*")
    merged = handed_on.groupBy("id").agg(F.min("label").alias("label"), F.max("own").alias("own"))
    named = merged.select(F.col("id").alias("label"), F.col("label").alias("next"))
    jumped = merged.join(named, "label", "left").select("id", F.least("label", "next").alias("label"), "own")
    return jumped.select("id", "label", (F.col("label") != F.col("own")).alias("changed"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest vertex id of each vertex's component.

    ``vertices`` has a column ``id`` without repeats or nulls; ``edges`` has
    columns ``a`` and ``b``, both of them vertices, each pair once.
    """
    checkpoint_root(vertices.sparkSession)
    both_ways = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e")).select("e.*").checkpoint()
    labels = vertices.select("id", F.col("id").alias("label"))
    while True:
        labels = lower_labels(labels, both_ways).checkpoint()
        if labels.where("changed").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        labels = labels.drop("changed")


def team_match_components(clean: DataFrame) -> DataFrame:
    """Per team id of a side: its component (smallest id in it) and the component size."""
    comp = connected_components(team_vertices(clean), team_edges(clean))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("id").alias("team_id"), "component", "component_size"))


# Reference SQL (DuckDB) for the components: every vertex reachable from each
# vertex, then the smallest of them and the component's size.
TEAM_MATCH_COMPONENTS_SQL = f"""
WITH RECURSIVE c AS ({CLEAN_MATCHES_SQL}),
v AS (SELECT home_team_id AS team_id FROM c UNION SELECT away_team_id FROM c),
e AS (SELECT home_team_id AS src, away_team_id AS dst FROM c WHERE home_team_id <> away_team_id
      UNION SELECT away_team_id, home_team_id FROM c WHERE home_team_id <> away_team_id),
reach(team_id, other) AS (
  SELECT team_id, team_id FROM v
  UNION
  SELECT r.team_id, e.dst FROM reach r JOIN e ON r.other = e.src),
comp AS (SELECT team_id, min(other) AS component FROM reach GROUP BY team_id)
SELECT team_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
