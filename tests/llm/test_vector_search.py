"""The nearest-neighbour index: its tree of medians, and recall as it is used."""

from __future__ import annotations

import numpy as np
import pytest

from matchday.llm import vector_search
from matchday.llm.vector_search import Medians


def _boxes(tree):
    """Bounds of every part, found by walking all paths."""
    found, todo = {}, [(0, np.full(2, -np.inf), np.full(2, np.inf))]
    while todo:
        node, low, high = todo.pop()
        axis = tree.axis[node]
        if axis < 0:
            found[node] = (low, high)
            continue
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = tree.cut[node]
        todo += [(tree.child[node], low, left_high), (tree.child[node] + 1, right_low, high)]
    return found


def test_tree_finds_the_part_of_a_point_and_all_parts_near_it():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.standard_normal((400, 2)), np.ones((50, 2))])
    tree = Medians.of(points, 60)
    leaves = np.unique(tree.part(points))
    tree = tree.with_branches({int(leaf): Medians.of(points[tree.part(points) == leaf], 15) for leaf in leaves[::2]})
    boxes, asked = _boxes(tree), rng.standard_normal((40, 2)) * 2
    assert len(boxes) > 15
    for point, part in zip(points, tree.part(points)):
        low, high = boxes[part]
        assert (low <= point).all() and (point <= high).all()
    squared = rng.random(40)
    found = set(zip(*(side.tolist() for side in tree.parts_within(asked, squared))))
    far = {(i, part): (np.maximum(np.maximum(low - asked[i], asked[i] - high), 0) ** 2).sum()
           for i in range(40) for part, (low, high) in boxes.items()}
    own = set(enumerate(tree.part(asked).tolist()))
    assert found == {key for key, distance in far.items() if distance < squared[key[0]]} | own


@pytest.mark.parametrize("top_parts", [512, 4])
def test_recall_at_the_usual_confidence(spark, monkeypatch, top_parts):
    monkeypatch.setattr(vector_search, "TOP_PARTS", top_parts)
    monkeypatch.setattr(vector_search, "SEARCHES", 20)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 24))
    vectors = centres[rng.integers(0, 40, 6000)] + 0.5 * rng.standard_normal((6000, 24))
    table = vector_search.usable_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), part_rows=400).toPandas()
    assert (found.groupby("query_id")["rank"].apply(sorted).map(lambda ranks: ranks == list(range(1, 21)))).all()
    products = vectors @ vectors.T
    assert np.allclose(found["score"], products[found["query_id"], found["vec_id"]])
    np.fill_diagonal(products, -np.inf)
    right = sum(len(set(rows["vec_id"]) & set(np.argsort(-products[query])[:20])) for query, rows in found.groupby("query_id"))
    assert found["query_id"].nunique() == 300 and right >= 0.95 * 20 * 300


def test_no_vectors_or_no_queries_give_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(none, none).count() == 0
    assert vector_search.nearest_vectors(one, none).count() == 0
    assert vector_search.nearest_vectors(one, one).count() == 0
