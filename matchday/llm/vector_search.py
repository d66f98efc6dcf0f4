"""Nearest neighbours by few stable projections.

Vectors are projected to a handful of dimensions with Gaussian weights, and the
projections are indexed by kd-trees. The squared projected distance of two
vectors, over their squared true distance, follows a chi-square distribution.
So a query takes its neighbours in the order of projected distance, measures the
true ones, and stops as soon as a nearer vector could hardly be projected as far
out as the next candidate.

The top of the kd-tree deals the vectors into parts of limited size. A query
first searches the part it falls into, then only those that pass the same test.
Its medians come from a sample: the first levels from one of limited size, the
levels below from samples that stay distributed.

Nearness is the inner product. An extra component makes all vectors equally long,
so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

PROJECTED = 8
#: Chance, at which a search stops, that a vector as near as the worst one found
#: would have been met by now.
CONFIDENCE = 0.5
PART_ROWS = 16_384
LEAF_ROWS = 128
#: Parts whose medians are found at once. More are split from these, each by its own sample.
TOP_PARTS = 512
SAMPLE_PER_PART = 128
#: Searches of a part that one task may always do. Busier parts than most are searched by several.
SEARCHES = 20_000
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def chi_square(x: np.ndarray, freedom: int = PROJECTED) -> np.ndarray:
    """Distribution function of the chi-square law for an even ``freedom``."""
    half = np.minimum(np.asarray(x, float) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_below(share: float) -> float:
    """The value that a chi-square variable stays below with this probability."""
    low, high = 0.0, 1400.0
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < share else (low, middle)
    return high


@dataclass
class Boxes:
    """Bounds of the leaves of a kd-tree, and the rows in each leaf."""

    low: np.ndarray
    high: np.ndarray
    rows: list[np.ndarray]

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each leaf."""
        total = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            at = points[:, axis, None]
            total += np.maximum(np.maximum(self.low[:, axis] - at, at - self.high[:, axis]), 0) ** 2
        return total


def kd_leaves(points: np.ndarray, leaf_rows: int) -> Boxes:
    """Halve the points at the median of their widest dimension until leaves are small."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf_rows:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return Boxes(np.array([points[rows].min(0) for rows in done]), np.array([points[rows].max(0) for rows in done]), done)


@dataclass
class Medians:
    """A kd-tree over the whole space. Nodes are numbered; the leaves are the parts.

    Points below ``cut`` on ``axis`` go to the node ``child``, the others to the next
    one. A leaf has no axis (-1).
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_rows: float) -> Medians:
        axis, cut, child, todo = [-1], [0.0], [0], [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= max(leaf_rows, 1):
                continue
            own = points[rows]
            widest = int(np.argmax(np.ptp(own, axis=0)))
            middle = np.partition(own[:, widest], len(rows) // 2)[len(rows) // 2]
            below = own[:, widest] < middle
            if below.any():
                axis[node], cut[node], child[node] = widest, float(middle), len(axis)
                todo += [(len(axis), rows[below]), (len(axis) + 1, rows[~below])]
                axis += [-1, -1]
                cut += [0.0, 0.0]
                child += [0, 0]
        return cls(np.array(axis), np.array(cut), np.array(child))

    def with_branches(self, branches: dict[int, Medians]) -> Medians:
        """This tree with some of its leaves replaced by whole trees."""
        axis, cut, child = [self.axis.copy()], [self.cut.copy()], [self.child.copy()]
        size = len(self.axis)
        for leaf, tree in branches.items():
            # The root takes the place of the leaf, the branch's other nodes follow at the end.
            moved = tree.child + size - 1
            axis[0][leaf], cut[0][leaf], child[0][leaf] = tree.axis[0], tree.cut[0], moved[0]
            axis.append(tree.axis[1:])
            cut.append(tree.cut[1:])
            child.append(moved[1:])
            size += len(tree.axis) - 1
        return Medians(np.concatenate(axis), np.concatenate(cut), np.concatenate(child))

    def part(self, points: np.ndarray) -> np.ndarray:
        """The part that each point falls into."""
        node = np.zeros(len(points), np.int64)
        while (inner := np.flatnonzero(self.axis[node] >= 0)).size:
            at = node[inner]
            node[inner] = self.child[at] + (points[inner, self.axis[at]] >= self.cut[at])
        return node

    def parts_within(self, points: np.ndarray, squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(point, part)``: all parts nearer to a point than the root of ``squared``."""
        who, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        gaps, found = np.zeros(points.shape), []
        while len(who):
            leaf = self.axis[node] < 0
            found.append((who[leaf], node[leaf]))
            who, node, gaps = who[~leaf], node[~leaf], gaps[~leaf]
            axis = self.axis[node]
            beyond = points[who, axis] - self.cut[node]
            across = gaps.copy()
            across[np.arange(len(who)), axis] = beyond ** 2
            near = across.sum(1) < squared[who]
            own, other = self.child[node] + (beyond >= 0), self.child[node] + (beyond < 0)
            who, node, gaps = (np.concatenate([a, b[near]]) for a, b in ((who, who), (own, other), (gaps, across)))
        return tuple(np.concatenate(side) for side in zip(*found))


@dataclass
class Projection:
    """Projects vectors made equally long by one more component."""

    weights: np.ndarray
    longest: float  # squared

    def vectors(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(1), 0))
        return vectors @ self.weights[:-1] + rest[:, None] * self.weights[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights[:-1]

    def squared_distance(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.maximum((queries ** 2).sum(1) + self.longest - 2 * products, 0)


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().astype(float).reshape(len(lists), -1)


def _search(projection: Projection, k: int, confidence: float):
    """Search cells one after the other. The candidates of a cell come first and are
    held, its queries pass by. All queries of a block take their next leaves together,
    twice as many each time, so that every leaf is compared by one matrix product."""
    def indexed(held: list[pa.RecordBatch]):
        candidates = pa.Table.from_batches(held)
        vectors = _matrix(candidates["embedding"])
        leaves = kd_leaves(projection.vectors(vectors), LEAF_ROWS)
        by_leaf = np.concatenate(leaves.rows)
        return (leaves, np.cumsum([len(rows) for rows in leaves.rows]), vectors[by_leaf],
                candidates["ids"].combine_chunks().take(pa.array(by_leaf)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, index = None, [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if begin == end:
                    continue
                if cells[begin] != cell:
                    cell, held, index = cells[begin], [], None
                rows = batch.slice(begin, end - begin)
                first = rows.column("query_id").null_count
                if first:
                    held.append(rows.slice(0, first))
                for start in range(first, len(rows) if held else 0, 256):
                    index = index or indexed(held)
                    block = rows.slice(start, 256)
                    found = _search_block(projection, k, confidence, *index, _matrix(block.column("embedding")),
                                          block.column("query_id"), block.column("least").to_numpy())
                    yield from found.combine_chunks().to_batches()
    return run


def _search_block(projection: Projection, k: int, confidence: float, leaves: Boxes, ends: np.ndarray, vectors: np.ndarray,
                  ids: pa.Array, asked: np.ndarray, query_ids: pa.Array, least: np.ndarray) -> pa.Table:
    far = leaves.distances(projection.queries(asked))
    place = far.argsort(axis=1).argsort(axis=1)
    products = np.full((len(asked), len(vectors)), -np.inf)
    met, worst, reached = np.zeros(far.shape, bool), least, 4
    while True:
        reach = np.maximum(projection.squared_distance(asked, np.where(np.isfinite(worst), worst, 0)), 1e-300)
        open_leaves = ~met & ((chi_square(far / reach[:, None]) < confidence) | ~np.isfinite(worst)[:, None])
        if not open_leaves.any():
            break
        due = open_leaves & (place < reached)
        for leaf in np.flatnonzero(due.any(0)):
            who, rows = np.flatnonzero(due[:, leaf]), slice(ends[leaf] - len(leaves.rows[leaf]), ends[leaf])
            products[who, rows] = asked[who] @ vectors[rows].T
        met, reached = met | due, 2 * reached
        if len(vectors) > k:
            worst = np.maximum(worst, np.partition(products, -(k + 1), axis=1)[:, -(k + 1)])
    # Matrix products may round the last digits differently, so near ties stay in and are summed anew.
    slack = 1e-9 * projection.longest
    who, rows = np.nonzero((products > -np.inf) & (products >= worst[:, None] - slack))
    scores, own = (vectors[rows] * asked[who]).sum(1), ids.take(pa.array(rows))
    pair = pc.list_parent_indices(own)
    pairs = pa.table([query_ids.take(pa.array(who)).take(pair), own.flatten(), pa.array(scores).take(pair)], schema=FOUND)
    return pairs.filter(pc.not_equal(pairs["query_id"], pairs["vec_id"]))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without vectors that are null, zero, or hold a null or
    non-finite component, and those of another length than most. Of rows that
    repeat a ``vec_id`` the smallest vector counts; rows without one don't."""
    fine = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
                   & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    usual = fine.agg(F.mode(F.size("embedding"))).first()[0]
    return fine.where(F.size("embedding") == F.lit(usual)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _points(projection: Projection):
    def run(rows: pa.Array) -> pa.Array:
        points = projection.vectors(_matrix(rows))
        return pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), PROJECTED).cast(pa.list_(pa.float64()))
    return F.arrow_udf(run, "array<double>")("embedding")


def _part(projection: Projection, tree: Medians, of_queries: bool = False):
    def run(rows: pa.Array) -> pa.Array:
        return pa.array(tree.part((projection.queries if of_queries else projection.vectors)(_matrix(rows))))
    return F.arrow_udf(run, "long")("embedding")


def _median_tree(vectors: DataFrame, count: int, projection: Projection, part_rows: int) -> Medians:
    """The tree whose leaves hold about ``part_rows`` of the ``count`` vectors.

    Its top comes from at most about ``TOP_PARTS * SAMPLE_PER_PART`` projected vectors. If
    that isn't enough, each leaf is split further where its own sample lies, and only
    the medians come back: two dozen bytes for every ``part_rows`` vectors.
    """
    parts = math.ceil(count / part_rows)
    if parts < 2:
        return Medians.of(np.zeros((1, PROJECTED)), 1)

    def sample(wanted: int) -> DataFrame:
        draw = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) / float(1 << 30)
        return vectors.where(draw < wanted * SAMPLE_PER_PART / count)

    points = _matrix(sample(min(parts, TOP_PARTS)).select(_points(projection).alias("point")).toArrow()["point"])
    top = Medians.of(points, len(points) / min(parts, TOP_PARTS))
    if parts <= TOP_PARTS:
        return top

    def branch(rows: pa.Table) -> pa.Table:
        tree = Medians.of(_matrix(rows["point"]), SAMPLE_PER_PART)
        return pa.table({"leaf": rows["leaf"][:1], "axis": [tree.axis.tolist()], "cut": [tree.cut.tolist()], "child": [tree.child.tolist()]})

    branches = (sample(parts).select(_part(projection, top).alias("leaf"), _points(projection).alias("point"))
                .groupBy("leaf").applyInArrow(branch, "leaf long, axis array<long>, cut array<double>, child array<long>"))
    return top.with_branches({row["leaf"]: Medians(*(np.array(row[name]) for name in ("axis", "cut", "child")))
                              for row in branches.toArrow().to_pylist()})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE,
                    part_rows: int = PART_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner
    product for each query, itself left out, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``embedding`` as ``usable_vectors`` returns them.
    Equal vectors are indexed once, with the ids that can be among the nearest.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                      .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    count, longest, width = distinct.agg(F.count("*"), F.max(length), F.max(F.size("embedding"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projection = Projection(np.random.default_rng(1).standard_normal((width + 1, PROJECTED)), longest)
    tree = _median_tree(distinct, count, projection, part_rows)
    indexed = distinct.withColumn("part", _part(projection, tree))
    limit = chi_square_below(confidence)

    def others(rows: pa.Array, least: pa.Array, own: pa.Array) -> pa.Array:
        asked, least = _matrix(rows), least.to_numpy(zero_copy_only=False)
        reach = np.where(np.isfinite(least), projection.squared_distance(asked, np.where(np.isfinite(least), least, 0)), np.inf)
        who, part = tree.parts_within(projection.queries(asked), np.maximum(reach, 1e-300) * limit)
        other = part != own.to_numpy()[who]
        who, part = who[other], part[other]
        order = np.argsort(who, kind="stable")
        offsets = np.searchsorted(who[order], np.arange(len(asked) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(part[order]))

    def search(asked: DataFrame) -> DataFrame:
        """Search the ``parts`` of each query. A part that gets far more queries than
        most is copied for several tasks; all copies together are no more than the parts."""
        visits = asked.withColumn("part", F.explode("parts")).drop("parts")
        load = stored(visits.groupBy("part").count(), "searches-of-parts")
        total, busy = load.agg(F.sum("count"), F.count("*")).first()
        blocks = load.select("part", F.ceil(F.col("count") / F.lit(max(SEARCHES, (total or 0) / max(busy, 1)))).cast("int").alias("blocks"))
        cell = (F.col("part") * F.lit(1 << 31) + F.col("block")).alias("cell")
        held = (indexed.join(F.broadcast(blocks), "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select(cell, F.lit(None).cast("long").alias("query_id"), "ids", "embedding", F.lit(None).cast("double").alias("least")))
        passing = (visits.join(F.broadcast(blocks), "part").withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")))
                   .select(cell, "query_id", F.lit(None).cast("array<long>").alias("ids"), "embedding", "least"))
        return (held.unionByName(passing).repartition("cell").sortWithinPartitions("cell", "query_id")
                .mapInArrow(_search(projection, k, confidence), "query_id long, vec_id long, score double"))

    asked = stored(queries.select(F.col("vec_id").alias("query_id"), "embedding", F.lit(float("-inf")).alias("least"),
                                  F.array(_part(projection, tree, of_queries=True)).alias("parts")), "queries")
    first = stored(_nearest(search(asked), k), "nearest-at-home")
    least = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    further = (asked.drop("least").join(least, "query_id", "left")
               .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
               .withColumn("parts", F.arrow_udf(others, "array<long>")("embedding", "least", F.get("parts", F.lit(0)))))
    return (_nearest(first.drop("rank").unionByName(search(stored(further, "further-parts"))), k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all stored embeddings for every twentieth of them."""
    vectors = stored(usable_vectors(read_table(spark, tables_dir, "embeddings")), "vectors")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
