"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles. Two documents are linked
when the Jaccard similarity of their sets reaches the threshold, and linked
documents form groups. The join works on a few minwise tokens per document:

* In each of several independent trees a document goes to the node named by
  its first minwise token. Nodes that hold more documents than a leaf may are
  branched again by the next token, so texts that only share a passage part
  ways while near copies stay together.
* A dense node does not shrink by branching. Its documents are therefore also
  dealt into blocks, and every block gets the node's most central documents:
  copies of one original link to the original even if they are too far from
  each other.
* Blocks and further tokens can part a pair that also shares a passage with many
  others. What was in a dense node in two or more trees is therefore joined once
  more, exactly, by its rarest shingles; only links between groups not yet connected
  are sought.
* Small nodes are compared exhaustively on short sketches. What looks alike is
  then compared on the full shingle sets; only links confirmed there count.

Documents with equal sets are joined as one before the search, so large groups
of exact copies cost nothing there, and a node reports the links that connect
it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import stored
from ..sources.tables import read_table
from .grouped import whole_groups
from .rare_first import links_between
from .wordhash import mix, shingle_sets, slices

TREES = 12
DEPTH = 4
#: Trees with a dense node from which a document is also joined exactly. With fewer, the
#: other trees miss a link at most about twice in a million, however much of both texts is
#: a passage that many share.
DENSE_TREES = 2
SKETCH = 32
#: Matching sketch positions from which two documents are compared in full. At
#: a similarity of 0.75, 1 pair in a million has fewer.
SKETCH_MATCHES = 12
LEAF = 1000
CENTRES = 8
#: Documents to compare in full whose ids may be sent to every executor.
BROADCAST_IDS = 4_000_000

_SKETCHED = "doc_id long, n_shingles long, set_a long, set_b long, tokens array<long>, sketch array<tinyint>"


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()),
                                    pa.array(values.ravel(), kind))


def _sketch(width: int):
    functions = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def values(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
        spread = shingles * factor
        spread ^= spread >> np.uint64(32)
        spread *= factor
        return spread

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for begin, end in slices(texts):
                sets = shingle_sets(texts.slice(begin, end - begin), width)
                sizes = np.diff(sets.offsets)
                full = np.flatnonzero(sizes)
                starts = sets.offsets[:-1][full]
                tokens = np.zeros((end - begin, len(functions)), np.uint64)
                totals = np.zeros((end - begin, 2), np.uint64)
                if len(full):
                    for i, factor in enumerate(functions):
                        tokens[full, i] = np.minimum.reduceat(values(sets.hashes, factor), starts)
                    totals[full, 0] = np.add.reduceat(sets.hashes, starts)
                    totals[full, 1] = np.add.reduceat(mix(sets.hashes), starts)
                tokens = mix(tokens)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(begin, end - begin).cast(pa.int64()),
                    pa.array(sizes, pa.int64()), pa.array(totals[:, 0].view(np.int64)),
                    pa.array(totals[:, 1].view(np.int64)), _lists(tokens.view(np.int64), pa.int64()),
                    _lists(tokens[:, :SKETCH].astype(np.uint8).view(np.int8), pa.int8()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "sketch"])
    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``n`` members reaches over links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each leaf whose sketches are alike, as small clusters. Equal
    clusters of different trees get the same number."""
    for table in whole_groups(batches, "path"):
        paths, ids = table.column("path").to_numpy(), table.column("doc_id").to_numpy()
        sketches = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
        left, right = [], []
        for apart in range(1, len(paths)):
            same = np.flatnonzero(paths[apart:] == paths[:-apart])
            if not len(same):
                break
            same = same[ids[same] != ids[same + apart]]
            alike = same[(sketches[same] == sketches[same + apart]).sum(1) >= SKETCH_MATCHES]
            left.append(alike)
            right.append(alike + apart)
        if not left or not sum(map(len, left)):
            continue
        a, b = np.concatenate(left), np.concatenate(right)
        root = _roots(len(paths), a, b)
        members = np.unique(np.concatenate([a, b]))
        number = np.zeros(len(paths), np.uint64)
        np.add.at(number, root[members], mix(mix(ids[members].astype(np.uint64) + np.uint64(1))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number[root[members]].view(np.int64)), pa.array(ids[members])], ["cluster", "doc_id"])


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for begin, end in slices(texts):
                sets = shingle_sets(texts.slice(begin, end - begin), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(sets.offsets, pa.int32()),
                                              pa.array(sets.hashes.view(np.int64)))], ["doc_id", "shingles"])
    return run


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among the members of one cluster.

    Each member is compared with all that it isn't connected to yet, the most
    central ones first.
    """
    sizes = np.array([len(s) for s in sets])
    _, place, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    centrality = np.add.reduceat(shared[place], starts) / sizes
    root = np.arange(len(ids))
    marked = np.zeros(len(shared), np.int64)
    for member in np.argsort(-centrality, kind="stable"):
        apart = root != root[member]
        if not apart.any():
            continue
        own = place[starts[member]:starts[member] + sizes[member]]
        marked[own] = 1
        common = np.add.reduceat(marked[place], starts)
        marked[own] = 0
        linked = np.flatnonzero(apart & (100 * common >= percent * (sizes + sizes[member] - common)))
        for other in linked:
            yield int(ids[member]), int(ids[other])
        root[np.isin(root, root[linked])] = root[member]


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cluster"):
            clusters, ids = table.column("cluster").to_numpy(), table.column("doc_id").to_numpy()
            lists = table.column("shingles").combine_chunks()
            values, offsets = lists.flatten().to_numpy(), np.asarray(lists.offsets)
            offsets = offsets - offsets[0]
            cuts = [0, *(np.flatnonzero(np.diff(clusters)) + 1).tolist(), len(clusters)]
            found = [link for begin, end in zip(cuts[:-1], cuts[1:]) if end - begin > 1
                     for link in _links(ids[begin:end],
                                        [values[offsets[i]:offsets[i + 1]] for i in range(begin, end)], percent)]
            if found:
                pairs = np.array(found)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.min(1)), pa.array(pairs.max(1))], ["a", "b"])
    return run


def _central(members: DataFrame) -> DataFrame:
    """The members of each node whose sketches are nearest to its usual values."""
    byte = [F.get("sketch", F.lit(i)) for i in range(SKETCH)]
    usual = members.groupBy("path").agg(F.array(*[F.mode(b) for b in byte]).alias("usual"))
    agree = sum((b == F.get("usual", F.lit(i))).cast("int") for i, b in enumerate(byte))
    nearest = Window.partitionBy("path").orderBy(F.desc("agree"), "doc_id")
    return (members.join(usual, "path").withColumn("agree", agree)
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= CENTRES)
            .select("path", "doc_id", "sketch"))


def _leaves(sets: DataFrame, leaf: int) -> tuple[DataFrame, DataFrame | None]:
    """``(path, doc_id, sketch)``: nodes of the trees small enough to compare. And
    the ``doc_id`` of all documents that were in a larger one in ``DENSE_TREES`` trees,
    if there are larger ones."""
    nodes = sets.select("doc_id", "sketch", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    step: Column = F.xxhash64("tree", F.get("tokens", F.col("tree") * DEPTH))
    nodes = nodes.withColumn("path", step)
    leaves, parted = [], None
    for level in range(1, DEPTH + 1):
        sizes = nodes.groupBy("path").count()
        crowded = stored(sizes.where(F.col("count") > leaf), "crowded-nodes")
        if crowded.isEmpty():
            return _union([*leaves, nodes]), parted
        leaves.append(nodes.join(crowded, "path", "left_anti"))
        inside = stored(nodes.join(crowded, "path"), "crowded-members")
        if parted is None:
            parted = inside.groupBy("doc_id").count().where(F.col("count") >= DENSE_TREES).select("doc_id")
        blocks = F.ceil(F.col("count") / leaf).cast("int")
        centres = _central(inside).join(crowded, "path").select(
            "doc_id", "sketch", "path", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
        dealt = inside.select("doc_id", "sketch", "path", F.pmod(F.xxhash64("doc_id", "tree"), blocks).cast("int").alias("block"))
        leaves.append(dealt.unionByName(centres).distinct()
                      .withColumn("path", F.xxhash64("path", F.lit("block"), "block")))
        nodes = (inside.drop("count")
                 .withColumn("path", F.xxhash64("path", F.get("tokens", F.col("tree") * DEPTH + level))))
    return _union(leaves), parted


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0].select("path", "doc_id", "sketch")
    for part in parts[1:]:
        whole = whole.unionByName(part.select("path", "doc_id", "sketch"))
    return whole


def _sets_of(texts: DataFrame, wanted: DataFrame, count: int, width: int) -> DataFrame:
    """``(doc_id, shingles)`` of the ``wanted`` documents, about ``count`` of them."""
    if count <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return (texts.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets(width), "doc_id long, shingles array<long>")
            .dropDuplicates(["doc_id"]))


def _linked(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), links)


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 75, leaf: int = LEAF) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    ``documents`` needs ``doc_id`` (whole numbers) and ``text``; other columns
    are ignored. Two documents are linked when their sets of distinct
    ``width``-word shingles share at least ``percent`` of their union.
    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links, and ``kept`` marks that one. A text with fewer words is one shingle;
    one without words, or null, has none and stays alone. Rows without a
    ``doc_id`` come back ungrouped and kept; rows that repeat a ``doc_id``
    come back as often as they came. If their texts differ, only one of them is compared
    with other documents; :func:`drop_near_duplicates` compares all.
    """
    texts = documents.select("doc_id", "text")
    sketched = stored(texts.mapInArrow(_sketch(width), _SKETCHED), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    known = sketched.where("doc_id is not null and n_shingles > 0")
    classes = stored(known.groupBy(*sets).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "classes")
    single = known.join(classes.select("doc_id", *sets), ["doc_id", *sets], "left_semi").dropDuplicates(["doc_id"])

    leaves, parted = _leaves(single, leaf)
    clusters = stored(leaves.repartition("path").sortWithinPartitions("path")
                      .mapInArrow(_alike, "cluster long, doc_id long").distinct(), "clusters")
    full = _sets_of(texts, clusters.select("doc_id").distinct(), clusters.count(), width)
    links = stored(clusters.join(full, "doc_id").repartition("cluster").sortWithinPartitions("cluster")
                   .mapInArrow(_confirmed(percent), "a long, b long").distinct(), "links")
    linked = _linked(links)
    if parted is not None:
        full = stored(_sets_of(texts, parted, parted.count(), width), "parted-sets")
        known = full.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        more = stored(links_between(known.withColumn("component", F.coalesce("component", "doc_id")), percent), "more-links")
        if not more.isEmpty():
            linked = _linked(links.unionByName(more))

    grouped = (classes.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .where("copies > 1 or component is not null")
               .select(*sets, F.coalesce("component", "doc_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketched.select("doc_id", *sets).join(grouped, sets, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def _only(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``documents`` with only one of each near-duplicate group.

    Rows are told apart by ``doc_id`` and ``text``, so an id that comes with several texts
    is no trouble, and of rows that repeat both one stays. A hash of the two decides which
    row of a group that is. Texts without words have no duplicates but repeated rows.
    """
    keyed = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = stored(near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"), width, percent), "near-duplicates")
    surplus = groups.where("not kept").select(F.col("doc_id").alias("_row")).distinct()
    repeated = stored(groups.where("kept").groupBy(F.col("doc_id").alias("_row")).count().where("count > 1").select("_row"), "repeated-rows")
    kept = keyed.join(_only(surplus), "_row", "left_anti")
    if not repeated.isEmpty():
        again = _only(repeated)
        kept = kept.join(again, "_row", "left_anti").unionByName(kept.join(again, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
