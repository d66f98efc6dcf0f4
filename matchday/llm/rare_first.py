"""Exact set similarity join by the rarest members of each set.

All sets put their members in the same order, those that few sets have first. Two
sets that share at least ``percent`` of their union have their first common member
early in both: what follows it must still hold all that they share. So sets only
meet at members from the first part of their order, and only if enough follows in
both. A passage that many texts share comes last, and brings no two of them together
unless it is enough to link them.

The sets that meet at a very frequent member are dealt into blocks. Each pair of blocks
is a cell of its own, so no task holds more than two blocks of a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .grouped import whole_groups
from .wordhash import mix

#: Members whose frequency every task knows; the others count as rare. This decides
#: how many sets meet in vain, never which links are found.
KNOWN = 1_000_000
#: Pairs that a task looks at in one go.
PAIRS = 1 << 21
#: Sets in a block, on average, where a member is so frequent. Each takes 48 bytes.
BLOCK = 500_000

_MEETING = "cell long, doc_id long, component long, size long, place long, block long"


def _frequencies(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent members in ascending order, and how many sets have them."""
    total = sets.agg(F.sum(F.size("shingles").cast("long"))).first()[0] or 0
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    found = counts.where(F.col("count") >= max(2, -(-total // KNOWN))).toArrow()
    members, count = found.column("shingle").to_numpy(), found.column("count").to_numpy()
    order = np.argsort(members)
    return members[order], count[order]


def _cells(members: np.ndarray, frequency: np.ndarray, ids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, block)``: the cells where each row meets others. A member with a
    single block is one cell. Else a row is in one cell with each block, and its own
    block is told where two different ones meet (-1 elsewhere)."""
    blocks = np.maximum(-(-frequency // block), 1)
    row = np.repeat(np.arange(len(members)), blocks)
    other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    many = blocks[row]
    own = (mix(ids.view(np.uint64))[row] % many.astype(np.uint64)).astype(np.int64)
    pair = np.minimum(own, other) * many + np.maximum(own, other)
    split = mix(members[row].view(np.uint64) + mix(pair.astype(np.uint64) + np.uint64(1))).view(np.int64)
    return row, np.where(many > 1, split, members[row]), np.where(own == other, -1, own)


def _first_members(members: np.ndarray, counts: np.ndarray, percent: int, block: int):
    """Each set's members up to the last that can be the first common one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            values, sizes = lists.flatten().to_numpy(), np.diff(np.asarray(lists.offsets)).astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            frequency = np.zeros(len(values), np.int64)
            if len(members):
                at = np.minimum(np.searchsorted(members, values), len(members) - 1)
                frequency = np.where(members[at] == values, counts[at], 0)
            order = np.lexsort((values, frequency, owner))
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            early = 100 * (sizes[owner] - place) >= percent * sizes[owner]
            owner, place = owner[early], place[early]
            ids = batch.column("doc_id").to_numpy()[owner]
            row, cell, own = _cells(values[order][early], frequency[order][early], ids, block)
            owner = owner[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(ids[row]), batch.column("component").take(pa.array(owner)),
                 pa.array(sizes[owner]), pa.array(place[row]), pa.array(own)],
                ["cell", "doc_id", "component", "size", "place", "block"])
    return run


def _meeting(percent: int):
    """Pairs of different components that meet at a member with enough behind it.

    In each group all but the members of its main component look for partners, so a
    large component costs no pairs within itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, ids, component, size, place, block = (table.column(i).to_numpy() for i in range(6))
            new = np.concatenate([[True], cell[1:] != cell[:-1]])
            group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
            middle = (starts + np.append(starts[1:], len(cell))) // 2
            main = component[np.lexsort((component, group))[middle]][group]
            # Rows are sorted by size within a group: possible partners are a range.
            behind = size - place
            longest = (100 + percent) * behind // percent - size
            span = int(size.max()) + 1
            keys = group * span + size
            first = np.searchsorted(keys, group * span + -(-percent * size // 100))
            last = np.searchsorted(keys, group * span + np.minimum(longest, span - 1), side="right")
            seeking = np.flatnonzero((component != main) & (last > first))
            lengths = (last - first)[seeking]
            ends = np.cumsum(lengths)
            begin = 0
            while begin < len(seeking):
                done = ends[begin] - lengths[begin]
                end = max(begin + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
                one, many = seeking[begin:end], lengths[begin:end]
                left = np.repeat(one, many)
                right = np.arange(len(left)) + np.repeat(first[one] - (np.cumsum(many) - many), many)
                fits = ((component[left] != component[right]) & ((right > left) | (component[right] == main[right]))
                        & (size[left] <= longest[right]) & ((block[left] != block[right]) | (block[left] < 0)))
                pairs = np.sort(np.stack([ids[left[fits]], ids[right[fits]]], 1), axis=1)
                if len(pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])
                begin = end
    return run


def links_between(sets: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: every link between sets of different components.

    ``sets`` has ``doc_id``, ``component`` and ``shingles``, which are distinct. Two
    sets are linked when they share at least ``percent`` of their union. Members that
    more than ``block`` sets have are searched in blocks of about that many.
    """
    early = sets.select("doc_id", "component", "shingles").mapInArrow(
        _first_members(*_frequencies(sets), percent, block), _MEETING)
    pairs = stored(early.repartition("cell").sortWithinPartitions("cell", "size")
                   .mapInArrow(_meeting(percent), "a long, b long").distinct(), "meeting-pairs")
    one, other = (sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))
