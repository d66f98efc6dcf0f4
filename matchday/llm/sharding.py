"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text, so that equal texts are neighbours. A
size-weighted sample of the keys gives the boundaries of many small ranges, and
rows are range-partitioned by them. Ranges that hold more than they should are
subdivided. With the exact size of every range known, each row's position in the
whole order follows from its own range alone, and shards are equal stretches of
that order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

SHARDS = 24
#: Rows that one range should hold at the utmost, and sampled keys for each range.
RANGE_ROWS = 200_000
KEYS_PER_RANGE = 64
#: Equal texts stay in one shard up to this share of its size.
WHOLE_GROUP = 0.05
_DOC_BITS = 19


def _boundaries(keyed: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles of keys drawn with a probability proportional to size.

    A boundary falls between two texts unless one text fills several ranges.
    """
    drawn = F.pmod(F.xxhash64("_key", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    share = F.col("_size") * (ranges * KEYS_PER_RANGE / max(total, 1))
    keys = np.sort(keyed.where(drawn < share).select("_key").toArrow()["_key"].to_numpy())
    chosen = []
    for key in keys[KEYS_PER_RANGE::KEYS_PER_RANGE].tolist():
        text = key >> _DOC_BITS << _DOC_BITS
        last = chosen[-1] if chosen else -1
        if max(key, text) > last:
            chosen.append(text if text > last else key)
    return np.array(chosen, np.int64)


def _before(*order: str) -> object:
    return Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def assign_shards(rows: DataFrame, size: Column, text_hash: Column, order: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in a shard).

    Shards differ by little more than their largest row. Rows of equal
    ``text_hash`` share a shard unless together they exceed ``WHOLE_GROUP`` of
    one. ``rows`` is read several times, so pass a stored table if it is costly.
    The same rows always give the same shards. Columns ``shard`` and ``slot``
    that ``rows`` may have are replaced.
    """
    text = F.shiftrightunsigned(text_hash, 64 - 44)
    doc = F.shiftrightunsigned(F.xxhash64(order, text_hash), 64 - _DOC_BITS)
    keyed = rows.drop("shard", "slot").withColumns({"_size": size, "_text": text, "_key": text * (1 << _DOC_BITS) + doc})
    total, count = keyed.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    ranges = max(8 * shards, count // RANGE_ROWS)
    bounds = _boundaries(keyed, total, ranges)
    in_range = F.arrow_udf(lambda keys: pa.array(np.searchsorted(bounds, keys.to_numpy(), side="right"), pa.int32()), "int")
    ranged = keyed.withColumn("_range", in_range("_key"))

    limit = max(2 * total / ranges, 1)
    loads = ranged.groupBy("_range").agg(F.sum("_size").alias("load"), F.count("*").alias("n"))
    overfull = {r["_range"]: int(max(r["load"] // limit, r["n"] // (2 * RANGE_ROWS))) + 1
                for r in loads.where((F.col("load") > limit) | (F.col("n") > 2 * RANGE_ROWS)).collect()}
    parts = np.ones(len(bounds) + 1, np.int64)
    parts[list(overfull)] = list(overfull.values())
    widths = np.diff(np.concatenate([[0], bounds, [1 << 63]]).astype(np.uint64)).astype(float)
    starts = np.concatenate([[0], bounds]).astype(float)

    def divide(keys: pa.Array, at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        inside = (keys.to_numpy() - starts[at]) / widths[at]
        return pa.array(np.clip(inside * parts[at], 0, parts[at] - 1).astype(np.int32))

    pieces = ranged.withColumn("_part", F.arrow_udf(divide, "int")("_key", "_range"))
    at = ["_range", "_part"]
    begins = (pieces.groupBy(*at).agg(F.sum("_size").alias("load"))
              .select(*at, F.coalesce(F.sum("load").over(_before(*at)), F.lit(0)).alias("_begin")))
    along = Window.partitionBy(*at).orderBy("_key", order)
    group = Window.partitionBy(*at, "_text")
    placed = (pieces.withColumn("_upto", F.sum("_size").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumns({"_group": F.sum("_size").over(group), "_last": F.max("_upto").over(group)})
              .join(begins, at))
    whole = F.col("_group") <= WHOLE_GROUP * total / shards
    middle = F.col("_begin") + F.when(whole, F.col("_last") - F.col("_group") / 2).otherwise(F.col("_upto") - F.col("_size") / 2)
    sharded = placed.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy(*at).rowsBetween(Window.unboundedPreceding, -1)
    first = (sharded.groupBy("shard", *at).agg(F.count("*").alias("n"))
             .select("shard", *at, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first")))
    place = F.row_number().over(Window.partitionBy(*at, "shard").orderBy("_key", order))
    return (sharded.withColumn("slot", place - 1).join(first, ["shard", *at])
            .withColumn("slot", F.col("slot") + F.col("_first"))
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot"))


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text (none if null) and 8 for its length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(documents: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write ``documents`` as one folder of Parquet files per shard, in slot order."""
    sharded = assign_shards(documents, text_bytes(), F.xxhash64("text"), shards=shards)
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every stored document."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", text_bytes().alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")), "shard-keys")
    return (assign_shards(rows, F.col("size"), F.col("hash"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
