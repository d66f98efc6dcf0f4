"""Mix documents of several sources to target sizes by entropy balancing.

Every document gets a rate, the number of times it should appear. Among all
rates that give each source its target number of words, entropy balancing takes
those closest to 1: they are tilted exponentially by the document's size, with
one multiplier per source. The multipliers solve a convex dual problem, one
equation per source, by Newton steps that aggregate over all documents. Rates
are then rounded to whole copies so that a source's total stays near its target.

Documents of one source and size share a rate, so everything but the last step
works on the counts per source and size. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
#: Documents of one source and size that are ranked together.
RANKED = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size, n)``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the size of everything. A target stops at ``most`` times its source's size;
    the rest goes to the other sources by weight. So a target is the smaller of
    ``most * size`` and ``level * weight``. The level is the largest one found by
    filling up the sources that reach their limit first, one after another.
    """
    whole = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(whole.orderBy(F.col("source").isNull(), "source")) - 1
    sources = (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))))))
    limit = most * F.col("source_size")
    filling = whole.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _rate(most: int) -> Column:
    """``most`` copies at the utmost, 1 at a multiplier of 0, else tilted by size."""
    return most / (1 + (most - 1) * F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))


def balanced_rates(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, close: float = 1e-6) -> DataFrame:
    """``(source, size, n, target, rate)``: the rate of the documents of a size.

    Newton steps on the dual of all sources at once. A step that leaves the
    bracket around a root is replaced by the bracket's middle. Each step is one
    aggregation, checkpointed; steps end when every source is ``close`` to its
    target.
    """
    known = stored(sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source), "mix-sizes")
    scale = F.sum(F.col("size") * F.col("n")) / F.greatest(F.sum("n"), F.lit(1))
    tilts = (known.groupBy("source").agg(F.first("target").alias("target"), F.greatest(scale, F.lit(1e-9)).alias("scale"))
             .select("source", "target", "scale", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"))
             .checkpoint())
    while True:
        given = known.select(F.col("source").alias("of"), "size", "n")
        rate = _rate(most)
        slope = F.col("n") * F.col("size") * F.col("size") / F.col("scale") * rate * (1 - rate / most)
        state = ["source", "target", "scale", "tilt", "low", "high"]
        sums = (given.join(tilts, F.col("of").eqNullSafe(F.col("source"))).groupBy(*state)
                .agg(F.sum(F.col("n") * F.col("size") * rate).alias("taken"), F.sum(slope).alias("slope")))
        over = F.col("taken") > F.col("target")
        stepped = (sums.withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
                   .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
                   .withColumn("newton", F.col("tilt") - F.try_divide(F.col("taken") - F.col("target"), "slope")))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        wrong = (F.abs(F.col("taken") - F.col("target")) > close * F.col("target")) & (F.col("high") - F.col("low") > 1e-9)
        stepped = stepped.select("source", "target", "scale", F.when(wrong, F.when(inside, F.col("newton")).otherwise(
            (F.col("low") + F.col("high")) / 2)).otherwise(F.col("tilt")).alias("tilt"), "low", "high", wrong.alias("wrong")).checkpoint()
        tilts = stepped.drop("wrong")
        if stepped.where("wrong").isEmpty():
            break
    solved = tilts.select(F.col("source").alias("of"), "tilt", "scale")
    return known.join(solved, F.col("source").eqNullSafe(F.col("of"))).select("source", "size", "n", "target", "source_size", rate.alias("rate"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``documents`` (with ``doc_id``, ``text``, ``source``) with ``size``,
    ``source_size``, ``target`` and ``copies``.

    Size counts words; a null text has none. A document appears at most ``most``
    times. Rates are rounded along the documents of a source from long to
    short, so that each one's error is made good by a neighbour of like size.
    The result depends on the rows alone, so reruns agree. Columns of the new
    names that ``documents`` may have are replaced.
    """
    sized = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sizes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "source-sizes")
    rates = balanced_rates(sizes, source_targets(sizes, weights, most), most)
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    passed = F.coalesce(F.sum(F.col("n") * F.col("rate")).over(longer), F.lit(0.0)) + 0.5
    rates = rates.select(F.col("source").alias("_of"), F.col("size").alias("_size"), "source_size", "target", F.col("rate").alias("_rate"),
                         F.col("n").alias("_n"), (passed - F.floor(passed)).alias("_passed"))
    joined = (sized.drop("source_size", "target", "copies").join(
        rates, F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_size"))))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("_n") / RANKED))
    place = F.row_number().over(Window.partitionBy("source", "size", part).orderBy(F.xxhash64("doc_id"), "doc_id"))
    upto = F.floor(F.col("_rate") * place + F.col("_passed")) - F.floor(F.col("_rate") * (place - 1) + F.col("_passed"))
    return (joined.withColumn("copies", F.least(upto, F.lit(most)).cast("int"))
            .drop("_of", "_size", "_n", "_rate", "_passed"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every stored document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return (mix_sources(documents)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
