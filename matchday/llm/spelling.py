"""Words grouped with their spelling variants.

Two words are near if one insertion, deletion or replacement of a letter turns one into
the other. They are found by walking a trie of all words, held as a distributed table.
A state says how far a word has been read, which node of the trie it has reached and
whether that took an edit. States go down level by level as long as other words share
their node, take an edge with another letter, and name a neighbour where they end.

The edit lies in the first or in the second half of a word. So every word is walked
twice, as it is and reversed, and each walk begins behind the half without the edit.
There a node has few edges, which keeps the states to a few per word.

Words longer than the walk is deep are compared exactly by what is left of them without
one of their letters: near words agree in that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .wordhash import inverse_powers, code_points, mix, powers

#: Maximal runs of these letters are words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters of the longest words that walk through the trie.
LONGEST = 40


def letter_runs(text: str | Column) -> Column:
    """The words of a text in order, with A-Z in lower case; none if it is null."""
    found = F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))
    lowered = F.transform(found, lambda w: F.when(
        w.rlike("[A-Z]"), F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(w))
    return F.coalesce(lowered, F.array().cast("array<string>"))


def _node(way: str, letters: str, depth: Column, following: Column | None = None) -> Column:
    """The node that the first letters of a word lead to, and what may follow an edge."""
    return F.xxhash64(way, F.substr(letters, F.lit(1), depth), *([] if following is None else [following]))


def _shared_states(words: DataFrame) -> DataFrame:
    """``(way, letters, n, depth)``: the states of words read without an edit so far.

    Each level joins the states with the nodes that several words share. A word that is
    alone at its node has no neighbour further down and leaves the walk, unless a word
    longer by one letter may still enter it.
    """
    ways = stored(words.select("n", F.explode(F.array(
        F.struct(F.lit(">").alias("way"), F.col("word").alias("letters")),
        F.struct(F.lit("<").alias("way"), F.reverse("word").alias("letters")))).alias("w")).select("w.*", "n"), "trie-words")
    size = F.length("letters")
    begin = F.floor(size / 2)
    ends = ways.agg(F.min(begin), F.max(begin), F.max(size)).first()
    levels, states = [ways.withColumn("depth", F.lit(0)).limit(0)], ways.limit(0)
    for depth in range(ends[0], ends[2] + 1) if ends[0] is not None else ():
        states = (states.where(size >= depth).unionByName(ways.where(begin == depth))
                  .withColumn("node", _node("way", "letters", F.lit(depth))))
        shared = states.groupBy("node").count().where("count > 1")
        states = stored(states.join(shared, "node", "left").where(F.col("count").isNotNull() | (2 * depth < size))
                        .drop("node", "count"), "trie-states")
        levels.append(states.withColumn("depth", F.lit(depth)))
        if depth >= ends[1] and states.isEmpty():
            break
    return reduce(DataFrame.unionByName, levels)


def _walked(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` by the trie, each pair once.

    From every state the walk goes on over edges with another letter than the word's,
    which is replaced (by a later letter) or follows the new one. Edges are kept with
    the two letters behind them, so only those are taken that lead on. Then all of the
    rest has to be equal, and one look at the list of words ends the walk.
    """
    states = _shared_states(words)
    at, size = F.col("depth"), F.length("letters")
    own, letter = F.substr("letters", at + 1, F.lit(1)), F.col("letter")

    def ahead(skipped: int) -> Column:
        return _node("way", "letters", at, F.substr("letters", at + 1 + skipped, F.lit(2)))
    edges = states.where(at < size).select(ahead(1).alias("edge"), own.alias("letter")).distinct()
    moves = states.select("*", F.explode(F.array_compact(F.array(
        F.when(at < size, F.struct(ahead(1).alias("edge"), F.lit(1).alias("skipped"))),
        F.struct(ahead(0).alias("edge"), F.lit(0).alias("skipped"))))).alias("m")).select("way", "letters", "n", "depth", "m.*")
    taken = moves.join(edges, "edge").where((letter > own) | ((F.col("skipped") == 0) & (letter != own)))
    near = F.concat(F.substr("letters", F.lit(1), at), letter, F.substr("letters", at + 1 + F.col("skipped"), size))
    back = F.col("way") == "<"
    found = taken.select(F.when(back, F.reverse("letters")).otherwise(F.col("letters")).alias("word"), "n",
                         F.when(back, F.reverse(near)).otherwise(near).alias("near"))
    return found.join(_as_near(words), "near").select("word", "n", "near", "near_n").distinct()


def _as_near(words: DataFrame) -> DataFrame:
    return words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word hashes of it as it is and without each of its letters."""
    for batch in batches:
        for name, word in zip(batch.column("name").to_pylist(), batch.column("word").to_pylist()):
            points = code_points(word).astype(np.uint64)
            sums = np.zeros(len(points) + 1, np.uint64)
            np.cumsum((points + np.uint64(1)) * powers(len(points)), out=sums[1:])
            without = sums[:-1] + (sums[-1] - sums[1:]) * inverse_powers(2)[1]
            keys = np.unique(mix(np.append(without, sums[-1])))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), name)), pa.array(keys.view(np.int64))], ["name", "key"])


def _compared(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` among long words, each pair once."""
    named = stored(words.select(F.xxhash64("word").alias("name"), "word", "n"), "long-words")
    keys = stored(named.mapInArrow(_shortened, "name long, key long"), "shortened-words")
    pairs = keys.join(keys.withColumnRenamed("name", "other"), "key").where("name < other").select("name", "other").distinct()
    others = named.select(F.col("name").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (pairs.join(named, "name").join(others, "other").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "n", "near", "near_n"))


def near_words(words: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of ``words`` one edit apart, both ways round.

    ``words`` has ``word``, distinct and neither null nor empty, and ``n``, which comes
    back for both.
    """
    size = F.length("word")
    found = _walked(words.where(size <= longest))
    long = stored(words.where(size >= longest), "long-words")
    if not long.where(size > longest).isEmpty():
        # Pairs that the trie has found already are left to it.
        found = found.unionByName(_compared(long).where((size > longest) | (F.length("near") > longest)))
    return found.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word's chain of ``form`` ends. Every round doubles
    the steps that a word looks ahead."""
    ahead = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        jumped = stored(ahead.join(further, "root", "left")
                        .select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")),
                        "word-roots")
        if jumped.where("moved").isEmpty():
            return jumped.select("word", "root")
        ahead = jumped.select("word", "root")


def group_variants(words: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2,
                   longest: int = LONGEST) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of the words in a corpus.

    ``words`` has one row per occurrence of a ``word``. Words count from ``shortest``
    letters and ``fewest`` occurrences (``n``) on; null and other columns are ignored.
    ``form`` is the commonest of the ``n_near`` near words, ties going to the first in
    code-point order, if it occurs at least ``times`` as often; else null. ``root`` is
    the last word reached by following forms, a word without a form being its own.
    Without words the result is empty.
    """
    if times < 2:
        raise ValueError("with less than twice the occurrences, forms could run in circles")
    counts = stored(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= fewest), "word-counts")
    best = near_words(counts, longest).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    formed = stored(counts.join(best, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")),
                    "word-forms")
    roots = _roots(formed.where("form is not null"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
