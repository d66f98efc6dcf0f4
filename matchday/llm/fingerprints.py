"""Document fingerprints from spot signatures.

Common words ("the", "is") occur all over running text but rarely in menus or
adverts. Each occurrence is an anchor, and the content words that follow it form
a chain, its signature. A fingerprint is the set of a text's signatures. It hardly
changes when a text is reframed, and texts that share passages share signatures.

Fingerprints are compared by Jaccard similarity. Two sets can't be more alike
than the shorter is long in relation to the longer, so fingerprints are
partitioned by length, and pairs that can't reach the wanted similarity are
pruned without a look at the signatures.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .grouped import small_batches
from .wordhash import letter_words, mix, slices

#: Common words of English, German, French and Spanish.
ANCHORS = tuple("""
the a an of to and in is was it for on that with as are be at by this or from
der die das und den von zu mit sich des auf für ist im dem nicht ein eine auch
de la le et les un une du que est pour qui dans par sur au plus pas avec
el en y los se del las con una su para es al lo como más o pero
""".split())
CHAIN = 2
GAP = 2
#: Words without a common one among them, from which on neighbours form signatures.
BARE = 8


def signatures(texts: list[str], anchors: np.ndarray, chain: int = CHAIN, gap: int = GAP) -> list[np.ndarray]:
    """The distinct signatures of each text, sorted.

    A signature is an anchor and ``chain`` content words behind it, ``gap`` words
    apart; at the end of a text it has fewer. Where no common word is among the last
    ``BARE``, each word forms a signature with the next one, so that lists and names have
    some too. As only the words around it decide on a signature, an edit changes those
    near it and no others. An only word is a signature, and a text without words has none.
    """
    words = letter_words(texts)
    hashes = words.hashes()
    if not len(hashes):
        return [np.zeros(0, np.uint32) for _ in texts]
    offsets = np.searchsorted(words.first, words.texts)
    common, place = np.isin(hashes, anchors), np.arange(len(hashes))
    owner = np.searchsorted(offsets, place, side="right") - 1
    begins, ends = offsets[owner], offsets[owner + 1]
    values, content = hashes.copy(), np.flatnonzero(~common)
    after = np.searchsorted(content, place, side="right")
    for step in range(chain):
        at = after + step * gap
        inside = common & (at < len(content))
        inside[inside] = content[at[inside]] < ends[inside]
        values = mix(values)
        values[inside] += hashes[content[at[inside]]]
    seen = np.concatenate([[0], np.cumsum(common)])
    bare = (seen[1:] == seen[np.maximum(place - BARE + 1, begins)]) & ((place + 1 < ends) | (ends - begins == 1))
    following = np.flatnonzero(bare & (place + 1 < ends))
    values[following] += hashes[following + 1]
    spots = np.flatnonzero(common | bare)
    values = (mix(values[spots]) >> np.uint64(32)).astype(np.uint32)
    cuts = np.searchsorted(spots, offsets)
    return [np.unique(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _anchors() -> np.ndarray:
    return letter_words([" ".join(ANCHORS)]).hashes()


def _encoded(signed: np.ndarray) -> str:
    return base64.b64encode(signed.tobytes()).decode()


def fingerprint(text: str | Column) -> Column:
    """A text's fingerprint: its sorted 32-bit signatures in base 64, empty for a
    text that is null or has no word. Equal texts have equal fingerprints."""
    anchors = _anchors()

    def encode(texts: pa.Array) -> pa.Array:
        found = []
        for begin, end in slices(texts):
            rows = [t or "" for t in texts.slice(begin, end - begin).to_pylist()]
            found += map(_encoded, signatures(rows, anchors))
        return pa.array(found, pa.string())
    return F.arrow_udf(encode, "string")(text)


def length_class(fingerprint: str | Column, at_least: float) -> Column:
    """The partition of a fingerprint by its number of signatures. Two fingerprints
    that are ``at_least`` so alike are in the same or in adjacent partitions."""
    count = F.greatest(F.octet_length(F.unbase64(fingerprint)) / 4, F.lit(1.0))
    # Whole quotients may come out a little too small.
    return F.floor(F.log(count) / -math.log(at_least) + 1e-9).cast("int")


def jaccard(one: np.ndarray, two: np.ndarray, at_least: float = 0.0) -> float:
    """Similarity of two sorted sets of signatures, or 0 where it is below
    ``at_least``. Two empty sets are alike (1), an empty and another one are not."""
    if min(len(one), len(two)) < at_least * max(len(one), len(two)):
        return 0.0
    both = np.sort(np.concatenate([one, two]))
    common = int((both[1:] == both[:-1]).sum())
    score = common / (len(both) - common) if len(both) else 1.0
    return score if score >= at_least else 0.0


def likeness(left: str | Column, right: str | Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, or 0 where it is below ``at_least``."""
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        sets = ([np.frombuffer(base64.b64decode(f or ""), np.uint32) for f in side.to_pylist()] for side in (a, b))
        return pa.array([jaccard(one, two, at_least) for one, two in zip(*sets)], pa.float64())
    return F.arrow_udf(compare, "double")(left, right)


def similar_to(documents: DataFrame, queries: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``(query_id, doc_id, likeness)`` of the documents like one of the ``queries``.

    Both have ``doc_id`` and ``text``. Documents meet the queries of their own and
    the adjacent length partitions that share a signature with them, so only the
    number of queries, not of pairs among the documents, decides the work.
    """
    signature = F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.length("bits") / 8 - 1, F.lit(0)).cast("int")),
        lambda i: F.substr("bits", i * 8 + 1, F.lit(8)))))
    known = [d.select("doc_id", fingerprint("text").alias("fingerprint")).where("fingerprint <> ''")
             .withColumns({"part": length_class("fingerprint", at_least), "bits": F.hex(F.unbase64("fingerprint"))})
             for d in (documents, queries)]
    rows = known[0].select("doc_id", "fingerprint", "part", signature.alias("signature"))
    asked = (known[1].select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("asked"), "part",
                             signature.alias("signature"))
             .withColumn("part", F.explode(F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1))))
    pairs = rows.join(asked, ["part", "signature"]).select("query_id", "doc_id", "asked", "fingerprint").distinct()
    return (pairs.where("query_id <> doc_id").withColumn("likeness", likeness("asked", "fingerprint", at_least))
            .where("likeness > 0").select("query_id", "doc_id", "likeness"))


def edit_robustness(texts: DataFrame) -> DataFrame:
    """How much of a fingerprint survives an edit, and how like the next one it is.

    ``texts`` has ``doc_id``, ``text``, ``edited`` and ``following`` (the next
    document's text). Null texts count as empty; an empty text is like another empty one
    (1) and unlike all others (0). Rows that repeat come back as often.
    """
    small_batches(texts.sparkSession)
    anchors = _anchors()

    def compare(*columns: pa.Array) -> pa.Array:
        rows = []
        longest = pc.max_element_wise(*[pc.binary_length(c) for c in columns])
        for begin, end in slices(columns[0], lengths=longest):
            sets = [signatures([t or "" for t in c.slice(begin, end - begin).to_pylist()], anchors) for c in columns]
            rows += [(_encoded(own), _encoded(edited), jaccard(own, edited), jaccard(own, following))
                     for own, edited, following in zip(*sets)]
        names = ["fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)] if rows else
                                          [pa.array([], t) for t in (pa.string(), pa.string(), pa.float64(), pa.float64())], names)

    marks = F.arrow_udf(compare, "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return (texts.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"), marks("text", "edited", "following").alias("marks"))
            .select("doc_id", "n_chars", "edited_sha256", "marks.*"))
