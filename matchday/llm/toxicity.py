"""Toxicity by multiple-instance learning.

A document is a bag of sentences, and only documents carry labels. A sentence's
probability of being toxic is a logistic function of the words in it; a document
is toxic unless all its sentences are harmless (noisy-or). Fitting the documents'
labels through that formula teaches the model which sentences are to blame, so
it also locates them.

Words count with their first letters too, so that a model knows inflected forms
of a stem. Only words that toxic documents use markedly more often get a weight,
and weights are never negative: no harmless word excuses a sentence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .grouped import small_batches
from .language import held_out
from .wordhash import letter_words, slices

SLOT_BITS = 18
THRESHOLD = 0.7
#: Leading letters of longer words that count as words of their own.
STEMS = (4, 5, 6, 7)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per slot
    bias: float


@dataclass
class Sentences:
    """Sentences of several texts, and the slots of the words in them."""

    slots: np.ndarray
    of_slot: np.ndarray  # the sentence that each slot is in
    texts: np.ndarray  # the text of each sentence
    begins: np.ndarray  # position of each sentence's first letter in its text


def split_sentences(texts: list[str]) -> Sentences:
    """Words are runs of letters in lower case; sentences end at ``.``, ``!``, ``?``
    or a line break. Sentences without a word are left out."""
    words = letter_words(texts)
    if not len(words.first):
        none = np.zeros(0, np.int64)
        return Sentences(none, none, none, none)
    slots, of_word = [], []
    for letters in (None, *STEMS):
        longer = np.flatnonzero(words.last - words.first > (letters or 0))
        slots.append(words.hashes(longer, letters) >> np.uint64(64 - SLOT_BITS))
        of_word.append(longer)
    ends = np.zeros(len(words.points) + 1, np.int64)
    for mark in ".!?\n":
        ends[1:] += words.points == ord(mark)
    np.add.at(ends, words.texts[1:-1], 1)
    new = np.diff(np.cumsum(ends)[words.first], prepend=-1) != 0
    starts = words.first[new]
    of_text = np.searchsorted(words.texts, starts, side="right") - 1
    return Sentences(np.concatenate(slots).astype(np.int64), (np.cumsum(new) - 1)[np.concatenate(of_word)],
                     of_text, starts - words.texts[of_text])


def _telling(found: Sentences, weights: np.ndarray) -> Sentences:
    """Only slots with a weight, each once a sentence."""
    hits = np.flatnonzero(weights[found.slots])
    pairs = np.unique(found.of_slot[hits] * len(weights) + found.slots[hits])
    return Sentences(pairs % len(weights), pairs // len(weights), found.texts, found.begins)


def _odds(found: Sentences, weights: np.ndarray, bias: float) -> np.ndarray:
    return np.bincount(found.of_slot, weights[found.slots], minlength=len(found.texts)) + bias


def _harmless(odds: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """Logarithm of the probability that a text has no toxic sentence."""
    return -np.bincount(texts, np.logaddexp(0, odds), minlength=n)


def _chance(odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -odds))


def _marks(with_it: np.ndarray, toxic_with_it: np.ndarray, y: np.ndarray, least: float = 16.0) -> np.ndarray:
    """Slots that toxic documents hold more often, by a likelihood-ratio test on the
    numbers of documents, and of toxic ones, that hold each slot."""
    n, base = len(y), y.mean()

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-300) / np.maximum(expected, 1e-300))

    ratio = 2 * (part(toxic_with_it, with_it * base) + part(with_it - toxic_with_it, with_it * (1 - base))
                 + part(y.sum() - toxic_with_it, (n - with_it) * base)
                 + part(n - y.sum() - with_it + toxic_with_it, (n - with_it) * (1 - base)))
    return (ratio >= least) & (toxic_with_it > with_it * base)


def _telling_sentences(texts: list[str], y: np.ndarray) -> tuple[np.ndarray, Sentences]:
    """Marks of toxic documents, and the sentences of all ``texts`` with only those.

    Texts are split a few at a time, and twice, so that their words never stand in
    memory together.
    """
    size, few = 1 << SLOT_BITS, 100
    with_it, toxic_with_it = np.zeros(size), np.zeros(size)
    for start in range(0, len(texts), few):
        found = split_sentences(texts[start:start + few])
        pairs = np.unique(found.texts[found.of_slot] * size + found.slots)
        with_it += np.bincount(pairs % size, minlength=size)
        toxic_with_it += np.bincount(pairs % size, y[start + pairs // size], minlength=size)
    marks = _marks(with_it, toxic_with_it, y).astype(float)
    parts, sentences = [], 0
    for start in range(0, len(texts), few):
        found = _telling(split_sentences(texts[start:start + few]), marks)
        parts.append((found.slots, found.of_slot + sentences, found.texts + start, found.begins))
        sentences += len(found.texts)
    return marks, Sentences(*(np.concatenate(p) for p in zip(*parts)))


def fit_toxicity(texts: list[str], labels: list[int], toxic_share: float = 0.3,
                 rounds: int = 150, penalty: float = 1e-4) -> ToxicityModel:
    """Maximum likelihood of the documents' labels, with a penalty on the weights.

    Toxic documents together weigh ``toxic_share``, however few they are.
    """
    y, n = np.asarray(labels, float), len(texts)
    weights, found = _telling_sentences(texts, y)
    share = np.where(y > 0, toxic_share / max(y.sum(), 1), (1 - toxic_share) / max(n - y.sum(), 1))
    value = np.append(weights, -8.0)
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, rounds + 1):
        odds = _odds(found, value[:-1], value[-1])
        harmless = np.minimum(_harmless(odds, found.texts, n), -1e-12)
        pull = np.where(y > 0, np.exp(harmless) / -np.expm1(harmless), -1.0) * share
        per_sentence = pull[found.texts] * _chance(odds)
        slope = np.append(np.bincount(found.slots, per_sentence[found.of_slot], minlength=len(weights)),
                          per_sentence.sum()) - penalty * np.append(value[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        value += 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        value[:-1] = np.where(weights > 0, np.maximum(value[:-1], 0), 0)
        value[-1] = min(value[-1], -8.0)
    return ToxicityModel(value[:-1].astype(np.float32), float(value[-1]))


def _scorer(model: ToxicityModel):
    def score(texts: pa.Array) -> pa.Array:
        scores, worst, odds_of_worst = np.zeros(len(texts)), np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for begin, end in slices(texts):
            rows = [t or "" for t in texts.slice(begin, end - begin).to_pylist()]
            found = split_sentences(rows)
            odds = _odds(_telling(found, model.weights), model.weights, model.bias)
            scores[begin:end] = -np.expm1(_harmless(odds, found.texts, len(rows)))
            order = np.lexsort((-found.begins, odds))
            worst[begin + found.texts[order]] = found.begins[order]
            odds_of_worst[begin + found.texts[order]] = _chance(odds[order])
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(worst), pa.array(odds_of_worst)],
                                          ["score", "worst_at", "worst_score"])
    return F.arrow_udf(score, "score double, worst_at long, worst_score double")


def learn_toxicity(documents: DataFrame, labels: DataFrame, rows_per_label: int = 3000) -> ToxicityModel:
    """Learn from the texts of at most ``rows_per_label`` documents of each label,
    drawn by a hash of the text. A model without both labels calls nothing toxic.

    The draw shuffles ids and hashes only. The few rows drawn are then sent to the
    documents to fetch their texts.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("draw"), "text")
    labelled = texts.drop("text").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), -20.0)
    share = F.when(F.col("toxic") == 1, 2.0 * rows_per_label / total[1]).otherwise(2.0 * rows_per_label / total[0])
    place = F.row_number().over(Window.partitionBy("toxic").orderBy("draw"))
    drawn = (labelled.where(F.abs(F.col("draw") / 2.0 ** 63) < share).withColumn("place", place)
             .where(F.col("place") <= rows_per_label)
             .groupBy("toxic", "draw").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")))
    rows = (texts.join(F.broadcast(drawn), ["doc_id", "draw"])
            .groupBy("draw", "toxic", "copies").agg(F.first("text").alias("text")).collect())
    rows = [r for r in sorted(rows, key=lambda r: (r["draw"], r["toxic"])) for _ in range(r["copies"])]
    return fit_toxicity([r["text"] or "" for r in rows], [r["toxic"] for r in rows])


def toxicity_of(text: str | Column, model: ToxicityModel) -> Column:
    """``score``, ``worst_at`` and ``worst_score`` of a text; see :func:`score_toxicity`."""
    return _scorer(model)(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1), ``worst_at`` (where the likeliest toxic
    sentence starts, in code points from 0) and ``worst_score`` (its probability).

    Only ``text`` counts. A text without words, or null, scores 0. Columns of
    these names that ``documents`` may have are replaced.
    """
    small_batches(documents.sparkSession)
    return (documents.withColumn("score", toxicity_of("text", model))
            .withColumns({"worst_at": F.col("score.worst_at"), "worst_score": F.col("score.worst_score"),
                          "score": F.col("score.score")}))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document; a third of them is held out of learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out(1, 3).alias("held_out"))
    model = learn_toxicity(documents.where("not held_out"), read_table(spark, tables_dir, "labels"))
    return (score_toxicity(documents, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                    "worst_at", "worst_score"))
