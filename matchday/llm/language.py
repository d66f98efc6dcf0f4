"""Language identification with string kernels.

Two texts are as similar as the character n-grams they share: the kernel
counts the n-grams of 1 to 4 characters present in both, over the geometric
mean of how many each has. Learning compares texts with a few hundred landmark
texts only (the Nystrom method) and fits one ridge regression per language.
Scoring multiplies a batch's n-gram presence matrix with the landmarks' and the
regression's coefficients; as both are fixed, their product is taken once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .grouped import small_batches
from .wordhash import LETTER, code_points, slices

GRAMS = (1, 2, 3, 4)
SLOTS = 1 << 17
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # SLOTS x languages


def _letters(text: str) -> np.ndarray:
    """Code points with letters in lower case; each run of anything else is one space."""
    points = code_points(f" {text.lower()} ")
    plain = LETTER[np.minimum(points, len(LETTER) - 1)]
    points = np.where(plain, points, 32)
    keep = np.ones(len(points), bool)
    keep[1:] = plain[1:] | plain[:-1]
    return points[keep]


def _present(points: np.ndarray) -> np.ndarray:
    """Slots of the n-grams that occur in a text."""
    seen = np.zeros(SLOTS, bool)
    rolled = np.zeros(len(points), np.uint64)
    for n in range(1, GRAMS[-1] + 1):
        rolled = rolled[:len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1:] + np.uint64(1)
        if n in GRAMS:
            spread = rolled * np.uint64(0x9E3779B97F4A7C15)
            seen[spread >> np.uint64(64 - 17)] = True
        if len(points) <= n:
            break
    return np.flatnonzero(seen)


def _product(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Presence matrix times ``weights``, rows scaled to unit length."""
    sizes = np.array([len(r) for r in rows])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return np.add.reduceat(weights[np.concatenate(rows)], starts) / np.sqrt(sizes)[:, None]


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 200, ridge: float = 0.1) -> LanguageModel:
    """Fit on texts in a fixed order; the first ``landmarks`` are the landmarks."""
    names = sorted(set(languages))
    rows = [_present(_letters(t)) for t in texts]
    marks = np.zeros((SLOTS, min(landmarks, len(rows))), np.float32)
    for i in range(marks.shape[1]):
        marks[rows[i], i] = 1 / np.sqrt(len(rows[i]))
    kernel = np.concatenate([_product(rows[i:i + 16], marks) for i in range(0, len(rows), 16)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[:marks.shape[1]])
    used = values > 1e-6 * values[-1]
    whiten = vectors[:, used] / np.sqrt(values[used])
    features = kernel @ whiten
    targets = np.array([[1.0 if lang == name else -1.0 for name in names] for lang in languages])
    balance = 1 / np.sqrt((targets > 0).sum(0))[np.argmax(targets, 1)]
    scaled = features * balance[:, None]
    solved = np.linalg.solve(scaled.T @ scaled + ridge * np.mean(balance ** 2) * np.eye(features.shape[1]),
                             scaled.T @ (targets * balance[:, None]))
    return LanguageModel(names, marks @ (whiten @ solved).astype(np.float32))


def _predictor(model: LanguageModel):
    def predict(texts: pa.Array) -> pa.Array:
        best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for begin, end in slices(texts):
            points = [_letters(t or "") for t in texts.slice(begin, end - begin).to_pylist()]
            known = [i for i, p in enumerate(points) if len(p) > 1]
            if known and model.languages:
                values = _product([_present(points[i]) for i in known], model.weights)
                likely = np.exp(4 * (values - values.max(1, keepdims=True)))
                likely /= likely.sum(1, keepdims=True)
                for i, row in zip(known, likely):
                    best[begin + i] = model.languages[int(row.argmax())]
                    score[begin + i] = row.max()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang_pred", "score"])
    return F.arrow_udf(predict, "lang_pred string, score double")


def training_rows(documents: DataFrame, rows_per_language: int) -> DataFrame:
    """At most ``rows_per_language`` labelled texts of each language, drawn by a
    hash of the text, so that the same rows give the same sample."""
    draw = F.struct(F.xxhash64("text").alias("draw"), "text")
    counts = documents.where("lang is not null and text rlike '\\\\p{L}'").select("lang", draw.alias("row"))
    total = {r["lang"]: r["count"] for r in counts.groupBy("lang").count().collect()}
    parts = [F.when(F.col("lang") == lang, 2.0 * rows_per_language / n) for lang, n in total.items()]
    share = F.coalesce(*parts, F.lit(1.0)) if parts else F.lit(1.0)
    thinned = counts.where(F.abs(F.col("row.draw") / 2.0 ** 63) < share)
    window = F.row_number().over(Window.partitionBy("lang").orderBy("row"))
    return thinned.withColumn("place", window).where(F.col("place") <= rows_per_language).select("lang", "row.*")


def learn_languages(documents: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of a bounded sample of ``documents``."""
    rows = sorted(training_rows(documents, rows_per_language).collect(), key=lambda r: r["draw"])
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    return fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])


def language_of(text: str | Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text; see :func:`predict_languages`."""
    return _predictor(model)(text)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. Columns of
    these two names that ``documents`` may have are replaced.
    """
    small_batches(documents.sparkSession)
    return (documents.withColumn("lang_pred", language_of("text", model))
            .withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")}))


def held_out(remainder: int, parts: int):
    """Whether crc32 of the ``doc_id``'s text falls into one of ``parts`` folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every stored document; a fifth is held out."""
    documents = (read_table(spark, tables_dir, "documents")
                 .select("doc_id", "text", "lang", held_out(0, 5).alias("held_out")))
    model = learn_languages(documents.where("not held_out"))
    return (predict_languages(documents.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
