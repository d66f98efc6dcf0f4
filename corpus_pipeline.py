"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept, decides on all of
them, and hands on a table with the same columns; the last one adds token ids.
Between stages the documents are written as Parquet and read again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.grouped import small_batches
from matchday.llm.language import UNDETERMINED, language_of, learn_languages
from matchday.llm.mixing import mix_sources
from matchday.llm.near_duplicates import drop_near_duplicates
from matchday.llm.sentencepiece_codec import encode_texts, read_model
from matchday.llm.toxicity import THRESHOLD, learn_toxicity, toxicity_of
from matchday.session import stored
from matchday.sources.tables import read_table

#: The least probability of the predicted language. Below it the other languages
#: together are likelier, as for single words and strings of random letters.
LANGUAGE_SCORE = 0.5


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those that have no letters, and
    those whose predicted language scores below ``LANGUAGE_SCORE``. All languages that
    the labels name are welcome. Without labels every text with letters stays."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    small_batches(spark)
    found = docs.withColumn("_language", language_of("text", model))
    sure = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= LANGUAGE_SCORE)
    return found.where(sure).select(*docs.columns)


def without_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model learned from the labels calls toxic."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    small_batches(spark)
    return docs.withColumn("_toxicity", toxicity_of("text", model)).where(F.col("_toxicity.score") < THRESHOLD).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target sizes."""
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mix_sources(docs).where("copies > 0").withColumn("copy", copies).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, read_model()).drop("parity", "restored")


STAGES = [
    ("language", with_language),
    ("toxicity", without_toxicity),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
