"""Turns a raw document table into packed training batches.

The stages run in order, and each works on all that the one before it kept:

1. language: texts without a recognisable language go.
2. toxicity: toxic texts go.
3. near duplicates: of texts that are nearly the same, the one with the
   smallest doc_id stays.
4. repeated passages: runs of 20 words seen before are cut out of the texts.
5. packing: every remaining text gets its place in padded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import jobs, language, ngram_join, packing, repeats, toxicity
from folio.session import work_dir


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts whose language the classifier tells with a probability of half or
    more. Null texts and texts without letters have none."""
    identify = language.predictor(jobs.fitted_language_model(docs))
    return docs.filter(identify("text")["score"] >= 0.5)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with a toxicity score below one half."""
    score = toxicity.scorer(jobs.fitted_toxic_lexicon(docs, jobs.table(spark, sf_dir, "labels")))
    return docs.filter(score("text") < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first text of each class of similar texts."""
    first = ngram_join.similar_texts(docs).filter("class_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All texts, without the passages that occurred earlier."""
    kept = repeats.without_repeats(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each piece of text with its batch and place."""
    return packing.packed(docs.select("doc_id", jobs.word_tokens().alias("n_tokens")))


STAGES = [
    ("language", with_language),
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in `sf_dir`. Each result is written
    to the shared work folder and read back, so a lost executor costs no more
    than the stage that is running."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
