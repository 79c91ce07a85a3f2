"""Corpus jobs: each takes (spark, root), where root holds one Parquet table
per name, and returns its whole result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (fingerprints, infilling, language, ngram_join, packing, pieces, quality, repeats, secrets,
                       topk, toxicity)
from folio.llm.samples import bounded, labelled_texts, remainder

#: Labelled rows that a classifier is fitted on, at most (about).
FITTING_ROWS = 12_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fitted_language_model(documents: DataFrame, max_rows: int = FITTING_ROWS) -> language.LanguageModel:
    """Fit on documents with a known language, leaving out every fourth by key hash."""
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (remainder("doc_id", 4) != 2))
    return language.learn(bounded(known.select("doc_id", "text", "lang"), "doc_id", max_rows))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, judged from its text alone. `held_out`
    marks the documents that the model never learned from."""
    documents = table(spark, root, "documents")
    identify = language.predictor(fitted_language_model(documents))
    return (documents.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), identify("text").alias("_p"))
            .select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), "_p.score"))


def fitted_quality_net(documents: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> quality.QualityNet:
    return quality.fit(labelled_texts(documents, labels, "quality", remainder("doc_id", 5) != 0, max_rows))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality; 0.3 is enough to pass."""
    documents = table(spark, root, "documents")
    score = quality.scorer(fitted_quality_net(documents, table(spark, root, "labels")))
    return _judged(documents, score("text"), 0.3)


def fitted_toxic_lexicon(documents: DataFrame, labels: DataFrame, max_rows: int = FITTING_ROWS) -> toxicity.Lexicon:
    return toxicity.learn(labelled_texts(documents, labels, "toxic", remainder("doc_id", 5) != 0, max_rows))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document; from 0.5 on it counts as toxic."""
    documents = table(spark, root, "documents")
    score = toxicity.scorer(fitted_toxic_lexicon(documents, table(spark, root, "labels")))
    return _judged(documents, score("text"), 0.5)


def _judged(documents: DataFrame, score, limit: float) -> DataFrame:
    return (documents.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= limit).cast("int")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of similar documents of every document."""
    return ngram_join.similar_texts(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document keeps when runs of 20 words that the corpus
    has shown before are removed, as a digest of the kept words."""
    kept = repeats.without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how it holds against an edit that
    replaces half of the text."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return (fingerprints.edit_stability(documents, fingerprints.learn(documents))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint", "near_edited", "near_next"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten best matches among all embeddings for every hundredth one."""
    vectors = table(spark, root, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    return topk.nearest(vectors, F.col("vec_id") % 100 == 0, 10)


def word_tokens(text: str = "text"):
    """Words and single punctuation marks of a text, counted."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training batches that hold every document."""
    return packing.packed(table(spark, root, "documents").select("doc_id", word_tokens().alias("n_tokens")))


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again.
    `model` is a SentencePiece BPE file; by default the one in TOKENIZER_DIR."""
    vocabulary = pieces.Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encode = pieces.checked_encoder(vocabulary)
    return (table(spark, root, "documents").select("doc_id", encode("text").alias("_made"))
            .select("doc_id", F.size("_made.pieces").alias("n_pieces"), "_made.restored", "_made.pieces"))


def document_secrets(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets in every document: how many of each written form, a digest of
    their places, and the places of all, random strings included. `vocabulary`
    is a tiktoken rank file; by default the one in TOKENIZER_DIR."""
    ranks = secrets.load_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = table(spark, root, "documents").select("doc_id", secrets.finder(ranks)("text").alias("_found"))
    of_kind = lambda kind: F.filter("_found", lambda span: span["kind"] == kind)
    written = secrets.listed(F.filter("_found", lambda span: span["kind"] != secrets.RANDOM))
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS],
                        F.sha2(written.cast("binary"), 256).alias("base_sha256"), secrets.listed(F.col("_found")).alias("spans"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, as digests of the output and
    of the text restored from it."""
    text, key = F.col("text"), F.col("doc_id")
    made = (table(spark, root, "documents").select("doc_id", "text", infilling.form(text, key).alias("form"))
            .select("doc_id", "form", infilling.arranged(text, F.col("form"), key).alias("_made")))
    counted = lambda name: F.when(F.col("form") != infilling.PLAIN, F.col(f"_made.{name}")).alias(name)
    return made.select("doc_id", F.col("_made.units").alias("n"), "form", counted("prefix_chars"),
                       counted("middle_chars"), F.sha2("_made.output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("_made.output"), F.col("form")), 256).alias("restored_sha256"))
