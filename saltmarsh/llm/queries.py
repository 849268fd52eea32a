"""Jobs over a folder of tables: each applies one operator to its whole table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (cosine_search, inner_product_search, mixing, packing, quality, repeats, simhash, surrogates, token_counts,
               toxicity)
from .tables import crc_remainder, read


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan context lengths and training budgets."""
    return token_counts.document_token_counts(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def _split_by_label(spark: SparkSession, folder: str, label: str, modulus: int, held_out: int):
    """The documents with their held-out mark, and the labels that may be learned from."""
    mark = crc_remainder("doc_id", modulus) == held_out
    labels = read(spark, folder, "labels").where(~mark).select("doc_id", F.col(label).alias("label"))
    return read(spark, folder, "documents").select("doc_id", "text", mark.alias("held_out")), labels


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of the learning, to measure it."""
    documents, labels = _split_by_label(spark, folder, "toxic", 3, 1)
    scored = toxicity.add_score(documents, toxicity.learn(documents, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out of the training, to measure it."""
    documents, labels = _split_by_label(spark, folder, "quality", 5, 0)
    scored = quality.score(documents, quality.train(documents, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near copies that it belongs to."""
    return simhash.near_duplicate_groups(read(spark, folder, "documents"))


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources at target weights takes, and in which order."""
    return mixing.mixing_plan(read(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one holds."""
    left = repeats.remove_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates: the session's ``spark.saltmarsh.surrogateKey``, or a key for trials."""
    return spark.conf.get("spark.saltmarsh.surrogateKey", "trial key")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and the places where that was."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.pseudonymize(documents, surrogate_key(spark))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, exactly."""
    return inner_product_search.top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours by cosine of every fiftieth vector, approximately."""
    return cosine_search.nearest_by_cosine(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
