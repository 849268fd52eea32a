"""From raw documents to training sequences: filter, deduplicate, pseudonymize, mix and pack.

Each stage takes the documents that the one before it kept and, but for the last, returns documents with
the same columns. Stages are stored in the shared checkpoint folder, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm import mixing, packing, quality, simhash, surrogates
from saltmarsh.llm.queries import surrogate_key
from saltmarsh.llm.tables import free_name, read
from saltmarsh.operators.keys import pin

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = free_name(docs, "_quality")
    scored = quality.score(docs, quality.train(docs, labels), out=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints nearly agree."""
    return simhash.keep_one_of_each_group(docs).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    changed = surrogates.pseudonymize(docs, surrogate_key(spark), found_col=free_name(docs, "_entities"))
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out the sources to their target weights; each stored file is in the order of the mix."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, with their token ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_copies),
    ("surrogates for personal data", replace_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of a folder; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
