"""Training corpus from raw documents: filter, deduplicate, decontaminate, tokenise.

Every stage takes the session, the documents that the stage before it kept and
the folder of the tables, and returns a DataFrame. :func:`run` writes each
stage's result to shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radlens.llm import byte_pairs, decontamination, exact_dedup, quality_model, similarity_join
from radlens.llm.tables import corpus_table, settled


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return quality_model.drop_poor(docs, corpus_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every distinct text."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group whose five-word shingles are linked at a similarity of 0.8."""
    return similarity_join.drop_similar(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    return byte_pairs.encode_and_decode(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = corpus_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = settled(stage(spark, docs, folder), f"stage-{number}")
    return docs
