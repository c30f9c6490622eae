"""From raw documents to token ids for training.

Documents that fail the quality rules go, exact and near copies leave one document each,
sources are mixed by temperature, and the mixture is encoded. Every stage is written as
Parquet on shared storage and read back, so a failed run can be looked at stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, mixing, near_dup, quality_rules
from quarry.llm.tables import documents, stored


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_passing(docs, "v1")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group whose five-word shingles are similar at 80 % or more."""
    return near_dup.keep_one_of_each(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and token_ids of each document, once for each time the mixture reads it.

    Training reads the rows by pass and place. A document is encoded once however often it is read.
    """
    once = docs.groupBy("doc_id", "source", "text").agg(F.count("*").alias("reads"))
    places = mixing.pass_places(F.col("doc_id"), F.col("reads"))
    return bpe.encode_texts(once, bpe.vocabulary_file()).select(
        "doc_id", "source", F.posexplode(places).alias("pass", "place"), "n_tokens", "token_ids")


STAGES = [
    ("quality rules", pass_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
