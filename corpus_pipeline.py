"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

Each stage is a function of (spark, docs, sf_dir). Its result is written as
Parquet in the shared checkpoint folder and read again as the next stage's docs,
so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rockledger.llm import exact_dedup, packing, quality_rules, simhash_dedup, source_mixing, tokenizing
from rockledger.session import new_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out boilerplate lines and the documents that the quality rules reject."""
    return quality_rules.clean_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs, shingle_words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds the sources' target weights."""
    return source_mixing.mixed_documents(docs, source_mixing.tempered_weights(docs), position="mix_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048 that follow the mixture."""
    return packing.pack_documents(docs, tokenizing.tokenizer_file("byte_bpe_50k.json"), order="mix_position")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
