"""One query per text operator: it reads the whole table under a folder and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.llm import (
    exact_dedup,
    language_model,
    main_text,
    packing,
    quality_rules,
    repeated_spans,
    sharding,
    simhash_dedup,
    source_mixing,
    token_shards,
    tokenizing,
)
from rockledger.session import new_work_dir

TOKEN_LIMIT = 2048
SHARDS = 8


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 2048-token context."""
    return tokenizing.count_tokens(_documents(spark, folder), tokenizing.tokenizer_file("word_bpe_49k.json"), TOKEN_LIMIT)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture that weighs sources by the root of their size."""
    documents = _documents(spark, folder)
    return source_mixing.mix_sources(documents, source_mixing.tempered_weights(documents))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, and which row of each stays."""
    return exact_dedup.exact_copies(_documents(spark, folder)).drop("text_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ by two bits at most."""
    return simhash_dedup.near_copies(_documents(spark, folder), shingle_words=3, distance=2).drop("text_key")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because an earlier document holds them in 50 equal bytes."""
    return repeated_spans.remove_repeats(_documents(spark, folder)).drop("kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.pack_documents(_documents(spark, folder), tokenizing.tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_boilerplate_lines"),
    )


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability; a seventh of them, chosen by id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_documents(spark, folder), held_out)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 8 shards."""
    return sharding.shard_documents(_documents(spark, folder), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus as written to token shards and read back from them."""
    shards = new_work_dir(spark, "token-shards")
    token_shards.write_tokens(_documents(spark, folder), tokenizing.tokenizer_file("byte_bpe_50k.json"), shards)
    return token_shards.token_offsets(spark, shards)
