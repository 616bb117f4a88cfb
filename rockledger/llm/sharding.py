"""Reproducible shuffled shards: a Feistel permutation over global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.llm.rows import number_rows, text_or_empty

ROUNDS = 4
WALK_LIMIT = 32


def permuted(number: Column, total: Column, seed: int = 0) -> Column:
    """The place of row `number` (0 to total - 1) in a pseudo-random permutation.

    A Feistel network permutes the grid of a x b cells, where a is the rounded-up
    root of `total` and b just large enough. The few places beyond `total` are
    left by cycle walking: permute again until the place is in range. Both
    directions need only the row number, the total and the seed. Fewer than a
    cells lie outside, so a walk beyond WALK_LIMIT steps is impossible for small
    totals and practically so for large ones; it would end the job with an error.
    """
    a = F.greatest(F.ceil(F.sqrt(total.cast("double"))), F.lit(1))
    b = F.greatest(F.ceil(total / a), F.lit(1))

    def once(x: Column) -> Column:
        left, right = F.floor(x / b), F.pmod(x, b)
        for i in range(ROUNDS):
            if i % 2 == 0:
                left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), a), a)
            else:
                right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), b), b)
        return left * b + right

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK_LIMIT)),
        once(number),
        lambda x, _: F.when(x < total, x).otherwise(once(x)),
    )
    return walked


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Deal all documents into shards in a shuffled order that a seed reproduces.

    Rows are numbered by a hash of doc_id and text, the numbers are permuted, and
    place p goes to shard p mod `shards`, slot p div `shards`. So shards differ
    by one row at most and slots have no gaps. NULL texts count as empty;
    repeated rows and rows without doc_id are dealt like any other; an empty
    table gives no rows.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard, slot.
    """
    text = text_or_empty()
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("spread", F.xxhash64("doc_id", "text_crc32", "size"))
    placed = number_rows(rows, [], "spread").withColumn(
        "place", permuted(F.col("row_rank"), F.col("group_rows"), seed)
    )
    in_range = F.when(F.col("place") < F.col("group_rows"), F.col("place")).otherwise(
        F.raise_error(F.lit("cycle walking did not end; use another seed")).cast("long")
    )
    return placed.withColumn("place", in_range).select(
        "doc_id",
        "size",
        "text_crc32",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"),
    )
