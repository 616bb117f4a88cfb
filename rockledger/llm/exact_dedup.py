"""Exact duplicates of texts, with very frequent texts settled before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rockledger.llm.rows import WHITE_SPACE, only_rows, text_key, text_or_empty
from rockledger.session import checkpoint_root

COUNTERS = 1024


def text_digest() -> Column:
    """SHA-256 of the text after each run of white space became one space."""
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(), WHITE_SPACE, " "), 256))


def misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Summarise a stream of `digest` values by at most `counters` (digest, count) rows.

    Whenever more values are held, the count of the first one too many is taken
    off all counts. A value that makes up more than 1/counters of the stream is
    always among those left.
    """
    held = pd.Series(dtype="int64")
    for batch in batches:
        held = pd.concat([held, batch["digest"].value_counts()]).groupby(level=0).sum()
        if len(held) > counters:
            held = held - held.nlargest(counters + 1).iloc[-1]
            held = held[held > 0]
    yield pd.DataFrame({"digest": held.index, "count": held.to_numpy()})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most `counters` digests, among them every one held by over 2/counters of all rows."""
    found = digests.select("digest").mapInPandas(lambda b: misra_gries(b, counters), "digest binary, count long")
    total = found.groupBy("digest").agg(F.sum("count").alias("count"))
    return total.orderBy(F.desc("count"), "digest").limit(counters).select("digest")


def exact_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Find the groups of equal texts and the one row of each that stays.

    Texts are equal when they agree after each run of ASCII white space is one
    space; NULL counts as empty. The row with the smallest doc_id stays; a NULL
    doc_id comes last, and of rows that repeat a doc_id one stays.

    Digests are written once to the checkpoint folder. Misra-Gries summaries of
    all partitions name the digests that could be hot; their exact counts and
    winners (`counters` rows at most) are broadcast and settle these rows in
    place. Only the rest is shuffled by digest, where no group is large.

    Returns doc_id, keep_id, group_size, kept, text_sha256, text_key.
    """
    checkpoint_root(documents.sparkSession)
    digests = documents.select(
        "doc_id", text_digest().alias("digest"), text_key().alias("text_key")
    ).withColumn("row_no", F.monotonically_increasing_id()).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")
    winners = (
        digests.join(F.broadcast(frequent_digests(digests, counters)), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(first).alias("winner"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .checkpoint()
    )
    hot = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (
        digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .withColumn("winner", F.min(first).over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return hot.unionByName(rest).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    return only_rows(documents, exact_copies(documents, counters).filter("kept"))
