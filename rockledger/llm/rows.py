"""Helpers shared by the text operators: white space, row keys and row numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_SPACE_CHARS = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """The text column with NULL read as the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_key(name: str = "text") -> Column:
    """64-bit hash of the text; with doc_id it tells the rows of a table apart."""
    return F.xxhash64(text_or_empty(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it several times inside `body`.

    Without it, an expression that a lambda refers to is evaluated again for
    every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def number_rows(rows: DataFrame, groups: list[str], key: str) -> DataFrame:
    """Number the rows of each group 0, 1, ... in the order of a hash column.

    `key` names a column of evenly spread 64-bit hashes. The leading bits of
    the hash cut every group into ranges that are sorted apart from each other;
    the sizes of the earlier ranges are added afterwards. So a group that holds
    a third of all rows still spreads over all tasks, and the numbers do not
    depend on how many ranges there are. Rows with equal keys are numbered by
    their other columns' hash; rows equal in every column are interchangeable.

    Adds `row_rank` and `group_rows` (rows in the group). NULL is a group of its own.
    """
    spark = rows.sparkSession
    bits = max(6, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    ranged = rows.withColumn("key_range", F.shiftrightunsigned(key, 64 - bits))
    per_range = ranged.groupBy(*groups, "key_range").agg(F.count("*").alias("range_rows"))
    group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = group.orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select(
        *(F.col(g).alias(f"of_{g}") for g in groups),
        F.col("key_range").alias("of_range"),
        F.coalesce(F.sum("range_rows").over(before), F.lit(0)).alias("range_start"),
        F.sum("range_rows").over(group).alias("group_rows"),
    )
    order = Window.partitionBy(*groups, "key_range").orderBy(key, F.xxhash64(*rows.columns))
    same = F.col("key_range") == F.col("of_range")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"of_{g}"))
    return (
        ranged.withColumn("in_range", F.row_number().over(order) - 1)
        .join(starts, same)
        .withColumn("row_rank", F.col("range_start") + F.col("in_range"))
        .drop("key_range", "in_range", "range_start", "of_range", *(f"of_{g}" for g in groups))
    )


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Each whole row as the struct `row`, next to its keys `row_id` and `row_text`.

    The struct keeps every input column, whatever its name, apart from the
    columns that an operator adds.
    """
    return documents.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), text_key().alias("row_text")
    )


def only_rows(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents that `chosen` (doc_id, text_key) names, each once.

    Of rows that repeat both doc_id and text, one stays.
    """
    picked = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_text"))
    same = F.col("row_id").eqNullSafe(F.col("chosen_id")) & (F.col("row_text") == F.col("chosen_text"))
    repeats = Window.partitionBy("row_id", "row_text").orderBy("row_text")
    return (
        keyed_rows(documents)
        .join(picked, same, "left_semi")
        .withColumn("repeat", F.row_number().over(repeats))
        .filter("repeat = 1")
        .select("row.*")
    )
