"""Interleave sources so that every stretch of the mixture holds the target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.llm.rows import keyed_rows, number_rows, text_key
from rockledger.session import checkpoint_root

BLOCK_ROWS = 16
#: Steps that tell blocks within one slot of the run apart.
STEPS = 16
#: Up to so many sources, their weights are sent to every task instead of shuffled.
BROADCAST_SOURCES = 1_000_000


def tempered_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights (source, weight): each source's document count to a power.

    An exponent of 1 keeps the natural shares and 0 makes all sources equal.
    """
    counts = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count("*").alias("n"))
    return counts.select("source", F.pow("n", F.lit(exponent)).alias("weight"))


def lane_timing(weights: DataFrame) -> DataFrame:
    """What gives the blocks of each source their slots: (source, interval, start, lane, lanes).

    A source of exact weight w gets a block every 1 / w, for as long as the run lasts.
    Sources start at different parts of their interval: the bits of their rank by
    weight, read backwards, spread the starts of sources with similar weights
    evenly, however many there are.
    """
    # A power of two, so that the last digits of the sum do not matter.
    total = weights.agg(F.pow(F.lit(2.0), F.ceil(F.log2(F.sum("weight")))).alias("total"))
    shares = weights.select("source", F.col("weight").cast("double").alias("weight")).crossJoin(F.broadcast(total))
    octave = F.least(F.log2(F.col("total") / F.col("weight")), F.lit(63.0))
    spread = F.shiftleft((octave * (1 << 56)).cast("long"), 2)
    ranked = number_rows(shares.withColumn("spread", spread), [], "spread")
    backwards = F.conv(F.reverse(F.lpad(F.bin(F.col("row_rank") + 1), 40, "0")), 2, 10).cast("double") / (1 << 40)
    return ranked.select(
        "source",
        (F.col("total") * STEPS / F.col("weight")).alias("interval"),
        backwards.alias("start"),
        F.col("row_rank").alias("lane"),
        F.col("group_rows").alias("lanes"),
    )


def block_slot(block: Column) -> Column:
    """The slot of a source's block number `block`, from the columns of lane_timing().

    Slots are unique and in order, but not consecutive.
    """
    return F.floor((block + F.col("start")) * F.col("interval")) * F.col("lanes") + F.col("lane")


def _placed(rows: DataFrame, weights: DataFrame, block_rows: int) -> DataFrame:
    """Rows as keyed_rows() gives them, with block, mix_slot and mix_position."""
    checkpoint_root(rows.sparkSession)
    timing = lane_timing(weights).checkpoint()
    columns = ["interval", "start", "lane", "lanes"]
    listed = timing.filter("source IS NOT NULL").withColumnRenamed("source", "listed_source")
    others = timing.filter("source IS NULL").agg(*(F.max(c).alias(f"other_{c}") for c in columns))
    if timing.count() <= BROADCAST_SOURCES:
        listed = F.broadcast(listed)
    rows = rows.join(listed, F.coalesce("row.source", F.lit("")) == F.col("listed_source"), "left")
    unlisted = F.raise_error(F.concat(F.lit("no weight for source "), F.coalesce("row.source", F.lit("''"))))
    found = {c: F.coalesce(c, f"other_{c}") for c in columns}
    found["lane"] = F.coalesce("lane", "other_lane", unlisted.cast("long"))
    rows = rows.crossJoin(F.broadcast(others)).withColumns(found).drop("listed_source", *(f"other_{c}" for c in columns))
    numbered = number_rows(rows.withColumn("spread", F.xxhash64("row_id", "row_text")), ["lane"], "spread")
    placed = numbered.withColumn("block", F.floor(F.col("row_rank") / block_rows))
    placed = placed.withColumn("mix_slot", block_slot(F.col("block")))
    return placed.withColumn("mix_position", F.col("mix_slot") * block_rows + F.pmod("row_rank", F.lit(block_rows)))


def mix_sources(documents: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every document its place in a mixture with the target weights.

    `weights` (source, weight > 0) lists each source once; the row with a NULL source
    stands for all sources not listed, which then share its weight. Without such a
    row, a source that is not listed is an error. No document is dropped or repeated. Documents of
    a source are shuffled by hash, cut into blocks of `block_rows`, and each
    block takes its slot from the source's exact weight (see lane_timing), so no
    error adds up over a long run. Up to the slot where the first source runs out,
    each source's number of blocks stays within a few of its weighted share; later
    its slots stay empty and the others keep their proportions.
    A NULL source counts as the empty name. An empty table gives no rows.

    Returns doc_id, source, block, slot, position; reading by position gives the mixture.
    """
    narrow = documents.select(F.struct("source").alias("row"), F.col("doc_id").alias("row_id"), text_key().alias("row_text"))
    placed = _placed(narrow, weights, block_rows)
    return placed.select(
        F.col("row_id").alias("doc_id"),
        F.col("row.source").alias("source"),
        "block",
        F.col("mix_slot").alias("slot"),
        F.col("mix_position").alias("position"),
    )


def mixed_documents(
    documents: DataFrame,
    weights: DataFrame,
    block_rows: int = BLOCK_ROWS,
    position: str | None = None,
) -> DataFrame:
    """The documents themselves, with all their columns, in the order of mix_sources().

    `position` names a further column for the place in that order, for readers that do not keep the order of rows.
    """
    placed = _placed(keyed_rows(documents), weights, block_rows)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "mix_position").sortWithinPartitions("mix_position")
    return ordered.select("row.*", *([F.col("mix_position").alias(position)] if position else []))
