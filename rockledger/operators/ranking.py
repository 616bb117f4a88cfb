"""Row numbers and running totals over a total order without gathering the rows into one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task. Instead, the rows are range-partitioned on the order (Spark samples the
keys to pick boundaries, so partitions hold contiguous, similar-sized key
ranges), each partition is sorted and numbered locally, and every row is
shifted by the number of rows in all earlier partitions. The per-partition
counts have one row per partition, a size fixed by the partition count, so
they are the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rockledger.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33 and the
# record's position within its partition below it.
_PARTITION_SHIFT = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank_no",
                      partitions: int | None = None) -> DataFrame:
    """Add `name` = 1..n following `order`, which must be a total order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    pid = F.spark_partition_id()
    checkpoint_root(df.sparkSession)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            pid.alias("_part"),
            (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _PARTITION_SHIFT) + 1).alias("_local"),
        )
        .checkpoint()  # a second range partitioning could choose other boundaries
    )
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_rows"))
    # One row per partition: the running total over partition order is bounded.
    offsets = sizes.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset")
    )
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns, (F.col("_local") + F.col("_offset")).alias(name)
    )


def running_totals(df: DataFrame, order: list[Column], columns: list[str], partitions: int | None = None) -> DataFrame:
    """Replace each of `columns` by its total over all rows up to this one in `order`, which must be a total order.

    As with row numbers, each range of the order adds up its own rows and then the
    totals of the ranges before it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_all_{c}") for c in columns])
    offsets = sums.select("_part", *[F.coalesce(F.sum(f"_all_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    here = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c).over(here) + F.col(f"_before_{c}") for c in columns}
    return ranged.join(F.broadcast(offsets), "_part").select(*[totals[c].alias(c) if c in totals else F.col(c) for c in df.columns])
