from pyspark.sql import Window
from pyspark.sql import functions as F

from rockledger.operators.registry import status_history


def test_history_does_not_depend_on_shuffle_reuse(spark):
    n = F.xxhash64("id")
    rows = spark.range(300_000).select(
        F.format_string("W%05d", F.pmod(n, F.lit(20_000))).alias("uwi"), F.col("id").alias("row_id"),
        F.date_add(F.lit("2019-01-01").cast("date"), F.pmod(F.shiftright(n, 20), F.lit(2_000)).cast("int")).alias("status_date"),
        F.element_at(F.array(*map(F.lit, ["LOC", "DR", "COOP"])), (F.pmod(F.shiftright(n, 40), F.lit(3)) + 1).cast("int")).alias("status"),
    )
    w = Window.partitionBy("well_key").orderBy("status_date", "row_id")
    changes = (
        rows.withColumnRenamed("uwi", "well_key")
        .withColumn("prev_status", F.lag("status").over(w))
        .filter(~F.col("status").eqNullSafe(F.col("prev_status")))
    )
    plain = changes.select(
        "well_key", "row_id", "status", "status_date", "prev_status",
        F.datediff("status_date", F.lag("status_date").over(w)).alias("days_since_prev"),
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = status_history(rows, partitions=16).checkpoint()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got.count() == plain.count()
    assert got.exceptAll(plain).isEmpty()
