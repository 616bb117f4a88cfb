"""Current well status kept up to date as registry files arrive.

A streaming aggregation holds, per exact UWI, the row with the latest parsed
status date (NULL dates last) in the state store; in update mode each
micro-batch emits only the wells whose current row changed, and the sink
appends those rows to the table, so no stored file is rewritten. A late filing with an older date loses
the comparison in state and never reaches the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.functions.dates import parse_iso_date

CURRENT_COLUMNS = ["uwi", "status", "status_date", "company"]
ORDER = ["status_date", "row_id"]


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uwi").agg(
        F.max(
            F.struct(
                F.col("status_date").isNotNull().alias("_has"),
                F.col("status_date").alias("_d"),
                F.col("row_id").alias("_row"),
                F.col("status"),
                F.col("status_date"),
                F.col("company"),
            )
        ).alias("w")
    ).select("uwi", "w.status", "w.status_date", "w.company", F.col("w._row").alias("row_id"))
