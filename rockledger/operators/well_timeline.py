"""Wells over time: the monthly inventory by status, and what became of approved wells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rockledger.functions.text import SQL_WS_CLASS, strip_ws
from rockledger.operators.registry import well_key
from rockledger.operators.reports import report_week_ending
from rockledger.operators.silver import LOAD_SILVER_REGISTRY_SQL

DRILLED = ["DR"]
PRODUCING = ["COOP", "PROD GAS"]
ABANDONED = ["ABD D", "ABD P", "ABD SWD", "ABD WIW"]


def _dated_statuses(silver_registry: DataFrame) -> DataFrame:
    return silver_registry.filter(F.col("status_date").isNotNull()).select(
        well_key(F.col("uwi")).alias("well"), "status_date", "row_id", F.upper(strip_ws("status")).alias("status")
    )


def monthly_inventory(silver_registry: DataFrame) -> DataFrame:
    """Wells in each status at every month's end: (month_end, status, wells).

    A well changes the counts only in the months in which it gets a new status: plus one for that, minus one for the
    one it leaves. These changes are summed up by month, so no well is repeated for
    the months in between. Each well is first reduced to its last row of a month, which bounds the rows that its
    window holds whatever the number of filings. NULL is a status of its own.
    """
    last = (
        _dated_statuses(silver_registry)
        .groupBy("well", F.last_day("status_date").alias("month_end"))
        .agg(F.max(F.struct("status_date", "row_id", "status"))["status"].alias("status"))
    )
    well = Window.partitionBy("well").orderBy("month_end")
    moves = last.select("month_end", "status", F.lag("status").over(well).alias("left"), (F.row_number().over(well) > 1).alias("moved"))
    entered = F.struct(F.col("status"), F.lit(1).alias("change"))
    left = F.struct(F.col("left").alias("status"), F.lit(-1).alias("change"))
    changes = (
        moves.filter(~F.col("moved") | ~F.col("status").eqNullSafe(F.col("left")))
        .select("month_end", F.inline(F.when(F.col("moved"), F.array(entered, left)).otherwise(F.array(entered))))
        .groupBy("month_end", "status")
        .agg(F.sum("change").alias("change"))
    )
    # From here on there is at most one row for each month and status.
    by_status = Window.partitionBy("status").orderBy("month_end")
    end = last.agg(F.max("month_end").alias("last_month"))
    until = F.coalesce(F.add_months(F.lead("month_end").over(by_status), -1), F.col("last_month"))
    return (
        changes.crossJoin(F.broadcast(end))  # one row
        .select("month_end", "status", F.sum("change").over(by_status).alias("wells"), until.alias("until"))
        .filter("wells > 0")
        .select(F.explode(F.sequence(F.trunc("month_end", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))).alias("month"), "status", "wells")
        .select(F.last_day("month").alias("month_end"), "status", "wells")
    )


def approval_outcomes(blocks: DataFrame, metadata: DataFrame, silver_registry: DataFrame) -> DataFrame:
    """What became of every approved well: approved, drilled, producing, abandoned, and days to production.

    Both sides are reduced to one row per well before they are joined.
    """
    weeks = metadata.select("doc_id", report_week_ending("report_date_raw").alias("week_ending"))
    approved = (
        blocks.filter(F.col("uwi").isNotNull()).join(weeks, "doc_id", "left").groupBy("uwi").agg(F.min("week_ending").alias("approved_on"))
    )

    def first(statuses: list[str]) -> Column:
        return F.min(F.when(F.col("status").isin(statuses), F.col("status_date")))

    history = _dated_statuses(silver_registry).groupBy("well").agg(
        first(DRILLED).alias("drilled_on"), first(PRODUCING).alias("producing_on"), first(ABANDONED).alias("abandoned_on")
    )
    return approved.join(history, F.col("uwi") == F.col("well"), "left").select(
        "uwi", "approved_on", "drilled_on", "producing_on", "abandoned_on",
        F.datediff("producing_on", "approved_on").alias("days_to_production"),
    )


_REGISTRY_STATUSES_SQL = f"""
cleaned AS ({LOAD_SILVER_REGISTRY_SQL}),
filed AS (
  SELECT upper(regexp_replace(uwi, '^{SQL_WS_CLASS}+|{SQL_WS_CLASS}+$', '', 'g')) AS well, status_date, row_id,
         upper(regexp_replace(status, '^{SQL_WS_CLASS}+|{SQL_WS_CLASS}+$', '', 'g')) AS status
  FROM cleaned WHERE status_date IS NOT NULL
)"""

# Reference SQL (DuckDB dialect): every well's latest row at every month's end.
MONTHLY_INVENTORY_SQL = f"""
WITH {_REGISTRY_STATUSES_SQL},
months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(status_date)), max(status_date), INTERVAL 1 MONTH)) AS m FROM filed)
),
standing AS (
  SELECT month_end, well, last(status ORDER BY status_date, row_id) AS status
  FROM months JOIN filed ON status_date <= month_end GROUP BY month_end, well
)
SELECT month_end, status, count(*) AS wells FROM standing GROUP BY month_end, status
"""
