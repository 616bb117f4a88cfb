"""One register of all spills from cumulative half-year reports.

Each half-year report repeats the year's earlier spills, some with corrected figures. The
register keeps what every report says about a spill as a row of its own, and reading it takes the newest
report's. So reports can be loaded in any order, again, or page by page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.functions.dates import parse_report_date
from rockledger.operators.spill_extract import EXTRACT_SPILL_RECORDS_SQL, MEASURES, TEXT_FIELDS
from rockledger.sources.sinks import path_exists

KEY = ["series", "spill_no", "doc_id"]
#: A report name ends in year and half, such as -2023-H1; what comes before names the series.
PERIOD_LENGTH = 8
#: Of several rows in one report, the smallest in these columns counts.
FIELDS = ["page_no", "origin", *[c for c in TEXT_FIELDS if c != "spill_no"], "location_lsd", *MEASURES]


def report_entries(extracted: DataFrame) -> DataFrame:
    """What each report says about each spill: series, spill_no, doc_id, entry."""
    series = F.expr(f"left(doc_id, length(doc_id) - {PERIOD_LENGTH})")
    named = extracted.filter(~F.col("spill_no").eqNullSafe("N/A"))
    return named.groupBy(series.alias("series"), "spill_no", "doc_id").agg(F.min(F.struct(*FIELDS)).alias("entry"))


def load_register(spark: SparkSession, extracted: DataFrame, path: str) -> None:
    """Add the spills of newly extracted reports or pages to the register at `path`.

    Only entries that the register lacks, or that come before the one it has, are appended, so loading a
    report again adds nothing and stored files are never rewritten.
    """
    entries = report_entries(extracted)
    if path_exists(spark, path):
        held = spark.read.parquet(path).groupBy(*[F.col(k).alias(f"held_{k}") for k in KEY]).agg(F.min("entry").alias("held"))
        same = [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in KEY]
        joined = entries.join(held, same[0] & same[1] & same[2], "left")
        entries = joined.filter(F.col("held").isNull() | (F.col("entry") < F.col("held"))).select(*entries.columns)
    entries.write.mode("append").parquet(path)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Each spill once, with the figures of the newest report that lists it and the number of such reports."""
    entries = spark.read.parquet(path).groupBy(*KEY).agg(F.min("entry").alias("entry"))
    newest = entries.groupBy("series", "spill_no").agg(
        F.max(F.struct("doc_id", "entry")).alias("newest"), F.count("*").alias("reports")
    )
    kept = newest.select("series", "spill_no", "newest.doc_id", "newest.entry.*", "reports")
    return kept.withColumn("spill_date", parse_report_date(F.col("spill_date"))).drop("page_no", "origin")


# Reference SQL (DuckDB dialect) without the date, which DuckDB reads differently.
SPILL_REGISTER_SQL = f"""
WITH found AS (
  SELECT *, left(doc_id, length(doc_id) - {PERIOD_LENGTH}) AS series FROM ({EXTRACT_SPILL_RECORDS_SQL}) WHERE spill_no <> 'N/A'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series, spill_no ORDER BY doc_id DESC, {", ".join(f + " NULLS FIRST" for f in FIELDS)}) AS place
  FROM found
),
listed AS (SELECT series, spill_no, count(DISTINCT doc_id) AS reports FROM found GROUP BY series, spill_no)
SELECT series, spill_no, doc_id, company, source, cause, location_lsd, {", ".join(MEASURES)}, reports
FROM ranked JOIN listed USING (series, spill_no) WHERE place = 1
"""
