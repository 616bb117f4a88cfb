"""Analyses of cleaned spills and extracted spill records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockledger.functions.text import strip_ws
from rockledger.operators.spill_extract import EXTRACT_SPILL_RECORDS_SQL, MEASURES


def canonical_spills(fact_spills_remapped: DataFrame, dim_company_df: DataFrame) -> DataFrame:
    """Spill facts with their canonical company name (NULL without a company)."""
    names = dim_company_df.select("company_id", F.coalesce("display_name", "company_name").alias("company"))
    return fact_spills_remapped.join(names, "company_id", "left")


def spill_monthly_volumes(spills: DataFrame) -> DataFrame:
    """Spills and volumes per canonical company and calendar month."""
    dated = spills.filter(F.col("spill_date").isNotNull())
    return dated.groupBy("company", F.trunc("spill_date", "month").alias("month")).agg(
        F.countDistinct("spill_no").alias("spills"),
        F.sum("oil_vol_bbl").cast("decimal(20,2)").alias("oil_bbl"),
        F.sum("sw_vol_bbl").cast("decimal(20,2)").alias("sw_bbl"),
        F.sum("recovered_vol_bbl").cast("decimal(20,2)").alias("recovered_bbl"),
    )


def spill_volume_quantiles(spills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of spill volume per company.

    percentile_approx keeps a bounded sketch per group, merged across tasks,
    so a dominant company never has its volumes gathered in one place. With
    accuracy 10000 the rank error is at most n/10000.
    """
    v = (F.col("oil_vol_bbl") + F.col("sw_vol_bbl") + F.col("other_vol_bbl")).cast("double")
    return spills.withColumn("v", v).groupBy("company").agg(
        F.count(F.lit(1)).alias("spills"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.95, accuracy).alias("p95"),
    )


def spill_location_hotspots(silver_spills: DataFrame) -> DataFrame:
    """Legal subdivisions with two or more distinct spills."""
    loc = strip_ws(F.col("location_lsd"))
    s = silver_spills.withColumn("loc", loc).filter(F.col("loc").isNotNull() & (F.col("loc") != "") & (F.col("loc") != "N/A"))
    g = s.groupBy(F.col("loc").alias("location_lsd")).agg(
        F.countDistinct("spill_no").alias("spills"),
        F.sum(F.col("oil_vol_bbl") + F.col("sw_vol_bbl") + F.col("other_vol_bbl")).cast("decimal(20,2)").alias("total_vol"),
        F.min("spill_date").alias("first_spill"),
        F.max("spill_date").alias("last_spill"),
    )
    return g.filter(F.col("spills") >= 2)


def spill_recovery_anomalies(silver_spills: DataFrame) -> DataFrame:
    """Spills recovering more than was spilled, or with off-lease area above total."""
    total = F.col("oil_vol_bbl") + F.col("sw_vol_bbl") + F.col("other_vol_bbl")
    rec = F.col("recovered_vol_bbl")
    off, area = F.col("off_lease_area_m2"), F.col("total_area_m2")
    reasons = F.array_compact(
        F.array(
            F.when(rec > total, F.struct(F.lit("RECOVERY").alias("reason"), (rec - total).cast("decimal(20,2)").alias("excess"))),
            F.when(off > area, F.struct(F.lit("AREA").alias("reason"), (off - area).cast("decimal(20,2)").alias("excess"))),
        )
    )
    return silver_spills.select("record_hash", "spill_no", F.explode(reasons).alias("r")).select(
        "record_hash", F.col("r.reason").alias("reason"), "spill_no", F.col("r.excess").alias("excess")
    )


def cumulative_report_changes(records: DataFrame) -> DataFrame:
    """Spill numbers listed by two or more reports with differing figures.

    Versions are counted as a distinct aggregate, which Spark plans as a
    first shuffle on (spill_no, version): a spill number listed very often
    is spread over many tasks and never collected as a list of versions.
    """
    version = F.struct(F.col("company"), F.col("location_lsd"), *[F.col(m) for m in MEASURES])
    g = records.groupBy("spill_no").agg(
        F.array_sort(F.collect_set("doc_id")).alias("docs"),
        F.count_distinct(version).alias("versions"),
    )
    return g.filter((F.size("docs") >= 2) & (F.col("versions") >= 2)).select("spill_no", "versions", "docs")


# Reference SQL (DuckDB dialect) of cumulative_report_changes over the
# extracted spill records.
CUMULATIVE_REPORT_CHANGES_SQL = (
    "WITH recs AS (" + EXTRACT_SPILL_RECORDS_SQL + ")\n"
    "SELECT spill_no, count(DISTINCT {'company': company, 'location_lsd': location_lsd, "
    + ", ".join(f"'{m}': {m}" for m in MEASURES)
    + "}) AS versions, list_sort(list(DISTINCT doc_id)) AS docs\n"
    "FROM recs GROUP BY spill_no\n"
    "HAVING count(DISTINCT doc_id) >= 2 AND versions >= 2\n"
)
