"""Paged listings and dashboard datasets over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_company(df: DataFrame, text: str | None, col: str = "company_name") -> DataFrame:
    """Case-insensitive 'contains' on a company name; % and _ stay wildcards."""
    if not text:
        return df
    return df.filter(F.col(col).ilike(f"%{text}%"))


def _check_page(limit: int, offset: int) -> None:
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if offset < 0:
        raise ValueError("offset must be >= 0")


def list_spills(fact_spills: DataFrame, dim_company_df: DataFrame, company: str | None = None,
                limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of spills with company, newest first (NULL dates first)."""
    _check_page(limit, offset)
    j = fact_spills.join(dim_company_df.select("company_id", "company_name"), "company_id")
    j = filter_company(j, company)
    ordered = j.orderBy(F.col("spill_date").desc_nulls_first(), F.col("spill_no"), F.col("record_hash"))
    return ordered.offset(offset).limit(limit).select(
        "spill_no", "spill_date", "company_name", "source", "cause", "location_lsd", "oil_vol_bbl",
        "sw_vol_bbl", "recovered_vol_bbl", "total_area_m2", "off_lease_area_m2",
    )


def list_approvals(fact_wells: DataFrame, dim_company_df: DataFrame, company: str | None = None,
                   limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of approvals with licensee, newest first (NULL dates first)."""
    _check_page(limit, offset)
    j = fact_wells.join(dim_company_df.select("company_id", "company_name"), "company_id")
    j = filter_company(j, company)
    ordered = j.orderBy(F.col("licence_issued").desc_nulls_first(), F.col("licence_id"), F.col("uwi"))
    return ordered.offset(offset).limit(limit).select(
        "licence_id", "uwi", F.col("company_name").alias("licensee"), "well_name", "well_class",
        "licence_issued", "total_depth_m", "formation", "ground_elevation_m", "drilling_rig",
        "surface_location", "validation_passed",
    )


def top_companies_by_wells(dim_well_df: DataFrame, k: int = 10) -> DataFrame:
    """The k registry companies (exact text) with the most wells."""
    counts = (
        dim_well_df.filter(F.col("company").isNotNull() & (F.col("company") != ""))
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("wells"))
    )
    top = counts.orderBy(F.col("wells").desc(), F.col("company")).limit(k)
    w = Window.orderBy(F.col("wells").desc(), F.col("company"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "company", "wells")


def well_status_distribution(dim_well_df: DataFrame, status_dim: DataFrame) -> DataFrame:
    """Wells per current status (unknown codes included) with the lookup category."""
    counts = dim_well_df.groupBy("status").agg(F.count(F.lit(1)).alias("wells"))
    lookup = F.broadcast(
        status_dim.select(F.col("well_status_type").alias("status"), "status_category", "well_status_desc")
    )
    return counts.join(lookup, "status", "left").select("status", "status_category", "well_status_desc", "wells")


def failed_checks_by_category(validated: DataFrame, dataset: str) -> DataFrame:
    """Violation counts by rule category and severity."""
    v = validated.select(F.explode("violations").alias("v"))
    return v.groupBy(F.col("v.category").alias("category"), F.col("v.severity").alias("severity")).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit(dataset).alias("dataset"), "category", "severity", "violations")


def current_status_by_category(dim_well_df: DataFrame, status_dim: DataFrame) -> DataFrame:
    """Current wells per registry company (exact text) and status category.

    Status codes outside the lookup fall in category UNKNOWN; empty and NULL
    companies are left out. The fourteen-row lookup is broadcast, so the only
    shuffle is the (company, category) aggregate, combined map-side first.
    """
    lookup = F.broadcast(status_dim.select(F.col("well_status_type").alias("status"), "status_category"))
    wells = dim_well_df.filter(F.col("company").isNotNull() & (F.col("company") != "")).select("company", "status")
    j = wells.join(lookup, "status", "left")
    return j.groupBy("company", F.coalesce("status_category", F.lit("UNKNOWN")).alias("status_category")).agg(
        F.count(F.lit(1)).alias("wells")
    )
