"""Per-company KPIs over the approval and spill facts.

Each fact is aggregated by company_id on its own before any join, so a
company's many approvals never multiply its spills. Distinct counts are
planned by Spark as an expand-and-aggregate whose first shuffle is keyed by
(company, value), which spreads a dominant company over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.operators.ranking import global_row_number

KPI_COLUMNS = [
    "company_name", "total_approvals", "unique_wells", "total_spills", "spill_to_approval_ratio",
    "total_oil_spilled_bbl", "total_recovered_bbl", "recovery_pct", "total_area_impacted_m2",
    "off_lease_spills",
]
STATUS_COUNT_COLUMNS = ["total_wells", "active_wells", "abandoned_wells", "injection_wells", "suspended_wells"]


def approvals_by_company(fact_wells: DataFrame) -> DataFrame:
    """Distinct licences and wells and first and last issue date per company."""
    return fact_wells.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.countDistinct("licence_id").alias("total_approvals"),
        F.countDistinct("uwi").alias("unique_wells"),
        F.min("licence_issued").alias("first_issued"),
        F.max("licence_issued").alias("last_issued"),
    )


def spills_by_company(fact_spills: DataFrame) -> DataFrame:
    """Spill count, volume and area sums and off-lease spill count per company."""
    return fact_spills.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.countDistinct("spill_no").alias("total_spills"),
        F.sum("oil_vol_bbl").alias("oil_bbl"),
        F.sum("sw_vol_bbl").alias("sw_bbl"),
        F.sum("other_vol_bbl").alias("other_bbl"),
        F.sum("recovered_vol_bbl").alias("recovered_bbl"),
        F.sum("total_area_m2").alias("area_m2"),
        F.countDistinct(F.when(F.col("off_lease_area_m2") > 0, F.col("spill_no"))).alias("off_lease_spills"),
    )


def _ratio(spills: Column, approvals: Column) -> Column:
    q = F.try_divide(spills.cast("decimal(20,0)"), approvals.cast("decimal(20,0)"))
    return F.round(q, 2).cast("decimal(38,2)")


def _recovery(recovered: Column, total: Column) -> Column:
    pct = F.round(F.try_divide(recovered * 100, total), 1)
    return F.when(total > 0, pct).otherwise(F.lit(0)).cast("decimal(38,1)")


def _zero(c: Column, t: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(t))


def company_kpi(dim_company_df: DataFrame, fact_wells: DataFrame, fact_spills: DataFrame) -> DataFrame:
    """Headline KPI for every company with at least one approval.

    spill_to_approval_ratio is NULL for a company without spills; volume sums
    are zero-filled before recovery_pct is computed; recovery is not capped.
    """
    a = approvals_by_company(fact_wells)
    s = spills_by_company(fact_spills)
    names = dim_company_df.select("company_id", F.coalesce("display_name", "company_name").alias("company_name"))
    j = a.join(s, "company_id", "left").join(names, "company_id")
    oil = _zero(F.col("oil_bbl"), "decimal(20,2)")
    sw = _zero(F.col("sw_bbl"), "decimal(20,2)")
    other = _zero(F.col("other_bbl"), "decimal(20,2)")
    rec = _zero(F.col("recovered_bbl"), "decimal(20,2)")
    return j.select(
        "company_name",
        "total_approvals",
        "unique_wells",
        _zero(F.col("total_spills"), "bigint").alias("total_spills"),
        F.when(F.col("total_approvals") > 0, _ratio(F.col("total_spills"), F.col("total_approvals"))).alias(
            "spill_to_approval_ratio"
        ),
        oil.cast("decimal(20,2)").alias("total_oil_spilled_bbl"),
        rec.cast("decimal(20,2)").alias("total_recovered_bbl"),
        _recovery(rec, oil + sw + other).alias("recovery_pct"),
        _zero(F.col("area_m2"), "decimal(20,2)").cast("decimal(20,2)").alias("total_area_impacted_m2"),
        _zero(F.col("off_lease_spills"), "bigint").alias("off_lease_spills"),
    )


def company_kpi_full(dim_company_df: DataFrame, fact_wells: DataFrame, fact_spills: DataFrame) -> DataFrame:
    """The KPI columns for every company with approvals or spills, by raw name.

    Sums are not zero-filled before adding, so a NULL volume sum makes
    recovery_pct 0.
    """
    a = approvals_by_company(fact_wells)
    s = spills_by_company(fact_spills)
    j = dim_company_df.select("company_id", "company_name").join(a, "company_id", "left").join(s, "company_id", "left")
    appr = _zero(F.col("total_approvals"), "bigint")
    spl = _zero(F.col("total_spills"), "bigint")
    total = F.col("oil_bbl") + F.col("sw_bbl") + F.col("other_bbl")
    out = j.filter((appr > 0) | (spl > 0)).select(
        "company_name",
        appr.alias("total_approvals"),
        _zero(F.col("unique_wells"), "bigint").alias("unique_wells"),
        spl.alias("total_spills"),
        F.when((appr > 0) & (spl > 0), _ratio(F.col("total_spills"), appr)).alias("spill_to_approval_ratio"),
        _zero(F.col("oil_bbl"), "decimal(20,2)").cast("decimal(20,2)").alias("total_oil_spilled_bbl"),
        _zero(F.col("recovered_bbl"), "decimal(20,2)").cast("decimal(20,2)").alias("total_recovered_bbl"),
        F.when(total > 0, F.round(F.try_divide(F.col("recovered_bbl") * 100, total), 1)).otherwise(F.lit(0)).cast(
            "decimal(38,1)"
        ).alias("recovery_pct"),
        _zero(F.col("area_m2"), "decimal(20,2)").cast("decimal(20,2)").alias("total_area_impacted_m2"),
        _zero(F.col("off_lease_spills"), "bigint").alias("off_lease_spills"),
    )
    return out


def well_status_by_company(dim_well_df: DataFrame, dim_company_df: DataFrame) -> DataFrame:
    """Registry wells per canonical company name, in total and by status bucket.

    Buckets compare the stored status exactly: COOP is active, ABD… abandoned,
    WIW/SWD/WSW injection and SUSP… suspended.
    """
    names = dim_company_df.select(
        F.col("company_name").alias("company"), F.coalesce("display_name", "company_name").alias("canonical")
    )
    # Counted per stored company text first (a map-side partial aggregate), so
    # a company holding a large share of the registry reaches the join as one
    # row instead of one row per well.
    s = F.col("status")
    per_text = dim_well_df.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("total_wells"),
        F.count_if(s == "COOP").alias("active_wells"),
        F.count_if(s.like("ABD%")).alias("abandoned_wells"),
        F.count_if(s.isin("WIW", "SWD", "WSW")).alias("injection_wells"),
        F.count_if(s.like("SUSP%")).alias("suspended_wells"),
    )
    j = per_text.join(names, "company")
    return j.groupBy(F.col("canonical").alias("company_name")).agg(
        *[F.sum(c).alias(c) for c in STATUS_COUNT_COLUMNS]
    )


def company_kpi_enriched(kpi: DataFrame, status_counts: DataFrame) -> DataFrame:
    """Headline KPI plus the company's registry well counts (0 when none)."""
    j = kpi.join(status_counts, "company_name", "left")
    return j.select(*KPI_COLUMNS, *[_zero(F.col(c), "bigint").alias(c) for c in STATUS_COUNT_COLUMNS])


def rank_companies(kpi: DataFrame) -> DataFrame:
    """KPI companies ranked by spill-to-approval ratio (highest first, NULLs last).

    Company name breaks ties, so the order is total and the numbering is
    deterministic; it is computed by range partitioning, not a global window.
    """
    order = [F.col("spill_to_approval_ratio").desc_nulls_last(), F.col("company_name").asc()]
    ranked = global_row_number(kpi.select("company_name", "spill_to_approval_ratio"), order)
    return ranked.select(F.col("rank_no").cast("int").alias("rank_no"), "company_name", "spill_to_approval_ratio")