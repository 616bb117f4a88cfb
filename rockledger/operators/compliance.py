"""Regulatory compliance checks as PASS/FAIL/WARN columns, and their summary.

A check passes only when its condition is true, so a NULL in the condition
yields the failing label. The summary is one global aggregation (partial
counts per task, then one tiny merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.functions.codes import UWI_LOCATION_CODES, UWI_SEQUENCE_CODES, WELL_CLASSES


def _check(cond: Column, otherwise: str = "FAIL") -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("PASS")).otherwise(F.lit(otherwise))


WELL_CHECKS = [
    "check_uwi_length", "check_uwi_survey_code", "check_uwi_location_code", "check_uwi_sequence",
    "check_well_class", "check_depth_positive", "check_depth_range", "check_elevation_positive",
    "check_elevation_range", "check_formation", "check_licensee",
]
SPILL_CHECKS = [
    "check_volumes_nonnegative", "check_total_volume_positive", "check_recovery_not_exceeding",
    "check_recovery_nonnegative", "check_off_lease_area", "check_company",
]


def compliance_wells(silver_wells: DataFrame) -> DataFrame:
    """Per cleaned well, nine data columns and eleven check columns."""
    u = F.col("uwi")
    d = F.col("total_depth_m")
    e = F.col("ground_elevation_m")
    return silver_wells.select(
        "record_hash", "licence_id", "uwi", "licensee", "well_class", "total_depth_m",
        "ground_elevation_m", "formation", "licence_issued",
        _check(F.length(F.trim(u)) == 21).alias("check_uwi_length"),
        _check(F.substring(u, 1, 1) == "1").alias("check_uwi_survey_code"),
        _check(F.substring(u, 2, 1).isin(UWI_LOCATION_CODES)).alias("check_uwi_location_code"),
        _check(F.substring(u, 3, 1).isin(UWI_SEQUENCE_CODES)).alias("check_uwi_sequence"),
        _check(F.col("well_class").isin(WELL_CLASSES)).alias("check_well_class"),
        _check(d > 0).alias("check_depth_positive"),
        _check(d.between(100, 5000), "WARN").alias("check_depth_range"),
        _check(e > 0).alias("check_elevation_positive"),
        _check(e.between(200, 900), "WARN").alias("check_elevation_range"),
        _check(F.col("formation").isNotNull() & (F.col("formation") != "")).alias("check_formation"),
        _check(F.col("licensee").isNotNull() & (F.trim(F.col("licensee")) != "")).alias("check_licensee"),
    )


def compliance_spills(silver_spills: DataFrame) -> DataFrame:
    """Per cleaned spill, its data and six check columns."""
    oil, sw, other = F.col("oil_vol_bbl"), F.col("sw_vol_bbl"), F.col("other_vol_bbl")
    v = oil + sw + other
    rec = F.col("recovered_vol_bbl")
    return silver_spills.select(
        "record_hash", "spill_no", "company", "spill_date", "source", "cause", "location_lsd",
        "oil_vol_bbl", "sw_vol_bbl", "other_vol_bbl", "recovered_vol_bbl", "total_area_m2", "off_lease_area_m2",
        _check((oil >= 0) & (sw >= 0) & (other >= 0)).alias("check_volumes_nonnegative"),
        _check(v > 0, "WARN").alias("check_total_volume_positive"),
        _check(rec <= v).alias("check_recovery_not_exceeding"),
        _check(rec >= 0).alias("check_recovery_nonnegative"),
        _check(F.col("off_lease_area_m2") <= F.col("total_area_m2")).alias("check_off_lease_area"),
        _check(F.col("company").isNotNull() & (F.trim(F.col("company")) != "")).alias("check_company"),
    )


def _summary(checks: DataFrame, dataset: str, error_checks: list[str], counted: list[str | None]) -> DataFrame:
    any_fail = F.lit(False)
    for c in error_checks:
        any_fail = any_fail | (F.col(c) == "FAIL")
    aggs = [F.count(F.lit(1)).alias("total_records"), F.count_if(any_fail).alias("records_with_errors")]
    for i, c in enumerate(counted, start=1):
        aggs.append((F.count_if(F.col(c) == "FAIL") if c else F.lit(0).cast("bigint")).alias(f"fail_check_{i}"))
    return checks.agg(*aggs).select(F.lit(dataset).alias("dataset"), "*")


def compliance_summary_wells(checks: DataFrame) -> DataFrame:
    errs = [c for c in WELL_CHECKS if c not in ("check_depth_range", "check_elevation_range")]
    return _summary(
        checks, "Well Approvals", errs,
        ["check_uwi_length", "check_well_class", "check_depth_positive", "check_formation", "check_licensee"],
    )


def compliance_summary_spills(checks: DataFrame) -> DataFrame:
    errs = [c for c in SPILL_CHECKS if c != "check_total_volume_positive"]
    return _summary(
        checks, "Spills", errs,
        ["check_volumes_nonnegative", "check_recovery_not_exceeding", "check_off_lease_area", None, "check_company"],
    )


def compliance_summary(well_checks: DataFrame, spill_checks: DataFrame) -> DataFrame:
    """Both summary rows, wells first."""
    return compliance_summary_wells(well_checks).unionByName(compliance_summary_spills(spill_checks))
