"""One function per warehouse query: (spark, root) -> DataFrame.

root is a folder holding the raw input tables as <name>.parquet. Each
function builds the layers it needs through Warehouse and selects the
query's columns; nothing is collected, so the caller decides whether to
show, write or count the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.operators import (
    company_aliases,
    compliance,
    extraction_audit,
    governance,
    kpi,
    listings,
    quality,
    registry,
    reports,
    silver,
    spill_analytics,
    spill_extract,
    spill_register,
    spill_sites,
    star,
    validation,
    well_timeline,
)
from rockledger.operators.kpi import KPI_COLUMNS
from rockledger.operators.silver import SILVER_REGISTRY_COLUMNS, SILVER_SPILL_COLUMNS
from rockledger.operators.star import DIM_WELL_COLUMNS, FACT_WELL_COLUMNS
from rockledger.plans.warehouse import Warehouse
from rockledger.sources import ingest
from rockledger.session import new_work_dir


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _single_pass(spark: SparkSession, root: str) -> Warehouse:
    """The layers for a query that reads each of them once, so that storing them would not pay."""
    return Warehouse(spark, root, materialize=False)


# ---- raw layer ---------------------------------------------------------------

def ingest_licence_files(spark, root, rejects_path: str | None = None) -> DataFrame:
    """Distinct licence records; unreadable files and elements are written to `rejects_path`.

    Without a path, the rejects go to a new folder under the checkpoint folder.
    """
    wh = _wh(spark, root)
    wh.well_file_rejects.write.parquet(rejects_path or new_work_dir(spark, "licence-file-rejects"))
    return wh.raw_wells.select("record_hash", "payload", "source_file", "licence_id", "uwi", "batch_id")


def ingest_report_pages(spark, root) -> DataFrame:
    """Well records of report pages and JSON files together, each once, with the sources that hold it."""
    wh = _wh(spark, root)
    return ingest.merge_well_sources(ingest.licence_block_records(wh.licence_blocks), wh.raw_wells)


def ingest_spill_files(spark, root, rejects_path: str | None = None) -> DataFrame:
    """Distinct spill records; unreadable files and elements are written as by ingest_licence_files()."""
    wh = _wh(spark, root)
    wh.spill_file_rejects.write.parquet(rejects_path or new_work_dir(spark, "spill-file-rejects"))
    return wh.raw_spills.select(
        "record_hash", "payload", "source_file", "spill_no", "spill_date_raw", "company_raw"
    )


def ingest_registry_rows(spark, root) -> DataFrame:
    return _wh(spark, root).raw_registry.select(
        "record_hash", "payload", "row_id", "source_file", "licence", "uwi", "company", "status"
    )


def registry_promoted_keys(spark, root) -> DataFrame:
    raw = _wh(spark, root).raw_registry
    m = F.from_json(F.col("payload"), "map<string,string>")
    return raw.select(
        "record_hash", *[F.try_element_at(m, F.lit(k)).alias(k) for k in ("licence", "uwi", "company", "status")]
    )


def raw_record_lineage(spark, root) -> DataFrame:
    return _wh(spark, root).all_raw().select(
        "source", "record_hash", "batch_id", "source_file", "ingested_at", "pipeline_version"
    )


def stage_run_log(spark, root) -> DataFrame:
    return _raw_load_log(_wh(spark, root))


def _raw_load_log(wh: Warehouse) -> DataFrame:
    counts = (
        governance.load_counts(wh.well_records, wh.raw_wells, "wells")
        .unionByName(governance.load_counts(wh.spill_records, wh.raw_spills, "spills"))
        .unionByName(governance.load_counts(wh.registry_rows(), wh.raw_registry, "registry"))
    )
    log = governance.run_log_rows(counts, "bronze", wh.ctx)
    return log.select("layer", "source_file", "status", "total_records", "passed_records", "failed_records", "notes")


def reissued_report_files(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return registry.reissued_files(wh.table("licence_files"), wh.table("spill_files")).select(
        "source", "body_hash", "files", "copies"
    )


def stable_surrogate_keys(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    keys = (
        wh.dim_company.select(F.lit("company").alias("entity"), F.col("company_name").alias("natural_key"))
        .unionByName(wh.dim_well.select(F.lit("well").alias("entity"), F.col("uwi").alias("natural_key")))
        .unionByName(wh.raw_spills.select(F.lit("spill").alias("entity"), F.col("record_hash").alias("natural_key")))
    )
    return star.surrogate_keys(keys).select("entity", "natural_key", "id")


# ---- report extraction ---------------------------------------------------------

def assemble_licence_reports(spark, root) -> DataFrame:
    return _wh(spark, root).licence_reports


def licence_report_metadata(spark, root) -> DataFrame:
    return _wh(spark, root).licence_metadata


def extract_licence_records(spark, root) -> DataFrame:
    return _wh(spark, root).licence_blocks.select("doc_id", "block_no", "licence_id", "uwi", "raw_block")


def weekly_approval_counts(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return reports.weekly_approval_counts(wh.licence_blocks, wh.licence_metadata)


def spill_cell_rows(spark, root) -> DataFrame:
    return _wh(spark, root).spill_cell_rows


def clean_spill_numbers(spark, root) -> DataFrame:
    return spill_extract.clean_cell_numbers(_wh(spark, root).table("spill_cells"))


def spill_word_lines(spark, root) -> DataFrame:
    return _wh(spark, root).spill_word_lines


def spill_line_records(spark, root) -> DataFrame:
    return _wh(spark, root).spill_line_rows


def audit_spill_extraction(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return extraction_audit.compare_extracts(
        wh.extracted_spills, wh.table("spill_cells"), wh.table("spill_words"), wh.table("spill_files")
    )


def cumulative_report_changes(spark, root) -> DataFrame:
    return spill_analytics.cumulative_report_changes(_wh(spark, root).extracted_spills)


def consolidate_spill_reports(spark, root, register_path: str | None = None) -> DataFrame:
    """Load all spill reports into the register at `register_path` (by default a new one) and read it."""
    path = register_path or new_work_dir(spark, "spill-register")
    spill_register.load_register(spark, _wh(spark, root).extracted_spills, path)
    return spill_register.read_register(spark, path)


def parse_well_blocks(spark, root) -> DataFrame:
    from rockledger.operators.silver import parsed_wells
    return parsed_wells(_wh(spark, root).raw_wells)


def well_parse_status_counts(spark, root) -> DataFrame:
    from rockledger.operators.silver import parsed_wells
    p = parsed_wells(_wh(spark, root).raw_wells)
    s = F.col("parse_status")
    return p.groupBy("source_file").agg(
        F.count_if(s == "SUCCESS").alias("success"),
        F.count_if(s == "PARTIAL").alias("partial"),
        F.count_if(s == "FAILED").alias("failed"),
        F.count(F.lit(1)).alias("blocks"),
    )


# ---- cleaned layer and validation ------------------------------------------------

def load_silver_wells(spark, root) -> DataFrame:
    return _single_pass(spark, root).silver_wells


def load_silver_spills(spark, root) -> DataFrame:
    return _single_pass(spark, root).silver_spills


def load_silver_registry(spark, root) -> DataFrame:
    return _wh(spark, root).silver_registry.select(*SILVER_REGISTRY_COLUMNS)


def validate_spills(spark, root) -> DataFrame:
    v = _wh(spark, root).validated_spills
    return v.select(
        "record_hash", F.col("r_spill_no").alias("spill_no"), "violations", "error_count", "warn_count",
        "validation_passed",
    )


def validate_wells(spark, root) -> DataFrame:
    v = _wh(spark, root).validated_wells
    return v.select(
        "record_hash", "licence_id", "uwi", "parse_status", "violations", "error_count", "warn_count",
        "validation_passed",
    )


def validation_run_summary(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return validation.validation_summary(wh.validated_spills, "spills", wh.ctx).unionByName(
        validation.validation_summary(wh.validated_wells, "well_approvals", wh.ctx)
    )


def validity_flags_spills(spark, root) -> DataFrame:
    s = _wh(spark, root).silver_spills
    passed, failed = validation.split_by_validity(s)
    return passed.withColumn("split", F.lit("passed")).unionByName(failed.withColumn("split", F.lit("failed"))).select(
        "split", *SILVER_SPILL_COLUMNS
    )


def quarantine_failed_spills(spark, root) -> DataFrame:
    return _wh(spark, root).quarantine_spills()


def quarantine_failed_wells(spark, root) -> DataFrame:
    """Well records that break an ERROR rule, with their status; the full rows are written as well."""
    wh = _wh(spark, root)
    validated = wh.validated_wells.join(wh.raw_wells.select("record_hash", "payload"), "record_hash")
    failed = validation.quarantine(validated, "bronze.well_approvals_raw", "payload", wh.ctx)
    path = new_work_dir(spark, "quarantined-wells")
    failed.write.parquet(path)
    return spark.read.parquet(path).select("record_hash", F.col("raw_payload").alias("payload"), F.col("resolution_status").alias("status"))


def quarantine_review_status(spark, root) -> DataFrame:
    """Quarantined spills with the reviewers' current decision (OPEN if none)."""
    wh = _wh(spark, root)
    q = wh.quarantine_spills().withColumn(
        "spill_no", F.try_element_at(F.from_json("raw_payload", "map<string,string>"), F.lit("spill_no"))
    )
    reviewed = validation.apply_reviews(
        q, "spill_no", "spills", validation.resolve_reviews(wh.table("review_decisions"))
    )
    return reviewed.select(
        "record_hash", "spill_no", "error_count", "warn_count", "resolution_status", "resolution_notes",
        "reviewed_at", "review_decisions",
    )


def failed_checks_by_category(spark, root) -> DataFrame:
    return listings.failed_checks_by_category(_wh(spark, root).validated_spills, "spills")


def resolve_quarantine(spark, root) -> DataFrame:
    return validation.resolve_reviews(_wh(spark, root).table("review_decisions"))


# ---- compliance and quality ----------------------------------------------------------

def compliance_spills(spark, root) -> DataFrame:
    return _single_pass(spark, root).compliance_spills.select(
        "record_hash", "spill_no", "company", "spill_date", *compliance.SPILL_CHECKS
    )


def compliance_wells(spark, root) -> DataFrame:
    return _wh(spark, root).compliance_wells


def compliance_summary_spills(spark, root) -> DataFrame:
    return compliance.compliance_summary_spills(_wh(spark, root).compliance_spills)


def dq_scores_spills(spark, root) -> DataFrame:
    return quality.dq_scores_spills(_single_pass(spark, root).silver_spills)


def dq_scores_wells(spark, root) -> DataFrame:
    return quality.dq_scores_wells(_single_pass(spark, root).silver_wells)


def spill_quality_by_load(spark, root, metrics_path: str | None = None) -> DataFrame:
    """Quality scores of the cleaned spills after each file's load, written to `metrics_path` (by default a new folder)."""
    wh = _single_pass(spark, root)
    cleaned = silver.silver_spills(wh.raw_spills, wh.ctx.as_of_date)
    path = metrics_path or new_work_dir(spark, "spill-scores")
    quality.spill_scores_by_file(wh.table("spill_files"), cleaned).write.parquet(path)
    return spark.read.parquet(path)


def dq_summary(spark, root, metrics_path: str | None = None) -> DataFrame:
    """Score history, newest first: that stored at `metrics_path`, or else the scores of the tables as they are."""
    history = spark.read.parquet(metrics_path) if metrics_path else _wh(spark, root).dq_history()
    return quality.dq_summary(history)


# ---- star schema ---------------------------------------------------------------------

def dim_company(spark, root) -> DataFrame:
    return _wh(spark, root).dim_company


def dim_well(spark, root) -> DataFrame:
    return _wh(spark, root).dim_well.select(
        "well_id", "uwi", "licence", "well_name", "company", "location", "field_code", "pool_code",
        "status", "status_date", "source",
    )


def fact_well_approvals(spark, root) -> DataFrame:
    return _wh(spark, root).fact_wells.select(*FACT_WELL_COLUMNS)


def fact_spill_incidents(spark, root) -> DataFrame:
    return _wh(spark, root).fact_spills


def remap_alias_company_keys(spark, root) -> DataFrame:
    return _wh(spark, root).fact_spills_remapped.select("record_hash", "company_id")


# ---- KPIs and reports ---------------------------------------------------------------

def company_spill_kpi(spark, root) -> DataFrame:
    return _wh(spark, root).kpi.select(*KPI_COLUMNS)


def company_spill_kpi_full(spark, root) -> DataFrame:
    return _wh(spark, root).kpi_full.select(*KPI_COLUMNS)


def company_kpi_enriched(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return kpi.company_kpi_enriched(wh.kpi, wh.well_status_counts)


def rank_companies(spark, root) -> DataFrame:
    return kpi.rank_companies(_wh(spark, root).kpi)


def spills_by_company(spark, root) -> DataFrame:
    return kpi.spills_by_company(_wh(spark, root).fact_spills_remapped)


def approvals_by_company(spark, root) -> DataFrame:
    return kpi.approvals_by_company(_wh(spark, root).fact_wells)


def well_status_by_company(spark, root) -> DataFrame:
    return _wh(spark, root).well_status_counts


def well_status_distribution(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return listings.well_status_distribution(wh.dim_well, wh.dim_well_status).select("status", "status_category", "wells")


def registry_current_status_by_category(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return listings.current_status_by_category(wh.dim_well, wh.dim_well_status)


def top_companies_by_wells(spark, root, k: int = 10) -> DataFrame:
    return listings.top_companies_by_wells(_wh(spark, root).dim_well, k)


def list_spills(spark, root, company: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    wh = _wh(spark, root)
    return listings.list_spills(wh.fact_spills, wh.dim_company, company, limit, offset)


def list_approvals(spark, root, company: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    wh = _wh(spark, root)
    return listings.list_approvals(wh.fact_wells, wh.dim_company, company, limit, offset)


def spill_monthly_volumes(spark, root) -> DataFrame:
    return spill_analytics.spill_monthly_volumes(_wh(spark, root).canonical_spills)


def approx_spill_volume_quantiles(spark, root) -> DataFrame:
    s = _wh(spark, root).canonical_spills.filter(F.col("company").isNotNull())
    return spill_analytics.spill_volume_quantiles(s)


def spill_location_hotspots(spark, root) -> DataFrame:
    return spill_analytics.spill_location_hotspots(_single_pass(spark, root).silver_spills)


def spill_recovery_anomalies(spark, root) -> DataFrame:
    return spill_analytics.spill_recovery_anomalies(_single_pass(spark, root).silver_spills)


# ---- registry ----------------------------------------------------------------------

def registry_status_history(spark, root) -> DataFrame:
    return _wh(spark, root).status_history()


def late_registry_rows(spark, root) -> DataFrame:
    return registry.late_rows(_wh(spark, root).silver_registry)


def registry_duplicate_filings(spark, root) -> DataFrame:
    return registry.duplicate_filings(_wh(spark, root).registry_rows())


def licence_company_conflicts(spark, root) -> DataFrame:
    return registry.licence_company_conflicts(_wh(spark, root).registry_rows())


def company_name_variants(spark, root) -> DataFrame:
    return registry.company_name_variants(_wh(spark, root).registry_rows())


def approx_wells_by_company(spark, root) -> DataFrame:
    return registry.approx_wells_by_company(_wh(spark, root).registry_rows())


def approvals_without_registry(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return registry.approvals_without_registry(wh.raw_wells, wh.registry_rows())


def monthly_well_inventory(spark, root) -> DataFrame:
    return well_timeline.monthly_inventory(_wh(spark, root).silver_registry)


def approval_outcomes(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    return well_timeline.approval_outcomes(wh.licence_blocks, wh.licence_metadata, wh.silver_registry)


def suggest_company_aliases(spark, root) -> DataFrame:
    wh = _single_pass(spark, root)
    return company_aliases.suggest_aliases(wh.silver_spills, wh.registry_rows(), wh.table("company_aliases"))


def spills_per_producing_well(spark, root) -> DataFrame:
    wh = _single_pass(spark, root)
    return spill_sites.spills_per_producing_well(wh.silver_registry, wh.silver_spills, wh.table("company_aliases"))


def trace_spills_to_wells(spark, root) -> DataFrame:
    wh = _single_pass(spark, root)
    return spill_sites.trace_spills(wh.silver_spills, wh.silver_registry)


# ---- governance ----------------------------------------------------------------------

def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The warehouse's tables under their schema-qualified names."""
    return {
        "bronze.well_approvals_raw": wh.raw_wells,
        "bronze.spills_raw": wh.raw_spills,
        "bronze.uwi_key_list_raw": wh.raw_registry.select(
            "record_hash", "payload", "row_id", "source_file", "licence", "uwi", "company", "status",
            "batch_id", "ingested_at", "pipeline_version"),
        "silver.well_approvals_cleaned": wh.silver_wells,
        "silver.spills_cleaned": wh.silver_spills,
        "silver.uwi_key_list_cleaned": wh.silver_registry,
        "gold.dim_company": wh.dim_company,
        "gold.dim_date": wh.dim_date,
        "gold.dim_well": wh.dim_well,
        "gold.dim_well_status": wh.dim_well_status,
        "gold.fact_well_approvals": wh.fact_wells,
        "gold.fact_spill_incidents": wh.fact_spills_remapped,
    }


def column_catalog(spark, root) -> DataFrame:
    return governance.column_catalog(spark, warehouse_tables(_single_pass(spark, root)))


def constraint_audit(spark, root) -> DataFrame:
    wh = _wh(spark, root)
    wh.store_raw_layer()
    log = _raw_load_log(wh)
    return governance.constraint_audit(
        {
            "silver_registry": wh.silver_registry,
            "silver_spills": wh.silver_spills,
            "dim_company": wh.dim_company,
            "dim_well": wh.dim_well,
            "dim_date": wh.dim_date,
            "raw_wells": wh.raw_wells,
            "raw_spills": wh.raw_spills,
            "raw_registry": wh.raw_registry,
            "fact_wells": wh.fact_wells,
            "fact_spills": wh.fact_spills_remapped,
            "run_log": log,
        }
    )


def refresh_warehouse(spark, root) -> DataFrame:
    """Build the warehouse twice into a new folder; the second run adds no rows."""
    from rockledger.plans.refresh import refresh_warehouse as run
    from rockledger.plans.warehouse import reporting_context

    target = new_work_dir(spark, "warehouse")
    ctx = reporting_context()
    run(spark, root, target, ctx)
    return run(spark, root, target, ctx)


def compliance_summary(spark, root) -> DataFrame:
    """Both rows of the compliance summary: Well Approvals, then Spills."""
    wh = _wh(spark, root)
    return compliance.compliance_summary(wh.compliance_wells, wh.compliance_spills)


def log_warehouse_stages(spark, root) -> DataFrame:
    """The run log of cleaning and facts over the raw files, from a build into a new folder."""
    from rockledger.plans.refresh import log_stages
    from rockledger.plans.warehouse import reporting_context

    return log_stages(spark, root, new_work_dir(spark, "warehouse"), reporting_context()).select(
        "layer", "source_file", "status", "total_records", "passed_records", "failed_records", "notes"
    )


def apply_alias_changes(spark, root) -> DataFrame:
    """Companies whose spill count in the headline KPI the alias list changes, in a warehouse built without it."""
    from rockledger.plans.refresh import apply_alias_changes as run
    from rockledger.plans.warehouse import reporting_context

    return run(spark, root, new_work_dir(spark, "warehouse"), reporting_context())
