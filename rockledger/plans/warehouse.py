"""Lazy builder of every warehouse layer from the raw input tables.

Warehouse(spark, root) reads raw tables from root/<name>.parquet and exposes
each layer as a DataFrame attribute, built on first use. Nothing is
collected: every attribute is a plan, and a query that needs only the KPI
pulls in exactly the scans and columns the KPI needs.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.operators import (
    compliance,
    kpi,
    quality,
    registry,
    reports,
    silver,
    spill_analytics,
    spill_extract,
    star,
    validation,
)
from rockledger.session import store_rows
from rockledger.sources import ingest

# The reporting date of a data set (the date printed on its latest report);
# used as "today" by the date rules so results do not depend on the clock.
DEFAULT_AS_OF = dt.date(2026, 4, 9)


def reporting_context(as_of: dt.date = DEFAULT_AS_OF) -> RunContext:
    """A fixed run context, so repeated runs give identical tables."""
    return RunContext(
        batch_id="batch-" + as_of.strftime("%Y%m%d"),
        run_ts=dt.datetime(as_of.year, as_of.month, as_of.day, 12, 0, 0, tzinfo=dt.timezone.utc),
        pipeline_version="1.0.0",
        as_of_date=as_of,
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Layers of one run. With materialize=True, layers that several branches
    of a plan share (cleaned tables, company dimension) are written once to
    the session's checkpoint folder and read back, instead of being
    recomputed by every branch; that folder is reliable storage, so a lost
    executor does not force a recompute from the raw files.
    """

    def __init__(self, spark: SparkSession, root: str, ctx: RunContext | None = None, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.ctx = ctx or reporting_context()
        self.materialize = materialize

    def _shared(self, df: DataFrame) -> DataFrame:
        return store_rows(df) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # ---- raw layer -------------------------------------------------------
    @functools.cached_property
    def _wells_ingest(self):
        return ingest.ingest_licence_files(self.table("licence_files"), self.ctx)

    @property
    def raw_wells(self) -> DataFrame:
        return self._wells_ingest[0]

    @property
    def well_file_rejects(self) -> DataFrame:
        return self._wells_ingest[1]

    @property
    def well_records(self) -> DataFrame:
        return self._wells_ingest[2]

    @functools.cached_property
    def _spills_ingest(self):
        return ingest.ingest_spill_files(self.table("spill_files"), self.ctx)

    @property
    def raw_spills(self) -> DataFrame:
        return self._spills_ingest[0]

    @property
    def spill_file_rejects(self) -> DataFrame:
        return self._spills_ingest[1]

    @property
    def spill_records(self) -> DataFrame:
        return self._spills_ingest[2]

    @functools.cached_property
    def raw_registry(self) -> DataFrame:
        return ingest.ingest_registry_rows(self.table("registry_rows"), self.ctx)

    def store_raw_layer(self) -> None:
        """Store the raw registry once, for jobs that read it and the tables built on it several times.

        Its payload is left out: no table is built from it, and the record columns hold the same.
        """
        self.raw_registry = self._shared(self.raw_registry.drop("payload"))

    # ---- extraction ------------------------------------------------------
    @functools.cached_property
    def licence_reports(self) -> DataFrame:
        return reports.assemble_reports(self.table("licence_pages"))

    @functools.cached_property
    def licence_blocks(self) -> DataFrame:
        return reports.licence_blocks(self.licence_reports)

    @functools.cached_property
    def licence_metadata(self) -> DataFrame:
        return reports.report_metadata(self.licence_reports)

    @functools.cached_property
    def spill_cell_rows(self) -> DataFrame:
        return spill_extract.spills_from_cells(self.table("spill_cells"))

    @functools.cached_property
    def spill_word_lines(self) -> DataFrame:
        return spill_extract.word_lines(self.table("spill_words"))

    @functools.cached_property
    def spill_line_rows(self) -> DataFrame:
        return spill_extract.spills_from_lines(self.spill_word_lines)

    @functools.cached_property
    def extracted_spills(self) -> DataFrame:
        return spill_extract.spills_with_fallback(self.spill_cell_rows, self.spill_line_rows)

    # ---- cleaned layer ---------------------------------------------------
    @functools.cached_property
    def validated_spills(self) -> DataFrame:
        return silver.validate_spills(self.raw_spills, self.ctx.as_of_date)

    @functools.cached_property
    def silver_spills(self) -> DataFrame:
        cleaned = silver.silver_spills(self.raw_spills, self.ctx.as_of_date)
        return self._shared(cleaned.select(*silver.SILVER_SPILL_COLUMNS))

    @functools.cached_property
    def validated_wells(self) -> DataFrame:
        return silver.validate_wells(self.raw_wells, self.ctx.as_of_date)

    @functools.cached_property
    def silver_wells(self) -> DataFrame:
        return self._shared(silver.silver_wells(self.raw_wells, self.ctx.as_of_date))

    @functools.cached_property
    def silver_registry(self) -> DataFrame:
        return silver.silver_registry(self.raw_registry)

    # ---- star schema -----------------------------------------------------
    @functools.cached_property
    def dim_company(self) -> DataFrame:
        return self._shared(star.dim_company(self.silver_wells, self.silver_spills, self.table("company_aliases")))

    @functools.cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    @functools.cached_property
    def dim_well_status(self) -> DataFrame:
        return star.dim_well_status(self.spark)

    @functools.cached_property
    def dim_well(self) -> DataFrame:
        return star.dim_well(self.silver_registry)

    @functools.cached_property
    def fact_wells(self) -> DataFrame:
        return star.fact_well_approvals(self.silver_wells, self.dim_company)

    @functools.cached_property
    def fact_spills(self) -> DataFrame:
        return star.fact_spill_incidents(self.silver_spills, self.dim_company)

    @functools.cached_property
    def fact_spills_remapped(self) -> DataFrame:
        return star.remap_company_keys(self.fact_spills, self.dim_company)

    # ---- reporting -------------------------------------------------------
    @functools.cached_property
    def kpi(self) -> DataFrame:
        return kpi.company_kpi(self.dim_company, self.fact_wells, self.fact_spills_remapped)

    @functools.cached_property
    def kpi_full(self) -> DataFrame:
        return kpi.company_kpi_full(self.dim_company, self.fact_wells, self.fact_spills_remapped)

    @functools.cached_property
    def well_status_counts(self) -> DataFrame:
        return kpi.well_status_by_company(self.dim_well, self.dim_company)

    @functools.cached_property
    def canonical_spills(self) -> DataFrame:
        return spill_analytics.canonical_spills(self.fact_spills_remapped, self.dim_company)

    @functools.cached_property
    def compliance_spills(self) -> DataFrame:
        return compliance.compliance_spills(self.silver_spills)

    @functools.cached_property
    def compliance_wells(self) -> DataFrame:
        return compliance.compliance_wells(self.silver_wells)

    def quarantine_spills(self) -> DataFrame:
        return validation.quarantine(self.validated_spills, "bronze.spills_raw", "payload", self.ctx)

    def dq_history(self) -> DataFrame:
        s = quality.stamp_scores(quality.dq_scores_spills(self.silver_spills), self.ctx)
        w = quality.stamp_scores(quality.dq_scores_wells(self.silver_wells), self.ctx)
        return s.unionByName(w)

    def registry_rows(self) -> DataFrame:
        return self.table("registry_rows")

    def status_history(self) -> DataFrame:
        return registry.status_history(self.silver_registry, ingest.filing_tasks(self.registry_rows()))

    def all_raw(self) -> DataFrame:
        cols = ["record_hash", "batch_id", "source_file", "ingested_at", "pipeline_version"]
        return (
            self.raw_wells.select(F.lit("wells").alias("source"), *cols)
            .unionByName(self.raw_spills.select(F.lit("spills").alias("source"), *cols))
            .unionByName(self.raw_registry.select(F.lit("registry").alias("source"), *cols))
        )
