"""The rerunnable end-to-end warehouse job.

Stages: raw loads, report extraction, cleaning with validation and
quarantine, reviewers' decisions, star schema, quality scores and a snapshot.
Each stage takes only what its target table does not hold yet, so a rerun
parses nothing. All tables are append-only behind anti joins on their keys: a
run that stopped half-way is finished by the next one. Every load writes a
run-log row, also when it fails.

Reports are taken in page by page. When a page of a known approval report comes
later, the report is extracted again as a new revision. Records that only an older
revision holds (a block that ran to the end of the text known so far) stay
stored, but current() leaves them out of every table.

Facts keep the company they were filed under. The alias list is stored as changes,
and current() gives the companies' display names and the company of every spill by
the list applied last, so that a new list costs as much as its changes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.operators import governance, kpi, quality, reports, silver, spill_extract, spill_register, star, validation
from rockledger.session import TABLE_CODEC, checkpoint_root, store_rows
from rockledger.sources import ingest, sinks
from rockledger.sources.sinks import path_exists

TABLES = [
    "extracted/licence_pages", "extracted/licence_reports", "extracted/licence_blocks",
    "extracted/spill_pages", "extracted/spills", "extracted/spill_register",
    "bronze/wells", "bronze/well_sources", "bronze/spills", "bronze/registry",
    "silver/wells", "silver/unparsed_wells", "silver/spills", "silver/registry",
    "audit/quarantine_records", "audit/quarantine_reviews", "audit/validation_run_log", "audit/pipeline_run_log",
    "audit/data_quality_metrics",
    "gold/dim_company", "gold/dim_date", "gold/dim_well_status", "gold/dim_well",
    "gold/fact_well_approvals", "gold/fact_spill_incidents",
]
#: Tables with one row per raw well record.
WELL_TABLES = {
    "bronze/wells", "bronze/well_sources", "silver/wells", "silver/unparsed_wells", "gold/fact_well_approvals", "audit/quarantine_records",
}
Counts = tuple[int, int]


class WarehouseRefresh:
    """One run of the job: input tables under one folder, warehouse tables under another."""

    def __init__(self, spark: SparkSession, inputs_root: str, warehouse_root: str, ctx: RunContext) -> None:
        checkpoint_root(spark)
        self.spark = spark
        self.inputs = inputs_root.rstrip("/")
        self.root = warehouse_root.rstrip("/")
        self.ctx = ctx

    # ---- tables ----------------------------------------------------------
    def input(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.inputs}/{name}.parquet")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def not_stored(self, rows: DataFrame, table: str, *keys: str) -> DataFrame:
        """The rows whose keys the table does not hold yet (NULL equals NULL)."""
        if not path_exists(self.spark, self.path(table)):
            return rows
        return self.matched(rows, self.stored(table), "left_anti", *keys)

    @staticmethod
    def matched(rows: DataFrame, held: DataFrame, how: str, *keys: str) -> DataFrame:
        """The rows with (left_semi) or without (left_anti) equal keys in `held`; NULL equals NULL."""
        held = held.select(*[F.col(k).alias(f"held_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys])
        return rows.join(held, same, how)

    def append(self, rows: DataFrame, table: str, *keys: str) -> int:
        """Append the rows that are not stored yet (without keys: all); returns how many, counted while they are written."""
        written = Observation()
        new = self.not_stored(rows, table, *keys) if keys else rows
        new = new.observe(written, F.count(F.lit(1)).alias("rows"))
        new.write.mode("append").parquet(self.path(table), compression=TABLE_CODEC)
        return written.get.get("rows", 0)

    def current(self, table: str) -> DataFrame:
        """A stored table without what later pages of a report have replaced."""
        rows = self.stored(table)
        if table == "extracted/spills":
            from_cells, from_words = (rows.filter(F.col("origin") == origin) for origin in ("cells", "words"))
            return spill_extract.spills_with_fallback(from_cells, from_words)
        if table == "extracted/spill_register":
            return spill_register.read_register(self.spark, self.path(table))
        if table == "gold/dim_company":
            return star.named_companies(rows, self.aliases())
        if table == "gold/fact_spill_incidents":
            return star.remap_company_keys(rows, self.current("gold/dim_company"))
        if table == "gold/dim_well":
            return star.stored_dim_well(self.spark, self.path(table))
        if not path_exists(self.spark, self.path("extracted/licence_reports")):
            return rows
        if table in ("extracted/licence_reports", "extracted/licence_blocks"):
            newest = self.stored("extracted/licence_reports").groupBy("doc_id").agg(F.max("revision").alias("revision"))
            return rows.join(newest, ["doc_id", "revision"], "left_semi")
        if table in WELL_TABLES:
            return rows.join(self.replaced_wells(), "record_hash", "left_anti")
        return rows

    def replaced_wells(self) -> DataFrame:
        """Hashes of well records that only older revisions of reports hold.

        Few reports grow after their first extraction, so the larger tables are only
        filtered by the few hashes of those.
        """
        revisions = self.stored("extracted/licence_reports").groupBy("doc_id").agg(
            F.max("revision").alias("newest"), F.count(F.lit(1)).alias("revisions")
        )
        grown = revisions.filter("revisions > 1").select("doc_id", "newest")
        blocks = self.stored("extracted/licence_blocks").select("doc_id", "revision", "record_hash")
        old = blocks.join(grown, "doc_id").filter("revision < newest").select("record_hash").distinct()
        in_reports = blocks.join(old, "record_hash", "left_semi").join(grown, "doc_id", "left").filter(
            F.col("newest").isNull() | (F.col("revision") == F.col("newest"))
        )
        in_files = self.stored("bronze/well_sources").filter("origin = 'files'").join(old, "record_hash", "left_semi")
        return old.join(in_reports.select("record_hash").union(in_files.select("record_hash")), "record_hash", "left_anti")

    def load(self, source: str, layer: str, step: Callable[[], Counts]) -> None:
        """Run a step that returns its total and passed records, and log it.

        Plans are built inside the step, so an unreadable input is logged as well.
        """
        log = self.path("audit/pipeline_run_log")
        try:
            total, passed = step()
        except Exception as err:
            governance.failed_run_row(self.spark, source, layer, self.ctx, err).write.mode("append").parquet(log)
            raise
        counts = self.spark.createDataFrame(
            [(source, total, passed, total - passed)],
            "source_file string, total_records bigint, passed_records bigint, failed_records bigint",
        )
        governance.run_log_rows(counts, layer, self.ctx).write.mode("append").parquet(log)

    # ---- extraction ------------------------------------------------------
    def extract_licence_reports(self) -> Counts:
        """Extract approval reports with pages not seen before, and load their licence records.

        The report's own row is written last: without it, the next run extracts the report again.
        """
        pages = self.input("licence_pages").dropDuplicates(["doc_id", "page_no"])
        self.append(pages, "extracted/licence_pages", "doc_id", "page_no")
        stored = self.stored("extracted/licence_pages")
        known = stored.groupBy("doc_id").agg(F.count(F.lit(1)).alias("revision"))
        unread = self.not_stored(known, "extracted/licence_reports", "doc_id", "revision")
        texts = reports.assemble_reports(stored.join(unread, "doc_id", "left_semi")).withColumnRenamed("page_count", "revision").checkpoint()
        revision = texts.select("doc_id", "revision")
        blocks = ingest.licence_block_records(reports.licence_blocks(texts)).join(revision, "doc_id").checkpoint()
        self.append(blocks.drop("payload"), "extracted/licence_blocks", "doc_id", "revision", "block_no")
        self.append(ingest.raw_wells_from_blocks(blocks, self.ctx), "bronze/wells", "record_hash")
        self.note_sources(blocks, "pages")
        metadata = reports.report_metadata(texts).join(revision, "doc_id")
        total = blocks.count()
        self.append(metadata, "extracted/licence_reports", "doc_id", "revision")
        return total, total

    def note_sources(self, records: DataFrame, origin: str) -> None:
        """Remember that files or report pages hold these records."""
        found = records.select("record_hash", F.lit(origin).alias("origin")).distinct()
        self.append(found, "bronze/well_sources", "record_hash", "origin")

    def extract_spill_reports(self) -> Counts:
        """Spill rows of report pages not extracted before, from cells or else from words.

        Cells that come after the words of their page replace them in current().
        """
        page = ["doc_id", "page_no", "origin"]
        words, cells = (
            self.not_stored(self.input(name).withColumn("origin", F.lit(origin)), "extracted/spill_pages", *page)
            for name, origin in (("spill_words", "words"), ("spill_cells", "cells"))
        )
        lines = spill_extract.spills_from_lines(spill_extract.word_lines(words))
        spills = spill_extract.spills_with_fallback(spill_extract.spills_from_cells(cells), lines).checkpoint()
        spill_register.load_register(self.spark, spills, self.path("extracted/spill_register"))
        n = self.append(spills, "extracted/spills", *page)
        self.append(words.select(*page).union(cells.select(*page)).distinct(), "extracted/spill_pages", *page)
        return n, n

    # ---- raw tables ------------------------------------------------------
    def load_files(self, source: str, name: str, read: Callable) -> Counts:
        """Records of files whose name and body were not loaded before; a corrected file is read again."""
        key = F.sha2(F.concat_ws("\n", "file_name", "body"), 256)
        loaded = f"bronze/{source}_files"
        files = self.not_stored(self.input(name).withColumn("file_key", key), loaded, "file_key")
        raw, rejects, records = read(files, self.ctx)
        total = records.count()
        inserted = self.append(raw, f"bronze/{source}", "record_hash")
        if source == "wells":
            self.note_sources(raw, "files")
        batch = F.lit(self.ctx.batch_id).alias("batch_id")
        self.append(rejects.select("*", batch), f"bronze/{source}_rejects", "file_name", "pos", "reason")
        self.append(files.select("file_key", "file_name", batch), loaded, "file_key")
        return total, inserted

    def load_registry(self) -> Counts:
        """Records of monthly files that are new or whose content changed; only their rows are grouped and hashed."""
        rows = self.input("registry_rows")
        content = F.bit_xor(F.xxhash64("row_id", *ingest.REGISTRY_RECORD_COLUMNS)).alias("content")
        files = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), content)
        new = store_rows(self.not_stored(files, "bronze/registry_files", *files.columns))
        total = new.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        if not total and path_exists(self.spark, self.path("bronze/registry")):
            return 0, 0
        records = ingest.ingest_registry_rows(rows.join(new.select("source_file"), "source_file", "left_semi"), self.ctx)
        inserted = self.append(records, "bronze/registry", "record_hash")
        self.append(new, "bronze/registry_files", *files.columns)
        return total, inserted

    # ---- cleaned tables, validation and quarantine -----------------------
    def validate(self, records: Callable[[], DataFrame], dataset: str, raw_table: str) -> tuple[DataFrame, Counts]:
        """Validate records once, quarantine those that fail, and log the validation run, also when it fails."""
        log = self.path("audit/validation_run_log")
        try:
            validated = records().checkpoint()
            failed = validation.quarantine(validated, raw_table, "payload", self.ctx)
            self.append(failed, "audit/quarantine_records", "source_table", "record_hash")
            summary = validation.validation_summary(validated, dataset, self.ctx).checkpoint()
        except Exception as err:
            validation.failed_validation_row(self.spark, dataset, self.ctx, err).write.mode("append").parquet(log)
            raise
        summary.write.mode("append").parquet(log)
        row = summary.first()
        return validated, (row["total_records"], row["passed_records"])

    def clean_wells(self) -> Counts:
        """Parse and validate raw wells once; blocks that cannot be parsed are remembered apart."""

        def records() -> DataFrame:
            raw = self.not_stored(self.stored("bronze/wells"), "silver/wells", "record_hash")
            raw = self.not_stored(raw, "silver/unparsed_wells", "record_hash")
            return silver.validate_wells(raw, self.ctx.as_of_date).join(raw.select("record_hash", "payload"), "record_hash")

        validated, (total, _) = self.validate(records, "well_approvals", "bronze.well_approvals_raw")
        unparsed = validated.filter("parse_status = 'FAILED'").select("record_hash", "source_file", "parse_notes")
        failed = self.append(unparsed, "silver/unparsed_wells", "record_hash")
        self.append(silver.cleaned_wells(validated), "silver/wells", "record_hash")
        return total, total - failed

    def clean_spills(self) -> Counts:

        def records() -> DataFrame:
            raw = self.not_stored(self.stored("bronze/spills"), "silver/spills", "record_hash")
            return silver.validate_spills(raw, self.ctx.as_of_date)

        validated, counts = self.validate(records, "spills", "bronze.spills_raw")
        cleaned = silver.cleaned_spills(validated).select(*silver.SILVER_SPILL_COLUMNS)
        self.append(cleaned, "silver/spills", "record_hash")
        return counts

    def clean_registry(self) -> Counts:
        """Cleaned registry rows; the well dimension takes them in first, so that none is missed after a stop."""
        new = silver.silver_registry(self.uncleaned_registry())
        star.upsert_dim_well_table(self.spark, self.path("gold/dim_well"), new)
        n = self.append(new, "silver/registry")
        return n, n

    def uncleaned_registry(self) -> DataFrame:
        """Raw registry records that have no cleaned row yet.

        A cleaned row names the file of its raw record, so only files whose records differ
        between the two tables are compared record by record.
        """
        raw = self.stored("bronze/registry")
        if not path_exists(self.spark, self.path("silver/registry")):
            return raw
        cleaned = self.stored("silver/registry")
        records = [F.count(F.lit(1)).alias("records"), F.bit_xor(F.xxhash64("record_hash")).alias("content")]
        raw_files, cleaned_files = (t.groupBy("source_file").agg(*records) for t in (raw, cleaned))
        files = store_rows(self.matched(raw_files, cleaned_files, "left_anti", *raw_files.columns))
        raw, cleaned = (self.matched(t, files, "left_semi", "source_file") for t in (raw, cleaned))
        return self.matched(raw, cleaned, "left_anti", "record_hash")

    def apply_reviews(self) -> Counts:
        """Store each reviewers' decision on a quarantined record once."""
        decisions = validation.resolve_reviews(self.input("review_decisions"))
        fields = F.from_json("raw_payload", "map<string,string>")
        spill_key = F.try_element_at(fields, F.lit("spill_no"))
        well_key = F.concat(F.try_element_at(fields, F.lit("licence_id")), F.lit("/"), F.try_element_at(fields, F.lit("uwi")))
        reviewed = [
            validation.apply_reviews(
                self.stored("audit/quarantine_records").filter(F.col("source_table") == table).withColumn("record_key", key),
                "record_key", dataset, decisions,
            )
            for dataset, table, key in (
                ("spills", "bronze.spills_raw", spill_key),
                ("wells", "bronze.well_approvals_raw", well_key),
            )
        ]
        columns = ["source_table", "record_hash", "record_key", "resolution_status", "resolution_notes", "reviewed_at"]
        rows = reviewed[0].unionByName(reviewed[1]).filter("review_decisions > 0").select(*columns)
        n = self.append(rows, "audit/quarantine_reviews", "source_table", "record_hash", "resolution_status", "reviewed_at")
        return n, n

    # ---- star schema -----------------------------------------------------
    def aliases(self) -> DataFrame:
        """The alias list in force: (alias, legal_name); no rows before the first one is applied."""
        if not path_exists(self.spark, self.path("gold/alias_changes")):
            return self.spark.createDataFrame([], "alias string, legal_name string")
        latest = sinks.latest_rows(self.stored("gold/alias_changes"), "alias", ["version"])
        return latest.filter("legal_name IS NOT NULL").select("alias", "legal_name")

    def apply_aliases(self, listed: DataFrame) -> int:
        """Put a new alias list in force; returns the number of aliases that it adds, changes or drops.

        Only these are stored, a dropped one with a NULL name. Applying a list twice stores nothing more.
        """
        path = self.path("gold/alias_changes")
        held = self.aliases().withColumnRenamed("legal_name", "held_name")
        changes = listed.select("alias", "legal_name").join(held, "alias", "full").filter("NOT legal_name <=> held_name")
        newest = self.stored("gold/alias_changes").agg(F.max("version")).first()[0] if path_exists(self.spark, path) else 0
        written = Observation()
        rows = changes.select("alias", "legal_name", F.lit((newest or 0) + 1).cast("long").alias("version"))
        rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
        return written.get.get("rows", 0)

    def headline_spills(self) -> DataFrame:
        """(company_name, spills) of the headline KPI, with the names and companies of the alias list in force."""
        companies = self.current("gold/dim_company")
        report = kpi.company_kpi(companies, self.current("gold/fact_well_approvals"), self.current("gold/fact_spill_incidents"))
        return report.groupBy("company_name").agg(F.sum("total_spills").alias("spills"))

    def compare_aliases(self, listed: DataFrame) -> DataFrame:
        """Put a new alias list in force and return the companies whose headline spill count it changes."""
        before = self.headline_spills().withColumnRenamed("spills", "spills_before").checkpoint()
        self.apply_aliases(listed)
        both = before.join(self.headline_spills().withColumnRenamed("spills", "spills_after"), "company_name", "full")
        return both.fillna(0).filter("spills_before <> spills_after")

    def load_facts(self) -> Counts:
        """Companies and facts of cleaned rows that have no fact yet.

        A fact keeps the company id of the name it was filed under; current() moves
        it to the legal name, also if that name turns up only later.
        """
        wells = self.not_stored(self.current("silver/wells"), "gold/fact_well_approvals", "record_hash")
        spills = self.not_stored(self.stored("silver/spills"), "gold/fact_spill_incidents", "record_hash")
        wells, spills = wells.checkpoint(), spills.checkpoint()
        sightings = star.company_sightings(wells, spills)
        self.append(sightings, "gold/dim_company", *sightings.columns)
        companies = self.current("gold/dim_company").checkpoint()
        n = self.append(star.fact_well_approvals(wells, companies), "gold/fact_well_approvals", "record_hash")
        n += self.append(star.fact_spill_incidents(spills, companies), "gold/fact_spill_incidents", "record_hash")
        return n, n

    def write_lookups(self) -> None:
        for name, rows in (("dim_date", star.dim_date(self.spark)), ("dim_well_status", star.dim_well_status(self.spark))):
            if not path_exists(self.spark, self.path(f"gold/{name}")):
                rows.write.parquet(self.path(f"gold/{name}"))

    # ---- scores and snapshot ---------------------------------------------
    def score_quality(self) -> Counts:
        """Scores of the cleaned tables, once per batch."""
        scores = quality.stamp_scores(quality.dq_scores_spills(self.stored("silver/spills")), self.ctx).unionByName(
            quality.stamp_scores(quality.dq_scores_wells(self.current("silver/wells")), self.ctx)
        )
        n = self.append(scores, "audit/data_quality_metrics", "batch_id", "source_table")
        return n, n

    def snapshot_wells(self) -> None:
        """A copy of the well dimension under this run's time, kept if present."""
        folder = self.path("snapshots")
        if not path_exists(self.spark, f"{folder}/{sinks.snapshot_name('dim_well', self.ctx.run_ts)}"):
            wells = star.stored_dim_well(self.spark, self.path("gold/dim_well"))
            sinks.snapshot_export(self.spark, wells, folder, "dim_well", self.ctx.run_ts)

    def load_raw_files(self) -> None:
        self.load("wells", "bronze", lambda: self.load_files("wells", "licence_files", ingest.ingest_licence_files))
        self.load("spills", "bronze", lambda: self.load_files("spills", "spill_files", ingest.ingest_spill_files))
        self.load("registry", "bronze", self.load_registry)

    def clean(self) -> None:
        self.load("wells", "silver", self.clean_wells)
        self.load("spills", "silver", self.clean_spills)
        self.load("registry", "silver", self.clean_registry)

    def run(self) -> None:
        """All stages in order."""
        self.load_raw_files()
        self.load("licence_pages", "bronze", self.extract_licence_reports)
        self.load("spill_pages", "bronze", self.extract_spill_reports)
        self.clean()
        self.load("review_decisions", "silver", self.apply_reviews)
        self.write_lookups()
        self.apply_aliases(self.input("company_aliases"))
        self.load("facts", "gold", self.load_facts)
        self.load("quality_scores", "gold", self.score_quality)
        self.snapshot_wells()

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of every warehouse table as current() gives it."""
        parts = []
        for table in TABLES:
            name = F.lit(table.replace("/", ".")).alias("table_name")
            parts.append(self.current(table).agg(F.count(F.lit(1)).alias("row_count")).select(name, "row_count"))
        return reduce(DataFrame.unionByName, parts)


def refresh_warehouse(spark: SparkSession, inputs_root: str, warehouse_root: str, ctx: RunContext) -> DataFrame:
    """Run every stage in order and return (table_name, row_count) of the result."""
    job = WarehouseRefresh(spark, inputs_root, warehouse_root, ctx)
    job.run()
    return job.row_counts()


def log_stages(spark: SparkSession, inputs_root: str, warehouse_root: str, ctx: RunContext) -> DataFrame:
    """Load the raw files, clean them and build the facts in a new warehouse; returns the log of what follows the raw loads."""
    job = WarehouseRefresh(spark, inputs_root, warehouse_root, ctx)
    job.load_raw_files()
    job.clean()
    job.load("facts", "gold", job.load_facts)
    return job.stored("audit/pipeline_run_log").filter("layer <> 'bronze'")


def apply_alias_changes(spark: SparkSession, inputs_root: str, warehouse_root: str, ctx: RunContext) -> DataFrame:
    """Build the facts in a new warehouse without aliases, then put the alias list in force and compare."""
    job = WarehouseRefresh(spark, inputs_root, warehouse_root, ctx)
    job.load_files("wells", "licence_files", ingest.ingest_licence_files)
    job.load_files("spills", "spill_files", ingest.ingest_spill_files)
    job.clean_wells()
    job.clean_spills()
    job.load_facts()
    return job.compare_aliases(job.input("company_aliases"))
