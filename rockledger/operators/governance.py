"""Governance tables: rule catalog, column catalog, run log and constraint audit.

These describe the warehouse rather than its data. Catalogs are built from
rule objects and table schemas (metadata of a bounded size); the audit reads
every table once and checks all constraints in one aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.operators.rules import RULE_SETS, Rule

RULE_CATALOG_SCHEMA = (
    "rule_id string, dataset string, category string, field string, description string, "
    "severity string, is_active boolean"
)


def rule_catalog(spark: SparkSession, rule_sets: dict[str, list[Rule]] = RULE_SETS) -> DataFrame:
    """Every catalogued rule with its metadata, from the same objects the validator runs."""
    rows = [
        (r.rule_id, ds, r.category, r.field, r.description, r.severity,
         r.is_active and r.check is not None)
        for ds, rules in rule_sets.items() for r in rules
    ]
    return spark.createDataFrame(rows, RULE_CATALOG_SCHEMA)


def rule_summary(catalog: DataFrame) -> DataFrame:
    """Per dataset: rule count, ERROR and WARN counts and sorted categories."""
    return catalog.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("severity") == "ERROR").alias("error_rules"),
        F.count_if(F.col("severity") == "WARN").alias("warn_rules"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )


#: What a column holds and how to read it; a name means the same in every table.
COLUMN_NOTES: dict[str, tuple[str, str]] = {
    "record_hash": ("SHA-256 of payload", "Loads skip records whose hash is already stored"),
    "payload": ("The record as JSON with sorted keys", "All later layers are derived from this text"),
    "source_file": ("File that first delivered the record", "Of equal records, the one in the smallest file name stays"),
    "batch_id": ("Load that added the row", "Rows of one load can be found or withdrawn together"),
    "licence_id": ("Five-digit number that opens a licence row", "One licence may cover several wells"),
    "uwi": ("Well location key of 21 characters", "Joins approvals with the registry after trimming and upper-casing"),
    "licensee": ("Company that an approval was given to", "Spelled as in the report; see display_name for the legal name"),
    "well_class": ("Class code before the issue date", "NULL if the code is not in the list of classes"),
    "formation": ("Rock unit the well aims at", "About one approval in seven names none"),
    "total_depth_m": ("Planned depth in metres", "NULL if the report gives no number"),
    "ground_elevation_m": ("Height of the ground in metres", "NULL if the report gives no number"),
    "spill_no": ("Year and running number of a spill", "Not unique: later reports repeat and revise spills"),
    "company_raw": ("Company text of a spill record", "Often a short name that company_aliases resolves"),
    "company_name": ("One spelling of a company", "Each spelling has its own row and company_id"),
    "display_name": ("Legal name behind a spelling", "Reports group companies by it"),
    "oil_vol_bbl": ("Oil spilled", "Cubic metres, in spite of the column's name"),
    "recovered_vol_bbl": ("Liquid taken up again", "Cubic metres, in spite of the column's name"),
    "source": ("Equipment that leaked, or origin of a registry row", "Text as reported"),
    "cause": ("Why it leaked", "Text as reported"),
}
#: The publication that the tables of each subject are loaded from.
PUBLICATIONS = {"well_approvals": "weekly approval report", "spill": "half-yearly spill report", "uwi_key_list": "well registry"}


COLUMN_CATALOG_SCHEMA = (
    "schema_name string, table_name string, column_name string, data_type string, description string, "
    "business_definition string, regulatory_citation string, data_classification string, pii_flag boolean"
)


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Data dictionary of every column of the given tables (name -> DataFrame).

    Types come from the tables' schemas, texts from COLUMN_NOTES; other columns
    are described by their name. No table holds personal data.
    """
    rows = []
    for full_name, df in tables.items():
        schema_name, _, table = full_name.partition(".")
        publication = next((text for subject, text in PUBLICATIONS.items() if subject in table), None)
        for f in df.schema.fields:
            description, meaning = COLUMN_NOTES.get(f.name, (f.name.replace("_", " "), None))
            level = "PUBLIC" if publication else "INTERNAL"
            rows.append((schema_name, table, f.name, f.dataType.simpleString(), description, meaning, publication, level, False))
    return spark.createDataFrame(rows, COLUMN_CATALOG_SCHEMA)


RUN_LOG_SCHEMA = (
    "batch_id string, pipeline_version string, source_file string, layer string, started_at timestamp, "
    "completed_at timestamp, status string, total_records bigint, passed_records bigint, "
    "failed_records bigint, notes string"
)
RUN_LAYERS = ["bronze", "silver", "gold"]
RUN_STATUSES = ["RUNNING", "SUCCESS", "FAILED"]


def load_counts(all_records: DataFrame, inserted: DataFrame, source: str) -> DataFrame:
    """(source_file, total_records, passed_records, failed_records) of one load.

    Duplicates of already stored or repeated records count as failed.
    """
    t = all_records.select(F.lit(1).alias("t"), F.lit(0).alias("i"))
    i = inserted.select(F.lit(0).alias("t"), F.lit(1).alias("i"))
    agg = t.unionByName(i).agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("passed_records"),
    )
    return agg.select(
        F.lit(source).alias("source_file"), "total_records", "passed_records",
        (F.col("total_records") - F.col("passed_records")).alias("failed_records"),
    )


def run_log_rows(counts: DataFrame, layer: str, ctx: RunContext, status: str = "SUCCESS",
                 notes: str | None = None, started_at: dt.datetime | None = None) -> DataFrame:
    """Run-log rows from load counts."""
    return counts.select(
        F.lit(ctx.batch_id).alias("batch_id"),
        F.lit(ctx.pipeline_version).alias("pipeline_version"),
        "source_file",
        F.lit(layer).alias("layer"),
        F.lit(started_at or ctx.run_ts_naive_utc).cast("timestamp").alias("started_at"),
        F.lit(ctx.run_ts_naive_utc).cast("timestamp").alias("completed_at"),
        F.lit(status).alias("status"),
        "total_records", "passed_records", "failed_records",
        F.lit(notes).cast("string").alias("notes"),
    )


def failed_run_row(spark: SparkSession, source: str, layer: str, ctx: RunContext, error: BaseException) -> DataFrame:
    """The run-log row of a failed stage: zero counts and the error (500 chars)."""
    ts = ctx.run_ts_naive_utc
    return spark.createDataFrame(
        [(ctx.batch_id, ctx.pipeline_version, source, layer, ts, ts, "FAILED", 0, 0, 0, str(error)[:500])],
        RUN_LOG_SCHEMA,
    )


# Warehouse tables under the names that constraint_audit() takes them by.
AUDITED_TABLES = {
    "silver_registry": "silver.uwi_key_list_cleaned",
    "silver_spills": "silver.spills_cleaned",
    "dim_company": "gold.dim_company",
    "dim_well": "gold.dim_well",
    "dim_date": "gold.dim_date",
    "raw_wells": "bronze.well_approvals_raw",
    "raw_spills": "bronze.spills_raw",
    "raw_registry": "bronze.uwi_key_list_raw",
    "fact_wells": "gold.fact_well_approvals",
    "fact_spills": "gold.fact_spill_incidents",
    "run_log": "audit.pipeline_run_log",
}
NOT_NULL = [("silver_registry", "licence"), ("silver_registry", "uwi"), ("silver_spills", "spill_no")]
UNIQUE = [
    ("dim_company", "company_name"), ("dim_well", "uwi"), ("dim_date", "full_date"),
    ("raw_wells", "record_hash"), ("raw_spills", "record_hash"), ("raw_registry", "record_hash"),
]
# (table, column, table that must hold its values under the same column name)
FOREIGN_KEYS = [
    ("fact_wells", "company_id", "dim_company"), ("fact_wells", "date_id", "dim_date"),
    ("fact_spills", "company_id", "dim_company"), ("fact_spills", "date_id", "dim_date"),
]
ALLOWED = [("run_log", "layer", RUN_LAYERS), ("run_log", "status", RUN_STATUSES)]


def _constraint_keys() -> dict[str, list[Column]]:
    """For each table, what one of its rows says about the constraints it takes part in.

    An entry is (table_name, constraint_name, key, rows, parents): a row that has the key, or a parent row
    that allows it. A row that says nothing about a constraint gives NULL instead.
    """
    found: dict[str, list[Column]] = {table: [] for table in AUDITED_TABLES}

    def add(reader: str, says: Column, table: str, constraint: str, key: Column, parent: bool = False) -> None:
        entry = F.struct(
            F.lit(AUDITED_TABLES[table]).alias("table_name"), F.lit(constraint).alias("constraint_name"),
            key.cast("string").alias("key"), F.lit(int(not parent)).alias("rows"), F.lit(int(parent)).alias("parents"),
        )
        found[reader].append(F.when(says, entry))

    nothing = F.lit(None)
    for table, column in NOT_NULL:
        add(table, F.col(column).isNull(), table, f"not_null_{column}", nothing)
    for table, column, values in ALLOWED:
        add(table, ~F.coalesce(F.col(column).isin(values), F.lit(False)), table, f"check_{column}", nothing)
    for table, column in UNIQUE:
        add(table, F.col(column).isNotNull(), table, f"unique_{column}", F.col(column))
    for table, column, parent in FOREIGN_KEYS:
        for reader in (table, parent):
            add(reader, F.col(column).isNotNull(), table, f"fk_{column}", F.col(column), parent=reader == parent)
    return found


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse's constraints: (table_name, constraint_name, violations), 0 when clean.

    Every table is read once, for all its constraints together, and all keys meet in one aggregation, whose
    partial counts keep frequent keys small. A unique key may have one row, a foreign key any number if a parent has
    it too; a row that breaks a NOT NULL or allowed-value constraint is sent without a key. NULL keys break nothing.
    """
    said = [
        tables[table].select(F.inline(F.filter(F.array(*entries), lambda entry: entry.isNotNull())))
        for table, entries in _constraint_keys().items()
    ]
    constraint = ["table_name", "constraint_name"]
    keys = reduce(DataFrame.unionByName, said).groupBy(*constraint, "key").agg(F.sum("rows").alias("rows"), F.sum("parents").alias("parents"))
    broken = F.when(F.col("constraint_name").startswith("unique_"), F.col("rows") - 1).when(F.col("parents") == 0, F.col("rows")).otherwise(0)
    counts = keys.groupBy(*constraint).agg(F.sum(broken).alias("broken"))
    named = [(t, f"not_null_{c}") for t, c in NOT_NULL] + [(t, f"unique_{c}") for t, c in UNIQUE]
    named += [(t, f"fk_{c}") for t, c, _ in FOREIGN_KEYS] + [(t, f"check_{c}") for t, c, _ in ALLOWED]
    listed = counts.sparkSession.createDataFrame([(AUDITED_TABLES[t], c) for t, c in named], "table_name string, constraint_name string")
    return listed.join(counts, constraint, "left").select(*constraint, F.coalesce("broken", F.lit(0)).cast("bigint").alias("violations"))
