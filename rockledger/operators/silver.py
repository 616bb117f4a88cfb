"""Cleaned tables: parsed and validated wells, typed spills, typed registry rows.

Each builder is a narrow projection over its raw table (no shuffle), so the
cleaned layer scales with the raw layer and appends only what is new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.functions.dates import parse_iso_date, parse_report_date
from rockledger.functions.numbers import is_number, money
from rockledger.functions.text import sql_strip
from rockledger.operators.rules import SPILL_RULES, UWI_RULE_IDS, WELL_RULES, RecordView
from rockledger.operators.validation import validate
from rockledger.operators.well_blocks import parse_well_blocks
from rockledger.sources.ingest import REGISTRY_RECORDS_SQL

SPILL_MEASURES = [
    ("oil_vol", "oil_vol_bbl"),
    ("sw_vol", "sw_vol_bbl"),
    ("other_vol", "other_vol_bbl"),
    ("recovered_vol", "recovered_vol_bbl"),
    ("total_area", "total_area_m2"),
    ("off_lease_area", "off_lease_area_m2"),
]
SPILL_TEXT = ["spill_no", "spill_date", "company", "source", "cause", "location_lsd"]


def _double_to_money(c: Column) -> Column:
    # Through the shortest decimal text, so 2194.05 stays 2194.05 and rounding
    # is half up on the written value, not on its binary approximation.
    return c.cast("string").try_cast("decimal(10,2)")


def spill_view(prefix: str = "") -> RecordView:
    p = prefix
    return RecordView(
        spill_no=F.col(f"{p}spill_no"),
        licensee=F.col(f"{p}company"),
        date_text=F.col(f"{p}spill_date"),
        oil=F.col(f"{p}oil_vol"),
        sw=F.col(f"{p}sw_vol"),
        other=F.col(f"{p}other_vol"),
        recovered=F.col(f"{p}recovered_vol"),
        total_area=F.col(f"{p}total_area"),
        off_lease_area=F.col(f"{p}off_lease_area"),
        source=F.col(f"{p}source"),
        cause=F.col(f"{p}cause"),
        location=F.col(f"{p}location_lsd"),
    )


def unpack_spills(raw_spills: DataFrame) -> DataFrame:
    """Raw spill payloads as text fields (numbers as their JSON text)."""
    m = F.from_json(F.col("payload"), "map<string,string>")
    keys = SPILL_TEXT + [k for k, _ in SPILL_MEASURES]
    return raw_spills.select(
        "record_hash", "payload", "source_file",
        *[F.try_element_at(m, F.lit(k)).alias(f"r_{k}") for k in keys],
    )


def validate_spills(raw_spills: DataFrame, as_of: dt.date) -> DataFrame:
    """Every raw spill record with its violations in rule order."""
    rec = unpack_spills(raw_spills)
    return validate(rec, spill_view("r_"), SPILL_RULES, as_of)


def silver_spills(raw_spills: DataFrame, as_of: dt.date) -> DataFrame:
    """Cleaned spills: typed date and decimals plus validity; failed rows are kept."""
    return cleaned_spills(validate_spills(raw_spills, as_of))


def spill_measure(c: Column) -> Column:
    """0 for what is not a number; NULL for a number too large for the column, so that it is not taken for 0."""
    return F.when(is_number(c), money(c)).otherwise(F.lit(0).cast("decimal(10,2)"))


def cleaned_spills(validated: DataFrame) -> DataFrame:
    """The cleaned columns of validated spills, and the file they came from."""
    return validated.select(
        "record_hash",
        F.col("r_spill_no").alias("spill_no"),
        parse_report_date(F.col("r_spill_date")).alias("spill_date"),
        F.col("r_company").alias("company"),
        F.col("r_source").alias("source"),
        F.col("r_cause").alias("cause"),
        F.col("r_location_lsd").alias("location_lsd"),
        *[spill_measure(F.col(f"r_{k}")).alias(out) for k, out in SPILL_MEASURES],
        "validation_passed",
        F.col("warn_count").alias("validation_warnings"),
        "violations",
        "error_count",
        "payload",
        "source_file",
    )


SILVER_SPILL_COLUMNS = [
    "record_hash", "spill_no", "spill_date", "company", "source", "cause", "location_lsd",
    *[out for _, out in SPILL_MEASURES], "validation_passed", "validation_warnings",
]


def well_view() -> RecordView:
    return RecordView(
        uwi=F.col("uwi"),
        well_class=F.col("well_class"),
        licensee=F.col("licensee"),
        depth=F.col("total_depth_m"),
        elevation=F.col("ground_elevation_m"),
        issued=F.col("issued_date"),
        formation=F.col("formation"),
    )


def parsed_wells(raw_wells: DataFrame) -> DataFrame:
    """Every raw well record parsed from its raw_block (FAILED parses included)."""
    m = F.from_json(F.col("payload"), "map<string,string>")
    rec = raw_wells.select(
        "record_hash", "source_file",
        F.try_element_at(m, F.lit("raw_block")).alias("raw_block"),
        F.try_element_at(m, F.lit("licence_id")).alias("record_licence_id"),
    )
    return parse_well_blocks(rec, "raw_block", fallback_licence="record_licence_id").drop("record_licence_id")


def validate_wells(raw_wells: DataFrame, as_of: dt.date) -> DataFrame:
    """Every parsed well record with the seventeen well rules applied."""
    return validate(parsed_wells(raw_wells), well_view(), WELL_RULES, as_of)


def silver_wells(raw_wells: DataFrame, as_of: dt.date) -> DataFrame:
    """Cleaned approvals: parsed, typed, validated; FAILED parses are dropped."""
    return cleaned_wells(validate_wells(raw_wells, as_of))


def cleaned_wells(validated: DataFrame) -> DataFrame:
    """The cleaned columns of validated wells whose block could be parsed."""
    v = validated.filter(F.col("parse_status") != "FAILED")
    uwi_errors = F.exists("violations", lambda x: x["rule_id"].isin(UWI_RULE_IDS) & (x["severity"] == "ERROR"))
    class_errors = F.exists("violations", lambda x: x["rule_id"].startswith("WCL-") & (x["severity"] == "ERROR"))
    return v.select(
        "record_hash",
        "licence_id",
        "well_name",
        F.col("issued_date").alias("licence_issued"),
        "well_class",
        "well_type_code",
        "licensee",
        "surface_location",
        "coordinates",
        "uwi",
        _double_to_money(F.col("total_depth_m")).alias("total_depth_m"),
        "formation",
        _double_to_money(F.col("ground_elevation_m")).alias("ground_elevation_m"),
        "drilling_rig",
        "rig_no",
        (~uwi_errors).alias("uwi_valid"),
        (~class_errors).alias("well_class_valid"),
        "validation_passed",
        F.col("warn_count").alias("validation_warnings"),
        "parse_status",
        "parse_notes",
    )


def silver_registry(raw_registry: DataFrame) -> DataFrame:
    """Cleaned registry rows with renamed codes and typed dates."""
    pool = F.col("rec_pool")
    return raw_registry.select(
        "record_hash",
        "row_id",
        "source_file",
        F.col("rec_licence").alias("licence"),
        F.col("rec_location").alias("location"),
        F.col("rec_well_name").alias("well_name"),
        F.col("rec_uwi").alias("uwi"),
        F.col("rec_company").alias("company"),
        F.col("rec_field").alias("field_code"),
        F.when(pool != "", pool).alias("pool_code"),
        F.col("rec_unit").alias("unit_code"),
        F.col("rec_multi").alias("multi_flag"),
        F.col("rec_status").alias("status"),
        parse_iso_date(F.col("rec_status_date")).alias("status_date"),
        F.col("rec_uwi_status").alias("uwi_status"),
        parse_iso_date(F.col("rec_uwi_date")).alias("uwi_date"),
    )


SILVER_REGISTRY_COLUMNS = [
    "row_id", "licence", "location", "well_name", "uwi", "company", "field_code", "pool_code",
    "unit_code", "multi_flag", "status", "status_date", "uwi_status", "uwi_date",
]

# Reference SQL (DuckDB dialect) of the cleaned registry: one row per distinct
# record, codes renamed, dates read only from yyyy-mm-dd text.
LOAD_SILVER_REGISTRY_SQL = "WITH " + REGISTRY_RECORDS_SQL + f""",
kept AS (
  SELECT *, {sql_strip("status_date")} AS sd, {sql_strip("uwi_date")} AS ud
  FROM records WHERE copy_no = 1
)""" + r"""
SELECT row_id, licence, location, well_name, uwi, company, field AS field_code,
       CASE WHEN pool <> '' THEN pool END AS pool_code, unit AS unit_code, multi AS multi_flag, status,
       CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(sd AS DATE) END AS status_date,
       uwi_status,
       CASE WHEN regexp_full_match(ud, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(ud AS DATE) END AS uwi_date
FROM kept
"""
