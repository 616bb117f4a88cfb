"""Report pages that come in a later run give the same tables as pages that come at once."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rockledger.plans import queries
from rockledger.plans.refresh import WarehouseRefresh, log_stages
from rockledger.plans.warehouse import reporting_context
from rockledger.session import new_work_dir

TABLES = [
    "extracted/licence_blocks", "extracted/licence_reports", "extracted/spills", "extracted/spill_register",
    "bronze/wells", "bronze/well_sources", "silver/wells", "silver/unparsed_wells", "audit/quarantine_records",
    "gold/dim_company", "gold/fact_well_approvals",
]


def copy_inputs(spark, source, target, **chosen):
    """Copy the input tables, and only the chosen rows of some."""
    for name in ("licence_pages", "licence_files", "spill_words", "spill_cells", "spill_files", "company_aliases"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.filter(chosen.get(name, "true")).coalesce(1).write.parquet(f"{target}/{name}.parquet")


def build(spark, target, *inputs):
    for folder in inputs:
        job = WarehouseRefresh(spark, folder, target, reporting_context())
        job.load_files("wells", "licence_files", queries.ingest.ingest_licence_files)
        job.load_files("spills", "spill_files", queries.ingest.ingest_spill_files)
        job.extract_licence_reports()
        job.extract_spill_reports()
        job.clean_wells()
        job.clean_spills()
        job.load_facts()
    return {t: sorted(json.dumps(r.asDict(True), default=str, sort_keys=True) for r in job.current(t).collect()) for t in TABLES}


def test_pages_in_two_runs_give_the_tables_of_one_run(spark, sf_mid):
    early, late = new_work_dir(spark, "early-pages"), new_work_dir(spark, "late-pages")
    first = "page_no = 1 AND doc_id <= (SELECT max(doc_id) FROM reports)"
    some = spark.read.parquet(f"{sf_mid}/licence_pages.parquet").select("doc_id").distinct().orderBy("doc_id").limit(3)
    some.createOrReplaceTempView("reports")
    few = "doc_id <= (SELECT max(doc_id) FROM reports)"
    copy_inputs(spark, sf_mid, early, licence_pages=first, spill_words="page_no = 1", spill_cells="page_no > 1")
    copy_inputs(spark, sf_mid, late, licence_pages=f"{few} AND page_no > 1", spill_words="page_no > 1", spill_cells="page_no = 1")
    whole = new_work_dir(spark, "all-pages")
    copy_inputs(spark, sf_mid, whole, licence_pages=few)
    two, one = build(spark, new_work_dir(spark, "two-runs"), early, late), build(spark, new_work_dir(spark, "one-run"), whole)
    assert len(one["extracted/licence_blocks"]) > 20
    for table in TABLES:
        if table != "extracted/spill_register":  # words may have named a spill that the cells don't
            assert two[table] == one[table], table
    assert set(one["extracted/spill_register"]) <= set(two["extracted/spill_register"])


def test_records_of_pages_and_files_meet(spark):
    root = new_work_dir(spark, "two-sources")
    page = 'New Well Licence Approvals 12345 Ünit "A" text 23456 Other'  # a made-up report page
    records = [
        {"uwi": None, "raw_block": '12345 Ünit "A" text', "licence_id": "12345"},
        {"licence_id": "23456", "uwi": None, "raw_block": "23456  Other"},
    ]
    body = json.dumps({"well_licences": records})
    spark.createDataFrame([("r", 1, page)], "doc_id string, page_no int, text string").write.parquet(f"{root}/licence_pages.parquet")
    spark.createDataFrame([("f", body)], "file_name string, body string").write.parquet(f"{root}/licence_files.parquet")
    got = {(json.loads(r.payload)["raw_block"], r.uwi, r.in_pages, r.in_files) for r in queries.ingest_report_pages(spark, root).collect()}
    assert got == {('12345 Ünit "A" text', None, True, True), ("23456 Other", None, True, False), ("23456  Other", None, False, True)}


def test_log_has_a_row_for_each_stage_and_for_failures(spark, sf_small):
    target = new_work_dir(spark, "stage-log")
    log = {(r.layer, r.source_file): r for r in log_stages(spark, sf_small, target, reporting_context()).collect()}
    assert set(log) == {("silver", "wells"), ("silver", "spills"), ("silver", "registry"), ("gold", "facts")}
    assert all(r.status == "SUCCESS" and r.total_records == r.passed_records + r.failed_records for r in log.values())
    spills = queries.load_silver_spills(spark, sf_small)
    row = log["silver", "spills"]
    assert (row.total_records, row.failed_records) == (spills.count(), spills.filter("NOT validation_passed").count())
    assert log["gold", "facts"].total_records == log["silver", "wells"].passed_records + row.total_records

    job = WarehouseRefresh(spark, sf_small, new_work_dir(spark, "no-raw-tables"), reporting_context())
    with pytest.raises(PySparkException):
        job.load("wells", "silver", job.clean_wells)
    assert job.stored("audit/validation_run_log").select("status", "source_table").first() == ("FAILED", "well_approvals")
    assert job.stored("audit/pipeline_run_log").first()["status"] == "FAILED"
