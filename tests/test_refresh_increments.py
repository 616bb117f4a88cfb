"""The refresh job takes in only new input, and merges leave stored files alone."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rockledger.operators import silver, star
from rockledger.plans import queries
from rockledger.plans.refresh import WarehouseRefresh
from rockledger.plans.warehouse import Warehouse, reporting_context
from rockledger.session import new_work_dir
from rockledger.sources import ingest


def spill_file(name, *spill_numbers):
    """A made-up extract with one record per spill number."""
    records = ",".join(f'{{"spill_no": "{n}", "company": "Made Up Oil", "oil_vol": 1.5}}' for n in spill_numbers)
    return name, f"[{records}]"


def put_files(spark, folder, *files):
    spark.createDataFrame(files, "file_name string, body string").write.mode("overwrite").parquet(f"{folder}/spill_files.parquet")


def test_second_batch_adds_exactly_its_new_rows(spark):
    inputs, target = new_work_dir(spark, "increment-inputs"), new_work_dir(spark, "increment-tables")
    job = WarehouseRefresh(spark, inputs, target, reporting_context())

    def load():
        return job.load_files("spills", "spill_files", ingest.ingest_spill_files)

    put_files(spark, inputs, spill_file("a.json", "2024-01", "2024-02"))
    assert load() == (2, 2)
    assert job.clean_spills()[0] == 2
    assert load() == (0, 0)
    assert job.clean_spills()[0] == 0
    # a.json comes again with a further record, b.json repeats an old one.
    put_files(
        spark, inputs, spill_file("a.json", "2024-01", "2024-02", "2024-03"), spill_file("b.json", "2024-02", "2024-04")
    )
    assert load() == (5, 2)
    assert job.clean_spills()[0] == 2
    assert sorted(r["spill_no"] for r in job.stored("silver/spills").collect()) == ["2024-01", "2024-02", "2024-03", "2024-04"]


def test_unreadable_input_leaves_a_failed_log_row(spark):
    job = WarehouseRefresh(spark, new_work_dir(spark, "no-inputs"), new_work_dir(spark, "failed-run"), reporting_context())
    with pytest.raises(PySparkException):
        job.load("registry", "bronze", job.load_registry)
    row = job.stored("audit/pipeline_run_log").first()
    assert (row["source_file"], row["layer"], row["status"]) == ("registry", "bronze", "FAILED")
    assert "registry_rows" in row["notes"]


def test_reviews_reach_quarantined_wells_and_spills(spark):
    inputs, target = new_work_dir(spark, "review-inputs"), new_work_dir(spark, "review-tables")
    job = WarehouseRefresh(spark, inputs, target, reporting_context())
    at = dt.datetime(2026, 1, 2)
    spark.createDataFrame(
        [(1, "spills", "2024-01", "fixed", None, at), (2, "wells", "12345/00/01-02-003-04W1/0", "ACCEPTED", "ok", at)],
        "decision_id long, dataset string, record_key string, status string, notes string, decided_at timestamp",
    ).write.parquet(f"{inputs}/review_decisions.parquet")
    spark.createDataFrame(
        [
            ("bronze.spills_raw", "a", '{"spill_no":"2024-01"}'),
            ("bronze.spills_raw", "b", '{"spill_no":"2024-02"}'),
            ("bronze.well_approvals_raw", "c", '{"licence_id":"12345","uwi":"00/01-02-003-04W1/0"}'),
        ],
        "source_table string, record_hash string, raw_payload string",
    ).write.parquet(f"{target}/audit/quarantine_records")
    assert job.apply_reviews() == (2, 2)
    assert job.apply_reviews() == (0, 0)
    stored = {r["record_hash"]: r["resolution_status"] for r in job.stored("audit/quarantine_reviews").collect()}
    assert stored == {"a": "FIXED", "c": "ACCEPTED"}


def test_colliding_ids_stop_the_job(spark):
    schema = "entity string, natural_key string, id long"
    apart = spark.createDataFrame([("well", "a", 1), ("well", "a", 1), ("well", "b", 2), ("spill", "c", 1)], schema)
    assert sorted(map(tuple, star.refuse_collisions(apart).collect())) == [("spill", "c", 1), ("well", "a", 1), ("well", "b", 2)]
    with pytest.raises(PySparkException, match="one id for two keys of well: a and b"):
        star.refuse_collisions(spark.createDataFrame([("well", "a", 1), ("well", "b", 1)], schema)).collect()


def test_too_large_volume_is_not_read_as_zero(spark):
    # Made-up records: a volume beyond the column, text, and a plain number.
    payloads = [('{"oil_vol":123456789012}',), ('{"oil_vol":"trace"}',), ('{"oil_vol":2.345}',)]
    raw = spark.createDataFrame(payloads, "payload string").select(
        F.sha2("payload", 256).alias("record_hash"), "payload", F.lit("f").alias("source_file")
    )
    cleaned = silver.silver_spills(raw, dt.date(2026, 4, 9)).collect()
    assert [None if r["oil_vol_bbl"] is None else str(r["oil_vol_bbl"]) for r in cleaned] == [None, "0.00", "2.35"]


def test_stored_scores_are_listed(spark, sf_small):
    path = new_work_dir(spark, "scores")
    scores = Warehouse(spark, sf_small).dq_history()
    scores.union(scores).write.parquet(path)
    assert queries.dq_summary(spark, sf_small, path).count() == 4


def test_registry_is_read_by_new_or_changed_file(spark):
    inputs = new_work_dir(spark, "registry-inputs")
    job = WarehouseRefresh(spark, inputs, new_work_dir(spark, "registry-tables"), reporting_context())
    columns = ["row_id", "source_file", *ingest.REGISTRY_RECORD_COLUMNS]
    schema = ", ".join(f"{c} {'long' if c == 'row_id' else 'string'}" for c in columns)

    def load(*rows):
        made_up = [(i, name, *[licence] * len(ingest.REGISTRY_RECORD_COLUMNS)) for i, name, licence in rows]
        spark.createDataFrame(made_up, schema).write.mode("overwrite").parquet(f"{inputs}/registry_rows.parquet")
        return job.load_registry()

    first = [(1, "jan", "11111"), (2, "jan", "22222"), (3, "feb", "22222")]
    assert load(*first) == (3, 2)
    assert load(*first) == (0, 0)
    assert load(*first, (4, "feb", "33333"), (5, "mar", "11111")) == (3, 1)
    assert load(*first[:2], (3, "feb", "44444"), (4, "feb", "33333"), (5, "mar", "11111")) == (2, 1)
    assert job.stored("bronze/registry").count() == 4
