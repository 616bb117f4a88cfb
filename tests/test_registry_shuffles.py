"""Registry tables move the rows between tasks once, and shared rows are computed once."""

import json

from rockledger.context import RunContext
from rockledger.operators import registry, silver, star
from rockledger.plans.refresh import WarehouseRefresh
from rockledger.plans.warehouse import Warehouse, reporting_context
from rockledger.session import new_work_dir, store_rows
from rockledger.sources import ingest

CONTEXT: RunContext = reporting_context()


def _filings(spark):
    """Filings made up for the test: well W1 has two states, and its first one is filed in two files."""
    columns = ["row_id", "source_file", *ingest.REGISTRY_RECORD_COLUMNS]
    rows = [(1, "a", "W1", "LOC", "2020-01-01"), (2, "b", "W1", "LOC", "2020-01-01"), (3, "b", "W1", "PROD", "2021-01-01"), (4, "b", "W2", "LOC", None)]
    full = [
        {"row_id": i, "source_file": f, "uwi": w, "status": s, "status_date": d, "licence": "1"}
        for i, f, w, s, d in rows
    ]
    types = ", ".join(f"{c} {'long' if c == 'row_id' else 'string'}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in full], types)


def _shuffles(rows) -> int:
    return sum(
        line.lstrip(" +-:").startswith("Exchange") for line in rows._jdf.queryExecution().executedPlan().toString().splitlines()
    )


def test_well_dimension_shuffles_filings_once(spark):
    wells = star.dim_well(silver.silver_registry(ingest.ingest_registry_rows(_filings(spark), CONTEXT)))
    assert _shuffles(wells) == 1
    assert sorted((r.uwi, r.status) for r in wells.collect()) == [("W1", "PROD"), ("W2", "LOC")]


def test_duplicate_filings_shuffle_once(spark):
    found = registry.duplicate_filings(_filings(spark))
    assert _shuffles(found) == 1
    assert [(r.copies, r.first_row_id, r.files) for r in found.collect()] == [(2, 1, 2)]


def test_late_rows_shuffle_filings_once_more_than_the_ingest(spark):
    """The 2020 state of W1 comes in file c, after file b has given one of 2021; two rows of file c don't supersede each other."""
    late = [(5, "c", "W1", "SUSP", "2020-06-01"), (6, "c", "W1", "COOP", "2022-01-01"), (7, "c", "W2", "COOP", "2019-01-01")]
    columns = ["row_id", "source_file", "uwi", "status", "status_date"]
    more = spark.createDataFrame(late, "row_id long, source_file string, uwi string, status string, status_date string")
    filings = _filings(spark).unionByName(more.select(*columns), allowMissingColumns=True)
    found = registry.late_rows(silver.silver_registry(ingest.ingest_registry_rows(filings, CONTEXT)))
    assert _shuffles(found) == 2
    assert [(r.row_id, r.well_key, r.source_file, str(r.superseded_by_date)) for r in found.collect()] == [(5, "W1", "c", "2021-01-01")]


def test_registry_payload_is_written_in_one_go(spark):
    """Made-up text that needs escaping; no field is searched for such characters first."""
    row = {"uwi": "W1", "company": 'A "B" \\ é', "status": "a\tb\x01", "pool": ""}
    filing = spark.createDataFrame([tuple(row.get(c) for c in ingest.REGISTRY_RECORD_COLUMNS)], ", ".join(f"{c} string" for c in ingest.REGISTRY_RECORD_COLUMNS))
    found = filing.select(ingest.registry_payload(filing).alias("payload"))
    assert "rlike" not in found._jdf.queryExecution().executedPlan().toString().lower()
    assert found.first().payload == json.dumps(row, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_stored_raw_registry_serves_the_tables_built_on_it(spark, tmp_path):
    _filings(spark).write.parquet(str(tmp_path / "registry_rows.parquet"))
    wh = Warehouse(spark, str(tmp_path))
    wells = sorted(Warehouse(spark, str(tmp_path)).dim_well.collect())
    wh.store_raw_layer()
    assert "payload" not in wh.raw_registry.columns
    assert sorted(wh.dim_well.collect()) == wells


def test_stored_rows_are_not_computed_again(spark):
    wells = star.dim_well(silver.silver_registry(ingest.ingest_registry_rows(_filings(spark), CONTEXT)))
    stored = store_rows(wells)
    assert _shuffles(stored) == 0 and stored.dtypes == wells.dtypes
    assert sorted(stored.collect()) == sorted(wells.collect())


def test_large_registries_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "FILINGS_PER_TASK", 10)
    wells = spark.range(1000).selectExpr("CAST(id % 300 AS string) AS uwi", "id")
    dealt = ingest.deal_by_well(wells)
    assert dealt.rdd.getNumPartitions() == 101
    assert dealt.count() == 1000


def test_history_of_a_large_registry_takes_more_tasks(spark, monkeypatch, tmp_path):
    _filings(spark).write.parquet(str(tmp_path / "registry_rows.parquet"))
    few = Warehouse(spark, str(tmp_path)).status_history()
    monkeypatch.setattr(ingest, "FILINGS_PER_TASK", 1)
    many = Warehouse(spark, str(tmp_path)).status_history()
    assert sorted(many.collect()) == sorted(few.collect())
    assert few.rdd.getNumPartitions() < many.rdd.getNumPartitions() == 5


def test_only_files_with_uncleaned_records_are_compared(spark):
    """The cleaned table lacks one record of file b, as after a stop; file a is complete and stays out."""
    job = WarehouseRefresh(spark, "", new_work_dir(spark, "uncleaned"), CONTEXT)
    raw = ingest.ingest_registry_rows(_filings(spark), CONTEXT)
    raw.write.parquet(job.path("bronze/registry"))
    assert job.uncleaned_registry().count() == 3
    silver.silver_registry(raw.filter("row_id <> 3")).write.parquet(job.path("silver/registry"))
    assert [r.row_id for r in job.uncleaned_registry().collect()] == [3]
    assert job.clean_registry() == (1, 1)
    assert job.clean_registry() == (0, 0)
    assert job.stored("silver/registry").count() == 3
