"""Invariants of the jobs: reruns, splits, partitioning, restarts and streams."""

import datetime as dt

from pyspark.sql import functions as F

from rockledger.context import RunContext
from rockledger.operators import star
from rockledger.plans import queries as q
from rockledger.plans.batch_ingest import BatchIngest
from rockledger.plans.refresh import refresh_warehouse
from rockledger.plans.warehouse import Warehouse, read_table, reporting_context
from rockledger.session import new_work_dir
from rockledger.streaming import spill_stream
from tests import plain_model as pm


def test_refresh_rerun_adds_no_rows(spark, sf_small):
    target = new_work_dir(spark, "test-warehouse")
    ctx = reporting_context()
    first = {r["table_name"]: r["row_count"] for r in refresh_warehouse(spark, sf_small, target, ctx).collect()}
    second = {r["table_name"]: r["row_count"] for r in refresh_warehouse(spark, sf_small, target, ctx).collect()}
    for t, n in first.items():
        if t == "audit.pipeline_run_log" or t == "audit.validation_run_log":
            assert second[t] > n
        else:
            assert second[t] == n, t
    assert first["bronze.spills"] == first["silver.spills"] > 0
    later = RunContext("batch-later", dt.datetime(2026, 4, 10, 12, tzinfo=dt.timezone.utc), "1.0.0", dt.date(2026, 4, 10))
    third = {r["table_name"]: r["row_count"] for r in refresh_warehouse(spark, sf_small, target, later).collect()}
    assert third["gold.dim_company"] == first["gold.dim_company"]
    assert third["audit.data_quality_metrics"] == first["audit.data_quality_metrics"] + 2


def test_validity_split_is_a_partition(spark, sf_mid):
    flags = q.validity_flags_spills(spark, sf_mid)
    total = q.load_silver_spills(spark, sf_mid).count()
    counts = {r["split"]: r["count"] for r in flags.groupBy("split").count().collect()}
    assert counts.get("passed", 0) + counts.get("failed", 0) == total
    bad = flags.filter((F.col("split") == "passed") != F.col("validation_passed")).count()
    assert bad == 0


def test_results_do_not_depend_on_partition_count(spark, sf_mid):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, q.company_spill_kpi(spark, sf_mid).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, q.company_spill_kpi(spark, sf_mid).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b and a


def test_upsert_equals_full_rebuild(spark, sf_mid):
    reg = Warehouse(spark, sf_mid, materialize=False).silver_registry
    path = f"{new_work_dir(spark, 'test-dim-well')}/dim_well"
    early = F.col("source_file") < F.lit("uwi_key_list_030.json")
    star.upsert_dim_well_table(spark, path, reg.filter(early))
    star.upsert_dim_well_table(spark, path, reg.filter(~early))
    star.upsert_dim_well_table(spark, path, reg.filter(~early))
    merged = star.stored_dim_well(spark, path)
    full = star.dim_well(reg)
    assert merged.count() == full.count()
    key = ["uwi", "well_id", "status_date"]
    assert merged.select(*key).exceptAll(full.select(*key)).count() == 0


def test_restartable_ingest_stores_each_record_once(spark, sf_small):
    job = BatchIngest(spark, new_work_dir(spark, "test-resume"), reporting_context())
    files = read_table(spark, sf_small, "spill_files")
    b = F.pmod(F.xxhash64("file_name"), F.lit(2))
    parts = {"b0": files.filter(b == 0), "b1": files.filter(b == 1)}
    job.write_batch("spills", "b1", parts["b1"])  # stopped before the commit
    assert job.stored("spills") is None or job.stored("spills").count() == 0
    for name in ["b1", "b0", "b1"]:
        job.run_batch("spills", name, parts[name])
    stored = job.stored("spills")
    assert stored.groupBy("record_hash").count().filter("count > 1").count() == 0
    assert set(r["record_hash"] for r in stored.select("record_hash").collect()) == set(pm.ingest_spills(sf_small))


def test_spill_stream_equals_batch_ingest(spark, sf_small):
    work = new_work_dir(spark, "test-stream")
    files = read_table(spark, sf_small, "spill_files")
    b = F.pmod(F.xxhash64("file_name"), F.lit(2))
    for part in (1, 0):
        files.filter(b == part).write.mode("append").partitionBy("file_name").text(f"{work}/landing")
        for _ in range(2):
            spill_stream.start_spill_stream(
                spark, f"{work}/landing", f"{work}/table", f"{work}/rejects", f"{work}/ckpt"
            ).awaitTermination()
    got = spill_stream.stored_spills(spark, f"{work}/table")
    assert got.count() == got.select("record_hash").distinct().count()
    assert set(r["record_hash"] for r in got.collect()) == set(pm.ingest_spills(sf_small))


def test_registry_duplicate_filings_counts(spark, sf_mid):
    got = {r["record_hash"]: r for r in q.registry_duplicate_filings(spark, sf_mid).collect()}
    groups = {}
    for r in pm.rows(sf_mid, "registry_rows"):
        obj = {c: r[c] for c in pm.REGISTRY_COLS if r[c] is not None}
        groups.setdefault(pm.sha(pm.canonical(obj)), []).append(r)
    want = {h: rs for h, rs in groups.items() if len(rs) >= 2}
    assert set(got) == set(want)
    for h, rs in want.items():
        assert got[h]["copies"] == len(rs)
        assert got[h]["first_row_id"] == min(r["row_id"] for r in rs)
        assert got[h]["files"] == len({r["source_file"] for r in rs})
