"""Lineage time in any local zone, and the spill ratio of companies whose spills have no number."""

import datetime as dt
import time

from rockledger.context import RunContext
from rockledger.operators import kpi
from rockledger.sources.ingest import with_lineage


def test_ingest_time_does_not_depend_on_the_local_zone(spark, monkeypatch):
    noon = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    context = RunContext("b", noon, "1", noon.date())
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = with_lineage(spark.range(1), context).selectExpr("unix_timestamp(ingested_at) AS t").first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert row.t == int(noon.timestamp())


def test_ratio_is_null_without_counted_spills(spark, monkeypatch):
    companies = spark.createDataFrame([(1, "a"), (2, "b")], "company_id long, company_name string")
    approvals = spark.createDataFrame([(1, 4, 4), (2, 4, 4)], "company_id long, total_approvals long, unique_wells long")
    spills = spark.createDataFrame(
        [(1, 0), (2, 2)], "company_id long, total_spills long"
    ).selectExpr(
        "*",
        *(f"CAST(1 AS decimal(20,2)) AS {c}" for c in ("oil_bbl", "sw_bbl", "other_bbl", "recovered_bbl", "area_m2")),
        "0L AS off_lease_spills",
    )
    monkeypatch.setattr(kpi, "approvals_by_company", lambda _: approvals)
    monkeypatch.setattr(kpi, "spills_by_company", lambda _: spills)
    got = {r.company_name: r.spill_to_approval_ratio for r in kpi.company_kpi_full(companies, None, None).collect()}
    assert got["a"] is None and float(got["b"]) == 0.5
