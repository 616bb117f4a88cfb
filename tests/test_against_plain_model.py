"""Spark results against the plain-Python model on the sf0.01 tables."""

from decimal import Decimal

import pytest

from rockledger.plans import queries as q
from tests import plain_model as pm


@pytest.fixture(scope="module")
def root(sf_mid):
    return sf_mid


def test_spill_ingest_hashes_and_payloads(spark, root):
    got = {r["record_hash"]: r for r in q.ingest_spill_files(spark, root).collect()}
    want = pm.ingest_spills(root)
    assert set(got) == set(want)
    for h, (payload, obj, file_name) in want.items():
        assert got[h]["payload"] == payload
        assert got[h]["source_file"] == file_name
        assert got[h]["spill_no"] == pm.text(obj.get("spill_no"))


def test_well_ingest_hashes(spark, root):
    got = {r["record_hash"]: r for r in q.ingest_licence_files(spark, root).collect()}
    want = pm.ingest_wells(root)
    assert set(got) == set(want)
    for h, (payload, obj, file_name) in want.items():
        assert got[h]["payload"] == payload
        assert got[h]["source_file"] == file_name


def test_registry_ingest_first_filing_wins(spark, root):
    got = {r["record_hash"]: r for r in q.ingest_registry_rows(spark, root).collect()}
    want = pm.ingest_registry(root)
    assert set(got) == set(want)
    for h, (payload, _, row) in want.items():
        assert got[h]["payload"] == payload
        assert got[h]["row_id"] == row["row_id"]


def test_silver_spills_typed_values(spark, root):
    got = {r["record_hash"]: r for r in q.load_silver_spills(spark, root).collect()}
    want = pm.silver_spills(root)
    assert set(got) == set(want)
    for h, w in want.items():
        g = got[h]
        assert g["spill_date"] == w["spill_date"], h
        assert g["oil_vol_bbl"] == w["oil"] and g["sw_vol_bbl"] == w["sw"]
        assert g["recovered_vol_bbl"] == w["recovered"] and g["off_lease_area_m2"] == w["off"]


def test_company_kpi(spark, root):
    facts = q.fact_well_approvals(spark, root).join(
        q.dim_company(spark, root).selectExpr("company_id", "company_name as licensee"), "company_id", "left"
    ).select("licensee", "licence_id", "uwi").collect()
    wells = [(r["licensee"], r["licence_id"], r["uwi"]) for r in facts]
    want = pm.company_kpi(root, wells)
    got = {r["company_name"]: r for r in q.company_spill_kpi(spark, root).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        for k, v in w.items():
            assert g[k] == v, (name, k, g[k], v)
    assert any(Decimal(0) < (g["spill_to_approval_ratio"] or 0) for g in got.values())
