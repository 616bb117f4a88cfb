"""Listings, dashboards and audits over small tables made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rockledger.operators import governance, kpi, listings, spill_analytics, star

DAY = dt.date(2024, 5, 6)
MEASURES = ["oil_vol_bbl", "sw_vol_bbl", "other_vol_bbl", "recovered_vol_bbl", "total_area_m2", "off_lease_area_m2"]


def D(text):
    return Decimal(text)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def companies(spark):
    names = [(1, "Tams", "TAMS ENERGY"), (2, "TAMS ENERGY", "TAMS ENERGY"), (3, "50% Oil", None)]
    return spark.createDataFrame(names, "company_id long, company_name string, display_name string")


@pytest.fixture(scope="module")
def spills(spark):
    """(record_hash, company_id, spill_no, spill_date, location_lsd, oil, salt water, other, recovered, area, off-lease area)"""
    made = [
        ("a", 1, "s1", DAY, " 04-17 ", "1", "2", "3", "6", "5", "5"),
        ("b", 2, "s1", dt.date(2024, 5, 31), "04-17", "1.50", "0", "0", "2", "5", "6.25"),
        ("c", 2, "s2", dt.date(2024, 6, 1), "04-17", "10", "0", "0", "0", "0", "0"),
        ("d", 3, "s3", None, "N/A", "1", "0", "0", "1.01", "1", "0"),
        ("e", None, "s4", DAY, "09-01", "7", "0", "0", "0", "1", None),
        ("f", 3, "s3", DAY, "09-01", "4", None, "0", "9", "1", "1"),
        ("g", 3, "s4", DAY, None, "4", "1", "0", "0", "1", "1"),
    ]
    schema = "record_hash string, company_id long, spill_no string, spill_date date, location_lsd string, "
    frame = spark.createDataFrame(made, schema + ", ".join(f"{m} string" for m in MEASURES))
    typed = {m: F.col(m).cast("decimal(10,2)") for m in MEASURES}
    return frame.withColumns(typed | {"source": F.lit("TANK"), "cause": F.lit("LEAK")})


@pytest.fixture(scope="module")
def wells(spark):
    made = [
        ("w1", "Tams", "COOP"), ("w2", "Tams", "ABD P"), ("w3", "TAMS ENERGY", "SWD"), ("w4", "TAMS ENERGY", "ST"),
        ("w5", "Other", "coop"), ("w6", "Other", None), ("w7", "Another", "GIW"), ("w8", "Another", "GIW"), ("w9", "", "LOC"), ("w10", None, "LOC"),
    ]
    return spark.createDataFrame(made, "uwi string, company string, status string")


def test_spill_listing_pages_and_filters(spills, companies):
    everything = [r.spill_no for r in listings.list_spills(spills, companies).collect()]
    assert everything == ["s3", "s2", "s1", "s1", "s3", "s4"]
    page = listings.list_spills(spills, companies, limit=2, offset=1).collect()
    assert [(r.spill_no, r.company_name) for r in page] == [("s2", "TAMS ENERGY"), ("s1", "TAMS ENERGY")]
    assert listings.list_spills(spills, companies, company="tams").count() == 3
    assert listings.list_spills(spills, companies, company="T_ms").count() == 3
    for limit, offset in ((0, 0), (1001, 0), (1, -1)):
        with pytest.raises(ValueError):
            listings.list_spills(spills, companies, limit=limit, offset=offset)


def test_monthly_volumes_use_the_legal_name(spills, companies):
    got = spill_analytics.spill_monthly_volumes(spill_analytics.canonical_spills(spills, companies))
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    assert rows(got) == rows_of(
        ("TAMS ENERGY", may, 1, D("2.50"), D("2.00"), D("8.00")),
        ("TAMS ENERGY", june, 1, D("10.00"), D("0.00"), D("0.00")),
        ("50% Oil", may, 2, D("8.00"), D("1.00"), D("9.00")),
        (None, may, 1, D("7.00"), D("0.00"), D("0.00")),
    )


def rows_of(*expected):
    return sorted(expected, key=repr)


def test_hotspots_need_two_different_spills(spills):
    got = rows(spill_analytics.spill_location_hotspots(spills))
    assert got == rows_of(("04-17", 2, D("17.50"), DAY, dt.date(2024, 6, 1)), ("09-01", 2, D("7.00"), DAY, DAY))


def test_anomalies_give_a_row_for_each_reason(spills):
    got = rows(spill_analytics.spill_recovery_anomalies(spills))
    assert got == rows_of(("b", "RECOVERY", "s1", D("0.50")), ("b", "AREA", "s1", D("1.25")), ("d", "RECOVERY", "s3", D("0.01")))


def test_wells_by_status_and_company(spark, wells, companies):
    found = listings.well_status_distribution(wells, star.dim_well_status(spark)).select("status", "status_category", "wells")
    assert rows(found) == rows_of(
        ("COOP", "PRODUCTION", 1), ("ABD P", "ABANDONED", 1), ("SWD", "INJECTION", 1), ("ST", "SUSPENDED", 1),
        ("GIW", "INJECTION", 2), ("LOC", "PRE-DRILL", 2), ("coop", None, 1), (None, None, 1),
    )
    top = [tuple(r) for r in listings.top_companies_by_wells(wells, 3).collect()]
    assert top == [(1, "Another", 2), (2, "Other", 2), (3, "TAMS ENERGY", 2)]
    buckets = kpi.well_status_by_company(wells, companies)
    assert rows(buckets) == [("TAMS ENERGY", 4, 1, 1, 1, 0)]
    report = spark.createDataFrame([("TAMS ENERGY",), ("50% Oil",)], "company_name string")
    report = report.select("*", *[F.lit(1).alias(c) for c in kpi.KPI_COLUMNS[1:]])
    assert [r[-5:] for r in rows(kpi.company_kpi_enriched(report, buckets))] == [(0, 0, 0, 0, 0), (4, 1, 1, 1, 0)]


def test_audit_counts_every_broken_constraint(spark):
    def table(schema, *made):
        return spark.createDataFrame(list(made), schema)

    hashes = table("record_hash string", ("x",), ("x",), ("x",), ("y",), (None,), (None,))
    clean = hashes.filter("record_hash = 'y'")
    facts = table("company_id long, date_id int", (1, 20240506), (7, 20240506), (7, None), (None, 5))
    tables = {
        "silver_registry": table("licence string, uwi string", ("1", None), (None, None), ("2", "w")),
        "silver_spills": table("spill_no string", ("s",), (None,)),
        "dim_company": table("company_id long, company_name string", (1, "A"), (2, "A"), (3, "B")),
        "dim_well": table("uwi string", ("w",)),
        "dim_date": table("date_id int, full_date date", (20240506, DAY)),
        "raw_wells": hashes, "raw_spills": clean, "raw_registry": clean.limit(0),
        "fact_wells": facts, "fact_spills": facts.filter("company_id = 1"),
        "run_log": table("layer string, status string", ("gold", "SUCCESS"), ("golden", None)),
    }
    got = {(t.split(".")[1], c): n for t, c, n in map(tuple, governance.constraint_audit(tables).collect())}
    assert len(got) == 15 and {k: n for k, n in got.items() if n} == {
        ("uwi_key_list_cleaned", "not_null_licence"): 1, ("uwi_key_list_cleaned", "not_null_uwi"): 2,
        ("spills_cleaned", "not_null_spill_no"): 1, ("dim_company", "unique_company_name"): 1,
        ("well_approvals_raw", "unique_record_hash"): 2, ("fact_well_approvals", "fk_company_id"): 2,
        ("fact_well_approvals", "fk_date_id"): 1, ("pipeline_run_log", "check_layer"): 1, ("pipeline_run_log", "check_status"): 1,
    }
