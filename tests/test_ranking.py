"""Distributed row numbering, company ranking and per-company status counts
checked against plain-Python versions of the same definitions."""

import decimal

import pytest
from pyspark.sql import functions as F

from rockledger.operators import kpi
from rockledger.operators.ranking import global_row_number
from rockledger.plans import queries as q
from rockledger.plans.warehouse import Warehouse


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_row_number_matches_sorted_order(spark, partitions):
    # Made-up rows: repeated scores, NULL scores and many more partitions
    # than distinct values.
    rows = [(f"c{i:03d}", None if i % 7 == 0 else i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, score int").repartition(5)
    order = [F.col("score").desc_nulls_last(), F.col("name").asc()]
    got = [(r["rank_no"], r["name"]) for r in global_row_number(df, order, partitions=partitions).collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_global_row_number_on_empty_input(spark):
    df = spark.createDataFrame([], "name string, score int")
    assert global_row_number(df, [F.col("name")]).count() == 0


def test_rank_companies_follows_ratio_then_name(spark, sf_mid):
    ranked = q.rank_companies(spark, sf_mid).collect()
    base = q.company_spill_kpi(spark, sf_mid).select("company_name", "spill_to_approval_ratio").collect()
    inf = decimal.Decimal("Infinity")
    expected = sorted(
        base,
        key=lambda r: (r[1] is None, -(r[1] if r[1] is not None else inf), r[0].encode("utf-8")),
    )
    got = sorted(ranked, key=lambda r: r["rank_no"])
    assert [r["rank_no"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["company_name"], r["spill_to_approval_ratio"]) for r in got] == [tuple(r) for r in expected]
    assert len(got) > 0


def test_well_status_by_company_matches_per_well_count(spark, sf_mid):
    wh = Warehouse(spark, sf_mid, materialize=False)
    wells = [tuple(r) for r in wh.dim_well.select("company", "status").collect()]
    names = {r[0]: (r[1] or r[0]) for r in wh.dim_company.select("company_name", "display_name").collect()}
    expected = {}
    for company, status in wells:
        if company is None or company not in names:
            continue
        c = expected.setdefault(names[company], [0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += status == "COOP"
        c[2] += status is not None and status.startswith("ABD")
        c[3] += status in ("WIW", "SWD", "WSW")
        c[4] += status is not None and status.startswith("SUSP")
    got = {r[0]: list(r[1:]) for r in kpi.well_status_by_company(wh.dim_well, wh.dim_company).collect()}
    assert got == expected
