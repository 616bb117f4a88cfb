"""Monthly inventory, approval outcomes, alias proposals and the spill register on rows made up for the tests."""

import datetime as dt

import pytest

from rockledger.operators import company_aliases, spill_register, well_timeline
from rockledger.session import new_work_dir

D = dt.date
REGISTRY = "uwi string, row_id long, status string, status_date date"


@pytest.fixture(scope="module")
def registry(spark):
    rows = [
        ("w1", 1, "LOC", D(2024, 1, 5)),
        (" W1 ", 2, "dr ", D(2024, 3, 9)),
        ("W1", 4, "COOP", D(2024, 3, 9)),  # same day as the row before
        ("W1", 3, "DR", D(2024, 3, 9)),
        ("W2", 5, None, D(2024, 1, 31)),
        ("W2", 6, "LOC", D(2024, 5, 1)),
        ("W2", 7, "LOC", D(2024, 5, 2)),
        ("W3", 8, "LOC", None),
    ]
    return spark.createDataFrame(rows, REGISTRY)


def test_inventory_repeats_counts_in_silent_months(registry):
    got = {(r.month_end, r.status): r.wells for r in well_timeline.monthly_inventory(registry).collect()}
    assert got == {
        (D(2024, 1, 31), "LOC"): 1, (D(2024, 1, 31), None): 1,
        (D(2024, 2, 29), "LOC"): 1, (D(2024, 2, 29), None): 1,
        (D(2024, 3, 31), "COOP"): 1, (D(2024, 3, 31), None): 1,
        (D(2024, 4, 30), "COOP"): 1, (D(2024, 4, 30), None): 1,
        (D(2024, 5, 31), "COOP"): 1, (D(2024, 5, 31), "LOC"): 1,
    }
    assert well_timeline.monthly_inventory(registry.limit(0)).count() == 0


def test_outcomes_of_approved_wells(spark, registry):
    blocks = spark.createDataFrame([("r1", "W1"), ("r2", "W1"), ("r3", "W9"), ("r1", None)], "doc_id string, uwi string")
    dates = [("r1", "Monday March 11, 2024 9:00 AM"), ("r2", "Monday March 4, 2024 9:00 AM"), ("r3", None)]
    metadata = spark.createDataFrame(dates, "doc_id string, report_date_raw string")
    got = sorted(map(tuple, well_timeline.approval_outcomes(blocks, metadata, registry).collect()))
    assert got == [("W1", D(2024, 3, 4), D(2024, 3, 9), D(2024, 3, 9), None, 5), ("W9", None, None, None, None, None)]


def test_alias_proposals_match_whole_words(spark):
    spills = [
        ("Tams", "1"), (" tams ", "1"), ("TAMS", "2"), ("Tams", None), ("Halv  Oil", "3"), ("known short", "4"),
        ("Full Name Ltd.", "5"), ("Lone", "6"), (None, "7"), (" ", "8"), ("Élan", "9"), ("Elan", "9"),
    ]
    names = [("TAMSETT ENERGY LTD.",), ("Tams Energy Inc.",), ("tams  energy inc.",), ("HALV OIL CORP",), (None,), ("Full Name Ltd.",), ("ÉLAN GAS",)]
    aliases = [("Known Short", "Known Long Ltd."), ("HO", "Halv Oil Holdings")]
    got = company_aliases.suggest_aliases(
        spark.createDataFrame(spills, "company string, spill_no string"),
        spark.createDataFrame(names, "company string"),
        spark.createDataFrame(aliases, "alias string, legal_name string"),
    )
    assert {r.company: (r.candidates, r.suggestion, r.spills) for r in got.collect()} == {
        "TAMS": (["TAMS ENERGY INC."], "TAMS ENERGY INC.", 2),
        "HALV OIL": (["HALV OIL CORP", "HALV OIL HOLDINGS"], None, 1),
        "LONE": ([], None, 1),
        "ÉLAN": (["ÉLAN GAS"], "ÉLAN GAS", 1),
        "ELAN": ([], None, 1),
    }


def test_register_does_not_depend_on_the_order_of_reports(spark):
    columns = ["doc_id", "spill_no", *spill_register.FIELDS]
    kinds = {"page_no": "int", **dict.fromkeys(spill_register.MEASURES, "double")}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)

    def row(doc_id, spill_no, page, company, oil):
        values = {"page_no": page, "origin": "cells", "spill_date": "7-MAR-23", "company": company, "oil_vol": oil}
        return tuple({"doc_id": doc_id, "spill_no": spill_no, **values}.get(c, 0.0 if c in kinds else "x") for c in columns)

    reports = [
        [row("SPR-00-2023-H1", "2023-01", 1, "A", 1.0), row("SPR-00-2023-H1", "N/A", 1, "A", 9.0)],
        [row("SPR-00-2023-H2", "2023-01", 2, "B", 2.0), row("SPR-00-2023-H2", "2023-01", 1, "C", 3.0)],
        [row("SPR-01-2023-H1", "2023-01", 1, "D", 4.0)],
    ]
    results = []
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        path = new_work_dir(spark, "register")
        for i in order:
            spill_register.load_register(spark, spark.createDataFrame(reports[i], schema), path)
        results.append(sorted(map(tuple, spill_register.read_register(spark, path).collect())))
        assert spark.read.parquet(path).count() == 3
    assert results[0] == results[1]
    assert [(r[0], r[2], r[3], r[4], r[-1]) for r in results[0]] == [
        ("SPR-00", "SPR-00-2023-H2", D(2023, 3, 7), "C", 2), ("SPR-01", "SPR-01-2023-H1", D(2023, 3, 7), "D", 1),
    ]
