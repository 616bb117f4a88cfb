"""Each rule with a passing, a failing, a boundary and a missing-value row."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rockledger.operators.compliance import compliance_spills
from rockledger.operators.silver import validate_spills
from rockledger.operators.validation import validate
from rockledger.sources.ingest import canonical_records

AS_OF = dt.date(2026, 4, 9)
GOOD_SPILL = {
    "spill_no": "2021-08-V", "spill_date": "13-APR-21", "company": "Corex", "source": "FLOWLINE",
    "cause": "CORROSION", "location_lsd": "04-22-11-26", "oil_vol": 1.0, "sw_vol": 4.0, "other_vol": 0.0,
    "recovered_vol": 5.0, "total_area": 500.0, "off_lease_area": 500.0,
}

SPILL_CASES = [
    # (change, rule expected to fail or None)
    ({}, None),
    ({"spill_no": "2021-8"}, "SPL-001"),
    ({"spill_no": " 2021-08 "}, None),
    ({"spill_no": None}, "SPL-001"),
    ({"company": "  "}, "SPL-002"),
    ({"company": None}, "SPL-002"),
    ({"spill_date": "09-APR-26"}, None),
    ({"spill_date": "10-APR-26"}, "SPL-003"),
    ({"spill_date": "31-FEB-21"}, "SPL-003"),
    ({"spill_date": "2021-04-13"}, None),
    ({"spill_date": "13-April-21"}, None),
    ({"oil_vol": -0.01, "recovered_vol": 3.0}, "SPL-004"),
    # A non-number fails every rule that reads the value.
    ({"oil_vol": "trace"}, ["SPL-004", "SPL-005", "SPL-006"]),
    ({"oil_vol": None, "recovered_vol": 4.0}, None),
    ({"oil_vol": 0.0, "sw_vol": 0.0, "recovered_vol": 0.0}, "SPL-005"),
    ({"recovered_vol": 5.01}, "SPL-006"),
    ({"oil_vol": 0.7, "sw_vol": 0.1, "recovered_vol": 0.8}, None),
    ({"recovered_vol": -1}, "SPL-007"),
    ({"total_area": 0, "off_lease_area": 0}, "SPL-008"),
    ({"total_area": None, "off_lease_area": 0}, None),
    ({"off_lease_area": 500.01}, "SPL-009"),
    ({"source": "HISTORICAL"}, "SPL-010"),
    ({"source": " well "}, None),
    ({"source": None}, None),
    ({"cause": "FROST"}, "SPL-011"),
    ({"location_lsd": "N/A"}, "SPL-012"),
    ({"location_lsd": ""}, None),
    ({"location_lsd": "04C-17-02-29"}, "SPL-012"),
]


def test_spill_rules(spark):
    recs = []
    for i, (change, _) in enumerate(SPILL_CASES):
        rec = {**GOOD_SPILL, **change, "case": i}
        recs.append((json.dumps(rec), "f", i))
    el = spark.createDataFrame(recs, "element string, file_name string, pos int")
    raw = canonical_records(el).withColumn("source_file", F.col("file_name"))
    out = validate_spills(raw, AS_OF).select(
        F.get_json_object("payload", "$.case").cast("int").alias("case"), "violations"
    ).collect()
    got = {r["case"]: sorted(v["rule_id"] for v in r["violations"]) for r in out}
    for i, (change, rule) in enumerate(SPILL_CASES):
        want = rule if isinstance(rule, list) else ([rule] if rule else [])
        assert got[i] == want, (change, got[i])


GOOD_WELL = {
    "uwi": "102.13-33-009-29W1.00", "well_class": "HZNTL", "licensee": "TUNDRA OIL & GAS LIMITED",
    "total_depth_m": 2194.0, "ground_elevation_m": 521.45, "issued_date": dt.date(2026, 3, 17),
    "formation": "Mississippian",
}
WELL_CASES = [
    ({}, []),
    ({"uwi": "102.13-33-009-29W1.0"}, ["UWI-001", "UWI-006"]),
    ({"uwi": "202.13-33-009-29W1.00"}, ["UWI-002", "UWI-006"]),
    ({"uwi": "1E2.13-33-009-29W1.00"}, ["UWI-003", "UWI-006"]),
    ({"uwi": "101.13-33-009-29W1.00"}, ["UWI-004"]),
    ({"uwi": "102.13-33-009-2XW1.00"}, ["UWI-005", "UWI-006"]),
    ({"uwi": None}, ["UWI-001", "UWI-002", "UWI-003", "UWI-004", "UWI-005", "UWI-006"]),
    ({"well_class": "hzntl"}, []),
    ({"well_class": "HORIZ"}, ["WCL-001"]),
    ({"well_class": None}, ["WCL-001", "WCL-002"]),
    ({"licensee": "AB"}, ["LIC-002"]),
    ({"licensee": None}, ["LIC-001"]),
    ({"total_depth_m": 0.0}, ["TD-001", "TD-002"]),
    ({"total_depth_m": 100.0}, []),
    ({"total_depth_m": 5000.01}, ["TD-002"]),
    ({"total_depth_m": None}, ["TD-001"]),
    ({"ground_elevation_m": 199.99}, ["ELV-002"]),
    ({"ground_elevation_m": None}, ["ELV-001"]),
    ({"issued_date": dt.date(2026, 4, 10)}, ["DAT-001"]),
    ({"issued_date": dt.date(1998, 3, 17)}, ["DAT-002"]),
    ({"issued_date": None}, ["DAT-001"]),
    ({"formation": None}, ["FRM-001"]),
]


@pytest.mark.parametrize("column,value,check", [
    ("oil_vol_bbl", None, "check_volumes_nonnegative"),
    ("recovered_vol_bbl", None, "check_recovery_not_exceeding"),
    ("company", None, "check_company"),
])
def test_compliance_null_gives_failing_label(spark, column, value, check):
    schema = ("record_hash string, spill_no string, company string, spill_date date, source string, cause string, "
              "location_lsd string, oil_vol_bbl decimal(10,2), sw_vol_bbl decimal(10,2), other_vol_bbl decimal(10,2), "
              "recovered_vol_bbl decimal(10,2), total_area_m2 decimal(10,2), off_lease_area_m2 decimal(10,2)")
    from decimal import Decimal
    row = {"record_hash": "h", "spill_no": "2021-01", "company": "Corex", "spill_date": None, "source": "WELL",
           "cause": "LEAK", "location_lsd": "01-01-01-01", "oil_vol_bbl": Decimal("1.00"), "sw_vol_bbl": Decimal("0"),
           "other_vol_bbl": Decimal("0"), "recovered_vol_bbl": Decimal("0.50"), "total_area_m2": Decimal("10"),
           "off_lease_area_m2": Decimal("0")}
    row[column] = value
    out = compliance_spills(spark.createDataFrame([row], schema)).collect()[0]
    assert out[check] == "FAIL"
