"""Spills of report pages against their JSON extract, on records made up for the test."""

import json

from rockledger.operators.extraction_audit import FIELDS, compare_extracts
from rockledger.operators.spill_extract import MEASURES


def record(spill_no, **changed):
    values = {f: 0.0 if f in MEASURES else "x" for f in FIELDS} | {"spill_no": spill_no}
    return {f: v for f, v in (values | changed).items() if v != "absent"}


def test_agreement_by_report_and_field(spark):
    kinds = ", ".join(f"{f} {'double' if f in MEASURES else 'string'}" for f in FIELDS)
    pages = [
        record("1"), record("2", oil_vol=1.5, cause="N/A"), record("3", company="Tams"), record("4"), record("4"), record("N/A"), record("6"),
        record("7"),
    ]
    extracted = spark.createDataFrame([("SPR-00-2024-H1", *r.values()) for r in pages], f"doc_id string, {kinds}")
    extract = [
        record("1", oil_vol="none"), record("2", oil_vol=1.5004, cause="absent"), record("3", company="tams", source=None), record("4"),
        record("5"), record("6"), record("6"), record("N/A"), record(None), 7,
    ]
    files = [("spills_00_2024_H1.json", json.dumps(extract)), ("spills_00_2024_H2.json", "[]"), ("spills_00_2025_H1.json", "{}"), ("other.json", "[]")]
    files = spark.createDataFrame(files, "file_name string, body string")
    words = spark.createDataFrame([(f"SPR-00-{half}",) for half in ("2024-H1", "2024-H2", "2024-H2", "2025-H1", "2025-H2")], "doc_id string")
    got = {(r.doc_id, r.field): (r.compared, r.agreeing) for r in compare_extracts(extracted, words.limit(1), words, files).collect()}
    expected = {("SPR-00-2024-H1", f): (3, 3) for f in FIELDS} | {("SPR-00-2024-H2", f): (0, 0) for f in FIELDS}
    expected[("SPR-00-2024-H1", "spill_no")] = (4, 3)
    expected[("SPR-00-2024-H1", "company")] = expected[("SPR-00-2024-H1", "source")] = (3, 2)
    assert got == expected
