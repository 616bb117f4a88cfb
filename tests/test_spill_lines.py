import datetime as dt
import json

from pyspark.sql import functions as F

from rockledger.operators.silver import validate_spills
from rockledger.operators.spill_extract import spills_from_lines, word_lines
from rockledger.sources.ingest import canonical_records

LINES = [
    "2021-08-V 13-APR-21 Corex FLOWLINE CORROSION 04-22-11-26 1.00 4.00 .00 5.00 500.00 500.00",
    "2021-09-V 20-APR-21 Tundra WELL HEAD PACKING LEAK 04-01-28-29 .70 .30 .00 .95 80.00 .00",
    "2021-18 17-AUG-21 10101906 MB FLOWLINE MECHANICAL FAILURE 14-27-12-27 .10 19.90 .00 .00 1500.00 1500.00",
    "2021-27 06-OCT-21 Corex FLOWLINE RUPTURE 10-12-10-26 .00 20.00 .00 75.00 450.00 450.00",
    "2022-06 10-FEB-22 Corex Historical Spill 13-33-09-28 .00 .00 .00 .00 .00 .00",
    "2023-05 08-MAR-23 Corex FLOWLINE RUPTURE 06-06-25-11 .00 3.00 .00 .00 324.00 3254.00",
    "2023-19 30-JUL-23 Corex WELL PACKING LEAK 01-08-26- .50 .00 .00 .50 23.00 .00",
    "2025-02 20-FEB-25 CNRL WELL MECHANICAL ERROR 04C-17-02-29 .00 3.37 .00 2.00 386.70 .00",
    "Total 7",
]


def words_for(spark, lines):
    rows = []
    for i, line in enumerate(lines):
        top = 171.0 + 12 * i
        # Jitter inside one 3-point band and reversed input order: the line is
        # rebuilt from x0, not from the order of the rows.
        for j, tok in reversed(list(enumerate(line.split()))):
            rows.append(("SPR-T", 1, tok, 20.0 + 30 * j, top + (0.4 if j % 2 else 0.0)))
    rows.append(("SPR-T", 1, "Header", 20.0, 60.0))
    return spark.createDataFrame(rows, "doc_id string, page_no int, text string, x0 double, top double")


def test_lines_and_records(spark):
    lines = word_lines(words_for(spark, LINES))
    assert lines.count() == len(LINES)
    recs = {r["spill_no"]: r for r in spills_from_lines(lines).collect()}
    assert set(recs) == {"2021-08-V", "2021-09-V", "2021-18", "2021-27", "2022-06", "2023-05", "2023-19"}
    r = recs["2021-09-V"]
    assert (r["company"], r["source"], r["cause"], r["location_lsd"]) == ("Tundra", "WELL", "HEAD", "04-01-28-29")
    assert (r["oil_vol"], r["sw_vol"], r["recovered_vol"], r["total_area"]) == (0.7, 0.3, 0.95, 80.0)
    r = recs["2021-18"]
    assert (r["company"], r["source"], r["cause"]) == ("10101906", "MB", "FLOWLINE")
    r = recs["2023-19"]
    assert r["location_lsd"] == "N/A"
    assert [r[k] for k in ("oil_vol", "sw_vol", "other_vol", "recovered_vol", "total_area", "off_lease_area")] == [
        10826.0, 0.5, 0.0, 0.0, 0.5, 23.0]


def test_rules_on_extracted_lines(spark):
    lines = word_lines(words_for(spark, LINES))
    recs = spills_from_lines(lines).collect()
    payloads = [(json.dumps({k: r[k] for k in r.asDict() if k not in ("doc_id", "page_no", "band")}),) for r in recs]
    elements = spark.createDataFrame(payloads, "element string").withColumn("file_name", F.lit("f")).withColumn("pos", F.lit(0))
    raw = canonical_records(elements).withColumn("source_file", F.col("file_name"))
    out = {
        r["r_spill_no"]: r
        for r in validate_spills(raw, dt.date(2026, 4, 9)).collect()
    }

    def ids(no, sev=None):
        return sorted(v["rule_id"] for v in out[no]["violations"] if sev is None or v["severity"] == sev)

    assert ids("2021-08-V") == []
    assert ids("2021-09-V") == []
    assert ids("2021-18") == ["SPL-010", "SPL-011"] and out["2021-18"]["validation_passed"]
    assert ids("2021-27", "ERROR") == ["SPL-006"] and not out["2021-27"]["validation_passed"]
    assert ids("2022-06") == ["SPL-005", "SPL-008", "SPL-010", "SPL-011"] and out["2022-06"]["validation_passed"]
    assert ids("2023-05", "ERROR") == ["SPL-009"]
    assert ids("2023-19") == ["SPL-009", "SPL-011", "SPL-012"]
