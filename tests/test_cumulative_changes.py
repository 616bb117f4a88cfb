"""Spills whose figures change between reports, against a plain-Python count."""

from rockledger.operators import spill_analytics
from rockledger.operators.spill_extract import MEASURES


def test_cumulative_report_changes_matches_definition(spark):
    # Made-up extracted spill rows: a spill repeated unchanged in two reports,
    # one whose volume changes, one listed twice in one report only, one with
    # a NULL company in one copy, and a spill number listed by many reports.
    zeros = [0.0] * 6

    def row(spill, doc, company="ACME", loc="01-02-03-04", measures=zeros):
        return (spill, doc, company, loc, *measures)

    rows = [
        row("2023-01", "SPR-H1"), row("2023-01", "SPR-H2"),
        row("2023-02", "SPR-H1"), row("2023-02", "SPR-H2", measures=[1.5] + zeros[1:]),
        row("2023-03", "SPR-H1"), row("2023-03", "SPR-H1", company="OTHER"),
        row("2023-04", "SPR-H1"), row("2023-04", "SPR-H2", company=None),
    ]
    rows += [row("2023-05", f"SPR-{i:03d}", measures=[float(i % 3)] + zeros[1:]) for i in range(60)]
    schema = "spill_no string, doc_id string, company string, location_lsd string, " + ", ".join(
        f"{m} double" for m in MEASURES
    )
    records = spark.createDataFrame(rows, schema)

    expected = {}
    for spill in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == spill]
        docs = sorted({r[1] for r in mine})
        versions = {r[2:] for r in mine}
        if len(docs) >= 2 and len(versions) >= 2:
            expected[spill] = (len(versions), docs)
    got = {r["spill_no"]: (r["versions"], list(r["docs"]))
           for r in spill_analytics.cumulative_report_changes(records).collect()}
    assert got == expected
    assert set(got) == {"2023-02", "2023-04", "2023-05"}
