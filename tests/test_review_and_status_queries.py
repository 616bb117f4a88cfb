"""Quarantine review status and current wells by status category, checked
against plain-Python versions built from the same inputs."""

import json
import os

import pandas as pd

from rockledger.functions.codes import REVIEW_STATES, WELL_STATUSES
from rockledger.plans import queries as q
from rockledger.plans.warehouse import Warehouse


def _current_reviews(decisions: pd.DataFrame) -> dict:
    out = {}
    for key, g in decisions[decisions["dataset"] == "spills"].groupby("record_key"):
        last = g.sort_values(["decided_at", "decision_id"]).iloc[-1]
        status = last["status"].strip().upper()
        notes = last["notes"] if isinstance(last["notes"], str) else None
        out[key] = (status if status in REVIEW_STATES else "INVALID", notes, len(g))
    return out


def test_quarantine_review_status_matches_decision_history(spark, sf_mid):
    decisions = pd.read_parquet(os.path.join(sf_mid, "review_decisions.parquet"))
    current = _current_reviews(decisions)
    quarantined = q.quarantine_failed_spills(spark, sf_mid).select("record_hash", "raw_payload").collect()
    expected = []
    for r in quarantined:
        spill_no = json.loads(r["raw_payload"]).get("spill_no")
        spill_no = None if spill_no is None else str(spill_no)
        status, notes, n = current.get(spill_no, ("OPEN", None, 0))
        expected.append((r["record_hash"], spill_no, status, notes, n))
    got = [
        tuple(r)
        for r in q.quarantine_review_status(spark, sf_mid)
        .select("record_hash", "spill_no", "resolution_status", "resolution_notes", "review_decisions")
        .collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert len(got) > 0


def test_review_join_keeps_every_quarantine_row(spark):
    import datetime as dt

    from rockledger.operators import validation

    # Made-up quarantine rows and reviewer decisions: a key shared by two
    # quarantine rows, two decisions in the same minute, a lower-case and an
    # unknown status, a NULL key and a key nobody reviewed.
    t = dt.datetime(2025, 3, 1, 10, 0)
    quarantined = spark.createDataFrame(
        [("h1", "2024-01"), ("h2", "2024-01"), ("h3", "2024-02"), ("h4", "2024-03"), ("h5", None), ("h6", "2024-04")],
        "record_hash string, spill_no string",
    )
    decisions = spark.createDataFrame(
        [
            (1, "spills", "2024-01", "OPEN", None, t),
            (2, "spills", "2024-01", "fixed ", "re-measured", t),
            (3, "spills", "2024-02", "CLOSED", None, t),
            (4, "wells", "2024-03", "ACCEPTED", None, t),
            (5, "spills", "2024-04", "REVIEWED", "checked", t - dt.timedelta(days=1)),
            (6, "spills", "2024-04", "ACCEPTED", None, t),
        ],
        "decision_id long, dataset string, record_key string, status string, notes string, decided_at timestamp",
    )
    out = validation.apply_reviews(quarantined, "spill_no", "spills", validation.resolve_reviews(decisions))
    got = {r["record_hash"]: (r["resolution_status"], r["resolution_notes"], r["review_decisions"]) for r in out.collect()}
    assert got == {
        "h1": ("FIXED", "re-measured", 2),
        "h2": ("FIXED", "re-measured", 2),
        "h3": ("INVALID", None, 1),
        "h4": ("OPEN", None, 0),
        "h5": ("OPEN", None, 0),
        "h6": ("ACCEPTED", None, 2),
    }


def test_current_status_by_category_matches_well_dimension(spark, sf_mid):
    category = {code: cat for code, _, cat in WELL_STATUSES}
    wells = Warehouse(spark, sf_mid, materialize=False).dim_well.select("company", "status").collect()
    expected = {}
    for company, status in wells:
        if company is None or company == "":
            continue
        k = (company, category.get(status, "UNKNOWN"))
        expected[k] = expected.get(k, 0) + 1
    got = {(r["company"], r["status_category"]): r["wells"]
           for r in q.registry_current_status_by_category(spark, sf_mid).collect()}
    assert got == expected
    assert any(cat == "UNKNOWN" for _, cat in got)
