"""Status history when one well holds most of the registry: the answer must
not depend on how the well's filings are split over partitions."""

import datetime as dt
import random

import pytest

from rockledger.operators import registry


def _plain_history(rows):
    """Status changes per well, straight from the definition."""
    by_well = {}
    for uwi, row_id, status, day in rows:
        if day is None:
            continue
        key = uwi.strip().upper()
        by_well.setdefault(key, []).append((day, row_id, None if status is None else status.strip().upper()))
    out = set()
    for key, items in by_well.items():
        items.sort()
        prev_row = None
        prev_change = None
        for day, row_id, status in items:
            if prev_row is None or status != prev_row[2]:
                out.add((
                    key, row_id, status, day,
                    None if prev_change is None else prev_change[2],
                    None if prev_change is None else (day - prev_change[0]).days,
                ))
                prev_change = (day, row_id, status)
            prev_row = (day, row_id, status)
    return out


def _made_up_registry():
    # Made-up filings: one hot well with most rows (status runs, NULL
    # statuses, several rows on one date, odd spacing and case), a few small
    # wells, and rows without a date.
    rnd = random.Random(7)
    statuses = ["COOP", "coop ", "ABD P", None, "ST", "SUSP"]
    rows = []
    row_id = 0
    start = dt.date(2019, 1, 1)
    for i in range(3000):
        row_id += 1
        status = statuses[rnd.randrange(len(statuses))] if rnd.random() < 0.3 else "COOP"
        day = start + dt.timedelta(days=rnd.randrange(0, 900))
        rows.append((" 100.01-01-001-01W1.00" if i % 2 else "100.01-01-001-01w1.00", row_id, status, day))
    for w in range(40):
        for _ in range(rnd.randrange(1, 6)):
            row_id += 1
            rows.append((f"10{w % 10}.0{w % 9 + 1}-11-002-03W1.00", row_id,
                         statuses[rnd.randrange(len(statuses))], start + dt.timedelta(days=rnd.randrange(0, 60))))
    rows.append(("100.05-05-005-05W1.00", row_id + 1, "COOP", None))
    return rows


@pytest.mark.parametrize("partitions", [1, 4, 29])
def test_status_history_matches_definition_on_a_hot_well(spark, partitions):
    rows = _made_up_registry()
    df = spark.createDataFrame(rows, "uwi string, row_id long, status string, status_date date").repartition(6)
    got = {tuple(r) for r in registry.status_history(df, partitions=partitions).collect()}
    assert got == _plain_history(rows)
