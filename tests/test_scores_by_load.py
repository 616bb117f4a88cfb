"""Score history of a table against the scores of each state of it, on rows made up for the test."""

import random

from rockledger.operators import quality

ROWS = "source_file string, spill_no string, company string, spill_date string, source string, cause string, validation_passed boolean"


def test_each_load_has_the_scores_of_the_table_at_that_time(spark):
    rng = random.Random(8)
    files = [f"f{i}" for i in (1, 10, 11, 2, 3, 4, 5, 6)] + ["É", "é"]
    filled = [f for f in files if f not in ("f1", "f3", "é")]
    rows = [
        (rng.choice(filled), rng.choice([None, *(f"s{k}" for k in range(40))]), *(rng.choice(["x", None]) for _ in range(4)), rng.random() < 0.7)
        for _ in range(60)
    ]
    table = spark.createDataFrame(rows, ROWS)
    loads = spark.createDataFrame([(f,) for f in files], "file_name string")
    got = {r[0]: tuple(r)[1:] for r in quality.spill_scores_by_file(loads, table).collect()}
    assert len(got) == len(files) and got["f1"] == (0, None, None, None, None)
    for last in files:
        held = [r for r in rows if r[0] <= last]
        score = quality.dq_scores_spills(spark.createDataFrame(held, ROWS)).first()
        assert got[last] == (len(held), score.completeness_pct, score.uniqueness_pct, score.validity_pct, score.overall_score)
    assert tuple(quality.dq_scores_spills(table.limit(0)).first())[1:] == (None, None, None, 100, None)
