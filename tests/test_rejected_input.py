"""Every input file shows up in the records or in the rejects. All bodies are made up for the test."""

import json

from rockledger.plans import queries
from rockledger.plans.warehouse import reporting_context
from rockledger.sources import ingest


def _load(spark, load, bodies):
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    raw, rejects, _ = load(files, reporting_context())
    return {r.payload: r.source_file for r in raw.collect()}, {(r.file_name, r.pos) for r in rejects.collect()}


def test_spill_files(spark):
    got, rejects = _load(spark, ingest.ingest_spill_files, {
        "a": '[{"spill_no": "1", "more": {"z": 1, "a": [true, {"y": "é", "b": null}]}}]',
        "b": '[{"more": {"a": [true, {"b": null, "y": "\\u00e9"}], "z": 1}, "spill_no": "1"}]',
        "cut": '[{"spill_no": "2"}, {"spill',
        "trailing": '[{"spill_no": "3"}] more',
        "closed twice": '[{"spill_no": "3"}]]',
        "object": '{"records": []}',
        "scalars": '[5, {"spill_no": "4"}, [1], null]',
        "empty": "[]",
        "blank": " ",
        "none": None,
    })
    record = {"spill_no": "1", "more": {"z": 1, "a": [True, {"y": "é", "b": None}]}}
    assert got == {
        json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=False): "a",
        '{"spill_no":"4"}': "scalars",
    }
    whole = {(f, None) for f in ("cut", "trailing", "closed twice", "object", "blank", "none")}
    assert rejects == whole | {("scalars", 0), ("scalars", 2), ("scalars", 3)}


def test_licence_files(spark):
    got, rejects = _load(spark, ingest.ingest_licence_files, {
        "a": ' {"well_licences": [{"licence_id": "1"}, "x"]} ',
        "no array": '{"licences": [{"licence_id": "2"}]}',
        "other kind": '{"well_licences": {"licence_id": "3"}}',
        "trailing": '{"well_licences": []} {}',
        "array": "[]",
    })
    assert got == {'{"licence_id":"1"}': "a"}
    assert rejects == {("a", 1), ("other kind", None), ("trailing", None), ("array", None)}


def test_the_query_writes_the_rejects(spark, sf_mid, tmp_path):
    rows = queries.ingest_spill_files(spark, sf_mid, str(tmp_path / "rejects"))
    bodies = {r.file_name: r.body for r in spark.read.parquet(f"{sf_mid}/spill_files.parquet").collect()}
    rejected = {r.file_name for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejected and rejected < set(bodies)
    assert not rejected & {r.source_file for r in rows.collect()}
