import datetime as dt
from itertools import product

from rockledger.operators.well_blocks import parse_well_blocks

LEFT = "12516 Tundra Daly Sinclair HZNTL 17-MAR-26 DEV TUNDRA OIL & GAS LIMITED 16A-33-09-29 228.54m S of N / 60m W of E of Sec. 33 102.13-33-009-29W1.00 "


def parse(spark, blocks):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "i int, raw_block string")
    return {r["i"]: r.asDict() for r in parse_well_blocks(df).collect()}


def test_sample_block(spark):
    r = parse(spark, [LEFT + "2194.0 Mississippian 521.45 Ensign Drilling Inc. 12"])[0]
    assert r["licence_id"] == "12516"
    assert r["well_name"] == "Tundra Daly Sinclair"
    assert r["well_class"] == "HZNTL"
    assert r["issued_date"] == dt.date(2026, 3, 17)
    assert r["well_type_code"] == "DEV"
    assert r["licensee"] == "TUNDRA OIL & GAS LIMITED"
    assert r["surface_location"] == "16A-33-09-29"
    assert r["coordinates"] == "228.54m S of N / 60m W of E of Sec. 33"
    assert r["uwi"] == "102.13-33-009-29W1.00"
    assert r["total_depth_m"] == 2194.0
    assert r["formation"] == "Mississippian"
    assert r["ground_elevation_m"] == 521.45
    assert r["drilling_rig"] == "Ensign Drilling Inc."
    assert r["rig_no"] == 12
    assert r["parse_status"] == "SUCCESS"
    assert r["parse_notes"] == ""


def test_right_side_edge_cases(spark):
    tails = [
        "2603.9 Mississippian 468.88 To Be Determined 0",
        "2302.1 Mississippian 482.73 Ensign - Trinidad Drilling 9 Inc.",
        "2376.9 Mississippian 519.15 Big Sky Drilling/Ensign 12 Canadian",
        "520.09 Ensign Drilling Inc. 12",
    ]
    got = parse(spark, [LEFT + t for t in tails])
    assert (got[0]["total_depth_m"], got[0]["ground_elevation_m"], got[0]["drilling_rig"], got[0]["rig_no"]) == (
        2603.9, 468.88, "To Be Determined", 0)
    assert (got[1]["drilling_rig"], got[1]["rig_no"]) == ("Ensign - Trinidad Drilling 9 Inc.", None)
    assert (got[2]["drilling_rig"], got[2]["rig_no"]) == ("Big Sky Drilling/Ensign 12 Canadian", None)
    assert got[3]["total_depth_m"] is None and got[3]["ground_elevation_m"] is None
    assert got[3]["formation"] is None
    assert (got[3]["drilling_rig"], got[3]["rig_no"]) == ("520.09 Ensign Drilling Inc.", 12)


def test_class_type_and_formation(spark):
    block = ("12517 Tundra Pierson SWD 03-FEB-26 DPW TUNDRA OIL & GAS LIMITED 04-10-02-29 "
             "60m N of S / 60m E of W of Sec. 10 102.04-10-002-29W1.00 1844.9 Silurian 529.33 Ensign Drilling Inc. 12")
    r = parse(spark, [block])[0]
    assert (r["well_class"], r["well_type_code"], r["formation"]) == ("SWD", "DPW", "Silurian")
    assert r["total_depth_m"] == 1844.9


def test_failures_and_notes(spark):
    got = parse(spark, [
        "",
        None,
        "12345 no identifier here",
        "102.13-33-009-29W1.00 2194.0 Mississippian 521.45 Rig 3",
        LEFT.replace("17-MAR-26", "31-FEB-26") + "2l94.0 devonian 521.45 Rig 3",
        LEFT.replace("TUNDRA OIL & GAS LIMITED ", "") + "2194.0 Devonian 521.45 Rig 3",
        LEFT.replace("HZNTL", "hzntl") + "2194.0 Devonian 521.45 Rig 3",
    ])
    assert (got[0]["parse_status"], got[0]["parse_notes"]) == ("FAILED", "block has no text")
    assert (got[1]["parse_status"], got[1]["parse_notes"]) == ("FAILED", "block has no text")
    assert (got[2]["parse_status"], got[2]["parse_notes"]) == ("FAILED", "block names no well")
    assert got[2]["uwi"] is None and got[2]["licence_id"] is None
    r = got[3]
    assert (r["parse_status"], r["parse_notes"]) == ("FAILED", "block starts with its UWI")
    assert (r["uwi"], r["formation"], r["rig_no"]) == ("102.13-33-009-29W1.00", "Mississippian", 3)
    r = got[4]
    assert r["parse_status"] == "PARTIAL"
    assert r["parse_notes"] == "depth is no number: 2l94.0; no such date: 31-FEB-26"
    assert r["formation"] == "Devonian" and r["issued_date"] is None
    r = got[5]
    assert (r["parse_status"], r["parse_notes"], r["licensee"]) == ("PARTIAL", "", None)
    r = got[6]
    assert r["well_class"] is None and r["well_name"] is None


def test_two_digit_year_century(spark):
    r = parse(spark, [LEFT.replace("17-MAR-26", "17-MAR-98") + "2194.0 Devonian 521.45 Rig 3"])[0]
    assert r["issued_date"] == dt.date(1998, 3, 17)


def test_blocks_made_of_known_fields_give_them_back(spark):
    # All wells and companies are made up for the test.
    ends = [("Mississippian", "Rig North", 7), ("Silurian", "To Be Determined", 0), ("Devonian", "Oak - Elm Drilling", 31), ("Triassic", "Oak/Elm", 2)]
    wells = [
        {
            "licence_id": str(20000 + i), "well_name": name, "well_class": kind, "issued_date": day, "well_type_code": "DEV",
            "licensee": company, "surface_location": "04-10-02-29", "coordinates": "60m N of S", "uwi": "102.04-10-002-29W1.00",
            "total_depth_m": 900.5 + i, "formation": formation, "ground_elevation_m": 450.25, "drilling_rig": rig, "rig_no": rig_no,
        }
        for i, (name, kind, day, company, (formation, rig, rig_no)) in enumerate(
            product(["Alder", "Alder Creek Unit 4"], ["SWD", "HZNTL"], [dt.date(2024, 2, 29), dt.date(2019, 12, 1)], ["Fir Oil", "BIRCH & SONS LTD."], ends)
        )
    ]
    blocks = [" ".join(v.strftime("%d-%b-%y").upper() if isinstance(v, dt.date) else str(v) for v in w.values()) for w in wells]
    got = parse(spark, blocks)
    for i, well in enumerate(wells):
        assert {k: got[i][k] for k in well} == well
        assert got[i]["parse_status"] == "SUCCESS"
