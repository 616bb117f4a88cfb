"""Quarantined well records against the conditions for a sound approval, in plain Python."""

import datetime as dt
import json
import re

from rockledger.plans import queries
from rockledger.plans.warehouse import DEFAULT_AS_OF, Warehouse

UWI = re.compile(r"1[0A-DS-W][0-9]\.[0-9]{2}-[0-9]{2}-[0-9]{3}-[0-9]{2}W1\.[0-9]{2}")
CLASSES = {"DEV", "DPW", "SWD", "OBS", "INJ", "HZNTL", "PROV", "VERT"}
PERIODS = "Mississippian Devonian Silurian Triassic Cretaceous Jurassic Ordovician Cambrian Precambrian".upper().split()


def positive(token: str) -> bool:
    return re.fullmatch(r"[0-9]*\.?[0-9]+", token) is not None and float(token) > 0


def sound(block: str) -> bool:
    found = UWI.search(block)
    if not found or found[0][1] in "TUV" or found[0][2] == "1":
        return False
    before, after = block[: found.start()].split()[1:], block[found.end() :].split()
    days = [i for i, t in enumerate(before) if re.match(r"[0-9]{1,2}-[A-Z]{3}-[0-9]{2}", t)]
    if not days or days[0] == 0 or before[days[0] - 1] not in CLASSES:
        return False
    try:
        day = dt.datetime.strptime(before[days[0]], "%d-%b-%y").date()
    except ValueError:
        return False
    kind = before[days[0] + 1 : days[0] + 2]
    starts = [i for i, t in enumerate(before) if re.match(r"[0-9]{1,2}[A-D]?-[0-9]{2}-[0-9]{2}-[0-9]{2}", t)]
    if day > DEFAULT_AS_OF or not kind or not starts or starts[0] - before.index(kind[0]) < 2:
        return False
    if after and re.fullmatch("[0-9]+", after[-1]):
        after.pop()
    named = [i for i, t in enumerate(after) if t.upper() in PERIODS]
    return bool(named) and 0 < named[0] < len(after) - 1 and positive(after[named[0] - 1]) and positive(after[named[0] + 1])


def test_failed_wells_are_those_without_a_sound_block(spark, sf_mid):
    got = {r.record_hash for r in queries.quarantine_failed_wells(spark, sf_mid).collect()}
    raw = Warehouse(spark, sf_mid).raw_wells.select("record_hash", "payload").collect()
    want = {r.record_hash for r in raw if not sound(json.loads(r.payload)["raw_block"])}
    assert len(want) > 10 and got == want
