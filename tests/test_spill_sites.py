"""Producing wells and wells at spill sites against a day-by-day count, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest

from rockledger.operators import spill_sites

START = dt.date(2023, 11, 20)
REGISTRY = "uwi string, row_id long, status string, status_date date, company string, location string"
SPILLS = "record_hash string, spill_no string, spill_date date, company string, location_lsd string"
ALIASES = {"Tams": "Tams Energy", "Halv": "HALV OIL"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def day():
        return START + dt.timedelta(rng.randrange(500)) if rng.random() < 0.9 else None

    registry = [
        (
            rng.choice(["w1", " W1", "W2", "w3 ", "W4"]), i, rng.choice(["COOP", "coop ", "PROD GAS", "DR", None]), day(),
            rng.choice(["tams  energy", "TAMS ENERGY", "Halv Oil", "Lone", " ", None]),
            rng.choice(["04-17-02-29", "04C-17-02-29", "04c-17 -02-29", "05-17-02-29", "N/A", "", None]),
        )
        for i in range(60)
    ]
    spills = [
        (
            f"h{i}", rng.choice(["s1", "s2", "s3", None]), day(), rng.choice(["Tams", "tams", "Halv", "lone", "", None]),
            rng.choice(["04-17-02-29", "04A-17-02-29", "05-17-02-29", "04E-17-02-29", "n/a", "", None]),
        )
        for i in range(160)
    ]
    spills.append(("late", "s9", START + dt.timedelta(900), "Lone", "04-17-02-29"))
    return registry, spills


def wells_on(registry, day):
    """The latest row of every well on a day."""
    latest = {}
    for row in sorted((r for r in registry if r[3] and r[3] <= day), key=lambda r: (r[3], r[1])):
        latest[row[0].strip().upper()] = row
    return latest


def site(text):
    text = "".join((text or "").split()).upper()
    text = text[:2] + text[3:] if text[2:3] in tuple("ABCD") and text[:2].isdigit() else text
    return text if text not in ("", "N/A") else None


def name(text):
    return " ".join((text or "").split()).upper()


def test_wells_at_spill_sites(spark, rows):
    registry, spills = rows
    expected = Counter()
    for record, spill_no, day, company, place in spills:
        standing = wells_on(registry, day) if day and site(place) else {}
        at_site = [(well, r[4], r[2]) for well, r in standing.items() if site(r[5]) == site(place)]
        for well, operator, status in at_site or [(None, None, None)]:
            expected[(record, well, spill_no, day, company, operator, status)] += 1
    got = spill_sites.trace_spills(spark.createDataFrame(spills, SPILLS), spark.createDataFrame(registry, REGISTRY))
    assert Counter(map(tuple, got.collect())) == expected
    assert sum(key[1] is not None for key in expected) > 20


def test_spills_and_producing_days_by_year(spark, rows):
    registry, spills = rows
    last = max(r[3] for r in registry if r[3])
    days, numbers = Counter(), {}
    for offset in range((last - START).days + 1):
        day = START + dt.timedelta(offset)
        for r in wells_on(registry, day).values():
            if (r[2] or "").strip().upper() in ("COOP", "PROD GAS") and name(r[4]):
                days[(name(r[4]), day.year)] += 1
    for _, spill_no, day, company, _ in spills:
        company = name(ALIASES.get(company, company))
        if day and day <= last and company and spill_no:
            numbers.setdefault((company, day.year), set()).add(spill_no)
    expected = {}
    for key in days.keys() | numbers.keys():
        count, length = len(numbers.get(key, ())), 366 if key[1] == 2024 else 365
        expected[key] = (days[key], count, pytest.approx(count / (days[key] / length)) if days[key] else None)
    registry, spills = spark.createDataFrame(registry, REGISTRY), spark.createDataFrame(spills, SPILLS)
    aliases = spark.createDataFrame(list(ALIASES.items()), "alias string, legal_name string")
    got = spill_sites.spills_per_producing_well(registry, spills, aliases).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)
    assert spill_sites.spills_per_producing_well(registry.limit(0), spills, aliases).count() == 0
