"""Conversation repair against trying all edits, and on odd tables made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rockledger.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string"


def all_edits(kinds: list[int]) -> tuple[int, str]:
    """The cheapest (cost, letters) over every way to edit a short conversation."""
    best = None
    inserts = ["", "I", "II"]
    for letters in itertools.product("DKR", repeat=len(kinds)):
        for new in itertools.product(inserts, repeat=len(kinds) + 1):
            audit, roles, cost = "", "", 0
            for kind, letter, before in zip(kinds, letters, new, strict=False):
                if kind == repair.MUST_GO and letter != "D":
                    break
                audit += before + letter
                for _ in before:
                    roles += "a" if roles.endswith("u") else "u"
                cost += 5 * len(before) + {"D": 2, "K": 0, "R": 1}[letter] + (5 * (kind // 4) if letter != "D" else 0)
                if letter == "K":
                    roles += "sua?"[kind % 4]
                elif letter == "R":
                    roles += "a" if roles.endswith("u") else "u"
            else:
                for _ in new[-1]:
                    roles += "a" if roles.endswith("u") else "u"
                found = (cost + 5 * len(new[-1]), audit + new[-1])
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or found < best):
                    best = found
    return best


def test_tables_find_the_least_of_the_cheapest_edits():
    tables = repair.BlockTables()
    rng = random.Random(4)
    cases = [[k] for k in range(9)] + [[rng.randrange(9) for _ in range(rng.randrange(2, 5))] for _ in range(60)]
    for kinds in cases:
        cost, edited = tables.repair(np.array(kinds))
        assert (cost, "".join(letters for letters, _ in edited)) == all_edits(kinds), kinds


def test_block_size_does_not_change_the_edits(monkeypatch):
    rng = random.Random(7)
    long = np.array([rng.randrange(9) for _ in range(501)])
    found = repair.BlockTables().repair(long)
    monkeypatch.setattr(repair, "BLOCK", 1)
    assert repair.BlockTables().repair(long) == found


@pytest.fixture(scope="module")
def chats(spark):
    rows = [  # chat turns made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", "Three."),
        (3, 0, "user", "Same."), (3, 1, "assistant", "Yes."), (3, 2, "user", "Same."), (3, 3, "assistant", "No."),
        (4, None, None, None), (4, 7, "user", " \n"),
        (None, 1, "user", "No id."), (None, 2, "assistant", "Nor I"),
        (5, 1, "tool", "A."), (5, 1, "tool", "A."), (5, 2, "assistant", "B."),
    ]
    return spark.createDataFrame(rows, TURNS).withColumn("place", F.lit("mine")).withColumn("fault", F.lit(1)).repartition(3)


def test_repairs_of_known_conversations(chats):
    report, turns = repair.repair_conversations(chats)
    got = {r.conv_id: r for r in report.collect()}
    assert {i: (r.cost, r.audit) for i, r in got.items()} == {
        1: (0, "KKK"), 2: (2, "DKK"), 3: (4, "KDDK"), 4: (4, "DD"), None: (4, "DD"), 5: (3, "RDK"),
    }
    assert got[2].gaps == 3 and got[2].illegal == 1 and got[3].duplicate == 1
    assert got[4].blank == 2 and got[4].gaps == 0 and got[None].truncated == 1 and got[5].duplicate == 1
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: (r.place, r.step)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi!"]
    assert lines[5] == ["user:A.", "assistant:B."]
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(turns).collect()}
    assert digests == {i: hashlib.sha256("\n".join(rows).encode()).hexdigest() for i, rows in lines.items()}


def test_no_conversations(spark):
    report, turns = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert report.count() == 0 and turns.count() == 0
