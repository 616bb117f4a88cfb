"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn, or nothing at all. The cheapest edits come from a table
method: costs to the end of the conversation only take a few normalised forms,
so the change that every possible block of turns makes to each of them is computed once,
and a conversation is then read block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.session import checkpoint_root

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Added to a turn that stays although its text is cut off.
CUT_OFF = 5
BLOCK = 4
#: Roles by initial. Faults: none, cut off, blank, duplicate.
INITIALS = "sua"
FAULTS = (None, "truncated", "blank", "duplicate")
#: Two neighbouring roles may be these.
LEGAL = {(0, 1), (1, 2), (2, 1)}
#: States: nothing yet, after a system, a user, an assistant turn. A new or rerolled turn leads on to:
ONWARD = (2, 2, 3, 2)
#: Costs from each state to a proper end once no turns are left.
END = (0, 2 * INSERT, INSERT, 0)
#: Turn kinds for the tables: four initials, sound or cut off, and turns that must go.
KINDS = 9
MUST_GO = 8


def kept_state(state: int, initial: int) -> int | None:
    """The state after a turn that keeps its role; None if the role may not stand there."""
    if initial == 0:
        return 1 if state == 0 else None
    return ONWARD[state] if initial == ONWARD[state] - 1 else None


def edits(kind: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn in a state: (letter, cost, next state), by letter."""
    found = [("D", DELETE, state)]
    if kind != MUST_GO:
        extra = CUT_OFF * (kind // 4)
        stays = kept_state(state, kind % 4)
        if stays is not None:
            found.append(("K", KEEP + extra, stays))
        found.append(("R", REROLE + extra, ONWARD[state]))
    return found


class BlockTables:
    """Costs to the end before every block of turns, from those behind it.

    `vectors` lists all normalised cost vectors (smallest entry 0) that can occur. For vector
    v behind a turn of kind k, `before[v, k]` is the vector in front of it and
    `rise[v, k]` what was subtracted. `block_before` and `block_rise` say the same for blocks of
    BLOCK turns, numbered in base KINDS with the first turn as the lowest digit.
    """

    def __init__(self) -> None:
        self.vectors = [END]
        number = {END: 0}
        steps = []
        for vector in self.vectors:  # grows until no new vector turns up
            for kind in range(KINDS):
                costs = [min(c + vector[to] for _, c, to in edits(kind, state)) for state in range(4)]
                for _ in range(2):
                    costs = [min(c, INSERT + costs[ONWARD[state]]) for state, c in enumerate(costs)]
                low = min(costs)
                found = tuple(c - low for c in costs)
                if found not in number:
                    number[found] = len(number)
                    self.vectors.append(found)
                steps.append((number[found], low))
        self.before, self.rise = np.array(steps).reshape(-1, KINDS, 2).transpose(2, 0, 1)
        blocks = np.arange(KINDS**BLOCK)
        self.block_before = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), axis=1)
        self.block_rise = np.zeros_like(self.block_before)
        for place in reversed(range(BLOCK)):
            kind = blocks // KINDS**place % KINDS
            self.block_rise += self.rise[self.block_before, kind]
            self.block_before = self.before[self.block_before, kind]

    @lru_cache(maxsize=1 << 18)
    def expand(self, behind: int, kinds: tuple[int, ...], state: int) -> tuple[tuple[tuple[str, str], ...], int]:
        """The least of the cheapest edits of a few turns, and the state they lead to.

        `behind` is the cost vector after them. Each turn gets its letters and the turns
        they leave: u or a for a new turn, U or A for a rerolled one, K for the turn as it is.
        """
        vectors = [behind]
        for kind in reversed(kinds):
            vectors.append(int(self.before[vectors[-1], kind]))
        out = []
        for kind, here, after in zip(kinds, vectors[-1:0:-1], vectors[-2::-1], strict=True):
            costs, later, rise = self.vectors[here], self.vectors[after], self.rise[after, kind]
            letters = left = ""
            while True:
                fits = [e for e in edits(kind, state) if e[1] + later[e[2]] == costs[state] + rise]
                if fits and fits[0][0] == "D":
                    break
                if INSERT + costs[ONWARD[state]] != costs[state]:
                    break
                state = ONWARD[state]
                letters, left = letters + "I", left + " sua"[state]
            letter, _, state = fits[0]
            kept = {"D": "", "K": "K", "R": "  UA"[state]}[letter]
            out.append((letters + letter, left + kept))
        return tuple(out), state

    def repair(self, kinds: np.ndarray) -> tuple[int, list[tuple[str, str]]]:
        """The cost of the cheapest edits of a conversation, and the least of them turn by turn."""
        whole = len(kinds) // BLOCK
        blocks = kinds[: whole * BLOCK].reshape(whole, BLOCK)
        tail = tuple(kinds[whole * BLOCK :].tolist())
        vector = cost = 0
        for kind in reversed(tail):
            vector, cost = int(self.before[vector, kind]), cost + int(self.rise[vector, kind])
        behind = []
        for code in reversed((blocks @ KINDS ** np.arange(BLOCK)).tolist()):
            behind.append(vector)
            vector, cost = int(self.block_before[vector, code]), cost + int(self.block_rise[vector, code])
        cost += self.vectors[vector][0]
        state, out = 0, []
        for block in blocks.tolist():
            done, state = self.expand(behind.pop(), tuple(block), state)
            out += done
        done, state = self.expand(0, tail, state)
        out += done
        while END[state]:  # turns missing at the end follow the last one
            state = ONWARD[state]
            letters, left = out[-1]
            out[-1] = letters + "I", left + " sua"[state]
        return cost, out


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """The tables, computed once in each worker."""
    return BlockTables()


def judge_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place and its first fault.

    `place` rises with turn number (NULL first), then role and text, within a conversation.
    `fault` is `blank` (no text but white space), `duplicate` (role and text of an
    earlier turn), `truncated` (the text does not end in one of `.!?`) or NULL. A NULL role or text
    counts as empty. The rows are dealt out by conversation and turn, so that a long
    conversation spreads over many tasks, and stored once in the checkpoint folder.

    Returns conv_id, turn, role, text, place, fault.
    """
    checkpoint_root(conversations.sparkSession)
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    ranges = turns.repartitionByRange("conv_id", "turn", F.substring("role", 1, 16), F.substring("text", 1, 32))
    placed = (
        ranges.sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("first_place"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("first_place").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.join(first.select("first_place"), F.col("place") == F.col("first_place"), "left").select(
        *placed.columns, fault.alias("fault")
    )


def plan_repairs(judged: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that mend it.

    `judged` comes from judge_turns(). Only role initials and faults are gathered by
    conversation, a few bytes for each turn, as the edits in `audit` are one text anyway.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other), cost, audit (the letters of the
    edits: Keep, Rerole, Delete, Insert; the least text if several cost the same), and for each turn its
    `places` and what is `left` of it.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, rows in groupby(turns, key=lambda row: row[0]):
            yield _plan_one(conv_id, np.array([(p, i, f, t or 0, t is not None) for _, p, i, f, t in rows], np.int64))

    def _plan_one(conv_id: object, rows: np.ndarray) -> pa.RecordBatch:
        places, initial, fault, turn, numbered = rows.T
        kinds = np.where(fault > 1, MUST_GO, initial + 4 * fault)
        cost, edited = block_tables().repair(kinds)
        numbers = np.unique(turn[numbered == 1])
        pairs = zip(initial[:-1].tolist(), initial[1:].tolist(), strict=True)
        return pa.RecordBatch.from_pydict(
            {
                "conv_id": pa.array([conv_id], id_type),
                "gaps": [int(numbers[-1] - numbers[0]) + 1 - len(numbers) if len(numbers) else 0],
                **{name: [int((fault == FAULTS.index(name)).sum())] for name in ("blank", "duplicate", "truncated")},
                "illegal": [sum(pair not in LEGAL for pair in pairs)],
                "cost": [cost],
                "audit": ["".join(letters for letters, _ in edited)],
                "places": [places],
                "left": [[left for _, left in edited]],
            }
        )

    def number(value: Column, names: tuple) -> Column:
        return F.coalesce(*(F.when(value == name, i) for i, name in enumerate(names) if name), F.lit(0 if names[0] is None else len(names)))

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(judged.schema["conv_id"].dataType)
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return (
        judged.select(
            "conv_id",
            "place",
            number(F.substring("role", 1, 1), tuple(INITIALS)).alias("initial"),
            number(F.col("fault"), FAULTS).alias("fault"),
            "turn",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(
            plan,
            f"conv_id {judged.schema['conv_id'].dataType.simpleString()}, {counts}, audit string, "
            "places array<long>, left array<string>",
        )
    )


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the planned edits leave: conv_id, place, step, role, text.

    Sort by place and step. New turns have an empty text.
    """
    steps = (
        plans.select(F.explode(F.arrays_zip("places", "left")).alias("turn"))
        .select(F.col("turn.places").alias("of_place"), F.posexplode(F.split("turn.left", "")).alias("step", "sign"))
        .filter("sign <> ''")
    )
    sign = F.col("sign")
    role = F.when(sign == "K", F.col("role")).when(F.lower(sign) == "u", "user").otherwise("assistant")
    text = F.when(sign.isin("u", "a"), "").otherwise(F.col("text"))
    return judged.join(steps, F.col("place") == F.col("of_place")).select(
        "conv_id", "place", "step", role.alias("role"), text.alias("text")
    )


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend the turn structure of every conversation.

    Turns that are blank or repeat an earlier one are deleted; others are kept, given another role or deleted, and
    empty turns are inserted, so that roles read: an optional system turn, then pairs of
    user and assistant. Keeping costs 0, a new role 1, deleting 2, inserting 5; a cut-off
    text that stays costs 5 more.

    NULL conversation ids form one conversation; NULL turn numbers come first, NULL roles and texts
    count as empty. Further columns are left out. An empty table gives no rows.

    Returns (report, turns): see plan_repairs() and repaired_turns().
    """
    judged = judge_turns(conversations).checkpoint()
    plans = plan_repairs(judged).checkpoint()
    return plans.drop("places", "left"), repaired_turns(judged, plans)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's lines `role:text`, as (conv_id, sha256 in hex).

    Lines are hashed as they stream by, so no conversation is held in memory.
    """
    kind = turns.schema["conv_id"].dataType

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, rows in groupby(lines, key=lambda row: row[0]):
            state, between = hashlib.sha256(), b""
            for _, line in rows:
                state.update(between + line.encode())
                between = b"\n"
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], to_arrow_type(kind)), "sha256": [state.hexdigest()]})

    from pyspark.sql.pandas.types import to_arrow_type

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(
        digest, f"conv_id {kind.simpleString()}, sha256 string"
    )
