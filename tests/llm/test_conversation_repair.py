"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from statement_marts.llm.conversation_repair import before, power, repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost string"
ROLES = ["system", "user", "assistant"]
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[int | str]]:
    """Cost, initials and result of the cheapest edits of (role initial, fault)
    turns; the result has places of turns, or roles where they are set."""
    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def way(cost: int, initial: str, following: tuple, shown: tuple = ()) -> None:
            ways.append((cost + following[0], initial + following[1], shown + following[2]))

        for role in "ua":
            if (last, role) in FOLLOWS and inserted < 3:
                way(2, "I", best(at, role, inserted + 1), ((role, None),))
        if at < len(turns):
            role, fault = turns[at]
            way(3, "D", best(at + 1, last, 0))
            if fault not in "bd":
                for new in "ua":
                    if (last, new) in FOLLOWS:
                        way(2 + (fault == "t"), "R", best(at + 1, new, 0), ((new, at),))
                if (last, role) in FOLLOWS:
                    way(int(fault == "t"), "K", best(at + 1, role, 0), ((None, at),))
        return min(ways, key=lambda w: w[:2], default=(10**9, "", ()))

    return best(0, "", 0)


def plain_report(rows: list[tuple]) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    out = set()
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
        seen, marks = set(), []
        for _, role, text in turns:
            shown = text.strip(" \t\n\x0b\x0c\r")
            fault = "b" if not shown else "d" if (role, text) in seen else "-" if shown[-1] in ".!?" else "t"
            seen.add((role, text))
            marks.append((role[:1] if role[:1] in ("s", "u", "a") else "?", fault))
        cost, audit, result = plain_repair(marks)
        names = {"u": "user", "a": "assistant"}
        lines = [f"{names[new] if new else turns[at][1]}:{turns[at][2] if at is not None else ''}" for new, at in result]
        numbers = [t for t, *_ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        faults = [f for _, f in marks]
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:]))
        out.add((conv_id, gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Turns made up for this test, with wrong roles, repeats and nulls."""
    rng = random.Random(4)
    said = ["Yes.", "Yes", "No!", "Why?\n", "", " \t", None, "One more.", "and then"]
    rows = []
    for conv_id in [*range(60), None]:
        for turn in range(rng.randint(1, 14)):
            role = ROLES[0] if turn == 0 and rng.random() < 0.5 else ROLES[1 + turn % 2]
            role = rng.choice([role] * 6 + [*ROLES, "tool", "", None])
            text = rng.choice(said) if rng.random() < 0.5 else f"Line {rng.randint(0, 99)}."
            rows += [(conv_id, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "clash", "clash")] * rng.choice([1, 1, 1, 1, 2, 4])
    return rows


@pytest.mark.parametrize("turns_per_block", [2000, 3])
def test_repairs_are_cheapest(spark, turns, turns_per_block):
    report = repair_report(spark.createDataFrame(turns, SCHEMA), turns_per_block).collect()
    want = plain_report(turns)
    assert len(report) == len(want) == 61
    assert {tuple(r) for r in report} == want


def test_long_conversation_is_split(spark):
    # One made-up conversation holds all turns; half of them repeat an earlier one.
    rows = [(7, i, ROLES[1 + i % 2], f"Number {i % 700}.", "", "") for i in range(1400)]
    (row,) = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4), 100).collect()
    assert (row.gaps, row.duplicate, row.illegal, row.cost, row.audit) == (0, 700, 0, 2100, "K" * 700 + "D" * 700)
    text = "\n".join(f"{ROLES[1 + i % 2]}:Number {i}." for i in range(700))
    assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_equal_single_turns():
    for symbol in ("u-", "at", "s-", "?t", "ub"):
        costs = one_by_one = (0, 4, 2, 0)
        for _ in range(37):
            one_by_one = tuple(min(c + x for c, x in zip(row, one_by_one)) for row in power(symbol, 0))
        assert before(symbol, 37, costs) == one_by_one
        cost, taken = repair([(symbol, 37)])
        assert (cost, "".join(t for _, t in taken)) == plain_repair([tuple(symbol)] * 37)[:2]
