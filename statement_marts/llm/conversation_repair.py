"""Cheapest repair of conversations whose turns are out of order or damaged.

A conversation should be an optional system turn, then turns of user and
assistant by turns, ending with the assistant. Each turn is a symbol, its
role's initial and its fault, and equal symbols in a row form a run. What a
repair costs after a run, for each state of the grammar, follows from what it
costs before it by a min-plus matrix for the symbol. Powers of two of these
matrices are computed once, so that a run of any length takes a few steps. A
pass from the end gives the costs after each run, and a pass from the start
then writes out the edits.

Turns are sorted over all tasks, so a very long conversation lies in blocks on
many of them. Its runs alone, without the texts, come together to be repaired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statement_marts.llm.storage import stored
from statement_marts.llm.text import SPACE, has_word

TURNS_PER_BLOCK = 2000

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # what edits cost, and a truncated turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)  # states: what came last
STATES = range(4)
AFTER_TURN = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that may be inserted
ROLE = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)  # what it costs to end from each state
LEGAL = {"su", "ua", "au"}
Costs = tuple[float, ...]
Run = tuple[str, int]

BLOCK = "part int, nth int, runs array<struct<symbol:string,n:long>>, first_turn long, last_turn long, n_turns long"
COUNTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
LINES = "array<struct<role:string,text:string>>"


def must_go(symbol: str) -> bool:
    """Blank turns and duplicates are always deleted."""
    return symbol[1] in "bd"


def edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in a state: initial, cost and the state after it."""
    yield "D", DELETE, state
    if not must_go(symbol):
        extra = TRUNCATED * (symbol[1] == "t")
        if state in AFTER_TURN.get(symbol[0], ()):
            yield "K", extra, AFTER_TURN[symbol[0]][state]
        yield "R", REROLE + extra, WANTED[state]


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """The least cost from each state to each other over 2 ** k turns."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(half[p][m] + half[m][q] for m in STATES) for q in STATES) for p in STATES)
    rows = []
    for p in STATES:
        row, state = [float("inf")] * 4, p
        for inserted in range(3):  # more insertions would only repeat a state
            for _, cost, q in edits(symbol, state):
                row[q] = min(row[q], INSERT * inserted + cost)
            state = WANTED[state]
        rows.append(tuple(row))
    return tuple(rows)


def before(symbol: str, n: int, after: Costs) -> Costs:
    """What is left to pay before a run of n turns."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = tuple(min(map(sum, zip(row, after))) for row in power(symbol, k))
    return after


@lru_cache(maxsize=100_000)
def chosen(symbol: str, after: Costs, state: int) -> tuple[str, int]:
    """The edits at one turn on a cheapest way, and the state they lead to. Of
    equally cheap ways, that with the least initials counts."""
    left, taken = before(symbol, 1, after), ""
    while True:
        options = [(name, cost + after[q], q) for name, cost, q in edits(symbol, state)]
        options.append(("I", INSERT + left[WANTED[state]], WANTED[state]))
        name, _, following = min(o for o in options if o[1] == left[state])
        taken, state = taken + name, following
        if name != "I":
            return taken, state


def repair(runs: list[Run]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of the cheapest repair; for each run and the end of the
    conversation, the state before it and the initials of its edits."""
    left, costs = AT_END, []
    for symbol, n in reversed(runs):
        costs.append(left)
        left = before(symbol, n, left)
    state, out = START, []
    for (symbol, n), after in zip(runs, reversed(costs), strict=True):
        entered, taken = state, []
        if must_go(symbol):
            taken.append("D" * n)
        else:
            ahead = [after]
            while len(ahead) < n:
                ahead.append(before(symbol, 1, ahead[-1]))
            for costs_after in reversed(ahead):
                least = min(costs_after)
                done, state = chosen(symbol, tuple(c - least for c in costs_after), state)
                taken.append(done)
        out.append((entered, "".join(taken)))
    return int(left[START]), [*out, (state, "I" * (AT_END[state] // INSERT))]


def repaired(runs: list[Run], state: int, audit: str, turns: Iterator[dict]) -> list[dict]:
    """The turns that a block has after its edits. turns are those that
    needn't be deleted."""
    out, at = [], 0

    def insertions(at: int, state: int) -> tuple[int, int]:
        while audit[at : at + 1] == "I":
            state = WANTED[state]
            out.append({"role": ROLE[state], "text": ""})
            at += 1
        return at, state

    for symbol, n in runs:
        if must_go(symbol):
            at += n
            continue
        for _ in range(n):
            at, state = insertions(at, state)
            turn = next(turns)
            if audit[at] == "K":
                state = AFTER_TURN[symbol[0]][state]
                out.append(turn)
            elif audit[at] == "R":
                state = WANTED[state]
                out.append(turn | {"role": ROLE[state]})
            at += 1
    insertions(at, state)
    return out


def summary(blocks: list[dict]) -> tuple[dict, list[tuple[int, str]]]:
    """The counts and the audit of a conversation, given its blocks in order,
    and for each block the state before it and its edits."""
    runs = [[(r["symbol"], r["n"]) for r in b["runs"]] for b in blocks]
    flat = [run for block in runs for run in block]
    cost, taken = repair(flat)
    total = {fault: sum(n for symbol, n in flat if symbol[1] == fault) for fault in "bdt"}
    # Two turns of one role never follow each other rightly.
    illegal = sum(n - 1 for _, n in flat) + sum(x[0][0] + y[0][0] not in LEGAL for x, y in zip(flat, flat[1:]))
    dated = [b for b in blocks if b["n_turns"]]
    turns = sum(b["n_turns"] for b in dated) - sum(x["last_turn"] == y["first_turn"] for x, y in zip(dated, dated[1:]))
    slices, at = [], 0
    for block in runs:
        own = taken[at : at + len(block)]
        slices.append((own[0][0], "".join(edits for _, edits in own)))
        at += len(block)
    slices[-1] = (slices[-1][0], slices[-1][1] + taken[-1][1])
    return {
        "gaps": dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0,
        "blank": total["b"], "duplicate": total["d"], "truncated": total["t"], "illegal": illegal, "cost": cost,
        "audit": "".join(edits for _, edits in slices),
    }, slices


def symbols(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its number of copies, its role's initial (? if
    it is none of the three) and the fault of its first copy: b blank, d
    duplicate, t truncated, - none. Further copies are duplicates."""
    blank = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), blank).alias("role"), F.coalesce(F.col("text").cast("string"), blank).alias("text"))
    copies = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    turn = F.struct("turn")  # a struct keeps the least turn when it is null
    repeated = rows.where(has_word(F.col("text"))).groupBy(F.col("conv_id").alias("conv"), F.col("role").alias("by"), F.md5("text").alias("digest")).agg(
        F.min(turn).alias("first"), F.max(turn).alias("last")).where("NOT first <=> last")
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("by")) & (F.md5("text") == F.col("digest"))
    initial = F.left("role", F.lit(1))
    fault = (F.when(~has_word(F.col("text")), "b")
             .when(F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn")), "d")
             .when(F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).isin(".", "!", "?"), "-").otherwise("t"))
    return copies.join(repeated, same, "left").select(
        "conv_id", "turn", "role", "text", "copies",
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault).alias("symbol"))


def blocks(marked: DataFrame, turns_per_block: int) -> DataFrame:
    """The turns in order, up to turns_per_block of a conversation in a row. A
    block is whole if it surely holds its conversation from start to end."""
    def block(conv_id: int | None, part: int, nth: int, rows: list[dict]) -> dict:
        singles = [s for r in rows for s in ((r["symbol"], 1), (r["symbol"][0] + ("b" if r["symbol"][1] == "b" else "d"), r["copies"] - 1)) if s[1]]
        runs = [{"symbol": k, "n": sum(n for _, n in g)} for k, g in groupby(singles, key=lambda s: s[0])]
        dated = [r["turn"] for r in rows if r["turn"] is not None]
        return {"conv_id": conv_id, "part": part, "nth": nth, "whole": False, "runs": runs,
                "first_turn": dated[0] if dated else None, "last_turn": dated[-1] if dated else None, "n_turns": len(set(dated)),
                "turns": [{"role": r["role"], "text": r["text"]} for r in rows if not must_go(r["symbol"])]}

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part, nth, rows = TaskContext.get().partitionId(), 0, []
        alone = False  # whether the waiting rows start a conversation
        for row in (r for batch in batches for r in batch.to_pylist()):
            ends = rows and row["conv_id"] != rows[0]["conv_id"]
            if ends or len(rows) == turns_per_block:
                yield block(rows[0]["conv_id"], part, nth, rows) | {"whole": bool(ends and alone)}
                nth, rows, alone = nth + 1, [], bool(ends)
            rows.append(row)
        if rows:
            yield block(rows[0]["conv_id"], part, nth, rows)

    schema = f"conv_id long, whole boolean, {BLOCK}, turns {LINES}"
    order = ["conv_id", "turn", "role", "text"]
    ranged = marked.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(50))).sortWithinPartitions(*order)
    return ranged.mapInArrow(in_batches(in_order, schema), schema)


def in_batches(rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> Callable:
    """A function for mapInArrow from one that gives rows as dictionaries."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for row in rows_of(batches):
            waiting.append(row)
            if len(waiting) == 500:
                yield pa.RecordBatch.from_pylist(waiting, schema=arrow)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, schema=arrow)

    return batches_of


def joined(lines: str) -> Column:
    return F.array_join(F.transform(lines, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")


def repair_conversations(turns: DataFrame, turns_per_block: int = TURNS_PER_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Repair conversations at least cost.

    turns needs the columns conv_id, turn, role and text. A conversation's
    turns stand in the order of turn, nulls first, then role and text. Null
    roles and texts count as a blank, and turns without conv_id as one
    conversation; repeated rows are duplicates. Further columns are ignored.

    Returns two tables. The first has a row for each conversation: conv_id, gaps
    (missing turn numbers), blank, duplicate, truncated (turns by their first
    fault), illegal (neighbours whose roles may not follow each other), cost and
    audit (initials of the edits Delete, Insert, Keep and Rerole in order). The
    second has the repaired turns in blocks: conv_id, part, nth (the order of
    its blocks), whole (the conversation is this one block) and lines. Both are
    empty for an empty table.
    """
    cut = stored(blocks(symbols(turns), turns_per_block), "conversation-blocks")
    light = F.struct("part", "nth", "runs", "first_turn", "last_turn", "n_turns")

    def at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            counts, ((state, audit),) = summary([row])
            lines = repaired([(r["symbol"], r["n"]) for r in row["runs"]], state, audit, iter(row["turns"]))
            yield row | counts | {"lines": lines}

    schema = f"{COUNTS}, part int, nth int, lines {LINES}"
    whole = stored(cut.where("whole").mapInArrow(in_batches(at_once, schema), schema), "whole-conversations")

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            counts, slices = summary(row["blocks"])
            yield {"conv_id": row["conv_id"]} | counts | {"slices": [
                {"part": b["part"], "nth": b["nth"], "state": s, "edits": e} for b, (s, e) in zip(row["blocks"], slices, strict=True)]}

    schema = f"{COUNTS}, slices array<struct<part:int,nth:int,state:int,edits:string>>"
    grouped = cut.where("NOT whole").groupBy("conv_id").agg(F.sort_array(F.collect_list(light)).alias("blocks"))
    long = stored(grouped.mapInArrow(in_batches(together, schema), schema), "long-conversations")

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            runs = [(r["symbol"], r["n"]) for r in row["runs"]]
            yield row | {"lines": repaired(runs, row["state"], row["edits"], iter(row["turns"]))}

    schema = f"conv_id long, part int, nth int, lines {LINES}"
    slices = long.select(F.inline("slices"))
    parts = cut.where("NOT whole").join(slices, ["part", "nth"]).mapInArrow(in_batches(apart, schema), schema)
    columns = ["conv_id", "part", "nth", "whole", "lines"]
    return (whole.drop("part", "nth", "lines").unionByName(long.drop("slices")),
            whole.withColumn("whole", F.lit(True)).select(columns).unionByName(parts.withColumn("whole", F.lit(False)).select(columns)))


def text_digests(lines: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the hash of a conversation's repaired turns
    as role:text, one a line. Blocks of one conversation are hashed in order as
    they are read, so that none is held whole."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (r for batch in batches for r in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            running, started = hashlib.sha256(), False
            for row in own:
                if row["n_lines"]:
                    running.update((("\n" if started else "") + row["text"]).encode())
                    started = True
            yield {"conv_id": conv_id, "repaired_sha256": running.hexdigest()}

    schema = "conv_id long, repaired_sha256 string"
    whole = lines.where("whole").select("conv_id", F.sha2(joined("lines"), 256).alias("repaired_sha256"))
    parts = lines.where("NOT whole").select("conv_id", "part", "nth", F.size("lines").alias("n_lines"), joined("lines").alias("text"))
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth")
    return whole.unionByName(parts.mapInArrow(in_batches(digest, schema), schema))


def repair_report(turns: DataFrame, turns_per_block: int = TURNS_PER_BLOCK) -> DataFrame:
    """The counts, cost and audit of each conversation with the hash of its
    repaired text."""
    conversations, lines = repair_conversations(turns, turns_per_block)
    digests = text_digests(lines).withColumnRenamed("conv_id", "conv")
    return conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
