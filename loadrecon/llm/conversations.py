"""Repair of the turn structure of conversations by depth-first branch and bound.

A sound conversation is empty, or an optional system turn and then user and assistant turns
in strict alternation, the assistant's last. Edits bring one into this form at the least
cost: keep a turn, give it the other role, delete it, or insert an empty turn.

The search walks the turns in order, one block at a time, with an explicit stack. A node is
a turn and the role before it. A prefix is given up if a cheaper one, or an equally cheap
one with a smaller audit, has reached its node, or if its cost and the least that the turns
left can cost exceed the best complete repair. Only the best prefix of each role is carried
into the next block, with the hash of its repaired text, so that a conversation of any
length needs the memory of a block, beside its audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a truncated turn costs in addition, unless it is deleted.
TRUNCATED_COST = 5
#: Which role may follow which; the empty text stands for the beginning.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}
ENDS = ("", "a")
#: Turns that one search takes.
BLOCK_TURNS = 64

SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
RESULT = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (column.split() for column in SCHEMA.split(", "))])
#: Conversations whose results a task hands on together.
RESULT_ROWS = 200


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or none


def least_cost(turn: Turn) -> int:
    """What a turn costs at least, whatever stands around it."""
    if turn.fault:
        return COST[DELETE]
    return COST[KEEP] if turn.role[:1] in ("s", "u", "a") else COST[REROLE]


def edits_of(turn: Turn, before: str) -> Iterator[tuple[str, int, str]]:
    """The edits that may take a turn after a given role: edit, cost and the role that is then last."""
    yield DELETE, COST[DELETE], before
    if turn.fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if turn.fault else 0
        initial, due = turn.role[:1], NEXT_ROLE[before]
        if initial == due or (initial == "s" and not before):
            yield KEEP, extra, initial
        if initial != due:
            yield REROLE, COST[REROLE] + extra, due


def quick_repair(turns: list[Turn], before: str) -> int:
    """The cost of taking the cheapest edit at every turn: no best repair costs more."""
    total = 0
    for turn in turns:
        _, cost, before = min(edits_of(turn, before), key=lambda edit: edit[1])
        total += cost
    return total + (0 if before in ENDS else COST[INSERT])


def search(turns: list[Turn], before: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, audit) by which the turns after `before` lead to each role.

    In the last block only complete conversations count, and one result is left.
    """
    bounds = [0]
    for turn in reversed(turns):
        bounds.append(bounds[-1] + least_cost(turn))
    bounds.reverse()
    # From any role, two inserted turns and one deleted are enough to go on as after any other
    # role, so a prefix that costs more than that beyond the cheapest is of no use.
    limit = quick_repair(turns, before) + (0 if last else 2 * COST[INSERT] + COST[DELETE])
    incumbent: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, before, 0, "")]
    while stack:
        at, role, cost, audit = stack.pop()
        if cost + bounds[at] > limit or reached.get((at, role), (cost + 1, "")) <= (cost, audit):
            continue
        reached[at, role] = cost, audit
        if at == len(turns) and last and role in ENDS and (incumbent is None or (cost, audit) < incumbent):
            incumbent = cost, audit
            limit = cost
        due = NEXT_ROLE[role]
        branches = [(at, due, cost + COST[INSERT], audit + INSERT)]
        if at < len(turns):
            branches += [(at + 1, then, cost + more, audit + edit) for edit, more, then in edits_of(turns[at], role)]
        stack.extend(sorted(branches, key=lambda branch: branch[3], reverse=True))  # the least audit is tried first
    if last:
        return {"": incumbent}
    return {role: reached[len(turns), role] for role in NEXT_ROLE if (len(turns), role) in reached}


def repaired(turns: Iterable[Turn], before: str, audit: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that an audit makes of the turns after `before`."""
    left = iter(turns)
    for edit in audit:
        turn = next(left) if edit != INSERT else Turn("", "", "")
        if edit == KEEP:
            before = turn.role[:1]
            yield turn.role, turn.text
        elif edit != DELETE:
            before = NEXT_ROLE[before]
            yield ROLE_NAMES[before], turn.text


class Prefix(NamedTuple):
    cost: int
    audit: str
    text_hash: "hashlib._Hash"


def repair(turns: Iterable[Turn]) -> Prefix:
    """The cheapest repair of a conversation, of equally cheap ones the one with the least audit."""
    left = iter(turns)
    block = list(islice(left, BLOCK_TURNS))
    prefixes = {"": Prefix(0, "", hashlib.sha256())}
    while True:
        following = list(islice(left, BLOCK_TURNS))
        best: dict[str, tuple[int, str, str, str]] = {}
        for before, prefix in prefixes.items():
            for role, (cost, audit) in search(block, before, last=not following).items():
                found = prefix.cost + cost, prefix.audit + audit, before, audit
                best[role] = min(best.get(role, found), found)
        carried = {}
        for role, (cost, audit, before, own) in best.items():
            text_hash = prefixes[before].text_hash.copy()
            lines = [f"{who}:{text}" for who, text in repaired(block, before, own)]
            text_hash.update(("\n" * bool(before and lines) + "\n".join(lines)).encode())
            carried[role] = Prefix(cost, audit, text_hash)
        if not following:
            return carried[""]
        prefixes, block = carried, following


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first fault of every turn: blank, duplicate, truncated or none.

    A null role or text counts as one space. A turn is a duplicate if an earlier one of its
    conversation has its role and text; truncated if its last character that isn't white
    space is none of . ! and ?.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    body = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(body == "", "blank").when(F.col("again"), "duplicate").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    return rows.withColumn("again", earlier).withColumn("fault", F.coalesce(fault, F.lit("")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find what is wrong with every conversation and its cheapest repair: one row per conv_id.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns are taken
    by number, those without one first; equal numbers by role, then text. Rows without a
    conv_id make one conversation of their own.

    Returns conv_id; gaps (numbers missing between the least and the greatest turn); blank,
    duplicate and truncated (turns by their first fault); illegal (neighbours whose roles may
    not follow each other); cost; audit (the edits' initials in order); repaired_sha256 (of
    the repaired turns as role:text, one a line).
    """

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 256) for row in batch.slice(start, 256).to_pylist())
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            seen = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
            numbers: list = [None, None, 0]  # first, last, distinct
            illegal, initial = 0, None

            def examined() -> Iterator[Turn]:
                nonlocal illegal, initial
                for row in group:
                    seen[row["fault"]] += 1
                    if row["turn"] is not None and row["turn"] != numbers[1]:
                        numbers[:] = [row["turn"] if numbers[0] is None else numbers[0], row["turn"], numbers[2] + 1]
                    illegal += initial is not None and initial + row["role"][:1] not in ("su", "ua", "au")
                    initial = row["role"][:1]
                    yield Turn(row["role"], row["text"], row["fault"])

            best = repair(examined())
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
            yield {"conv_id": conv_id, "gaps": gaps, **seen, "illegal": illegal, "cost": best.cost, "audit": best.audit,
                   "repaired_sha256": best.text_hash.hexdigest()}

    def solve_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved = solve(batches)
        while part := list(islice(solved, RESULT_ROWS)):
            yield pa.RecordBatch.from_pylist(part, schema=RESULT)

    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "again"]
    return with_faults(turns).repartition("conv_id").sortWithinPartitions(*order).drop("again").mapInArrow(solve_all, SCHEMA)

