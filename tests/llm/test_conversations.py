"""Conversation repairs against plain relaxation over all edits."""

from __future__ import annotations

import hashlib
import random

from loadrecon.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, fault string"
#: Made-up chat turns, some of them faulty.
TEXTS = ["Hello there.", "What is it?", "Go on!", "and then", "", " \n", "It works. ", "No", None]


def expected(rows: list[tuple]) -> dict:
    """What one conversation's rows, given as (turn, role, text), must come to."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {(0, ""): (0, "", ())}
    changed = True
    while changed:
        changed = False
        for (at, before), (cost, audit, lines) in list(best.items()):
            due = {"": "user", "s": "user", "u": "assistant", "a": "user"}[before]
            steps = [(at, due[0], 5, "I", (f"{due}:",))]
            if at < len(rows):
                _, role, text = rows[at]
                steps.append((at + 1, before, 2, "D", ()))
                if faults[at] in ("", "truncated"):
                    more = 5 * (faults[at] == "truncated")
                    steps.append((at + 1, due[0], 1 + more, "R", (f"{due}:{text}",)))
                    if role[:1] == due[0] or (not before and role[:1] == "s"):
                        steps.append((at + 1, role[:1], more, "K", (f"{role}:{text}",)))
            for place, last, more, edit, line in steps:
                found = (cost + more, audit + edit, lines + line)
                if (place, last) not in best or found[:2] < best[place, last][:2]:
                    best[place, last], changed = found, True
    cost, audit, lines = min((best[end] for end in ((len(rows), ""), (len(rows), "a")) if end in best), key=lambda found: found[:2])
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_repairs_are_the_cheapest_ones(spark):
    draw = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    chats = {i: [(draw.choice([None, *range(1, 12)]), draw.choice(roles), draw.choice(TEXTS)) for _ in range(draw.randint(1, 9))] for i in range(400)}
    for i, length in enumerate((63, 64, 65, 130, 700)):  # around and beyond the turns of one block
        chats[1000 + i] = [(j, roles[(j + draw.choice([0, 0, 0, 0, 1])) % 2], f"{j}{draw.choice(['.', '.', '!', ''])}") for j in range(length)]
    chats[None] = [(1, "user", "Who?"), (2, "assistant", "Me.")]
    rows = [(conv_id, *row, "mine") for conv_id, chat in chats.items() for row in chat]
    draw.shuffle(rows)
    found = conversations.repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    assert len(found) == len(chats)
    for row in found:
        assert row.asDict() == {"conv_id": row.conv_id, **expected(chats[row.conv_id])}, chats[row.conv_id]


def test_no_conversations(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], COLUMNS)).collect() == []
