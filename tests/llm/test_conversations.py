"""Conversation repair against a search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from bourse.llm.conversations import repair_summary, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, step int, edit string"
WORD = re.compile(r"[^ \t-\r]")


def made_up(n: int) -> list[tuple]:
    choice = random.Random(7).choice
    rows = []
    for conv in range(n):
        for _ in range(choice([1, 2, 3, 4, 5])):
            role = choice(["user", "assistant", "assistant", "user", "system", "tool", "", None])
            rows.append((conv, choice([0, 1, 2, 3, 4, 9, None]), role, choice(["Yes.", "No!", "So what? \n", "cut off", " \t", "", None, "."]), 1, "x"))
    return rows


def expected(rows: list[tuple]) -> tuple:
    """Counts and the best edits of one conversation, found by trying all."""
    rows = sorted((r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows)
    turns = {r[1] for r in rows if r[0]}
    seen, faults = set(), []
    for _, _, role, text in rows:
        words = WORD.findall(text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None

    def search(i, cost, audit, kept):
        nonlocal best
        if best and cost > best[0]:
            return
        roles = "".join(r[:1] or "-" for r, _ in kept)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
            best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in kept))
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if audit.count("I") < 4:
            for role in ("user", "assistant"):
                search(i, cost + 5, audit + "I", [*kept, (role, "")])
        if i < len(rows):
            role, text = rows[i][2:]
            search(i + 1, cost + 2, audit + "D", kept)
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                search(i + 1, cost + extra, audit + "K", [*kept, (role, text)])
                for new in ("user", "assistant"):
                    search(i + 1, cost + extra + 1, audit + "R", [*kept, (new, text)])

    search(0, 0, "", [])
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best[:2], hashlib.sha256(best[2].encode()).hexdigest()


@pytest.mark.parametrize("spill_bytes", [1, 1 << 20])
def test_repairs_are_the_cheapest(spark, spill_bytes):
    rows = made_up(250)
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    found = repair_summary(spark.createDataFrame(rows, SCHEMA).repartition(3), spill_bytes=spill_bytes).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {c: expected(own) for c, own in groups.items()}


def test_a_long_conversation_over_many_batches(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(2001)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        frame = spark.createDataFrame([*turns, (None, None, None, None)], "conv_id long, turn long, role string, text string")
        found = {r["conv_id"]: r for r in repair_summary(frame, frame, spill_bytes=5000).collect()}
        edited = repaired_turns(frame, spill_bytes=5000).where("conv_id = 1").orderBy("step").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Only the first turn, an assistant's, has no user before it.
    assert found[1]["audit"] == "D" + "K" * 2000 and found[1]["cost"] == 2
    assert found[None]["audit"] == "D" and found[None]["blank"] == 1
    assert [r["text"] for r in edited] == [None, *(t[3] for t in turns[1:])]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello.")], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_summary(turns, every).collect()}
    assert found[1][:7] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_summary(turns.limit(0)).count() == 0
