"""Repair of conversations whose turns are lost, repeated, cut off or out of role."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Costs of the edits, and of a truncated turn that is not deleted.
RENAME, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
#: Where a conversation stands: before its first turn, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The roles that may follow by their initials, and the one that an edit gives.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
GIVEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
END = (0, 2 * INSERT, INSERT, 0)
SPILL_BYTES = 64 << 20


@cache
def best_edits(after: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], str]:
    """Least costs from each state on, given those ``after`` a turn, and the first edit from each state.

    Of equally cheap edits the first by letter counts: D(elete), I(nsert),
    K(eep), R(ename). An insertion leaves the turn still to be edited.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        edits = {"D": DELETE + after[state]}
        if fault not in (BLANK, DUPLICATE):
            extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
            edits["R"] = RENAME + extra + after[GIVEN[state]]
            if initial in FOLLOWS[state]:
                edits["K"] = extra + after[FOLLOWS[state][initial]]
        options.append(edits)
    costs = [min(edits.values()) for edits in options]
    for _ in range(3):  # more insertions in a row lead nowhere new
        costs = [min(cost, INSERT + costs[GIVEN[state]]) for state, cost in enumerate(costs)]
    for state, edits in enumerate(options):
        edits["I"] = INSERT + costs[GIVEN[state]]
    return tuple(costs), "".join(min(e for e in edits if edits[e] == costs[s]) for s, edits in enumerate(options))


class Stack:
    """Items taken back last first; beyond ``limit`` bytes the older ones wait in a temporary file."""

    def __init__(self, limit: int) -> None:
        self.limit, self.items, self.bytes, self.file, self.starts = limit, [], 0, None, []

    def push(self, item: tuple, size: int) -> None:
        self.items.append(item)
        self.bytes += size
        if self.bytes > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.seek(0, 2))
            pickle.dump(self.items, self.file, pickle.HIGHEST_PROTOCOL)
            self.items, self.bytes = [], 0

    def taken_back(self) -> Iterator[tuple]:
        while True:
            while self.items:
                yield self.items.pop()
            if not self.starts:
                return
            self.file.seek(self.starts.pop())
            self.items = pickle.load(self.file)


class Conversation:
    """One conversation, read from its last turn to its first.

    Only the least cost from each state on is carried along. What to do with a
    turn in each state is put on a stack with the turn, and read back from the
    first turn on once all are known.
    """

    def __init__(self, conv_id: str | None, spill_bytes: int) -> None:
        self.conv_id, self.costs, self.base = conv_id, END, 0
        self.turns = Stack(spill_bytes)
        self.faults, self.illegal, self.initial = [0] * 4, 0, None
        self.last = self.first = None
        self.distinct = 0

    def add(self, turn: str | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        costs, edits = best_edits(self.costs, initial, fault)
        # Costs relative to the least keep the number of different cases small.
        least = min(costs)
        self.costs, self.base = tuple(c - least for c in costs), self.base + least
        self.turns.push((edits, role, text), 100 + len(text))
        self.faults[fault] += 1
        self.illegal += self.initial is not None and initial + self.initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and (number := int(turn)) != self.first:
            self.last = number if self.last is None else self.last
            self.first, self.distinct = number, self.distinct + 1

    def edited(self) -> Iterator[tuple[str, str | None, str | None]]:
        """The edits in order, each with the role and text that it leaves, None if it deletes the turn."""
        state = START
        for edits, role, text in self.turns.taken_back():
            while (edit := edits[state]) == "I":
                state = GIVEN[state]
                yield edit, ROLES[state], ""
            if edit == "D":
                yield edit, None, None
                continue
            state = FOLLOWS[state][role[:1]] if edit == "K" else GIVEN[state]
            yield edit, role if edit == "K" else ROLES[state], text
        while END[state]:
            state = GIVEN[state]
            yield "I", ROLES[state], ""

    def summary(self) -> tuple:
        audit, digest, mark = [], hashlib.sha256(), ""
        for edit, role, text in self.edited():
            audit.append(edit)
            if role is not None:
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults[1:], self.illegal, self.costs[START] + self.base, "".join(audit), digest.hexdigest()


def _in_reverse(turns: DataFrame) -> DataFrame:
    """The turns with their faults, each conversation in one partition, its last turn first."""
    text, role = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("text", "role"))
    turns = turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), role, text).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    order = [F.col(c).desc() for c in ("turn", "role", "text", "copy")]
    ordered = turns.withColumn("copy", copy).withColumn("fault", fault).sortWithinPartitions("conv_id", *order)
    return ordered.select("conv_id", F.col("turn").cast("string"), "role", "text", "fault")


def _conversations(batches: Iterable[pd.DataFrame], spill_bytes: int) -> Iterator[Conversation]:
    """Whole conversations; the one that a batch breaks off goes on in the next."""
    current = None
    for batch in batches:
        for conv_id, *turn in zip(*(batch[c].tolist() for c in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id, spill_bytes)
            current.add(*turn)
    if current is not None:
        yield current


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(rows, size)):
        yield pd.DataFrame(chunk, columns=columns)


def repaired_turns(turns: DataFrame, spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """Make every conversation an optional system turn followed by pairs of user and assistant turns.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``; a null role or text
    counts as one space, and roles are told apart by their initials. The cheapest edits are
    made: a turn is kept, given another role (1) or deleted (2), or an empty one inserted
    (5). Blank turns and those that repeat an earlier one are deleted; one whose text does not
    end in a full stop, exclamation or question mark costs 5 if it stays. Turns of one number
    are taken by role and text, those without a number first.

    Returns one row per edit: ``conv_id``, ``step`` (from 0), ``edit`` (K, R, D or I), and the
    ``role`` and ``text`` that it leaves, null for a deleted turn. Other columns are ignored.
    """

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((c.conv_id, i, *edit) for c in _conversations(batches, spill_bytes) for i, edit in enumerate(c.edited()))
        yield from _frames(rows, ["conv_id", "step", "edit", "role", "text"])

    edited = _in_reverse(turns).mapInPandas(edits, "conv_id string, step long, edit string, role string, text string")
    return edited.withColumn("conv_id", F.col("conv_id").cast("long"))


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None, spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """What was wrong with each conversation of ``turns``, and how :func:`repaired_turns` mends it.

    Returns one row per conversation: ``gaps`` in the numbers of its turns, ``blank``,
    ``duplicate`` and ``truncated`` turns (the first fault of each counts), ``illegal``
    neighbours by role, the least ``cost`` of a repair, its edits as ``audit``, and
    ``repaired_sha256`` of the repaired turns as lines ``role:text``. With ``conversations``
    (``conv_id``), each of these has a row, also one that has no turns.
    """
    columns = "conv_id gaps blank duplicate truncated illegal cost audit repaired_sha256".split()

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames((c.summary() for c in _conversations(batches, spill_bytes)), columns)

    schema = ", ".join(f"{c} {'string' if c in ('conv_id', 'audit', 'repaired_sha256') else 'long'}" for c in columns)
    found = _in_reverse(turns).mapInPandas(summaries, schema).withColumn("conv_id", F.col("conv_id").cast("long"))
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").cast("long").alias("every")).distinct()
    joined = every.join(found, F.col("every").eqNullSafe(F.col("conv_id")), "left")
    none = dict(zip(columns[1:], [0] * 6 + ["", hashlib.sha256().hexdigest()]))
    return joined.select(F.col("every").alias("conv_id"), *(F.coalesce(c, F.lit(v)).alias(c) for c, v in none.items()))
