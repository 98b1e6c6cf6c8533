"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.  A generalised LR parse
over this grammar reads the turns and, where they do not fit, tries to delete, change or insert some.  All ways are
followed at once: stacks with the same top are merged into the one with the cheapest edits, of equals the one whose
edits come first in ASCII order.  Turns stream through a task in order; it holds no conversation as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm import tables

#: The stack top after shifting a turn, by the top before and the role's initial.  "": nothing read; "a": pairs are complete.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: What edits cost; a truncated turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Edits of a stack are kept as texts of this length, which stacks share.
CHUNK = 1024
EMPTY = hashlib.sha256(b"").hexdigest()
RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass(frozen=True)
class Stack:
    """A stack by its top, with the cheapest way there.  ``rank`` orders the edits of stacks that have read the same turns."""

    top: str
    cost: int
    rank: int
    older: tuple | None
    recent: str
    digest: Any

    def edits(self) -> str:
        chunks, link = [self.recent], self.older
        while link:
            link, chunk = link
            chunks.append(chunk)
        return "".join(reversed(chunks))


def _insertions(top: str) -> Iterator[tuple[str, str]]:
    """The tops that inserted turns lead to, with the roles inserted; more of them lead to no other top."""
    yield top, ""
    inserted = ""
    for _ in range(2):
        role = "a" if top == "u" else "u"
        top, inserted = SHIFT[top, role], inserted + role
        yield top, inserted


def _written(stack: Stack, turns: list[str]):
    """The digest of the repaired text with more turns."""
    digest = stack.digest.copy()
    digest.update((("\n" if stack.top else "") + "\n".join(turns)).encode())
    return digest


def _read(stacks: list[Stack], role: str, text: str, fault: str | None, copies: int = 1) -> list[Stack]:
    """Read a turn on every stack, and merge those with the same top."""
    if fault in ("blank", "duplicate"):
        return [_grown(s, s.top, s.cost + DELETE * copies, s.rank, "D" * copies, s.digest) for s in stacks]
    extra = TRUNCATED if fault == "truncated" else 0
    ways: dict[str, tuple] = {}

    def offer(top: str, cost: int, edits: str, stack: Stack, written: list[str]) -> None:
        way = (cost, stack.rank, edits, stack, written)
        if top not in ways or way[:3] < ways[top][:3]:
            ways[top] = way

    for stack in stacks:
        offer(stack.top, stack.cost + DELETE, "D", stack, [])
        for top, inserted in _insertions(stack.top):
            cost, edits, added = stack.cost + INSERT * len(inserted) + extra, "I" * len(inserted), [f"{ROLES[r]}:" for r in inserted]
            if (top, role[:1]) in SHIFT:
                offer(SHIFT[top, role[:1]], cost + KEEP, edits + "K", stack, [*added, f"{role}:{text}"])
            for other, name in ROLES.items():
                if (top, other) in SHIFT:
                    offer(SHIFT[top, other], cost + REROLE, edits + "R", stack, [*added, f"{name}:{text}"])
    order = sorted(ways, key=lambda top: ways[top][1:3])
    return [_grown(stack, top, cost, rank, edits, _written(stack, written) if written else stack.digest)
            for rank, top in enumerate(order) for cost, _, edits, stack, written in [ways[top]]]


def _grown(stack: Stack, top: str, cost: int, rank: int, edits: str, digest) -> Stack:
    older, recent = stack.older, stack.recent + edits
    return Stack(top, cost, rank, (older, recent), "", digest) if len(recent) >= CHUNK else Stack(top, cost, rank, older, recent, digest)


def _accepted(stacks: list[Stack]) -> Stack:
    """The cheapest stack that is complete once missing turns are inserted."""
    ends = []
    for stack in stacks:
        top, inserted = next((t, i) for t, i in _insertions(stack.top) if t in COMPLETE)
        digest = _written(stack, [f"{ROLES[r]}:" for r in inserted]) if inserted else stack.digest
        ends.append((stack.cost + INSERT * len(inserted), stack.rank, "I" * len(inserted), _grown(stack, top, 0, 0, "I" * len(inserted), digest)))
    cost, _, _, best = min(ends, key=lambda e: e[:3])
    return Stack(best.top, cost, 0, best.older, best.recent, best.digest)


class _Conversation:
    """The counts and stacks of a conversation whose turns are read one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.before = conv_id, None
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.stacks = [Stack("", 0, 0, None, "", hashlib.sha256())]

    def read(self, row: dict) -> None:
        turn, role, copies = row["turn"], row["role"], row["copies"]
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        initial = role[:1]
        self.illegal += (self.before is not None and (self.before, initial) not in (("s", "u"), ("u", "a"), ("a", "u"))) + copies - 1
        self.before = initial
        fault = "blank" if row["blank"] else "duplicate" if row["repeated"] else "truncated" if row["truncated"] else None
        again = copies if fault in ("blank", "duplicate") else 1
        self.stacks = _read(self.stacks, role, row["text"], fault, again)
        if fault:
            self.faults[fault] += again
        if copies > again:
            self.stacks = _read(self.stacks, role, row["text"], "duplicate", copies - 1)
            self.faults["duplicate"] += copies - 1

    def result(self) -> dict:
        best = _accepted(self.stacks)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": best.cost,
                "audit": best.edits(), "repaired_sha256": best.digest.hexdigest()}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []
    for batch in batches:
        for part in tables.slices(iter([batch]), 3, 4 << 20):
            for row in part.to_pylist():
                if now is None or row["conv_id"] != now.conv_id:
                    if now:
                        done.append(now.result())
                    now = _Conversation(row["conv_id"])
                now.read(row)
            yield pa.RecordBatch.from_pylist(done, SCHEMA)
            done = []
    if now:
        yield pa.RecordBatch.from_pylist([now.result()], SCHEMA)


SCHEMA = pa.schema([(n, "string" if t == "string" else "int64") for n, t in (c.split() for c in RESULT.split(","))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that repair it.

    A turn is ``blank``, or else a ``duplicate`` of an earlier turn with the same role and text, or else ``truncated``, when
    its last character is no full stop, exclamation or question mark.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles cannot follow each other.  ``audit`` has an initial for every edit in order: Keep, Rerole,
    Delete, Insert.  ``repaired_sha256`` is the digest of the repaired turns as lines of ``role:text``; ``repaired_turns``
    returns them as rows.  Roles count by their initials.

    Turns stand in order of ``turn``, of equals by role and text, nulls first.  A null role or text counts as empty.  Rows
    without a ``conv_id`` are one conversation.  Without turns there is no row.  Other columns are not used.
    """
    order = (F.col("turn").asc_nulls_first(), "role", "text")
    rows = _filled(turns).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])) > 1
    marked = rows.select("conv_id", "turn", "role", "text", "copies", earlier.alias("repeated"), (~F.col("text").rlike(tables.WORD)).alias("blank"),
                         (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z")).alias("truncated"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(_repair, RESULT)


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations as rows of ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and the ``edit`` that made them."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    given = _filled(turns).withColumn("read", F.row_number().over(order))
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit != ''")
    upto = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.select("conv_id", "edit", F.count_if(F.col("edit") != "I").over(upto).alias("read"), F.count_if(F.col("edit") != "D").over(upto).alias("turn"))
    rows = edits.where("edit != 'D'").alias("e").join(
        given.alias("g"), F.col("e.conv_id").eqNullSafe(F.col("g.conv_id")) & (F.col("e.read") == F.col("g.read")) & (F.col("edit") != "I"), "left")
    system = F.max(F.when((F.col("e.turn") == 1) & (F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(Window.partitionBy("e.conv_id"))
    expected = F.when((F.col("e.turn") - system) % 2 == 1, "user").otherwise("assistant")
    return rows.select("e.conv_id", (F.col("e.turn") - 1).cast("long").alias("turn"), F.when(F.col("edit") == "K", F.col("role")).otherwise(expected).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"), "edit")
