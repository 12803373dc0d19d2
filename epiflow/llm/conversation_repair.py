"""Repair of damaged conversations at the lowest cost of edits.

A sound conversation may open with a system turn and then alternates between user and assistant,
the assistant last. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. The cheapest edits are found by iterative-deepening A*: a depth-first search in the ASCII
order of the edits' initials, under a cost bound that rises until a path is accepted. States that
failed are remembered with the cost that they lack at least.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
BLANK_CHARS = " \t\n\v\f\r"
# Turns at the end of a conversation that are solved before the search starts further ahead.
STRIDE = 16
ADJACENT = {"su", "ua", "au"}

# States between turns: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_COMPLETE = (_START, _ASSISTANT)
# The next turn that edits can make in each state, as its initial and the state after it.
_NEXT = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
_ROLES = {"u": "user", "a": "assistant"}

SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Search:
    """The edits of one conversation, given each turn's role initial and fault."""

    def __init__(self, turns: list[tuple[str, str]]):
        self.turns = turns
        # A cost from each turn on that no choice of roles avoids.
        self.least = [0] * (len(turns) + 1)
        self.lacking: dict[tuple[int, int], int] = {}  # for states that failed, what they need at least
        self.solved: set[tuple[int, int]] = set()

    def _estimate(self, first: int, last: int) -> None:
        """Carry the least cost from turn ``last`` back to ``first``."""
        for i in range(last - 1, first - 1, -1):
            fault = self.turns[i][1]
            self.least[i] = self.least[i + 1] + (DELETE if fault in ("blank", "duplicate") else min(TRUNCATED, DELETE) if fault else 0)

    def _lower_bound(self, state: tuple[int, int]) -> int:
        return self.lacking.get(state, self.least[state[0]])

    def _edits(self, state: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Initial, cost and next state of each edit that is possible, in ASCII order."""
        i, after = state
        initial, then = _NEXT[after]
        if i < len(self.turns):
            yield "D", DELETE, (i + 1, after)
        yield "I", INSERT, (i, then)
        if i < len(self.turns):
            role, fault = self.turns[i]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                if role == initial:
                    yield "K", extra, (i + 1, then)
                elif role == "s" and after == _START:
                    yield "K", extra, (i + 1, _SYSTEM)
                yield "R", REROLE + extra, (i + 1, then)

    def _within(self, start: tuple[int, int], bound: int) -> str | None:
        """The first path from ``start`` that costs ``bound`` at most, or None.

        It leads to the end of the conversation or to a state whose cost is known.
        """
        path: list[str] = []
        # Each open state, what may still be spent, its untried edits and the least that the tried ones need.
        open_states: list[list] = [[start, bound, self._edits(start), float("inf")]]
        while open_states:
            state, left, edits, _ = here = open_states[-1]
            if state in self.solved or (state[0] == len(self.turns) and state[1] in _COMPLETE):
                return "".join(path)
            for initial, cost, then in edits:
                needed = cost + self._lower_bound(then)
                if needed <= left:
                    path.append(initial)
                    open_states.append([then, left - cost, self._edits(then), float("inf")])
                    break
                here[3] = min(here[3], needed)
            else:
                self.lacking[state] = max(self._lower_bound(state), here[3])
                open_states.pop()
                if open_states:
                    path.pop()
                    before = open_states[-1]
                    before[3] = min(before[3], before[1] - left + self.lacking[state])
        return None

    def _deepened(self, start: tuple[int, int]) -> tuple[int, str]:
        while (path := self._within(start, bound := self._lower_bound(start))) is None:
            pass
        self.lacking[start] = bound
        return bound, path

    def cheapest(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits, the first of them in ASCII order.

        Long conversations are solved from the end, a few turns more at a time, so that each
        search soon meets states whose cost is known and the work grows with the length only.
        """
        last = len(self.turns)
        for i in range(last - STRIDE, 0, -STRIDE):
            self._estimate(i, last)
            self.least[i] = min([self._deepened((i, after))[0] for after in _NEXT])
            self.solved, last = {(i, after) for after in _NEXT}, i
        self._estimate(0, last)
        self.solved = set()
        return self._deepened((0, _START))


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the cheapest repair of a conversation.

    ``turns`` has each turn's role initial and its fault: ``blank``, ``duplicate``, ``truncated``
    or an empty text. Blank and repeated turns have to go; truncated ones that stay cost extra. Of
    equally cheap repairs the one whose initials come first in ASCII order is taken.
    """
    return _Search(turns).cheapest()


def applied(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a conversation after the edits of ``audit``."""
    turns, after = iter(turns), _START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s":
            after = _SYSTEM
        else:
            initial, after = _NEXT[after]
            role = role if edit == "K" else _ROLES[initial]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _summary(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    """The summary of one conversation; of its texts only digests are held."""
    seen: set[bytes] = set()
    turns: list[tuple[str, str]] = []
    numbers: set[int] = set()
    for _, turn, role, text in rows:
        if turn is not None:
            numbers.add(turn)
        end = text.rstrip(BLANK_CHARS)[-1:]
        known = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        turns.append((role[:1], "blank" if not end else "duplicate" if known in seen else "" if end in ".!?" else "truncated"))
        seen.add(known)
    cost, audit = cheapest_edits(turns)
    faults = [fault for _, fault in turns]
    illegal = sum(a[0] + b[0] not in ADJACENT for a, b in zip(turns, turns[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return conv_id, gaps, *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")), illegal, cost, audit


def _table(rows: Iterable[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """Turns with each conversation in one task, its turns in order."""
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *order)


def _plain(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )


def repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``conversations`` has the columns ``conv_id, turn, role, text``; more are ignored. Turns count
    in the order of ``turn``, NULL first, equal ones by role and text. A NULL role or text counts
    as a space, and rows with a NULL ``conv_id`` as one conversation. ``gaps`` are turn numbers
    missing between the first and the last; ``blank``, ``duplicate`` (role and text seen earlier)
    and ``truncated`` (no end mark) count turns by their first fault; ``illegal`` counts neighbours
    that may not follow each other. ``cost`` and ``audit``: see ``cheapest_edits``.
    """
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in SUMMARY.split(", "))])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _table((_summary(conv_id, rows) for conv_id, rows in groupby(_rows(batches), key=itemgetter(0))), schema)

    return _in_order(_plain(conversations)).mapInArrow(summarize, SUMMARY)


def repaired_turns(conversations: DataFrame, summaries: DataFrame) -> DataFrame:
    """The turns of each conversation after its repair: ``conv_id, turn, role, text``.

    ``summaries`` comes from ``repairs`` on the same rows. Turns are numbered anew from 0 and come
    in order, a conversation's next to each other. Texts stream through; none are held back.
    """
    audits = summaries.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    turns = _plain(conversations).withColumn("audit", F.lit(None).cast("string")).unionByName(audits)
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            audit = next(group)[4]
            for n, (role, text) in enumerate(applied((row[2:4] for row in group), audit)):
                yield conv_id, n, role, text

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _table(edited(_rows(batches)), schema, size=500)

    return _in_order(turns, F.col("audit").isNull()).mapInArrow(repair, "conv_id long, turn long, role string, text string")


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from turns as ``repaired_turns`` gives them."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            digest = sha256()
            for _, n, role, text in group:
                digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return turns.mapInArrow(lambda batches: _table(digests(_rows(batches)), schema), "conv_id long, sha256 string")
