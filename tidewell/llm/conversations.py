"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user turn
and an assistant turn, or no turns at all. Its turns are read by an automaton
of four states; every edit costs something, and the cheapest edits are found by
divide and conquer: forward costs of the first half meet backward costs of the
second in the middle, which fixes where the best path crosses, and each half is
solved for itself. So only four costs per level are kept, and one letter per
turn, however long a conversation is.

Texts are not needed to choose the edits. They stream past afterwards, each
conversation led by its list of edits, so no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import settle

#: What the turns kept so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may always follow, and with it the next state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
ENDS = (0, 1 << 60, 1 << 60, 0)
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
#: Faults of a turn. The first two must be deleted.
BLANK, DUPLICATE, TRUNCATED, SOUND = range(4)
#: Conversations up to this many turns are solved in one table.
TABLE = 512
TURNS_AT_ONCE = 1 << 12


def _kept(state: int, initial: str) -> int | None:
    """The state after a kept turn, None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    return NEXT[state] if initial == ("a" if state == USER else "u") else None


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs to the end when turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return costs


def _choices(state: int, initial: str, fault: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of the edits that take up a turn, in the order of their letters."""
    edits = [("D", DELETE, state)]
    if fault in (TRUNCATED, SOUND):
        extra = UNFINISHED if fault == TRUNCATED else 0
        if (kept := _kept(state, initial)) is not None:
            edits.append(("K", extra, kept))
        edits.append(("R", REROLE + extra, NEXT[state]))
    return edits


CHOICES = {(initial, fault): [_choices(s, initial, fault) for s in range(4)] for initial in ("s", "u", "a", "") for fault in range(4)}


def _backward(turns: list[tuple[str, int]], costs: list[int]) -> Iterator[list[int]]:
    """Costs to the end before each turn, from the last turn to the first, given those after the last."""
    for turn in reversed(turns):
        costs = _with_inserts([min(c + costs[t] for _, c, t in edits) for edits in CHOICES[turn]])
        yield costs


def _forward(turns: list[tuple[str, int]], state: int) -> list[int]:
    """Least cost of reaching each state after all turns."""
    costs = [0 if s == state else 1 << 60 for s in range(4)]
    for turn in turns:
        for _ in range(2):
            for s in range(4):
                costs[NEXT[s]] = min(costs[NEXT[s]], costs[s] + INSERT)
        after = [1 << 60] * 4
        for s, edits in enumerate(CHOICES[turn]):
            for _, c, t in edits:
                after[t] = min(after[t], costs[s] + c)
        costs = after
    return costs


def _solve(turns: list[tuple[str, int]], state: int, after: list[int], table: int, audit: list[str]) -> int:
    """Append the least of the cheapest edits to ``audit``; returns the state they end in."""
    if len(turns) > table:
        middle = len(turns) // 2
        for costs in _backward(turns[middle:], after):
            pass
        meet = [f + b for f, b in zip(_forward(turns[:middle], state), costs)]
        crossing = [b if m == min(meet) else 1 << 60 for b, m in zip(costs, meet)]
        state = _solve(turns[:middle], state, crossing, table, audit)
        return _solve(turns[middle:], state, after, table, audit)
    ahead = [after, *_backward(turns, after)]
    for turn in turns:
        here, then = ahead.pop(), ahead[-1]
        while True:
            left = here[state]
            taken = {letter: to for letter, cost, to in CHOICES[turn][state] if cost + then[to] == left}
            if "D" not in taken and INSERT + here[NEXT[state]] == left:
                audit.append("I")
                state = NEXT[state]
                continue
            letter = min(taken)
            audit.append(letter)
            state = taken[letter]
            break
    return state


def cheapest_edits(turns: list[tuple[str, int]], table: int = TABLE) -> tuple[int, str]:
    """(cost, edits) that make the turns, each (initial of its role or '', fault), a sound conversation.

    Edits are K (keep), R (another role), D (delete) and I (insert), in order;
    of equally cheap ones the first in ASCII order counts.
    """
    end, audit = _with_inserts(list(ENDS)), []
    state = _solve(turns, NOTHING, end, table, audit)
    while state not in (NOTHING, ASSISTANT):
        audit.append("I")
        state = NEXT[state]
    return _cost(turns, audit), "".join(audit)


def _cost(turns: list[tuple[str, int]], audit: list[str]) -> int:
    rows = iter(turns)
    total = 0
    for letter in audit:
        if letter == "I":
            total += INSERT
        else:
            fault = next(rows)[1]
            total += DELETE if letter == "D" else (letter == "R") * REROLE + (fault == TRUNCATED) * UNFINISHED
    return total


def _groups(keys: np.ndarray) -> list[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return list(zip(cuts, cuts[1:]))


REPORT = "conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns, which arrive in order."""
    def report(conv: int, turns: list, numbers: list[int | None]) -> tuple:
        faults = [f for _, f in turns]
        known = [n for n in numbers if n is not None]
        gaps = known[-1] - known[0] + 1 - len(known) if known else 0
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        return (conv, len(turns), gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(turns))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 9
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:8]] + [pa.array(columns[8], pa.string())],
                                          [c.split()[0] for c in REPORT.split(", ")])

    conv, turns, numbers, done = None, [], [], []
    for batch in batches:
        keys = batch.column("conv_id").to_numpy(zero_copy_only=False)
        pairs = list(zip(batch.column("initial").to_pylist(), batch.column("fault").to_pylist()))
        turn = batch.column("turn").to_pylist()
        for a, b in _groups(keys):
            if conv is not None and keys[a] != conv:
                done.append(report(conv, turns, numbers))
                turns, numbers = [], []
            conv = int(keys[a])
            turns += pairs[a:b]
            for n in turn[a:b]:  # in order, so equal numbers are neighbours
                if not numbers or numbers[-1] != n:
                    numbers.append(n)
        if len(done) >= TURNS_AT_ONCE:
            yield table(done)
            done = []
    if conv is not None:
        done.append(report(conv, turns, numbers))
    yield table(done)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits that lead each conversation to the turns that follow."""
    conv, audit, at, state, place = None, "", 0, NOTHING, 0
    out: list[tuple] = []

    def inserted():
        nonlocal at, state, place
        while at < len(audit) and audit[at] == "I":
            state = NEXT[state]
            out.append((conv, place, ROLE[state], "", "I"))
            at, place = at + 1, place + 1

    for batch in batches:
        for key, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                conv, audit, at, state, place = key, edits, 0, NOTHING, 0
            else:
                letter = audit[at]
                at += 1
                if letter != "D":
                    state = SYSTEM if letter == "K" and role[:1] == "s" else NEXT[state]
                    out.append((conv, place, role if letter == "K" else ROLE[state], text, letter))
                    place += 1
            inserted()
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                                         ["conv_id", "place", "role", "text", "edit"])
        out = []


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per conversation of its ``role:text`` lines."""
    conv, digest, done = None, None, []
    for batch in batches:
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if key != conv:
                if conv is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if len(done) >= TURNS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])
            done = []
    if conv is not None:
        done.append((conv, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])


class Repair:
    """The cheapest repair of every conversation in a table of turns.

    ``turns`` has conv_id, turn, role and text. Turns stand in order of
    ``turn``, nulls first; those with one number in order of role and text. A
    null role or text counts as empty; other columns are ignored. A turn's
    first fault counts: blank (no text but white space), duplicate (role and
    text stood before in the conversation), truncated (does not end in a full
    stop, exclamation or question mark).

    ``reports`` has one row per conversation: turns, gaps (numbers missing
    between the first and last turn), blank, duplicate, truncated, illegal
    (neighbours out of sequence), cost and audit (the edits, see
    :func:`cheapest_edits`).
    """

    def __init__(self, turns: DataFrame):
        text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
        self._turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                                   F.md5(text.cast("binary")).alias("hash")).filter("conv_id IS NOT NULL")
        slim = settle(self._turns.select(
            "conv_id", "turn", "role", "hash", (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
            (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated")), "turns")
        # Equal turns combine before they are shuffled, so a turn repeated without end is no burden.
        same = ["conv_id", "role", "hash"]
        first = (slim.groupBy(*same).agg(F.count("*").alias("times"), F.min(F.struct("turn")).alias("first"))
                 .filter("times > 1").drop("times"))
        twins = slim.groupBy(*same, "turn").agg(F.count("*").alias("times"), F.first("blank").alias("blank"),
                                               F.first("truncated").alias("truncated"))
        later = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
        initial = F.substring("role", 1, 1)
        fault = lambda again: (F.when(F.col("blank"), BLANK).when(again, DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND))
        coded = (twins.join(first, same, "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
                 .select("conv_id", "turn", "role", "hash", "copy", F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"),
                         fault(later | (F.col("copy") > 1)).cast("int").alias("fault")))
        self.reports = settle(coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "hash", "copy")
                              .select("conv_id", "turn", "initial", "fault").mapInArrow(_reports, REPORT), "repairs")

    def repaired(self) -> DataFrame:
        """The turns of the repaired conversations: conv_id, place (from 0), role, text and edit.

        Inserted turns have an empty text. Rows of a conversation lie together, in order of place.
        """
        edits = self.reports.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                                    F.lit("").alias("text"), F.lit("").alias("hash"), "audit")
        turns = self._turns.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "hash", F.lit(None).cast("string").alias("audit"))
        return (edits.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "hash")
                .select("conv_id", "audit", "role", "text")
                .mapInArrow(_repaired, "conv_id long, place long, role string, text string, edit string"))

    def digests(self) -> DataFrame:
        """(conv_id, repaired_sha256) over the ``role:text`` lines of each conversation that has turns left."""
        return self.repaired().mapInArrow(_digests, "conv_id long, repaired_sha256 string")
