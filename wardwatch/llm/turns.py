"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted; the cheapest sequence of such edits
is found by depth-first branch-and-bound.  A node is a turn together with the
role before it.  An explicit stack holds the open prefixes, a lower bound on
what the remaining turns cost prunes against the best complete repair so far,
and a table per node drops every prefix that a cheaper one has reached before.
The search ends when no prefix is left, so the result is optimal.

Faults are judged in turn order, and the first that holds counts: *blank* (no
character but white space), *duplicate* (role and text stood earlier in the
conversation), *truncated* (the last character is no ``.``, ``!`` or ``?``).

Defined results: a null role or text counts as one space; turns without a
number come first; turns that share a number are ordered by role and text;
repeated rows are turns of their own, so the later ones are duplicates.  A null
``conv_id`` is a conversation like others.  A very long conversation is
searched in sections of bounded size, one after the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
SOUND_ENDS = (START, AFTER_ASSISTANT)

# Role initials that may follow each state, and the state they lead to.
FOLLOWS = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
           AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
ROLE_NAMES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

SECTION = 16
"""Turns searched at once; shorter conversations are searched whole."""

WHITE_SPACE = " \t\n\x0b\f\r"

Prefix = tuple[int, str, str, int]
"""Cost, edits, role initials after the edits ("-" for a deleted turn), and the state it set out from."""


def repair(turns: str, entries: dict[int, Prefix], whole: bool) -> dict[int, Prefix]:
    """The cheapest edits of ``turns`` for every state they can end in, ties to the least edits in ASCII order.

    ``turns`` has two characters a turn: its fault (``b``, ``d``, ``t`` or
    ``-``) and its role initial.  ``entries`` holds the prefix of earlier turns
    per state.  With ``whole`` set, only the best sound end is kept.
    """
    n = len(turns) // 2
    faults, roles = turns[::2], turns[1::2]
    least = [0] * (n + 1)  # lower bound on the cost from each turn on
    for i in range(n - 1, -1, -1):
        own = DELETE_COST if faults[i] in "bd" else TRUNCATED_COST if faults[i] == "t" else 0
        if roles[i] not in "sua":
            own = max(own, REROLE_COST)
        least[i] = least[i + 1] + own
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    ends: dict[int, Prefix] = {}
    stack = [(0, state, entry) for state, entry in sorted(entries.items(), key=lambda e: e[1][:2], reverse=True)]
    while stack:
        i, state, (cost, edits, initials, origin) = stack.pop()
        if (i, state) in reached and reached[i, state] <= (cost, edits):
            continue
        if whole and ends:
            best = next(iter(ends.values()))
            if (cost + least[i], edits) > (best[0], best[1][:len(edits)]):
                continue
        reached[i, state] = cost, edits
        options = []
        if i == n:
            if not whole:
                ends[state] = cost, edits, initials, origin
            elif state in SOUND_ENDS and (not ends or (cost, edits) < next(iter(ends.values()))[:2]):
                ends = {state: (cost, edits, initials, origin)}
        else:
            options.append((DELETE_COST, DELETE, "-", i + 1, state))
            if faults[i] not in "bd":
                extra = TRUNCATED_COST if faults[i] == "t" else 0
                if (after := FOLLOWS[state].get(roles[i])) is not None:
                    options.append((extra, KEEP, roles[i], i + 1, after))
                options += [(extra + REROLE_COST, REROLE, r, i + 1, s) for r, s in FOLLOWS[state].items() if r != "s"]
        options += [(INSERT_COST, INSERT, r, i, s) for r, s in FOLLOWS[state].items() if r != "s"]
        for more, edit, role, j, after in sorted(options, reverse=True):  # the cheapest is taken up first
            stack.append((j, after, (cost + more, edits + edit, initials + role, origin)))
    return ends


@lru_cache(100_000)
def repair_whole(turns: str) -> Prefix:
    """The repair of a conversation that is searched whole; many have the same faults and roles."""
    return next(iter(repair(turns, {START: (0, "", "", START)}, True).values()))


class Conversation:
    """One conversation whose turns arrive in order; holds a section of them and the open repairs before it."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.distinct = 0
        self.before = None
        self.codes: list[str] = []
        self.rows: list[tuple[str, str]] = []
        self.entries: dict[int, Prefix] = {START: (0, "", "", START)}
        self.digests = {START: (hashlib.sha256(), True)}
        self.settled: list[tuple[str, str]] = []

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None:
            self.distinct += turn != self.last
            self.first = turn if self.first is None else self.first
            self.last = turn
        initial = role[:1]
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in LEGAL_NEIGHBOURS:
            self.counts["illegal"] += 1
        self.before = initial
        if len(self.rows) == SECTION:
            self._close_section()
        self.codes.append((fault[:1] or "-") + (initial or " "))
        self.rows.append((role, text))

    def _close_section(self) -> None:
        """Carry the cheapest repair per state on, with the digest of what it keeps."""
        ends = repair("".join(self.codes), self.entries, False)
        self.digests = {s: self._digest(e) for s, e in ends.items()}
        shared = len(os.path.commonprefix([e[1] for e in ends.values()]))
        shared = min(shared, len(os.path.commonprefix([e[2] for e in ends.values()])))
        edits, initials = next(iter(ends.values()))[1:3]
        self.settled.append((edits[:shared], initials[:shared]))
        self.entries = {s: (e[0], e[1][shared:], e[2][shared:], s) for s, e in ends.items()}
        self.codes, self.rows = [], []

    def _digest(self, end: Prefix):
        """Digest of the repaired turns so far, and whether there are none."""
        sha, empty = self.digests[end[3]]
        sha = sha.copy()
        done = len(self.entries[end[3]][1])
        rows = iter(self.rows)
        for edit, initial in zip(end[1][done:], end[2][done:]):
            role, text = next(rows) if edit != INSERT else ("", "")
            if edit == DELETE:
                continue
            role = role if edit == KEEP else ROLE_NAMES[initial]
            sha.update((("" if empty else "\n") + role + ":" + text).encode())
            empty = False
        return sha, empty

    def result(self) -> dict:
        codes = "".join(self.codes)
        end = repair_whole(codes) if not self.settled else next(iter(repair(codes, self.entries, True).values()))
        return self.counts | {
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.distinct,
            "cost": end[0],
            "audit": "".join(e for e, _ in self.settled) + end[1],
            "roles": "".join(r for _, r in self.settled) + end[2],
            "repaired_sha256": self._digest(end)[0].hexdigest(),
        }


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "roles string, repaired_sha256 string")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report per conversation; a conversation's rows are adjacent and may span batches."""
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in REPORT.split(", ")])
    key, current = None, None
    for batch in batches:
        done = []
        for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv != key:
                if current is not None:
                    done.append({"conv_id": key} | current.result())
                key, current = conv, Conversation()
            current.add(turn, role, text, fault)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": key} | current.result()], schema)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` of every turn, each conversation in order within one partition."""
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(last == "", "blank").when(seen > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return (rows.repartition("conv_id").withColumn("fault", F.coalesce(fault, F.lit("")))
            .sortWithinPartitions("conv_id", *order))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns, one row per conversation.

    ``audit`` has one letter per edit, in order: K keep, R give another role,
    D delete, I insert.  ``roles`` has the role initial that each edit leaves,
    ``-`` for a deleted turn.  ``gaps`` counts turn numbers that are missing.
    """
    return ordered_turns(conversations).mapInArrow(_reports, REPORT)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id, turn, role, text``, numbered from 0."""
    edits = repair_report(conversations).select("conv_id", "roles", F.posexplode(F.split("audit", "")).alias("at", "edit"))
    edits = edits.where("edit != ''").withColumn("initial", F.substring("roles", F.col("at") + 1, F.lit(1))).drop("roles")
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.withColumns({
        "source": F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(so_far)),
        "number": F.count_if(F.col("edit") != DELETE).over(so_far) - 1})
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = ordered_turns(conversations).select("conv_id", "role", "text", F.row_number().over(in_order).alias("source"))
    kept = edits.where(F.col("edit") != DELETE).alias("e").join(
        rows.alias("r"), F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.source") == F.col("r.source")), "left")
    role = F.when(F.col("edit") == KEEP, F.col("r.role")).when(F.col("initial") == "u", "user").otherwise("assistant")
    return kept.select("e.conv_id", F.col("number").alias("turn"), role.alias("role"),
                       F.coalesce("r.text", F.lit("")).alias("text"))
