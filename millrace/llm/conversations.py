"""Repair of conversations with lost, repeated, empty or cut turns.

A well-formed conversation is an optional system message followed by pairs of a user's and an
assistant's message.  Every way to get there from the turns at hand is a path through a
lattice: one step for each turn (keep it, give it another role, delete it) or between turns
(insert an empty message), where the last role so far decides what may follow.  The cheapest
path is searched from both ends at once; paths of equal cost are settled by the letters of
their edits.

Turns are ordered over the whole corpus and searched in blocks of bounded size, so a
conversation of any length is no single task's work.  Where a conversation crosses a border
between blocks, each block finds the best path for every role before and after it, and the
paths are joined afterwards, without the texts.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.sinks import materialize

_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# The last message so far: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_MADE = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_MADE_AFTER = {last: [p for p, made in _MADE.items() if made == last] for last in range(4)}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_WHOLE = (NONE, ASSISTANT)

# Edits by their letters; a kept system message has one of its own until the audit is final.
DELETE, INSERT, KEEP, KEEP_SYSTEM, REROLE = "DIKLR"
_DELETE_COST, _INSERT_COST, _REROLE_COST, _TRUNCATED_COST = 3, 2, 2, 1

_BLOCK_BITS = 9

Turn = tuple[str, str | None]  # initial of the role, fault
Path = tuple[int, str]  # cost, letters of the edits


def cheapest_edits(turns: Sequence[Turn], start: int = NONE, goals: Sequence[int] = _WHOLE) -> Path | None:
    """The cheapest edits from ``start`` to one of ``goals``; of equally cheap ones the first by letters."""
    end = len(turns)
    ahead: dict[tuple[int, int], Path] = {(0, start): (0, "")}
    behind: dict[tuple[int, int], Path] = {(end, goal): (0, "") for goal in goals}
    front = [(0, "", (0, start))]
    back = [(0, -end, (end, goal)) for goal in goals]
    best = 0 if (0, start) in behind else float("inf")

    def reach(own: dict, other: dict, node: tuple[int, int], path: Path) -> bool:
        nonlocal best
        if node in own and own[node] <= path:
            return False
        own[node] = path
        if node in other:
            best = min(best, path[0] + other[node][0])
        return True

    # Paths that still can tie with the best are followed until they meet too.
    while front and back and front[0][0] + back[0][0] <= best:
        if front[0][0] <= back[0][0]:
            cost, edits, (at, last) = heapq.heappop(front)
            if ahead[at, last] != (cost, edits):
                continue
            steps = [(INSERT, _INSERT_COST, (at, _MADE[last]))]
            if at < end:
                initial, fault = turns[at]
                steps.append((DELETE, _DELETE_COST, (at + 1, last)))
                if fault not in (BLANK, DUPLICATE):
                    cut = _TRUNCATED_COST if fault else 0
                    steps.append((REROLE, _REROLE_COST + cut, (at + 1, _MADE[last])))
                    if (last, initial) in _KEPT:
                        steps.append((KEEP_SYSTEM if initial == "s" else KEEP, cut, (at + 1, _KEPT[last, initial])))
            for letter, more, node in steps:
                if reach(ahead, behind, node, (cost + more, edits + letter)):
                    heapq.heappush(front, (cost + more, edits + letter, node))
        else:
            # Of equal costs the later turn first: all that follows a node is known before it is left.
            cost, _, (at, last) = heapq.heappop(back)
            known, edits = behind[at, last]
            if known != cost:
                continue
            steps = [(INSERT, _INSERT_COST, (at, p)) for p in _MADE_AFTER[last]]
            if at:
                initial, fault = turns[at - 1]
                steps.append((DELETE, _DELETE_COST, (at - 1, last)))
                if fault not in (BLANK, DUPLICATE):
                    cut = _TRUNCATED_COST if fault else 0
                    steps += [(REROLE, _REROLE_COST + cut, (at - 1, p)) for p in _MADE_AFTER[last]]
                    keep = KEEP_SYSTEM if initial == "s" else KEEP
                    steps += [(keep, cut, (at - 1, p)) for p in range(4) if _KEPT.get((p, initial)) == last]
            for letter, more, node in steps:
                if reach(behind, ahead, node, (cost + more, letter + edits)):
                    heapq.heappush(back, (cost + more, -node[0], node))
    crossings = [node for node in ahead if node in behind and ahead[node][0] + behind[node][0] == best]
    return min(((int(best), ahead[node][1] + behind[node][1]) for node in crossings), default=None)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _illegal(pairs: Iterator[tuple[str, str]]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in pairs)


_PIECE = "conv long, first_at long, turns int, illegal int, initials string, paths array<struct<before: int, after: int, cost: int, edits: string>>"


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best paths through each block's part of a conversation."""
    for _, block in groupby(_rows(batches), key=lambda row: row[0]):
        pieces = [(conv, list(own)) for conv, own in groupby(block, key=lambda row: row[1])]
        out = []
        for k, (conv, own) in enumerate(pieces):
            turns = [(initial, fault) for _, _, _, initial, fault in own]
            # Only the first and the last conversation of a block can go on outside of it.
            starts = range(4) if k == 0 else (NONE,)
            goals = [(q,) for q in range(4)] if k == len(pieces) - 1 else [_WHOLE]
            paths = [
                {"before": start, "after": goal[0], "cost": path[0], "edits": path[1]}
                for start in starts for goal in goals for path in [cheapest_edits(turns, start, goal)] if path
            ]
            initials = [initial for initial, _ in turns]
            out.append((conv, own[0][2], len(own), _illegal(zip(initials, initials[1:])), initials[0][:1].ljust(1) + initials[-1][:1].ljust(1), paths))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("conv", "first_at", "turns", "illegal", "initials", "paths"), row)) for row in out], schema=_PIECE_SCHEMA
        )


_PIECE_SCHEMA = pa.schema([
    ("conv", pa.int64()), ("first_at", pa.int64()), ("turns", pa.int32()), ("illegal", pa.int32()), ("initials", pa.string()),
    ("paths", pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int32()), ("edits", pa.string())]))),
])
_EDIT = "conv long, at long, messages array<struct<role: string, own: boolean>>, illegal long, cost long, audit string"
_EDIT_SCHEMA = pa.schema([
    ("conv", pa.int64()), ("at", pa.int64()), ("messages", pa.list_(pa.struct([("role", pa.string()), ("own", pa.bool_())]))),
    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
])


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What becomes of each turn; a conversation's last turn also carries its cost and audit."""
    out = []
    for conv, pieces in groupby(_rows(batches), key=lambda row: row[0]):
        alive: dict[int, Path] = {NONE: (0, "")}
        settled, places, illegal, before = [], [], 0, None
        for _, first_at, turns, inside, initials, paths in pieces:
            places.append(range(first_at, first_at + turns))
            illegal += inside + (before is not None and _illegal([(before, initials[0])]))
            before = initials[1]
            reached: dict[int, Path] = {}
            for p in paths:
                if p["before"] in alive:
                    cost, edits = alive[p["before"]]
                    path = (cost + p["cost"], edits + p["edits"])
                    reached[p["after"]] = min(reached.get(p["after"], path), path)
            # What all paths have in common needn't be compared again.
            shared = os.path.commonprefix([edits for _, edits in reached.values()])
            settled.append(shared)
            alive = {last: (cost, edits[len(shared):]) for last, (cost, edits) in reached.items()}
        cost, edits = min(alive[last] for last in _WHOLE if last in alive)
        audit = "".join(settled) + edits

        last, messages = NONE, []
        turns = (at for place in places for at in place)
        for letter in audit:
            if letter in (INSERT, REROLE):
                last = _MADE[last]
                messages.append({"role": _ROLE[last], "own": letter == REROLE})
            elif letter in (KEEP, KEEP_SYSTEM):
                last = SYSTEM if letter == KEEP_SYSTEM else _MADE[last]
                messages.append({"role": None, "own": True})
            if letter != INSERT:
                if len(out) > 10_000:
                    yield pa.RecordBatch.from_pylist(out, schema=_EDIT_SCHEMA)
                    out = []
                out.append({"conv": conv, "at": next(turns), "messages": messages})
                messages = []
        out[-1]["messages"] += messages
        out[-1] |= {"illegal": illegal, "cost": cost, "audit": audit.replace(KEEP_SYSTEM, KEEP)}
    yield pa.RecordBatch.from_pylist(out, schema=_EDIT_SCHEMA)


class Repair(NamedTuple):
    """``summary``: one row per conversation.  ``messages``: the repaired conversations."""

    summary: DataFrame
    messages: DataFrame


def _fault(text: Column, first: Column) -> Column:
    shown = F.rtrim(text, F.lit(_SPACE))
    cut = ~F.substring(shown, -1, 1).isin(".", "!", "?")
    return F.when(shown == "", BLANK).when(first.isNull(), DUPLICATE).when(cut, TRUNCATED)


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Bring conversations into the form of an optional system message and pairs of user and assistant.

    A conversation's rows are taken by turn, those without a number first, and rows with one
    number by role and text.  A row's first fault counts: ``blank`` without a visible character,
    ``duplicate`` if its role and text came before, ``truncated`` if the last visible character
    is none of ``.!?``.  Blank and duplicate rows are deleted.  Deleting costs 3, inserting an
    empty message or changing a role 2, and keeping a truncated row 1.

    ``summary`` has ``<conv_col>``, ``gaps`` (turn numbers missing between the first and the
    last), the rows with each fault, ``illegal`` (neighbours whose roles don't follow each
    other), ``cost``, and ``audit``: the initials of the cheapest edits (Keep, Rerole, Delete,
    Insert), of equally cheap ones the first by letters.  ``messages`` has ``<conv_col>, at,
    place, role, text``, in order of the two numbers.

    Null roles and texts count as empty.  Rows without a conversation are left out.
    """
    named = [F.col(c).cast(t).alias(n) for c, t, n in ((conv_col, "long", "conv"), (turn_col, "long", "turn"))]
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    # Row numbers keep equal rows apart, so that any number of them can be split over tasks.
    rows = materialize(turns.select(*named, *texts, F.monotonically_increasing_id().alias("row")).where("conv is not null"), "turns")
    earliest = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "row"))
    first = rows.groupBy("conv", "role", "text").agg(earliest["row"].alias("row")).select("row", F.lit(True).alias("first"))
    in_order = ["conv", F.asc_nulls_first("turn"), "role", "text", "row"]
    ordered = materialize(
        rows.join(first, "row", "left").select("conv", "turn", "role", "text", "row", _fault(F.col("text"), F.col("first")).alias("fault"))
        .repartitionByRange(*in_order).sortWithinPartitions(*in_order).withColumn("at", F.monotonically_increasing_id()),
        "ordered_turns",
    )
    pieces = (
        ordered.select(F.shiftright("at", _BLOCK_BITS).alias("block"), "conv", "at", F.substring("role", 1, 1).alias("initial"), "fault")
        .repartition("block").sortWithinPartitions("at").mapInArrow(_search_blocks, _PIECE)
    )
    edits = materialize(
        pieces.repartition("conv").sortWithinPartitions("conv", "first_at").mapInArrow(_join_pieces, _EDIT), "edits"
    )
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    counted = ordered.groupBy("conv", "turn").agg(*faults).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)],
    )
    summary = counted.join(edits.where("audit is not null").select("conv", "illegal", "cost", "audit"), "conv")
    messages = ordered.join(edits.select("at", F.posexplode("messages").alias("place", "message")), "at").select(
        F.col("conv").alias(conv_col), "at", "place", F.coalesce("message.role", "role").alias("role"),
        F.when(F.col("message.own"), F.col("text")).otherwise("").alias("text"),
    )
    return Repair(summary.withColumnRenamed("conv", conv_col), messages)


def digests(messages: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``<conv_col>, sha256`` of each repaired conversation, its messages as ``role:text`` lines.

    Texts are read one after another, never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv, lines in groupby(_rows(batches), key=lambda row: row[0]):
            digest = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            done.append({"conv": conv, "sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("conv", pa.int64()), ("sha256", pa.string())]))

    lines = messages.select(F.col(conv_col).alias("conv"), "at", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = lines.repartition("conv").sortWithinPartitions("conv", "at", "place").select("conv", "line")
    return in_order.mapInArrow(run, "conv long, sha256 string").withColumnRenamed("conv", conv_col)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text for each id in ``conversations``.

    A conversation that has no turns left needs no edits and repairs to nothing.
    """
    summary, messages = repair(turns)
    found = conversations.select("conv_id").distinct().join(summary, "conv_id", "left").join(digests(messages), "conv_id", "left")
    numbers = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    return found.select(
        "conv_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
