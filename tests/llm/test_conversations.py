"""Conversation repair against trying all edits.  All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from millrace.llm import conversations
from millrace.llm.conversations import cheapest_edits, repair, repair_report


def faults(rows: list[tuple]) -> list[str | None]:
    seen, out = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append(
            "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        )
        seen.add((role, text))
    return out


def all_edits(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Least (cost, letters) and the repaired lines, over every reachable list of roles, turn by turn."""
    pattern = re.compile("(s?(ua)+)?")
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}

    def inserted(states):
        # Two insertions in a row at most change what may follow, a third pair never pays.
        for _ in range(3):
            for last, (cost, audit, lines) in list(states.items()):
                for role in follows[last]:
                    if role != "s":
                        new = (cost + 2, audit + "I", lines + [full[role] + ":"])
                        if role not in states or new[:2] < states[role][:2]:
                            states[role] = new
        return states

    states = inserted({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults(rows)):
        options = []
        for last, (cost, audit, lines) in states.items():
            options.append((last, (cost + 3, audit + "D", lines)))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[:1] in follows[last]:
                    options.append((role[0], (cost + extra, audit + "K", lines + [f"{role}:{text}"])))
                for other in follows[last].replace("s", ""):
                    options.append((other, (cost + 2 + extra, audit + "R", lines + [f"{full[other]}:{text}"])))
        states = {}
        for last, new in options:
            if last not in states or new[:2] < states[last][:2]:
                states[last] = new
        states = inserted(states)
    best = min((states[last] for last in ("", "a") if last in states), key=lambda s: s[:2])
    assert pattern.fullmatch("".join(line[0] for line in best[2]))
    return best


def made_up(seed: int, turns: int) -> list[tuple]:
    rng = random.Random(seed)
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
    text = lambda: rng.choice(["", " \t", "Fine.", "Yes", "é!", "a\nb?", "Who are you?", "%d." % rng.random()])
    return [(rng.choice([None, *range(2 * turns)]), role(), text()) for _ in range(turns)]


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))


@pytest.mark.parametrize("turns", [0, 1, 2, 3, 5, 8, 13])
def test_search_finds_the_cheapest_edits(turns):
    for seed in range(150):
        rows = in_order(made_up(seed, turns))
        cost, audit, _ = all_edits(rows)
        found = cheapest_edits([(role[:1], fault) for (_, role, _), fault in zip(rows, faults(rows))])
        assert (found[0], found[1].replace("L", "K")) == (cost, audit)


@pytest.mark.parametrize("bits", [1, 2, 9])
def test_report_equals_trying_all_edits(spark, monkeypatch, bits):
    # Blocks of two and four turns cut most conversations.
    monkeypatch.setattr(conversations, "_BLOCK_BITS", bits)
    talks = {i: made_up(i, i % 9) for i in range(60)} | {99: made_up(5, 120)}
    rows = [(i, *row) for i, talk in talks.items() for row in talk]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    for i, talk in talks.items():
        own = in_order(talk)
        found, numbers = faults(own), {t for t, _, _ in own if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, lines = all_edits(own)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert got[i] == (gaps, *[found.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest), i


def test_odd_tables(spark):
    schema = "conv_id int, turn int, role string, text string, at string, conv string, fault int"
    empty = repair(spark.createDataFrame([], schema))
    assert empty.summary.collect() == [] and empty.messages.collect() == []
    rows = [(1, 0, "user", "Hello.", "x", "y", 1), (1, 1, None, None, "x", "y", 1), (None, 0, "user", "Hello.", None, None, None)]
    summary, messages = repair(spark.createDataFrame(rows, schema))
    assert [(r["conv_id"], r["blank"], r["cost"], r["audit"]) for r in summary.collect()] == [(1, 1, 5, "KDI")]
    assert [(r["role"], r["text"]) for r in messages.orderBy("at", "place").collect()] == [("user", "Hello."), ("assistant", "")]
