"""Benchmark passages are found whole and edited; clean documents are left alone."""

from __future__ import annotations

import pickle
import random

from millrace.llm.decontamination import Items, _verified, find_passages, nearest_end, normalise


def edit_distance_to_part(pattern: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ti", "on", "er", "the", "ä", "in", "sh"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice([[], [chars[at], "x"], ["q"]])
    return "".join(chars)


def test_edit_distance_against_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        pattern = bytes(rng.choices(b"abc", k=rng.randint(1, 70)))
        text = bytes(rng.choices(b"abc", k=rng.randint(0, 90)))
        assert nearest_end(pattern, text)[0] == edit_distance_to_part(pattern, text)


def test_recall_of_heavily_edited_items():
    rng = random.Random(7)
    items = [words(rng, n) for n in (15, 30, 40, 80) for _ in range(150)]
    known = Items(list(range(len(items))), [normalise(t) for t in items], 0.05)
    missed = 0
    for i, text in enumerate(items):
        changed = normalise(edited(rng, text, int(known.edits[i])))
        own = b"some text " + changed + b" and more"
        distance, _ = nearest_end(known.texts[i], own)
        found = {item for item, *_ in _verified(own, known.windows(own), known)}
        missed += distance <= known.edits[i] and i not in found
    assert missed <= 0.01 * len(items)


def test_memory_does_not_follow_the_longest_item():
    rng = random.Random(8)
    long = normalise(words(rng, 30_000))
    assert len(pickle.dumps(Items([1, 2], [long, long[:100]], 0.05))) < 30 * len(long) + 1_000_000


def test_passages(spark):
    rng = random.Random(2)
    items = {i: words(rng, 40) for i in range(30)}
    docs, expected, spans = {}, set(), {}
    for i in range(300):
        text = words(rng, rng.choice([5, 100, 1500]))
        if i % 3 == 0:
            item = i % 30
            passage = items[item] if i % 2 else edited(rng, items[item], int(0.03 * len(items[item])))
            before = text[: len(text) // 2] + " "
            text = before + (passage.upper() if i % 5 == 0 and "ä" not in passage else passage) + text[len(text) // 2:]
            expected.add((i, item))
            if i % 2:
                spans[i, item] = (len(before), len(before) + len(passage))
        docs[i] = text
    docs |= {900: None, 901: "", 902: items[4], 903: items[4] + items[4]}
    expected |= {(902, 4), (903, 4)}
    rows = find_passages(
        spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, item_id long"),
        spark.createDataFrame([*items.items(), (77, None), (78, "short")], "item_id long, text string"),
    ).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert not found - expected
    exact = {(i, item) for i, item in expected if i % 2 or i >= 900}
    assert exact <= found and len(found) >= 0.97 * len(expected)
    assert sum(r.doc_id == 903 for r in rows) == 2
    for r in rows:
        if (r.doc_id, r.item_id) in spans and r.edits == 0:
            assert (r.start, r.end) == spans[r.doc_id, r.item_id]


def test_empty_tables(spark):
    text = "a text that is long enough to search for, as it has more than ten words in all"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 1, 0, len(text), 0)]
