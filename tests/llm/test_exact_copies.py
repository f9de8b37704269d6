"""Exact copies against plain Python, and the coding of fingerprints."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from millrace.llm import exact_copies as copies_module
from millrace.llm.exact_copies import exact_copies, golomb_decode, golomb_encode


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("low_bits", [0, 3, 9])
def test_coded_numbers_come_back(low_bits):
    rng = np.random.default_rng(low_bits)
    for n in (1, 2, 500):
        values = np.sort(rng.integers(0, 40 * n, size=n)).astype(np.uint64)
        assert golomb_decode(golomb_encode(values, low_bits), n, low_bits).tolist() == values.tolist()


def expected(rows: list[tuple]) -> set[tuple]:
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(lowered(text), []).append(i)
    return {
        (i, max(own), len(own), i == max(own), hashlib.sha256(lowered(text).encode()).hexdigest())
        for i, text in rows for own in [groups[lowered(text)]]
    }


def test_groups_equal_plain_python(spark, monkeypatch):
    # Small parts and owners, so that copies meet over several of both.
    monkeypatch.setattr(copies_module, "_OWNER_ROWS", 300)
    rng = random.Random(4)
    texts = ["", None, " ", "É", "é", "A\0b", "long " * 30_000] + ["text %d" % k for k in range(400)]
    rows = [(i, rng.choice(texts)) for i in range(900)] + [(i, "Hot Text" if i % 2 else "hot text") for i in range(900, 1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = exact_copies(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == expected(rows)
    assert got.count() == len(rows)


def test_odd_tables(spark):
    schema = "id int, body string, keep_id string, digest int, text_sha256 string"
    assert exact_copies(spark.createDataFrame([], schema), "id", "body").collect() == []
    rows = [(1, "a", "x", 1, "y"), (1, "b", None, None, None), (None, "a", "x", 1, "y"), (2, "A", "x", 1, "y"), (2, "A", "x", 1, "y")]
    got = exact_copies(spark.createDataFrame(rows, schema), "id", "body")
    assert sorted((r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in got.collect()) == [
        (1, 1, 1, True), (1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True),
    ]
