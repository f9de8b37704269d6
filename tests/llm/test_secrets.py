"""Credentials in text: the fixed rules against plain patterns, learned formats, and redaction."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from millrace.llm.secrets import find_secrets, infer, learn_formats, redact

PLAIN = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
SCHEMA = "doc_id long, text string, spans string"


def _made_up_texts() -> list[str | None]:
    """Texts with credentials invented for the test."""
    rng = random.Random(5)
    key = lambda chars, n: "".join(rng.choices(chars, k=n))
    upper, hexa = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
    texts = [f"note {i} AKIA{key(upper, 16)} and Api_Key = '{key(upper.lower(), 24)}'; sum {key(hexa, 40)}." for i in range(30)]
    return texts + [
        None, "", "plain words only", "password: short", 'é😀 "token": "abcdefgh1" token=token=12345678', "AKIA" + "A" * 11,
        "xAKIA" + "B7" * 9 + "/" + "0f" * 16, "word " * 20_000 + "secret=abcdefgh", texts[0],
    ]


def test_rules_match_plain_patterns(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = docs.select("doc_id", find_secrets(spark, F.col("text"), learn_formats(docs)).alias("found")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        want = {
            (kind, *m.span()) for kind, (pattern, group, size) in PLAIN.items()
            for m in re.finditer(pattern, text) if len(m[group]) >= size
        }
        assert {(s.kind, s.start, s.end) for s in row.found if s.kind in PLAIN} == want


def test_learned_format_and_redaction(spark):
    rng = random.Random(6)
    # made-up keys: two letters, a dash, then digits
    keys = ["zk-" + "".join(rng.choices("0123456789", k=20)) for _ in range(60)]
    formats = {"assign": infer(keys[:50])}
    texts = [f"see {keys[55]} there", "see internationalisation-of-everything there", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    cleaned = {r.doc_id: r.text for r in docs.select("doc_id", redact(spark, F.col("text"), formats).alias("text")).collect()}
    assert cleaned == {0: "see [SECRET] there", 1: texts[1], 2: None, 3: ""}


def test_formats_do_not_depend_on_the_number_of_values(spark):
    rng = random.Random(7)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    # made-up credentials of two formats, the second one later in the alphabet
    values = [digits(20) if i % 2 else f"zk-{digits(20)}" for i in range(40_000)]
    for n in (400, 40_000):
        docs = spark.createDataFrame([(i, f"token={v}", "x") for i, v in enumerate(values[:n])], SCHEMA)
        learned = learn_formats(docs)["assign"]
        accepted = [learned.bits_per_character(f"zk-{digits(20)}") <= learned.worst + 1e-9 for _ in range(50)]
        assert sum(accepted) >= 45, n


def test_credentials_without_a_keyword(spark):
    rng = random.Random(8)
    pick = lambda chars, n: "".join(rng.choices(chars, k=n))
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    # made-up credentials: short ones, long ones, and passwords that are plain words
    made = [lambda: f"k{pick(digits, 4)}-{pick(digits, 5)}", lambda: pick(letters.upper() + digits, 24)]
    word = lambda: pick(letters, rng.randint(2, 12))
    prose = lambda n: " ".join(rng.choice([word, word, word, lambda: f"{word()}.{word()}", lambda: f"mail{pick(digits, 1)}.example.com"])() for _ in range(n))
    rows, planted = [], {}
    for i in range(900):
        text = prose(80)
        if i % 3 == 0:
            text += f" secret={made[i % 2]()} token={word()}{word()}{word()} "
        if i % 3 == 1:
            value = made[i % 2]()
            planted[i] = (len(text) + 1, len(text) + 1 + len(value))
            text += f" {value} "
        rows.append((i, text + prose(40), "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = docs.select("doc_id", find_secrets(spark, F.col("text"), learn_formats(docs)).alias("found")).collect()
    spans = {(r.doc_id, s.start, s.end) for r in found for s in r.found if s.kind == "format"}
    right = {(i, *span) for i, span in planted.items()}
    assert len(spans & right) >= 0.9 * len(right)
    assert len(spans & right) >= 0.99 * len(spans)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert learn_formats(docs) == {}
    assert docs.select(find_secrets(spark, F.col("text"), {})).count() == 0
