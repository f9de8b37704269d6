"""Generated inputs for the packed-text parsers, checked against plain Python parsers."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.functions.maps import count_entries, parse_pairs

NAMES = st.sampled_from(["rock", "paper", "scissor", "Rock", "it's", "", "a b"])
SPACE = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def count_maps(draw):
    """Well-formed maps in either quote style and any spacing, or a broken variant."""
    entries = []
    for _ in range(draw(st.integers(0, 4))):
        name = draw(NAMES)
        quote = draw(st.sampled_from(['"', "'"])) if "'" not in name else '"'
        count = draw(st.integers(-5, 3_000_000_000))
        entries.append(f"{quote}{name}{quote}{draw(SPACE)}:{draw(SPACE)}{count}")
    text = "{" + draw(SPACE) + ("," + draw(SPACE)).join(entries) + draw(SPACE) + "}"
    broken = draw(st.sampled_from([None, "x", "{", "drop-brace"]))
    if broken == "x" and entries:
        text = text.replace(":", ": x", 1)
    elif broken == "{":
        text = text + "}"
    elif broken == "drop-brace":
        text = text[1:]
    return text


def python_entries(text):
    shape = r"""(?:"[^"]*"|'[^']*')\s*:\s*-?\d+"""
    if not re.fullmatch(r"\s*\{\s*(?:" + shape + r"\s*(?:,\s*" + shape + r"\s*)*)?\}\s*", text):
        return None
    out = []
    for dq, sq, n in re.findall(r"""(?:"([^"]*)"|'([^']*)')\s*:\s*(-?\d+)""", text):
        value = int(n)
        if not -(2**31) <= value < 2**31:
            return None
        out.append((dq or sq, value))
    return out


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(count_maps(), min_size=1, max_size=20))
def test_count_entries_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.e for r in df.select("i", count_entries("t").alias("e")).collect()}
    for i, t in enumerate(texts):
        want = python_entries(t)
        have = None if got[i] is None else [(e["item"], e["count"]) for e in got[i]]
        assert have == want, t


PART = st.one_of(
    st.tuples(st.sampled_from(["Price", "Size", "K", "price", ""]), st.sampled_from(["=1.5", "=", "=a=b", "", "=M"])).map("".join),
    st.sampled_from(["Bare", "Colour=red"]),
)


def python_pairs(record):
    out = {}
    for part in record.split(","):
        key = part.split("=", 1)[0]
        out[key] = part.split("=")[1] if "=" in part else None
    return out


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PART, min_size=1, max_size=6).map(",".join), min_size=1, max_size=20))
def test_parse_pairs_matches_python(spark, records):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, r string")
    got = {row.i: row.m for row in df.select("i", parse_pairs("r").alias("m")).collect()}
    for i, r in enumerate(records):
        assert got[i] == python_pairs(r), r


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PART, min_size=1, max_size=6).map(",".join), min_size=1, max_size=20))
def test_pair_value_matches_python(spark, records):
    from pyspark.sql import functions as F

    from millrace.functions.maps import pair_value, record_pairs

    keys = ["Price", "Size", "K", "price", "", "Bare", "Colour", "Missing"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, r string").select(
        "i", record_pairs("r").alias("p")
    )
    cols = []
    for j, k in enumerate(keys):
        present, value = pair_value(F.col("p"), k)
        cols += [present.alias(f"p{j}"), value.alias(f"v{j}")]
    got = {row.i: row for row in df.select("i", *cols).collect()}
    for i, r in enumerate(records):
        want = python_pairs(r)
        for j, k in enumerate(keys):
            assert (got[i][f"p{j}"], got[i][f"v{j}"]) == (k in want, want.get(k)), (r, k)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(count_maps(), min_size=1, max_size=20))
def test_count_map_keeps_last_count(spark, texts):
    from millrace.functions.maps import count_map

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", count_map("t").alias("m")).collect()}
    for i, t in enumerate(texts):
        entries = python_entries(t)
        assert got[i] == (None if entries is None else dict(entries)), t
