"""Column functions: packed maps, K=V records, URL pieces, percentages."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.functions.maps import count_entries, count_map, counts_valid, pair_value, parse_pairs, record_pairs, record_texts
from millrace.functions.text import field_at, percent, stem, to_number, url_resource


def _one(spark, value, expr, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_count_entries_quote_styles_and_spacing(spark):
    rows = [
        ('{"scissor": 2, "paper": 3}', [("scissor", 2), ("paper", 3)]),
        ("{'paper':2}", [("paper", 2)]),
        ('{"rock":1,"rock": 6}', [("rock", 1), ("rock", 6)]),
        ("  { \"rock\" :  5 }  ", [("rock", 5)]),
        ('{"a":1,":b":2}', [("a", 1), (":b", 2)]),
        ("{':b': 2, \"it's\": 3, ' : ': 4}", [(":b", 2), ("it's", 3), (" : ", 4)]),
        ("{}", []),
        ('{"rock": x5}', None),
        ('{"rock": 2.5}', None),
        ('{"rock": 99999999999}', None),
        ("rock=1", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(rows)], "i int, s string")
    got = {r.i: r.e for r in df.select("i", count_entries("s").alias("e")).collect()}
    for i, (_, want) in enumerate(rows):
        if want is None:
            assert got[i] is None, rows[i]
        else:
            assert [(e["item"], e["count"]) for e in got[i]] == want, rows[i]


def test_counts_valid_and_map_last_wins(spark):
    assert _one(spark, "{}", counts_valid("s")) is True
    assert _one(spark, '{"a": z}', counts_valid("s")) is False
    assert _one(spark, None, counts_valid("s")) is None
    assert _one(spark, '{"a": 1, "b": 2, "a": 3}', count_map("s")) == {"a": 3, "b": 2}
    assert _one(spark, '{"a":1,":b":2}', count_map("s")) == {"a": 1, ":b": 2}
    assert _one(spark, "{}", count_map("s")) == {}


def test_record_texts(spark):
    assert _one(spark, "[{A=1},{B=2,C=3}]", record_texts("s")) == ["A=1", "B=2,C=3"]
    assert _one(spark, "[]", record_texts("s")) == []
    assert _one(spark, None, record_texts("s")) is None


def test_pairs_rules(spark):
    rec = "Price=1.0,Price=20.5,Size=,K=a=b,Colour=red,Bare"
    assert _one(spark, rec, parse_pairs("s")) == {"Price": "20.5", "Size": "", "K": "a", "Colour": "red", "Bare": None}
    df = spark.createDataFrame([(rec,)], "s string").select(record_pairs("s").alias("p"))
    out = df.select(
        *[c.alias(f"{k}_{j}") for k in ("Price", "Size", "K", "Bare", "Missing", "price") for j, c in enumerate(pair_value(F.col("p"), k))]
    ).first()
    assert (out["Price_0"], out["Price_1"]) == (True, "20.5")
    assert (out["Size_0"], out["Size_1"]) == (True, "")
    assert (out["K_0"], out["K_1"]) == (True, "a")
    assert (out["Bare_0"], out["Bare_1"]) == (True, None)
    assert (out["Missing_0"], out["Missing_1"]) == (False, None)
    assert (out["price_0"], out["price_1"]) == (False, None)  # keys are case-sensitive
    # an empty part in front must not hide the part after it
    lead = spark.createDataFrame([(",Price=1.5",)], "s string").select(record_pairs("s").alias("p"))
    assert tuple(lead.select(*pair_value(F.col("p"), "Price")).first()) == (True, "1.5")


def test_url_resource_and_stem(spark):
    cases = {
        "http://example.com/v1/search.json?q=a": ("search.json", "search"),
        "/a.json?next=/b": ("a.json", "a"),
        "/plain?x=1": ("plain", "plain"),
        "http://example.com/health": ("health", "health"),
        "Search.JSON": ("Search.JSON", "Search"),
    }
    df = spark.createDataFrame([(u,) for u in cases], "u string")
    for r in df.select("u", url_resource("u").alias("r"), stem(url_resource("u")).alias("s")).collect():
        assert (r.r, r.s) == cases[r.u]


def test_field_at_keeps_empty_fields(spark):
    assert _one(spark, "a  b", field_at("s", " ", 1)) == ""
    assert _one(spark, "a  b", field_at("s", " ", 2)) == "b"
    assert _one(spark, "a\tb\t", field_at("s", "\t", 2)) == ""
    assert _one(spark, "a", field_at("s", " ", 3)) is None


def test_percent_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(3, 8), (1, 3), (7, 0), (1, None), (201, 20000)], "n long, d long")
    got = [r.p for r in df.select(percent("n", "d").alias("p")).collect()]
    assert got == [37.5, 33.33, None, None, 1.01]


def test_to_number_modes(spark):
    assert _one(spark, "x", to_number("s", "int")) is None
    assert _one(spark, "12", to_number("s", "int", errors="raise")) == 12
