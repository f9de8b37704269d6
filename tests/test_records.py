"""Positional record parsing, SQL over views, file readers and the small helpers."""

from __future__ import annotations

import os

import pytest

from millrace.operators import records as r
from millrace.sources import files


def test_people_lines_and_age_band(spark):
    # made-up people rows in the comma-separated friends-list format (no header, CRLF ends)
    lines = spark.createDataFrame([("0,Ada,12,5\r",), ("1,Bo,13,0",), ("2,Cy,19,40",), ("3,Di,20,7",), ("4,Ed,x,1",), ("5,Flo",)], "value string")
    people = r.parse_records(lines, "value", ",", "id int, name string, age int, num_friends int")
    rows = {p.id: (p.name, p.age, p.num_friends) for p in people.collect()}
    assert rows[0] == ("Ada", 12, 5)  # the CRLF line end is trimmed by the cast
    assert rows[4] == ("Ed", None, 1) and rows[5] == ("Flo", None, None)
    assert sorted(p.id for p in r.filter_range(people, "age", 13, 19).collect()) == [1, 2]
    with pytest.raises(Exception, match="cannot read as int"):
        r.parse_records(lines, "value", ",", "id int, name string, age int", errors="raise").collect()


def test_helpers(spark):
    df = spark.createDataFrame([(1, "a b", "x"), (2, "c", None), (3, "ab", "y")], "id int, `odd name` string, t string")
    assert r.select_columns(df, {"n": "odd name"}).columns == ["n"]
    assert [x.n for x in r.select_exprs(df, ["q.id * 2 AS n"], alias="q").collect()] == [2, 4, 6]
    assert r.filter_in(df, "t", ["x", "y"]).count() == 2
    assert r.filter_not_equal(df, "t", "x").count() == 1
    assert r.filter_contains(df, "odd name", "b").count() == 2
    assert [x.id for x in r.sort_by_measure(df, "id", ascending=False).collect()] == [3, 2, 1]
    assert [x.id for x in r.sort_by_keys(df, ["t"]).collect()] == [2, 1, 3]


def test_json_and_text_files(spark, scratch_dir):
    jl = os.path.join(scratch_dir, "o.jsonl")
    with open(jl, "w") as fh:
        fh.write('{"SessionId": "s", "OrderId": "o"}\n{"SessionId": \n')
    read = files.read_json_lines(spark, jl, "SessionId string, Missing int").collect()
    assert sorted(map(tuple, read), key=str) == [("s", None, True, None), (None, None, False, '{"SessionId": ')]
    files.write_lines(spark.createDataFrame([("a",), ("",), ("b\rc\r\nd",)], "value string"), os.path.join(scratch_dir, "lines"))
    assert sorted(r.value for r in files.read_lines(spark, os.path.join(scratch_dir, "lines")).collect()) == ["", "a", "b", "c", "d"]


def test_tab_files_bring_every_text_back(spark, scratch_dir):
    texts = [None, "", " ", '"', "'a' \"b\"", "\t", "a\tb", "\n", "\r\n", "\\", "\\\\", "\\t", "\\\\t\t\\", "\\N", "N", "\u2028é\x0b", "{}"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)] + [(None, None, None)]
    schema = "n bigint, `a b` string, c string"
    path = os.path.join(scratch_dir, "table")
    files.write_tsv(spark.createDataFrame(rows, schema), path)
    read = files.read_tsv(spark, path, schema)
    assert read.where("not accepted or line is not null").count() == 0
    assert sorted(map(tuple, read.select("n", "a b", "c").collect()), key=str) == sorted(rows, key=str)


def test_tab_lines_that_do_not_fit_are_kept(spark, scratch_dir):
    bad = ["x\ta", "1", "1\ta\tb", "1\ta\\x", ""]
    with open(os.path.join(scratch_dir, "t.tsv"), "w") as fh:
        fh.write("\n".join(["1\ta", "\\N\t", *bad]) + "\n")
    read = files.read_tsv(spark, os.path.join(scratch_dir, "t.tsv"), "n int, s string").collect()
    assert [(r.n, r.s) for r in read if r.accepted] == [(1, "a"), (None, "")]
    assert [r.line for r in read if not r.accepted] == bad


def test_sql_names_are_private_to_a_query(spark):
    own, given = spark.createDataFrame([("own",)], "x string"), spark.createDataFrame([("given",)], "x string")
    own.createOrReplaceTempView("some_table")
    before = {t.name for t in spark.catalog.listTables()}
    found = files.sql_over_views(spark, "WITH a AS (SELECT x FROM some_table) SELECT x, '{}' AS b FROM a ORDER BY x", some_table=given)
    assert [r.x for r in found.collect()] == ["given"]
    with pytest.raises(Exception, match="no_such"):
        files.sql_over_views(spark, "SELECT no_such FROM some_table", some_table=given)
    assert {t.name for t in spark.catalog.listTables()} == before and spark.table("some_table").first().x == "own"
    # The create-only form never replaces a view, and removes only what it made.
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        with files.named_tables(spark, other_table=given, some_table=given):
            pass
    assert {t.name for t in spark.catalog.listTables()} == before and spark.table("some_table").first().x == "own"
    with files.named_tables(spark, other_table=given):
        assert spark.sql("SELECT x FROM other_table").first().x == "given"
    spark.catalog.dropTempView("some_table")
