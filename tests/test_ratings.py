"""Typed rating records: odd times and line ends are set aside."""

from __future__ import annotations

from millrace.plans.ratings import parse_rating_lines


def test_times_out_of_range_and_carriage_returns(spark):
    rows = ["1\t2\t3\t881250949", "1\t2\t3\t881250949000000000", "1\t2\t3\t881250949\r", "1\t2\t3\t99999999999999999999"]
    parsed = parse_rating_lines(spark.createDataFrame([(r,) for r in rows], "value string")).collect()
    assert [r.accepted for r in parsed] == [True, False, False, False]
    assert [r.line for r in parsed] == [None, *rows[1:]]
