"""Report and split sinks: exact round trips of awkward text, one file, replaced output."""

from __future__ import annotations

import os

from millrace.sources.sinks import materialize, read_report, write_report, write_split


def test_report_round_trip_keeps_text_exactly(spark, scratch_dir):
    rows = [(" lead", 1.5), ("trail ", None), ("", 2.0), (None, 3.0), ('say "hi", ok', 4.25), ("two\nlines", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    path = os.path.join(scratch_dir, "report")
    back = write_report(df, path, order_by=["v"])
    for df_back in (back, read_report(spark, path, df.schema)):
        assert sorted(map(tuple, df_back.collect()), key=repr) == sorted(rows, key=repr)
    assert len([n for n in os.listdir(path) if n.endswith(".csv")]) == 1
    # writing again replaces the earlier output
    back2 = write_report(df.limit(2), path, order_by=["v"])
    assert back2.count() == 2 and read_report(spark, path, df.schema).count() == 2
    assert back.count() == 6  # the first result is still readable


def test_split_and_materialize(spark, scratch_dir):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "x int, ok boolean")
    good, bad = write_split(df, "ok", os.path.join(scratch_dir, "split"))
    assert good.columns == ["x"] and [r.x for r in good.collect()] == [1]
    assert sorted(r.x for r in bad.collect()) == [2, 3]
    m = materialize(df, "t", os.path.join(scratch_dir, "m"))
    assert m.count() == 3
