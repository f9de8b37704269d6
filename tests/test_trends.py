"""Totals over time and per city, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from millrace.plans import factory, purchases, ratings
from tests.oracle import duck, rows_of_duck, rows_of_spark


def test_ratings_by_year(spark):
    rows = [("1\t7\t5\t1767225599",), ("2\t007\t5\t1767225599",), ("1\t7\t5\t1767225600",), ("header",)]
    found = ratings.rating_histogram_by_movie_year(spark.createDataFrame(rows, "value string"))
    assert rows_of_spark(found) == [(7, 2025, 5, 2), (7, 2026, 5, 1)]


def test_unit_totals_by_month(spark):
    counts = ('{"rock": 10}', '{"scissor": 0, "paper": 0, "rock": 1}')
    logs = [("P1", "b", *counts, day) for day in ("2026-01-31", "2026-02-01", "2026-02-01", "0000-00-00", None)]
    production = spark.createDataFrame(
        logs, "production_unit_id string, batch_id string, items_produced string, items_discarded string, produced_on string"
    )
    invoices = spark.createDataFrame([(1, "a1", '{"rock": 4}', "b")], "invoice_id long, customer_id string, items_summary string, batch_id string")
    complaints = spark.createDataFrame([(1, "rock")], "invoice_id long, defective_item string")
    found = factory.unit_item_totals_by_month(production, factory.sale_lines(invoices), complaints)
    assert {tuple(r)[2:] for r in found.collect()} == {("2026-01", 10, 1, 4, 5), ("2026-02", 20, 2, 4, 6), (None, 20, 2, 4, 6)}


def test_genres_by_city(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duck(folder, ["shoppers", "books", "book_purchases"])
    want = rows_of_duck(con, """
        SELECT city, genre, count(*), sum(price)::BIGINT FROM book_purchases, shoppers, books
        WHERE customer_id = cust_id AND book_isbn = isbn GROUP BY ALL""")
    spark.range(7).createOrReplaceTempView("books")  # a view of the session's own
    found = purchases.favourite_genres_by_city_job(spark, folder)
    assert spark.table("books").count() == 7
    spark.catalog.dropTempView("books")
    assert rows_of_spark(found.select("city", "genre", "purchases", "spend")) == want
    assert found.where("place < 1 or city_percent > 100").count() == 0
