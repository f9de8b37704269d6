"""Book-shop joins on the small example and against reference SQL on the odd tables."""

from __future__ import annotations

import os

import pytest

from millrace.plans import purchases as p
from millrace.plans import purchases_sql as q
from tests.oracle import assert_same, duck


@pytest.fixture()
def shop(spark):
    # made-up shoppers, books, purchases and addresses for the test
    shoppers = spark.createDataFrame(
        [("C1", "Ada", 30, "X", "F"), ("C2", "Bo", 40, "Y", "M")], "cust_id string, cust_name string, age int, city string, gender string"
    )
    books = spark.createDataFrame([("B1", "Poetry"), ("B2", "Travel")], "isbn string, genre string")
    purchases = spark.createDataFrame(
        [(2020, "C1", "B1", "S", 10), (2021, "C1", "B1", "S", 10), (2021, "C2", "B2", "S", 15), (2022, "C1", "B9", "S", 20),
         (2022, "C9", "B1", "S", 10)],
        "year int, customer_id string, book_isbn string, shop string, price int",
    )
    addresses = spark.createDataFrame([("C1Ada", "North Wing")], "customer_key string, address string")
    return shoppers, books, purchases, addresses


def test_two_three_four_table_joins(shop):
    shoppers, books, purchases, addresses = shop
    assert p.purchases_with_customer(shoppers, purchases).count() == 4
    three = p.purchases_with_genre(shoppers, purchases, books).collect()
    assert len(three) == 3 and {r.customer_name for r in three} == {"Founding Customer", "C2"}
    four = p.enriched_purchases(shoppers, purchases, books, addresses).collect()
    assert len(four) == 2 and {r.address_label for r in four} == {"North Wing Varn"}
    counts = p.purchase_counts(p.enriched_purchases(shoppers, purchases, books, addresses)).collect()
    assert [tuple(r) for r in counts] == [("C1", 10, "Poetry", "North Wing Varn", 2)]


CHECKS = [
    ("purchases_with_customer_job", "PURCHASES_WITH_CUSTOMER_SQL"),
    ("purchases_with_genre_job", "PURCHASES_WITH_GENRE_SQL"),
    ("enriched_purchases_job", "ENRICHED_PURCHASES_SQL"),
    ("purchase_counts_job", "PURCHASE_COUNTS_SQL"),
    ("spend_by_genre_and_year_job", "SPEND_BY_GENRE_AND_YEAR_SQL"),
    ("genre_catalog_job", "GENRE_CATALOG_SQL"),
    ("top_shoppers_by_spend_job", "TOP_SHOPPERS_BY_SPEND_SQL"),
]


@pytest.mark.parametrize("job,sql", CHECKS)
def test_matches_reference_sql_on_odd_tables(spark, data_root, job, sql):
    d = os.path.join(data_root, "odd")
    assert_same(getattr(p, job)(spark, d), duck(d, ["shoppers", "books", "book_purchases", "shopper_addresses"]), getattr(q, sql))


def test_site_traffic_matches_reference_sql(spark, data_root):
    from millrace.plans import site_traffic as s
    from millrace.plans import site_traffic_sql as sq

    d = os.path.join(data_root, "odd")
    con = duck(d, ["members", "site_visits"])
    for job, sql in [
        ("teen_members_job", "TEEN_MEMBERS_SQL"),
        ("member_type_counts_job", "MEMBER_TYPE_COUNTS_SQL"),
        ("running_time_on_site_range_job", "RUNNING_TIME_ON_SITE_RANGE_SQL"),
        ("running_time_on_site_rows_job", "RUNNING_TIME_ON_SITE_ROWS_SQL"),
        ("daily_time_on_site_job", "DAILY_TIME_ON_SITE_SQL"),
        ("time_on_site_by_user_type_job", "TIME_ON_SITE_BY_USER_TYPE_SQL"),
        ("top_visitors_job", "TOP_VISITORS_SQL"),
    ]:
        assert_same(getattr(s, job)(spark, d), con, getattr(sq, sql))
