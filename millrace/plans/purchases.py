"""Book shop: purchases joined to shoppers, books and postal addresses.

All joins are inner equi-joins on exact text (NULL never matches).  The join order
goes from the large purchase table outward; Spark picks broadcast or sort-merge per
join from the runtime sizes (adaptive execution), so a small catalogue is broadcast
and a large one is not.  A few books sell far more than the rest, which adaptive
skew-join handling splits if a join is planned as a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import concat_text, relabel
from millrace.operators.records import select_exprs
from millrace.operators.relational import top_n
from millrace.sources.files import read_table, sql_over_views

# Fixed display label of the founding customer, and the suffix appended to addresses.
FOUNDING_CUSTOMER = {"C1": "Founding Customer"}
ADDRESS_SUFFIX = " Varn"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def purchases_with_customer(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Two-table join: each purchase with the shopper who made it (cust_id = customer_id)."""
    return _customer_join(shoppers, purchases).select("cust_id", "customer_id", "price")


def _customer_join(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    s = shoppers.select("cust_id", "cust_name")
    return purchases.join(s, purchases["customer_id"] == s["cust_id"], "inner")


def _genre_join(shoppers: DataFrame, purchases: DataFrame, books: DataFrame) -> DataFrame:
    b = books.select("isbn", "genre")
    joined = _customer_join(shoppers, purchases).join(b, F.col("book_isbn") == b["isbn"], "inner")
    return joined.withColumn("customer_name", relabel("cust_id", FOUNDING_CUSTOMER))


def purchases_with_genre(shoppers: DataFrame, purchases: DataFrame, books: DataFrame) -> DataFrame:
    """Three-table join: purchases with shopper, book genre and a display name (the fixed
    label for the founding customer, otherwise the customer id)."""
    return _genre_join(shoppers, purchases, books).select("cust_id", "customer_id", "price", "genre", "customer_name")


def enriched_purchases(shoppers: DataFrame, purchases: DataFrame, books: DataFrame, addresses: DataFrame) -> DataFrame:
    """Four-table join: adds each shopper address, keyed by cust_id followed directly by
    cust_name, labelled with the fixed suffix.  A shopper with two addresses doubles
    their rows; one with none drops out."""
    g = _genre_join(shoppers, purchases, books)
    a = addresses.select("customer_key", "address")
    joined = g.join(a, concat_text("cust_id", "cust_name") == a["customer_key"], "inner")
    return joined.select(
        "cust_id",
        "customer_id",
        "price",
        "genre",
        "customer_name",
        concat_text(F.col("address"), F.lit(ADDRESS_SUFFIX)).alias("address_label"),
    )


def purchase_counts(enriched: DataFrame) -> DataFrame:
    """Purchases per (customer, price, genre, address label) over the four-table join."""
    return enriched.groupBy("customer_id", "price", "genre", "address_label").agg(
        F.count("cust_id").alias("purchases")
    )


def spend_by_genre_and_year(shoppers: DataFrame, purchases: DataFrame, books: DataFrame) -> DataFrame:
    """Copies and revenue per (genre, year) over purchases of known shoppers and books."""
    g = _genre_join(shoppers, purchases, books)
    return g.groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("price").cast("bigint").alias("revenue")
    )


def genre_catalog(books: DataFrame) -> DataFrame:
    """Books per genre text in the catalogue, NULL included."""
    return books.groupBy("genre").agg(F.count(F.lit(1)).alias("books"))


def top_shoppers_by_spend(shoppers: DataFrame, purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` shoppers with the highest book spend (ties by cust_id), with purchase counts.

    Purchases are aggregated per customer *before* the join, so the join sees one row
    per customer instead of one per purchase.
    """
    per_customer = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"), F.count(F.lit(1)).alias("purchases")
    )
    s = shoppers.select("cust_id")
    joined = per_customer.join(s, per_customer["customer_id"] == s["cust_id"], "inner").select("cust_id", "spend", "purchases")
    return top_n(joined, n, [F.col("spend").desc(), F.col("cust_id").asc()])


# ---------------------------------------------------------------- jobs over a data folder


def purchases_with_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_with_customer(load(spark, data_dir, "shoppers"), load(spark, data_dir, "book_purchases"))


def purchases_with_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_with_genre(
        load(spark, data_dir, "shoppers"), load(spark, data_dir, "book_purchases"), load(spark, data_dir, "books")
    )


def enriched_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_purchases(
        load(spark, data_dir, "shoppers"),
        load(spark, data_dir, "book_purchases"),
        load(spark, data_dir, "books"),
        load(spark, data_dir, "shopper_addresses"),
    )


def purchase_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_counts(enriched_purchases_job(spark, data_dir))


def spend_by_genre_and_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_genre_and_year(
        load(spark, data_dir, "shoppers"), load(spark, data_dir, "book_purchases"), load(spark, data_dir, "books")
    )


def genre_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_catalog(load(spark, data_dir, "books"))


def top_shoppers_by_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_shoppers_by_spend(load(spark, data_dir, "shoppers"), load(spark, data_dir, "book_purchases"))


# Statements run in order; each result is a table for the later ones.
GENRES_BY_CITY_SCRIPT = {
    "city_purchases": """
        SELECT s.city, b.genre, p.price FROM book_purchases p
        JOIN shoppers s ON p.customer_id = s.cust_id JOIN books b ON p.book_isbn = b.isbn""",
    "genre_sales": "SELECT city, genre, count(*) AS purchases, sum(price) AS spend FROM city_purchases GROUP BY city, genre",
    "placed_genres": """
        SELECT *, sum(purchases) OVER (PARTITION BY city) AS of_city,
            rank() OVER (PARTITION BY city ORDER BY purchases DESC) AS place FROM genre_sales""",
}
GENRES_BY_CITY_COLUMNS = (
    "city", "genre", "purchases", "spend", "round(100D * purchases / of_city, 2) AS city_percent", "place",
)


def favourite_genres_by_city_job(spark: SparkSession, data_dir: str, columns: Sequence[str] = GENRES_BY_CITY_COLUMNS) -> DataFrame:
    """Which genres each city's shoppers buy most, as a SQL script; ``columns`` are SQL expressions over its result."""
    tables = {name: load(spark, data_dir, name) for name in ("shoppers", "books", "book_purchases")}
    for name, statement in GENRES_BY_CITY_SCRIPT.items():
        tables[name] = sql_over_views(spark, statement, **tables)
    return select_exprs(tables["placed_genres"], columns)
