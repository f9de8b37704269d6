"""Reference SQL (DuckDB dialect) stating what the book-shop jobs return."""

_GENRE = """
SELECT s.cust_id, p.customer_id, p.price, b.genre,
       CASE WHEN s.cust_id = 'C1' THEN 'Founding Customer' ELSE s.cust_id END AS customer_name,
       s.cust_name, p.year
FROM book_purchases p JOIN shoppers s ON p.customer_id = s.cust_id JOIN books b ON p.book_isbn = b.isbn
"""

PURCHASES_WITH_CUSTOMER_SQL = """
SELECT s.cust_id, p.customer_id, p.price FROM book_purchases p JOIN shoppers s ON p.customer_id = s.cust_id
"""

PURCHASES_WITH_GENRE_SQL = f"SELECT cust_id, customer_id, price, genre, customer_name FROM ({_GENRE})"

ENRICHED_PURCHASES_SQL = f"""
SELECT g.cust_id, g.customer_id, g.price, g.genre, g.customer_name, a.address || ' Varn' AS address_label
FROM ({_GENRE}) g JOIN shopper_addresses a ON g.cust_id || g.cust_name = a.customer_key
"""

PURCHASE_COUNTS_SQL = f"""
SELECT customer_id, price, genre, address_label, count(cust_id) AS purchases FROM ({ENRICHED_PURCHASES_SQL}) GROUP BY ALL
"""

SPEND_BY_GENRE_AND_YEAR_SQL = f"""
SELECT genre, year, count(*) AS copies, CAST(sum(price) AS BIGINT) AS revenue FROM ({_GENRE}) GROUP BY genre, year
"""

GENRE_CATALOG_SQL = "SELECT genre, count(*) AS books FROM books GROUP BY genre"

TOP_SHOPPERS_BY_SPEND_SQL = """
SELECT s.cust_id, CAST(coalesce(sum(p.price), 0) AS BIGINT) AS spend, count(*) AS purchases
FROM book_purchases p JOIN shoppers s ON p.customer_id = s.cust_id
GROUP BY s.cust_id ORDER BY spend DESC, s.cust_id LIMIT 10
"""
