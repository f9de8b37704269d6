"""Declared schemas of the shop's tables.

Jobs read with these schemas instead of inferring one, so a file with an unexpected
column type fails at the scan and the optimizer can prune columns without a pass over
the data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Raw text exports: one line per row.
    "access_log": "value string",
    "rating_lines": "value string",
    "order_json": "value string",
    # Factory tab files, typed by their declared schema.
    "invoices": "invoice_id bigint, customer_id string, items_summary string, batch_id string",
    "complaints": "invoice_id bigint, defective_item string",
    "production_logs": (
        "production_unit_id string, batch_id string, items_produced string, items_discarded string"
    ),
    "rating_archive": "value string",
    "order_times": "order_id string, ordered_at string",
    "dated_production_logs": (
        "production_unit_id string, batch_id string, items_produced string, items_discarded string, produced_on string"
    ),
    "invoice_dates": "invoice_id bigint, sold_on string",
    # Community site.
    "members": "id bigint, name string, age int, num_friends int, user_type string",
    "site_visits": "user_id bigint, visited_on string, time_spent int",
    # Book shop.
    "shoppers": "cust_id string, cust_name string, age int, city string, gender string",
    "books": "isbn string, genre string",
    "book_purchases": "year int, customer_id string, book_isbn string, shop string, price int",
    "shopper_addresses": "customer_key string, address string",
    # Shared event and text tables.
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])
