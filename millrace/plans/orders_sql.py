"""Reference SQL (DuckDB dialect) stating what the order jobs return, over a table
``order_json(value)``."""

# (key, output column, DuckDB type, default) of each product attribute
_FIELDS = (
    ("ProductId", "product_id", "VARCHAR", "''"),
    ("Price", "price", "DOUBLE", "0.0"),
    ("TradeDiscount", "trade_discount", "DOUBLE", "0.0"),
    ("MRP", "mrp", "DOUBLE", "0.0"),
    ("Size", "size", "VARCHAR", "''"),
    ("CouponSaving", "coupon_saving", "DOUBLE", "0.0"),
    ("PromotionSaving", "promotion_saving", "DOUBLE", "0.0"),
    ("Quantity", "qty", "INTEGER", "0"),
)


def _parsed(source: str = "order_json") -> str:
    return f"""
src AS (SELECT row_number() OVER () AS line_no, value FROM {source}),
obj AS (
  SELECT line_no, value->>'SessionId' AS session_id, value->>'OrderId' AS order_id, value->>'ListOfProduct' AS lst
  FROM src WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
recs AS (
  SELECT line_no, session_id, order_id,
         unnest(CASE WHEN lst IS NULL OR lst = '[]' THEN [NULL] ELSE string_split(substr(lst, 3, length(lst) - 4), '}},{{') END) AS rec,
         unnest(CASE WHEN lst IS NULL OR lst = '[]' THEN [1] ELSE generate_series(1, len(string_split(substr(lst, 3, length(lst) - 4), '}},{{'))) END) AS rec_no
  FROM obj
),
pairs AS (
  SELECT line_no, rec_no, unnest(string_split(rec, ',')) AS p, unnest(generate_series(1, len(string_split(rec, ',')))) AS pn
  FROM recs WHERE rec IS NOT NULL
),
kv AS (
  SELECT line_no, rec_no, split_part(p, '=', 1) AS k,
         (list(CASE WHEN contains(p, '=') THEN string_split(p, '=')[2] END ORDER BY pn DESC))[1] AS v
  FROM pairs GROUP BY ALL
)"""


def _typed_lines(source: str = "order_json") -> str:
    flags = ",\n".join(
        f"bool_or(k = '{key}') AS h_{out}, max(v) FILTER (WHERE k = '{key}') AS v_{out}" for key, out, _, _ in _FIELDS
    )
    cols = []
    for key, out, typ, default in _FIELDS:
        null_row = "0.0" if typ == "DOUBLE" else "NULL"
        typed = f"nullif(a.v_{out}, '')" if typ == "VARCHAR" else f"TRY_CAST(nullif(a.v_{out}, '') AS {typ})"
        cols.append(
            f"CAST(CASE WHEN r.rec IS NULL THEN {null_row} WHEN a.h_{out} THEN {typed} ELSE {default} END AS {typ}) AS {out}"
        )
    return f"""WITH {_parsed(source)},
attrs AS (SELECT line_no, rec_no, {flags} FROM kv GROUP BY ALL),
typed AS (
  SELECT r.line_no, r.session_id, r.order_id, {', '.join(cols)}
  FROM recs r LEFT JOIN attrs a ON r.line_no = a.line_no AND r.rec_no = a.rec_no
)"""


_LINE_COLUMNS = "session_id, order_id, product_id, price, trade_discount, mrp, size, coupon_saving, promotion_saving, qty"

PARSE_ORDER_JSON_SQL = f"""WITH {_parsed()}
SELECT session_id, order_id, lst AS list_of_product FROM obj
"""

ORDER_LINES_SQL = f"{_typed_lines()} SELECT {_LINE_COLUMNS} FROM typed"

ORDER_PRODUCT_ATTRIBUTES_SQL = f"""WITH {_parsed()}
SELECT r.session_id, r.order_id, CAST(r.rec_no AS INTEGER) AS position,
       (SELECT map_from_entries(list(struct_pack(k := kv.k, v := kv.v))) FROM kv
        WHERE kv.line_no = r.line_no AND kv.rec_no = r.rec_no) AS attributes
FROM recs r WHERE r.rec IS NOT NULL
"""

ORDER_TOTALS_SQL = f"""{_typed_lines("(SELECT DISTINCT value FROM order_json)")}
SELECT session_id, order_id, count(product_id) AS product_lines, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
       coalesce(sum(price * qty), 0.0) AS amount,
       coalesce(sum((trade_discount + coupon_saving + promotion_saving) * qty), 0.0) AS savings
FROM typed GROUP BY session_id, order_id
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""{_typed_lines()}
SELECT product_id, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units FROM typed
WHERE product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id ORDER BY units DESC, product_id LIMIT 10
"""

QUANTITY_BY_SIZE_SQL = f"""{_typed_lines()}
SELECT size, count(*) AS product_lines, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units FROM typed GROUP BY size
"""

ORDERS_PER_SESSION_SQL = f"""WITH {_parsed()}
SELECT session_id, count(DISTINCT order_id) AS orders, count(*) AS exported_lines FROM obj GROUP BY session_id
"""
