"""Reference SQL (DuckDB dialect) stating what the factory jobs return.

Each constant is a complete query over tables registered under their own names
(``invoices``, ``complaints``, ``production_logs``).  Tests run them in DuckDB and
compare with the Spark jobs; they share no code with the Spark side.
"""

# An item-count map, and one entry of it (double- or single-quoted name, integer count).
_VALID = r"""^\s*\{\s*(?:(?:"[^"]*"|'[^']*')\s*:\s*-?\d+\s*(?:,\s*(?:"[^"]*"|'[^']*')\s*:\s*-?\d+\s*)*)?\}\s*$"""
_ENTRY = r"""(?:"([^"]*)"|'([^']*)')\s*:\s*(-?\d+)"""


# SQL string literals double their single quotes.
_VALID = _VALID.replace("'", "''")
_ENTRY = _ENTRY.replace("'", "''")


def _pct(num: str, den: str) -> str:
    # round half up on the decimal text of the double, as Spark's round does
    return f"round((100 * ({num})::DOUBLE / nullif(({den})::DOUBLE, 0))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE"


SALE_LINES_CTE = f"""
sale_lines AS (
  SELECT invoice_id, customer_id, concat(g1, g2) AS items, CAST(g3 AS INTEGER) AS count, batch_id
  FROM (
    SELECT invoice_id, customer_id, batch_id,
           unnest(regexp_extract_all(items_summary, '{_ENTRY}', 1)) AS g1,
           unnest(regexp_extract_all(items_summary, '{_ENTRY}', 2)) AS g2,
           unnest(regexp_extract_all(items_summary, '{_ENTRY}', 3)) AS g3
    FROM invoices
    WHERE regexp_full_match(items_summary, '{_VALID}')
  )
)"""

PRODUCTION_LINES_CTE = f"""
production_lines AS (
  SELECT production_unit_id, batch_id, concat(g1, g2) AS items, CAST(g3 AS INTEGER) AS produced_count,
         CASE concat(g1, g2) WHEN 'scissor' THEN CAST(d[1] AS INTEGER) WHEN 'paper' THEN CAST(d[2] AS INTEGER)
                       WHEN 'rock' THEN CAST(d[3] AS INTEGER) ELSE 0 END AS discarded_count
  FROM (
    SELECT production_unit_id, batch_id,
           CASE WHEN regexp_full_match(items_discarded, '{_VALID}')
                THEN regexp_extract_all(items_discarded, '{_ENTRY}', 3) END AS d,
           unnest(regexp_extract_all(items_produced, '{_ENTRY}', 1)) AS g1,
           unnest(regexp_extract_all(items_produced, '{_ENTRY}', 2)) AS g2,
           unnest(regexp_extract_all(items_produced, '{_ENTRY}', 3)) AS g3
    FROM production_logs
    WHERE regexp_full_match(items_produced, '{_VALID}')
  )
)"""

BATCH_COMPLAINTS_CTE = """
batch_complaints AS (
  SELECT c.defective_item, s.batch_id, CAST(sum(s.count) AS BIGINT) AS complaints_count
  FROM complaints c JOIN sale_lines s ON c.invoice_id = s.invoice_id AND c.defective_item = s.items
  GROUP BY ALL
)"""

UNIT_TOTALS_CTE = """
unit_batch AS (
  SELECT production_unit_id, batch_id, items,
         CAST(sum(produced_count) AS BIGINT) AS produced_counts,
         CAST(sum(discarded_count) AS BIGINT) AS discarded_counts
  FROM production_lines GROUP BY ALL
),
unit_totals AS (
  SELECT u.production_unit_id, u.items,
         CAST(sum(u.produced_counts) AS BIGINT) AS produced_total,
         CAST(sum(u.discarded_counts) AS BIGINT) AS discarded_by_qa,
         CAST(coalesce(sum(b.complaints_count), 0) AS BIGINT) AS complaints_by_cust,
         CAST(sum(u.discarded_counts) + coalesce(sum(b.complaints_count), 0) AS BIGINT) AS discarded_total
  FROM unit_batch u LEFT JOIN batch_complaints b ON u.batch_id = b.batch_id AND u.items = b.defective_item
  GROUP BY u.production_unit_id, u.items
)"""

_ALL = f"WITH {SALE_LINES_CTE}, {PRODUCTION_LINES_CTE}, {BATCH_COMPLAINTS_CTE}, {UNIT_TOTALS_CTE}"

INVOICE_ITEM_LINES_SQL = f"WITH {SALE_LINES_CTE} SELECT * FROM sale_lines"

INVOICE_QUARANTINE_SQL = f"""
SELECT invoice_id, customer_id, items_summary, batch_id,
       CASE WHEN items_summary IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM invoices
WHERE items_summary IS NULL OR NOT regexp_full_match(items_summary, '{_VALID}')
"""

PRODUCTION_ITEM_LINES_SQL = f"WITH {PRODUCTION_LINES_CTE} SELECT * FROM production_lines"

PRODUCTION_DISCARDS_BY_KEY_SQL = f"""
WITH entries AS (
  SELECT production_unit_id, batch_id, items_discarded,
         unnest(regexp_extract_all(items_produced, '{_ENTRY}', 1)) AS g1,
         unnest(regexp_extract_all(items_produced, '{_ENTRY}', 2)) AS g2,
         unnest(regexp_extract_all(items_produced, '{_ENTRY}', 3)) AS g3
  FROM production_logs WHERE regexp_full_match(items_produced, '{_VALID}')
),
disc AS (
  SELECT items_discarded,
         concat(unnest(regexp_extract_all(items_discarded, '{_ENTRY}', 1)), unnest(regexp_extract_all(items_discarded, '{_ENTRY}', 2))) AS item,
         unnest(regexp_extract_all(items_discarded, '{_ENTRY}', 3)) AS n,
         unnest(generate_series(1, len(regexp_extract_all(items_discarded, '{_ENTRY}', 3)))) AS pos
  FROM (SELECT DISTINCT items_discarded FROM production_logs WHERE regexp_full_match(items_discarded, '{_VALID}'))
),
last_disc AS (SELECT items_discarded, item, arg_max(n, pos) AS n FROM disc GROUP BY ALL)
SELECT e.production_unit_id, e.batch_id, concat(e.g1, e.g2) AS items, CAST(e.g3 AS INTEGER) AS produced_count,
       CAST(coalesce(d.n, '0') AS INTEGER) AS discarded_count
FROM entries e LEFT JOIN last_disc d ON e.items_discarded = d.items_discarded AND concat(e.g1, e.g2) = d.item
"""

BATCH_COMPLAINT_QUANTITIES_SQL = f"WITH {SALE_LINES_CTE}, {BATCH_COMPLAINTS_CTE} SELECT * FROM batch_complaints"

UNIT_ITEM_TOTALS_SQL = f"{_ALL} SELECT * FROM unit_totals"

UNIT_BATCH_PRODUCTION_SQL = f"{_ALL} SELECT * FROM unit_batch"

DEFECT_RATE_SQL = f"""{_ALL}
SELECT production_unit_id, items, {_pct('discarded_total', 'produced_total')} AS defect_percent FROM unit_totals
"""

QA_DETECTION_RATE_SQL = f"""{_ALL}
SELECT production_unit_id, {_pct('sum(discarded_by_qa)', 'sum(discarded_total)')} AS percent_detected_defects_by_qa
FROM unit_totals GROUP BY production_unit_id
"""

COMPLAINTS_BY_GROUP_SQL = f"""
WITH {SALE_LINES_CTE},
counts AS (
  SELECT substr(s.customer_id, 1, 1) AS customer_group, count(*) AS number_of_complaints
  FROM complaints c JOIN sale_lines s ON c.invoice_id = s.invoice_id AND c.defective_item = s.items
  WHERE s.customer_id IS NOT NULL GROUP BY 1
),
bought AS (
  SELECT substr(customer_id, 1, 1) AS customer_group,
         CAST(sum(count) FILTER (WHERE items = 'rock') AS BIGINT) AS rocks_bought,
         CAST(sum(count) FILTER (WHERE items = 'paper') AS BIGINT) AS paper_bought,
         CAST(sum(count) FILTER (WHERE items = 'scissor') AS BIGINT) AS scissor_bought
  FROM sale_lines WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_group, CAST(c.number_of_complaints AS BIGINT) AS number_of_complaints, rocks_bought, paper_bought, scissor_bought
FROM counts c JOIN bought b ON c.customer_group = b.customer_group
"""

UNMATCHED_COMPLAINTS_SQL = f"""
WITH {SALE_LINES_CTE}
SELECT c.invoice_id, c.defective_item FROM complaints c
WHERE NOT EXISTS (SELECT 1 FROM sale_lines s WHERE s.invoice_id = c.invoice_id AND s.items = c.defective_item)
"""

CUSTOMER_GROUP_ITEMS_BOUGHT_SQL = f"""
WITH {SALE_LINES_CTE}
SELECT substr(customer_id, 1, 1) AS customer_group, items, CAST(sum(count) AS BIGINT) AS item_bought
FROM sale_lines GROUP BY ALL
"""

DEFECT_RATE_BY_BATCH_SQL = f"""{_ALL},
per_batch AS (
  SELECT batch_id, items, CAST(sum(produced_count) AS BIGINT) AS produced, CAST(sum(discarded_count) AS BIGINT) AS qa
  FROM production_lines GROUP BY ALL
)
SELECT p.batch_id, p.items, p.produced, p.qa, CAST(coalesce(b.complaints_count, 0) AS BIGINT) AS complained,
       {_pct('p.qa + coalesce(b.complaints_count, 0)', 'p.produced')} AS defect_percent
FROM per_batch p LEFT JOIN batch_complaints b ON p.batch_id = b.batch_id AND p.items = b.defective_item
"""

DEFECT_RATE_WIDE_SQL = f"""{_ALL},
r AS (SELECT production_unit_id, items, {_pct('discarded_total', 'produced_total')} AS defect_percent FROM unit_totals)
SELECT production_unit_id,
       max(defect_percent) FILTER (WHERE items = 'paper') AS paper_percent,
       max(defect_percent) FILTER (WHERE items = 'rock') AS rock_percent,
       max(defect_percent) FILTER (WHERE items = 'scissor') AS scissor_percent
FROM r GROUP BY production_unit_id
"""

TOP_DEFECTIVE_UNITS_SQL = f"""{_ALL}
SELECT production_unit_id, {_pct('sum(discarded_total)', 'sum(produced_total)')} AS defect_percent
FROM unit_totals GROUP BY production_unit_id HAVING sum(produced_total) <> 0
ORDER BY defect_percent DESC NULLS LAST, production_unit_id LIMIT 10
"""

COMPLAINT_SHARE_BY_ITEM_SQL = f"""
SELECT defective_item, count(*) AS complaints,
       {_pct('count(*)', '(SELECT count(*) FROM complaints)')} AS percentage
FROM complaints GROUP BY defective_item
"""

GRAIN_COUNTS_SQL = f"""{_ALL}
SELECT 'sale_lines' AS dataset, (SELECT count(*) FROM sale_lines) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_lines)) AS distinct_rows
UNION ALL
SELECT 'production_lines', (SELECT count(*) FROM production_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM production_lines))
UNION ALL
SELECT 'complaints', (SELECT count(*) FROM complaints), (SELECT count(*) FROM (SELECT DISTINCT * FROM complaints))
"""

DISTINCT_BATCH_ITEMS_SQL = f"WITH {SALE_LINES_CTE} SELECT DISTINCT batch_id, items FROM sale_lines"

SALE_LINES_PREVIEW_SQL = f"""WITH {SALE_LINES_CTE}
SELECT * FROM sale_lines ORDER BY invoice_id, items, count LIMIT 20
"""

PRODUCTION_QUARANTINE_SQL = f"""
WITH p AS (
  SELECT *, regexp_full_match(items_produced, '{_VALID}') AS ok_p, regexp_full_match(items_discarded, '{_VALID}') AS ok_d,
         list_transform(regexp_extract_all(items_produced, '{_ENTRY}', 0),
                        lambda e: CASE concat(regexp_extract(e, '{_ENTRY}', 1), regexp_extract(e, '{_ENTRY}', 2))
                                  WHEN 'scissor' THEN 1 WHEN 'paper' THEN 2 WHEN 'rock' THEN 3 ELSE 0 END) AS need
  FROM production_logs
)
SELECT production_unit_id, batch_id, items_produced, items_discarded,
  CASE WHEN items_produced IS NULL OR items_discarded IS NULL THEN 'missing'
       WHEN NOT ok_p OR NOT ok_d THEN 'malformed' ELSE 'short' END AS reason
FROM p
WHERE items_produced IS NULL OR items_discarded IS NULL OR NOT ok_p OR NOT ok_d
   OR len(regexp_extract_all(items_discarded, '{_ENTRY}', 3)) < coalesce(list_max(need), 0)
"""

INVOICE_ITEM_MAPS_SQL = f"""
WITH rows_ AS (SELECT row_number() OVER () AS rn, invoice_id, items_summary FROM invoices),
e AS (
  SELECT rn, concat(unnest(regexp_extract_all(items_summary, '{_ENTRY}', 1)), unnest(regexp_extract_all(items_summary, '{_ENTRY}', 2))) AS k,
         CAST(unnest(regexp_extract_all(items_summary, '{_ENTRY}', 3)) AS INTEGER) AS v,
         unnest(generate_series(1, len(regexp_extract_all(items_summary, '{_ENTRY}', 3)))) AS pos
  FROM rows_ WHERE regexp_full_match(items_summary, '{_VALID}')
),
last_ AS (SELECT rn, k, (list(v ORDER BY pos DESC))[1] AS v FROM e GROUP BY rn, k)
SELECT r.invoice_id,
       CASE WHEN regexp_full_match(r.items_summary, '{_VALID}')
            THEN coalesce((SELECT map_from_entries(list(struct_pack(k := l.k, v := l.v))) FROM last_ l WHERE l.rn = r.rn), MAP {{}})
       END AS items_map
FROM rows_ r
"""
