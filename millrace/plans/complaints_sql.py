"""Reference SQL (DuckDB dialect) stating what the jobs on complaints and stock return."""

from millrace.plans.factory_sql import PRODUCTION_LINES_CTE, SALE_LINES_CTE

_DATES_CTE = """
days AS (
  SELECT DISTINCT invoice_id, CASE WHEN regexp_full_match(sold_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sold_on AS DATE) END AS day
  FROM invoice_dates
)"""

COMPLAINT_TRACE_SQL = f"""
WITH {SALE_LINES_CTE.replace('FROM invoices', 'FROM (SELECT DISTINCT * FROM invoices)')}, {PRODUCTION_LINES_CTE},
sold AS (SELECT invoice_id, items, customer_id, batch_id, sum(count)::BIGINT AS quantity FROM sale_lines GROUP BY ALL),
told AS (SELECT invoice_id, defective_item, count(*) AS complaints FROM complaints GROUP BY ALL)
SELECT t.invoice_id, t.defective_item, complaints, customer_id, batch_id, quantity,
       coalesce((SELECT list_sort(list(DISTINCT production_unit_id)) FROM production_lines p
                 WHERE p.batch_id = s.batch_id AND p.items = t.defective_item AND produced_count > 0), []) AS units
FROM told t LEFT JOIN sold s ON s.invoice_id = t.invoice_id AND s.items = t.defective_item
"""

COMPLAINT_RATE_BY_MONTH_SQL = f"""
WITH {SALE_LINES_CTE}, {_DATES_CTE},
lines AS (SELECT s.*, strftime(day, '%Y-%m') AS month FROM sale_lines s LEFT JOIN days USING (invoice_id)),
pairs AS (SELECT month, count(*) AS n FROM lines l JOIN complaints c ON c.invoice_id = l.invoice_id AND c.defective_item = l.items GROUP BY month),
sold AS (SELECT month, sum(count)::BIGINT AS items_sold FROM lines GROUP BY month)
SELECT s.month, coalesce(n, 0) AS complaints, items_sold,
       round((1000 * coalesce(n, 0)::DOUBLE / nullif(items_sold::DOUBLE, 0))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS complaints_per_1000
FROM sold s LEFT JOIN pairs p ON s.month IS NOT DISTINCT FROM p.month
"""

DAILY_STOCK_LEVELS_SQL = f"""
WITH {SALE_LINES_CTE}, {_DATES_CTE},
{PRODUCTION_LINES_CTE.replace('batch_id', 'produced_on').replace('production_logs', 'dated_production_logs')},
moved AS (
  SELECT items, CASE WHEN regexp_full_match(produced_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(produced_on AS DATE) END AS day,
         produced_count - discarded_count AS made, 0 AS sold FROM production_lines
  UNION ALL SELECT items, day, 0, count FROM sale_lines LEFT JOIN days USING (invoice_id)
),
every AS (
  SELECT items, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM moved WHERE day IS NOT NULL GROUP BY items
),
sums AS (SELECT items, day, coalesce(sum(made), 0)::BIGINT AS made, sum(sold)::BIGINT AS sold FROM moved GROUP BY ALL),
full_days AS (SELECT items, day, coalesce(made, 0) AS made, coalesce(sold, 0) AS sold FROM every LEFT JOIN sums USING (items, day))
SELECT *, sum(made - sold) OVER (PARTITION BY items ORDER BY day)::BIGINT AS stock FROM full_days
UNION ALL SELECT *, NULL FROM sums WHERE day IS NULL
"""
