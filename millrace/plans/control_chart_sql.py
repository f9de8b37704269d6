"""Reference SQL (DuckDB dialect) stating which months the control chart reports."""

from millrace.plans.factory_sql import BATCH_COMPLAINTS_CTE, PRODUCTION_LINES_CTE, SALE_LINES_CTE

DEFECT_ALERTS_SQL = f"""
WITH {SALE_LINES_CTE}, {BATCH_COMPLAINTS_CTE},
{PRODUCTION_LINES_CTE.replace('unit_id, batch_id', 'unit_id, batch_id, produced_on').replace('production_logs', 'dated_production_logs')},
made AS (
  SELECT production_unit_id, batch_id, items, sum(produced_count) AS produced, sum(discarded_count) AS discarded,
         CASE WHEN regexp_full_match(produced_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN strftime(TRY_CAST(produced_on AS DATE), '%Y-%m') END AS month
  FROM production_lines GROUP BY production_unit_id, batch_id, items, month
),
totals AS (
  SELECT production_unit_id, items, month, sum(produced)::BIGINT AS produced_total,
         (sum(discarded) + coalesce(sum(complaints_count), 0))::BIGINT AS discarded_total
  FROM made m LEFT JOIN batch_complaints b ON b.batch_id = m.batch_id AND b.defective_item = m.items
  WHERE month IS NOT NULL GROUP BY ALL HAVING sum(produced) > 0
),
usual AS (SELECT items, sum(discarded_total)::DOUBLE / sum(produced_total)::DOUBLE AS rate FROM totals GROUP BY items),
compared AS (SELECT t.*, rate * produced_total AS expected FROM totals t JOIN usual USING (items) WHERE rate > 0)
SELECT production_unit_id, items, month, produced_total, discarded_total,
       round(expected::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS expected_defects,
       round(((discarded_total - expected) / sqrt(expected))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS deviations
FROM compared WHERE (discarded_total - expected) / sqrt(expected) >= 3
"""
