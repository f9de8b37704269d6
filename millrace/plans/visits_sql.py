"""Reference SQL (DuckDB dialect) stating what the jobs on client and member visits return."""

from millrace.plans.access_log_sql import PARSE_ACCESS_LOG_SQL, _pct

_RESOURCE = "string_split(split_part(url, '?', 1), '/')[-1]"

CLIENT_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM ({PARSE_ACCESS_LOG_SQL}) WHERE ts IS NOT NULL AND client_ip IS NOT NULL),
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) AS gap FROM r),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTE) OVER (PARTITION BY client_ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM gaps
)
SELECT client_ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests, count(DISTINCT {_RESOURCE}) AS resources,
       coalesce(sum(sent_bytes), 0)::BIGINT AS sent_bytes
FROM numbered GROUP BY client_ip, n
"""

_STEPS = ["product", "cart", "checkout", "payment"]

CHECKOUT_FUNNEL_SQL = f"""
WITH r AS (
  SELECT client_ip, strftime(ts, '%Y-%m') AS month, ts, lower(split_part({_RESOURCE}, '.', 1)) AS word
  FROM ({PARSE_ACCESS_LOG_SQL}) WHERE ts IS NOT NULL AND client_ip IS NOT NULL AND url IS NOT NULL
),
s1 AS (SELECT client_ip, month, min(ts) AS taken_at FROM r WHERE word = 'product' GROUP BY ALL),
s2 AS (SELECT client_ip, month, min(ts) AS taken_at FROM r JOIN s1 USING (client_ip, month) WHERE word = 'cart' AND ts > taken_at GROUP BY ALL),
s3 AS (SELECT client_ip, month, min(ts) AS taken_at FROM r JOIN s2 USING (client_ip, month) WHERE word = 'checkout' AND ts > taken_at GROUP BY ALL),
s4 AS (SELECT client_ip, month, min(ts) AS taken_at FROM r JOIN s3 USING (client_ip, month) WHERE word = 'payment' AND ts > taken_at GROUP BY ALL),
reached AS ({' UNION ALL '.join(f"SELECT month, {n} AS step FROM s{n}" for n in range(1, 5))}),
steps AS (SELECT * FROM (VALUES {', '.join(f"({n}, '{s}')" for n, s in enumerate(_STEPS, 1))}) AS t(step, resource)),
counts AS (
  SELECT m.month, s.step, s.resource, (SELECT count(*) FROM reached q WHERE q.month = m.month AND q.step = s.step) AS clients
  FROM (SELECT DISTINCT month FROM s1) m CROSS JOIN steps s
)
SELECT month, step, resource, clients, {_pct('clients', 'first_value(clients) OVER (PARTITION BY month ORDER BY step)')} AS percent_of_first
FROM counts
"""

VISIT_RETENTION_SQL = f"""
WITH v AS (
  SELECT DISTINCT user_id, 12 * year(d) + month(d) - 1 AS m
  FROM (SELECT user_id, TRY_CAST(visited_on AS DATE) AS d FROM site_visits WHERE regexp_full_match(visited_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
  WHERE d IS NOT NULL AND user_id IN (SELECT id FROM members)
),
c AS (SELECT user_id, min(m) AS first FROM v GROUP BY user_id),
sizes AS (SELECT first, count(*) AS n FROM c GROUP BY first)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_month, (m - first)::INTEGER AS months_later, count(*) AS active_members,
       {_pct('count(*)', 'any_value(n)')} AS retention_percent
FROM v JOIN c USING (user_id) JOIN sizes USING (first) GROUP BY first, m
"""
