"""Reference SQL (DuckDB dialect) stating what the access-log jobs return, over a table
``access_log(value)``."""


def _pct(num: str, den: str) -> str:
    # round half up on the decimal text of the double, as Spark's round does
    return f"round((100 * ({num})::DOUBLE / nullif(({den})::DOUBLE, 0))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE"


_FIELDS = "SELECT value, string_split(value, ' ') AS f FROM access_log"
_RESOURCE = "string_split(split_part(f[13], '?', 1), '/')[-1]"

PARSE_ACCESS_LOG_SQL = f"""
WITH l AS ({_FIELDS}),
n AS (
  SELECT list_transform(f, lambda x: CASE WHEN x IN ('-', '') THEN NULL ELSE x END) AS g, f FROM l WHERE len(f) >= 13
)
SELECT timezone('UTC', try_strptime(g[1], '%Y-%m-%dT%H:%M:%S.%fZ')) AS ts,
       CASE WHEN g[3] LIKE '%:%' THEN nullif(regexp_extract(g[3], '^(.*):[^:]*$', 1), '') ELSE g[3] END AS client_ip,
       TRY_CAST(CASE WHEN g[3] LIKE '%:%' THEN nullif(regexp_extract(g[3], ':([^:]*)$', 1), '') END AS INTEGER) AS client_port,
       TRY_CAST(g[5] AS DOUBLE) AS request_seconds,
       TRY_CAST(g[6] AS DOUBLE) AS backend_seconds,
       TRY_CAST(g[7] AS DOUBLE) AS response_seconds,
       TRY_CAST(g[8] AS INTEGER) AS elb_status,
       TRY_CAST(g[9] AS INTEGER) AS backend_status,
       TRY_CAST(g[10] AS BIGINT) AS received_bytes,
       TRY_CAST(g[11] AS BIGINT) AS sent_bytes,
       nullif(nullif(regexp_replace(f[12], '^"', ''), '-'), '') AS method,
       g[13] AS url,
       nullif(nullif(regexp_replace(f[14], '"$', ''), '-'), '') AS protocol
FROM n
"""

URL_RESOURCES_SQL = f"""
WITH l AS ({_FIELDS})
SELECT value AS line, f[13] AS url, {_RESOURCE} AS resource, split_part({_RESOURCE}, '.', 1) AS stem,
       f[13] LIKE '%?%' AS has_query
FROM l
"""

ENDPOINT_SHARE_SQL = f"""
WITH l AS ({_FIELDS})
SELECT {_RESOURCE} AS resource, split_part({_RESOURCE}, '.', 1) AS method, count(*) AS count,
       {_pct('count(*)', '(SELECT count(*) FROM access_log)')} AS percentage
FROM l WHERE f[13] LIKE '%?%' GROUP BY 1, 2
"""

ENDPOINT_SHARE_BY_DAY_SQL = f"""
WITH l AS (SELECT *, TRY_CAST(try_strptime(substr(f[1], 1, 10), '%Y-%m-%d') AS DATE) AS day FROM ({_FIELDS})),
totals AS (SELECT day, count(*) AS n FROM l GROUP BY day)
SELECT l.day, {_RESOURCE} AS resource, split_part({_RESOURCE}, '.', 1) AS method, count(*) AS count,
       {_pct('count(*)', 'any_value(t.n)')} AS percentage
FROM l JOIN totals t ON l.day IS NOT DISTINCT FROM t.day
WHERE f[13] LIKE '%?%' GROUP BY 1, 2, 3
"""

STATUS_CODE_COUNTS_SQL = f"WITH l AS ({_FIELDS}) SELECT f[8] AS status, count(*) AS count FROM l GROUP BY 1"

TOP_CLIENTS_SQL = f"""
WITH l AS ({_FIELDS})
SELECT CASE WHEN f[3] LIKE '%:%' THEN regexp_extract(f[3], '^(.*):[^:]*$', 1) ELSE f[3] END AS client_ip, count(*) AS requests
FROM l WHERE f[3] IS NOT NULL GROUP BY 1 ORDER BY requests DESC, client_ip LIMIT 20
"""

HTTP_METHOD_COUNTS_SQL = f"""
WITH l AS ({_FIELDS})
SELECT nullif(regexp_replace(f[12], '^"', ''), '-') AS verb, count(*) AS count,
       {_pct('count(*)', '(SELECT count(*) FROM access_log)')} AS percentage
FROM l GROUP BY 1
"""

# Brute force: for every start row and every resource of the client, the first row at or
# after the start holding that resource; a start covers when all resources are found.
SHORTEST_COVER_CLIENT_RESOURCES_SQL = f"""
WITH l AS ({_FIELDS}),
r AS (
  SELECT CASE WHEN f[3] LIKE '%:%' THEN regexp_extract(f[3], '^(.*):[^:]*$', 1) ELSE f[3] END AS k,
         {_RESOURCE} AS sym, f[1] AS t, value
  FROM l WHERE f[13] IS NOT NULL
),
p AS (SELECT k, sym, row_number() OVER (PARTITION BY k ORDER BY t, value) AS pos FROM r),
nsym AS (SELECT k, count(DISTINCT sym) AS n FROM p GROUP BY k),
firsts AS (
  SELECT a.k, a.pos AS start_pos, b.sym, min(b.pos) AS first_at
  FROM p a JOIN p b ON a.k IS NOT DISTINCT FROM b.k AND b.pos >= a.pos
  GROUP BY a.k, a.pos, b.sym
),
ends AS (SELECT k, start_pos, max(first_at) AS fin, count(*) AS found FROM firsts GROUP BY k, start_pos)
SELECT e.k AS client_ip, CAST(min(e.fin - e.start_pos + 1) AS INTEGER) AS cover
FROM ends e JOIN nsym s ON e.k IS NOT DISTINCT FROM s.k
WHERE e.found = s.n GROUP BY e.k
"""

APPROX_DISTINCT_CLIENTS_EXACT_SQL = f"""
WITH l AS ({_FIELDS})
SELECT {_RESOURCE} AS resource,
       count(DISTINCT CASE WHEN f[3] LIKE '%:%' THEN regexp_extract(f[3], '^(.*):[^:]*$', 1) ELSE f[3] END) AS exact_clients
FROM l WHERE f[13] LIKE '%?%' GROUP BY 1
"""

ENDPOINT_ERROR_RATES_SQL = f"""
WITH p AS ({PARSE_ACCESS_LOG_SQL}),
r AS (SELECT string_split(split_part(url, '?', 1), '/')[-1] AS resource, elb_status FROM p WHERE url IS NOT NULL)
SELECT resource, count(*) AS requests,
       count(*) FILTER (WHERE elb_status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE elb_status BETWEEN 500 AND 599) AS server_errors,
       {_pct('count(*) FILTER (WHERE elb_status BETWEEN 400 AND 499)', 'count(*)')} AS client_error_percent,
       {_pct('count(*) FILTER (WHERE elb_status BETWEEN 500 AND 599)', 'count(*)')} AS server_error_percent
FROM r GROUP BY resource
"""
