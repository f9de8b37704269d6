"""Reference SQL (DuckDB dialect) for the sequence jobs: brute-force covers."""

SHORTEST_COVER_EVENTS_SQL = """
WITH p AS (
  SELECT user_id AS k, event_type AS sym,
         row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST,
                            event_type ASC NULLS FIRST) AS pos
  FROM events
),
nsym AS (SELECT k, count(DISTINCT coalesce(sym, chr(0) || 'null')) AS n FROM p GROUP BY k),
firsts AS (
  SELECT a.k, a.pos AS start_pos, b.sym, min(b.pos) AS first_at
  FROM p a JOIN p b ON a.k IS NOT DISTINCT FROM b.k AND b.pos >= a.pos
  GROUP BY a.k, a.pos, b.sym
),
ends AS (SELECT k, start_pos, max(first_at) AS fin, count(*) AS found FROM firsts GROUP BY k, start_pos)
SELECT e.k AS user_id, CAST(min(e.fin - e.start_pos + 1) AS INTEGER) AS cover
FROM ends e JOIN nsym s ON e.k IS NOT DISTINCT FROM s.k
WHERE e.found = s.n GROUP BY e.k
"""
