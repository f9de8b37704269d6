"""Reference SQL (DuckDB dialect) stating what the ratings jobs return, over a table
``rating_lines(value)``."""

RATING_HISTOGRAM_SQL = """
SELECT string_split(value, chr(9))[3] AS rating, count(*) AS count FROM rating_lines GROUP BY 1
"""

MOVIE_RATING_COUNTS_SQL = """
SELECT string_split(value, chr(9))[2] AS movie, string_split(value, chr(9))[3] AS rating, count(*) AS count
FROM rating_lines GROUP BY 1, 2
"""

PARSE_RATING_RECORDS_SQL = """
WITH l AS (SELECT string_split(value, chr(9)) AS f FROM rating_lines)
SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS INTEGER) AS rating,
       to_timestamp(CAST(f[4] AS BIGINT)) AS rated_at
FROM l
WHERE len(f) >= 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
"""
