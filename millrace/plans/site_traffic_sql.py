"""Reference SQL (DuckDB dialect) stating what the community-site jobs return."""

TEEN_MEMBERS_SQL = "SELECT * FROM members WHERE age BETWEEN 13 AND 19"

MEMBER_TYPE_COUNTS_SQL = "SELECT user_type, count(*) AS members FROM members GROUP BY user_type"

RUNNING_TIME_ON_SITE_RANGE_SQL = """
SELECT v.visited_on,
       avg(v.time_spent) OVER (ORDER BY v.visited_on ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM site_visits v JOIN members m ON m.id = v.user_id
WHERE m.user_type IN ('user', 'guest')
"""

RUNNING_TIME_ON_SITE_ROWS_SQL = """
SELECT v.user_id, v.visited_on, v.time_spent,
       avg(v.time_spent) OVER (ORDER BY v.visited_on ASC NULLS FIRST, v.user_id ASC NULLS FIRST, v.time_spent ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM site_visits v JOIN members m ON m.id = v.user_id
WHERE m.user_type <> 'admin'
"""

DAILY_TIME_ON_SITE_SQL = """
SELECT visited_on, count(*) AS visits, count(DISTINCT user_id) AS members, avg(time_spent) AS avg_time_spent
FROM site_visits GROUP BY visited_on
"""

TIME_ON_SITE_BY_USER_TYPE_SQL = """
SELECT m.user_type, count(*) AS visits, CAST(sum(v.time_spent) AS BIGINT) AS total_time
FROM site_visits v JOIN members m ON m.id = v.user_id GROUP BY m.user_type
"""

TOP_VISITORS_SQL = """
SELECT user_id, count(*) AS visits, CAST(coalesce(sum(time_spent), 0) AS BIGINT) AS total_time
FROM site_visits GROUP BY user_id ORDER BY visits DESC, user_id ASC NULLS FIRST LIMIT 10
"""
