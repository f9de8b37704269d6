"""Reference SQL (DuckDB dialect) stating which movies are similar and which are recommended."""

from millrace.plans.ratings_sql import PARSE_RATING_RECORDS_SQL

_SIMILAR = f"""
WITH r AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS n
    FROM ({PARSE_RATING_RECORDS_SQL}) WHERE rating BETWEEN 1 AND 5
  ) WHERE n = 1
),
l AS (SELECT movie_id, sqrt(sum(rating * rating)) AS length FROM r GROUP BY movie_id),
p AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.rating * b.rating) AS product, count(*) AS shared_users
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
),
s AS (
  SELECT p.movie_id, similar_movie_id, shared_users, round((product / x.length / y.length)::VARCHAR::DECIMAL(38,18), 6)::DOUBLE AS similarity
  FROM p JOIN l x ON x.movie_id = p.movie_id JOIN l y ON y.movie_id = similar_movie_id
),
alike AS (
  SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)::INTEGER AS rank,
         similar_movie_id, similarity, shared_users
  FROM s QUALIFY rank <= 10
)"""

SIMILAR_MOVIES_SQL = f"{_SIMILAR} SELECT * FROM alike"

RECOMMENDED_MOVIES_SQL = f"""{_SIMILAR},
scored AS (
  SELECT user_id, similar_movie_id AS movie_id, sum(similarity::DECIMAL(9,6) * rating)::DOUBLE AS score
  FROM r JOIN alike USING (movie_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INTEGER AS rank, movie_id, score
FROM scored ANTI JOIN r USING (user_id, movie_id) QUALIFY rank <= 10
"""
