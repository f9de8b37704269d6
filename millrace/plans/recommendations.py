"""Movies rated alike, and movies a user will probably like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.ratings import load_rating_lines, parse_rating_records
from millrace.sources.sinks import materialize

LISTED = 10


def current_ratings(records: DataFrame) -> DataFrame:
    """One rating from 1 to 5 per user and movie: the latest, of equally late ones the highest."""
    latest = F.max(F.struct("rated_at", "rating"))["rating"]
    return records.where(F.col("rating").between(1, 5)).groupBy("user_id", "movie_id").agg(latest.alias("rating"))


def _first_ranks(df: DataFrame, keys: list[str], measure: str, tie: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(measure), tie)
    return df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= LISTED)


def similar_movies(ratings: DataFrame, most_together: int = 500) -> DataFrame:
    """Per movie the ten movies with the most similar ratings (cosine) by the same users.

    This is the product of the ratings table with itself.  Every two movies of a user meet
    once; the movies of very active users are dealt into lists of about ``most_together``, and
    every two lists meet under a key of their own, so no task has to pair all of them.
    """
    lists = ratings.groupBy("user_id").agg(F.ceil(F.count("*") / most_together).cast("int").alias("lists"))
    dealt = ratings.join(lists, "user_id").withColumn("own", F.pmod(F.xxhash64("movie_id"), F.col("lists")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("lists") - 1))
    left = dealt.select("user_id", F.col("own").alias("l"), every.alias("r"), F.col("movie_id").alias("a"), F.col("rating").alias("ra"))
    right = dealt.select("user_id", every.alias("l"), F.col("own").alias("r"), F.col("movie_id").alias("b"), F.col("rating").alias("rb"))
    pairs = materialize(
        left.join(right, ["user_id", "l", "r"]).where("a < b").groupBy("a", "b")
        .agg(F.sum(F.col("ra") * F.col("rb")).alias("product"), F.count("*").alias("shared_users")),
        "movie_pairs",
    )
    lengths = ratings.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    both = pairs.union(pairs.select("b", "a", "product", "shared_users"))
    measured = both.join(lengths.select(F.col("movie_id").alias("a"), F.col("length").alias("la")), "a").join(
        lengths.select(F.col("movie_id").alias("b"), F.col("length").alias("lb")), "b"
    )
    similarity = F.round(F.col("product") / F.col("la") / F.col("lb"), 6)
    compared = measured.select(F.col("a").alias("movie_id"), F.col("b").alias("similar_movie_id"), similarity.alias("similarity"), "shared_users")
    return _first_ranks(compared, ["movie_id"], "similarity", "similar_movie_id").select(
        "movie_id", "rank", "similar_movie_id", "similarity", "shared_users"
    )


def recommended_movies(ratings: DataFrame, similar: DataFrame) -> DataFrame:
    """Per user the ten best movies not rated yet: those similar to rated ones, by similarity times rating."""
    # Similarities have six decimals; adding them as decimals makes the order of additions irrelevant.
    worth = F.sum(F.col("similarity").cast("decimal(9,6)") * F.col("rating")).cast("double")
    scored = ratings.join(similar, "movie_id").groupBy("user_id", "similar_movie_id").agg(F.round(worth, 6).alias("score"))
    new = scored.withColumnRenamed("similar_movie_id", "movie_id").join(ratings, ["user_id", "movie_id"], "left_anti")
    return _first_ranks(new, ["user_id"], "score", "movie_id").select("user_id", "rank", "movie_id", "score")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(current_ratings(parse_rating_records(load_rating_lines(spark, data_dir))), "current_ratings")


def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(_ratings(spark, data_dir))


def recommended_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _ratings(spark, data_dir)
    return recommended_movies(ratings, materialize(similar_movies(ratings), "similar_movies"))
