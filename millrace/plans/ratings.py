"""Ratings export: ``user_id TAB movie_id TAB rating TAB unix_seconds`` per line.

The histogram keeps the rating as *text*, so ``4``, ``3.5``, an empty field and a header's
``rating`` are separate values; lines with fewer than three fields count as NULL.  The
typed parser accepts only complete integer records and sets the rest aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import field_at
from millrace.operators.relational import value_counts
from millrace.operators.sketches import approx_distinct
from millrace.session import fresh_path
from millrace.sources.files import read_table
from millrace.sources.sinks import write_split

_INT = r"^-?[0-9]+\z"
# Seconds that a timestamp can hold.
_LAST_SECOND = 9_223_372_036_854


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def rating_text(line: str = "value"):
    """The rating field (zero-based field 2 of a tab-split line) as text; NULL when absent."""
    return field_at(line, "\t", 2)


def rating_histogram(lines: DataFrame) -> DataFrame:
    """Lines per rating text (NULL included), least common first, ties by rating."""
    counts = value_counts(lines, [rating_text().alias("rating")])
    return counts.orderBy(F.col("count").asc(), F.col("rating").asc_nulls_first())


def movie_rating_counts(lines: DataFrame) -> DataFrame:
    """Lines per (movie text, rating text), NULLs being values of their own."""
    return value_counts(lines, [field_at("value", "\t", 1).alias("movie"), rating_text().alias("rating")])


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed rating records for every line plus ``accepted`` and the text of lines not accepted.

    A line is accepted when it has at least four tab-separated fields, fields 0, 1 and 3
    are decimal integers, field 2 is an integer and field 3 a time that a timestamp can
    hold; extra fields are ignored.
    """
    fields = F.split(F.col("value"), "\t")
    user, movie, rating, seconds = (F.get(fields, i) for i in range(4))
    user_id = F.when(user.rlike(_INT), user.try_cast("bigint"))
    movie_id = F.when(movie.rlike(_INT), movie.try_cast("bigint"))
    rating_v = F.when(rating.rlike(_INT), rating.try_cast("int"))
    secs = F.when(seconds.rlike(_INT), seconds.try_cast("bigint"))
    secs = F.when(secs.between(-_LAST_SECOND, _LAST_SECOND), secs)
    ok = (F.size(fields) >= 4) & user_id.isNotNull() & movie_id.isNotNull() & rating_v.isNotNull() & secs.isNotNull()
    return lines.select(
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        rating_v.alias("rating"),
        F.timestamp_seconds(secs).alias("rated_at"),
        F.coalesce(ok, F.lit(False)).alias("accepted"),
        F.when(~F.coalesce(ok, F.lit(False)), F.col("value")).alias("line"),
    )


def parse_rating_records(lines: DataFrame) -> DataFrame:
    """The accepted typed records only."""
    return parse_rating_lines(lines).where("accepted").select("user_id", "movie_id", "rating", "rated_at")


def movie_rating_summary(lines: DataFrame) -> DataFrame:
    """Per movie, over the valid typed records: number of ratings, mean rating and an
    estimate of the distinct users who rated it (mergeable HLL sketch)."""
    records = parse_rating_records(lines)
    return records.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        approx_distinct(F.col("user_id")).alias("approx_users"),
    )


def movie_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_summary(load_rating_lines(spark, data_dir))


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(load_rating_lines(spark, data_dir))


def movie_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_counts(load_rating_lines(spark, data_dir))


def parse_rating_records_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the export in one pass into accepted records and a quarantine of invalid
    lines with their text (both written); return the accepted records."""
    out = output_dir or fresh_path(spark, "ratings", "parsed")
    parsed = parse_rating_lines(load_rating_lines(spark, data_dir))
    accepted, _ = write_split(parsed, "accepted", out)
    return accepted.select("user_id", "movie_id", "rating", "rated_at")


def rating_histogram_by_movie_year(lines: DataFrame) -> DataFrame:
    """Valid records per movie, UTC year of rating and rating."""
    year = F.year(F.to_utc_timestamp("rated_at", F.current_timezone()))
    return parse_rating_records(lines).groupBy("movie_id", year.alias("rated_year"), "rating").count()


def rating_histogram_by_movie_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How opinions of each movie change over the years, from the archived and the current export."""
    archived = read_table(spark, data_dir, "rating_archive")
    return rating_histogram_by_movie_year(archived.unionByName(load_rating_lines(spark, data_dir)))
