"""Community site: members and their visits (day and seconds on site).

The cumulative averages never put all visits in one task: they are computed from
per-day (and finer) aggregates whose running totals are joined back to the visits
(see ``millrace.operators.windows``).  The member with far more visits than anyone is
spread across days and input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.relational import top_n
from millrace.operators.windows import running_avg_range, running_avg_rows
from millrace.sources.files import read_table

TEEN_AGES = (13, 19)


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, tagged with the input split they were read from (used to spread copies)."""
    return read_table(spark, data_dir, "site_visits").withColumn("_split", F.spark_partition_id())


def members_in_age_band(members: DataFrame, lo: int = TEEN_AGES[0], hi: int = TEEN_AGES[1]) -> DataFrame:
    """Members with ``lo <= age <= hi`` (NULL age is outside); the filter reaches the Parquet scan."""
    return members.where(F.col("age").between(lo, hi))


def member_type_counts(members: DataFrame) -> DataFrame:
    """Members per user_type text, NULL included."""
    return members.groupBy("user_type").agg(F.count(F.lit(1)).alias("members"))


def member_visits(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits of known members, with the member's type."""
    m = members.select(F.col("id"), F.col("user_type"))
    return visits.join(m, visits["user_id"] == m["id"], "inner").drop("id")


def running_time_on_site_range(members: DataFrame, visits: DataFrame, types=("user", "guest")) -> DataFrame:
    """Cumulative mean time on site by visit day over visits of the given member types;
    visits on the same day share one value."""
    kept = member_visits(members.where(F.col("user_type").isin(*types)), visits)
    return running_avg_range(kept, "time_spent", "visited_on").select("visited_on", "running_avg")


def running_time_on_site_rows(members: DataFrame, visits: DataFrame, excluded: str = "admin") -> DataFrame:
    """Cumulative mean time on site visit by visit (day, member, seconds; NULLs first),
    over visits of members whose type is not ``excluded`` (NULL types dropped too)."""
    kept = member_visits(members.where(F.col("user_type") != excluded), visits)
    out = running_avg_rows(kept, "time_spent", ["visited_on", "user_id", "time_spent"], part_col="_split")
    return out.select("user_id", "visited_on", "time_spent", "running_avg")


def daily_time_on_site(visits: DataFrame) -> DataFrame:
    """Per day (NULL included): visits, distinct members and mean seconds on site."""
    return visits.groupBy("visited_on").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("user_id").alias("members"),
        F.avg("time_spent").alias("avg_time_spent"),
    )


def time_on_site_by_user_type(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits and total seconds per member type, over visits by known members.

    Visits are first summed per member, so the join carries one row per member.
    """
    per_user = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("_v"), F.sum("time_spent").alias("_t"))
    joined = member_visits(members, per_user)
    return joined.groupBy("user_type").agg(
        F.sum("_v").cast("bigint").alias("visits"), F.sum("_t").cast("bigint").alias("total_time")
    )


def top_visitors(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` members with the most visits (ties by id), with their total seconds."""
    per_user = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("time_spent"), F.lit(0)).cast("bigint").alias("total_time")
    )
    return top_n(per_user, n, [F.col("visits").desc(), F.col("user_id").asc_nulls_first()])


# ---------------------------------------------------------------- jobs over a data folder


def teen_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_in_age_band(load_members(spark, data_dir))


def member_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_type_counts(load_members(spark, data_dir))


def running_time_on_site_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_time_on_site_range(load_members(spark, data_dir), load_visits(spark, data_dir))


def running_time_on_site_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_time_on_site_rows(load_members(spark, data_dir), load_visits(spark, data_dir))


def daily_time_on_site_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_time_on_site(read_table(spark, data_dir, "site_visits"))


def time_on_site_by_user_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_on_site_by_user_type(load_members(spark, data_dir), read_table(spark, data_dir, "site_visits"))


def top_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_visitors(read_table(spark, data_dir, "site_visits"))
