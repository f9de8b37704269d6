"""Sequence jobs over the shared tables: run collapsing on document text and
shortest covering runs of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sequences import collapse_runs, shortest_cover, shortest_cover_text
from millrace.sources.files import read_table

RUN_LENGTH = 3


def cleaned_documents(documents: DataFrame, k: int = RUN_LENGTH) -> DataFrame:
    """Each document's whole text with runs of ``k`` equal characters deleted (bounded passes)."""
    return documents.select("doc_id", collapse_runs(F.col("text"), k).alias("cleaned"))


def shortest_cover_events(events: DataFrame) -> DataFrame:
    """Per user, the fewest consecutive events (by ts, event_id, event_type; NULLs first)
    that hold every event type the user ever had.  Range partitioning on that order
    buckets each user's sequence, so a very active user is spread over many tasks."""
    staged = events.select("user_id", "event_type", "ts", "event_id")
    return shortest_cover(
        staged,
        key="user_id",
        order_cols=[F.col("ts"), F.col("event_id"), F.col("event_type").alias("_type_order")],
        symbol="event_type",
    )


def shortest_covering_substring(documents: DataFrame) -> DataFrame:
    """Per document, the length of the shortest stretch of its whole text that contains
    every distinct character of the text (0 for empty text)."""
    return shortest_cover_text(documents.select("doc_id", "text"), "doc_id", "text")


def shortest_covering_substring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortest_covering_substring(read_table(spark, data_dir, "documents"))


def collapse_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def shortest_cover_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortest_cover_events(read_table(spark, data_dir, "events"))
