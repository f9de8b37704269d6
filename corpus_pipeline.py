"""Cleans a corpus for training: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; its result is
written as Parquet and read back as the next stage's input.  All but the last return the
columns they were given.  Null and empty texts have no language, so they go in the first stage;
the other stages keep them, and encode them as no tokens.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import byte_bpe, decontamination, language_id, secrets, set_join
from millrace.llm.jobs import rank_file
from millrace.sources.files import table_path
from millrace.sources.sinks import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without a letter go."""
    dictionaries = language_id.train(docs)
    return docs.where(language_id.identify(spark, F.col("text"), dictionaries)["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = set_join.similar_documents(docs)
    return docs.join(groups.where("id != component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which no benchmark item occurs."""
    found = decontamination.find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in all texts by a mark, and count the characters again."""
    cleaned = docs.withColumn("text", secrets.redact(spark, F.col("text"), secrets.learn_formats(docs)))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts: ``doc_id, n_tokens, ids``."""
    encoded = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), rank_file()).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark passages", without_benchmark_passages),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
