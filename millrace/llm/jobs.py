"""Jobs that apply the operators to whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page or match, with
digests in place of long values, so results of different runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import byte_bpe, decontamination, exact_copies, language_id, language_model, neighbours, quality
from millrace.llm import ranked_search, repeated_passages, secrets, set_join, warc
from millrace.session import fresh_path
from millrace.sources.files import table_path
from millrace.sources.sinks import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def rank_file(folder: str | None = None) -> bytes:
    """The vocabulary that documents are encoded with, from ``folder`` or ``TOKENIZER_DIR``."""
    return byte_bpe.load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, equal ones once, and read the archives back."""
    path = fresh_path(spark, "archives")
    warc.write_pages(_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    # The digest of a stored payload is taken from the payload itself, that of a revisit from its header.
    return records.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def language_model_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen one in seven of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model.score_documents(docs, _fold("doc_id", 7) != 2)
    return scores.withColumn("held_out", _fold("doc_id", 7) == 2)


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All occurrences of benchmark items in documents."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of two in three labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", quality.statistics(F.col("text")).alias("features"))
    described = materialize(docs, "document_statistics")
    labels = _table(spark, data_dir, "labels").where(_fold("doc_id", 3) != 1)
    model = quality.fit(described.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    score = quality.score(spark, F.col("features"), model)
    return described.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from three in four of those with a known one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = language_id.train(docs.where(_fold("doc_id", 4) != 2))
    found = docs.select("doc_id", language_id.identify(spark, F.col("text"), dictionaries).alias("found"))
    return found.select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: counts by rule, and the spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    formats = secrets.learn_formats(docs)
    found = docs.select("doc_id", secrets.find_secrets(spark, F.col("text"), formats).alias("spans"))
    by_rule = F.filter("spans", lambda s: s["kind"].isin(*secrets.RULE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secrets.RULE_KINDS],
        F.sha2(joined(by_rule), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def unique_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once."""
    docs = _table(spark, data_dir, "documents")
    left = repeated_passages.remove_repeated(docs)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 per cent equal."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    groups = set_join.similar_documents(docs, width=4, percent=85).withColumnRenamed("id", "doc_id")
    sized = docs.select("doc_id", set_join.shingle_count(F.col("text"), 4).alias("n_shingles"))
    return sized.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as token ids and decode them again."""
    ranks = rank_file()
    docs = _table(spark, data_dir, "documents")
    # The generator keeps the optimizer from encoding again for the decoder.
    encoded = docs.select(F.inline(F.array(F.struct("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids")))))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors)


def benchmark_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, and the one of each that stays."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))
