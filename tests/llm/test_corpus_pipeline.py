"""Each stage of the corpus pipeline on its own input.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.byte_bpe import decode

WORDS = {"en": "the and of water house with morning people there under", "de": "der und das wasser haus mit morgen leute dort nicht"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
KEY = "AKIA" + "Q7" * 8  # no real key


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang].split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(2)
    texts = {i: (prose(rng, lang, 80), lang) for i in range(40) for lang in [rng.choice(["en", "de"])]}
    passage = prose(rng, "en", 30)
    near = texts[5][0].split()
    near[40] = "changed"
    texts |= {50: (None, "en"), 51: ("", None), 52: ("12 34 !", "en"), 60: (texts[5][0], "en"), 61: (" ".join(near), "en")}
    texts |= {70: (texts[1][0] + " " + passage, "en"), 80: (texts[2][0] + " " + KEY + " " + texts[3][0], "en")}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, text, lang, "s", len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder, {i: text for i, (text, _) in texts.items()}


def gone(spark, tables, stage) -> set[int]:
    docs, folder, texts = tables
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return set(texts) - {r.doc_id for r in kept.collect()}


def test_filtering_stages(spark, tables):
    assert gone(spark, tables, corpus_pipeline.known_language) == {50, 51, 52}
    assert gone(spark, tables, corpus_pipeline.one_of_each_group) == {60, 61}
    assert gone(spark, tables, corpus_pipeline.without_benchmark_passages) == {70}


def test_secrets_go_and_documents_stay(spark, tables):
    docs, folder, texts = tables
    cleaned = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, docs, folder).collect()}
    assert {i for i, r in cleaned.items() if r.text != texts[i]} == {80} and set(cleaned) == set(texts)
    assert cleaned[80].text == texts[80].replace(KEY, "[SECRET]") and cleaned[80].n_chars == len(cleaned[80].text)


def test_tokens_stand_for_the_text(spark, tables):
    docs, folder, texts = tables
    encoded = corpus_pipeline.tokens(spark, docs, folder)
    back = encoded.select("doc_id", "n_tokens", decode(spark, F.col("ids"), corpus_pipeline.rank_file()).alias("data")).collect()
    assert {r.doc_id: bytes(r.data).decode() for r in back} == {i: t or "" for i, t in texts.items()}


def test_all_stages(spark, tables, scratch_dir):
    _, folder, texts = tables
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(texts) - {50, 51, 52, 60, 61, 70}
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
