"""Byte-level BPE: equal to the reference tokenizer library, and an exact round trip."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from millrace.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode, load_ranks

TEXTS = [
    "The cat sat on the mat, and didn't move.",
    "  leading  and   trailing spaces  \n\n\t x",
    "",
    None,
    "Straße größer ciónés éàç 日本語 \U0001f600‍ ß" * 3,
    "a" * 3001 + " " * 700 + "1234567890" * 40,
    "thntion erheha nderstatioenthtion " * 200,
    "x",
    "\x00\x01 control �",
]


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(rank_file):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_and_round_trip(spark, rank_file, reference):
    # A column named like the result must not disturb it.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    tokens = docs.select("doc_id", encode(spark, F.col("text"), rank_file).alias("tokens"))
    rows = {r.doc_id: r for r in tokens.select("*", decode(spark, F.col("tokens"), rank_file).alias("back")).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i].tokens == reference.encode_ordinary(text or "")
        assert bytes(rows[i].back) == (text or "").encode()


def test_pieces_over_many_batches(rank_file, reference, monkeypatch):
    monkeypatch.setattr("millrace.llm.byte_bpe.CACHED_PIECES", 10)
    codec = ByteBpe(rank_file)
    for text in filter(None, TEXTS):
        ids, sizes = codec.encode([text, None, text])
        assert ids.tolist() == reference.encode_ordinary(text) * 2
        assert sizes.tolist() == [len(ids) // 2, 0, len(ids) // 2]


def test_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(encode(spark, F.col("text"), rank_file)).count() == 0
