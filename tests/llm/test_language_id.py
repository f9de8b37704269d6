"""Languages by compression: held-out accuracy on small made-up corpora, and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from millrace.llm.language_id import identify, train

WORDS = {
    "en": "the house stands near a river where children play every evening with their small wooden boats and laugh".split(),
    "de": "das haus steht nahe am fluss wo kinder jeden abend mit ihren kleinen booten spielen und lachen über nichts".split(),
    "es": "la casa está cerca del río donde los niños juegan cada tarde con sus pequeños barcos de madera y ríen".split(),
}
SCHEMA = "doc_id long, text string, lang string, score double"


def _corpus(seed: int, per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(lang, " ".join(rng.choices(words, k=25))) for lang, words in WORDS.items() for _ in range(per_language)]
    return [(i, text, lang, 0.0) for i, (lang, text) in enumerate(rows)]


def test_held_out_texts(spark):
    dictionaries = train(spark.createDataFrame([*_corpus(1, 30), (900, None, "en", 0.0), (901, "text", None, 0.0)], SCHEMA))
    assert sorted(dictionaries) == sorted(WORDS)
    held_out = spark.createDataFrame(_corpus(2, 30), SCHEMA)
    found = held_out.select("lang", identify(spark, F.col("text"), dictionaries).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.95 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_texts_without_letters_and_nothing_learned(spark):
    dictionaries = train(spark.createDataFrame(_corpus(1, 5), SCHEMA))
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 :-) 34"), (3, "house " * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r.found for r in odd.select("doc_id", identify(spark, F.col("text"), dictionaries).alias("found")).collect()}
    assert all(tuple(found[i]) == ("und", 0.0, False) for i in range(3))
    assert found[3].lang == "en"
    nothing = train(spark.createDataFrame([], SCHEMA))
    assert nothing == {}
    assert {r.found.lang for r in odd.select(identify(spark, F.col("text"), nothing).alias("found")).collect()} == {"und"}
