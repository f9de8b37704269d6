"""Language identification by compression.

Each language is represented by a dictionary of its own raw text.  A document is encoded
with every dictionary; the language whose dictionary gives the smallest output fits best.
When two dictionaries fit nearly equally well, the decision is rejected.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")

LEVEL = 6
BLOCK_CHARS = 4096


def letters_only(text: str | None) -> str:
    """Lower-cased words of letters, a space before, between and after them; empty without letters."""
    words = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    return f" {words} " if words else ""


def _spread_pieces(text: Column, chars: int, pieces: int = 20) -> Column:
    """A text of up to ``chars`` characters as it is, of a longer one as many in pieces at equal distances."""
    start = lambda i: (i * F.length(text) / pieces).cast("int") + 1
    taken = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: text.substr(start(i), F.lit(chars // pieces)))
    return F.when(F.length(text) > chars, F.array_join(taken, " ")).otherwise(text)


def train(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    texts_per_language: int = 200,
    chars_per_text: int = 2000,
) -> dict[str, bytes]:
    """Raw-content dictionaries from a bounded sample of labelled documents.

    For each language at most ``texts_per_language`` documents are taken, spread by a hash
    of their id, and of each at most ``chars_per_text`` characters, in pieces from all over the
    text; so a dictionary holds at most 400,000 characters whatever the size of the corpus.  Rows with a null language,
    and languages without a letter in their sample, teach nothing.
    """
    labelled = docs.select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("h"), F.col(text_col).alias("text")
    ).where("lang is not null")
    # The scan for the sample's keys reads no text: one smallest hash per language and bucket.
    chosen = labelled.groupBy("lang", F.pmod("h", F.lit(texts_per_language)).alias("bucket")).agg(F.min("h").alias("h"))
    sample = labelled.join(chosen.select("lang", "h"), ["lang", "h"], "left_semi").select(
        "lang", "h", _spread_pieces(F.col("text"), chars_per_text).alias("text")
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.distinct().collect(), key=lambda r: (r.lang, r.h, r.text or "")):
        texts.setdefault(row.lang, []).append(letters_only(row.text))
    joined = {lang: "".join(parts).encode() for lang, parts in texts.items()}
    return {lang: data for lang, data in joined.items() if data.strip()}


class _Model:
    def __init__(self, dictionaries: tuple[tuple[str, bytes], ...]):
        self.langs = [lang for lang, _ in dictionaries]
        self.compress = []
        for _, data in dictionaries:
            content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compress.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
                ).compress
            )

    def sizes(self, words: str) -> np.ndarray:
        """Encoded bytes of a text under each dictionary; blocks keep long texts tied to the dictionary."""
        blocks = [words[k:k + BLOCK_CHARS].encode("utf-8", "replace") for k in range(0, len(words), BLOCK_CHARS)]
        return np.array([sum(len(compress(b)) for b in blocks) for compress in self.compress], dtype=np.int64)


@lru_cache(maxsize=2)
def _model(dictionaries: tuple[tuple[str, bytes], ...]) -> _Model:
    return _Model(dictionaries)


def identify(
    spark: SparkSession, text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.002
) -> Column:
    """The language of each text as a struct ``lang, score, accepted``.

    ``lang`` is the language with the smallest encoding (ties: first by name), ``score`` the
    probability that the encoded sizes, read as code lengths, give it, and ``accepted`` is
    false where the runner-up needs less than ``min_margin`` more bytes.  Sizes are whole
    bytes, so a byte of rounding counts in the text's favour: a few words are accepted
    even on a tie.  Texts that are null or have no letter, and all texts when nothing was
    learned, are ``und`` with score 0 and not accepted.
    """
    shared = spark.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def run(texts: pa.Array) -> pa.Array:
        model = _model(shared.value)
        langs, scores, accepted = [], [], []
        for text in texts:
            words = letters_only(text.as_py())
            if not words or not model.langs:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                accepted.append(False)
                continue
            sizes = model.sizes(words)
            best = int(sizes.argmin())
            extra = np.delete(sizes, best) - sizes[best]
            langs.append(model.langs[best])
            scores.append(float(1.0 / (1.0 + np.exp2(-8.0 * np.minimum(extra, 100)).sum())))
            accepted.append(bool(not len(extra) or extra.min() > min_margin * sizes[best] - 1))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=["lang", "score", "accepted"],
        )

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "lang string, score double, accepted boolean")(text)
