"""The jobs over whole tables, every column against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from millrace.llm import byte_bpe, jobs
from tests.llm.test_exact_copies import expected as expected_copies
from tests.llm.test_ranked_search import brute as expected_ranks
from tests.llm.test_repeated_passages import brute as without_repeats
from tests.llm.test_set_join import brute as expected_groups
from tests.llm.test_set_join import shingles

PROSE = {"en": "the and of water house with morning people there", "de": "der und das wasser haus mit morgen leute dort nicht"}
KEY = "AKIA" + "Q7" * 8  # no real key


def fold(i: int, folds: int) -> int:
    return zlib.crc32(str(i).encode()) % folds


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple[str | None, str | None]]:
    rng = random.Random(6)
    prose = lambda lang, n: " ".join(rng.choice(PROSE[lang].split()) + rng.choice(["", ".", ",", "!"]) for _ in range(n))
    rows = {i: (prose(lang, rng.choice([3, 40, 120])), lang) for i in range(120) for lang in [rng.choice(["en", "de"])]}
    rows |= {i: (rows[3][0].upper(), None) for i in range(120, 124)}
    secret = f'password = "hunter22x" and token: {KEY}, {"0af" * 12}'
    return rows | {130: (None, "en"), 131: ("", None), 132: ("... 12", "de"), 133: (secret, "en"), 134: (prose("en", 300) + KEY, "en")}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(1)
    tables = {
        "documents": ([(i, t, lang, "s", len(t or "")) for i, (t, lang) in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(len(t or "") > 150), 0) for i, (t, _) in texts.items()], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, texts[134][0][100:400]), (2, "water house"), (3, None)], "item_id long, text string"),
        "pages": ([(1, "u", "x" * 1000), (2, "v", "x" * 1000), (3, None, "short"), (4, "w", "short"), (5, "w", None)], "page_id long, url string, html string"),
        "embeddings": ([(i, rng.normal(size=8).tolist()) for i in range(120)] + [(150, None), (200, [0.0] * 8)], "vec_id long, embedding array<double>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def columns(df, *names: str) -> set[tuple]:
    rows = [tuple(r) for r in df.select(*names).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_pages(spark, folder):
    sizes = {1: b"x" * 1000, 2: b"x" * 1000, 3: b"short", 4: b"short", 5: b""}
    want = {(i, len(b), hashlib.sha1(b).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, b in sizes.items()}
    assert columns(jobs.archived_pages_job(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_language_model(spark, folder, texts):
    lowered = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, (t, _) in texts.items()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", t) + ["\n"] for i, t in lowered.items()}
    known = Counter(t for i, own in tokens.items() if fold(i, 7) != 2 for t in own)
    total = sum(known.values())
    found = {r.doc_id: r for r in jobs.language_model_scores_job(spark, folder).collect()}
    assert set(found) == set(texts)
    for i, own in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (fold(i, 7) == 2, len(own), sum(t in known for t in own), total)
        base = sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in own)
        assert abs(row.base_score - base) < 1e-6 * (1 + abs(base)) and row.score <= 0


def test_labels_and_languages(spark, folder, texts):
    scored = {r.doc_id: r for r in jobs.quality_scores_job(spark, folder).collect()}
    assert {(i, r.held_out) for i, r in scored.items()} == {(i, fold(i, 3) == 1) for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored.values())
    right = [r.predicted == (len(texts[i][0] or "") > 150) for i, r in scored.items() if r.held_out]
    assert sum(right) > 0.8 * len(right)
    named = {r.doc_id: r for r in jobs.document_languages_job(spark, folder).collect()}
    assert {(i, r.held_out) for i, r in named.items()} == {(i, fold(i, 4) == 2) for i in texts}
    assert {i for i, r in named.items() if r.lang_pred == "und"} == {130, 131, 132} and all(0 <= r.score <= 1 for r in named.values())
    right = [r.lang_pred == texts[i][1] for i, r in named.items() if r.held_out and i < 120]
    assert sum(right) > 0.9 * len(right)


def test_secrets(spark, folder, texts):
    rules = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }
    want = set()
    for i, (text, _) in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (rule, group, least)) in enumerate(rules.items())
                 for m in re.finditer(rule, text or "") if len(m[group]) >= least]
        counts = Counter(kind for _, _, kind, _ in spans)
        want.add((i, *[counts[k] for k in rules], sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)))))
    assert columns(jobs.document_secrets_job(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_copies_passages_and_groups(spark, folder, texts):
    data = {i: (t or "").encode() for i, (t, _) in texts.items()}
    left = {(i, len(data[i]), gone, spans, sha(kept)) for i, (kept, gone, spans) in without_repeats(data, 400).items()}
    assert columns(jobs.unique_passages_job(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == left
    sets = {i: shingles(t, 4) for i, (t, _) in texts.items()}
    groups = {(i, len(sets[i]), root) for i, root in expected_groups(sets, 85).items()}
    assert columns(jobs.similar_documents_job(spark, folder), "doc_id", "n_shingles", "component_id") == groups
    same = expected_copies([(i, t) for i, (t, _) in texts.items()])
    assert columns(jobs.exact_copies_job(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == same


def test_search_and_benchmark(spark, folder, texts):
    items = {1: texts[134][0][100:400], 2: "water house", 3: None}
    ranks = expected_ranks({i: t for i, (t, _) in texts.items()}, items, 10)
    assert columns(jobs.benchmark_search_job(spark, folder), "item_id", "rank", "doc_id", "score") == ranks
    assert {(r.doc_id, r.item_id, r.start, r.end) for r in jobs.benchmark_passages_job(spark, folder).collect()} == {(134, 1, 100, 400)}


def test_tokens(spark, folder, texts):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    real = tiktoken.Encoding("made", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: real.encode_ordinary(t or "") for i, (t, _) in texts.items()}
    want = {(i, len(own), sha(",".join(map(str, own))), sha(texts[i][0] or "")) for i, own in ids.items()}
    assert columns(jobs.document_tokens_job(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_neighbours(spark, folder):
    vectors = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and any(r.embedding)}
    cosine = lambda a, b: float(a @ b / math.sqrt(a @ a) / math.sqrt(b @ b))
    rows = jobs.nearest_vectors_job(spark, folder).collect()
    assert sorted((r.query_id, r["rank"]) for r in rows) == [(q, k) for q in (0, 50, 100) for k in range(1, 6)]
    best = {q: sorted((-cosine(v, vectors[q]), i) for i, v in vectors.items() if i != q)[:5] for q in (0, 50, 100)}
    assert all(abs(r.score - cosine(vectors[r.query_id], vectors[r.vec_id])) < 1e-12 for r in rows)
    assert sum((-r.score, r.vec_id) >= best[r.query_id][0] and r.vec_id in [i for _, i in best[r.query_id]] for r in rows) >= 13
