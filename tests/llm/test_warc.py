"""WARC archives: exact round trip, revisits, and filters that reach the scan."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from millrace.llm.warc import WarcReader, page_id, read_archives, write_pages

BIG = "<p>é page</p>\r\n\r\nWARC/1.1\r\n" * 60
PAGES = [
    (1, "http://a/1", BIG), (2, "http://a/2", BIG), (3, None, BIG), (4, "http://a/4", None), (5, "http://b/\r\nx", ""),
    (6, "http://b/6", "short"), (7, "http://b/7", "short"), (8, "http://b/8", "x" * 300_000), (-9, "http://b/9", "neg"),
]


def test_round_trip_and_filters(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "z") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    write_pages(pages, f"file:{scratch_dir}/a")
    archive = read_archives(spark, f"{scratch_dir}/a").withColumn("page_id", page_id(F.col("record_id")))
    rows = {r.page_id: r for r in archive.collect()}
    assert set(rows) == {p[0] for p in PAGES}
    for i, url, html in PAGES:
        body = (html or "").encode()
        row = rows[i]
        assert row.payload_bytes == len(body) and row.payload_digest == hashlib.sha1(body).hexdigest()
        if i in (1, 2):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "<urn:page:3>", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, body)
        assert row.target_uri == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
    revisits = archive.where("record_type = 'revisit' and target_uri like 'http://a/%' and page_id > 1")
    assert [r.page_id for r in revisits.collect()] == [2]
    assert read_archives(spark, f"{scratch_dir}/a", payloads=False).where("payload is not null").count() == 0


def test_unwanted_payloads_are_not_read(spark, scratch_dir):
    write_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{scratch_dir}/b")
    reader = WarcReader({"path": f"{scratch_dir}/b"})
    reader.wanted = [("record_type", "EqualTo", "revisit")]
    batches = [b for part in reader.partitions() for b in reader.read(part)]
    assert sum(b.num_rows for b in batches) == 2


def test_empty_table(spark, scratch_dir):
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/c")
    assert read_archives(spark, f"{scratch_dir}/c").count() == 0


def test_archives_of_other_tools(spark, scratch_dir):
    http = "application/http; msgtype="
    blocks = [
        ("warcinfo", "application/warc-fields", b"software: made up for the test\r\n", None),
        ("request", http + "request", b"GET /a HTTP/1.0\r\nHost: a\r\n\r\n", b""),
        ("request", http + "request", b"POST /a HTTP/1.1\r\nContent-Length: 3\r\n\r\na=b", b"a=b"),
        ("response", http + "response", b"HTTP/1.1 404 Not Found\r\nContent-Length: 99\r\n\r\nnone here", b"none here"),
        ("response", http + "response", b"HTTP/2 200\nA: b\n\nWARC/1.0\r\n", b"WARC/1.0\r\n"),
        ("response", http + "response", b"HTTP/1.1 204 No Content\r\n", b""),
        ("revisit", http + "response", b"", None),
        ("resource", "text/plain", b"as it is", b"as it is"),
    ]
    record = lambda kind, content, block: (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )
    data = b"".join(record(kind, content, block) for kind, content, block, _ in blocks)
    with open(f"{scratch_dir}/plain.warc", "wb") as plain, gzip.open(f"{scratch_dir}/packed.warc.gz", "wb") as packed:
        plain.write(data)
        packed.write(data)
    rows = [(r.record_type, None if r.payload is None else bytes(r.payload)) for r in read_archives(spark, scratch_dir).collect()]
    want = [(kind, payload if kind != "warcinfo" else block) for kind, _, block, payload in blocks]
    assert sorted(rows, key=str) == sorted(((k, p) for k, p in want * 2), key=str)


def test_large_archives_are_read_in_parts(scratch_dir):
    rng = random.Random(2)
    blocks = [rng.randbytes(rng.choice([0, 10, 3000, 90_000])) for _ in range(150)]
    records = [f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(b)}\r\n\r\n".encode() + b + b"\r\n\r\n" for b in blocks]
    whole = b"".join(records)
    kinds = {
        "each": b"".join(map(gzip.compress, records)) + bytes(600),
        "whole": gzip.compress(whole),
        "anywhere": b"".join(gzip.compress(whole[i:i + 65_280]) for i in range(0, len(whole), 65_280)),
    }
    for kind, data in kinds.items():
        os.mkdir(f"{scratch_dir}/{kind}")
        with open(f"{scratch_dir}/{kind}/a.warc.gz", "wb") as out:
            out.write(data)
        for size in (1000, 70_000, 1 << 20, 1 << 30):
            reader = WarcReader({"path": f"{scratch_dir}/{kind}", "partitionbytes": str(size)})
            parts = reader.partitions()
            assert len(parts) == -(-len(data) // size)
            read = [[r for b in reader.read(part) for r in b.column("payload").to_pylist()] for part in parts]
            assert [r for part in read for r in part] == blocks, (kind, size)
            assert kind != "each" or size != 70_000 or sum(map(bool, read)) > 20
