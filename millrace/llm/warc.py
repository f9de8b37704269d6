"""WARC archives as a Spark data source.

``read_archives`` plans tasks of about equal size: small archives go together, and large packed
ones are read in parts, each from its first member that begins with a record.  Filters on the record type and
other header columns are pushed into the scan: a task parses the headers of each record
first and passes over the payload of records that no filter lets through, or of all
records when payloads aren't asked for.

``write_pages`` archives a table of web pages, each payload once: pages with an equal, long
enough payload become ``revisit`` records that point to one ``response`` record.
"""

from __future__ import annotations

import base64
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)
_ARROW_SCHEMA = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
_HEADER_OF = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_FILE_BYTES = 1 << 30
_READ_BYTES = 64 << 10
_GZIP_START = b"\x1f\x8b\x08"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; any that Arrow knows (local, hdfs, s3, gs)."""
    if re.match(r"[a-z0-9]+:", path):
        return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))
    return fs.LocalFileSystem(), path


def _begins_record(packed: bytes) -> bool:
    """True when the gzip member at the start of ``packed`` begins with a WARC record."""
    try:
        return zlib.decompressobj(wbits=31).decompress(packed[:_READ_BYTES], 5) == b"WARC/"
    except zlib.error:
        return False


def _first_member(raw: pa.NativeFile, start: int, end: int) -> int:
    """Where the first member from ``start`` on that begins with a record starts, or ``end``."""
    raw.seek(start)
    at, data, more = start, b"", b"-"
    while more and at < end:
        more = raw.read(_READ_BYTES)
        data += more
        found = data.find(_GZIP_START)
        while found >= 0 and (not more or len(data) - found >= _READ_BYTES):
            if at + found >= end:
                return end
            if _begins_record(data[found:]):
                return at + found
            found = data.find(_GZIP_START, found + 1)
        # A start may be cut by the end of what was read.
        passed = found if found >= 0 else max(0, len(data) - 2)
        at, data = at + passed, data[passed:]
    return end


class Members(io.RawIOBase):
    """The unpacked bytes of a file's gzip members from ``start`` on.

    Ends before the first member at or behind ``end`` that begins with a record: that is where
    the reader of the next part starts.
    """

    def __init__(self, raw: pa.NativeFile, start: int, end: int):
        super().__init__()
        self.raw, self.at, self.end = raw, start, end
        self.data, self.member = b"", None
        raw.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while True:
            if len(self.data) < (1 if self.member else _READ_BYTES):
                self.data += self.raw.read(_READ_BYTES)
            if self.member is None:
                if not self.data.strip(b"\0") or self.at >= self.end and _begins_record(self.data):
                    return 0
                self.member = zlib.decompressobj(wbits=31)
            elif not self.data:
                raise EOFError("the archive ends within a gzip member")
            piece = self.member.decompress(self.data, len(out))
            left = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            self.at += len(self.data) - len(left)
            self.data = left
            if self.member.eof:
                self.member = None
            if piece:
                out[:len(piece)] = piece
                return len(piece)


def _skip(stream: io.BufferedReader, n: int) -> None:
    if stream.seekable():
        stream.seek(n, io.SEEK_CUR)
    else:
        while n > 0 and (passed := len(stream.read(min(n, _BATCH_BYTES)))):
            n -= passed


@dataclass
class Parts(InputPartition):
    """Parts of archives as ``path, start, end``."""

    parts: list[tuple[str, int, int]] = field(default_factory=list)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionbytes", 32 << 20))
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.wanted: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        """Take over the filters on header columns; Spark evaluates the others."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in _HEADER_OF and isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.wanted.append((column, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self):
        files, at = _file_system(self.path)
        found = [
            f for f in files.get_file_info(fs.FileSelector(at, recursive=True))
            if f.is_file and re.search(r"\.warc(\.gz)?$", f.path) and "/_" not in f.path[len(at):]
        ]
        groups, held = [Parts()], 0
        for info in sorted(found, key=lambda f: f.path):
            # Only gzip members show where a record starts; plain archives are read whole.
            step = self.partition_bytes if info.path.endswith(".gz") else max(info.size, 1)
            for start in range(0, info.size, step):
                size = min(step, info.size - start)
                if groups[-1].parts and held + size > self.partition_bytes:
                    groups.append(Parts())
                    held = 0
                groups[-1].parts.append((info.path, start, start + size))
                held += size
        return groups

    def _passes(self, row: dict) -> bool:
        for column, test, value in self.wanted:
            own = row[column]
            if own is None or (
                own != value if test == "EqualTo" else own not in value if test == "In"
                else not own.startswith(value) if test == "StringStartsWith" else False
            ):
                return False
        return True

    def read(self, partition: Parts) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(self.path)
        rows, held = [], 0
        for path, start, end in partition.parts:
            with files.open_input_file(path) as raw:
                packed = path.endswith(".gz")
                first = _first_member(raw, start, end) if packed and start else start
                if first == end:
                    continue
                stream = io.BufferedReader(Members(raw, first, end) if packed else raw, 1 << 20)
                for row in self._records(stream):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 200
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

    def _records(self, stream: io.BufferedReader) -> Iterator[dict]:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
            headers, _ = _headers(stream)
            left = int(headers["content-length"])
            row = {column: headers.get(name) for column, name in _HEADER_OF.items()}
            row["payload_digest"] = _hex_digest(row["payload_digest"])
            if not self._passes(row):
                _skip(stream, left)
                continue
            row |= {"payload": None, "payload_bytes": left}
            if headers.get("content-type", "").startswith("application/http") and left:
                # A status or request line, then header fields; both end within the record.
                left -= len(stream.readline(left))
                http, taken = _headers(stream, left)
                left -= taken
                # A revisit stores no payload, and names the size of the one that it stands for.
                own = http.get("content-length", "") if row["record_type"] == "revisit" else ""
                row["payload_bytes"] = int(own) if own.isdigit() else left
            if self.payloads and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
            else:
                _skip(stream, left)
            yield row


def _headers(stream: io.BufferedReader, limit: int = 1 << 30) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line or ``limit`` bytes, by lower-case name, and the bytes they take."""
    headers, taken = {}, 0
    while line := stream.readline(limit - taken):
        taken += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, taken


def _hex_digest(value: str | None) -> str | None:
    """A labelled SHA-1 digest, base 32 or hexadecimal, as bare lower-case hexadecimal."""
    if not value or not value.startswith("sha1:"):
        return value
    digest = value[5:]
    return base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()


_HTTP_STATUS = b"HTTP/1.1 200 OK\r\n"


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes each record as a gzip member of its own, as archive tools expect.

    Tasks write below a folder whose name starts with ``_``; the files of successful tasks
    move to their place on commit, so lost or repeated tasks leave nothing that is read.
    """

    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.pending = f"_pending-{uuid.uuid4().hex}"
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, at = _file_system(self.path)
        files.create_dir(f"{at}/{self.pending}")
        paths, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > _FILE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{at}/{self.pending}/{uuid.uuid4().hex}.warc.gz")
                    # No compression by the stream itself: each record brings its own.
                    out = files.open_output_stream(paths[-1], compression=None)
                packer = zlib.compressobj(6, wbits=31)
                out.write(packer.compress(self._record(row)) + packer.flush())
        if out:
            out.close()
        return Written(paths)

    def _record(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        http = _HTTP_STATUS + f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
        digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
        lines = [
            "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {self.date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http) + len(payload)}",
        ]
        if row["target_uri"] is not None:
            lines.append(f"WARC-Target-URI: {row['target_uri']}")
        if row["refers_to"] is not None:
            lines += [f"WARC-Refers-To: {row['refers_to']}", f"WARC-Profile: {_SAME_PAYLOAD}"]
        return ("\r\n".join(lines) + "\r\n\r\n").encode() + http + payload + b"\r\n\r\n"

    def commit(self, messages) -> None:
        files, at = _file_system(self.path)
        for message in messages:
            for path in message.paths if message else ():
                files.move(path, f"{at}/{path.rpartition('/')[2]}")

    def abort(self, messages) -> None:
        files, _ = _file_system(self.path)
        for message in messages:
            for path in message.paths if message else ():
                files.delete_file(path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make format ``warc`` known to the session and let filters reach Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ``.warc`` and ``.warc.gz`` files below ``path``.

    ``payload`` is null for revisits, and for every record without ``payloads``;
    ``payload_bytes`` is the length of the full payload all the same.
    """
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads)).load(path)


def write_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    revisit_bytes: int = 1000,
) -> None:
    """Archive each page as one record below ``path``, which must hold no archives of other pages.

    Of pages whose payloads are equal and at least ``revisit_bytes`` long, the one with the
    largest id is a ``response`` and the others are ``revisit`` records without a payload.
    A null page body is archived as empty, a null address is left out, and control characters
    in an address are escaped.
    """
    spark = pages.sparkSession
    register(spark)
    body = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    records = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.regexp_replace(url_col, "\r", "%0D"), "\n", "%0A").alias("target_uri"),
        F.sha1(body).alias("payload_digest"), F.octet_length(body).cast("long").alias("payload_bytes"), body.alias("payload"),
    )
    # Only groups of copies take part in the join's small side; a digest with very many
    # copies is split by adaptive execution like any skewed join key.
    copies = (
        records.where(F.col("payload_bytes") >= revisit_bytes).groupBy("payload_digest")
        .agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    name = lambda column: F.format_string("<urn:page:%d>", column)
    revisit = F.col("response").isNotNull() & (F.col("response") != F.col("id"))
    (
        records.join(copies, "payload_digest", "left")
        .select(
            F.when(revisit, "revisit").otherwise("response").alias("record_type"), name(F.col("id")).alias("record_id"),
            "target_uri", F.when(revisit, name(F.col("response"))).alias("refers_to"), "payload_digest", "payload_bytes",
            F.when(~revisit, F.col("payload")).alias("payload"),
        )
        .write.format("warc").mode("append").save(path)
    )


def page_id(record_id: Column) -> Column:
    """The page id in a record id written by ``write_pages``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).cast("long")
