"""Writing web pages to WARC archives and reading archives record by record.

Archives are gzip files with one member for each record, so that a reader can
skip or resume at any record. They are opened through pyarrow's file systems
(local and shared folders, HDFS, S3, ...).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 16
ARCHIVE = "path string, records long, bytes long"
RECORD = ("path string, position long, record_type string, record_id string, refers_to string, target_uri string, "
          "payload_bytes long, payload_digest string, digest_ok boolean, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and the path in it; Hadoop writes local paths with a single slash."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def header(first: str, fields: list[tuple[str, object]]) -> bytes:
    """A header block; fields without a value are left out, and line ends in values are escaped."""
    lines = [f"{k}: {re.sub(r'[\x00-\x1f]', lambda m: f'%{ord(m[0]):02X}', str(v))}" for k, v in fields if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def page_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response with the page, or a revisit that refers to an equal page.

    Both hold the HTTP header with the page's length; only a response holds
    the page. The payload digest is that of the page in both.
    """
    block = header("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    if refers_to is None:
        block += payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id and f"<{record_id}>"),
        ("WARC-Date", date), ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", "sha1:" + base32_sha1(hashlib.sha1(payload).digest())),
        ("WARC-Block-Digest", "sha1:" + base32_sha1(hashlib.sha1(block).digest())),
        ("WARC-Refers-To", refers_to and f"<{refers_to}>"), ("WARC-Profile", refers_to and REVISIT),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(header("WARC/1.1", fields) + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``record_id``, ``url``, ``html`` and ``refers_to`` as records; returns a row per archive.

    The html goes out in UTF-8, null as an empty payload. Each task writes
    files of its own, a new one after ``file_bytes``. Only files of tasks that
    ended well are listed: the list is written as a table beside them, and a
    repeated task leaves at most files that no list names. An empty table
    makes no archive.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = open_path(folder)
        out, path, records, size = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("record_id", "url", "html", "refers_to"))):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path, records, size = f"{folder}/{name}", 0, 0
                    system.create_dir(at, recursive=True)
                    out = system.open_output_stream(f"{at}/{name}", compression=None)
                record_id, url, html, refers_to = row
                size += out.write(page_record(record_id, url, (html or "").encode(), refers_to, date))
                records += 1
                if size >= file_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    spark = pages.sparkSession
    listed = f"{folder}/archives"
    pages.select("record_id", "url", "html", "refers_to").mapInArrow(write, ARCHIVE).write.parquet(listed)
    return spark.read.schema(ARCHIVE).parquet(listed)


class Member:
    """One gzip member of a stream, decompressed as far as it is asked for."""

    def __init__(self, source: BinaryIO, begun: bytes):
        self.source, self.raw, self.plain = source, begun, b""
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bool:
        """Add up to a chunk to ``plain``; false at the member's end."""
        while not self.inflate.eof:
            self.raw = self.raw or self.source.read(CHUNK)
            if not self.raw:
                raise EOFError("the archive ends within a record")
            found = self.inflate.decompress(self.raw, CHUNK)
            self.raw = self.inflate.unconsumed_tail
            if found:
                self.plain += found
                return True
        return False

    def fields(self) -> tuple[int, dict[str, str]]:
        """Read a header block: its length and its fields by lower-case name."""
        while b"\r\n\r\n" not in self.plain:
            if not self.more():
                raise ValueError("a record has no complete header")
        block, _, self.plain = self.plain.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in block.decode(errors="replace").split("\r\n")[1:])
        return len(block) + 4, {k.strip().lower(): v.strip() for k, _, v in pairs}

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, chunk by chunk."""
        while length:
            if not self.plain and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.plain = self.plain[:length], self.plain[length:]
            length -= len(part)
            yield part

    def end(self) -> bytes:
        """Read up to the member's end; returns the bytes after it."""
        while self.more():
            self.plain = b""
        return self.inflate.unused_data


def read_records(source: BinaryIO, payloads: bool = False) -> Iterator[dict]:
    """The records of one archive in order, each page checked against its digest.

    ``payload_bytes`` and ``payload_digest`` are those of the whole page: for a
    revisit they come from its header, and ``digest_ok`` then tells whether
    the block that it does have is intact. ``payload`` is filled on demand.
    """
    begun, position = source.read(CHUNK), 0
    while begun:
        member = Member(source, begun)
        _, fields = member.fields()
        block = hashlib.sha1()
        length = int(fields["content-length"])
        http: dict[str, str] = {}
        if fields.get("content-type", "").startswith("application/http"):
            before = member.plain
            size, http = 0, {}
            while b"\r\n\r\n" not in before[:length]:
                if not member.more():
                    raise ValueError("a page has no complete HTTP header")
                before = member.plain
            size, _ = before.index(b"\r\n\r\n") + 4, None
            block.update(before[:size])
            _, http = member.fields()
            length -= size
        payload, page, kept = hashlib.sha1(), 0, []
        for part in member.take(length):
            block.update(part)
            payload.update(part)
            page += len(part)
            if payloads:
                kept.append(part)
        begun = member.end() or source.read(CHUNK)
        kind, claimed = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
        ok = fields.get("warc-block-digest") in (None, "sha1:" + base32_sha1(block.digest()))
        found = base32_sha1(payload.digest())
        revisit = kind == "revisit"
        yield {
            "position": position, "record_type": kind,
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": int(http.get("content-length", 0)) if revisit else page,
            "payload_digest": claimed if revisit else found,
            "digest_ok": ok and (revisit or claimed in ("", found)),
            "payload": b"".join(kept) if payloads and not revisit else None}
        position += 1


def read_archives(spark: SparkSession, archives: DataFrame, payloads: bool = False) -> DataFrame:
    """A row for each record of the archives whose ``path`` is listed; each archive is read by one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("position", pa.int64()), ("record_type", pa.string()),
                            ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("digest_ok", pa.bool_()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, at = open_path(path)
                with system.open_input_stream(at, compression=None) as source:
                    rows, held = [], 0
                    for record in read_records(source, payloads):
                        rows.append(record | {"path": path})
                        held += len(record["payload"] or b"")
                        if len(rows) >= 2000 or held >= 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD)


def link_revisits(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``first_id``: the smallest page_id with an equal html, if smaller.

    A page of under ``revisit_from`` bytes never refers to another, nor does
    one without a page_id. Null html equals empty html.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("_same"))
    first = (pages.filter(F.octet_length("html") >= revisit_from).groupBy("_same")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return pages.join(first, "_same", "left").select(
        "page_id", "url", "html", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("first_id"))
