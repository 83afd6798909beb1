"""Write web pages as WARC archives and read archives in parallel.

Each record is a gzip member of its own, so a reader can start anywhere: a task
scans its byte range for the gzip magic, decodes the start of each candidate to
see whether a WARC header follows, and reads the records that start inside its
range, past its end if need be.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page, payload: bytes, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    url = re.sub(r"[\r\n]", "", page.url or "")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page.page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = gzip.compress(head.encode() + http + payload + b"\r\n\r\n", 6, mtime=0)
    # The writer below ends each row with a zero byte, so a member must end with
    # one. Its last byte is the top byte of its size: zero below 16 MB. A larger
    # record is followed by an empty member.
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) to WARC files in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest page_id is the response and the others are revisits of it.
    Smaller payloads are always responses. NULL html is an empty payload.
    Repeated rows of that largest page_id are responses too; a page without an
    id revisits any equal page that has one. Other columns are ignored.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = pages.select("page_id", "url", body.alias("payload")).withColumn("_sha", F.sha1("payload"))
    copies = page.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("_sha").agg(
        F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    marked = page.join(copies, "_sha", "left").withColumn(
        "refers_to", F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first")))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [
                _record(p, p.payload, p.refers_to, date) for p in batch.itertuples()]})

    made = marked.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string")).mapInPandas(members, "value binary")
    # Rows of bytes through the text writer: it works on any store and keeps
    # only what finished tasks wrote.
    made.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


class _Range:
    """A file read forward in blocks from some position."""

    def __init__(self, file, start: int):
        self.file, self.at, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        block = self.file.read(BLOCK)
        self.data += block
        return bool(block)

    def skip(self, n: int) -> None:
        self.data = self.data[n:]
        self.at += n


def _member(r: _Range) -> bytes | None:
    """The content of the member at the front of ``r``, which moves past it; None
    if what is there does not decode to a WARC header."""
    unzip, out, used = zlib.decompressobj(31), [], 0
    known = False
    try:
        while not unzip.eof:
            if used == len(r.data) and not r.more():
                return None
            out.append(unzip.decompress(r.data[used : used + BLOCK]))
            used = min(used + BLOCK, len(r.data)) - len(unzip.unused_data)
            if not known and sum(map(len, out)) >= 5:
                if not b"".join(out).startswith(b"WARC/"):
                    return None
                known = True
    except zlib.error:
        return None
    if known:
        r.skip(used)
    return b"".join(out) if known else None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def records_in_range(uri: str, start: int, end: int) -> Iterator[dict]:
    """Records whose first byte lies in ``[start, end)`` of one archive."""
    fs, path = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    with fs.open_input_file(path) as file:
        r = _Range(file, start)
        while r.at < end:
            found = r.data.find(MAGIC)
            if found < 0 or found + len(MAGIC) > len(r.data):
                r.skip(max(0, len(r.data) - len(MAGIC) + 1))
                if r.at >= end or not r.more():
                    return
                continue
            r.skip(found)
            if r.at >= end:
                return
            content = _member(r)
            if content is None:
                r.skip(1)
                continue
            head, _, block = content.partition(b"\r\n\r\n")
            fields = _fields(head)
            block = block[: int(fields.get("content-length", 0))]
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = fields.get("warc-type") == "revisit"
            yield {
                "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
                "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit
                else payload_digest(payload),
                "payload": None if revisit else payload,
            }


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20, payload: bool = True) -> DataFrame:
    """All records of the WARC files in a folder: record_id, record_type, uri,
    refers_to, payload_bytes, payload_digest and, unless switched off, payload.

    Files are listed by Spark and read in ranges of ``split_bytes`` through
    pyarrow's file systems (local and mounted folders, HDFS, S3, GCS). The
    digest is computed from the payload; a revisit names that of its original.
    An empty folder of archives gives no records.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    splits = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    n = files.agg(F.sum(F.ceil(F.col("length") / split_bytes))).first()[0] or 1
    schema = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string"
    names = [f.split()[0] for f in schema.split(", ")] + ["payload"] * payload

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                rows, size = [], 0
                for record in records_in_range(s.path, s.start, min(s.start + split_bytes, s.length)):
                    rows.append(record)
                    size += len(record["payload"] or b"") * payload + 500
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return splits.repartition(int(n)).mapInPandas(read, schema + ", payload binary" * payload)
