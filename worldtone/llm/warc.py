"""WARC archives as chunked record tables.

Archives are written as gzip-compressed WARC files by Spark's text writer, so any storage that
Spark writes to will do. Payloads over a segment's size are split into continuation records.
They are read back as a stream of lines and come out as rows of (record, chunk number) with a
digest carried from chunk to chunk, so no task ever holds a whole large record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BROADCAST_IDS, staged

#: Payload bytes of one record, and of one chunk row.
SEGMENT, CHUNK = 1 << 20, 1 << 18

HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC headers have it."""
    sha = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(sha, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same payload, if that is another one and the payload has ``least_bytes``."""
    found = staged(pages.select("page_id", "digest", F.octet_length("payload").alias("bytes")), "payloads")
    firsts = (found.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1 and refers_to is not null").drop("n"))
    revisits = found.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = staged(revisits.select(F.col("page_id").alias("id"), F.col("digest").alias("same"), "refers_to").distinct(), "revisits")
    small = revisits.count() <= BROADCAST_IDS
    return pages.join(F.broadcast(revisits) if small else revisits,
                      F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left").drop("id", "same")


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one WARC response or revisit record per row of (``page_id``, ``url``, ``html``) to the new folder ``path``.

    Of equal payloads of at least ``least_revisit_bytes``, the row with the smallest ``page_id`` is a
    response and the others revisit it; smaller ones are all responses. A null payload is empty, a null
    URL is replaced by the record's id, and line breaks in a URL are escaped. Rows with a null id are
    written with an empty one; they may revisit but are never revisited. ``date`` is the capture time.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = with_revisits(rows.withColumn("digest", payload_digest(F.col("payload"))), least_revisit_bytes)

    def record_id(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    revisit, size = F.col("refers_to").isNotNull(), F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n"))
    uri = F.regexp_replace(F.regexp_replace(F.coalesce("url", record_id(F.col("page_id"))), "\r", "%0D"), "\n", "%0A")
    common = F.concat(F.lit("\r\nWARC-Date: "), F.lit(date), F.lit("\r\nWARC-Target-URI: "), uri,
                      F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"))
    segments = F.when(revisit, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(size / SEGMENT))).cast("int")

    def segment(number: Column) -> Column:
        first, last = number == 1, number == segments
        block = F.when(revisit, F.lit("").cast("binary")).otherwise(F.substring(F.col("payload"), (number - 1) * SEGMENT + 1, F.lit(SEGMENT)))
        block = F.when(first, F.concat(http.cast("binary"), block)).otherwise(block)
        head = F.when(first, F.concat(F.when(revisit, "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id"))))
        head = head.otherwise(F.concat(F.lit("continuation\r\nWARC-Record-ID: <urn:segment:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                                       number.cast("string"), F.lit(">\r\nWARC-Segment-Origin-ID: "), record_id(F.col("page_id"))))
        more = F.when(segments == 1, "").otherwise(F.concat(F.lit("\r\nWARC-Segment-Number: "), number.cast("string"), F.when(
            last, F.concat(F.lit("\r\nWARC-Segment-Total-Length: "), (size + F.octet_length(http)).cast("string"))).otherwise("")))
        refers = F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                                          record_id(F.col("refers_to")))).otherwise("")
        return F.concat(F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), head, common, more, refers, F.when(first, "\r\nContent-Type: application/http; msgtype=response").otherwise(""),
                                 F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n")).cast("binary"), block)

    # Numbers come first and each row cuts its own segment, so no task holds all segments of a payload at once.
    records = rows.withColumn("number", F.explode(F.sequence(F.lit(1), segments))).select(segment(F.col("number")).alias("value"))
    records.select(F.col("value").cast("string")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


class RecordReader:
    """Takes the bytes of archives piece by piece and gives chunk rows; holds no more than one piece and one chunk."""

    def __init__(self):
        self.buffer, self.left, self.record = bytearray(), None, None

    def chunk(self, data: bytes, last: bool) -> tuple:
        r = self.record
        r["sha"].update(data)
        r["bytes"] += len(data)
        r["chunks"] += 1
        running = base64.b32encode(r["sha"].digest()).decode()
        return r["id"], r["type"], r["refers_to"], r["stated_bytes"], r["stated_digest"], r["chunks"] - 1, data, r["bytes"], running, last

    def begin(self, head: bytes) -> None:
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
        self.left, self.fields = int(fields.get("content-length", 0)), fields
        self.http = fields.get("content-type", "").startswith("application/http")
        if fields.get("warc-type") != "continuation" or self.record is None or self.record["id"] != fields.get("warc-segment-origin-id"):
            self.record = {"id": fields.get("warc-record-id", ""), "type": fields.get("warc-type", ""), "refers_to": fields.get("warc-refers-to"),
                           "stated_bytes": None, "stated_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                           "sha": hashlib.sha1(), "bytes": 0, "chunks": 0}
        self.ends = "warc-segment-number" not in fields or "warc-segment-total-length" in fields

    def feed(self, data: bytes) -> Iterator[tuple]:
        self.buffer += data
        while True:
            if self.left is None:
                start = self.buffer.find(b"WARC/1.")
                end = self.buffer.find(b"\r\n\r\n", max(start, 0))
                if start < 0 or end < 0:
                    return
                head = bytes(self.buffer[start:end])
                del self.buffer[:end + 4]
                self.begin(head)
            if self.http:
                end = self.buffer.find(b"\r\n\r\n", 0, self.left)
                if end < 0 and len(self.buffer) < self.left:
                    return
                if end >= 0:
                    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", self.buffer[:end])
                    self.record["stated_bytes"] = int(stated[1]) if stated else None
                    del self.buffer[:end + 4]
                    self.left -= end + 4
                self.http = False
            while self.left > CHUNK and len(self.buffer) >= CHUNK:
                yield self.chunk(bytes(self.buffer[:CHUNK]), False)
                del self.buffer[:CHUNK]
                self.left -= CHUNK
            if len(self.buffer) < self.left:
                return
            if self.left <= CHUNK:
                yield self.chunk(bytes(self.buffer[:self.left]), self.ends)
                del self.buffer[:self.left]
                self.left = None


CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("stated_bytes", pa.int64()),
                    ("stated_digest", pa.string()), ("chunk_no", pa.int64()), ("data", pa.binary()), ("bytes_so_far", pa.int64()),
                    ("digest_so_far", pa.string()), ("last", pa.bool_())])


def parse_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, value) of archive lines in file order to chunk rows."""
    reader, file = RecordReader(), None
    for batch in batches:
        files, lines, lo = batch["file"].to_numpy(), batch["value"], 0
        while lo < len(batch):
            hi = lo + int((files[lo:] != files[lo]).argmax()) if files[-1] != files[lo] else len(batch)
            if files[lo] != file:
                reader, file = RecordReader(), files[lo]
            for at in range(lo, hi, 1024):
                rows = list(reader.feed(b"\n".join(lines[at:min(at + 1024, hi)].to_pylist()) + b"\n"))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNKS)], schema=CHUNKS)
            lo = hi


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of gzip-compressed WARC files: one row per record and chunk number.

    Columns: ``record_id``, ``record_type``, ``refers_to`` (of revisits), ``stated_bytes`` and
    ``stated_digest`` (from the headers), ``chunk_no`` (from 0), ``data``, and length and base32 SHA-1 of the
    payload up to this chunk; ``last`` marks a record's end. A record that its file cuts short has no last chunk.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(parse_lines, "record_id string, record_type string, refers_to string, stated_bytes long, stated_digest string, "
                                         "chunk_no long, data binary, bytes_so_far long, digest_so_far string, last boolean")
