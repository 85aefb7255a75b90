"""WARC archives of page captures: writing them, and assembling their records into transactions.

A capture is three records. The response holds the page; the request and the metadata
record name it in ``WARC-Concurrent-To``. A page whose payload another response
already holds becomes a revisit record that refers to it. `assemble` joins the records
of a capture back through those identifiers into one nested row.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF = "\r\n"
#: Payloads shorter than this are always stored again.
SHORT = 1000
RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "headers string, payload binary, payload_bytes long, payload_digest string"
)


def _record(kind: str, record_id: Column, date: str, content_type: str, block: Column, **named: Column) -> Column:
    """One whole record as text; named headers that are null are left out."""
    lines = [F.lit(f"WARC/1.1{_CRLF}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"WARC-Date: {date}")]
    lines += [F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in named.items()]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2), block)


def _id(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture, F.lit(f":{kind}>"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write the captures ``page_id, url, html`` as gzip-compressed WARC files in the folder ``path``.

    Of pages with equal payloads of at least `SHORT` bytes the one with the largest
    ``page_id`` is stored and the others refer to it. A capture is named by its ``page_id`` (``-`` if null) and a digest of the row, so
    pages that share an id, or have none, stay apart; rows that are equal throughout are one capture. A null ``html`` is an empty payload, a null
    ``url`` leaves its header out, and line breaks in a URL become spaces. Spark's text writer
    commits whole files, so a lost task leaves none behind.
    """
    payload, number = F.coalesce("html", F.lit("")), F.coalesce(F.col("page_id").cast("string"), F.lit("-"))
    sha1 = F.sha1(payload.cast("binary"))
    name = F.concat_ws(":", number, F.substring(F.sha1(F.concat_ws("\n", sha1, "url").cast("binary")), 1, 16))
    pages = pages.select(F.col("page_id").alias("page"), name.alias("capture"), "url", payload.alias("payload"), sha1.alias("sha1"))
    known = pages.select("page", "capture", "sha1").where(F.octet_length("payload") >= SHORT)
    order = F.struct(F.col("page").isNotNull(), "page", "capture")
    kept = known.groupBy("sha1").agg(F.max_by("capture", order).alias("kept"), F.min_by("capture", order).alias("least")).where("kept != least").select("sha1", "kept")
    again = known.join(kept, "sha1").where("capture != kept").select("capture", "kept").distinct()
    rows = pages.join(again, "capture", "left")
    uri = F.regexp_replace("url", "[\r\n]", " ")
    own, digest = F.col("capture"), F.concat(F.lit("sha1:"), F.col("sha1"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(_CRLF * 2)
    )
    response = _record("response", _id(own, "response"), date, "application/http;msgtype=response", F.concat(http, "payload"), WARC_Target_URI=uri, WARC_Payload_Digest=digest)
    revisit = _record(
        "revisit", _id(own, "response"), date, "application/http;msgtype=response", http,
        WARC_Target_URI=uri, WARC_Payload_Digest=digest, WARC_Refers_To=_id(F.col("kept"), "response"),
        WARC_Profile=F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    )
    get = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_CRLF * 2}"))
    request = _record("request", _id(own, "request"), date, "application/http;msgtype=request", get, WARC_Target_URI=uri, WARC_Concurrent_To=_id(own, "response"))
    fields = F.concat(F.lit("page-id: "), F.substring_index(own, ":", 1), F.lit(_CRLF))
    metadata = _record("metadata", _id(own, "metadata"), date, "application/warc-fields", fields, WARC_Target_URI=uri, WARC_Concurrent_To=_id(own, "response"))
    end = _CRLF * 2
    text = F.concat_ws(end, request, F.when(F.col("kept").isNull(), response).otherwise(revisit), metadata)
    rows.select(text.alias("value")).write.option("compression", "gzip").option("lineSep", end).option("maxRecordsPerFile", 20_000).text(path)


_HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.M)


class _Inflated(io.RawIOBase):
    """The bytes of a gzip file of any number of members, or of a plain one."""

    def __init__(self, data: bytes):
        self.rest, self.member = memoryview(data), None
        self.plain = data[:2] != b"\x1f\x8b"

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while len(self.rest):
            if self.plain:
                got, self.rest = self.rest[: len(out)], self.rest[len(out) :]
            else:
                self.member = self.member or zlib.decompressobj(31)
                got = self.member.decompress(self.rest, len(out))
                self.rest = memoryview(self.member.unused_data if self.member.eof else self.member.unconsumed_tail)
                self.member = None if self.member.eof else self.member
            if len(got):
                out[: len(got)] = got
                return len(got)
        return 0


def _records(data: bytes, payloads: bool) -> Iterator[tuple]:
    stream = io.BufferedReader(_Inflated(data), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        named = {k.lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(b"".join(lines))}
        block = stream.read(int(named.get(b"content-length", 0)))
        kind, head, payload = named.get(b"warc-type"), "", block
        if named.get(b"content-type", "").startswith("application/http"):
            start, gap, payload = block.partition(b"\r\n\r\n")
            head = start.decode("utf-8", "replace")
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if kind == "revisit":
            told = re.search(r"(?im)^content-length:\s*(\d+)", head)
            size, digest = int(told[1]) if told else None, named.get(b"warc-payload-digest", "").removeprefix("sha1:") or None
        keep = payload if payloads or kind == "metadata" else None
        yield (*(named.get(n) for n in (b"warc-record-id", b"warc-type", b"warc-concurrent-to", b"warc-refers-to", b"warc-target-uri", b"warc-date")), head, keep, size, digest)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of all WARC files under ``path``, gzip-compressed or not.

    Records end where their ``Content-Length`` says, whatever their payload holds. A revisit
    has the size and digest that its headers give for the payload it refers to. Without ``payloads``,
    only metadata records keep theirs.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 7 + [pa.binary(), pa.int64(), pa.string()]
        names = [c.split()[0] for c in RECORD.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for i in range(batch.num_rows):
                rows, held = [], 0
                for row in _records(batch.column(0)[i].as_py(), payloads):
                    rows.append(row)
                    held += 500 + len(row[7] or b"")
                    if held > 1 << 24:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its requests and its metadata records.

    Requests and metadata join the response that their ``concurrent_to`` names. Those whose
    response is missing form a capture without one, so no record is lost. Records
    repeated under one id count once.
    """
    parts = ["record_id", "target_uri", "date", "headers", "payload", "payload_bytes", "payload_digest"]
    once = records.where(F.col("record_id").isNotNull()).dropDuplicates(["record_id"])
    responses = once.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), F.struct("record_type", "refers_to", *parts).alias("response")
    )

    def partners(kind: str) -> DataFrame:
        own = once.where(F.col("record_type") == kind).groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        return own.agg(F.array_sort(F.collect_list(F.struct(*parts))).alias(kind))

    return responses.join(partners("request"), "capture_id", "full").join(partners("metadata"), "capture_id", "full")
