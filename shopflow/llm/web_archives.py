"""Write pages to WARC files and read them back.

Payloads are framed in chunks as servers send them. Records above a set size are cut
into segments; continuation records name the first one, and the last one tells the total
length. A page with the same payload as another is a revisit of it and holds no payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.session import fresh_path

#: Bytes of a record's content at most; what exceeds it goes to continuation records.
SEGMENT = 1 << 14
#: Records of a file at most. With the size of a segment it bounds the size of a file.
RECORDS = 2048
#: Payloads below so many bytes are always stored.
LEAST_SHARED = 1000
CHUNK = 4096


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Of equal payloads of at least ``LEAST_SHARED`` bytes that of the largest ``page_id`` is
    stored. A null ``html`` is an empty payload, a null ``url`` an empty address; repeated
    rows are written each.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    shared = fresh_path(pages.sparkSession, "shared-payloads")
    (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
     .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1").select("digest", "stored")
     .write.parquet(shared))
    # Spark knows the size of a stored table: while the digests are few, no payload is shuffled to find its copies.
    records = (rows.join(pages.sparkSession.read.schema("digest binary, stored long").parquet(shared), "digest", "left")
               .withColumn("row", F.monotonically_increasing_id())
               .select("row", "page_id", "url", "payload", "digest", F.when(F.col("stored") != F.coalesce("page_id", F.lit(-1)), F.col("stored")).alias("refers_to"))
               .mapInArrow(_records, "record binary"))
    # The line separator of the text writer is the end of a record.
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS).text(folder))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            digest = base64.b32encode(row["digest"]).decode()
            name = f"urn:page:{row['page_id']}:{row['row']}"
            head = [("WARC-Target-URI", " ".join(row["url"].split())), ("WARC-Payload-Digest", f"sha1:{digest}")]
            if row["refers_to"] is not None:
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
                found.append(_record("revisit", name, [*head, ("WARC-Refers-To", f"<urn:page:{row['refers_to']}>")], block))
                continue
            block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(row["payload"])
            parts = [block[k:k + SEGMENT] for k in range(0, len(block), SEGMENT)]
            for number, part in enumerate(parts, 1):
                place = [("WARC-Segment-Number", number)] if len(parts) > 1 else []
                if number > 1:
                    place.append(("WARC-Segment-Origin-ID", f"<{name}>"))
                    if number == len(parts):
                        place.append(("WARC-Segment-Total-Length", len(block)))
                    found.append(_record("continuation", f"{name}:{number}", place, part))
                else:
                    found.append(_record("response", name, head + place, part))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])


def _record(kind: str, name: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"{k}: {v}" for k, v in fields), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[k:k + CHUNK] for k in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = framed[end + 2:end + 2 + size]
        if len(part) < size:
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 2 + size + 2


def read_pages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read archives and put segmented records together again.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to``,
    ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest`` (SHA-1 in lower-case
    hexadecimal) and ``intact``: whether all segments are there and the payload has its
    stated digest. Only segments are shuffled, by the record they continue. Without
    ``payloads`` that column is null: pages are checked, but not handed on.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    kind = "origin string, number int, total long, head string, block binary"
    single = files.mapInArrow(lambda batches: _parsed(batches, False), kind).select("head", "total", F.array("block").alias("blocks"))
    joined = (files.mapInArrow(lambda batches: _parsed(batches, True), kind).groupBy("origin")
              .agg(F.max("head").alias("head"), F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"))
              .select("head", "total", F.col("parts.block").alias("blocks")))
    return single.unionByName(joined).mapInArrow(
        lambda batches: _decoded(batches, payloads), "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, intact boolean")


def _fields(head: str) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.split("\r\n")[1:])}


def _parsed(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
    """Records of whole files: either those in segments or the others."""
    for batch in batches:
        for content in batch.column(0):
            data, at, rows = content.as_buffer().to_pybytes(), 0, []
            if segmented and b"\r\nWARC-Segment-Number: " not in data:
                continue
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                head = data[at:end].decode()
                fields = _fields(head)
                size = int(fields["content-length"])
                if ("warc-segment-number" in fields) == segmented:
                    first = fields["warc-type"] != "continuation"
                    total = fields.get("warc-segment-total-length")
                    rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(fields.get("warc-segment-number", 1)),
                                 int(total) if total else None, head if first else None, data[end + 4:end + 4 + size]))
                at = end + 4 + size + 4
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             ["origin", "number", "total", "head", "block"])


def _decoded(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "intact": pa.bool_()}
    for batch in batches:
        rows = [_page(row["head"], b"".join(row["blocks"]), row["total"]) for row in batch.to_pylist() if row["head"] is not None]
        if not payloads:
            rows = [(*row[:4], None, *row[5:]) for row in rows]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def _page(head: str, block: bytes, total: int | None) -> tuple:
    fields = _fields(head)
    number = lambda name: None if name.split(":")[2].rstrip(">") == "None" else int(name.split(":")[2].rstrip(">"))
    own, url, kind = number(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"]
    stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    http, _, body = block.partition(b"\r\n\r\n")
    answer = _fields(http.decode())
    if kind == "revisit":
        return own, url, kind, number(fields["warc-refers-to"]), None, int(answer["content-length"]), stated, True
    if "warc-segment-number" in fields and total != len(block):
        return own, url, kind, None, None, None, stated, False
    payload = unchunked(body) if answer.get("transfer-encoding") == "chunked" else body
    digest = hashlib.sha1(payload).hexdigest()
    return own, url, kind, None, payload, len(payload), digest, digest == stated
