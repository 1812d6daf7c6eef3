"""WARC archives as compressed text files of a bounded number of records.

A page whose payload another page repeats is written as a ``revisit`` of it.  Payloads are sent in
chunked transfer framing and cut into segments of bounded size: the first segment is the
``response`` record, the others are ``continuation`` records that name it.  Reading puts the
segments back together by origin and number, checks the total length and removes the framing.

Records are told apart by the version line that starts each.  The writer ends a chunk inside any
such line of a payload, so its archives always read back whole; in a foreign
archive that holds one, the length check reports the record instead of returning it shortened.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.lookup import lookup

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SEGMENT_BYTES = 64 * 1024
FILE_RECORDS = 20_000
CHUNK_BYTES = 16 * 1024

RECORD = ("record_id string, type string, uri string, digest string, refers_to string, "
          "origin string, segment int, total_bytes long, block binary, whole boolean")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing, with no version line left whole in it."""
    framed, line = [], VERSION.encode()
    pieces = payload.split(line)
    for k, piece in enumerate(pieces):
        piece = (line[4:] if k else b"") + piece + (line[:4] if k < len(pieces) - 1 else b"")
        framed += [b"%x\r\n%b\r\n" % (len(part), part) for part in
                   (piece[i:i + chunk_bytes] for i in range(0, len(piece), chunk_bytes))]
    return b"".join(framed) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        at = line_end + 2
        if not size:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        parts.append(body[at:at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"{VERSION}{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(record_id: str, uri: str | None, payload: bytes, refers_to: str | None,
                 segment_bytes: int) -> list[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    uri = (uri or "").replace("\r", "%0D").replace("\n", "%0A") or None
    about = {"WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri,
             "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        return [_record({"WARC-Type": "revisit", **about, "WARC-Refers-To": f"<{refers_to}>"}, HTTP)]
    block = HTTP + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", **about}, block)]
    records = [_record({"WARC-Type": "response", **about, "WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        last = number == len(parts)
        records.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>",
            "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if last else None}, part))
    return records


def with_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Add ``refers_to``: the largest ``key`` with the same payload, or NULL on that row itself.

    Payloads are compared by their SHA-256.  Only hashes that occur more than once are looked up,
    so the payloads themselves stay where they are while those are few.
    """
    hashed = pages.drop("refers_to").withColumn("__hash", F.unhex(F.sha2(payload, 256)))
    repeated = lookup(hashed.groupBy("__hash").agg(F.max(key).alias("refers_to"), F.count("*").alias("__n"))
                      .where("__n > 1").drop("__n"))
    joined = hashed.join(repeated, "__hash", "left").drop("__hash")
    return joined.withColumn("refers_to", F.when(F.col("refers_to") != F.col(key), F.col("refers_to")))


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (record_id, uri, payload, refers_to) as gzip files of 20,000 records at most.

    Such a file is read by one task, in a stream.  A NULL payload counts as empty.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(page_records(
                    row["record_id"], row["uri"], row["payload"] or b"", row["refers_to"], segment_bytes),
                    pa.binary())], ["value"])

    rows = pages.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    (rows.mapInArrow(lines, "value binary").select(F.col("value").cast("string"))
     .write.mode("overwrite").option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _header(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*<?([^\r\n]*?)>?[ \t]*\r?$", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``; ``whole`` is false if its block is cut short."""
    lines = spark.read.option("lineSep", VERSION).text(path).where("value != ''")
    head = F.substring_index("value", RECORD_END, 1)
    split = lines.select(head.alias("head"), F.octet_length(head).alias("n"),
                         F.col("value").cast("binary").alias("data"))
    length = _header(F.col("head"), "Content-Length").try_cast("int")
    head = F.col("head")
    return split.select(
        _header(head, "WARC-Record-ID").alias("record_id"), _header(head, "WARC-Type").alias("type"),
        _header(head, "WARC-Target-URI").alias("uri"),
        F.replace(_header(head, "WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("digest"),
        _header(head, "WARC-Refers-To").alias("refers_to"),
        _header(head, "WARC-Segment-Origin-ID").alias("origin"),
        _header(head, "WARC-Segment-Number").cast("int").alias("segment"),
        _header(head, "WARC-Segment-Total-Length").cast("long").alias("total_bytes"),
        F.substring("data", F.col("n") + 5, length).alias("block"),
        (F.octet_length("data") >= F.col("n") + 4 + length).alias("whole"))


def reassembled(records: DataFrame) -> DataFrame:
    """Join each response with its continuations, in segment order.

    ``whole`` turns false if a segment is missing, repeated or short, or if the total length
    differs.  Records without segments pass through without a shuffle.
    """
    origin = F.coalesce("origin", "record_id")
    parts = records.where(F.col("segment").isNotNull()).groupBy(origin.alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "uri", "digest", "refers_to")],
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_bytes").alias("total_bytes"), F.min("whole").alias("whole"))
    block = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"]))
    numbers = F.transform("parts", lambda part: part["segment"])
    joined = parts.withColumn("block", block).withColumn("whole", F.coalesce(
        F.col("whole") & (numbers == F.sequence(F.lit(1), F.size("parts")))
        & (F.octet_length("block") == F.col("total_bytes")), F.lit(False)))
    columns = ["record_id", "type", "uri", "digest", "refers_to", "block", "whole"]
    return records.where(F.col("segment").isNull()).select(columns).unionByName(joined.select(columns))


def payload(block: Column) -> Column:
    """The payload of an HTTP response block, free of chunked framing; NULL if that is broken."""

    @F.arrow_udf("binary")
    def decoded(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in blocks:
            yield pa.array(map(_payload, batch.to_pylist()), pa.binary())

    return decoded(block)


def _payload(block: bytes | None) -> bytes | None:
    head, found, body = (block or b"").partition(RECORD_END.encode())
    if not found:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    try:
        return unchunked(body)
    except ValueError:
        return None
