"""WARC archives of web captures, written and read by Spark.

A capture is a transaction of several records: the request, the response (or a revisit
record that refers to an earlier response with the same payload) and metadata.  They name
each other by WARC-Concurrent-To and may lie in any order and in different archives.
Reading parses all records, joins those of a transaction and gives one nested row for each capture.

Archives hold a bounded number of captures, as a task reads an archive as a whole.

Defined results: a null payload is empty; captures equal in key and payload share their record
ids and are all read back; a missing request or metadata record leaves that part null; a damaged
rest of an archive is left out.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURES_PER_ARCHIVE = 4000
HEADERS = {"record_id": "WARC-Record-ID", "type": "WARC-Type", "concurrent_to": "WARC-Concurrent-To",
           "refers_to": "WARC-Refers-To", "uri": "WARC-Target-URI", "date": "WARC-Date",
           "payload_digest": "WARC-Payload-Digest"}


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of binary data: each 20 bits are five hex and four base32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, key: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws("/", F.lit(kind), key.cast("string"), digest).cast("binary")),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column, headers: dict[str, Column], media: str, block: Column) -> Column:
    """A record as text; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers.items()]
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\n"), F.concat_ws("", *lines),
                    F.lit(f"Content-Type: {media}\r\nContent-Length: "), F.octet_length(block).cast("string"),
                    F.lit("\r\n\r\n"), block)


def write_captures(captures: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write ``captures`` (key long, url, payload text) as archives into the new folder ``path``.

    Of captures with equal payloads of at least ``least_revisit_bytes``, the one with the smallest
    key is written as response; the others are revisits of it, without payload.
    """
    payload = F.coalesce("payload", F.lit(""))
    rows = captures.select(F.col("key").cast("long").alias("key"), F.regexp_replace(
        F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    repeated = rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("number")).where("number > 1").drop("number")
    rows = rows.join(repeated, "digest", "left")

    key, digest = F.col("key"), F.col("digest")
    revisit = F.coalesce(key != F.col("first"), F.lit(False))
    own = _record_id("response", key, digest)
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    shared = {"WARC-Date": now, "WARC-Target-URI": F.col("url")}
    host = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1)
    target = F.regexp_replace("url", "^[a-z]+://[^/?#]*", "")
    request = _record(F.lit("request"), {"WARC-Record-ID": _record_id("request", key, digest), "WARC-Concurrent-To": own, **shared},
                      "application/http;msgtype=request",
                      F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    response = _record(F.when(revisit, "revisit").otherwise("response"), {
        "WARC-Record-ID": own, **shared, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("first"), digest)),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")},
        "application/http;msgtype=response", F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))))
    metadata = _record(F.lit("metadata"), {"WARC-Record-ID": _record_id("metadata", key, digest), "WARC-Concurrent-To": own, **shared},
                       "application/warc-fields", F.coalesce(F.concat(F.lit("capture-key: "), key.cast("string"), F.lit("\r\n")), F.lit("")))
    end = "\r\n\r\n"
    rows.select(F.concat_ws(end, request, response, metadata).alias("value")).write.option("lineSep", end) \
        .option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_ARCHIVE).text(path)


RECORD = ", ".join(f"{c} string" for c in HEADERS) + ", http_header string, payload binary"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def inflated(archive: bytes) -> bytes:
    """The content of a plain or compressed archive, up to the place where its compression is broken."""
    content, at = [], 0
    while archive[at:at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            while not member.eof and at < len(archive):
                piece = archive[at:at + (1 << 16)]
                content.append(member.decompress(piece))
                at += len(piece)
        except zlib.error:
            break
        at -= len(member.unused_data)
    return b"".join(content) if at else archive


def parse(archive: bytes):
    """The records of an archive as (fields, block), by their stated lengths.

    A record without a right length counts as damaged: it comes whole, with that as its only field, and
    reading goes on at the next record.
    """
    archive = inflated(archive)
    at = archive.find(b"WARC/")
    while at >= 0 and (end := archive.find(b"\r\n\r\n", at)) >= 0:
        fields = _fields(archive[at:end])
        length = fields.get("content-length", "")
        stop = end + 4 + int(length) if length.isdigit() else len(archive) + 1
        if stop <= len(archive) and archive[stop:stop + 4] in (b"\r\n\r\n", b""):
            yield fields, archive[end + 4:stop]
            at = archive.find(b"WARC/", stop)
        else:
            following = archive.find(b"\r\n\r\nWARC/", end)
            stop = len(archive) if following < 0 else following
            yield {"warc-type": "damaged"}, archive[at:stop]
            at = following + 4 if following >= 0 else -1


def _record_batches(batches):
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for fields, block in parse(archive.as_py()):
                head, split, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
                rows.append([*(fields.get(h.lower()) for h in HEADERS.values()), head.decode("utf-8", "replace"), payload])
            if rows:
                types = [pa.string()] * (len(HEADERS) + 1) + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=[*HEADERS, "http_header", "payload"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_record_batches, RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: nested request, response and metadata; revisits stand in response."""
    records = read_records(spark, path)
    part = lambda kind: records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.min(F.struct("uri", "date", "http_header", "payload")).alias(kind))
    response = records.where("type in ('response', 'revisit')").select(
        "record_id", F.struct(*[c for c in records.columns if c != "concurrent_to"]).alias("response"))
    return response.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left").select(
        "request", "response", "metadata")


def capture_report(captures: DataFrame) -> DataFrame:
    """key, payload_bytes, payload_digest, record_type and refers_to (a key) of each capture."""
    rows = captures.select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"capture-key: (-?\d+)", 1).alias("key"),
        F.col("response.record_id").alias("record_id"), F.col("response.refers_to").alias("original"),
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.http_header", r"(?i)content-length: *(\d+)", 1).cast("long").alias("payload_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"))
    rows = rows.withColumn("key", F.when(F.col("key") != "", F.col("key")).cast("long"))
    originals = rows.where("record_type = 'response'").groupBy(F.col("record_id").alias("original")).agg(F.min("key").alias("refers_to"))
    return rows.join(originals, "original", "left").select("key", "payload_bytes", "payload_digest", "record_type", "refers_to")
