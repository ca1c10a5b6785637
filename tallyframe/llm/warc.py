"""Web archives: pages written as WARC files and read back whole.

Each page becomes an HTTP response record with a chunked body.  A page whose
payload another page already has becomes a revisit of the one with the
smallest id.  Records over the segment size are continued in further records,
which the reader groups by the record they continue, puts in order and checks
against the total length before it undoes the chunking.

Files are written by Spark's text writer, whose line separator is the blank
lines that end a WARC record, so lost tasks are retried and half-written files
never appear; each gzip file holds a bounded number of bounded records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_dir, written
from tallyframe.sources.tables import read_table

SEGMENT_BYTES = 16_384
_RECORDS_PER_FILE = 2_000
_CHUNK_BYTES = 8_192
_ID = "urn:page:"


def _sha1_base32(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: four times 40 bits as eight digits."""
    digest = F.sha1(payload)
    eights = [F.lpad(F.conv(F.substring(digest, 1 + i, 10), 16, 32), 8, "0") for i in range(0, 40, 10)]
    return F.translate(F.concat(*eights), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _bytes(text: str) -> Column:
    return F.lit(text).cast("binary")


def _chunked(payload: Column) -> Column:
    """HTTP chunked transfer framing of a binary payload."""
    size = F.octet_length(payload)
    starts = F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(_CHUNK_BYTES))).otherwise(F.array().cast("array<int>"))
    chunks = F.transform(starts, lambda s: F.concat(
        F.hex(F.least(F.lit(_CHUNK_BYTES), size - s)).cast("binary"), _bytes("\r\n"),
        F.substring(payload, s + 1, F.lit(_CHUNK_BYTES)), _bytes("\r\n")).cast("string"))
    return F.concat(F.array_join(chunks, "").cast("binary"), _bytes("0\r\n\r\n"))


def write_pages(pages: DataFrame, path: str, least_shared_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to a new folder of gzip WARC files.

    page_id is a long, unique and not null; other columns are ignored; a null
    html or url is empty.  Payloads of at least ``least_shared_bytes`` are
    stored once, at the smallest page_id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    every = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                         payload.alias("payload"), _sha1_base32(payload).alias("digest"))
    shared = written(every.where(F.octet_length("payload") >= least_shared_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first"), "shared-payloads")
    records = every.join(shared, "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("first") != F.col("page_id")) & (F.octet_length("payload") >= least_shared_bytes), F.lit(False)))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = F.concat(_bytes(http), F.when(F.col("revisit"), _bytes("")).otherwise(_chunked(F.col("payload"))))
    segments = (records.select("page_id", "url", "digest", "first", "revisit", F.inline(F.array(F.struct(block.alias("block")))))
                .withColumn("total", F.octet_length("block"))
                .withColumn("segments", F.ceil(F.col("total") / segment_bytes).cast("int"))
                .withColumn("segment", F.explode(F.sequence(F.lit(1), F.col("segments")))))
    part = F.substring("block", (F.col("segment") - 1) * segment_bytes + 1, F.lit(segment_bytes))
    own, again = F.concat(F.lit(f"<{_ID}"), F.col("page_id"), F.lit(">")), F.col("segment") > 1

    def field(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return line if when is None else F.when(when, line).otherwise("")

    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.when(again, F.concat(F.lit(f"<{_ID}"), F.col("page_id"), F.lit(":"), F.col("segment"), F.lit(">"))).otherwise(own)),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), ~again),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), F.col("revisit")),
        field("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("first"), F.lit(">")), F.col("revisit")),
        field("WARC-Segment-Number", F.col("segment"), F.col("segments") > 1),
        field("WARC-Segment-Origin-ID", own, again),
        field("WARC-Segment-Total-Length", F.col("total"), again & (F.col("segment") == F.col("segments"))),
        field("Content-Type", F.lit("application/http; msgtype=response"), ~again),
        field("Content-Length", F.octet_length(part)), F.lit("\r\n"))
    segments.select(F.concat(head.cast("binary"), part).cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", _RECORDS_PER_FILE).text(path)


def split_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record of an uncompressed WARC file; field names in lower case."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        if data[at:at + 4] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is longer or shorter than its Content-Length")
        yield fields, data[start:at]
        at += 4


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, with chunked transfer framing undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body
    at, found = 0, []
    while at < len(body):
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        found.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(found)


_RECORD = "record_id string, record_type string, refers_to string, digest string, segment int, total long, block binary"


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                        ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in split_records(gzip.decompress(content.as_py())):
                number = fields.get("warc-segment-number")
                total = fields.get("warc-segment-total-length")
                rows.append((fields.get("warc-segment-origin-id") or fields["warc-record-id"], fields["warc-type"],
                             fields.get("warc-refers-to"), (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                             number and int(number), total and int(total), block))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, schema.types)], schema=schema)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [None if kind.as_py() == "revisit" else http_payload(block.as_py())
                    for kind, block in zip(batch.column(1), batch.column(4))]
        digests = [p if p is None else base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
        wrong = [r.as_py() for r, d, said in zip(batch.column(0), digests, batch.column(3)) if d and said.as_py() and d != said.as_py()]
        if wrong:
            raise ValueError(f"payload and digest of {wrong[0]} differ")
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(payloads, pa.binary()), pa.array(digests, pa.string())],
                                         names=["record_id", "record_type", "refers_to", "payload", "digest"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of a folder: record_id, record_type, refers_to, payload, digest.

    Continued records come back whole; a missing or repeated segment, a wrong
    total length or a wrong digest fails the job naming the record.  Revisits
    have no payload and no digest of their own.
    """
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(_parsed, _RECORD)
    columns = ["record_id", "record_type", "refers_to", "digest", "block"]
    segments = parts.where("segment is not null").groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("s"), F.max("total").alias("total"),
        F.max(F.when(F.col("segment") == 1, F.struct("record_type", "refers_to", "digest"))).alias("first"))
    block = F.array_join(F.transform("s", lambda x: x["block"].cast("string")), "").cast("binary")
    in_order = F.transform("s", lambda x: x["segment"]) == F.sequence(F.lit(1), F.size("s"))
    whole = segments.select("record_id", "first.*", "total", in_order.alias("in_order"), F.inline(F.array(F.struct(block.alias("block")))))
    checked = whole.withColumn("block", F.when(F.col("in_order") & F.col("total").eqNullSafe(F.octet_length("block").cast("long")), F.col("block"))
                               .otherwise(F.raise_error(F.concat(F.lit("segments do not add up: "), F.col("record_id"))).cast("binary")))
    return parts.where("segment is null").select(*columns).unionByName(checked.select(*columns)).mapInArrow(
        _decoded, "record_id string, record_type string, refers_to string, payload binary, digest string")


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored pages as WARC files, read them back and describe each page's record."""
    path = fresh_dir(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, rf"{_ID}(\d+|-\d+)", 1).cast("long")

    records = written(read_records(spark, path).select(
        F.when(F.col("record_id").isNotNull(), page("record_id")).alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")), "records")
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    referred = responses.join(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return responses.unionByName(revisits.drop("payload_bytes", "payload_digest").join(referred, "refers_to", "left"))
