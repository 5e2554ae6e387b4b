"""Legacy ARC archives converted to WARC, and WARC archives written and read.

An ARC file begins with a version block that names the fields of its records;
each record is a line of those fields, the last one its length, and that many
bytes. The converter gives every record what WARC asks for and ARC lacks: an
identifier, an ISO time, a type and digests. Of records with equal payloads one
is stored whole and the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_BATCH = 200
RECORDS_PER_FILE = 20_000
# Shorter payloads are always stored whole.
MIN_SHARED_BYTES = 1000

# The fields of a record line by the version that the file's first block declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD_SCHEMA = ("record_id string, url string, ip string, captured string, mime string, "
                 "http binary, payload binary, payload_digest string")
SEPARATOR = "\r\n\r\n"


def _opened(content: bytes) -> io.BufferedReader | gzip.GzipFile | io.BytesIO:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _iso_time(arc_date: str) -> str:
    """ARC dates have up to 14 digits; missing ones are the start of the period."""
    padded = arc_date + "00000101000000"[len(arc_date) :]
    return datetime.strptime(padded, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP answer's headers, with the blank line after them, and its body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[: end + 4], block[end + 4 :])


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file, without its version block.

    A file that ends within a record, or a record line without the declared
    fields, raises ValueError: what follows could not be trusted.
    """
    archive = _opened(content)
    if not (first := archive.readline().strip()):
        return
    block = archive.read(int(first.rsplit(b" ", 1)[1]))
    fields = ARC_FIELDS[block.split(b" ", 1)[0]]
    place = 0
    while line := archive.readline():
        if not (line := line.rstrip(b"\r\n")):
            continue  # records are set apart by empty lines
        # An address may hold blanks, the other fields can't.
        values = line.rsplit(b" ", len(fields) - 1)
        if len(values) != len(fields):
            raise ValueError(f"{name}: record line {line[:200]!r} has not the fields {fields}")
        record = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
        body = archive.read(int(record["length"]))
        if len(body) != int(record["length"]):
            raise ValueError(f"{name}: the record of {record['url']} ends early")
        http, payload = split_http(body)
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}",
            "url": record["url"], "ip": record["ip"], "captured": _iso_time(record["date"]), "mime": record["mime"],
            "http": http, "payload": payload, "payload_digest": hashlib.sha1(payload).hexdigest(),
        }
        place += 1


def _batches(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for record in records:
        waiting.append(record)
        if len(waiting) == RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (field.split() for field in schema.split(", "))])


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as ``path`` and ``content``, as Spark's binaryFile source reads them.

    Plain and gzip files of versions 1 and 2 are understood. Empty or null
    contents have no records.
    """
    schema = _arrow_schema(RECORD_SCHEMA)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                yield from _batches(arc_records(path.as_py(), content.as_py() or b""), schema)

    return archives.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def with_revisits(records: DataFrame, order: Column, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``records`` with ``refers_to``: the id of the record that holds an equal payload, or null.

    Of equal payloads of at least ``min_bytes`` the record with the greatest
    ``order`` holds it. Ties go to the greatest record id.
    """
    large = F.length("payload") >= min_bytes
    keys = records.filter(large).select("payload_digest", F.struct(order.alias("o"), "record_id").alias("rank"))
    holders = keys.groupBy("payload_digest").agg(F.max("rank").alias("holder"), F.count("*").alias("copies"))
    holders = holders.filter("copies > 1").select(F.col("payload_digest").alias("digest"), "holder.record_id")
    holders = holders.withColumnRenamed("record_id", "holder")
    joined = records.join(holders, large & (F.col("payload_digest") == F.col("digest")), "left")
    return joined.withColumn("refers_to", F.when(F.col("holder") != F.col("record_id"), F.col("holder"))).drop(
        "digest", "holder")


def _bytes(text: Column) -> Column:
    return text.cast("binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records, with ``refers_to`` where they revisit another, as gzip WARC files under ``path``.

    Spark's text writer ends each row with the two empty lines that end a WARC
    record, so archives can be written to any file system that Spark knows.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    digest = lambda hexadecimal: F.concat(F.lit("sha1:"), hexadecimal)
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Date": F.col("captured"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": digest(F.col("payload_digest")),
        "WARC-Refers-To": F.concat(F.lit("<"), "refers_to", F.lit(">")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers.items()]
    head = F.concat(F.lit("WARC/1.0\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))
    records.select(F.concat(_bytes(head), block).cast("string").alias("value")).write.option(
        "lineSep", SEPARATOR).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


WARC_SCHEMA = ("record_id string, record_type string, url string, captured string, payload_digest string, "
               "refers_to string, http binary, payload binary")


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of a WARC file; a record that ends early raises ValueError."""
    archive = _opened(content)
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            field, _, value = line.partition(b": ")
            headers[field.decode().lower()] = value.decode("utf-8", "replace")
        length = int(headers["content-length"])
        block = archive.read(length)
        if len(block) != length:
            raise ValueError(f"{name}: record {headers.get('warc-record-id')} ends early")
        http, payload = split_http(block)
        refers_to = headers.get("warc-refers-to")
        yield {
            "record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
            "url": headers.get("warc-target-uri"), "captured": headers.get("warc-date"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
            "refers_to": refers_to and refers_to.strip("<>"), "http": http, "payload": payload,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``; a revisit has no payload of its own."""
    schema = _arrow_schema(WARC_SCHEMA)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                yield from _batches(warc_records(name.as_py(), content.as_py()), schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, WARC_SCHEMA)
