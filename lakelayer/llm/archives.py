"""Convert legacy ARC web archives to WARC, and read WARC records back.

An ARC file opens with a description record that names its version's header
fields. Each record has one header line with those fields, the last of which
declares the length of what follows, so payloads may hold anything. Conversion
gives every record an identifier, an ISO time, a type and digests. Of records with
equal payloads one becomes the response; the others become revisits that refer to
it and keep their HTTP headers only.

Archives are plain or gzip files, read and written through Spark, so any storage
that Spark reaches will do. One file is handled by one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.corpus import Workspace

#: Header fields of the two ARC versions.
ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
           "Filename", "Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 1 << 22


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, header fields, body)`` of each record after the description record."""
    content = _plain(content)
    at, fields = 0, None
    while True:
        while content[at:at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(content):
            return
        end = content.index(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        length = int(values[-1])
        body = content[end + 1:end + 1 + length]
        if len(body) < length:
            raise ValueError(f"the record at {at} is shorter than it declares")
        if fields is None:
            fields = ARC_FIELDS[body.split(b" ", 1)[0]]
        else:
            yield at, dict(zip(fields, values)), body
        at = end + 1 + length


def split_message(message: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's headers, blank line included, and its payload."""
    head, blank, payload = message.partition(b"\r\n\r\n")
    return (head + blank, payload) if blank else (b"", message)


def header(head: bytes, name: str) -> str | None:
    """The value of the header field ``name``, in any case."""
    for line in head.decode("utf-8", "replace").split("\r\n"):
        key, colon, value = line.partition(":")
        if colon and key.strip().lower() == name.lower():
            return value.strip()
    return None


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += 100 + size(row)
        if total > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _record_id(archive: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content")


def convert_archives(spark: SparkSession, source: str, target: str, order: str) -> None:
    """Write the records of the ARC files under ``source`` as WARC files under ``target``.

    Of records with equal payloads the one with the smallest number in the HTTP
    header field ``order`` is the response (missing numbers come last, then the
    place in the archives decides).
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for archive, content in zip(*(batch.column(c) for c in ("archive", "content"))):
                    for offset, _, body in arc_records(content.as_py()):
                        head, payload = split_message(body)
                        number = header(head, order)
                        yield _record_id(archive.as_py(), offset), int(number) if number else None, sha1_base32(payload)
        yield from _batches(rows(), ["id", "number", "digest"], [pa.string(), pa.int64(), pa.string()], lambda r: 0)

    found = _files(spark, source).mapInArrow(keys, "id string, number bigint, digest string")
    first = found.groupBy("digest").agg(F.min(F.struct(F.col("number").isNull().alias("last"), "number", "id")).alias("first"))
    revisits = found.join(first, "digest").where("id != first.id").select("id", F.col("first.id").alias("refers_to"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for archive, content in zip(*(batch.column(c) for c in ("archive", "content"))):
                    for offset, fields, body in arc_records(content.as_py()):
                        date = fields["Archive-date"].ljust(14, "0")
                        yield (_record_id(archive.as_py(), offset), fields["URL"], fields["IP-address"],
                               f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z", body)
        yield from _batches(rows(), ["id", "url", "ip", "date", "body"], [*[pa.string()] * 4, pa.binary()], lambda r: len(r[4]))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                head, payload = split_message(r["body"])
                block = r["body"] if r["refers_to"] is None else head
                lines = ["WARC/1.1", f"WARC-Type: {'response' if r['refers_to'] is None else 'revisit'}",
                         f"WARC-Record-ID: {r['id']}", f"WARC-Date: {r['date']}", f"WARC-Target-URI: {r['url']}",
                         f"WARC-IP-Address: {r['ip']}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
                         f"WARC-Block-Digest: sha1:{sha1_base32(block)}"]
                if r["refers_to"] is not None:
                    lines += [f"WARC-Refers-To: {r['refers_to']}", f"WARC-Profile: {REVISIT_PROFILE}"]
                lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
                out.append("\r\n".join(lines).encode() + block)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    bodies = _files(spark, source).mapInArrow(records, "id string, url string, ip string, date string, body binary")
    made = bodies.join(revisits, "id", "left").mapInArrow(written, "record binary")
    # Every record ends in two line breaks, which the text writer adds; it leaves bytes as they are.
    # A middle gzip level halves the time for slightly larger files.
    (made.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("zlib.compress.level", "THREE").text(target))


def read_archives(spark: SparkSession, path: str, number: str) -> DataFrame:
    """``record_id, record_type, url, date, number, payload_bytes, payload_digest, refers_to`` of WARC records.

    Size and digest are the full payload's: taken from a response's payload itself,
    and for a revisit from its headers. ``number`` names an HTTP header field.
    """
    names = ["record_id", "record_type", "url", "date", "number", "payload_bytes", "payload_digest", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for packed in batch.column("content"):
                    content, at = _plain(packed.as_py()), 0
                    while at < len(content):
                        end = content.index(b"\r\n\r\n", at) + 4
                        own = content[at:end]
                        block = content[end:end + int(header(own, "Content-Length"))]
                        at = end + len(block) + 4
                        head, payload = split_message(block)
                        kind, value = header(own, "WARC-Type"), header(head, number)
                        whole = kind == "response"
                        yield (header(own, "WARC-Record-ID"), kind, header(own, "WARC-Target-URI"), header(own, "WARC-Date"),
                               int(value) if value else None, len(payload) if whole else int(header(head, "Content-Length")),
                               sha1_base32(payload) if whole else header(own, "WARC-Payload-Digest").removeprefix("sha1:"),
                               header(own, "WARC-Refers-To"))
        text = pa.string()
        yield from _batches(rows(), names, [text, text, text, text, pa.int64(), pa.int64(), text, text], lambda r: 0)

    return _files(spark, path).mapInArrow(run, "record_id string, record_type string, url string, date string, number bigint, "
                                               "payload_bytes bigint, payload_digest string, refers_to string")


def converted_pages(spark: SparkSession, source: str, page_header: str) -> DataFrame:
    """Convert the ARC files of ``source``, read the WARC files back, and report every page.

    ``page_id`` comes from the HTTP header field ``page_header``; ``refers_to`` is the
    page whose response a revisit repeats.
    """
    work = Workspace(spark, "archives")
    convert_archives(spark, source, f"{work.path}/warc", page_header)
    found = work.save(read_archives(spark, f"{work.path}/warc", page_header), "records")
    responses = found.where("record_type = 'response'").select(F.col("record_id").alias("id"), F.col("number").alias("page"))
    return found.join(responses, found["refers_to"] == responses["id"], "left").select(
        F.col("number").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("page").alias("refers_to"), "url", "date")
