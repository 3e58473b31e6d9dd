"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC archive opens with a version block that names the fields of its record
headers; each record then declares its length.  From these the converter makes
WARC records with identifiers, timestamps, types and digests.  Of records with
equal payloads one is kept whole and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = "\r\n\r\n"
#: Records per WARC file; a file is read back as one value.
FILE_RECORDS = 10_000


def arc_records(content: bytes) -> Iterator[tuple[str, dict[str, str] | None, bytes]]:
    """Identifier, header fields and body of each record after the version block.

    Lower-case field names come from the archive's own version block.  A body
    that ends before its declared length is returned as far as it goes; an
    empty archive has no records.  Where a header should be but is not, everything up to the next
    line that is one comes as a body without header fields.
    """
    names, at, archive = ["url", "archive-length"], 0, ""
    lost = None  # where unreadable content began
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").strip()
        # Only the first field, the address, may hold spaces.
        values = line.rsplit(" ", len(names) - 1)
        version = line.startswith("filedesc:")
        if not (version or len(values) == len(names)) or not re.fullmatch("[0-9]+", line.rsplit(" ", 1)[-1]):
            if line and lost is None:  # records are separated by empty lines
                lost = at
            at = end + 1
            continue
        if lost is not None:
            yield _record_id(archive, lost), None, content[lost:at]
            lost = None
        length = int(line.rsplit(" ", 1)[1])
        body = content[end + 1:end + 1 + length]
        if version:
            about = body.decode("utf-8", "replace").splitlines()
            names = [x.lower() for x in about[1].split()] if len(about) > 1 else names
            archive = line
        else:
            yield _record_id(archive, at), dict(zip(names, values)), body
        at = end + 1 + length
    if lost is not None:
        yield _record_id(archive, lost), None, content[lost:]


def _record_id(archive: str, at: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{at}"))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _warc_date(date: str) -> str:
    """14 digits as a WARC timestamp; missing digits count as the earliest moment."""
    d = (re.sub(r"\D", "", date) + "19700101000000"[len(re.sub(r"\D", "", date)):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def parse_arc(archives: DataFrame, content: str = "content") -> DataFrame:
    """One row per record of each ARC archive in the binary column ``content``.

    HTTP records are split into ``http_header`` and ``payload``; for others the
    whole body is the payload.  NULL contents have no records.  Content without a readable
    header becomes a row whose ``uri`` is NULL, with the bytes as ``payload``.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                rows = []
                for record, found, body in arc_records(content or b""):
                    fields = found or {}
                    head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                    rows.append((record, fields.get("url"), _warc_date(fields.get("archive-date", "")),
                                 fields.get("ip-address", ""), fields.get("content-type", ""), head + gap, payload,
                                 base32_sha1(payload)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, _PARSED.types)], schema=_PARSED)

    return archives.select(content).mapInArrow(
        parse, "record_id string, uri string, date string, ip string, content_type string, "
               "http_header binary, payload binary, digest string")


_PARSED = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("date", pa.string()), ("ip", pa.string()),
                     ("content_type", pa.string()), ("http_header", pa.binary()), ("payload", pa.binary()),
                     ("digest", pa.string())])


def write_warc(records: DataFrame, prefer: Column, path: str, least_bytes: int = 0) -> None:
    """Write parsed records as gzip-compressed WARC files under ``path``.

    Of records with equal payloads of at least ``least_bytes``, that with the
    highest ``prefer`` is stored whole and the others as revisits of it.  NULL payloads count as
    empty.  Rows without a ``uri`` were unreadable and are left out.  An empty table gives files without records.
    """
    records = records.where("uri is not null").withColumns(
        {c: F.coalesce(c, F.lit(b"")) for c in ("http_header", "payload")})
    keep = F.struct(prefer.alias("prefer"), "record_id", "uri", "date")
    whole = (records.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.max(keep).alias("whole"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    joined = records.join(whole, "digest", "left")
    revisit = F.coalesce(F.col("whole.record_id") != F.col("record_id"), F.lit(False))
    is_http = F.octet_length("http_header") > 0
    block = F.concat("http_header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        line("WARC-Target-URI", F.col("uri")), line("WARC-Date", F.col("date")),
        F.when(F.col("ip") != "", line("WARC-IP-Address", F.col("ip"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(_REVISIT_PROFILE)),
            line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "whole.record_id", F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("whole.uri")), line("WARC-Refers-To-Date", F.col("whole.date")),
            line("X-Payload-Length", F.octet_length("payload").cast("string")))).otherwise(""),
        line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # The text writer passes bytes on unchanged, whatever they encode.
    (joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", _RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``.

    ``digest`` and ``payload_bytes`` describe the full payload, also for
    revisits, whose ``refers_to`` names the record that holds it.  Digests of
    stored payloads are computed anew; a mismatch is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as file:
                    while file.readline():
                        fields = {}
                        while (line := file.readline().rstrip(b"\r\n")):
                            name, _, value = line.partition(b": ")
                            fields[name.decode()] = value.decode("utf-8", "replace")
                        block = file.read(int(fields["Content-Length"]))
                        file.read(len(_RECORD_END))
                        http = fields["Content-Type"].startswith("application/http")
                        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                        if not revisit and base32_sha1(payload) != digest:
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                        rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"],
                                     fields["WARC-Date"], head.decode("utf-8", "replace"), digest,
                                     int(fields["X-Payload-Length"]) if revisit else len(payload),
                                     fields.get("WARC-Refers-To")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, _READ.types)], schema=_READ)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(
        read, "record_id string, record_type string, uri string, date string, http_header string, digest string, "
              "payload_bytes bigint, refers_to string")


_READ = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                   ("http_header", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
                   ("refers_to", pa.string())])
