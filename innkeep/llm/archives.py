"""Web archives: old ARC files converted to WARC, and WARC files read back.

An ARC file is a chain of records, each a header line and as many bytes as that line
declares.  The line has five fields in version 1 and ten in version 2; a file's first record
says which.  WARC wants more: record ids, ISO timestamps, record types and digests.  They are
derived from the record itself and its place, so a task that runs again writes the same.

Of records with equal payloads from ``REVISIT_BYTES`` on, one is kept whole and the others
become revisit records, which hold the HTTP head and refer to it.

Archives are read a file to a task.  Spark's text writer writes them, with the two line ends
that close a WARC record as separator, to any storage that Spark reaches.

A record cut off by the end of its file is kept and marked as truncated.  One without an
HTTP head becomes a ``resource`` record, and so does what stands between a damaged header line
and the next sound one, under no URL.  A date that is no date becomes 1970-01-01.  Empty
files and empty payloads are fine; records that repeat get ids of their own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.shipping import ship_by_value
from innkeep.llm.frames import small_or_joined, stored

ship_by_value(__name__)

REVISIT_BYTES = 1000
#: Bytes of records sent on at once.
BATCH_BYTES = 4 << 20

ARC_FIELDS = {
    1: ["url", "ip", "date", "mime", "length"],
    2: ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
#: URL, address, date, further fields and length.
HEADER = re.compile(rb"^\S[^\n]* [0-9.]+ [0-9]{8,14} [^\n]*[0-9]+\r?$", re.MULTILINE)
UNKNOWN = {"url": None, "ip": None, "date": "", "mime": "application/octet-stream"}
RECORD = ("record_id string, url string, ip string, date string, mime string, truncated boolean, "
          "http boolean, digest string, payload_bytes bigint")
END = "\r\n\r\n"


def arc_records(path: str, content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields and body of each record but the file's own description."""
    at, version, n = 0, None, 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").strip()
        begin, at = at, end + 1
        if not line:
            continue
        # The URL comes first and may hold blanks, so fields are counted from the right.
        fields = ARC_FIELDS[version or (2 if len(line.split()) >= 10 else 1)]
        if line.startswith("filedesc:"):
            fields = ARC_FIELDS[2 if len(line.split()) == 10 else 1]
        values = line.rsplit(maxsplit=len(fields) - 1)
        if len(values) == len(fields) and values[-1].isdecimal():
            head, length = dict(zip(fields, values)), int(values[-1])
        else:
            sound = HEADER.search(content, at)
            head, at = dict(UNKNOWN), begin
            length = (sound.start() if sound else len(content)) - begin
        body = content[at:at + length]
        at += length
        if line.startswith("filedesc:"):
            version = 2 if body[:1] == b"2" else 1
            continue
        n += 1
        head["truncated"] = len(body) < length
        head["record_id"] = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{n}')}"
        yield head, body


def iso_date(digits: str) -> str:
    try:
        return dt.datetime.strptime(digits[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def _in_batches(rows: Iterator[tuple[list, int]], names: list[str]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row, length in rows:
        held.append(row)
        size += length + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)


def read_arc(files: DataFrame, bodies: bool = True) -> DataFrame:
    """Records of ARC files (``path``, ``content``), with ``head`` and ``payload`` if asked for."""
    names = [f.split()[0] for f in RECORD.split(", ")] + ["head", "payload"] * bodies

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, int]]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                for head, body in arc_records(path.as_py(), content.as_py() or b""):
                    cut = body.find(b"\r\n\r\n") + 4 if body[:5] == b"HTTP/" and b"\r\n\r\n" in body else 0
                    payload = body[cut:]
                    row = [head["record_id"], head["url"], head["ip"], iso_date(head["date"]), head["mime"],
                           head["truncated"], cut > 0, hashlib.sha1(payload).hexdigest(), len(payload)]
                    yield row + [body[:cut], payload] * bodies, len(body) * bodies

    schema = RECORD + ", head binary, payload binary" * bodies
    return files.select("path", "content").mapInArrow(lambda batches: _in_batches(rows(batches), names), schema)


def _head_lines(fields: dict[str, Column]) -> Column:
    """WARC header; fields that are null are left out."""
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *[
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]), F.lit(END))


def convert(files: DataFrame, folder: str, prefer: Column | None = None) -> None:
    """Writes the records of ARC files as WARC files in a new ``folder``.  Of equal payloads the
    one with the largest ``prefer`` (of the columns of ``RECORD``; its date by default) is
    kept whole."""
    prefer = F.col("date") if prefer is None else prefer
    full = read_arc(files, bodies=False).where(F.col("http") & (F.col("payload_bytes") >= REVISIT_BYTES)) \
        .groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct(
            prefer.alias("prefer"), F.col("record_id").alias("id"), "url", "date")).alias("full")) \
        .where("n > 1").drop("n")
    records = read_arc(files).join(small_or_joined(stored(full)), "digest", "left")
    revisit = F.coalesce(F.col("http") & (F.col("payload_bytes") >= REVISIT_BYTES)
                         & (F.col("full.id") != F.col("record_id")), F.lit(False))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    head = _head_lines({
        "WARC-Type": F.when(revisit, "revisit").when(F.col("http"), "response").otherwise("resource"),
        "WARC-Record-ID": F.format_string("<%s>", "record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.when(F.col("ip") != "0.0.0.0", F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Payload-Length": F.col("payload_bytes").cast("string"),
        "WARC-Truncated": F.when(F.col("truncated"), "length"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, F.format_string("<%s>", "full.id")),
        "WARC-Refers-To-Target-URI": F.when(revisit, F.col("full.url")),
        "WARC-Refers-To-Date": F.when(revisit, F.col("full.date")),
        "Content-Type": F.when(F.col("http"), "application/http;msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.octet_length(block).cast("string"),
    })
    records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")) \
        .write.option("lineSep", END).option("compression", "gzip").text(folder)


def warc_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


class Inflated(io.RawIOBase):
    """Bytes of a gzip file of one or many members, unpacked as they are read."""

    def __init__(self, packed: bytes):
        self.left, self.member = memoryview(packed), zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while len(self.left) or self.member.unconsumed_tail:
            if self.member.eof:
                self.member = zlib.decompressobj(31)
            chunk = self.member.unconsumed_tail or self.left[:1 << 16]
            if not self.member.unconsumed_tail:
                self.left = self.left[1 << 16:]
            out = self.member.decompress(chunk, len(into))
            if self.member.eof and self.member.unused_data:
                self.left = memoryview(self.member.unused_data + bytes(self.left))
            if out:
                into[:len(out)] = out
                return len(out)
        return 0


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzipped WARC files in ``folder``.  Length and digest are
    taken anew from payloads that are there, and from the header for revisits."""
    schema = ("record_id string, record_type string, url string, date string, digest string, "
              "payload_bytes bigint, refers_to string, refers_to_url string" + ", payload binary" * payloads)
    names = [f.split()[0] for f in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, int]]:
        for batch in batches:
            for content in batch.column(0):
                for head, block in warc_records(io.BufferedReader(Inflated(content.as_py()), 1 << 18)):
                    kind, payload = head["warc-type"], block
                    if head.get("content-type", "").startswith("application/http"):
                        payload = block.partition(b"\r\n\r\n")[2]
                    whole = kind != "revisit"
                    yield [head["warc-record-id"].strip("<>"), kind, head.get("warc-target-uri"), head["warc-date"],
                           hashlib.sha1(payload).hexdigest() if whole else head["warc-payload-digest"].partition(":")[2],
                           len(payload) if whole else int(head["warc-payload-length"]),
                           head.get("warc-refers-to", "").strip("<>") or None, head.get("warc-refers-to-target-uri"),
                           ] + [payload if whole else None] * payloads, len(payload) * payloads

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(lambda batches: _in_batches(rows(batches), names), schema)
