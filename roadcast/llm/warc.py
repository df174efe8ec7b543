"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent frames of about ``FRAME_BYTES``; a seek table in a
skippable frame ends each bundle, so any frame can be read on its own and plain
``zstd -d`` still restores the archive.  An index maps each record to its bundle, frame
and offset in the frame.  Of pages with equal payloads one is stored; the others become
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.storage import create, new_name, open_file
from roadcast.session import fresh_dir, materialize

FRAME_BYTES = 1_000_000
BUNDLE_BYTES = 1_000_000_000
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: The pages carry no fetch time.
NO_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = NO_DATE) -> bytes:
    """One record: a response with its payload, or a revisit with the response's headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records to one bundle, frame by frame, and ends it with the seek table."""

    def __init__(self, uri: str, frame_bytes: int = FRAME_BYTES):
        self.uri, self.frame_bytes, self.out = uri, frame_bytes, create(uri)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frames, self.parts, self.size, self.written = [], [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset in the frame."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.frames), self.size
        self.parts.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        data = self.compress(b"".join(self.parts))
        self.out.write(data)
        self.written += len(data)
        self.frames.append((len(data), self.size))
        self.parts, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class Bundle:
    """Reads frames of a written bundle through its seek table."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = struct.unpack(f"<{2 * n}I", self.file.read_at(8 * n, size - 9 - 8 * n))
        self.frames, at = [], 0
        for packed, plain in zip(table[::2], table[1::2], strict=True):
            self.frames.append((at, packed, plain))
            at += packed
        self.decompress = zstandard.ZstdDecompressor().decompress

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return self.decompress(self.file.read_at(packed, at), max_output_size=plain)


def parse_record(frame: bytes, at: int = 0) -> tuple[dict, int, int]:
    """Headers of the record at an offset, where its block begins, and where it ends."""
    begin = frame.index(b"\r\n\r\n", at) + 4
    headers = {k.decode().lower(): v.decode() for k, v in HEADER.findall(frame, frame.index(b"\r\n", at) + 2, begin - 2)}
    return headers, begin, begin + int(headers["content-length"])


def read_payload(uri: str, frame: int, offset: int) -> bytes:
    """Payload of one record by its place in the index; empty for a revisit."""
    data = Bundle(uri).frame(frame)
    _, begin, end = parse_record(data, offset)
    return data[data.index(b"\r\n\r\n", begin) + 4 : end]


def write_archives(pages: DataFrame, folder: str, date: str = NO_DATE) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) and return the index.

    Of equal payloads the page with the largest ``page_id`` is stored as a response and the
    others revisit it.  A null ``html`` is an empty payload, a null ``url`` leaves out its
    header; rows without ``page_id`` are left out; a repeated row is written again.  The index has
    ``page_id``, ``file``, ``frame`` and ``offset``; an empty table gives an empty one.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).where("page_id IS NOT NULL")
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeated, "digest", "left").select("page_id", "url", "html", F.nullif("stored_id", "page_id").alias("refers_to"))

    def write(batches):
        bundle = None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if bundle is None or bundle.written > BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(new_name(folder, ".warc.zst"))
                payload = row["html"].encode()
                record = warc_record(row["page_id"], row["url"], payload, payload_digest(payload), row["refers_to"], date)
                places.append((row["page_id"], bundle.uri, *bundle.add(record)))
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*places, strict=True)], ["page_id", "file", "frame", "offset"])
        if bundle:
            bundle.close()

    return materialize(rows.mapInArrow(write, "page_id long, file string, frame long, offset long"), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, read from the files.

    ``payload_bytes`` and ``payload_digest`` of a response are computed from its payload;
    those of a revisit come from its headers, which describe the full payload.
    """

    def read(batches):
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                bundle = Bundle(uri)
                for number in range(len(bundle.frames)):
                    frame, at, records = bundle.frame(number), 0, []
                    while at < len(frame):
                        headers, begin, end = parse_record(frame, at)
                        payload_at = frame.index(b"\r\n\r\n", begin) + 4
                        refers_to = headers.get("warc-refers-to")
                        if refers_to is None:
                            n_bytes, digest = end - payload_at, payload_digest(frame[payload_at:end])
                        else:
                            http = dict(HEADER.findall(frame, frame.index(b"\r\n", begin) + 2, payload_at - 2))
                            n_bytes, digest = int(http[b"Content-Length"]), headers["warc-payload-digest"].removeprefix("sha1:")
                        ids = [None if x is None else int(x[10:-1]) for x in (headers["warc-record-id"], refers_to)]
                        records.append((ids[0], n_bytes, digest, headers["warc-type"], ids[1]))
                        at = end + 4
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*records, strict=True), kinds, strict=True)],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                    )

    files = index.select("file").distinct()
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_folder(spark) -> str:
    """A new folder for archives below the session's shared folder."""
    return fresh_dir(spark, "archives")
