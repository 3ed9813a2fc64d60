"""Web archives: pages as WARC records in Zstandard files with a shared dictionary.

An archive starts with a skippable frame that holds the compression dictionary;
every record follows as a frame of its own.  Tasks write and read archives through
pyarrow's file systems, so the folder can be on any shared store it supports.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Magic number of the skippable frame that carries the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
# Payloads shorter than this are always stored whole.
MIN_REVISIT_BYTES = 100
# Uncompressed bytes after which a task starts the next archive, and bytes of its
# first pages from which the archive's dictionary is trained.
ARCHIVE_BYTES = 64 << 20
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 16 << 10
READ_BYTES = 1 << 16

RECORD_SCHEMA = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, payload binary"
)


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too uniform samples: use them as they are
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" "))


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def build_record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP headers and leaves out the payload."""
    revisit = refers_to is not None and refers_to != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        # A control character would end the header line; it is written as a percent code.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields["WARC-Refers-To"] = _page_urn(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Read one record and check its version, lengths and digest; raises ValueError if one is wrong."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields.get("Content-Length", -1))
    if version != "WARC/1.1" or not mark:
        raise ValueError(f"not a WARC/1.1 record: {version[:40]!r}")
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields.get('WARC-Record-ID')}: block of {len(rest) - 4} bytes, header says {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    full_size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != full_size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: payload does not match its length or digest")
    number = lambda urn: int(x) if (x := urn[len("<urn:page:"):-1]) else None
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": full_size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number(fields["WARC-Refers-To"]) if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def write_archive(out: BinaryIO, records: list[bytes], dictionary: zstandard.ZstdCompressionDict) -> None:
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for record in records:
        out.write(compressor.compress(record))


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one frame at a time; raises ValueError if it is cut short."""
    magic, size = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    packed = source.read(size)
    if packed[:4] == zstandard.FRAME_HEADER:
        packed = zstandard.ZstdDecompressor().decompress(packed)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(packed))
    left = source.read(READ_BYTES)
    while left:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not left and not (left := source.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(left))
            left = frame.unused_data if frame.eof else b""
        yield b"".join(parts)
        left = left or source.read(READ_BYTES)


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write one record per page under ``folder`` and return the archives written.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id
    is stored and the others become revisits of it.  A null html is an empty payload;
    a null id or url is left out of the record.  Pages that share the smallest id are
    all stored.

    Returns ``archive`` (path) and ``records``.  Each task attempt writes files of its
    own name, and only those of successful attempts are listed, so lost executors
    leave no double records for readers of the list.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    stored = (
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first_id")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def flush(records: list[bytes], samples: list[bytes]) -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(posixpath.join(root, name)) as out:
                write_archive(out, records, _train(samples))
            return pa.RecordBatch.from_pylist([{"archive": posixpath.join(folder, name), "records": len(records)}])

        records, samples, size, sampled = [], [], 0, 0
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                for page_id, url, html, digest, first_id in zip(*(c.to_pylist() for c in part.columns)):
                    payload = html.encode()
                    records.append(build_record(page_id, url, payload, digest, first_id, date))
                    size += len(records[-1])
                    if sampled < SAMPLE_BYTES:
                        samples.append(records[-1][:SAMPLE_BYTES // 8])
                        sampled += len(samples[-1])
                    if size >= ARCHIVE_BYTES:
                        yield flush(records, samples)
                        records, samples, size, sampled = [], [], 0, 0
        if records:
            yield flush(records, samples)

    return (
        rows.join(stored, "digest", "left").select("page_id", "url", "html", "digest", "first_id")
        .mapInArrow(write, "archive string, records bigint")
        .checkpoint()
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives that the column ``archive`` lists.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload``.  Length and digest describe the full payload, for revisits too, whose
    ``payload`` is null.  A damaged archive raises an error that names it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            try:
                with store.open_input_stream(name) as source:
                    for record in read_archive(source):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
            except (ValueError, zstandard.ZstdError) as error:
                raise ValueError(f"{path}: {error}") from error
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A fixed number of partitions: the few short paths would otherwise all go to one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive").repartition(tasks, "archive").mapInArrow(read, RECORD_SCHEMA)
