"""Read and write web archives (WARC 1.1) that store one gzip member per record.

The reader makes a single pass over each file. It decompresses a few kilobytes at a time until a
member ends, frames the record by its Content-Length and verifies its digests, so a task holds only
one record and one output batch in memory. Files are read in parallel. A corrupt member is reported
as an error row, and reading resumes at the next member.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_extract, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from attemptlake.files import Folder
from attemptlake.llm.texts import MEGABYTE, as_text
from attemptlake.operators.salting import broadcast_or_salted_join
from attemptlake.workspace import ScratchDir

OK = "ok"
BAD_GZIP = "bad_gzip"
BAD_FRAMING = "bad_framing"
BAD_DIGEST = "bad_digest"
TOO_LARGE = "too_large"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "status": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 15
_BATCH_BYTES = 4 * MEGABYTE
_ROW_BYTES = 1024
_BUNDLE_BYTES = MEGABYTE


def read_archives(
    spark: SparkSession,
    path: str,
    stream_above: int = 64 * MEGABYTE,
    max_record_bytes: int = 1024 * MEGABYTE,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or below ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``offset`` and ``stored_bytes`` locate the gzip member. ``payload`` is the HTTP message body, or
    the whole block for non-HTTP records, and ``payload_digest`` is its base32 SHA-1. A revisit
    record has no payload; its digest and size are those it declares for the referenced record.

    ``status`` is ``ok`` or ``bad_digest`` for parsed records. Rows with ``bad_gzip``,
    ``bad_framing`` or ``too_large`` contain only the location. Spark loads files of up to
    ``stream_above`` bytes. Larger files are streamed, which requires a file system Arrow can open.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            with _open_archive(file["path"], file["content"]) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append(record | {"file": file["path"]})
                    buffered_bytes += _ROW_BYTES + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    read_options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **read_options)
    small_files = files.where(col("length") <= stream_above).select("path", "content")
    large_files = files.where(col("length") > stream_above).select("path")
    all_files = small_files.unionByName(large_files, allowMissingColumns=True)
    return all_files.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def read_records(
    stream: BinaryIO, max_record_bytes: int = 1024 * MEGABYTE
) -> Iterator[dict]:
    """Yield an archive's records in order. They cover every byte except empty gzip members."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        raw_chunks = []
        parts = []
        size = 0
        try:
            while not decompressor.eof:
                if not (pending := pending or stream.read(_READ_BYTES)):
                    raise EOFError
                raw_chunks.append(pending)
                decompressed = decompressor.decompress(pending)
                size, pending = size + len(decompressed), decompressor.unused_data
                if size <= max_record_bytes:
                    parts.append(decompressed)
        except (zlib.error, EOFError):
            stored_bytes, pending = _skip_corrupt_member(stream, b"".join(raw_chunks))
            record = {"status": BAD_GZIP}
        else:
            stored_bytes = sum(map(len, raw_chunks)) - len(pending)
            record = (
                _parse_record(b"".join(parts))
                if size <= max_record_bytes
                else {"status": TOO_LARGE}
            )
        if record:
            yield record | {"offset": offset, "stored_bytes": stored_bytes}
        offset += stored_bytes


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    file_bytes: int = 32 * MEGABYTE,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. A null html is written as an
    empty payload, a missing URL falls back to the record id, and a page without an id is always a
    response. Duplicate rows are all written, and other columns are ignored. An empty input produces
    a directory with no records.

    A task rolls over to a new file before exceeding ``file_bytes``, regardless of partition size;
    only records larger than a megabyte after compression can push a file over the limit. With the
    defaults, ``read_archives`` can therefore load the files from any file system Spark supports.

    Files go through Spark's output committer, so a lost executor leaves no partial files, and the
    directory is published atomically. Deduplication groups only digests, never page contents.
    """
    if file_bytes < 1:
        raise ValueError("a file must have room for at least one byte")
    bundle_bytes = min(_BUNDLE_BYTES, file_bytes)
    spark = pages.sparkSession
    parent, _, name = str(path).rstrip("/").rpartition("/")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    can_deduplicate = (octet_length("payload") >= min_revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        as_text("url").alias("url"),
        as_text("html").cast("binary").alias("payload"),
    ).withColumn("content", when(can_deduplicate, unhex(sha2("payload", 256))))

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(date=date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for bundle in _bundle_members(members, bundle_bytes):
            yield pa.record_batch({"line": [_strip_trailing_zero_byte(bundle)]})

    with ScratchDir(spark, parent or ".") as scratch:
        originals = scratch.keep(
            hashed_pages.groupBy("content")
            .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
            .where("first < original")
            .drop("first")
        )
        joined = broadcast_or_salted_join(
            hashed_pages, originals, ["content"], ["page_id"], "left"
        ).drop("content")
        staging_dir = Folder(spark, scratch.child("archives"))
        lines = joined.mapInArrow(serialize_partition, "line binary").select(
            col("line").cast("string")
        )
        writer = lines.write.option("maxRecordsPerFile", file_bytes // bundle_bytes)
        writer.text(staging_dir.path, compression="none", lineSep="\0")
        for part in staging_dir.matches("part-*.txt"):
            staging_dir.rename(part, part.removesuffix(".txt") + ".warc.gz")
        Folder(spark, parent or ".").adopt(staging_dir.path, name)


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``; null for any other id."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, file_path = FileSystem.from_uri(quote(path, safe="/:@"))
    return file_system.open_input_stream(file_path, compression=None)


def _skip_corrupt_member(stream: BinaryIO, corrupt_data: bytes) -> tuple[int, bytes]:
    """Scan to the next candidate gzip header; return the skipped byte count and remaining buffer."""
    skipped, buffer = 1, corrupt_data[1:]
    while (start := buffer.find(_GZIP_MAGIC)) < 0:
        if not (chunk := stream.read(_READ_BYTES)):
            return skipped + len(buffer), b""
        tail = buffer[1 - len(_GZIP_MAGIC) :]
        skipped = skipped + len(buffer) - len(tail)
        buffer = tail + chunk
    return skipped + start, buffer[start:]


def _parse_record(member: bytes) -> dict | None:
    """Parse a decompressed gzip member as a single WARC record, or return None if it is empty."""
    if not member:
        return None
    header, _, rest = member.partition(_BLANK_LINE)
    version, fields = _parse_header(header)
    length = _parse_int(fields.get("content-length"))
    if (
        not version.startswith("WARC/")
        or length is None
        or rest[length:] != _BLANK_LINE
    ):
        return {"status": BAD_FRAMING}

    block = payload = rest[:length]
    status_line, http_fields = "", fields
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        (status_line, http_fields), payload = _parse_header(http_header), b"".join(body)
    status_match = re.match(r"HTTP/\S+ +([0-9]{3})\b", status_line)
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_status": int(status_match[1]) if status_match else None,
        "content_type": http_fields.get("content-type"),
    }
    declared_digest = fields.get("warc-payload-digest", "")
    digests_match = _matches_digest(block, fields.get("warc-block-digest", ""))
    if record["record_type"] == "revisit":
        record["payload_digest"] = declared_digest.partition(":")[2].upper() or None
        record["payload_bytes"] = (
            _parse_int(http_fields.get("content-length")) if status_line else None
        )
    else:
        digest = _sha1(payload)
        digests_match &= declared_digest == f"sha1:{digest}" or _matches_digest(
            payload, declared_digest
        )
        record |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    return record | {"status": OK if digests_match else BAD_DIGEST}


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the fields keyed by lowercase name, unfolding continuation lines."""
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {
        name.strip().lower(): value.strip(" \t\r") for name, _, value in fields
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def _matches_digest(data: bytes, declared_digest: str) -> bool:
    """Verify an ``algorithm:value`` digest in base32 or hex. Missing or unknown algorithms pass."""
    algorithm, _, value = declared_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_gzip_member(
    page_id: int | None, url: str, payload: bytes, original: int | None, date: str
) -> bytes:
    """Serialize a page as a gzipped WARC record. A revisit has the HTTP header but no body."""
    is_revisit = original not in (None, page_id)
    digest = _sha1(payload)
    record_id = f"urn:sha1:{digest}" if page_id is None else f"{_PAGE_URN}{page_id}"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        or record_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{original}>",
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), 4, _GZIP_WBITS
    )


def _bundle_members(members: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Pack whole members into bundles of up to ``max_bytes``; an oversized member is yielded alone.

    Spark caps output files by row count, so bounding the row size also bounds the file size.
    """
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > max_bytes:
            yield bytes(bundle)
            bundle.clear()
        bundle += member
    if bundle:
        yield bytes(bundle)


def _strip_trailing_zero_byte(members: bytes) -> bytes:
    """Strip the final zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended first so that the data ends in zero.
    """
    return (members + zlib.compress(b"", 1, _GZIP_WBITS) if members[-1] else members)[
        :-1
    ]
