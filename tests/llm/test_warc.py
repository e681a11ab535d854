"""Tests for WARC reading and writing. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow.parquet as pq
import pytest

from attemptlake.llm import queries, warc
from attemptlake.operators.salting import BROADCAST_ROWS_CONF
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    setting,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b"


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_gzip_member(block, *fields, length=None):
    header_lines = [
        "WARC/1.0",
        *fields,
        f"content-length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


class ShortReadStream(io.BytesIO):
    def read(self, size):
        return super().read(5)


def test_reads_records_from_other_writers():
    http = b"HTTP/1.0 404 Gone\nContent-Type: text/plain\n\nbody\r\n\r\nmore"
    members = [
        make_gzip_member(
            b"software: x", "WARC-Type: warcinfo", "WARC-Record-ID:", " \t<urn:x>"
        ),
        make_gzip_member(
            http,
            "warc-type: response",
            "Content-Type: application/http;msgtype=response",
            f"WARC-Block-Digest: sha256:{hashlib.sha256(http).hexdigest()}",
        ),
    ]
    info, response = warc.read_records(io.BytesIO(b"".join(members)))
    assert (info["status"], info["record_id"], info["payload"]) == (
        "ok",
        "<urn:x>",
        b"software: x",
    )
    assert (response["status"], response["http_status"]) == ("ok", 404)
    assert (response["offset"], response["payload"]) == (
        len(members[0]),
        b"body\r\n\r\nmore",
    )


@pytest.mark.parametrize("opened", [io.BytesIO, ShortReadStream])
def test_reports_corruption_and_resumes_at_next_record(opened):
    valid = make_gzip_member(b"sound", f"WARC-Block-Digest: sha1:{sha1(b'sound')}")
    invalid_cases = [
        (
            "bad_digest",
            make_gzip_member(b"other", f"WARC-Block-Digest: sha1:{sha1(b'sound')}"),
        ),
        (
            "bad_digest",
            make_gzip_member(b"other", f"WARC-Payload-Digest: sha1:{sha1(b'sound')}"),
        ),
        ("bad_framing", make_gzip_member(b"block", length=4)),
        ("bad_framing", make_gzip_member(b"block", length=9)),
        ("bad_framing", gzip.compress(b"no record")),
        ("bad_gzip", valid[:-6] + b"\xff" + valid[-5:]),
        ("bad_gzip", valid[:30]),
        ("bad_gzip", b"stray bytes"),
        ("too_large", make_gzip_member(bytes(5000))),
    ]
    members = [
        *(member for case in invalid_cases for member in (case, ("ok", valid))),
        ("bad_gzip", valid[:-1]),
    ]
    records = warc.read_records(
        opened(b"".join(data for _, data in members)), max_record_bytes=1000
    )
    expected = [(status, len(data)) for status, data in members]
    assert [
        (record["status"], record["stored_bytes"]) for record in records
    ] == expected


def test_reads_records_lazily():
    stream = io.BytesIO(
        make_gzip_member(b"first")
        + make_gzip_member(random.Random(0).randbytes(1_000_000))
    )
    assert (
        next(warc.read_records(stream))["payload"] == b"first"
        and stream.tell() < 100_000
    )


@pytest.mark.parametrize("limit", [0, 1 << 26])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, limit):
    bodies = [*EDGE_CASE_TEXTS, "one", RECORD_LIKE_PAYLOAD, "one", "large " * 3_000_000]
    rows = [
        (i - 2, f"http://example.org/é {i}\r\nX: y", html)
        for i, html in enumerate(bodies)
    ]
    pages = with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)).repartition(3)
    archive_dir = tmp_path / "web archives"
    with setting(spark, BROADCAST_ROWS_CONF, limit):
        warc.write_archives(pages, str(archive_dir))
    records = warc.read_archives(spark, str(archive_dir), stream_above=limit)
    records_by_id = {row.record_id: row for row in records.collect()}

    assert len(records_by_id) == len(rows)
    last_id_by_html = {html or "": page_id for page_id, _, html in rows}
    for page_id, _, html in rows:
        record = records_by_id[f"<urn:page:{page_id}>"]
        payload = (html or "").encode()
        assert record.url == f"http://example.org/é%20{page_id + 2}%0D%0AX:%20y"
        assert (record.status, record.payload_digest) == ("ok", sha1(payload))
        assert record.payload_bytes == len(payload)
        if page_id == last_id_by_html[html or ""]:
            assert (record.record_type, record.payload == payload) == ("response", True)
        else:
            assert (record.record_type, record.payload) == ("revisit", None)
            assert record.refers_to == f"<urn:page:{last_id_by_html[html or '']}>"
        archive_bytes = (archive_dir / record.file.rpartition("/")[2]).read_bytes()
        raw_record = gzip.decompress(
            archive_bytes[record.offset : record.offset + record.stored_bytes]
        )
        assert (
            raw_record.startswith(b"WARC/1.1\r\n")
            and record.record_id.encode() in raw_record
        )


def test_small_payloads_duplicate_rows_and_null_ids_are_written_as_responses(
    spark, tmp_path
):
    rows = [
        (1, None, "ab"),
        (2, "", "ab"),
        (3, None, "abc"),
        (4, None, "abc"),
        (4, None, "abc"),
    ]
    pages = table(spark, [*rows, (None, None, "abc")], PAGE_SCHEMA)
    warc.write_archives(pages, str(tmp_path / "out"), min_revisit_bytes=3)
    records = warc.read_archives(spark, str(tmp_path / "out"))
    actual = records.select(*map(warc.page_id_of, ("record_id", "refers_to"))).collect()
    expected = [(1, None), (2, None), (3, 4), (4, None), (4, None), (None, None)]
    assert sorted(map(tuple, actual), key=str) == expected


def test_single_task_rolls_over_files_at_size_limit(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (page_id, None, rng.randbytes(rng.randrange(40_000)).hex())
        for page_id in range(300)
    ]
    pages = table(spark, rows, PAGE_SCHEMA).coalesce(1)
    warc.write_archives(pages, str(tmp_path / "out"), file_bytes=2 << 20)
    sizes = sorted(file.stat().st_size for file in tmp_path.glob("out/*.warc.gz"))
    assert len(sizes) > 2 and 1 << 20 < sizes[1] <= sizes[-1] <= 2 << 20
    records = warc.read_archives(spark, str(tmp_path / "out"))
    actual = records.select(warc.page_id_of("record_id"), "status", "payload").collect()
    assert sorted(actual) == [
        (page_id, "ok", html.encode()) for page_id, _, html in rows
    ]


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        warc.write_archives(
            table(spark, [(1, "u", "h")], PAGE_SCHEMA), str(tmp_path / "out")
        )
    assert warc.read_archives(spark, str(tmp_path / "out")).collect() == []


def test_query_matches_sql_and_sha1_digests(spark, medium_data):
    result = queries.warc_round_trip(spark, medium_data)
    assert_agrees_with_sql(result, queries.ARCHIVED_PAGES_SQL, medium_data)
    assert set(result.select("page_id", "payload_digest", "status").collect()) == {
        (page["page_id"], sha1(page["html"].encode()), "ok")
        for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    }
