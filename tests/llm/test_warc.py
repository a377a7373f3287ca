"""Tests for lossless WARC round trips, format compatibility and corruption handling. Corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
from random import Random

import pytest

from reqwatch.llm import plans, warc
from reqwatch.llm.warc_format import encode_record, read_records
from reqwatch.sources.scratch import materialize
from tests.llm.corpus import (
    PAGE,
    sort_nulls_first,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.rows import make_df, records, collect_sorted_tuples

BODY = f"<p>{generate_text('page', 40)}</p>\r\n\r\nWARC/1.1\r\n\r\n"
HTML_SAMPLES = [
    None,
    "",
    "é" * 50,
    "é" * 50,
    "x" * 99,
    "x" * 99,
    BODY,
    BODY,
    generate_text("long", 40_000),
]
EDGE_CASE_PAGES = [
    *(
        {"page_id": 5 - i, "url": f"http://a.example/{i}", "html": html}
        for i, html in enumerate(HTML_SAMPLES)
    ),
    {"page_id": None, "url": None, "html": BODY},
    *[{"page_id": 9, "url": "http://a.example/é\r\nWARC-Type: forged", "html": BODY}]
    * 2,
]


def expected_records(pages):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    for page_id, payload in payloads:
        canonical_id = min(
            other_id
            for other_id, other in payloads
            if other == payload and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_every_page_round_trips_as_response_or_revisit(
    spark, sample_dir, tmp_path, data
):
    pages = {
        "sample": read_sample_rows(sample_dir, "pages"),
        "odd": EDGE_CASE_PAGES,
        "empty": [],
    }[data]
    with_conflicting_columns(make_df(spark, pages, PAGE)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted_tuples(
        plans.archived_pages(spark, tmp_path)
    ) == sort_nulls_first(expected_records(pages))


def test_archives_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    pages_df = make_df(spark, EDGE_CASE_PAGES, PAGE).coalesce(2)
    archive_dir = tmp_path / "with space"
    archives_df = warc.write_archives(pages_df, str(archive_dir), archive_bytes=1000)
    assert sorted(
        size for (size,) in collect_sorted_tuples(archives_df, "bytes")
    ) == sorted(f.stat().st_size for f in archive_dir.iterdir())
    assert archives_df.count() > 2
    records_df = warc.read_archives(warc.find_archives(spark, str(archive_dir)))
    assert collect_sorted_tuples(
        warc.restore_pages(records_df), "page_id", "html"
    ) == collect_sorted_tuples(pages_df.fillna("", "html"), "page_id", "html")
    headers = [dict(record["headers"]) for record in records(records_df)]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    } < response_ids
    for path, offset, size in collect_sorted_tuples(
        records_df, "path", "offset", "size"
    ):
        member = (archive_dir / path.rpartition("/")[2]).read_bytes()[
            offset : offset + size
        ]
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\nWARC-Type: re")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    def materialize_with_simulated_retry(df, purpose):
        df.collect()
        return materialize(df, purpose)

    monkeypatch.setattr(warc, "materialize", materialize_with_simulated_retry)
    warc.write_archives(make_df(spark, EDGE_CASE_PAGES, PAGE), str(tmp_path))
    assert warc.read_archives(warc.find_archives(spark, str(tmp_path))).count() == len(
        EDGE_CASE_PAGES
    )


VALID_RECORD = encode_record({"WARC-Type": "resource"}, Random(0).randbytes(100_000), 6)
SMALL_UNCOMPRESSED_RECORD = gzip.decompress(
    encode_record({"WARC-Type": "resource"}, b"hello", 6)
)


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (VALID_RECORD[:50_000], "gzip"),
        (VALID_RECORD[:-6] + bytes(6), "gzip"),
        (b"no archive at all", "gzip"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (
            gzip.compress(SMALL_UNCOMPRESSED_RECORD.replace(b"hello", b"jello")),
            "block-digest",
        ),
        (
            gzip.compress(
                SMALL_UNCOMPRESSED_RECORD.replace(b"Length: 5", b"Length: 4")
            ),
            "Content-Length",
        ),
        (gzip.compress(SMALL_UNCOMPRESSED_RECORD * 2), "Content-Length"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"hello", 6),
            "payload-digest",
        ),
    ],
    ids=[
        "cut off",
        "checksum",
        "noise",
        "other content",
        "altered",
        "length",
        "two in one",
        "payload",
    ],
)
def test_reader_reports_corruption_and_resumes_at_next_record(damaged, complaint):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert (corrupt.offset, corrupt.size, corrupt.payload) == (
        len(VALID_RECORD),
        len(damaged),
        None,
    )
    assert complaint in corrupt.error
    assert len(before.payload) == len(after.payload) == 100_000


def test_reads_legacy_records_with_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    content = (
        b"WARC/1.0\r\nwarc-block-digest:\r\n  sha1:%s\r\nCONTENT-LENGTH: 5\r\n\r\nhello\r\n\r\n"
        % digest
    )
    assert [
        record[3:] for record in read_records(io.BytesIO(gzip.compress(content)))
    ] == [(b"hello", None)]


def test_corrupt_record_fails_job_unless_skipping_is_enabled(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-1])
    archives = warc.find_archives(spark, str(tmp_path))
    errors = collect_sorted_tuples(
        warc.read_archives(archives, skip_damage=True), "error"
    )
    assert errors == [(None,), ("broken or truncated gzip member",)]
    with pytest.raises(Exception, match=f"at byte {len(VALID_RECORD)}"):
        warc.read_archives(archives).collect()
