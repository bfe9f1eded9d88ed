"""Tests for WARC round trips and corrupt record reporting. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from tests.helpers import row_multiset, create_df
from tests.llm.corpus import generate_text
from tidehouse.llm import plans
from tidehouse.llm.warc import WarcWriter, build_capture_index, read_warc
from tidehouse.llm.warc_records import (
    FramingError,
    format_record,
    extract_http_payload,
    build_http_response,
    parse_records,
)

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é \r\nWARC-Type: x", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "http://c.example/", None),
    (3, None, ""),
    (4, "http://d.example/", "0\r\n\r\nWARC/1.1\r\n\x00雪" * 50),
    (5, "http://e.example/", generate_text(5, 50_000)),
    (5, "http://e.example/", generate_text(5, 50_000)),
]


def make_segments(origin_id, block, total=None):
    """Split a response block into three WARC segment records."""
    response = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": "<other>",
        "WARC-Segment-Origin-ID": origin_id,
    }
    headers = [
        response,
        continuation,
        continuation | {"WARC-Segment-Total-Length": total or len(block)},
    ]
    segments = zip(headers, (block[:30], block[30:-9], block[-9:]))
    return [
        format_record(
            header | {"WARC-Target-URI": origin_id, "WARC-Segment-Number": number},
            content,
        )
        for number, (header, content) in enumerate(segments, 1)
    ]


def test_segmented_pages_round_trip_across_files(spark, tmp_path):
    path = tmp_path / "out"
    pages_df = create_df(spark, PAGES, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    WarcWriter(chunk_bytes=37, segment_bytes=500, records_per_file=100).write(
        pages_df, str(path)
    )
    records_df = read_warc(spark, str(path))
    assert records_df.filter("error IS NOT NULL").isEmpty()
    payloads = {
        row.page_id: bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {
        page_id: html.encode() for page_id, _, html in PAGES if page_id in (3, 4, 5, 7)
    }
    index_df = build_capture_index(records_df)
    revisits_df = index_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to_page", "payload_bytes"
    )
    assert row_multiset(revisits_df) == Counter(
        [(1, 7, 11), (None, 7, 11), (2, 3, 0), (5, 5, len(payloads[5]))]
    )

    files = list(path.glob("*.warc.gz"))
    headers = [
        fields
        for file in files
        for fields, _ in parse_records(io.BytesIO(gzip.decompress(file.read_bytes())))
    ]
    assert (
        len(files) > 5
        and len({fields["warc-record-id"] for fields in headers}) == len(headers) > 500
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    WarcWriter(min_revisit_bytes=12).write(
        create_df(spark, PAGES, SCHEMA), str(tmp_path / "out")
    )
    index_df = build_capture_index(read_warc(spark, str(tmp_path / "out")))
    assert row_multiset(index_df.select("record_type")) == {
        ("response",): 7,
        ("revisit",): 1,
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    WarcWriter().write(create_df(spark, [], SCHEMA), str(tmp_path / "out"))
    assert build_capture_index(read_warc(spark, str(tmp_path / "out"))).isEmpty()


def test_reports_corrupt_records_without_losing_valid_ones(spark, tmp_path):
    block = build_http_response(b"a payload of several chunks", 5)
    base_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = [
        *make_segments("twice", block) * 2,
        *make_segments("gap", block)[::2],
        *make_segments("no end", block)[:2],
        *make_segments("no start", block)[1:],
        *make_segments("length", block, total=7),
        format_record(base_headers | {"WARC-Target-URI": "chunks"}, block[:-12]),
        format_record(
            base_headers
            | {"WARC-Target-URI": "digest", "WARC-Payload-Digest": "sha1:AAAA"},
            block,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(reversed(records[::2])))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + gzip.compress(records[0])[:40]
    )
    actual = {
        row.url: row.error or bytes(row.payload)
        for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert actual.pop(None).startswith("the rest of the file is unreadable")
    assert actual == {
        "twice": b"a payload of several chunks",
        **dict.fromkeys(["gap", "no end", "no start"], "a segment is missing"),
        "length": "the segments do not have the stated total length",
        "chunks": "the chunked framing is broken",
        "digest": "the payload does not have the stated digest",
    }


def test_parses_framing_variants_from_other_writers():
    headers = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\nX: y\r\n\r\n"
    assert (
        extract_http_payload(
            headers + b"A;name=value\r\n0123456789\r\n1\r\n!\r\n0\r\nTrailer: 1\r\n\r\n"
        )
        == b"0123456789!"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n5\r\nplain") == b"5\r\nplain"
    folded = b"WARC/1.0\r\nName: one\r\n two\r\ncontent-length: 2\r\n\r\nab\r\n\r\n"
    assert list(parse_records(io.BytesIO(folded))) == [
        ({"name": "one two", "content-length": "2"}, b"ab")
    ]
    with pytest.raises(FramingError):
        list(parse_records(io.BytesIO(folded.replace(b": 2", b": 99999999999"))))


def test_round_trip_report_matches_generated_pages(spark, corpus_dir):
    rows = plans.read_table(spark, corpus_dir, "pages").collect()
    pages = sorted((row.page_id, (row.html or "").encode()) for row in rows)
    response_page_ids = {payload: page_id for page_id, payload in pages}
    assert row_multiset(plans.warc_round_trip(spark, corpus_dir)) == Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_page_ids[payload] == page_id
            else ("revisit", response_page_ids[payload])
        )
        for page_id, payload in pages
    )
