"""Tests for lossless WARC round trips and reads at arbitrary split offsets. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from bidsift.errors import InputError
from bidsift.llm import queries
from bidsift.llm.warc import read_archives, resolve_revisits, write_archives
from bidsift.llm.warc_format import ArchiveReader, CorruptArchiveError, encode_record
from tests.llm.corpus import generate_text, read_sample_rows, with_colliding_columns
from tests.support import create_df

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_PAGE = generate_text(random.Random(18), 300_000)
EDGE_CASE_PAGES = [
    (5, "http://a.example/é x\r\nWARC-Type: evil", "<p>same 😀</p>"),
    (3, "http://b.example/", "<p>same 😀</p>"),
    (3, "http://b.example/", "<p>same 😀</p>"),
    (None, None, "<p>same 😀</p>"),
    (7, "http://c.example/", None),
    (8, "http://d.example/", ""),
    (9, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    (9, "http://f.example/", LONG_PAGE),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_in_ranges(data, size):
    readers = (
        ArchiveReader(pa.BufferReader(data)).records(start, start + size)
        for start in range(0, len(data), size)
    )
    return [record.block for records in readers for record in records]


def build_archive(blocks, level):
    return b"".join(
        encode_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def test_round_trip_query_returns_every_page(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (id_, len(html.encode()), digest(html), "response", None, url)
        for id_, url, html in pages
    ]
    assert sorted(queries.warc_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "session, min_bytes, empty_refers_to", [("spark", 0, 7), ("cramped_spark", 1, None)]
)
def test_round_trip_preserves_edge_case_pages_and_revisits(
    request, tmp_path, session, min_bytes, empty_refers_to
):
    spark = request.getfixturevalue(session)
    archive_dir = tmp_path / "my 100% archives"
    pages_df = with_colliding_columns(create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA))
    assert write_archives(pages_df, str(archive_dir), min_bytes) == len(EDGE_CASE_PAGES)
    records_df = read_archives(spark, str(archive_dir), range_bytes=50_000)

    revisit_targets = [3, None, 3, 3, None, empty_refers_to, None, None]
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert Counter(
        map(tuple, resolve_revisits(records_df).select(columns).collect())
    ) == Counter(
        (
            id_,
            len((html or "").encode()),
            digest(html),
            "revisit" if target else "response",
            target,
        )
        for (id_, _, html), target in zip(EDGE_CASE_PAGES, revisit_targets)
    )
    rows = records_df.collect()
    assert {row.payload.decode() for row in rows if row.payload is not None} == {
        html or "" for *_, html in EDGE_CASE_PAGES
    }
    assert len({row.record_id for row in rows}) == len(EDGE_CASE_PAGES)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )
    with pytest.raises(InputError, match="not empty"):
        write_archives(create_df(spark, [], PAGES_SCHEMA), str(archive_dir))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/new") == 0
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/new")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10_000])
def test_each_record_is_read_exactly_once_despite_embedded_gzip_headers(size):
    gzip_like_blocks = [
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        build_archive([b"inner", b"archive"], level=6),
    ]
    blocks = [b"", *gzip_like_blocks, b"last"]
    assert read_in_ranges(build_archive(blocks, level=0), size) == blocks


@pytest.mark.parametrize("size", [50, 10_000])
def test_corrupt_archive_raises_error(size):
    data = build_archive([bytes([number]) * 40 for number in range(9)], level=6)
    for corrupted in (data[:-3], data[:400] + b"junk" + data[404:]):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupted, size)
