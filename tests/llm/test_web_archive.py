"""Tests for WARC files and their CDXJ index, using synthetic pages."""

import gzip
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from millrace.llm.capture_index import read_task_count
from millrace.llm.warc_records import decode_record, encode_record, url_key
from millrace.llm.web_archive import write_archive
from tests.llm import plain
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIXED_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=UTC)
LONG_URL = "http://long.example/" + "x" * 400
ROWS = [
    *(
        (
            page_id,
            f"https://host{page_id % 7}.example.com/{page_id}",
            f"<p>{page_id % 20}</p>" * 20,
        )
        for page_id in range(100)
    ),
    *(
        (page_id, "http://hot.example.org/", f"{page_id}")
        for page_id in range(100, 160)
    ),
    *(
        (page_id, f"{LONG_URL}/{page_id}", "é" * 50 if page_id % 2 else "s" * 99)
        for page_id in range(160, 180)
    ),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://www.example.com:8080/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\x00" * 100_000,
    ),
    (203, "no url ü", "s" * 99),
    (204, "http://example.community/", "x"),
    (None, "http://example.com", "é" * 50),
    *[(-5, "http://twice.example.net/", "t" * 100)] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = plain.with_conflicting_columns(
        plain.create_dataframe(spark, ROWS, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS digest", "2 AS prefix", "3 AS payload")
    return write_archive(
        pages_df,
        str(tmp_path_factory.mktemp("archive")),
        FIXED_TIMESTAMP,
        file_bytes=3000,
        block_lines=7,
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "HTTPS://me@WWW.Blog.Example.com:443/A/?y=2&x=1#top",
            "com,example,blog)/a?x=1&y=2",
        ),
        ("http://example.com:8080", "com,example:8080)/"),
        ("http://192.0.2.1/é", "192.0.2.1)/%c3%a9"),
        ("http://[::1]:81?q", "[::1]:81)/?q"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_all_pages_round_trip_through_index(spark, archive):
    records_df = archive.read(
        archive.lookup(plain.create_dataframe(spark, ROWS, PAGES_SCHEMA))
    )
    expected = [
        (*row, (page[2] or "").encode() if row[3] == "response" else None)
        for row, page in zip(plain.archive_rows(ROWS), ROWS)
    ]
    assert_rows(
        records_df.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "payload",
        ),
        expected,
    )


def test_url_and_domain_lookups_return_only_matching_records(spark, archive):
    urls = [
        "HTTP://hot.example.org",
        "http://host1.example.com/1/",
        f"{LONG_URL}/170",
        "http://host1.example.com/",
        "zzz",
        "!",
    ]
    matched_df = archive.read(
        archive.lookup(plain.create_dataframe(spark, zip(urls), "url string"))
    )
    assert_rows(matched_df.select("page_id"), zip([1, 170, *range(100, 160)]))
    assert_rows(
        archive.read(archive.lookup_domain("example.com")).select("page_id"),
        zip([*range(100), 202, None]),
    )


def test_output_is_standard_warc_and_sorted_cdxj(spark, archive):
    record_types = []
    for path in Path(archive.path.removeprefix("file:")).glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                header = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(header["Content-Length"]))
                assert (version, block[:8], stream.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1",
                    b"\r\n\r\n",
                )
                record_types.append(header["WARC-Type"])
    assert sorted(record_types) == sorted(row[3] for row in plain.archive_rows(ROWS))
    shards = sorted(Path(archive.path.removeprefix("file:")).glob("index/*.cdx.gz"))
    lines = [
        line
        for path in shards
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert lines == sorted(lines) and {line.split()[1] for line in lines} == {
        b"20250301120000"
    }
    assert (
        len(lines)
        == len(ROWS)
        > 5 * spark.read.parquet(f"{archive.path}/index/directory").count()
    )


def test_decode_record_rejects_corrupt_payload():
    gzip_member, _ = encode_record(
        {"page_id": 1, "url": "", "payload": b"sound", "original": None},
        "2025-03-01T12:00:00Z",
        1,
    )
    with pytest.raises(ValueError, match="damaged"):
        decode_record(
            gzip.compress(gzip.decompress(gzip_member).replace(b"sound", b"wrong"))
        )


@pytest.mark.parametrize(
    "rows", [[], ROWS[:45] + ROWS[160:]], ids=["no pages", "some pages"]
)
def test_round_trip_with_broadcast_joins_disabled(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr("millrace.llm.frames.MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pages_df = plain.create_dataframe(session, rows, PAGES_SCHEMA)
    archive = write_archive(pages_df, str(tmp_path), FIXED_TIMESTAMP)
    records_df = archive.read(archive.lookup(pages_df))
    assert_rows(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        plain.archive_rows(rows),
    )


def test_read_task_count_scales_with_input_bytes(spark, tmp_path):
    rows = [
        (i, f"http://a.example/{i}", random.Random(i).randbytes(9000).hex())
        for i in range(90)
    ]
    pages_df = plain.create_dataframe(spark, rows, PAGES_SCHEMA)
    archive = write_archive(pages_df, str(tmp_path), FIXED_TIMESTAMP)
    record_dfs = [
        archive.read(archive.lookup(pages_df.filter(f"page_id < {n_pages}")))
        for n_pages in (1, 40, 80)
    ]
    assert [df.rdd.getNumPartitions() for df in record_dfs] == [1, 3, 6]
    assert read_task_count(spark, 1 << 40) == 1 << 15
