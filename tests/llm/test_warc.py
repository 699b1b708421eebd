"""Tests that WARC archives round-trip every page and are written deterministically and atomically."""

from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    fetch_duckdb_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_sorted_rows
from touchline.llm import jobs
from touchline.llm.warc import read_archive, restore_pages, write_archive
from touchline.llm.warc_records import read_records
from touchline.operators.frames import create_small_dataframe
from touchline.sources.files import Location
from touchline.specs import render_spec_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages: edge cases, a body that resembles a WARC record, and duplicates on both sides
# of the 1000-byte threshold.
BODIES = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", None]
BODIES += (
    ["é" * 500] * 40
    + ["x" * 999] * 3
    + [generate_text(400, seed) for seed in range(40)]
)
PAGES = [(i - 20, f"https://example.org/{i}", html) for i, html in enumerate(BODIES)]
PAGES += [
    PAGES[20],
    PAGES[53],
    (None, "https://example.org/", "é" * 500),
    (2**63 - 1, "a:b", ""),
]


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(
        create_small_dataframe(spark, PAGES, PAGE_SCHEMA),
        "payload",
        "shard",
        "original",
    )


def read_warc_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_job_matches_sql_spec(spark, sample, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    for source in (sample, str(tmp_path)):
        expected = fetch_duckdb_rows(
            source, "pages", render_spec_sql("warc_round_trip")
        )
        assert_same_rows(
            collect_sorted_rows(jobs.warc_round_trip(spark, source)), expected
        )


def test_rolled_files_are_sorted_match_manifest_and_contain_all_pages(
    spark, pages, tmp_path
):
    archive_dir = tmp_path / "an archive"
    manifest = write_archive(
        pages, str(archive_dir), shards=3, max_file_bytes=8000
    ).collect()
    files = read_warc_bytes(archive_dir)
    manifest_entries = {row.file: (row.bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), sha256(data).hexdigest()) for name, data in files.items()
    }
    assert len(files) > 6 and max(map(len, files.values())) <= 8000
    headers = [
        header
        for name in files
        for header, _ in read_records(gzip.open(archive_dir / name))
    ]
    page_ids = [int(header["page-id"]) for header in headers if "page-id" in header]
    record_types = {header["warc-record-id"]: header["warc-type"] for header in headers}
    assert page_ids == sorted(page_ids) and len(record_types) == len(headers) == len(
        PAGES
    ) + len(files)
    assert {
        record_types[h["warc-refers-to"]] for h in headers if "warc-refers-to" in h
    } == {"response"}
    restored = collect_sorted_rows(restore_pages(read_archive(spark, str(archive_dir))))
    assert_same_rows(
        restored, [(page_id, url, html or "") for page_id, url, html in PAGES]
    )


def test_output_is_byte_identical_regardless_of_partitioning(pages, tmp_path):
    for num_partitions in (1, 5):
        write_archive(
            pages.repartition(num_partitions),
            f"{tmp_path}/{num_partitions}",
            4,
            max_file_bytes=20_000,
        )
    assert read_warc_bytes(tmp_path / "1") == read_warc_bytes(tmp_path / "5")


def test_write_is_atomic_retryable_and_rejects_overwrite(spark, pages, tmp_path):
    with patch.object(Location, "move_to", side_effect=ConnectionError):
        with pytest.raises(ConnectionError):
            write_archive(pages, str(tmp_path), shards=3)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    write_archive(pages, str(tmp_path), shards=2)
    assert read_archive(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))


def test_prevents_url_header_injection_and_detects_corruption(spark, tmp_path):
    rows = [(1, None, "first"), (2, "http://é.org/a b\r\nWARC-Type: revisit", "second")]
    write_archive(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), str(tmp_path), shards=1
    )
    urls = collect_sorted_rows(read_archive(spark, str(tmp_path)), "url")
    assert urls == [
        ("about:blank",),
        ("http://%C3%A9.org/a%20b%0D%0AWARC-Type:%20revisit",),
    ]
    [(name, data)] = read_warc_bytes(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"first", b"fir$t"))
    )
    with pytest.raises(Exception, match="cut off or changed"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(
            create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
