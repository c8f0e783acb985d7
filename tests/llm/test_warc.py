"""Tests for WARC round trips, deterministic output and corruption detection."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from terrace.llm import warc
from terrace.llm.warc import read_archive, write_archive
from terrace.sources.literals import literal_frame
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

DATE = datetime(2024, 1, 2, 3, 4, 5)
HOT_KEY_TEXT = generate_text(40, 0)

# Synthetic pages. Page 302 injects a fake WARC record into its payload and a fake header into its URL.
PAGES = [
    *((n, f"https://example.org/{n}", generate_text(60, n)) for n in range(1, 60)),
    *((n, f"https://example.org/hot/{-n}", HOT_KEY_TEXT) for n in range(100, 160)),
    *((n, "https://example.org/limit", "é" * 50) for n in (200, 201)),
    *((n, "https://example.org/small", "x" * 99) for n in (202, 203)),
    (300, None, None),
    (301, "", ""),
    (
        302,
        "https://example.org/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (303, "https://example.org/long", generate_text(200_000, 1)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "page_id long, url string, html string")
    )


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_across_multiple_shards_and_files(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    manifest = write_archive(
        make_pages_df(spark, PAGES),
        str(archive_dir),
        DATE,
        shards=7,
        max_file_bytes=4000,
    ).collect()
    records = read_archive(spark, str(archive_dir)).collect()

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            other_id for other_id, _, other_html in PAGES if other_html == html
        )
        record_fields = (
            ("revisit", canonical_id, None)
            if canonical_id != page_id and len(payload) >= 100
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    ]
    assert to_multiset(actual) == to_multiset(expected)

    file_digests = {
        name: hashlib.sha256(content).hexdigest()
        for name, content in read_warc_files(archive_dir).items()
    }
    assert {row.file_name: row.sha256 for row in manifest} == file_digests
    assert len(file_digests) > 7 and all(
        row.file_bytes <= 4000 or row.records == 1 for row in manifest
    )
    assert (
        len({record.file_name[:10] for record in records if record.refers_to == 100})
        >= 3
    )
    sort_keys = [
        (record.payload_digest, record.page_id)
        for record in sorted(records, key=lambda record: record.file_name)
    ]
    assert sort_keys == sorted(sort_keys)


def test_output_is_byte_identical_after_task_retries_and_repartitioning(
    spark, tmp_path, monkeypatch
):
    write_archive(
        make_pages_df(spark, PAGES),
        str(tmp_path / "calm"),
        DATE,
        shards=3,
        max_file_bytes=4000,
    )
    original_page_record = warc.page_record

    def fail_on_first_attempt(capture, *args):
        if capture.page_id == 130 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return original_page_record(capture, *args)

    monkeypatch.setattr(warc, "page_record", fail_on_first_attempt)
    retry_dir = str(tmp_path / "retried")
    write_archive(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        retry_dir,
        DATE,
        shards=3,
        max_file_bytes=4000,
    )
    assert list(Path(retry_dir).glob(".part-*.open")) and read_warc_files(
        Path(retry_dir)
    ) == read_warc_files(tmp_path / "calm")
    assert read_archive(spark, retry_dir).count() == len(PAGES)


def test_handles_null_ids_and_duplicate_rows(spark, tmp_path):
    write_archive(
        make_pages_df(
            spark,
            [(None, "a", HOT_KEY_TEXT), (5, "b", HOT_KEY_TEXT), (5, "b", HOT_KEY_TEXT)],
        ),
        str(tmp_path),
        DATE,
    )
    records = read_archive(spark, str(tmp_path)).collect()
    assert to_multiset((r.page_id, r.refers_to) for r in records) == to_multiset(
        [(5, None), (5, 5), (None, 5)]
    )
    assert len({record.record_id for record in records}) == 3


def test_completed_archive_is_not_overwritten(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path), DATE).count() == 0
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, PAGES), str(tmp_path), DATE)


def test_read_fails_on_corrupted_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, PAGES[:1]), str(tmp_path), DATE)
    (path,) = tmp_path.glob("*.warc.gz")
    # Corrupt the file and pad it to its original size so that only the digest check can detect it.
    corrupted_bytes = gzip.compress(
        gzip.decompress(path.read_bytes()).replace(b"200 OK", b"404 NO")
    )
    path.write_bytes(corrupted_bytes.ljust(path.stat().st_size, b"\0"))
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archive(spark, str(tmp_path)).collect()
