"""Test deduplicated WARC archives: record format, offset index and lossless round trip."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import pages, with_conflicting_columns
from wickgrid.llm import queries
from wickgrid.llm.revisits import (
    deduplicate_responses,
    build_response_records,
    resolve_revisits,
)
from wickgrid.llm.warc_files import REVISIT_PROFILE, read_archives, write_archives
from wickgrid.sources.scratch import stage

# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 4
ROWS_AND_ORIGINALS = [
    ((7, "http://a.example/7", WARC_LIKE_PAYLOAD), 3),
    ((3, "http://a.example/3", WARC_LIKE_PAYLOAD), None),
    ((3, "http://a.example/3", WARC_LIKE_PAYLOAD), None),
    ((None, "http://a.example/none", WARC_LIKE_PAYLOAD), 3),
    ((10, None, None), None),
    ((11, "http://b.example/", ""), None),
    ((20, "http://b.example/short", "x" * 99), None),
    ((21, "http://b.example/short", "x" * 99), None),
    ((30, "http://b.example/edge", "é" * 50), None),
    ((31, "http://b.example/edge", "é" * 50), 30),
    ((2**62, "http://b.example/long", "<p>long</p>" * 600_000), None),
]


def round_trip_archives(spark, rows, output_dir):
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    write_archives(
        deduplicate_responses(
            build_response_records(
                with_conflicting_columns(pages(spark, rows)), captured_at
            )
        ),
        str(output_dir),
    )
    return stage(read_archives(spark, str(output_dir)))


def test_archived_pages_match_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.archived_pages(spark, medium_tables),
        medium_tables,
        queries.ARCHIVED_PAGES_SQL,
    )


@pytest.mark.usefixtures("tiny_limits")
def test_edge_case_pages_round_trip(spark, tmp_path):
    records_df = round_trip_archives(
        spark, [row for row, _ in ROWS_AND_ORIGINALS], tmp_path / "a crawl"
    )
    result_df = resolve_revisits(records_df).select(
        "page_id", "url", F.col("payload").cast("string"), "refers_to"
    )
    assert_rows_equal(
        result_df,
        [
            (page_id, url or "about:blank", html or "", original_id)
            for (page_id, url, html), original_id in ROWS_AND_ORIGINALS
        ],
    )
    references_df = records_df.filter("record_type = 'revisit'").selectExpr(
        "refers_to_id AS record_id"
    )
    assert references_df.count() == 3
    assert_rows_equal(
        references_df.join(
            records_df.filter("record_type = 'response'"), "record_id", "anti"
        ),
        [],
    )


def test_index_locates_individual_records_and_duplicate_payload_is_stored_once(
    spark, tmp_path
):
    output_dir = tmp_path / "crawl"
    round_trip_archives(
        spark,
        [
            (page_id, f"http://a.example/{page_id}\r\nEvil: 1", WARC_LIKE_PAYLOAD)
            for page_id in range(300)
        ],
        output_dir,
    )
    members = [
        gzip.decompress(
            (output_dir / "archives" / file_name).read_bytes()[offset : offset + length]
        )
        for *_, file_name, offset, length in spark.read.parquet(
            str(output_dir / "index")
        ).collect()
    ]
    assert len(members) == 300 and all(
        member.startswith(b"WARC/1.1\r\nWARC-Type: re") for member in members
    )
    assert sum(WARC_LIKE_PAYLOAD.encode() in member for member in members) == 1
    assert sum(REVISIT_PROFILE.encode() in member for member in members) == 299
    assert all(
        b"WARC-Date: 2020-01-02T03:04:05Z\r\n" in member and b"\nEvil" not in member
        for member in members
    )
    with pytest.raises(FileExistsError):
        round_trip_archives(spark, [], output_dir)


def test_revisit_without_matching_response_stays_unresolved(spark, tmp_path):
    records_df = round_trip_archives(
        spark,
        [(1, "u", WARC_LIKE_PAYLOAD), (2, "v", WARC_LIKE_PAYLOAD)],
        tmp_path / "crawl",
    )
    result_df = resolve_revisits(records_df.filter("page_id = 2"))
    assert_rows_equal(
        result_df.select("page_id", "payload_bytes", "refers_to"), [(2, None, None)]
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [(b"hullo", "does not match its digest"), (b"h", "cut short")],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, damage, complaint):
    round_trip_archives(spark, [(1, "u", "hello")], tmp_path / "crawl")
    (archive_path,) = (tmp_path / "crawl" / "archives").iterdir()
    (tmp_path / "copy").mkdir()
    # Deliberately corrupted for the test.
    (tmp_path / "copy" / "plain.warc").write_bytes(
        gzip.decompress(archive_path.read_bytes()).replace(b"hello", damage)
    )
    with pytest.raises(PySparkException, match=complaint):
        read_archives(spark, str(tmp_path / "copy")).collect()


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        resolve_revisits(round_trip_archives(spark, [], tmp_path / "crawl")), []
    )
