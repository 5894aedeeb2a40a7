import base64
import gzip
import hashlib
import re
import shutil
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tillroll.llm import queries, queries_sql
from tillroll.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_records,
    with_payloads,
    write_archives,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages; the third attempts to inject WARC headers and a second record.
EDGE_CASE_PAGES = [
    (7, "http://a.example/7", "<p>same</p>"),
    (3, "http://a.example/ü 3", "<p>same</p>"),
    (
        4,
        "http://a.example/\r\nWARC-Type: revisit",
        "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, None, None),
    (6, "", ""),
    (8, "http://a.example/long", generate_text(500_000, 1)),
    (8, "http://a.example/long", generate_text(500_000, 1)),
    *((page_id, "http://hot.example/", "<p>same</p>") for page_id in range(10, 40)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_archived_pages_matches_sql(spark, medium_tables):
    result_df = queries.archived_pages(spark, medium_tables)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, medium_tables)


def test_archived_pages_matches_sql_on_edge_cases_without_broadcasts(
    strained, tmp_path
):
    with_conflicting_columns(
        strained.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.archived_pages(
        strained, str(tmp_path), f"{tmp_path}/a folder with 100% spaces"
    )
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, str(tmp_path))


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES, (None, None, "<p>same</p>"), (None, None, "alone")]
    index_df = write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        file_bytes=100,
    )
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) > 3
    actual = collect_rows(
        with_payloads(index_df, str(tmp_path)).select("source_id", "url", "payload")
    )
    assert Counter(actual) == Counter(
        (page_id, url, (html or "").encode()) for page_id, url, html in pages
    )


def test_records_follow_warc_spec_and_small_payloads_skip_deduplication(
    spark, tmp_path
):
    rows = [
        (1, "http://a.example/é", "long enough"),
        (2, "", "long enough"),
        (3, "", "x"),
        (4, "", "x"),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1)
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    index_rows = write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=2, captured_at=captured_at
    ).collect()
    assert [row.record_type for row in index_rows] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    data = (tmp_path / "archives" / index_rows[0].file).read_bytes()
    records = [
        gzip.decompress(data[row.offset : row.offset + row.length]).decode()
        for row in index_rows
    ]
    assert gzip.decompress(data).decode() == "".join(records)
    response, revisit = (
        dict(re.findall(r"\n(\S+): ([^\r]*)", record.split("\r\n\r\n")[0]))
        for record in records[:2]
    )
    block = records[0].split("\r\n\r\n", 1)[1]
    assert records[0].startswith("WARC/1.1\r\n") and block.endswith(
        "\r\n\r\nlong enough\r\n\r\n"
    )
    assert int(response["Content-Length"]) == len(block) - 4
    assert (response["WARC-Date"], response["WARC-Target-URI"]) == (
        "2024-05-06T07:08:09Z",
        "http://a.example/%C3%A9",
    )
    assert (
        response["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        == f"sha1:{digest('long enough')}"
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert "long enough" not in records[1]


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(page_id, None, generate_text(50, page_id)) for page_id in range(9)],
        PAGE_SCHEMA,
    )
    index_df = write_archives(pages_df.coalesce(1), str(tmp_path))
    target_record = index_df.filter("source_id = 4").first()
    with open(tmp_path / "archives" / target_record.file, "r+b") as archive:
        archive.seek(target_record.offset + target_record.length // 2)
        # Deliberately corrupt the record.
        archive.write(b"damage")
    (tmp_path / "archives" / "left-by-a-lost-task.warc.gz").write_bytes(
        b"half a record"
    )
    result_df = read_records(
        index_df.filter("source_id in (1, 3, 5)"), str(tmp_path)
    ).select("source_id", "payload")
    assert sorted(collect_rows(result_df)) == [
        (page_id, generate_text(50, page_id).encode()) for page_id in (1, 3, 5)
    ]
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_rebuilt_index_matches_written_index(spark, tmp_path):
    written_df = write_archives(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(2),
        f"{tmp_path}/own",
    )
    archive_dir = shutil.copytree(
        tmp_path / "own" / "archives", tmp_path / "crawl" / "archives"
    )
    # Synthetic records that simulate a third-party WARC writer.
    blocks = {
        b"warcinfo": b"software: test",
        b"response": b"HTTP/1.0 200 OK\r\nX-Odd: \xff\r\n\r\nhello",
    }
    template = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Target-URI: http://c.example/\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    members = (
        gzip.compress(template % (record_type, len(block), block))
        for record_type, block in blocks.items()
    )
    (archive_dir / "100% foreign.warc.gz").write_bytes(b"".join(members))
    index_df = index_archives(spark, f"{tmp_path}/crawl")
    assert sorted(
        collect_rows(index_df.filter("source_id is not null").drop("url"))
    ) == sorted(collect_rows(written_df.drop("url")))
    external_df = read_records(
        index_df.filter("source_id is null"), f"{tmp_path}/crawl"
    )
    assert collect_rows(external_df) == [
        (None, "http://c.example/", "response", None, 5, digest("hello"), b"hello")
    ]


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 500), (500, 501)]
    assert [
        len(request) for request in coalesce_ranges(ranges, max_gap=5, max_bytes=60)
    ] == [3, 2, 1, 1]
    assert list(coalesce_ranges([], 5, 60)) == []


def test_handles_empty_table_and_rejects_existing_output(spark, tmp_path):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert (
        collect_rows(
            read_records(write_archives(empty_df, str(tmp_path)), str(tmp_path))
        )
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(empty_df, str(tmp_path))
