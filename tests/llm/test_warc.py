"""Tests for reading and writing WARC files. All pages and records, including corrupt ones, are synthetic."""

import gzip

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from reelmart.llm import warc_source
from reelmart.llm.warc_records import format_record
from reelmart.llm.web_archive import archive_pages, read_pages, read_warc
from tests.building import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string, first string"
LARGE_TEXT = "é" * 50
HTTP = "application/http; msgtype=response"
RECORDS = [
    ({"WARC-Type": "warcinfo", "X-Note": "kept"}, b"software: none"),
    (
        {
            "WARC-Type": "request",
            "WARC-Target-URI": "a",
            "Content-Type": "application/http",
        },
        b"GET / HTTP/1.1\r\n\r\n",
    ),
    (
        {"WARC-Type": "response", "WARC-Target-URI": "a", "Content-Type": HTTP},
        b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.1\r\n",
    ),
    (
        {"warc-type": "response", "WARC-Target-URI": "b", "Content-Type": HTTP},
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
    ),
]
UNCOMPRESSED_RECORDS = [format_record(*record, level=None) for record in RECORDS]
LAYOUTS = {
    "plain.warc": b"".join(UNCOMPRESSED_RECORDS),
    "sized.warc.gz": b"".join(format_record(*record, level=1) for record in RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
}


def read_payloads(path, *filters, **options):
    reader = warc_source.WarcReader(
        StructType().add("payload", "binary"), {"path": str(path), **options}
    )
    assert reader.pushFilters(list(filters)) == []
    return [
        row["payload"]
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("name", LAYOUTS)
def test_reads_each_layout_and_detects_truncation(tmp_path, name):
    (tmp_path / name).write_bytes(LAYOUTS[name])
    assert read_payloads(tmp_path) == [
        b"software: none",
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        b"abc",
    ]
    (tmp_path / name).write_bytes(LAYOUTS[name][:-20])
    with pytest.raises(ValueError, match="damaged"):
        read_payloads(tmp_path, api.EqualTo(("record_type",), "request"))
    assert b"abc" not in read_payloads(tmp_path, on_damage="skip")


def test_blocks_excluded_by_predicate_are_not_decoded(tmp_path):
    corrupt_record = bytearray(
        format_record({"WARC-Type": "resource"}, bytes(range(256)) * 40, level=0)
    )
    corrupt_record[-100] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + LAYOUTS["sized.warc.gz"])
    assert read_payloads(tmp_path, api.Not(api.In(("target_uri",), ("a",)))) == [b"abc"]
    with pytest.raises(ValueError, match="damaged"):
        read_payloads(tmp_path)


def test_only_header_predicates_are_pushed_down(spark, tmp_path, capsys):
    for name, content in LAYOUTS.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), partition_bytes=1)
    header_predicate = (
        "record_type = 'response' AND target_uri LIKE 'b%' AND content_length > 9"
    )
    filtered_df = records_df.filter(f"{header_predicate} AND length(payload) = 3")
    assert collect_sorted_rows(
        filtered_df.selectExpr("spark_partition_id()", "payload")
    ) == [(partition_id, b"abc") for partition_id in range(4)]
    filtered_df.explain()
    (post_scan_filter,) = [
        line for line in capsys.readouterr().out.splitlines() if " Filter " in line
    ]
    assert (
        "payload" in post_scan_filter
        and "record_type" not in post_scan_filter
        and "target_uri" not in post_scan_filter
    )


def test_pages_round_trip_and_large_payloads_are_deduplicated(spark, table, tmp_path):
    long_page = "<p>\r\n\r\n" * 200_000
    large_pages = [
        (5, "e", LARGE_TEXT),
        *[(2, "b", LARGE_TEXT)] * 2,
        (None, "n", LARGE_TEXT),
        (8, "h", long_page),
    ]
    small_pages = [
        (3, "c\r\nX: y", LARGE_TEXT[1:]),
        (4, None, LARGE_TEXT[1:]),
        (6, "f", None),
        (7, "g", ""),
    ]
    archive_pages(
        table(PAGES_SCHEMA, *large_pages, *small_pages), str(tmp_path), file_bytes=500
    )
    assert collect_sorted_rows(read_pages(spark, str(tmp_path))) == [
        (None, "n", "response", None, LARGE_TEXT),
        *[(2, "b", "response", None, LARGE_TEXT)] * 2,
        (3, "c%0D%0AX: y", "response", None, LARGE_TEXT[1:]),
        (4, None, "response", None, LARGE_TEXT[1:]),
        (5, "e", "revisit", 2, LARGE_TEXT),
        (6, "f", "response", None, ""),
        (7, "g", "response", None, ""),
        (8, "h", "response", None, long_page),
    ]
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(LARGE_TEXT.encode())
            for file in tmp_path.iterdir()
        )
        == 3
    )


def test_revisit_records_for_skewed_payload_are_spread_across_tasks(
    spark, tmp_path, as_if_large
):
    pages_df = spark.range(600).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(if(id < 500, 0, id), 100) AS html"
    )
    archive_pages(pages_df, str(tmp_path))
    assert (
        max(
            gzip.decompress(file.read_bytes()).count(b"Type: revisit")
            for file in tmp_path.iterdir()
        )
        < 250
    )
    expected = [
        (page_id, 0 if 0 < page_id < 500 else None, html)
        for page_id, _, html in pages_df.collect()
    ]
    assert (
        collect_sorted_rows(
            read_pages(spark, str(tmp_path)), "page_id", "refers_to", "content"
        )
        == expected
    )


def test_handles_empty_input(spark, table, tmp_path):
    archive_pages(table(PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_pages(spark, str(tmp_path / "new")).count() == 0
