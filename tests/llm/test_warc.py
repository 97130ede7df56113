from __future__ import annotations

import base64
import hashlib
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from shoptrail.llm import queries
from shoptrail.llm.warc import read_archives, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    get_test_data_dir,
    generate_text,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_pages_round_trip_and_duplicates_reference_first_occurrence(
    spark, tmp_path, min_revisit_bytes
):
    contents = [
        *EDGE_CASE_TEXTS,
        "x",
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(1, 200_000),
        *[generate_text(2, 30)] * 20,
    ]
    pages_df = spark.createDataFrame(
        [(n - 3, f"https://a.example/{n}", text) for n, text in enumerate(contents)],
        PAGES_SCHEMA,
    )
    write_archives(
        pages_df.repartition(3),
        str(tmp_path / "out"),
        min_revisit_bytes=min_revisit_bytes,
        archive_bytes=999,
    )
    first_id_by_payload = {}
    for row, text in zip(
        collect_sorted_by_id(read_archives(spark, str(tmp_path / "out"))),
        contents,
        strict=True,
    ):
        payload = (text or "").encode()
        original_id = first_id_by_payload.setdefault(payload, row.page_id)
        is_revisit = original_id != row.page_id and len(payload) >= min_revisit_bytes
        expected = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest(text))
    assert len(list((tmp_path / "out").glob("*.warc.zst"))) > 3


def test_records_are_readable_by_offset_with_embedded_dictionary(spark, tmp_path):
    pages_df = queries.read_table(spark, get_test_data_dir("sf0.01"), "pages")
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        captured=datetime(2024, 5, 6, tzinfo=UTC),
        max_sample_records=60,
    )
    size_with_dict = size_without_dict = 0
    for row in read_archives(spark, str(tmp_path / "out")).collect():
        archive = Path(row.archive.removeprefix("file:")).read_bytes()
        magic, dict_size = struct.unpack_from("<II", archive)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(
                zstandard.decompress(archive[8 : 8 + dict_size])
            )
        )
        record = decompressor.decompress(
            archive[row.offset : row.offset + row.stored_bytes]
        )
        assert magic == 0x184D2A5D and record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in record and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        size_with_dict = size_with_dict + row.stored_bytes
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert size_with_dict < 0.8 * size_without_dict
    assert record in decompressor.stream_reader(archive, read_across_frames=True).read()


def test_urls_are_escaped_to_prevent_header_injection(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, None, "a"), (2, "https://a.example/é b\r\nWARC-Type: x", "b")],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "out"))
    urls = [
        row.url
        for row in collect_sorted_by_id(read_archives(spark, str(tmp_path / "out")))
    ]
    assert urls == [None, "https://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x"]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    write_archives(
        spark.createDataFrame([(1, None, generate_text(1, 50))], PAGES_SCHEMA).coalesce(
            1
        ),
        str(tmp_path / "out"),
    )
    # Deliberately truncate the archive to simulate corruption.
    (tmp_path / "cut.warc.zst").write_bytes(
        max(path.read_bytes() for path in tmp_path.glob("out/*.zst"))[:-15]
    )
    with pytest.raises(PythonException, match="cut.warc.zst is damaged"):
        read_archives(spark, str(tmp_path / "cut.warc.zst")).collect()


def test_round_trip_query_returns_all_generated_pages(spark):
    pages = collect_sorted_by_id(
        queries.read_table(spark, get_test_data_dir(), "pages")
    )
    expected = [
        (row.page_id, len(row.html.encode()), digest(row.html), "response", None)
        for row in pages
    ]
    assert [
        tuple(row)[:5]
        for row in collect_sorted_by_id(
            queries.warc_round_trip(spark, get_test_data_dir())
        )
    ] == expected
