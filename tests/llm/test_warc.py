"""Tests that WARC archives round-trip losslessly, both through this library and with Zstandard alone."""

import base64
import hashlib
import struct
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr

from shelfline.llm import queries, warc
from tests import plain
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def test_sample_pages_have_expected_lengths_and_digests(spark, small_data):
    payloads = {
        row["page_id"]: row["html"].encode() for row in plain.read(small_data, "pages")
    }
    digests = {
        n: base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for n, payload in payloads.items()
    }
    expected = [(n, len(payloads[n]), digests[n], "response", None) for n in payloads]
    assert collect_sorted_rows(queries.archived_pages(spark, small_data)) == expected


def test_edge_case_pages_and_revisits_round_trip(spark, no_broadcasts, output):
    # Synthetic pages: one contains a fake WARC record, and one attempts header injection through its URL.
    fake_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    long_page = generate_text(1, 300_000)
    rows = [
        (9, "http://a/", "same"),
        (3, "http://b/", "same"),
        (None, "http://c/", "same"),
        (5, None, None),
    ]
    rows += [
        (6, "http://d/é\r\nX: y", ""),
        *[(7, "http://e/", fake_record)] * 2,
        (8, "f:", long_page),
    ]
    warc.write_archives(documents(spark, rows, PAGES_SCHEMA), output)
    records_df = warc.read_archives(spark, output)
    resolved_df = warc.resolve_revisits(
        records_df, html=expr("string(payload)"), of=col("page_id")
    )
    assert_same_rows(
        resolved_df,
        [
            (3, "http://b/", "response", "same", 3),
            (9, "http://a/", "revisit", "same", 3),
            (None, "http://c/", "revisit", "same", 3),
            (5, "about:blank", "response", "", 5),
            (6, "http://d/%C3%A9%0D%0AX:%20y", "revisit", "", 5),
            *[(7, "http://e/", "response", fake_record, 7)] * 2,
            (8, "f:", "response", long_page, 8),
        ],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(documents(spark, rows, PAGES_SCHEMA), output)


def test_records_decompress_independently_with_archive_dictionary(
    spark, small_data, output
):
    pages_df = queries.table(spark, small_data, "pages")
    duplicated_df = pages_df.union(pages_df.withColumn("page_id", -1 - col("page_id")))
    warc.write_archives(
        duplicated_df,
        output,
        min_revisit_bytes=10**6,
        archive_bytes=20_000,
        dictionary_bytes=8_000,
    )
    records = (
        warc.read_archives(spark, output).where("record_type != 'warcinfo'").collect()
    )
    assert (
        len(records) == duplicated_df.count()
        and len({record.archive for record in records}) > 2
    )

    size_without_dictionary = 0
    for record in records:
        archive = Path(urlparse(record.archive).path).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", archive)
        frame = archive[record.offset : record.offset + record.length]
        record_bytes = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_size])
        ).decompress(frame)
        assert magic == 0x184D2A5D and record_bytes.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert record_bytes.endswith(record.payload + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record_bytes))
    assert sum(record.length for record in records) < 0.8 * size_without_dictionary

    # Reading a deliberately truncated archive must fail.
    Path(output, "damaged.warc.zst").write_bytes(archive[:-30])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, output).collect()


def test_empty_input_produces_no_records(spark, output):
    warc.write_archives(documents(spark, [], PAGES_SCHEMA), output)
    assert warc.read_archives(spark, output).isEmpty()
