import hashlib
from collections import Counter
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from adloom.llm.warc import read_archives, write_archives
from tests.llm.corpus import (
    count_row_occurrences,
    generate_text,
    add_conflicting_columns,
)

FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5)


def archive(spark, output_dir, rows, partitions=3):
    pages = add_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id long, url string, html string"
        ).repartition(partitions)
    )
    return write_archives(pages, str(output_dir), FETCHED_AT)


def make_sample_pages():
    """Generate synthetic pages that share an HTML template."""
    nav_html = f"<html><nav>{generate_text(0, 80)}</nav>"
    return [
        (n, f"https://example.org/{n}", f"{nav_html}<p>{generate_text(n, 20)}</p>")
        for n in range(300)
    ]


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "WARC/1.1\r\nContent-Length: 5\r\n\r\n\0😀\r\n\r\n"
    rows = [(n, f"https://example.org/{n}", large_html) for n in range(40)] + [
        (39, None, large_html),
        (None, None, large_html),
    ]
    rows += [
        (50, "a b\r\nWARC-Type: x", small_html),
        (51, "", small_html),
        (52, "é", None),
        (53, None, ""),
        (54, None, warc_like_html),
    ]
    rows += [
        (55, None, generate_text(1, 300_000)),
        (None, None, "y" * 1000),
        (None, None, "y" * 1000),
    ]
    manifest = archive(spark, tmp_path / "with space", rows)
    records = read_archives(spark, str(tmp_path / "with space"))
    assert sum(row.records for row in manifest.collect()) == len(rows)

    def build_expected_row(page_id, payload):
        is_revisit = payload == large_html.encode() and page_id != 39
        record_fields = (
            ("revisit", None, 39) if is_revisit else ("response", payload, None)
        )
        return (
            page_id,
            len(payload),
            f"sha1:{hashlib.sha1(payload).hexdigest()}",
            *record_fields,
        )

    columns = (
        "page_id",
        "stated_bytes",
        "stated_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    assert count_row_occurrences(records, *columns) == Counter(
        build_expected_row(page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert set(count_row_occurrences(records.filter("page_id >= 50"), "url")) == {
        ("a%20b%0D%0AWARC-Type:%20x",),
        ("",),
        ("é",),
        (None,),
    }
    (response,) = count_row_occurrences(records.filter("page_id = 39"), "record_id")
    assert set(
        count_row_occurrences(records.filter("refers_to = 39"), "refers_to_record")
    ) == {response}


def test_file_contains_dictionary_frame_then_one_frame_per_record(spark, tmp_path):
    archive(spark, tmp_path, make_sample_pages(), partitions=1)
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    assert content[:4] == b"\x5d\x2a\x4d\x18"
    dictionary_end = 8 + int.from_bytes(content[4:8], "little")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8:dictionary_end])
    )
    remaining, records = content[dictionary_end:], []
    while remaining:
        frame = decompressor.decompressobj()
        records.append(frame.decompress(remaining))
        remaining = frame.unused_data
    assert len(records) == 300
    assert all(
        r.startswith(b"WARC/1.1\r\n") and b"WARC-Date: 2025-01-02T03:04:05Z\r\n" in r
        for r in records
    )
    assert len(content) - dictionary_end < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-10], lambda data: data[:-30] + b"\0" * 8 + data[-22:]],
)
def test_reading_corrupt_file_raises(spark, tmp_path, damage):
    archive(spark, tmp_path, make_sample_pages(), partitions=1)
    (path,) = tmp_path.glob("*.warc.zst")
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException):
        read_archives(spark, str(tmp_path)).count()


def test_accepts_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    assert archive(spark, tmp_path / "new", []).count() == 0
    assert read_archives(spark, str(tmp_path / "new")).count() == 0
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path, make_sample_pages())
