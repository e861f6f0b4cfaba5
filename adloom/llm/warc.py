"""Read and write WARC archives with one Zstandard frame per record.

Small records compress poorly on their own. A dictionary trained on a sample recovers most of the compression ratio
and is embedded at the start of each file, so readers can still seek to any record.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from datetime import datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    sha1,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adloom.llm.columns import left_join_as_struct, broadcast_if_small, text_or_empty
from adloom.llm.kernels.arrays import SLICE_BYTES
from adloom.llm.kernels.warc_records import (
    build_dictionary_frame,
    format_record,
    read_records,
)
from adloom.sources.files import arrow_uri, list_names
from adloom.sources.scratch import materialize, release

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 112_640
# Larger records do not benefit from a dictionary, and excluding them caps the sample's size in bytes.
SAMPLED_RECORD_BYTES = 32 << 10

_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("stated_bytes", pa.int64()),
        ("stated_digest", pa.string()),
        ("refers_to_record", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    sample_size: int = 1000,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new or empty folder on shared storage.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored as a
    response and the rest as revisits that reference it. The dictionary is trained on at most ``sample_size``
    records and skipped if there are too few. Each task writes one temporary file and renames it on completion,
    so retries are safe. Returns the ``archive``, ``records`` and ``bytes`` of each file.

    * Null html becomes an empty payload. A null id or url is omitted from the record, and null ids sort lowest.
    * Spaces and control characters in a url are percent-encoded. ``fetched_at`` is in UTC.
    * Duplicate rows each produce a record with the same id and type. Other columns are ignored.
    * Empty input writes no files.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    output_uri = arrow_uri(spark, folder)
    warc_date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    file_system, path = FileSystem.from_uri(output_uri)
    file_system.create_dir(path)

    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha1("payload"))
    canonical_pages = materialize(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(count("*").alias("copies"), F.max("page_id").alias("page_id"))
        .where("copies > 1")
    )
    canonical_id = col("original.page_id")
    records = left_join_as_struct(
        payloads,
        broadcast_if_small(canonical_pages),
        {"digest": col("digest")},
        "original",
    )
    records = records.withColumn(
        "refers_to", when(~canonical_id.eqNullSafe(col("page_id")), canonical_id)
    ).drop("original")
    dictionary = _build_dictionary(payloads, warc_date, sample_size, compression_level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, output_dir = FileSystem.from_uri(output_uri)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        ).compress
        record_count = bytes_written = 0
        with ExitStack() as stack:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    if not record_count:
                        output = stack.enter_context(
                            task_fs.open_output_stream(temp_path, compression=None)
                        )
                        bytes_written += output.write(
                            build_dictionary_frame(dictionary)
                        )
                    frames = [
                        compress(_serialize_page(page, warc_date))
                        for page in batch.slice(start, 256).to_pylist()
                    ]
                    record_count, bytes_written = record_count + len(
                        frames
                    ), bytes_written + output.write(b"".join(frames))
        if record_count:
            task_fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch(
                {
                    "archive": [f"{output_uri}/{file_name}"],
                    "records": [record_count],
                    "bytes": [bytes_written],
                }
            )

    manifest = materialize(
        _with_record_ids(records).mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
    )
    release(canonical_pages)
    return manifest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``.warc.zst`` files in a folder, regardless of size, and return one row per record.

    ``stated_bytes`` and ``stated_digest`` are the header values for the full payload. A revisit has a null
    ``payload`` and references the response that contains it. A corrupt file fails the read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
            task_fs, path = FileSystem.from_uri(uri)
            with task_fs.open_input_stream(
                path, compression=None, buffer_size=SLICE_BYTES
            ) as archive:
                for warc_headers, http_headers, payload in read_records(archive):
                    rows.append(
                        _record_to_row(uri, warc_headers, http_headers, payload)
                    )
                    buffered_bytes += len(payload) + 1000
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _with_record_ids(records: DataFrame) -> DataFrame:
    """Derive record ids from page id and digest, so a revisit can reference a response written by another task."""

    def build_record_id(page_id_col: str) -> Column:
        hex_digest = md5(concat_ws(":", page_id_col, "digest"))
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    response_id = when(col("refers_to").isNotNull(), build_record_id("refers_to"))
    return records.withColumns(
        {"record_id": build_record_id("page_id"), "refers_to_record": response_id}
    )


def _serialize_page(page: Mapping, warc_date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
    }
    return format_record(
        warc_headers, len(page["payload"]), b"" if is_revisit else page["payload"]
    )


def _record_to_row(
    archive_uri: str,
    warc_headers: Mapping[str, str],
    http_headers: Mapping[str, str],
    payload: bytes,
) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    return {
        "archive": archive_uri,
        "record_id": warc_headers.get("warc-record-id"),
        "record_type": warc_headers.get("warc-type"),
        "page_id": parse_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "payload": None if warc_headers.get("warc-type") == "revisit" else payload,
        "stated_bytes": parse_int(http_headers.get("content-length")),
        "stated_digest": warc_headers.get("warc-payload-digest"),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "refers_to": parse_int(warc_headers.get("refers-to-page-id")),
    }


def _build_dictionary(
    payloads: DataFrame, warc_date: str, sample_size: int, compression_level: int
) -> bytes:
    small_payloads = payloads.where(
        length("payload") + octet_length(text_or_empty("url")) <= SAMPLED_RECORD_BYTES
    )
    # Downsample before the limit so that each task does not return a full sample of its own.
    hash_bucket = pmod(
        xxhash64("page_id", "url", "payload"), lit(max(payloads.count(), 1))
    )
    sampled = (
        small_payloads.where(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "digest")
        .limit(sample_size)
    )
    sample_rows = _with_record_ids(
        sampled.withColumn("refers_to", lit(None).cast("long"))
    ).collect()
    records = [_serialize_page(page, warc_date) for page in sample_rows]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""
