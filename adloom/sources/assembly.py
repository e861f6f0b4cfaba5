"""Merge the output of many tasks into one file, for recipients that require a single file.

Both text files and gzip members can be concatenated. Rows are therefore formatted and compressed
in parallel, and the merge costs only one streaming copy of the bytes.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from adloom.sources.files import arrow_uri, remove_temporary_folder
from adloom.sources.folders import group_text_by_subfolder
from adloom.sources.scratch import scratch_folder

_COPY_BYTES = 8 << 20


def assemble_files(
    lines: DataFrame, folder: str, name: str, header: bytes, single: bool = False
) -> None:
    """Write the ``line`` values, in order, to one file called ``name`` per ``subfolder`` of ``folder``.

    Output is gzipped if ``name`` ends in ``.gz``. Subfolder values start with a slash. With ``single``,
    one file is written directly to ``folder``, even if the input is empty.
    """
    spark = lines.sparkSession
    compressed = name.endswith(".gz")
    staging_dir = scratch_folder(spark, "file")
    uris = arrow_uri(spark, staging_dir), arrow_uri(spark, folder)
    header_bytes = gzip.compress(header, mtime=0) if compressed else header

    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (source_fs, _), (target_fs, target_root) = map(FileSystem.from_uri, uris)
        for batch in batches:
            for row in batch.to_pylist():
                target_dir = target_root + row["subfolder"]
                target_fs.create_dir(target_dir)
                # Write to a temporary file and rename it on completion, so task retries are safe.
                temp_path = f"{target_dir}/.{uuid.uuid4().hex}.draft"
                with target_fs.open_output_stream(
                    temp_path, compression=None
                ) as output:
                    output.write(header_bytes)
                    for part in row["parts"]:
                        with source_fs.open_input_file(part["file"]) as part_file:
                            for offset in range(
                                part["start"], part["end"], _COPY_BYTES
                            ):
                                output.write(
                                    part_file.read_at(
                                        min(_COPY_BYTES, part["end"] - offset), offset
                                    )
                                )
                target_fs.move(temp_path, f"{target_dir}/{name}")
            yield batch

    parts = _stage_parts(lines, uris[0], compressed)
    sorted_parts = sort_array(
        collect_list(struct("task", "start", "end", "file"))
    ).alias("parts")
    if single:
        manifest = parts.agg(lit("").alias("subfolder"), sorted_parts)
    else:
        manifest = (
            parts.repartition(spark.sparkContext.defaultParallelism, "subfolder")
            .groupBy("subfolder")
            .agg(sorted_parts)
        )
    manifest.mapInArrow(concatenate_parts, manifest.schema).write.format("noop").mode(
        "append"
    ).save()
    remove_temporary_folder(spark, staging_dir)


def _stage_parts(lines: DataFrame, staging_uri: str, compressed: bool) -> DataFrame:
    """Write one staging file per task and return the byte range of each subfolder's data within it."""

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(staging_uri)
        partition_id = TaskContext.get().partitionId()
        file_path = f"{root}/{uuid.uuid4().hex}"
        parts = []
        with file_system.open_output_stream(file_path, compression=None) as output:
            for subfolder, chunks in group_text_by_subfolder(batches):
                start = output.tell()
                output.writelines(_gzip_member(chunks) if compressed else chunks)
                parts.append(
                    {
                        "subfolder": subfolder,
                        "task": partition_id,
                        "start": start,
                        "end": output.tell(),
                        "file": file_path,
                    }
                )
        if parts:
            yield pa.RecordBatch.from_pylist(parts)

    return lines.mapInArrow(
        write_parts,
        "subfolder string, task bigint, start bigint, `end` bigint, file string",
    )


def _gzip_member(chunks: Iterable[pa.Buffer]) -> Iterator[bytes]:
    compressor = zlib.compressobj(wbits=16 + zlib.MAX_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()
