"""Write Spark-formatted lines to a large number of partition folders on a mounted file system.

Without its native library, Hadoop forks a process for every file and folder it creates there, and Spark's
job commit then renames the folders sequentially. With one partition per account, that overhead far exceeds
the time spent writing rows. This module has tasks write and commit the part files in parallel instead.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from adloom.sources.files import make_temporary_folder, remove_temporary_folder
from adloom.sources.scratch import materialize

# Matches partition folder names that Spark would not need to escape.
_PLAIN_PARTITION_PATTERN = r"/\w+=[\w.-]+"
_CHECKSUM_BYTES = 32 << 10


def group_text_by_subfolder(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str | None, Iterator[pa.Buffer]]]:
    """Group consecutive rows by ``subfolder`` and yield each with its concatenated ``line`` bytes, one chunk per batch."""

    def iter_chunks() -> Iterator[tuple[str | None, pa.Buffer]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["subfolder"])
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            chunks = pc.binary_join(lines, pa.scalar("", lines.type.value_type))
            yield from zip(
                runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks)
            )

    for subfolder, group in groupby(iter_chunks(), itemgetter(0)):
        yield subfolder, map(itemgetter(1), group)


def write_new_partition_folders(
    lines: DataFrame, root: str, depth: int, header: bytes, suffix: str
) -> DataFrame:
    """Write each ``line`` to a part file in its ``subfolder`` of ``root``, which must be mounted on every executor.

    Each subfolder has ``depth`` segments of the form ``/name=value`` and is committed atomically. Subfolders
    that already exist, or whose names need escaping, are skipped and returned.
    """
    spark = lines.sparkSession
    staging_dir = Path(root, f".drafts-{uuid.uuid4().hex}")
    partition_pattern = re.compile(_PLAIN_PARTITION_PATTERN * depth, re.ASCII)

    def stage_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subfolders, staged_dirs = [], []
        for subfolder, chunks in group_text_by_subfolder(batches):
            should_stage = (
                partition_pattern.fullmatch(subfolder or "")
                and not Path(root + subfolder).exists()
            )
            subfolders.append(subfolder)
            staged_dirs.append(
                _write_staged_part(staging_dir, header, chunks, suffix)
                if should_stage
                else None
            )
        yield pa.record_batch(
            {
                "subfolder": pa.array(subfolders, pa.string()),
                "draft": pa.array(staged_dirs, pa.string()),
            }
        )

    def commit_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _commit_staged_parts(
                    [staging_dir / dir_name for dir_name in sorted(row["drafts"])],
                    Path(root + row["subfolder"]),
                )
            yield batch

    make_temporary_folder(spark, f"file:{staging_dir}")
    try:
        # Materialize so that all parts are staged before any are committed. Failed attempts' parts are excluded.
        parts = materialize(
            lines.mapInArrow(stage_parts, "subfolder string, draft string")
        )
        staged_parts = parts.dropna().repartition(
            spark.sparkContext.defaultParallelism, "subfolder"
        )
        manifest = staged_parts.groupBy("subfolder").agg(
            collect_list("draft").alias("drafts")
        )
        manifest.mapInArrow(commit_partitions, manifest.schema).write.format(
            "noop"
        ).mode("append").save()
    finally:
        remove_temporary_folder(spark, f"file:{staging_dir}")
    return parts.filter(col("draft").isNull()).select("subfolder")


def _write_staged_part(
    staging_dir: Path, header: bytes, chunks: Iterable[pa.Buffer], suffix: str
) -> str:
    """Write one part file to a new folder under ``staging_dir`` and return that folder's name."""
    dir_name = uuid.uuid4().hex
    part_path = (
        staging_dir
        / dir_name
        / f"part-{TaskContext.get().partitionId():05d}-{dir_name}{suffix}"
    )
    part_path.parent.mkdir()
    with part_path.open("wb") as output:
        output.write(header)
        output.writelines(chunks)
    # Write the hidden .crc sidecar file that Spark's readers use to detect corruption.
    with part_path.open("rb") as part_file, part_path.with_name(
        f".{part_path.name}.crc"
    ).open("wb") as checksum_file:
        checksum_file.write(b"crc\0" + _CHECKSUM_BYTES.to_bytes(4))
        while chunk := part_file.read(_CHECKSUM_BYTES):
            checksum_file.write(zlib.crc32(chunk).to_bytes(4))
    return dir_name


def _commit_staged_parts(staged_dirs: list[Path], target_dir: Path) -> None:
    """Move all part files into the first staged folder and rename it to ``target_dir``. Retries resume a partial commit."""
    first_dir, *other_dirs = staged_dirs
    if target_dir.exists() and not first_dir.exists():
        return
    for staged_dir in other_dirs:
        for file in list(staged_dir.iterdir()):
            file.rename(first_dir / file.name)
    target_dir.parent.mkdir(parents=True, exist_ok=True)
    first_dir.rename(target_dir)
