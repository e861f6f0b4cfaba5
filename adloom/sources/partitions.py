"""Partition-level overwrites and copies of Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from adloom.session import task_count
from adloom.sources.files import arrow_uri, list_names
from adloom.sources.tables import (
    is_partitioned_by,
    read_with_matching_schema,
    reads_at_most,
    rebuild_table,
)

SMALL_INPUT_BYTES = 16 << 20


def is_small(df: DataFrame) -> bool:
    return reads_at_most(df, SMALL_INPUT_BYTES)


def cluster_for_writing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition so that small output partitions use one task each and skewed ones are split across tasks.

    For small inputs, file creation dominates the write time, so the work is spread across all cores.
    Input that is already partitioned by ``columns`` is not shuffled.
    """
    if is_partitioned_by(df, columns):
        return df
    if is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
    return df.hint("rebalance", *columns)


def partition_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions in ``df`` on commit."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )


def write_partitions(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite the Parquet partitions that have rows in ``df``, creating the table if needed."""
    partition_writer(cluster_for_writing(df, columns), columns).parquet(path)


def replace_date_partitions(
    df: DataFrame, path: str, date_column: str, dates: Collection[date]
) -> DataFrame:
    """Overwrite the partitions for ``dates`` with the matching rows of ``df`` and return the full table.

    The table is created if needed. Listed dates with no rows in ``df`` are emptied, and unlisted
    dates are left unchanged, so the write is idempotent.
    """
    spark = df.sparkSession
    existing_partitions = set(list_names(spark, path)) & {
        f"{date_column}={day}" for day in dates
    }
    old_files = {
        partition: list_names(spark, f"{path}/{partition}")
        for partition in existing_partitions
    }
    write_partitions(df.filter(col(date_column).isin(list(dates))), path, [date_column])
    for partition, files in old_files.items():
        # Each write generates new file names, so an unchanged listing means this date had no rows.
        if list_names(spark, f"{path}/{partition}") == files:
            df.drop(date_column).limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition}"
            )
    return read_with_matching_schema(df, path)


def copy_date_partitions(
    table: DataFrame,
    path: str,
    date_column: str,
    dates: Collection[date],
    target_path: str,
) -> None:
    """Overwrite ``target_path`` with the given date partitions of ``table``, which is stored at ``path``.

    Tasks copy the files without decoding them. If PyArrow cannot access the filesystem, Spark rewrites the
    rows instead. A ``_SUCCESS`` marker is written once the copy is complete.
    """
    spark = table.sparkSession
    try:
        uris = arrow_uri(spark, path), arrow_uri(spark, target_path)
    except OSError:
        rebuild_table(
            table.filter(col(date_column).isin(list(dates))), target_path, [date_column]
        )
        return

    def copy_task_files(files: Iterable[tuple[str, str]]) -> list:
        (source_fs, source_root), (target_fs, target_root) = map(
            FileSystem.from_uri, uris
        )
        for partition, name in files:
            target_dir = f"{target_root}/{partition}"
            target_fs.create_dir(target_dir)
            # Copy to a temporary file and rename it when complete, so task retries are safe.
            temp_path = f"{target_dir}/.{uuid.uuid4().hex}.draft"
            copy_files(
                f"{source_root}/{partition}/{name}",
                temp_path,
                source_fs,
                target_fs,
                use_threads=False,
            )
            target_fs.move(temp_path, f"{target_dir}/{name}")
        return []

    partitions = [f"{date_column}={day}" for day in dates]
    files = [
        (partition, name)
        for partition in partitions
        for name in list_names(spark, f"{path}/{partition}")
    ]
    files_rdd = spark.sparkContext.parallelize(
        files, min(len(files), task_count(spark)) or 1
    )
    # The tasks return no rows. Running them as a write makes Spark clear the target first and add _SUCCESS at the end.
    copy_df = spark.createDataFrame(
        files_rdd.mapPartitions(copy_task_files), table.schema
    )
    copy_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(date_column).parquet(target_path)
