"""File stream sources and shared utilities for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adloom.functions.columns import require_columns
from adloom.operators.joins import lookup_join
from adloom.session import task_count, temporary_defaults
from adloom.sources.dated import DatePartitionedTable, collect_distinct_days
from adloom.sources.files import exists, is_folder
from adloom.sources.schemas import SCHEMAS
from adloom.sources.scratch import materialize
from adloom.sources.tables import Source, conform, locate

# Use RocksDB to keep state on disk rather than on the heap, and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_FILES_PER_BATCH = 10_000
_QUERY_START_LOCK = Lock()


def stream_table(
    spark: SparkSession,
    source: Source,
    name: str,
    work_dir: str,
    batches: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read a table as a file stream with its declared schema, splitting the backlog into about ``batches`` batches.

    A directory is streamed in place, so files that arrive later are also picked up. A single file or a
    database table is first staged once as Parquet files under ``work_dir``, preserving row order.
    """
    table = locate(source, name)
    static_df = table.read(spark)
    columns = list(columns or SCHEMAS[name])
    require_columns(static_df, columns, name)
    if table.path and is_folder(spark, table.path):
        input_dir = table.path
        reader = spark.readStream.format(table.format).options(**table.options)
    else:
        input_dir = f"{work_dir}/landing/{name}"
        reader = spark.readStream.format("parquet")
        static_df = static_df.select(*columns)
        if not exists(spark, f"{input_dir}/_SUCCESS"):
            rows_per_file = math.ceil(static_df.count() / batches)
            static_df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(input_dir)
        static_df = spark.read.schema(static_df.schema).parquet(input_dir)
    files_per_batch = min(
        max(math.ceil(len(static_df._jdf.inputFiles()) / batches), 1),
        MAX_FILES_PER_BATCH,
    )
    stream_df = (
        reader.schema(static_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(input_dir)
    )
    return conform(stream_df.select(*columns), SCHEMAS[name])


def deduplicate_batch(
    batch_df: DataFrame, key: str, seen_table: DatePartitionedTable, batch_id: int
) -> tuple[DataFrame, list[date]]:
    """Deduplicate a micro-batch by ``key``, both within the batch and against earlier batches.

    Writes the new rows to ``seen_table`` and returns them with the batch's distinct days.

    Duplicates of an event have the same ``day``, so only those partitions are scanned. This is exact however late
    a duplicate arrives and, unlike Spark's stateful deduplication, costs nothing for days that no longer change.
    """
    deduped_df = materialize(batch_df.dropDuplicates([key]))
    days = collect_distinct_days(deduped_df)
    existing_keys_df = materialize(
        lookup_join(
            seen_table.read(days, before=batch_id), deduped_df.select(key), key, "semi"
        ).select(key)
    )
    new_df = lookup_join(deduped_df, existing_keys_df, key, "anti")
    seen_table.write(new_df, days, batch_id)
    return new_df, days


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for a streaming query that stores its tables and checkpoint under ``output_dir``.

    Restarting with the same directory resumes from the checkpoint. Every sink either commits with the
    checkpoint or keys its writes by batch ID, so replaying a batch is idempotent.
    """

    spark: SparkSession
    output_dir: str

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query from the input streams and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. Safe to call while the query is running."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every``, e.g. "1 minute".

        The first run permanently sets the number of state partitions. It uses the session's shuffle
        partition count if explicitly configured, and otherwise derives it from the number of cores.
        """
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        # The query clones the session on start, so these defaults only need to be set temporarily.
        defaults = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
        }
        with _QUERY_START_LOCK, temporary_defaults(self.spark, defaults):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
