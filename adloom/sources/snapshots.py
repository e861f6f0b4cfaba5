"""Identity graph snapshots stored in ``year=/month=/day=/hour=`` partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adloom.sources.files import list_numbered_folders
from adloom.sources.partitions import partition_writer
from adloom.sources.schemas import IDENTITY_GRAPH, Schema, ddl

LEVELS = ("year", "month", "day", "hour")
LEVEL_COLUMNS = tuple(f"snap_{level}" for level in LEVELS)
SNAPSHOT: Schema = {
    name: dtype for name, dtype in IDENTITY_GRAPH.items() if name not in LEVEL_COLUMNS
}


def write_snapshots(graph_df: DataFrame, root: str) -> None:
    """Write each graph snapshot to its own partition, overwriting any existing copy."""
    partition_writer(
        graph_df.withColumnsRenamed(dict(zip(LEVEL_COLUMNS, LEVELS))), LEVELS
    ).parquet(root)


def latest_snapshot_folder(
    spark: SparkSession, root: str, levels: Sequence[str] = LEVELS
) -> str:
    """Return the path of the latest snapshot without reading any data.

    Follows the highest partition value at each level and stops at the first missing level.
    """
    path = root
    for level in levels:
        partitions = list_numbered_folders(spark, path, level)
        if not partitions:
            break
        path = partitions[max(partitions)]
    return path


def read_latest_snapshot(
    spark: SparkSession,
    root: str,
    levels: Sequence[str] = LEVELS,
    schema: Schema = SNAPSHOT,
) -> DataFrame:
    """Read the latest snapshot without listing the files of older snapshots."""
    return (
        spark.read.schema(ddl(schema))
        .parquet(latest_snapshot_folder(spark, root, levels))
        .select(*schema)
    )
