"""Tiled pairwise comparison within groups, so no single task holds a large group or all of its pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from adloom.llm.kernels.arrays import run_offsets
from adloom.operators.joins import lookup_join
from adloom.session import task_count
from adloom.sources.scratch import materialize

TILE_KEY = ("group", "low", "high")
_GROUPS_PER_BATCH = 500


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member (``group``, ``node``, ``clan``, ``load``) to the tiles where it must be compared.

    Members with the same non-null ``clan`` are already in one cluster and need no comparison. Each group is split
    into blocks with a total load of about 1 each, with dedicated blocks for its largest cluster. Tile (``low``,
    ``high``) pairs two blocks, and ``block`` identifies each row's block. Every pair is compared in exactly one
    tile, except pairs within the largest cluster, which are skipped so that cost is linear in that cluster's size.
    """
    cluster_stats = members.groupBy("group", "clan").agg(
        F.sum("load").alias("load"), count("*").alias("rows")
    )
    largest_cluster = F.max(
        when(col("clan").isNotNull(), struct("rows", "clan", "load"))
    )
    block_counts = materialize(
        cluster_stats.groupBy("group")
        .agg(
            largest_cluster.alias("main"),
            F.sum("load").alias("load"),
            F.sum("rows").alias("rows"),
        )
        .filter(col("rows") > coalesce("main.rows", lit(1)))
        .select(
            "group",
            col("main.clan").alias("main_clan"),
            greatest(ceil(col("load") - coalesce("main.load", lit(0))), lit(1)).alias(
                "loose_blocks"
            ),
            coalesce(ceil("main.load"), lit(0)).alias("clan_blocks"),
        )
    )
    in_largest_cluster = col("clan") == col("main_clan")
    other_blocks = col("loose_blocks")
    cluster_blocks = col("clan_blocks")
    node_hash = xxhash64("node")
    block = when(
        in_largest_cluster, other_blocks + pmod(node_hash, cluster_blocks)
    ).otherwise(pmod(node_hash, other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest_cluster, other_blocks).otherwise(other_blocks + cluster_blocks)
        - 1,
    )
    return (
        lookup_join(members, block_counts, "group", "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "load", "main_clan", "loose_blocks", "clan_blocks")
    )


def get_tile_block_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical for diagonal tiles."""
    block_ids = tile["block"].to_numpy()
    return np.flatnonzero(block_ids == tile["low"][0].as_py()), np.flatnonzero(
        block_ids == tile["high"][0].as_py()
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each sorted group. Like ``applyInArrow`` on integer keys, but much cheaper for tiny groups."""

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, current_key = [], None
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            offsets = run_offsets(*key_columns).tolist()
            for start, end in zip(offsets, offsets[1:]):
                key = [column[start] for column in key_columns]
                if chunks and key != current_key:
                    yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
                    chunks = []
                chunks.append(batch.slice(start, end - start))
                current_key = key
        if chunks:
            yield pa.concat_batches(chunks)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for group in iter_groups(batches):
            results += func(group)
            if len(results) >= _GROUPS_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    # Tiles are compute-heavy but small in bytes, so set the partition count to stop AQE from coalescing them.
    partitioned = df.repartition(task_count(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )
