"""Running aggregates and row numbers that avoid sorting a skewed key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    xxhash64,
)

from adloom.functions.columns import ColumnOrName, named
from adloom.operators.joins import split_by_keys
from adloom.session import task_count
from adloom.sources.scratch import materialize

# Maps a column name to F.sum, F.min or F.max: an aggregate that can merge its own partial results.
Measures = Mapping[str, Callable[[str], Column]]
# Keys with up to this many rows are sorted in a single window partition.
MAX_WINDOW_ROWS = 100_000


def assign_sorted_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Materialize ``df`` with a ``_block`` id that is non-decreasing in ``order_by`` within each key.

    Blocks are sampled range partitions, so they are similar in size even when the data is skewed. A row
    hash breaks ties in the sort order, so tied rows can be split across blocks unless they are exact duplicates.
    """
    tiebreaker = xxhash64(*map(named, df.columns))
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), *keys, *order_by, tiebreaker
    )
    return materialize(partitioned_df.withColumn("_block", spark_partition_id()))


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    forward: Measures,
    backward: Measures | None = None,
    output_filter: Column | None = None,
) -> DataFrame:
    """Replace each measure with its running aggregate within ``keys``, including the current row.

    ``forward`` measures accumulate from a key's first row in ``order_by``, ``backward`` measures from its
    last. Each block from ``assign_sorted_blocks`` is aggregated, and the totals are accumulated per key
    into block offsets. Each block is then sorted independently and seeded with its offset. A task therefore
    processes either one block's rows or one row per block, regardless of key size.

    Only rows matching ``output_filter`` are returned. ``df`` is read twice.
    """
    backward = backward or {}
    block_rows = assign_sorted_blocks(df, keys, order_by).withColumn(
        "_keep", lit(True) if output_filter is None else output_filter
    )

    def apply_window_aggregates(
        input_df: DataFrame,
        ascending: WindowSpec,
        descending: WindowSpec,
        frame_end: int,
    ) -> DataFrame:
        return input_df.withColumns(
            {
                name: aggregate(name).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                )
                for window, measures in ((ascending, forward), (descending, backward))
                for name, aggregate in measures.items()
            }
        )

    block_totals = block_rows.groupBy(*keys, "_block").agg(
        bool_or("_keep").alias("_keep"),
        *[
            aggregate(name).alias(name)
            for name, aggregate in {**forward, **backward}.items()
        ],
    )
    key_window = Window.partitionBy(*keys)
    block_offsets = apply_window_aggregates(
        block_totals,
        key_window.orderBy("_block"),
        key_window.orderBy(desc("_block")),
        frame_end=-1,
    )
    block_offsets = block_offsets.filter("_keep").withColumns(
        {"_keep": lit(False), "_is_entry": lit(False)}
    )

    block_window = Window.partitionBy(*keys, "_block")
    running_aggregates = apply_window_aggregates(
        block_rows.withColumn("_is_entry", lit(True)).unionByName(
            block_offsets, allowMissingColumns=True
        ),
        block_window.orderBy("_is_entry", *order_by),
        block_window.orderBy("_is_entry", *map(desc, order_by)),
        frame_end=Window.currentRow,
    )
    return running_aggregates.filter("_keep").select(*df.columns)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_number_column: str,
    count_column: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number within ``keys``, sorted by ``order_by``, and each key's total row count.

    Skewed keys use ``compute_running_aggregates`` and the rest use a regular window. Detecting skewed
    keys triggers a Spark job, so ``df`` should be materialized.
    """

    def number_with_window(input_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys)
        row_number = F.row_number().over(key_window.orderBy(*order_by)).cast("bigint")
        return input_df.withColumns(
            {row_number_column: row_number, count_column: count("*").over(key_window)}
        )

    skewed_keys = (
        df.groupBy(*keys).count().filter(col("count") > max_window_rows).drop("count")
    )
    if skewed_keys.isEmpty():
        return number_with_window(df)
    skewed_df, non_skewed_df = split_by_keys(df, materialize(skewed_keys))
    unit_counts = skewed_df.withColumns(
        dict.fromkeys([row_number_column, count_column], lit(1))
    )
    running_counts = compute_running_aggregates(
        unit_counts, keys, order_by, {row_number_column: F.sum}, {count_column: F.sum}
    )
    return number_with_window(non_skewed_df).union(
        running_counts.withColumn(
            count_column, col(row_number_column) + col(count_column) - 1
        )
    )
