"""Range-partition records into size-balanced shards using sampled split points and only built-in Spark functions.

Records are ordered by key hash, then by identity hash. A size-weighted sample provides quantile boundaries, exact
sizes are computed for the resulting ranges, and oversized ranges are resampled. Each shard consists of consecutive
ranges, so no task has to hold an entire shard.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from adloom.llm.columns import evaluate_once, unique_column_name
from adloom.session import task_count
from adloom.sources.scratch import materialize, release

Position = tuple[int, int]

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
RANGES_PER_TASK = 2
MIN_SPLITS = 32
SAMPLES_PER_SPLIT = 8


class KeyRange(NamedTuple):
    """Row count and total size of the records from position ``first`` to ``last``, inclusive."""

    first: Position
    last: Position
    rows: int
    size: int


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Column,
    identity: Column,
    size: Column,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` (consecutive index within the shard) columns.

    Each shard boundary deviates from its target by at most ``tolerance`` times the shard size, or by half the size
    of the record that straddles it. Records with the same key get adjacent slots and are split by ``identity``
    only when their group would overflow a shard or a task. ``records`` is read twice.

    * Null keys and identities are treated as regular values. Sizes that are null or below 1 count as 1.
    * Rows with the same key and identity are indistinguishable: they share a shard and get consecutive slots.
    * Shards can be empty if there are too few records or one record is larger than several shards.
    * The result is independent of input partitioning, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position = array(xxhash64(key), xxhash64(identity))
    weight = greatest(size, lit(1)).cast("long")
    keys = materialize(records.select(position.alias("position"), weight.alias("size")))
    ranges = _plan_ranges(keys, num_shards, tolerance) or [
        KeyRange((_LOWEST, _LOWEST), (_LOWEST, _LOWEST), 0, 1)
    ]
    release(keys)

    total_size = sum(r.size for r in ranges)
    rows_per_shard = defaultdict(int)
    assignments = []
    for key_range, end in zip(ranges, accumulate(r.size for r in ranges)):
        shard = (2 * end - key_range.size) * num_shards // (2 * total_size)
        assignments.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += key_range.rows

    position_col = unique_column_name(records, "_position")
    range_col = unique_column_name(records, "_range")
    assignment = _array_literal(assignments, "array<array<bigint>>")[col(range_col)]
    slot = (
        assignment[1]
        + row_number().over(Window.partitionBy(range_col).orderBy(position_col))
        - 1
    )
    indexed = records.withColumn(position_col, position).withColumn(
        range_col, _find_range_index(col(position_col), [r.first for r in ranges])
    )
    return indexed.withColumns({"shard": assignment[0].cast("int"), "slot": slot}).drop(
        position_col, range_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array column from a single literal, regardless of the number of values."""
    return from_json(lit(json.dumps(values)), data_type)


def _find_range_index(position: Column, starts: Sequence[Position]) -> Column:
    """Binary-search the sorted ``starts`` for the index of the last entry at or before ``position``."""
    bounds = _array_literal(starts, "array<array<bigint>>")
    strides = lit([2**power for power in reversed(range(len(starts).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride) <= target, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return evaluate_once(position, binary_search)


def _plan_ranges(keys: DataFrame, num_shards: int, tolerance: float) -> list[KeyRange]:
    """Split ranges until none is oversized. The range count scales with shards and tasks, not with records."""
    num_partitions = RANGES_PER_TASK * max(num_shards, task_count(keys.sparkSession))
    ranges = _collect_range_stats(keys, [(_LOWEST, _LOWEST)])
    while split_counts := _plan_range_splits(
        ranges, num_shards, tolerance, num_partitions
    ):
        ranges = _collect_range_stats(
            keys,
            sorted(
                {r.first for r in ranges}
                | _sample_split_points(keys, ranges, split_counts)
            ),
        )
    return ranges


def _collect_range_stats(keys: DataFrame, starts: Sequence[Position]) -> list[KeyRange]:
    grouped = keys.withColumn(
        "range", _find_range_index(col("position"), starts)
    ).groupBy("range")
    stats = grouped.agg(
        F.min("position"), F.max("position"), count("*"), F.sum("size")
    ).collect()
    return sorted(
        KeyRange(tuple(first), tuple(last), rows, size)
        for _, first, last, rows, size in stats
    )


def _plan_range_splits(
    ranges: Sequence[KeyRange], num_shards: int, tolerance: float, num_partitions: int
) -> dict[int, int]:
    """Return split counts for ranges that are too large for a task or straddle a shard boundary beyond tolerance."""
    total_size = sum(r.size for r in ranges)
    split_counts = {}
    for range_index, (key_range, end) in enumerate(
        zip(ranges, accumulate(r.size for r in ranges))
    ):
        next_boundary = (
            math.floor((end - key_range.size) * num_shards / total_size + tolerance) + 1
        )
        if key_range.first != key_range.last and (
            key_range.size * num_partitions > total_size
            or next_boundary < end * num_shards / total_size - tolerance
        ):
            split_counts[range_index] = max(
                MIN_SPLITS, math.ceil(2 * key_range.size * num_partitions / total_size)
            )
    return split_counts


def _sample_split_points(
    keys: DataFrame, ranges: Sequence[KeyRange], split_counts: dict[int, int]
) -> set[Position]:
    """Return split points for oversized ranges at the quantiles of a size-weighted sample."""
    intervals = [
        r.size / (split_counts[i] * SAMPLES_PER_SPLIT) if i in split_counts else None
        for i, r in enumerate(ranges)
    ]
    interval = _array_literal(intervals, "array<double>")[col("range")]
    uniform_hash = pmod(xxhash64("position", lit(len(ranges))), lit(2**52)) / 2**52
    sample = (
        keys.withColumn(
            "range", _find_range_index(col("position"), [r.first for r in ranges])
        )
        .filter(uniform_hash * interval < col("size"))
        .groupBy("range", "position")
        .agg(F.sum(greatest("size", interval)))
    )

    def get_enclosing_bounds(
        range_index: int, position: Sequence[int]
    ) -> set[Position]:
        """Return the bounds enclosing the position's key, or the record itself in a single-key range."""
        key, identity = position
        if ranges[range_index].first[0] == ranges[range_index].last[0]:
            return {(key, identity), (key, min(identity + 1, _HIGHEST))}
        return {(key, _LOWEST), (min(key + 1, _HIGHEST), _LOWEST)}

    # Split off each range's last key to guarantee progress even if the sample yields no useful split points.
    split_points = {
        bound
        for range_index in split_counts
        for bound in get_enclosing_bounds(range_index, ranges[range_index].last)
    }
    running_weights = defaultdict(float)
    for range_index, position, sample_weight in sorted(sample.collect()):
        running_weights[range_index] += sample_weight
        if running_weights[range_index] >= SAMPLES_PER_SPLIT * intervals[range_index]:
            split_points |= get_enclosing_bounds(range_index, position)
            running_weights[range_index] = 0
    return split_points
