"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from adloom.functions.columns import named
from adloom.session import run_concurrently, task_count
from adloom.sources.scratch import materialize
from adloom.sources.tables import is_plain_scan, reads_at_most

TILE_ROWS = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold.

    A lookup has no more rows than its inputs have values, so the measured input size is a reliable check,
    whereas Spark's own estimate multiplies the sizes at every join.
    """
    return reads_at_most(
        df,
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
    )


def measured(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup if its inputs are too large to broadcast, so its size is known before the join.

    If the result is small enough to broadcast, the other side of the join avoids a shuffle.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def presort_and_persist(table: DataFrame, key: str) -> DataFrame:
    """Repartition and sort a stored table that is unique on ``key``, for reuse by later joins on that key.

    Small tables are returned unchanged. Others are persisted on executor disks until ``unpersist``,
    and lost partitions are recomputed from the table.
    """
    if fits_broadcast(table):
        return table
    sorted_table = table.repartition(
        task_count(table.sparkSession), key
    ).sortWithinPartitions(key)
    return sorted_table.persist(StorageLevel.DISK_ONLY)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup with one row per join key, preserving the column order of ``facts``.

    A lookup known to be small is broadcast. A larger one is shuffled, and adaptive query execution (AQE)
    splits hot keys, including null, across tasks. This requires both sides to come directly from a
    shuffle, so a computed lookup is first rebalanced to discard any partitioning on the join key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    right = lookup.withColumnsRenamed(aliases)
    if fits_broadcast(lookup):
        right = broadcast(right)
    elif not is_plain_scan(lookup):
        right = right.hint("rebalance")
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    condition = [
        left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return facts.join(right, condition, how).drop(*aliases.values())


def join_lookups(
    facts: DataFrame, lookups: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Left-join several lookups, indexed by their join keys, shuffling the wide ``facts`` at most once.

    If several are too large to broadcast, they are first joined to the distinct combinations of their
    keys. In that case ``facts`` is read twice and must be deterministic.
    """
    sized_lookups = dict(
        zip(
            lookups,
            run_concurrently(
                facts.sparkSession, *[partial(measured, df) for df in lookups.values()]
            ),
        )
    )
    added_cols = [
        name
        for keys, lookup in sized_lookups.items()
        for name in lookup.columns
        if name not in keys
    ]
    large_lookup_keys = [
        keys for keys, lookup in sized_lookups.items() if not fits_broadcast(lookup)
    ]
    joined = facts
    if len(large_lookup_keys) > 1:
        all_keys = list(
            dict.fromkeys(key for keys in large_lookup_keys for key in keys)
        )
        combinations = facts.select(*all_keys).distinct()
        for keys in large_lookup_keys:
            combinations = lookup_join(combinations, sized_lookups.pop(keys), keys)
        joined = lookup_join(facts, combinations, all_keys, nulls_match=True)
    for keys, lookup in sized_lookups.items():
        joined = lookup_join(joined, lookup, keys)
    return joined.select(*map(named, [*facts.columns, *added_cols]))


def restrict_to_keys(
    df: DataFrame,
    keys: DataFrame,
    nulls_match: bool = False,
    are_distinct: bool = False,
) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``.

    Set ``are_distinct`` if the keys are already unique, to skip the deduplication shuffles.
    """
    return lookup_join(
        df,
        keys if are_distinct else keys.distinct(),
        keys.columns,
        "left_semi",
        nulls_match,
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a match in ``keys``, which must be distinct."""
    matched, unmatched = (
        lookup_join(df, keys, keys.columns, how, nulls_match=True)
        for how in ("semi", "anti")
    )
    return matched, unmatched


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that may be skewed on both sides.

    Such keys have small inputs but huge outputs, so AQE does not detect the skew. Their rows are
    salted into a grid of tiles with about ``tile_rows`` rows per side, and each pair is joined in exactly
    one tile. Salts are hashed from row content to keep retries deterministic, so collapse exact
    duplicates beforehand. Both inputs are read twice.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )

    def count_salt_buckets(side_filter: Column) -> Column:
        return greatest(ceil(count_if(side_filter) / tile_rows), lit(1))

    grid_sizes = measured(
        tagged_keys.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count_salt_buckets(col("is_left")).alias("_rows"),
            count_salt_buckets(~col("is_left")).alias("_columns"),
        )
        .filter(col("_rows") * col("_columns") > 1)
    )
    salted_keys = [*keys, "_rows", "_columns"]

    def salt_rows(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup_join(df.dropna(subset=list(keys)), grid_sizes, keys)
            .fillna(1, ["_rows", "_columns"])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)) + 1)
            .withColumn(replica_col, explode(sequence(lit(1), replica_col)))
            # An explicit partition count prevents AQE from coalescing these small partitions.
            .repartition(task_count(df.sparkSession), *salted_keys)
        )

    salted_left = salt_rows(left, "_rows", "_columns")
    salted_right = salt_rows(right, "_columns", "_rows")
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(
        "_rows", "_columns"
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Restore collapsed duplicates by repeating each row ``count_col`` times, splitting large counts across tasks."""
    offsets = sequence(lit(0), col(count_col) - 1, lit(chunk))
    chunks = df.withColumn("_start", explode(offsets))
    repartitioned = chunks.repartition(task_count(df.sparkSession), *chunks.columns)
    repeat_count = least(col(count_col) - col("_start"), lit(chunk)).cast("int")
    return repartitioned.withColumn(
        "_copy", explode(array_repeat(lit(0), repeat_count))
    ).drop(count_col, "_start", "_copy")
