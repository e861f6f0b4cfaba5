"""Approximate audience metrics from mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from adloom.functions.text import is_present
from adloom.operators.joins import tiled_join
from adloom.operators.reach import USER_ID_COLUMN, user_frequency
from adloom.operators.selection import local_date
from adloom.sources.scratch import materialize

# 2^14 slots give a standard error below 1%, in at most 16 KB (HyperLogLog) or 256 KB (Theta).
PRECISION = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The number of intermediate merge groups between the scan tasks and the global sketch.
MERGE_GROUPS = 256


def _user_hash() -> Column:
    """Hash the user id, because sketches ignore empty strings and an empty string is a valid id."""
    return xxhash64(USER_ID_COLUMN)


def daily_reach_sketches(
    impressions_df: DataFrame, group_keys: Sequence[str], time_zone: str
) -> DataFrame:
    """Compute exact impressions and a HyperLogLog ``users`` sketch per group and local date."""
    return impressions_df.groupBy(
        *group_keys, local_date(time_zone).alias("local_date")
    ).agg(
        F.sum("has_won").alias("impressions"),
        hll_sketch_agg(_user_hash(), PRECISION).alias("users"),
    )


def _merged_reach_aggregates() -> list[Column]:
    reach = hll_sketch_estimate(hll_union_agg("users"))
    return [F.sum("impressions").alias("impressions"), reach.alias("approx_reach")]


def estimate_reach_between(
    sketches: DataFrame, group_keys: Sequence[str], first_date: date, last_date: date
) -> DataFrame:
    """Estimate reach over an inclusive date range using only the output of ``daily_reach_sketches``."""
    return (
        sketches.filter(col("local_date").between(first_date, last_date))
        .groupBy(*group_keys)
        .agg(*_merged_reach_aggregates())
    )


def estimate_reach_by_period(
    sketches: DataFrame, group_keys: Sequence[str], periods: Mapping[str, Column]
) -> DataFrame:
    """Estimate reach per period. ``periods`` maps each period type to its start date for a ``local_date``.

    A null start puts all dates in one period, which then starts on the group's first date.
    """
    period_structs = [
        struct(lit(name).alias("period_type"), start.cast("date").alias("start"))
        for name, start in periods.items()
    ]
    return (
        sketches.select("*", inline(array(*period_structs)))
        .groupBy(*group_keys, "period_type", "start")
        .agg(
            coalesce("start", F.min("local_date")).alias("period_start"),
            *_merged_reach_aggregates(),
        )
        .drop("start")
    )


def estimate_segment_overlap(
    impressions_df: DataFrame,
    group_keys: Sequence[str],
    segment_column: str,
    prefix: str,
) -> DataFrame:
    """Estimate the audience union and intersection for each pair of ``segment_column`` values in a group.

    The values are returned as ``<prefix>_a`` and ``<prefix>_b``. Joining Theta sketches avoids a user-level join.
    """
    segments = impressions_df.filter(is_present(segment_column)).groupBy(
        *group_keys, segment_column
    )
    sketches = materialize(
        segments.agg(theta_sketch_agg(_user_hash(), PRECISION).alias("users"))
    )
    left, right = (
        sketches.toDF(*group_keys, f"{prefix}_{side}", f"users_{side}") for side in "ab"
    )
    pairs = tiled_join(left, right, group_keys, tile_rows=32).filter(
        col(f"{prefix}_a") < col(f"{prefix}_b")
    )
    combined_reach = theta_sketch_estimate(theta_union("users_a", "users_b", PRECISION))
    shared_users = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        pairs.withColumn("approx_combined_reach", combined_reach)
        .withColumn("approx_shared_users", least(shared_users, "approx_combined_reach"))
        .drop("users_a", "users_b")
    )


def frequency_quantiles(
    impressions_df: DataFrame, group_keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's exact user count and maximum frequency, plus approximate percentiles ``pNN``."""
    quantiles = percentile_approx(
        "imps", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    user_frequencies = user_frequency(impressions_df, group_keys)
    return user_frequencies.groupBy(*group_keys).agg(
        count("*").alias("user_count"),
        F.max("imps").alias("max_frequency"),
        *[
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(impressions_df: DataFrame, min_share: float) -> DataFrame:
    """Find every user with over ``min_share`` of the rows and none with under half that, shuffling only sketches.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count. Here that is under
    a fifth of ``min_share``, so a cutoff at ``0.75 * min_share`` separates the two cases.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    top_users = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        impressions_df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate({USER_ID_COLUMN}, {num_counters}) AS sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant so that an empty log, which has no sketches to merge, produces no rows.
        .groupBy(lit(True))
        .agg(top_users.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias(USER_ID_COLUMN, "approx_rows"), "total_rows")
        .filter(col("approx_rows") > col("total_rows") * min_share * 0.75)
    )
