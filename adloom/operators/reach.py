"""Exact reach and frequency: how many users saw an ad, and how often.

Every report first sums impressions per user. Map-side partial aggregation limits skew in that shuffle:
a zeroed device id covering a third of the log is reduced to one row per task and line item.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_divide,
    when,
)

from adloom.functions.columns import ColumnOrName, require_columns, row_fingerprint
from adloom.functions.numbers import from_micros
from adloom.operators.joins import lookup_join, tiled_join
from adloom.operators.selection import filter_local_dates, local_date
from adloom.sources.scratch import materialize

USER_ID_COLUMN = "uniq_imp_id"
LINE_ITEM_KEY = ("advertiser_id", "line_item_id")
DEFAULT_THRESHOLDS = tuple(range(1, 51))
# The log's id column at each level of the hierarchy.
LEVELS = {
    "account": "advertiser_id",
    "sub_advertiser": "sub_advertiser_id",
    "line_item": "line_item_id",
    "campaign": "campaign_id",
    "creative": "nativead_id",
}


@dataclass(frozen=True)
class DateWindow:
    """A labelled, inclusive range of local dates."""

    label: str
    first: date
    last: date


def impressions(
    log: DataFrame, id_columns: Sequence[str] = ("line_item_id", USER_ID_COLUMN)
) -> DataFrame:
    """Filter the log to won bids where all ``id_columns`` are non-null."""
    require_columns(log, ["has_won", *id_columns], "ad_log")
    impressions_df = log.filter(col("has_won") > 0)
    for name in id_columns:
        impressions_df = impressions_df.filter(col(name).isNotNull())
    return impressions_df


def user_frequency(
    impressions_df: DataFrame, group_keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Sum impressions per group and user into ``imps``."""
    return (
        impressions_df.filter(col(USER_ID_COLUMN).isNotNull())
        .groupBy(*group_keys, USER_ID_COLUMN)
        .agg(F.sum("has_won").alias("imps"))
    )


def bucket_name(threshold: int) -> str:
    return f"reach_{threshold}_plus"


def cumulative_frequency(
    user_frequencies: DataFrame,
    group_keys: Sequence[str],
    thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate ``user_frequency`` rows into per-group reach and user counts at or above each threshold."""
    reach = count("*")
    total_impressions = F.sum("imps")
    return user_frequencies.groupBy(*group_keys).agg(
        reach.alias("reach"),
        (total_impressions / reach).alias("avg_imp_per_user"),
        total_impressions.alias("impressions"),
        *[expr(f"count_if(imps >= {k:d}) AS {bucket_name(k)}") for k in thresholds],
    )


def users_by_frequency(
    user_frequencies: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``user_frequency`` rows into a ``user_count`` per group and ``imps`` value."""
    return user_frequencies.groupBy(*group_keys, "imps").agg(
        count("*").alias("user_count")
    )


def exact_frequency(
    user_frequencies: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return each group's frequency histogram as parallel arrays of exposure counts and user counts.

    N impressions yield fewer than sqrt(2N) distinct exposure counts, which bounds the array size.
    """
    reach = F.sum("user_count")
    total_impressions = F.sum(col("imps") * col("user_count"))
    bins = sort_array(collect_list(struct("imps", "user_count")))
    histogram = users_by_frequency(user_frequencies, group_keys)
    return histogram.groupBy(*group_keys).agg(
        reach.alias("reach"),
        (total_impressions / reach).alias("avg_imp_per_user"),
        total_impressions.alias("impressions"),
        bins["imps"].alias("exposure_counts"),
        bins["user_count"].alias("user_counts"),
    )


def pivot_exact_frequency(
    histogram: DataFrame, exposure_counts: Sequence[int] | None = None
) -> DataFrame:
    """Pivot the ``exact_frequency`` arrays into columns ``1x``, ``2x``, etc., filling missing counts with 0.

    If ``exposure_counts`` is omitted, an extra scan collects the distinct values.
    """
    if exposure_counts is None:
        exposure_counts = sorted(
            n
            for (n,) in histogram.select(explode("exposure_counts"))
            .distinct()
            .collect()
        )
    with_count_map = histogram.withColumn(
        "cells", map_from_arrays("exposure_counts", "user_counts")
    )
    columns = [f"coalesce(cells[{n:d}], 0) AS `{n}x`" for n in exposure_counts]
    return with_count_map.selectExpr("*", *columns).drop(
        "cells", "exposure_counts", "user_counts"
    )


def windowed_user_frequency(
    impressions_df: DataFrame,
    group_keys: Sequence[str],
    windows: Sequence[DateWindow],
    time_zone: str,
) -> DataFrame:
    """Compute ``user_frequency`` for each date window, identified by ``window_label``. Windows may overlap.

    A user's counts for all windows are aggregated in one row, so the log is read and shuffled once.
    """
    first_date = min(window.first for window in windows)
    last_date = max(window.last for window in windows)
    dated_impressions = filter_local_dates(
        impressions_df, first_date, last_date, time_zone
    ).withColumn("local_date", local_date(time_zone))
    window_counts = [
        struct(
            lit(window.label).alias("window_label"),
            F.sum(
                when(
                    col("local_date").between(window.first, window.last), col("has_won")
                )
            ).alias("imps"),
        )
        for window in windows
    ]
    user_frequencies = (
        dated_impressions.filter(col(USER_ID_COLUMN).isNotNull())
        .groupBy(*group_keys, USER_ID_COLUMN)
        .agg(array(*window_counts).alias("counts"))
    )
    return user_frequencies.select(
        *group_keys, USER_ID_COLUMN, inline("counts")
    ).filter(col("imps").isNotNull())


def trailing_user_frequency(
    impressions_df: DataFrame,
    group_keys: Sequence[str],
    window_days: int,
    time_zone: str,
    end_date: date | None = None,
) -> DataFrame:
    """Compute ``user_frequency`` over the ``window_days`` local dates before ``end_date`` (exclusive).

    ``end_date`` is added as ``window_end``. It defaults to the log's latest date, which is still incomplete.
    """
    if end_date is None:
        (end_date,) = (
            impressions_df.agg(F.max("request_time").alias("request_time"))
            .select(local_date(time_zone))
            .first()
        )
    if end_date is not None:
        impressions_df = filter_local_dates(
            impressions_df,
            end_date - timedelta(window_days),
            end_date - timedelta(1),
            time_zone,
        )
    return user_frequency(impressions_df, group_keys).withColumn(
        "window_end", lit(end_date).cast("date")
    )


def reach_frequency(
    impressions_df: DataFrame, group_keys: Sequence[str], time_zone: str
) -> DataFrame:
    """Compute reach, impressions, frequency (rows per user), and first and last date per group.

    Rows with a null user id still count toward the frequency numerator.
    """
    impression_date = local_date(time_zone)
    return impressions_df.groupBy(*group_keys).agg(
        count_distinct(USER_ID_COLUMN).alias("reach"),
        F.sum("has_won").alias("impressions"),
        try_divide(count("*"), count_distinct(USER_ID_COLUMN)).alias("frequency"),
        F.min(impression_date).alias("first_date"),
        F.max(impression_date).alias("last_date"),
    )


def _aggregate_user_days(
    impressions_df: DataFrame, group_keys: Sequence[str], time_zone: str
) -> DataFrame:
    """Aggregate to one row per group, user and local date to keep per-user window partitions small."""
    return user_frequency(
        impressions_df, [*group_keys, local_date(time_zone).alias("local_date")]
    )


def reach_curve(
    impressions_df: DataFrame, group_keys: Sequence[str], time_zone: str
) -> DataFrame:
    """Compute daily and cumulative reach, using a running sum of new users to avoid a distinct count."""
    is_new = col("local_date") == F.min("local_date").over(
        Window.partitionBy(*group_keys, USER_ID_COLUMN)
    )
    daily_totals = (
        _aggregate_user_days(impressions_df, group_keys, time_zone)
        .withColumn("is_new", is_new)
        .groupBy(*group_keys, "local_date")
        .agg(
            F.sum("imps").alias("impressions"),
            count("*").alias("daily_reach"),
            count_if("is_new").alias("new_users"),
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("local_date")
    cumulative_reach = F.sum("new_users").over(cumulative_window)
    cumulative_impressions = F.sum("impressions").over(cumulative_window)
    return daily_totals.withColumns(
        {
            "cumulative_reach": cumulative_reach,
            "cumulative_impressions": cumulative_impressions,
            "cumulative_frequency": cumulative_impressions / cumulative_reach,
        }
    )


def rolling_reach(
    impressions_df: DataFrame,
    group_keys: Sequence[str],
    window_days: int,
    thresholds: Sequence[int],
    time_zone: str,
) -> DataFrame:
    """Compute reach and frequency buckets over the ``window_days`` days ending on each date with delivery.

    A user's count changes only when one of their days enters or leaves the window. These deltas are
    summed per date and then accumulated, so the cost is independent of the window length.
    """
    entry_delta = struct("local_date", col("imps").alias("change"))
    exit_delta = struct(
        date_add("local_date", window_days).alias("local_date"),
        (-col("imps")).alias("change"),
    )
    user_deltas = _aggregate_user_days(impressions_df, group_keys, time_zone).select(
        *group_keys, USER_ID_COLUMN, inline(array(entry_delta, exit_delta))
    )
    user_window = Window.partitionBy(*group_keys, USER_ID_COLUMN).orderBy(
        "local_date", "change"
    )
    user_deltas = user_deltas.withColumn("after", F.sum("change").over(user_window))

    count_after = col("after")
    count_before = col("after") - col("change")
    bucket_deltas = {
        bucket_name(k): net_threshold_crossings(count_before, count_after, k)
        for k in thresholds
    }
    metric_deltas = {
        "reach": net_threshold_crossings(count_before, count_after, 1),
        "impressions": F.sum("change"),
        **bucket_deltas,
    }
    daily_deltas = user_deltas.groupBy(*group_keys, "local_date").agg(
        bool_or(col("change") > 0).alias("delivered"),
        *[delta.alias(name) for name, delta in metric_deltas.items()],
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("local_date")
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_deltas}
    ).filter("delivered")
    avg_frequency = (col("impressions") / col("reach")).alias("avg_imp_per_user")
    return totals.select(
        *group_keys, "local_date", "reach", "impressions", avg_frequency, *bucket_deltas
    )


def net_threshold_crossings(
    count_before: Column, count_after: Column, threshold: int
) -> Column:
    """Return an aggregate expression for the net change in users whose count is at least ``threshold``."""
    return F.sum(
        (count_after >= threshold).cast("int") - (count_before >= threshold).cast("int")
    )


def reach_by_level(impressions_df: DataFrame) -> DataFrame:
    """Compute reach, impressions and cost per entity from account to creative, deduplicating users at each level."""
    entities = [
        struct(lit(level).alias("entity_level"), col(column).alias("entity_id"))
        for level, column in LEVELS.items()
    ]
    reach = count_distinct(USER_ID_COLUMN)
    total_impressions = F.sum("has_won")
    cost = from_micros(F.sum("cost"))
    return (
        impressions_df.groupBy(*LEVELS.values(), USER_ID_COLUMN)
        .agg(F.sum("has_won").alias("has_won"), F.sum("cost").alias("cost"))
        .select(
            "advertiser_id", USER_ID_COLUMN, "has_won", "cost", inline(array(*entities))
        )
        .filter(col("entity_id").isNotNull())
        .groupBy("advertiser_id", "entity_level", "entity_id")
        .agg(
            reach.alias("reach"),
            total_impressions.alias("impressions"),
            cost.alias("cost"),
            (total_impressions / reach).alias("avg_imp_per_user"),
            (cost / reach).alias("cost_per_user"),
        )
    )


def audience_overlap(impressions_df: DataFrame) -> DataFrame:
    """Count shared users for each pair of line items with overlapping audiences within an account.

    To avoid a user-level self-join, users who saw the same set of line items are grouped into a segment.
    Line items are then paired within each segment, using a tiled join for large sets. Every such pair
    appears in the output, so a set's size is bounded by about the square root of twice the output row count.
    """
    line_item_set = sort_array(collect_set("line_item_id")).alias("line_items")
    user_line_items = (
        impressions_df.groupBy("advertiser_id", USER_ID_COLUMN)
        .agg(line_item_set)
        .drop(USER_ID_COLUMN)
    )
    segments = user_line_items.groupBy("advertiser_id", "line_items").count()
    segment_id = row_fingerprint(user_line_items).alias("segment")
    line_item_id = explode("line_items").alias("line_item_id")
    segment_line_items = materialize(
        segments.select(segment_id, line_item_id, "advertiser_id", "count")
    )
    left = segment_line_items.withColumnRenamed("line_item_id", "line_item_a")
    right = segment_line_items.select(
        "segment", col("line_item_id").alias("line_item_b")
    )
    pair_keys = ["advertiser_id", "line_item_a", "line_item_b"]
    pairs = (
        tiled_join(left, right, ["segment"])
        .filter(col("line_item_a") < col("line_item_b"))
        .groupBy(*pair_keys)
        .agg(F.sum("count").alias("shared_users"))
    )
    line_item_reach = segment_line_items.groupBy(*LINE_ITEM_KEY).sum("count")
    for side in "ab":
        join_keys = ["advertiser_id", f"line_item_{side}"]
        pairs = lookup_join(
            pairs, line_item_reach.toDF(*join_keys, f"reach_{side}"), join_keys
        )
    shared_users = col("shared_users")
    combined_reach = col("reach_a") + col("reach_b") - shared_users
    overlap_columns = {
        "combined_reach": combined_reach,
        "overlap_share": shared_users / combined_reach,
    }
    return pairs.select(*pair_keys, "reach_a", "reach_b", shared_users).withColumns(
        overlap_columns
    )
