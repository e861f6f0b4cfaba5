"""Lookback window aggregations that avoid pairwise event joins.

Joining each conversion to every earlier touch of its user is quadratic for a bot with millions of
both. Instead, each event becomes a closed interval (``span_start`` to ``span_end``) during which it
counts, and a sweep line computes totals along each key's timeline. The work is linear in the row
count and split into evenly sized blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from adloom.functions.columns import ColumnOrName
from adloom.functions.times import interval_literal
from adloom.operators.joins import tiled_join
from adloom.operators.sequencing import (
    Measures,
    compute_running_aggregates,
    assign_sorted_blocks,
)

# Tie-break order for rows with the same timestamp; makes both interval endpoints inclusive.
_OPENS, _POINT, _CLOSES = -1, 0, 1
_TIMELINE_ORDER = ["_time", "_phase"]


def period_number(time_col: ColumnOrName, days: int) -> Column:
    """Return the index of the fixed period of ``days`` days that contains a timestamp."""
    return floor(unix_date(to_date(time_col)) / days)


def add_event_intervals(events: DataFrame, time_col: str, days: int) -> DataFrame:
    """Add ``span_start`` (the event time) and ``span_end`` (``days`` days later, inclusive)."""
    start = col(time_col)
    return events.withColumns(
        {
            "span_start": start,
            "span_end": start + interval_literal(timedelta(days=days)),
        }
    )


def build_period_intervals(
    events: DataFrame, keys: Sequence[str], time_col: str, days: int
) -> DataFrame:
    """Build the intervals during which each combination of ``keys`` has an event in the last ``days`` days.

    Event intervals within a period all overlap, so they are merged using the first and last event times.
    """
    return events.groupBy(*keys, period_number(time_col, days).alias("period")).agg(
        F.min(time_col).alias("span_start"),
        (F.max(time_col) + interval_literal(timedelta(days=days))).alias("span_end"),
    )


def build_disjoint_intervals(
    events: DataFrame, keys: Sequence[str], time_col: str, days: int
) -> DataFrame:
    """Trim overlaps from ``build_period_intervals``, so counting the intervals at a timestamp counts distinct keys."""
    next_start = lead("span_start").over(Window.partitionBy(*keys).orderBy("period"))
    end = least("span_end", next_start - interval_literal(timedelta(microseconds=1)))
    return build_period_intervals(events, keys, time_col, days).select(
        *keys, "span_start", end.alias("span_end")
    )


def explode_by_period(intervals: DataFrame, days: int) -> DataFrame:
    """Explode each interval into one row per ``period`` it overlaps, for use as an equi-join key."""
    periods = sequence(
        period_number("span_start", days), period_number("span_end", days)
    )
    return intervals.withColumn("period", explode(periods))


def join_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    days: int,
) -> DataFrame:
    """Range-join each point to the intervals with the same key that contain its timestamp.

    Use this when the individual pairs are needed. The join is binned by period, and hot keys are salted.
    """
    binned_points = points.withColumn("period", period_number(time_col, days))
    pairs = tiled_join(
        binned_points, explode_by_period(intervals, days), [*keys, "period"]
    )
    in_interval = col(time_col).between(col("span_start"), col("span_end"))
    return pairs.where(in_interval).drop("period", "span_start", "span_end")


def aggregate_at_points(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_cols: Sequence[str],
    earliest_cols: Sequence[str] = (),
    latest_cols: Sequence[str] = (),
) -> DataFrame:
    """For each point, add aggregates over the intervals with the same key that contain its timestamp.

    ``sum_cols`` are interval columns to sum, defaulting to 0. ``earliest_cols`` take the minimum over
    intervals that have not yet ended, and ``latest_cols`` the maximum over those already started. For
    equal-length intervals and a column that increases with time, these are the first and last event
    in the window, provided that a sum confirms the window is non-empty.
    """
    is_start = col("_phase") == _OPENS
    endpoints = _explode_interval_endpoints(intervals).select(
        *keys,
        "_time",
        "_phase",
        *[
            when(is_start, col(name)).otherwise(-col(name)).alias(name)
            for name in sum_cols
        ],
        *[when(~is_start, col(name)).alias(name) for name in earliest_cols],
        *[when(is_start, col(name)).alias(name) for name in latest_cols],
    )
    aggregated = _accumulate_over_timeline(
        points,
        endpoints,
        keys,
        time_col,
        forward={**dict.fromkeys(sum_cols, F.sum), **dict.fromkeys(latest_cols, F.max)},
        backward=dict.fromkeys(earliest_cols, F.min),
        keep=col("_phase") == _POINT,
    )
    return aggregated.drop("_time", "_phase").fillna(0, list(sum_cols))


def aggregate_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Sum point columns over every containing interval with the same key, grouped by ``group_cols``.

    An interval's sum is the running total at its end minus the running total at its start.
    """
    running_totals = _accumulate_over_timeline(
        points.select(*keys, time_col, *sum_cols),
        _explode_interval_endpoints(intervals).select(
            *dict.fromkeys([*keys, *group_cols]), *_TIMELINE_ORDER
        ),
        keys,
        time_col,
        forward=dict.fromkeys(sum_cols, F.sum),
        backward={},
        keep=col("_phase") != _POINT,
    )
    is_start = col("_phase") == _OPENS
    signed_sums = [
        F.sum(when(is_start, -col(name)).otherwise(col(name))).alias(name)
        for name in sum_cols
    ]
    return (
        running_totals.groupBy(*group_cols).agg(*signed_sums).fillna(0, list(sum_cols))
    )


def count_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    point_label: str,
    interval_label: str,
) -> DataFrame:
    """Count the ``pairs`` of a point and a containing interval with the same key, grouped by their string labels.

    Each timeline block is initialized with the number of intervals already open. An interval's start then adds
    the block's subsequent points to the count, and its end subtracts them. Labels must not be null.
    """
    endpoints = _explode_interval_endpoints(intervals).select(
        *keys, col(interval_label).alias("label"), *_TIMELINE_ORDER
    )
    timeline = _build_timeline(
        points.select(*keys, col(point_label).alias("label"), time_col),
        endpoints,
        time_col,
    )
    block_rows = assign_sorted_blocks(
        timeline.drop(time_col), keys, _TIMELINE_ORDER
    ).withColumn("change", -col("_phase").cast("bigint"))

    block_window = Window.partitionBy(*keys, "label").orderBy("_block")
    block_deltas = (
        block_rows.where("change <> 0")
        .groupBy(*keys, "label", "_block")
        .agg(F.sum("change").alias("change"))
    )
    initial_counts = (
        block_deltas.withColumns(
            {
                "change": F.sum("change").over(block_window),
                "until": lead("_block").over(block_window),
            }
        )
        .where("change > 0")
        .withColumn("_block", explode(sequence(col("_block") + 1, "until")))
        .drop("until")
    )

    def count_block_pairs(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(_TIMELINE_ORDER, na_position="first")
        codes, labels = pd.factorize(block["label"])
        deltas, records = block["change"].to_numpy(), []
        for point_code in np.unique(codes[deltas == 0]):
            remaining_points = np.cumsum(((deltas == 0) & (codes == point_code))[::-1])[
                ::-1
            ]
            pair_counts = np.bincount(codes, deltas * remaining_points).astype(np.int64)
            records += [
                (labels[point_code], labels[interval_code], pair_counts[interval_code])
                for interval_code in np.flatnonzero(pair_counts)
            ]
        return pd.DataFrame(records, columns=[point_label, interval_label, "pairs"])

    blocks = block_rows.unionByName(initial_counts, allowMissingColumns=True).groupBy(
        *keys, "_block"
    )
    counts = blocks.applyInPandas(
        count_block_pairs,
        f"{point_label} string, {interval_label} string, pairs bigint",
    )
    return counts.groupBy(point_label, interval_label).agg(
        F.sum("pairs").alias("pairs")
    )


def _explode_interval_endpoints(intervals: DataFrame) -> DataFrame:
    endpoints = intervals.withColumn("_phase", explode(lit([_OPENS, _CLOSES])))
    is_start = col("_phase") == _OPENS
    return endpoints.withColumn(
        "_time", when(is_start, col("span_start")).otherwise(col("span_end"))
    )


def _accumulate_over_timeline(
    points: DataFrame,
    endpoints: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: Measures,
    backward: Measures,
    keep: Column,
) -> DataFrame:
    return compute_running_aggregates(
        _build_timeline(points, endpoints, time_col),
        keys,
        _TIMELINE_ORDER,
        forward,
        backward,
        keep,
    )


def _build_timeline(
    points: DataFrame, endpoints: DataFrame, time_col: str
) -> DataFrame:
    tagged_points = points.withColumns({"_time": col(time_col), "_phase": lit(_POINT)})
    return tagged_points.unionByName(endpoints, allowMissingColumns=True)
