"""Conversion path model: each user's impressions and clicks in the lookback window before a conversion."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    lit,
    median,
    size,
    struct,
    when,
)

from adloom.functions.numbers import ScaledDecimalCodec, exact_sum, from_micros
from adloom.functions.text import UNKNOWN, distinct_value_list, join_sorted
from adloom.functions.times import elapsed_hours, timestamp_ntz_literal
from adloom.operators.campaigns import enrich_campaign
from adloom.operators.events import USER_ID_COLUMN, merge_conversions
from adloom.operators.intervals import (
    explode_by_period,
    add_event_intervals,
    period_number,
    build_period_intervals,
    build_disjoint_intervals,
    aggregate_at_points,
)
from adloom.operators.joins import lookup_join
from adloom.operators.journeys import (
    DEFAULT_LOOKBACK,
    Journeys,
    Lookback,
    aggregate_journeys,
)
from adloom.sources.schemas import Schema, typed

CLICK_PATH = "Click path"
VIEW_PATH = "View path"
CONVERSION_ONLY = "Conversion only"
# Inclusive upper bound of each latency bucket, in whole days since the first impression.
LATENCY_BUCKETS = {
    0: "< 1 day",
    5: "1-5 days",
    10: "6-10 days",
    20: "11-20 days",
    30: "21-30 days",
}

# Output schema of the conversion path model, in published column order.
PATH_MODEL_SCHEMA: Schema = {
    **typed(
        "string",
        "conversion_event_id",
        USER_ID_COLUMN,
        "conversion_tracker_id",
        "campaign_id",
        "campaign_name",
    ),
    **typed(
        "string",
        "account_id",
        "channel",
        "campaign_type",
        "primary_goal",
        "campaign_status",
    ),
    "conversion_at": "timestamp_ntz",
    "conversion_date": "date",
    "conversion_value": "double",
    **typed(
        "timestamp_ntz",
        "first_impression_at",
        "last_impression_at",
        "first_click_at",
        "last_click_at",
    ),
    **typed(
        "bigint",
        "hours_from_first_impression_to_conversion",
        "hours_from_first_click_to_conversion",
    ),
    **typed("string", "impression_to_conversion_bucket", "conversion_path_type"),
    **typed(
        "boolean", "has_impression_before_conversion", "has_click_before_conversion"
    ),
    **typed("bigint", "impression_touch_count", "click_touch_count"),
    **typed("bigint", "touched_campaign_count", "touched_creative_count"),
    "pre_conversion_media_cost": "double",
    **typed("string", "supply_inventory_type_list", "device_type_list"),
    "updated_timestamp": "timestamp_ntz",
}

_TOUCH_TYPES = ("impression", "click")
# Touch columns whose distinct values are counted, or listed, per conversion.
_DISTINCT_COUNT_COLUMNS = {
    "touch_campaign_id": "touched_campaign_count",
    "creative_id": "touched_creative_count",
}
_VALUE_LIST_COLUMNS = {
    "supply_inventory_type": "supply_inventory_type_list",
    "device_type": "device_type_list",
}
_VALUE_KEY = (USER_ID_COLUMN, "attribute", "value")


def add_touch_history(
    conversions: DataFrame,
    staged: DataFrame,
    lookback: Lookback = DEFAULT_LOOKBACK,
    variety: bool = True,
) -> DataFrame:
    """Enrich merged conversions with the count, cost and first and last timestamps of preceding touches.

    If ``variety`` is true, also count distinct campaigns and creatives and list the inventory and
    device types.
    """
    strategies = (
        partial(strategy, variety=variety)
        for strategy in (_compute_history_by_join, _compute_history_by_sweep)
    )
    history = aggregate_journeys(conversions, staged, lookback, *strategies)
    # The full touch cost is counted once for each row merged into the conversion.
    output_cols = {
        "pre_conversion_media_cost": from_micros(
            col("touch_cost").cast("double") * col("merged_rows")
        )
    }
    if variety:
        has_touches = col("impression_touch_count") + col("click_touch_count") > 0
        output_cols |= {
            name: when(has_touches, col(name)).otherwise(UNKNOWN)
            for name in _VALUE_LIST_COLUMNS.values()
        }
    return history.withColumns(output_cols).drop("touch_cost")


def _compute_history_by_join(journeys: Journeys, variety: bool) -> DataFrame:
    metrics = {"touch_cost": exact_sum("cost_micros")}
    for kind in _TOUCH_TYPES:
        touch_time = when(col(f"has_{kind}"), col("event_at"))
        metrics[f"{kind}_touch_count"] = count(touch_time)
        metrics[f"first_{kind}_at"], metrics[f"last_{kind}_at"] = F.min(
            touch_time
        ), F.max(touch_time)
    if variety:
        metrics |= {
            count_col: size(collect_set(name)).cast("bigint")
            for name, count_col in _DISTINCT_COUNT_COLUMNS.items()
        }
        metrics |= {
            list_col: distinct_value_list(name)
            for name, list_col in _VALUE_LIST_COLUMNS.items()
        }
    # Union in the conversions themselves to preserve those without touches.
    combined = journeys.pairs().unionByName(
        journeys.conversions, allowMissingColumns=True
    )
    return combined.groupBy(*journeys.conversions.columns).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )


def _compute_history_by_sweep(journeys: Journeys, variety: bool) -> DataFrame:
    conversions, touches, days = journeys
    codec = ScaledDecimalCodec.of(touches, "cost_micros")
    cost_cols = codec.split("touch_cost", col("cost_micros"))
    metrics = dict(cost_cols)
    for kind in _TOUCH_TYPES:
        metrics[f"{kind}_touch_count"] = col(f"has_{kind}").cast("bigint")
    sum_cols = list(metrics)
    first_cols, last_cols = (
        {f"{end}_{kind}_at": kind for kind in _TOUCH_TYPES} for end in ("first", "last")
    )
    time_cols = first_cols | last_cols
    metrics |= {
        name: when(col(f"has_{kind}"), col("event_at"))
        for name, kind in time_cols.items()
    }
    intervals = add_event_intervals(touches, "event_at", days).withColumns(metrics)
    if variety:
        indicators = {
            count_col: (col("attribute") == name).cast("bigint")
            for name, count_col in _DISTINCT_COUNT_COLUMNS.items()
        }
        value_intervals = build_disjoint_intervals(
            _unpivot_attributes(touches, _DISTINCT_COUNT_COLUMNS),
            _VALUE_KEY,
            "event_at",
            days,
        ).withColumns(indicators)
        intervals = intervals.unionByName(value_intervals, allowMissingColumns=True)
        sum_cols = [*sum_cols, *indicators]

    history = aggregate_at_points(
        conversions,
        intervals,
        [USER_ID_COLUMN],
        "conversion_at",
        sum_cols,
        list(first_cols),
        list(last_cols),
    )
    times_in_window = {
        name: when(col(f"{kind}_touch_count") > 0, col(name))
        for name, kind in time_cols.items()
    }
    history = history.withColumns(
        {**times_in_window, "touch_cost": codec.join("touch_cost")}
    ).drop(*cost_cols)
    return _with_value_lists(history, touches, days) if variety else history


def _unpivot_attributes(touches: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Unpivot ``columns`` into one row per touch and ``attribute``, dropping rows with a null ``value``."""
    pairs = [
        struct(lit(name).alias("attribute"), col(name).alias("value"))
        for name in columns
    ]
    return touches.select(USER_ID_COLUMN, "event_at", inline(array(*pairs))).filter(
        col("value").isNotNull()
    )


def _with_value_lists(
    conversions: DataFrame, touches: DataFrame, days: int
) -> DataFrame:
    """Add the distinct inventory and device types seen in each conversion's lookback window.

    There are at most two intervals per user, period and distinct value, so the collected arrays are
    about the size of the output lists.
    """
    period_intervals = (
        explode_by_period(
            build_period_intervals(
                _unpivot_attributes(touches, _VALUE_LIST_COLUMNS),
                _VALUE_KEY,
                "event_at",
                days,
            ),
            days,
        )
        .groupBy(USER_ID_COLUMN, "period")
        .agg(
            collect_list(struct("attribute", "value", "span_start", "span_end")).alias(
                "spans"
            )
        )
    )

    def build_value_list(attribute: str) -> Column:
        def is_matching_interval(interval: Column) -> Column:
            covers_conversion = col("conversion_at").between(
                interval["span_start"], interval["span_end"]
            )
            return covers_conversion & (interval["attribute"] == attribute)

        return join_sorted(
            array_distinct(F.filter("spans", is_matching_interval)["value"])
        )

    with_period = conversions.withColumn("period", period_number("conversion_at", days))
    list_cols = {
        column: build_value_list(attribute)
        for attribute, column in _VALUE_LIST_COLUMNS.items()
    }
    return (
        lookup_join(with_period, period_intervals, [USER_ID_COLUMN, "period"])
        .withColumns(list_cols)
        .drop("period", "spans")
    )


def classify_conversion_path(history: DataFrame) -> DataFrame:
    """Add prior impression and click flags and the path type; clicks take precedence over impressions."""
    has_touch = {kind: col(f"{kind}_touch_count") > 0 for kind in _TOUCH_TYPES}
    flags = {f"has_{kind}_before_conversion": flag for kind, flag in has_touch.items()}
    path_type = (
        when(has_touch["click"], CLICK_PATH)
        .when(has_touch["impression"], VIEW_PATH)
        .otherwise(CONVERSION_ONLY)
    )
    return history.withColumns({**flags, "conversion_path_type": path_type})


def add_conversion_latency(history: DataFrame) -> DataFrame:
    """Add the whole hours since the first impression and the first click, and the latency bucket."""
    hours = {
        kind: elapsed_hours(f"first_{kind}_at", "conversion_at")
        for kind in _TOUCH_TYPES
    }
    with_latency = history.withColumns(
        {f"hours_from_first_{kind}_to_conversion": hours[kind] for kind in _TOUCH_TYPES}
    )
    days = floor(col("hours_from_first_impression_to_conversion") / 24)
    bucket = when(days.isNull(), "No prior impression")
    for max_days, label in LATENCY_BUCKETS.items():
        bucket = bucket.when(days <= max_days, label)
    return with_latency.withColumn(
        "impression_to_conversion_bucket", bucket.otherwise("> 30 days")
    )


def trace_paths(
    staged: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK, variety: bool = True
) -> DataFrame:
    """Return deduplicated conversions with their touch history, latency and path type."""
    history = add_touch_history(merge_conversions(staged), staged, lookback, variety)
    return add_conversion_latency(classify_conversion_path(history))


def build_path_model(
    staged: DataFrame,
    campaigns: DataFrame,
    built_at: datetime,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Build the conversion path model by adding campaign attributes and the build timestamp to ``trace_paths``."""
    paths = enrich_campaign(trace_paths(staged, lookback), campaigns)
    return paths.withColumn(
        "updated_timestamp", timestamp_ntz_literal(built_at)
    ).select(*PATH_MODEL_SCHEMA)


def summarize_latency(paths: DataFrame) -> DataFrame:
    """Aggregate conversion, touch and latency metrics by channel, path type and latency bucket.

    The median is exact. Spark keeps one counter per distinct hour, so the lookback window bounds memory use.
    """
    hours_col = "hours_from_first_impression_to_conversion"
    summary = paths.groupBy(
        "channel", "conversion_path_type", "impression_to_conversion_bucket"
    ).agg(
        count("*").alias("conversions"),
        exact_sum("conversion_value").alias("conversion_value"),
        *[
            avg(f"{kind}_touch_count").alias(f"avg_{kind}_touches")
            for kind in _TOUCH_TYPES
        ],
        avg(hours_col).alias("avg_hours"),
        median(hours_col).alias("median_hours"),
    )
    channel_total = F.sum("conversions").over(Window.partitionBy("channel"))
    return summary.withColumn("share_of_channel", col("conversions") / channel_total)
