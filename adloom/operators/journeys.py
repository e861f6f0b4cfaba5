"""Match conversions to touches from the same user.

Nearly all users have only a few events, so joining their conversions to their touches is cheapest.
For a bot with millions of both, that join is infeasible. Every journey metric therefore has two exact
implementations, a pairwise join and a linear-time sweep line over the user's timeline, and each user is
routed to one of them by event volume.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from adloom.functions.times import interval_literal
from adloom.operators.events import USER_ID_COLUMN
from adloom.operators.intervals import add_event_intervals, join_covering_intervals
from adloom.operators.joins import restrict_to_keys, split_by_keys
from adloom.sources.scratch import materialize

LOOKBACK_DAYS = 60


@dataclass(frozen=True)
class Lookback:
    """A lookback window of ``days`` days for touches, inclusive at both ends.

    Users whose conversion count times touch count exceeds ``max_pairs`` use the sweep-line
    implementation. This threshold does not affect results.
    """

    days: int = LOOKBACK_DAYS
    max_pairs: int = 10_000


DEFAULT_LOOKBACK = Lookback()


class Journeys(NamedTuple):
    """Conversions and touches for a set of users, with the lookback window in days."""

    conversions: DataFrame
    touches: DataFrame
    days: int

    def pairs(self) -> DataFrame:
        """Join each conversion to the touches in its lookback window. Only safe for users with a bounded pair count."""
        window_start = col("conversion_at") - interval_literal(
            timedelta(days=self.days)
        )
        in_lookback = col("event_at").between(window_start, col("conversion_at"))
        return self.conversions.join(self.touches, USER_ID_COLUMN).filter(in_lookback)


JourneyAggregator = Callable[[Journeys], DataFrame]


def get_converter_touches(
    staged_events: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return deduplicated impressions and clicks for users who converted; ``cost_micros`` includes all duplicates."""
    touches = staged_events.filter(col("has_impression") | col("has_click"))
    campaign_col = col("campaign_id").alias("touch_campaign_id")
    touch_cols = (
        "event_id",
        USER_ID_COLUMN,
        "event_at",
        campaign_col,
        "creative_id",
        "supply_inventory_type",
        "device_type",
    )
    return (
        restrict_to_keys(touches, conversions.select(USER_ID_COLUMN))
        .fillna(False, ["has_impression", "has_click"])
        .groupBy(*touch_cols, "has_impression", "has_click")
        .agg((F.max("cost_micros") * count("*")).alias("cost_micros"))
    )


def aggregate_journeys(
    conversions: DataFrame,
    staged_events: DataFrame,
    lookback: Lookback,
    pairwise_agg: JourneyAggregator,
    sweep_agg: JourneyAggregator,
) -> DataFrame:
    """Apply ``sweep_agg`` to users above ``lookback.max_pairs`` and ``pairwise_agg`` to the rest; union the results."""
    conversions = materialize(conversions)
    touches = materialize(get_converter_touches(staged_events, conversions))
    events = conversions.select(USER_ID_COLUMN, lit(True).alias("converts")).union(
        touches.select(USER_ID_COLUMN, lit(False))
    )
    pair_count = count_if("converts").cast("double") * greatest(
        count_if(~col("converts")), lit(1)
    )
    pairs_per_user = (
        events.filter(col(USER_ID_COLUMN).isNotNull())
        .groupBy(USER_ID_COLUMN)
        .agg(pair_count.alias("pairs"))
    )
    skewed_users = pairs_per_user.filter(col("pairs") > lookback.max_pairs).select(
        USER_ID_COLUMN
    )
    if skewed_users.isEmpty():
        return pairwise_agg(Journeys(conversions, touches, lookback.days))
    skewed_users = materialize(skewed_users)
    skewed_inputs, regular_inputs = zip(
        split_by_keys(conversions, skewed_users), split_by_keys(touches, skewed_users)
    )
    return pairwise_agg(Journeys(*regular_inputs, lookback.days)).unionByName(
        sweep_agg(Journeys(*skewed_inputs, lookback.days))
    )


def join_lookback_touches(
    conversions: DataFrame, touches: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Join conversions to their touches with skew handling, for callers that need the individual pairs.

    The inputs must have ``conversion_at`` and ``event_at`` respectively, and all shared columns
    are used as equi-join keys. Both inputs are read twice.
    """
    join_keys = [name for name in conversions.columns if name in touches.columns]
    return join_covering_intervals(
        conversions,
        add_event_intervals(touches, "event_at", days),
        join_keys,
        "conversion_at",
        days,
    )
