"""Campaign-level multi-touch attribution and assisted conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, row_number, struct, when

from adloom.functions.numbers import ScaledDecimalCodec, exact_sum, total
from adloom.operators.attribution import (
    ATTRIBUTION_MODELS,
    end_weight,
    middle_weight,
    model_credits,
)
from adloom.operators.events import USER_ID_COLUMN, get_retained_conversions
from adloom.operators.intervals import (
    count_covering_intervals,
    add_event_intervals,
    build_disjoint_intervals,
    aggregate_at_points,
    aggregate_over_intervals,
)
from adloom.operators.joins import tiled_join
from adloom.operators.journeys import (
    DEFAULT_LOOKBACK,
    Journeys,
    Lookback,
    aggregate_journeys,
)
from adloom.sources.log_store import union_tagged
from adloom.sources.scratch import materialize

TOUCH_CAMPAIGN_COLUMN = "touch_campaign_id"
_CONVERSION_KEY = (USER_ID_COLUMN, "source_event_id")


def _distinct_conversions(staged: DataFrame) -> DataFrame:
    """Return retained conversions with a non-null user ID, counting exact duplicates once."""
    conversions = get_retained_conversions(staged).filter(
        col(USER_ID_COLUMN).isNotNull()
    )
    return conversions.select(
        *_CONVERSION_KEY, "campaign_id", "conversion_at", "conversion_value"
    )


def credit_touching_campaigns(
    staged: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Allocate each conversion's value to its touches under the four attribution models and sum per campaign."""
    credits = aggregate_journeys(
        _distinct_conversions(staged),
        staged,
        lookback,
        _compute_credits_by_join,
        _compute_credits_by_sweep,
    )
    campaign_totals = credits.groupBy(
        col(TOUCH_CAMPAIGN_COLUMN).alias("campaign_id")
    ).agg(
        total("touches").alias("touches"),
        total("conversions").alias("conversions"),
        *[exact_sum(model).alias(f"{model}_value") for model in ATTRIBUTION_MODELS],
    )
    return campaign_totals.filter(col("touches") > 0)


def _compute_credits_by_join(journeys: Journeys) -> DataFrame:
    window = Window.partitionBy(*_CONVERSION_KEY)
    position = row_number().over(window.orderBy("event_at", "event_id"))
    path_length = count("*").over(window)
    ranked_touches = journeys.pairs().withColumns(
        {"position": position, "length": path_length}
    )
    credits = model_credits(col("conversion_value"), col("position"), col("length"))
    campaign_credits = ranked_touches.groupBy(
        *_CONVERSION_KEY, TOUCH_CAMPAIGN_COLUMN
    ).agg(
        count("*").alias("touches"),
        lit(1).alias("conversions"),
        *[F.sum(credit).alias(model) for model, credit in credits.items()],
    )
    return campaign_credits.drop(*_CONVERSION_KEY)


def _compute_credits_by_sweep(journeys: Journeys) -> DataFrame:
    """Compute credits with the same totals as the join strategy, without building conversion-touch pairs.

    The first sweep finds each conversion's touch count and its first and last touch. The second sums
    each touch's linear and middle-position credit over subsequent conversions. The first and last
    touches then receive the difference between their end-position and middle-position credit.
    """
    conversions, touches, days = journeys
    touch = struct("event_at", "event_id", TOUCH_CAMPAIGN_COLUMN)
    intervals = add_event_intervals(touches, "event_at", days)
    interval_metrics = intervals.withColumns(
        {"length": lit(1), "first": touch, "last": touch}
    )
    points = conversions.select(USER_ID_COLUMN, "conversion_at", "conversion_value")
    paths = aggregate_at_points(
        points,
        interval_metrics,
        [USER_ID_COLUMN],
        "conversion_at",
        ["length"],
        ["first"],
        ["last"],
    )
    paths = materialize(paths.filter(col("length") > 0))

    value = col("conversion_value")
    path_length = col("length")
    codec = ScaledDecimalCodec.of(paths, "conversion_value")
    weights = {"even_touch": 1 / path_length, "weighted": middle_weight(path_length)}
    metrics = {"served": lit(1)}
    for model, weight in weights.items():
        metrics |= codec.split(model, value, weight)
    # A conversion falls in at most one of a campaign's disjoint intervals, which gives a distinct count.
    campaign_intervals = build_disjoint_intervals(
        touches, [USER_ID_COLUMN, TOUCH_CAMPAIGN_COLUMN], "event_at", days
    ).withColumn("is_touch", lit(False))
    all_intervals = intervals.withColumn("is_touch", lit(True)).unionByName(
        campaign_intervals, allowMissingColumns=True
    )
    interval_totals = aggregate_over_intervals(
        all_intervals,
        paths.withColumns(metrics),
        [USER_ID_COLUMN],
        "conversion_at",
        list(metrics),
        [TOUCH_CAMPAIGN_COLUMN, "is_touch"],
    )
    is_touch = col("is_touch")
    credits = interval_totals.select(
        TOUCH_CAMPAIGN_COLUMN,
        when(is_touch, col("served")).alias("touches"),
        when(~is_touch, col("served")).alias("conversions"),
        *[when(is_touch, codec.join(model)).alias(model) for model in weights],
    )
    endpoint_adjustment = (
        value * (end_weight(path_length) - middle_weight(path_length))
    ).alias("weighted")
    for end in ("first", "last"):
        endpoint_credits = paths.select(
            f"{end}.{TOUCH_CAMPAIGN_COLUMN}",
            value.alias(f"{end}_touch"),
            endpoint_adjustment,
        )
        credits = credits.unionByName(endpoint_credits, allowMissingColumns=True)
    return credits


def campaign_assists(
    staged: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Aggregate assists per campaign pair: conversions of one campaign preceded by a touch from the other."""
    assists = aggregate_journeys(
        _distinct_conversions(staged),
        staged,
        lookback,
        _compute_assists_by_join,
        _compute_assists_by_sweep,
    )
    pair_cols = [
        col(TOUCH_CAMPAIGN_COLUMN).alias("assisting_campaign_id"),
        col("campaign_id").alias("converting_campaign_id"),
    ]
    totals = (
        assists.filter(col(TOUCH_CAMPAIGN_COLUMN) != col("campaign_id"))
        .groupBy(*pair_cols)
        .agg(
            total("assisted").alias("assisted_conversions"),
            total("click_assisted").alias("click_assisted_conversions"),
            exact_sum("conversion_value").alias("assisted_value"),
            total("touches").alias("touches"),
        )
    )
    return totals.filter(col("touches") > 0)


def _compute_assists_by_join(journeys: Journeys) -> DataFrame:
    assists = journeys.pairs().groupBy(
        *_CONVERSION_KEY, TOUCH_CAMPAIGN_COLUMN, "campaign_id", "conversion_value"
    )
    click_assisted = bool_or("has_click").cast("int").alias("click_assisted")
    return assists.agg(
        count("*").alias("touches"), lit(1).alias("assisted"), click_assisted
    ).drop(*_CONVERSION_KEY)


def _compute_assists_by_sweep(journeys: Journeys) -> DataFrame:
    """Compute assists with the same totals as the join strategy, without building conversion-touch pairs.

    Each campaign's touches are merged into a few disjoint intervals, over which every other campaign's
    conversions are summed. The row count scales with a user's events plus their campaign pairs.
    """
    conversions = journeys.conversions.dropna(subset="campaign_id")
    touches = journeys.touches.dropna(subset=TOUCH_CAMPAIGN_COLUMN)
    touches_by_kind = {
        "assisted": touches,
        "click_assisted": touches.filter("has_click"),
    }
    campaign_intervals = build_disjoint_intervals(
        union_tagged(touches_by_kind, "kind"),
        [USER_ID_COLUMN, TOUCH_CAMPAIGN_COLUMN, "kind"],
        "event_at",
        journeys.days,
    )
    pair_intervals = tiled_join(
        materialize(campaign_intervals),
        conversions.select(USER_ID_COLUMN, "campaign_id").distinct(),
        [USER_ID_COLUMN],
    )
    codec = ScaledDecimalCodec.of(conversions, "conversion_value")
    metrics = {"served": lit(1), **codec.split("value", col("conversion_value"))}
    pair_cols = [TOUCH_CAMPAIGN_COLUMN, "campaign_id"]
    assists = aggregate_over_intervals(
        pair_intervals,
        conversions.withColumns(metrics),
        [USER_ID_COLUMN, "campaign_id"],
        "conversion_at",
        list(metrics),
        [*pair_cols, "kind"],
    ).select(
        *pair_cols,
        *[
            when(col("kind") == kind, col("served")).alias(kind)
            for kind in touches_by_kind
        ],
        when(col("kind") == "assisted", codec.join("value")).alias("conversion_value"),
    )
    touch_intervals = add_event_intervals(touches, "event_at", journeys.days)
    touch_counts = count_covering_intervals(
        conversions,
        touch_intervals,
        [USER_ID_COLUMN],
        "conversion_at",
        "campaign_id",
        TOUCH_CAMPAIGN_COLUMN,
    )
    return assists.unionByName(
        touch_counts.withColumnRenamed("pairs", "touches"), allowMissingColumns=True
    )
