"""Predict an opportunity's win probability from its marketing touchpoints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from adloom.functions.columns import any_of
from adloom.models.logistic import SparseAssembler, fit_classifier
from adloom.operators.attribution import LOST, WON
from adloom.operators.joins import lookup_join
from adloom.operators.sequencing import add_row_numbers
from adloom.sources.scratch import materialize, materialize_all

L2_PENALTY = 8.0


def predict_wins(
    touchpoints: DataFrame, deals: DataFrame, train_before: date
) -> DataFrame:
    """Train on deals closed before ``train_before`` and predict ``win_probability`` for the remaining deals.

    Each channel in the training set is a feature. Its value is the deal's touch count, log-scaled so that
    deals with thousands of touches do not dominate. A deal's own stage and dates are not used as features.
    ``baseline_probability``, for comparison, is the touch-weighted mean training win rate of the deal's channels.
    """
    is_won = when(col("stage_name") == WON, True).when(col("stage_name") == LOST, False)
    is_training = any_of([is_won.isNotNull() & (col("close_date") < train_before)])
    outcomes, touch_counts = materialize_all(
        deals.select(
            "opportunity_id", is_won.alias("won"), is_training.alias("is_training")
        ),
        touchpoints.groupBy("opportunity_id", "channel").agg(
            count("*").alias("touches")
        ),
    )
    touches = col("touches")
    channel_win_rates = materialize(
        lookup_join(
            touch_counts, outcomes.filter("is_training"), "opportunity_id", "inner"
        )
        .groupBy(lit(0).alias("everything"), "channel")
        .agg((F.sum(touches * col("won").cast("int")) / F.sum(touches)).alias("rate"))
    )
    indexed_channels = add_row_numbers(
        channel_win_rates, ["everything"], ["channel"], "number", "channels"
    )
    (overall_win_rate,) = (
        outcomes.filter("is_training").agg(avg(col("won").cast("int"))).first()
    )

    feature_entry = struct(
        (col("number") - 1).alias("index"), log1p(touches).alias("value")
    )
    feature_entries = sort_array(
        collect_list(when(col("number").isNotNull(), feature_entry))
    )
    baseline = F.sum(touches * coalesce("rate", lit(overall_win_rate))) / F.sum(touches)
    deal_features = (
        lookup_join(touch_counts, indexed_channels, "channel", nulls_match=True)
        .groupBy("opportunity_id")
        .agg(baseline.alias("baseline_probability"), feature_entries.alias("entries"))
    )
    examples = outcomes.join(deal_features, "opportunity_id", "left").fillna(
        {"baseline_probability": overall_win_rate or 0.0}
    )
    examples = materialize(examples)

    assembler = SparseAssembler("entries", channel_win_rates.count())
    classifier = fit_classifier(
        examples.filter("is_training"), assembler, "won", L2_PENALTY
    )
    return classifier.score(examples.filter("NOT is_training"), "win_probability").drop(
        "is_training", "entries"
    )
