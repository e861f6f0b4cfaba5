"""Predict click-through rate (CTR) from an impression's contextual features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from adloom.functions.text import normalize_keyword
from adloom.functions.times import timestamp_ntz_literal
from adloom.models.logistic import fit_classifier
from adloom.operators.exposures import get_auction_outcomes
from adloom.operators.joins import lookup_join
from adloom.sources.scratch import materialize

INVENTORY_COLUMN = "supply_inventory_type"
# Features that are available at serving time and contain no user information.
CONTEXT_COLUMNS = (INVENTORY_COLUMN, "device_type", "network_id")
NUM_HASHED_FEATURES = 2**14
L2_PENALTY = 4.0


def build_impression_contexts(
    ad_log: DataFrame, context_cols: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Return one row per won auction with its impression time, context columns and ``clicked`` label."""
    won_auctions = ad_log.filter(col("has_won") == 1).groupBy("auction_id")
    impressions = won_auctions.agg(
        F.min("request_time").alias("shown_at"),
        *[F.min(name).alias(name) for name in context_cols],
    )
    return impressions.join(
        get_auction_outcomes(ad_log).drop("converted"), "auction_id", "left"
    ).fillna(False, ["clicked"])


def predict_clicks(
    ad_log: DataFrame, train_before: date, context_cols: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Train on impressions before ``train_before`` (UTC) and predict ``click_probability`` for the rest.

    For comparison, ``baseline_probability`` is the training CTR grouped by the first context column.
    """
    impressions = materialize(build_impression_contexts(ad_log, context_cols))
    features = {
        f"{name}_feature": coalesce(
            normalize_keyword(col(name).cast("string")), lit("")
        )
        for name in context_cols
    }
    impressions = impressions.withColumns(features)
    is_training = col("shown_at") < timestamp_ntz_literal(train_before)
    training = impressions.filter(is_training)

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    classifier = fit_classifier(training, hasher, "clicked", L2_PENALTY)
    scored = classifier.score(
        impressions.filter(~is_training), "click_probability"
    ).drop(*features)
    baseline_rates = training.groupBy(context_cols[0]).agg(
        avg(col("clicked").cast("int")).alias("baseline_probability")
    )
    with_baseline = lookup_join(
        scored, baseline_rates, context_cols[0], nulls_match=True
    )
    return with_baseline.fillna(classifier.base_rate, ["baseline_probability"])
