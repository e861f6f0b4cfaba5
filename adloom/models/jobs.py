"""Entry points that train a model, write its ``predictions`` and report its held-out ``quality`` metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adloom.models.clicks import predict_clicks
from adloom.models.links import evaluate_device_users, predict_device_users
from adloom.models.logistic import evaluate_scores
from adloom.models.saturation import forecast_reach, evaluate_forecast
from adloom.models.wins import predict_wins
from adloom.operators.attribution import get_latest_opportunities
from adloom.operators.identity import DEFAULT_SEED, select_latest_snapshot
from adloom.operators.privacy import apply_privacy_policy
from adloom.operators.reach import impressions
from adloom.plans.defaults import REPORTING_ZONE
from adloom.sources.scratch import output_folder
from adloom.sources.tables import Source, load, rebuild_table

logger = logging.getLogger(__name__)


def _publish_predictions(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    folder = output_folder(predictions.sparkSession, output_dir)
    published = rebuild_table(predictions, f"{folder}/predictions")
    for metrics in rebuild_table(evaluate(published), f"{folder}/quality").take(2):
        logger.info("Held-out quality: %s", metrics.asDict())
    return published


def click_propensity_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_before: date = date(2025, 9, 1),
) -> DataFrame:
    """Model expected click-through rate from impression context, as a baseline for detecting anomalous rates."""
    predictions = predict_clicks(load(spark, source, "ad_log"), train_before)
    score_cols = {"model": "click_probability", "baseline": "baseline_probability"}
    published = _publish_predictions(
        predictions,
        partial(evaluate_scores, label="clicked", scores=score_cols),
        output_dir,
    )
    return published.select("auction_id", "shown_at", "clicked", "click_probability")


def opportunity_win_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_before: date = date(2025, 6, 1),
) -> DataFrame:
    """Train a win model on the marketing touchpoints of closed opportunities, then score later and open ones."""
    opportunities = get_latest_opportunities(load(spark, source, "opportunities"))
    predictions = predict_wins(
        load(spark, source, "touchpoints"), opportunities, train_before
    )
    score_cols = {"model": "win_probability", "baseline": "baseline_probability"}
    published = _publish_predictions(
        predictions,
        partial(evaluate_scores, label="won", scores=score_cols),
        output_dir,
    )
    return published.select("opportunity_id", "won", "win_probability")


def reach_forecast_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_before: date = date(2025, 8, 20),
    time_zone: str = REPORTING_ZONE,
) -> DataFrame:
    """Fit reach saturation on early flight data and forecast each line item's reach at full impression volume."""
    forecast = forecast_reach(
        impressions(load(spark, source, "ad_log")), train_before, time_zone
    )
    return _publish_predictions(forecast, evaluate_forecast, output_dir)


def identity_link_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the most likely user of each shared device, as a replacement for the seeded random assignment."""
    ad_log = apply_privacy_policy(load(spark, source, "ad_log"))
    predictions = predict_device_users(
        ad_log, select_latest_snapshot(load(spark, source, "identity_graph")), seed
    )
    return _publish_predictions(predictions, evaluate_device_users, output_dir)
