"""Forecast a line item's final reach from the start of its flight.

Reach approximately follows a power law in impressions. The Good-Turing estimate of the probability that
the next impression reaches a new user is the share of impressions served to singletons (users seen once),
so the exponent is the share of users who are singletons. That share is noisy for small line items and
drifts over a flight, so it is shrunk towards the pooled share and calibrated on a backtest.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    try_divide,
    when,
)

from adloom.functions.numbers import exact_sum, total
from adloom.functions.times import local_day_start_utc
from adloom.operators.reach import LINE_ITEM_KEY, USER_ID_COLUMN
from adloom.sources.scratch import materialize

# Weight of the pooled exponent in each line item's estimate, as a pseudo-count of users.
PRIOR_USERS = 10
# Weight of the prior that shrinks the calibration factor towards 1 (no adjustment).
PRIOR_CALIBRATION = 10.0


def forecast_reach(
    impressions: DataFrame, cutoff_date: date, time_zone: str, backtest_days: int = 11
) -> DataFrame:
    """Forecast full-flight ``predicted_reach`` for each line item with impressions before the local ``cutoff_date``.

    The backtest predicts reach at the cutoff while holding out the preceding ``backtest_days``. From the
    cutoff onward, only the impression count is used; ``actual_reach`` is returned for comparison.
    """
    cutoffs = {"start": cutoff_date - timedelta(backtest_days), "early": cutoff_date}
    periods = {
        name: col("request_time") < local_day_start_utc(cutoff, time_zone)
        for name, cutoff in cutoffs.items()
    }
    periods["total"] = lit(True)
    impression_counts = [
        F.sum(when(in_period, col("has_won"))).alias(name)
        for name, in_period in periods.items()
    ]
    aggregations = []
    for name in periods:
        aggregations += [
            total(name).alias(f"{name}_impressions"),
            count(name).alias(f"{name}_reach"),
        ]
        aggregations.append(count_if(col(name) == 1).alias(f"{name}_singles"))
    per_user = impressions.groupBy(*LINE_ITEM_KEY, USER_ID_COLUMN).agg(
        *impression_counts
    )
    line_items = materialize(
        per_user.groupBy(*LINE_ITEM_KEY)
        .agg(*aggregations)
        .filter(col("early_impressions") > 0)
    )

    singleton_shares = [
        try_divide(F.sum(f"{name}_singles"), F.sum(f"{name}_reach")).alias(name)
        for name in cutoffs
    ]
    pooled_shares = line_items.agg(*singleton_shares).first()

    def estimate_log_growth(base: str, target: str) -> Column:
        prior = lit(pooled_shares[base]).cast("double") * PRIOR_USERS
        exponent = (col(f"{base}_singles") + prior) / (
            col(f"{base}_reach") + PRIOR_USERS
        )
        return exponent * log(
            try_divide(f"{target}_impressions", f"{base}_impressions")
        )

    # Fit least squares through the origin, weighting each line item by its reach.
    expected = estimate_log_growth("start", "early")
    observed = log(try_divide("early_reach", "start_reach"))
    weighted = col("start_reach") * expected
    covariance, variance = line_items.agg(
        exact_sum(weighted * observed), exact_sum(weighted * expected)
    ).first()
    calibration = (covariance + PRIOR_CALIBRATION) / (variance + PRIOR_CALIBRATION)

    early_reach = col("early_reach")
    max_reach = early_reach + col("total_impressions") - col("early_impressions")
    predicted = least(
        F.round(
            early_reach * exp(calibration * estimate_log_growth("early", "total")), 6
        ),
        max_reach,
    )
    return line_items.select(
        *LINE_ITEM_KEY,
        "early_impressions",
        early_reach,
        "total_impressions",
        col("total_reach").alias("actual_reach"),
        predicted.alias("predicted_reach"),
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a baseline that scales reach linearly with impressions."""
    linear_baseline = col("early_reach") * (
        col("total_impressions") / col("early_impressions")
    )
    return forecast.agg(
        count("*").alias("line_items"),
        exact_sum(F.abs(col("predicted_reach") - col("actual_reach"))).alias(
            "model_error"
        ),
        exact_sum(F.abs(linear_baseline - col("actual_reach"))).alias("baseline_error"),
    )
