"""Ad frequency analysis: overexposure, frequency cap savings and ad fatigue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from adloom.functions.numbers import from_micros, null_to_zero, total
from adloom.operators.joins import lookup_join
from adloom.operators.reach import LINE_ITEM_KEY, USER_ID_COLUMN, impressions
from adloom.operators.sequencing import add_row_numbers
from adloom.sources.scratch import materialize


def _rank_first_exposures(
    exposures: DataFrame, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per line item and user, numbered by ``exposure_number``.

    Up to the session's ``windowGroupLimitThreshold``, Spark drops the remaining rows before the shuffle.
    Above it that optimization does not apply, so high-volume users are numbered in blocks to handle skew.
    """
    user_key = [*LINE_ITEM_KEY, USER_ID_COLUMN]
    if limit <= int(
        exposures.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*user_key).orderBy(*order_by))
        return exposures.withColumn("exposure_number", rank).filter(
            col("exposure_number") <= limit
        )
    ranked = add_row_numbers(
        materialize(exposures), user_key, order_by, "exposure_number", "_exposures"
    ).drop("_exposures")
    rank = col("exposure_number")
    return ranked.filter(rank <= limit).withColumn("exposure_number", rank.cast("int"))


def find_overexposed_users(impression_log: DataFrame, cap: int) -> DataFrame:
    """Find users who saw a line item more than ``cap`` times, with the time they hit the cap and the excess spend."""
    user_key = [*LINE_ITEM_KEY, USER_ID_COLUMN]
    exposures = impression_log.select(
        *user_key, "request_time", null_to_zero("cost").alias("cost")
    )
    user_totals = exposures.groupBy(*user_key).agg(
        count("*").alias("exposures"),
        F.max("request_time").alias("last_seen_at"),
        F.sum("cost").alias("all_cost"),
    )
    within_cap = (
        _rank_first_exposures(exposures, ["request_time", "cost"], cap)
        .groupBy(*user_key)
        .agg(
            F.max("request_time").alias("cap_reached_at"),
            F.sum("cost").alias("capped_cost"),
        )
    )
    overexposed = user_totals.filter(col("exposures") > cap).join(within_cap, user_key)
    return overexposed.select(
        *user_key,
        "exposures",
        "cap_reached_at",
        "last_seen_at",
        from_micros("all_cost").alias("total_cost"),
        from_micros(col("all_cost") - col("capped_cost")).alias("excess_cost"),
    )


def compute_frequency_cap_savings(
    impression_log: DataFrame, caps: Sequence[int]
) -> DataFrame:
    """Compute the impressions and exact cost that each per-user frequency ``cap`` would save per line item.

    Savings are the totals minus the impressions within the cap, so only the earliest ones need ranking.
    """
    user_key = [*LINE_ITEM_KEY, USER_ID_COLUMN]
    cap = col("cap")
    exposures = impression_log.select(
        *user_key, "request_time", null_to_zero("cost").alias("cost")
    )
    aggs = count("*").alias("imps"), F.sum("cost").alias("cost")
    by_rank = _rank_first_exposures(
        exposures, ["request_time", "cost"], max(caps) + 1
    ).groupBy(*LINE_ITEM_KEY, "exposure_number")
    totals = by_rank.agg(*aggs).unionByName(
        exposures.groupBy(*LINE_ITEM_KEY).agg(*aggs), allowMissingColumns=True
    )
    rank = col("exposure_number")
    impression_count = col("imps")
    sign = when(rank.isNull(), 1).when(rank <= cap, -1).otherwise(0)
    by_cap = totals.withColumn("cap", explode(lit(sorted(set(caps))))).groupBy(
        *LINE_ITEM_KEY, "cap"
    )
    return by_cap.agg(
        total(when(rank == cap + 1, impression_count)).alias("capped_users"),
        F.sum(sign * impression_count).alias("saved_impressions"),
        (
            F.sum(sign * impression_count)
            / F.sum(when(rank.isNull(), impression_count))
        ).alias("saved_share"),
        from_micros(F.sum(sign * col("cost"))).alias("saved_cost"),
    )


def get_auction_outcomes(log: DataFrame) -> DataFrame:
    """Return the auctions that led to a click or conversion, with ``clicked`` and ``converted`` flags."""
    clicked = col("has_click") == 1
    converted = col("has_conv") == 1
    outcomes = log.filter(clicked | converted).groupBy("auction_id")
    return outcomes.agg(
        bool_or(clicked).alias("clicked"), bool_or(converted).alias("converted")
    )


def compute_fatigue_curve(log: DataFrame, num_buckets: int) -> DataFrame:
    """Compute click and conversion rates by exposure number, grouping ``num_buckets`` and above in one bucket.

    The last bucket is the total minus the earlier exposures, so only those need ranking.
    """
    deduped = (
        impressions(log)
        .groupBy(*LINE_ITEM_KEY, USER_ID_COLUMN, "auction_id")
        .agg(F.min("request_time").alias("time"))
    )
    exposures = materialize(
        lookup_join(deduped, get_auction_outcomes(log), "auction_id")
    )

    def build_delta(bucket: Column, sign: int) -> Column:
        return struct(bucket.alias("exposure_number"), lit(sign).alias("sign"))

    last_bucket = lit(num_buckets)
    columns = ["advertiser_id", "clicked", "converted"]
    deltas = array(build_delta(col("exposure_number"), 1), build_delta(last_bucket, -1))
    adjustments = _rank_first_exposures(
        exposures, ["time", "auction_id"], num_buckets - 1
    ).select(*columns, inline(deltas))
    baseline = exposures.select(*columns, inline(array(build_delta(last_bucket, 1))))
    aggs = [
        total(when(col(flag), col("sign"))).alias(flag)
        for flag in ("clicked", "converted")
    ]
    return (
        baseline.unionByName(adjustments)
        .groupBy("advertiser_id", "exposure_number")
        .agg(F.sum("sign").alias("exposures"), *aggs)
        .filter(col("exposures") > 0)
        .withColumn("click_rate", col("clicked") / col("exposures"))
        .withColumn("conversion_rate", col("converted") / col("exposures"))
    )
