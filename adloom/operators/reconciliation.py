"""Reconcile the raw event log with the stats store that backs client reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from adloom.functions.columns import any_of
from adloom.functions.numbers import (
    MICROS_PER_UNIT,
    exceeds_percent_diff,
    from_micros,
    null_to_zero,
    total,
)
from adloom.functions.times import interval_literal, start_of_day

DEFAULT_THRESHOLD_PCT = 0.5
ACCOUNT_DAY_KEY = ["audit_date", "advertiser_id"]

# Maps each audited metric to its (log column, stats store column).
METRICS = {
    "cost": ("cost", "cost"),
    "imps": ("has_won", "imp"),
    "clicks": ("has_click", "click"),
    "conv": ("has_conv", "conv"),
    "ltconv": ("has_ltconv", "ltc"),
}
# Metrics that can be compared at any grain because they need no app-store (SKAN) adjustment.
TRAFFIC_METRICS = {
    "imps": METRICS["imps"],
    "clicks": METRICS["clicks"],
    "cost_micros": METRICS["cost"],
}


def log_daily_totals(log: DataFrame, by_shard: bool = True) -> DataFrame:
    """Aggregate the log into ``log_*`` totals per UTC date, account and optionally shard. Cost stays in micros."""
    group_keys = [
        to_date("request_time").alias("audit_date"),
        "advertiser_id",
        *(["shard"] if by_shard else []),
    ]
    return log.groupBy(*group_keys).agg(
        *[
            total(column).alias(f"log_{metric}")
            for metric, (column, _) in METRICS.items()
        ]
    )


def stats_daily_totals(stats: DataFrame) -> DataFrame:
    """Aggregate the stats store into ``stats_*`` totals and SKAN conversions per UTC date and account."""
    group_keys = [
        to_date("cached_hour").alias("audit_date"),
        col("user_id").alias("advertiser_id"),
    ]
    aggregates = [
        total(column).alias(f"stats_{metric}")
        for metric, (_, column) in METRICS.items()
    ]
    return stats.groupBy(*group_keys).agg(
        *aggregates, total("skan_conv").alias("skan_conv")
    )


def adjust_skan_conversions(stats_totals: DataFrame) -> DataFrame:
    """Subtract SKAN conversions from the stats totals, since they are reported in bulk and never logged."""
    skan_conversions = col("skan_conv")
    adjusted_columns = {
        name: when(
            skan_conversions > 0, greatest(col(name) - skan_conversions, lit(0))
        ).otherwise(col(name))
        for name in ("stats_conv", "stats_ltconv")
    }
    return stats_totals.withColumns(adjusted_columns).drop("skan_conv")


def join_log_to_stats(log_totals: DataFrame, stats_totals: DataFrame) -> DataFrame:
    """Left join each log totals row to the full account-day stats. Accounts without log rows are excluded."""
    return log_totals.join(stats_totals, ACCOUNT_DAY_KEY, "left")


def add_metric_variances(totals: DataFrame) -> DataFrame:
    """Add each metric's ``_diff`` (stats minus log) and ``_pct``, and convert cost from micros to currency.

    Both are rounded half to even at four decimal places. Decimal arithmetic prevents floating-point
    error from pushing a variance that equals the threshold over it.
    """
    columns = {
        f"{side}_cost": totals[f"{side}_cost"] / MICROS_PER_UNIT
        for side in ("log", "stats")
    }
    for metric in METRICS:
        log_total = totals[f"log_{metric}"]
        difference = totals[f"stats_{metric}"] - log_total
        if metric == "cost":
            difference = bround(difference, -2)
        relative_diff = try_divide(
            difference.cast("decimal(19,0)"), log_total.cast("decimal(19,0)")
        )
        columns[f"{metric}_diff"] = (
            difference / MICROS_PER_UNIT if metric == "cost" else difference
        )
        columns[f"{metric}_pct"] = (bround(relative_diff, 6) * 100).cast("double")
    return totals.withColumns(columns)


def is_metric_discrepancy(metric: str, threshold_pct: float) -> Column:
    """Check whether a metric's variance exceeds the threshold, or it is zero in the log but nonzero in the stats."""
    missing_from_log = (col(f"log_{metric}") == 0) & (col(f"{metric}_diff") != 0)
    return any_of([F.abs(f"{metric}_pct") > threshold_pct, missing_from_log])


def is_discrepancy(threshold_pct: float) -> Column:
    return any_of(is_metric_discrepancy(metric, threshold_pct) for metric in METRICS)


def flag_discrepancies(
    variances: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Add ``automation_flag`` for discrepancies and ``stats_missing`` for rows with no matching stats."""
    flags = {
        "stats_missing": col("stats_imps").isNull(),
        "automation_flag": is_discrepancy(threshold_pct),
    }
    return variances.withColumns(flags)


def reconcile(
    log: DataFrame, stats: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Return one audit row per UTC date, account and shard with log and stats totals, variances and flags."""
    totals = join_log_to_stats(
        log_daily_totals(log), adjust_skan_conversions(stats_daily_totals(stats))
    )
    return flag_discrepancies(add_metric_variances(totals), threshold_pct)


def discrepancy_summary(audit: DataFrame) -> DataFrame:
    """Summarise flagged row counts and the largest absolute variances per audit date for alerting."""
    variance_columns = ("cost_pct", "clicks_diff", "conv_diff", "ltconv_diff")
    return audit.groupBy("audit_date").agg(
        count("*").alias("audited_rows"),
        count_if("automation_flag").alias("flagged_rows"),
        count_if("stats_missing").alias("missing_stats_rows"),
        bool_or("automation_flag").alias("any_flag"),
        *[F.max(F.abs(name)).alias(f"max_{name}") for name in variance_columns],
    )


def audit_as_received(
    log: DataFrame,
    stats: DataFrame,
    cutoff_delay: timedelta,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Audit impressions per account-day, using only log rows received within ``cutoff_delay`` of the day's start."""
    received_log = log.filter(
        col("received") < start_of_day("request_time") + interval_literal(cutoff_delay)
    )
    return join_log_to_stats(
        log_daily_totals(received_log, by_shard=False), stats_daily_totals(stats)
    ).select(
        *ACCOUNT_DAY_KEY,
        col("log_imps").alias("imps"),
        from_micros("log_cost").alias("cost"),
        "stats_imps",
        any_of([exceeds_percent_diff("log_imps", "stats_imps", threshold_pct)]).alias(
            "flag"
        ),
    )


def compare_audits(first_audit: DataFrame, final_audit: DataFrame) -> DataFrame:
    """Join two ``audit_as_received`` results and classify each account-day as persistent, resolved, new or clean."""
    audit_columns = ("imps", "cost", "flag")
    first_prefixed = first_audit.select(
        *ACCOUNT_DAY_KEY, *[col(name).alias(f"first_{name}") for name in audit_columns]
    )
    final_prefixed = final_audit.withColumnsRenamed(
        {name: f"final_{name}" for name in audit_columns}
    )
    # If no log rows had arrived by the first audit, any impression in the stats counts as a discrepancy.
    filled_first_flag = coalesce("first_flag", null_to_zero("stats_imps") != 0)
    joined = final_prefixed.join(first_prefixed, ACCOUNT_DAY_KEY, "left").fillna(
        0, ["first_imps", "first_cost"]
    )
    joined = joined.withColumn("first_flag", filled_first_flag)
    first_flag = col("first_flag")
    final_flag = col("final_flag")
    outcome = (
        when(first_flag & final_flag, "persistent")
        .when(first_flag, "resolved")
        .when(final_flag, "new")
        .otherwise("clean")
    )
    output_columns = [
        "first_imps",
        "final_imps",
        "first_cost",
        "final_cost",
        "stats_imps",
        "first_flag",
        "final_flag",
    ]
    return joined.select(*ACCOUNT_DAY_KEY, *output_columns, outcome.alias("outcome"))


def traffic_totals(
    log: DataFrame, stats: DataFrame, grain: Mapping[str, Column]
) -> DataFrame:
    """Aggregate log and stats row counts and traffic per account and ``grain``, in batch or streaming mode.

    The ``grain`` expressions may reference ``time`` and ``campaign_id``. A union followed by a single
    aggregation replaces two aggregations and a full outer join.
    """
    inputs = {
        "log": log.withColumnRenamed("request_time", "time"),
        "stats": stats.withColumnsRenamed(
            {"cached_hour": "time", "user_id": "advertiser_id"}
        ),
    }
    log_traffic, stats_traffic = (
        df.select(
            "advertiser_id",
            *[key.alias(name) for name, key in grain.items()],
            lit(1).alias(f"{side}_rows"),
            *[
                col(columns[side_index]).alias(f"{side}_{metric}")
                for metric, columns in TRAFFIC_METRICS.items()
            ],
        )
        for side_index, (side, df) in enumerate(inputs.items())
    )
    metric_columns = [
        f"{side}_{metric}" for metric in ("rows", *TRAFFIC_METRICS) for side in inputs
    ]
    unioned = log_traffic.unionByName(stats_traffic, allowMissingColumns=True)
    return unioned.groupBy("advertiser_id", *grain).agg(
        *[total(name).alias(name) for name in metric_columns]
    )


def is_traffic_discrepancy(threshold_pct: float = DEFAULT_THRESHOLD_PCT) -> Column:
    """Check whether any metric in a ``traffic_totals`` row differs by more than the threshold."""
    return any_of(
        exceeds_percent_diff(f"log_{metric}", f"stats_{metric}", threshold_pct)
        for metric in TRAFFIC_METRICS
    )
