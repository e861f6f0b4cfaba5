"""Daily campaign delivery: rates, budget pacing and reporting health.

Windows are partitioned by campaign after daily aggregation, so each partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from adloom.functions.numbers import exact_sum, nan_to_null, total
from adloom.functions.text import distinct_value_list, label
from adloom.functions.times import start_of_week, timestamp_ntz_literal
from adloom.operators.campaigns import NO_GOAL_LABEL, clean_campaigns, enrich_campaign
from adloom.operators.paths import CLICK_PATH, VIEW_PATH

CAMPAIGN_DAY_KEY = ["activity_date", "campaign_id"]
CLEAN_NOTE, CLEAN_SORT = "Looks clean", 999


@dataclass(frozen=True)
class HealthRule:
    """A health check, defined by its flag column, SQL condition, score penalty and report note."""

    flag: str
    condition: str
    penalty: int
    note: str


PACING_RULE = HealthRule(
    "has_budget_pacing_gap",
    "abs(actual_budget_progress - expected_budget_progress) > 0.20",
    15,
    "Budget pacing gap",
)
# The report's health rules, ordered by investigation priority.
HEALTH_RULES = (
    HealthRule(
        "has_missing_primary_goal",
        f"primary_goal = '{NO_GOAL_LABEL}'",
        20,
        "Missing goal",
    ),
    HealthRule(
        "has_delivery_without_spend",
        "impressions > 0 AND media_cost = 0",
        20,
        "Delivery without spend",
    ),
    HealthRule(
        "has_spend_without_delivery",
        "impressions = 0 AND media_cost > 0",
        20,
        "Spend without delivery",
    ),
    HealthRule(
        "has_conversion_count_gap",
        "platform_conversions != deduped_conversion_count",
        15,
        "Conversion count gap",
    ),
    PACING_RULE,
    HealthRule(
        "has_unusually_high_click_through_rate",
        "click_through_rate > 0.30",
        10,
        "Rate outlier",
    ),
)

# The columns of the daily campaign report, in their published order.
REPORT_COLUMNS = """
    activity_date campaign_id campaign_name account_id channel campaign_type campaign_status
    primary_goal primary_goal_amount budget_amount campaign_start_date campaign_end_date
    impressions clicks platform_conversions deduped_conversion_count deduped_conversion_value
    reach_count average_frequency media_cost cumulative_media_cost
    click_through_rate click_to_conversion_rate cost_per_deduped_conversion
    expected_budget_progress actual_budget_progress
    avg_hours_from_first_impression_to_conversion click_path_conversion_count view_path_conversion_count
    line_item_count supply_inventory_type_list device_type_list
    has_missing_primary_goal has_delivery_without_spend has_spend_without_delivery
    has_unusually_high_click_through_rate has_conversion_count_gap has_budget_pacing_gap
    reporting_health_score primary_health_note primary_health_note_sort updated_timestamp
""".split()


def clean_delivery(delivery: DataFrame) -> DataFrame:
    """Drop delivery rows without a date, normalize labels and replace NaN costs with null."""
    labels = {name: label(name) for name in ("supply_inventory_type", "device_type")}
    dated = delivery.filter(col("activity_date").isNotNull())
    return dated.withColumns({**labels, "media_cost": nan_to_null("media_cost")})


def aggregate_daily_delivery(delivery: DataFrame) -> DataFrame:
    """Aggregate raw delivery by campaign and day. Reach is summed as reported, not deduplicated."""
    impressions = total("impressions")
    clicks = total("clicks")
    reach = total("reach_count")
    by_campaign_day = clean_delivery(delivery).groupBy(*CAMPAIGN_DAY_KEY)
    return by_campaign_day.agg(
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        total("conversions").alias("platform_conversions"),
        reach.alias("reach_count"),
        exact_sum("media_cost").alias("media_cost"),
        count_distinct("line_item_id").alias("line_item_count"),
        distinct_value_list("supply_inventory_type").alias(
            "supply_inventory_type_list"
        ),
        distinct_value_list("device_type").alias("device_type_list"),
        try_divide(clicks, impressions).alias("click_through_rate"),
        try_divide(impressions, reach).alias("average_frequency"),
    )


def aggregate_daily_conversions(paths: DataFrame) -> DataFrame:
    """Aggregate the conversion path model by campaign and day."""
    path_type = col("conversion_path_type")
    hours_column = "hours_from_first_impression_to_conversion"
    return paths.groupBy(
        col("conversion_date").alias("activity_date"), "campaign_id"
    ).agg(
        count_distinct("conversion_event_id").alias("deduped_conversion_count"),
        exact_sum("conversion_value").alias("deduped_conversion_value"),
        avg(hours_column).alias(f"avg_{hours_column}"),
        count_if(path_type == CLICK_PATH).alias("click_path_conversion_count"),
        count_if(path_type == VIEW_PATH).alias("view_path_conversion_count"),
    )


def join_delivery_to_conversions(daily: DataFrame, conversions: DataFrame) -> DataFrame:
    """Left-join daily conversions to delivery and add conversion rates. Days without delivery are excluded."""
    additive_columns = [
        name for name in conversions.columns if name.endswith(("_count", "_value"))
    ]
    count_column = "deduped_conversion_count"
    rates = {
        "click_to_conversion_rate": try_divide(count_column, "clicks"),
        "cost_per_deduped_conversion": try_divide("media_cost", count_column),
    }
    return (
        daily.join(conversions, CAMPAIGN_DAY_KEY, "left")
        .fillna(0, additive_columns)
        .withColumns(rates)
    )


def with_cumulative_spend(daily: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("campaign_id").orderBy("activity_date")
    return daily.withColumn(
        "cumulative_media_cost", exact_sum("media_cost", over=running_window)
    )


def with_budget_pacing(daily: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add campaign attributes, cumulative spend, and the fractions of flight elapsed and budget spent."""
    start = col("campaign_start_date")
    end = col("campaign_end_date")
    has_flight = start.isNotNull() & end.isNotNull()
    flight_days = when(has_flight, greatest(datediff(end, start) + 1, lit(1)))
    elapsed_days = when(
        has_flight, greatest(datediff(least("activity_date", end), start) + 1, lit(0))
    )
    return enrich_campaign(with_cumulative_spend(daily), campaigns).withColumns(
        {
            "flight_days": flight_days,
            "elapsed_days": elapsed_days,
            "expected_budget_progress": elapsed_days / flight_days,
            "actual_budget_progress": try_divide(
                "cumulative_media_cost", "budget_amount"
            ),
        }
    )


def with_health_flags(
    report: DataFrame, rules: Sequence[HealthRule] = HEALTH_RULES
) -> DataFrame:
    """Add a flag column for each rule. A flag is null if any of its inputs is null."""
    return report.withColumns({rule.flag: expr(rule.condition) for rule in rules})


def with_health_score(
    flagged: DataFrame, rules: Sequence[HealthRule] = HEALTH_RULES
) -> DataFrame:
    """Add the health score: 100 minus the penalties of all triggered rules."""
    penalties = sum(when(col(rule.flag), rule.penalty).otherwise(0) for rule in rules)
    return flagged.withColumn("reporting_health_score", lit(100) - penalties)


def with_health_note(
    flagged: DataFrame, rules: Sequence[HealthRule] = HEALTH_RULES
) -> DataFrame:
    """Add the note and sort position of the first triggered rule."""
    notes = [when(col(rule.flag), rule.note) for rule in rules]
    positions = [
        when(col(rule.flag), position) for position, rule in enumerate(rules, start=1)
    ]
    return flagged.withColumns(
        {
            "primary_health_note": coalesce(*notes, lit(CLEAN_NOTE)),
            "primary_health_note_sort": coalesce(*positions, lit(CLEAN_SORT)),
        }
    )


def build_delivery_quality_report(
    delivery: DataFrame, campaigns: DataFrame, paths: DataFrame, built_at: datetime
) -> DataFrame:
    """Build the report of delivery, conversions, rates, pacing and health per campaign and day."""
    daily = join_delivery_to_conversions(
        aggregate_daily_delivery(delivery), aggregate_daily_conversions(paths)
    )
    report = with_health_note(
        with_health_score(with_health_flags(with_budget_pacing(daily, campaigns)))
    )
    return report.withColumn(
        "updated_timestamp", timestamp_ntz_literal(built_at)
    ).select(*REPORT_COLUMNS)


def aggregate_weekly_account_health(report: DataFrame) -> DataFrame:
    """Aggregate the daily report by account and week (starting Monday), including the lowest-scoring campaign."""
    score = col("reporting_health_score")
    note = col("primary_health_note")
    worst = F.min(
        struct(score, "activity_date", col("campaign_id").isNull(), "campaign_id", note)
    )
    return report.groupBy(
        "account_id", start_of_week("activity_date").alias("week_start")
    ).agg(
        count("*").alias("campaign_days"),
        count_if(note == CLEAN_NOTE).alias("clean_days"),
        count_distinct("campaign_id").alias("campaigns"),
        exact_sum("media_cost").alias("media_cost"),
        exact_sum(when(note != CLEAN_NOTE, col("media_cost"))).alias(
            "flagged_media_cost"
        ),
        avg(score).alias("avg_health_score"),
        F.min(score).alias("min_health_score"),
        worst["campaign_id"].alias("worst_campaign_id"),
        worst["primary_health_note"].alias("worst_note"),
    )


def find_delivery_gaps(
    delivery: DataFrame, campaigns: DataFrame, as_of_date: date
) -> DataFrame:
    """Find maximal runs of days without impressions in each campaign's flight, through ``as_of_date``.

    Gaps are derived from consecutive delivery dates, which avoids exploding flights into one row per day.
    """
    flights = (
        clean_campaigns(campaigns)
        .filter(col("campaign_end_date").isNotNull())
        .select(
            "campaign_id",
            col("campaign_start_date").alias("first_due"),
            least("campaign_end_date", lit(as_of_date)).alias("last_due"),
        )
        .filter(col("first_due") <= col("last_due"))
    )
    delivery_days = (
        aggregate_daily_delivery(delivery)
        .filter(col("impressions") > 0)
        .select(*CAMPAIGN_DAY_KEY)
        .join(flights, "campaign_id")
        .filter(col("activity_date").between(col("first_due"), col("last_due")))
    )
    # Add a sentinel row for the day after the flight so that trailing gaps are detected.
    boundaries = delivery_days.unionByName(
        flights.withColumn("activity_date", date_add("last_due", 1))
    )
    previous_date = lag("activity_date").over(
        Window.partitionBy("campaign_id").orderBy("activity_date")
    )
    start = coalesce(date_add(previous_date, 1), "first_due")
    end = date_sub("activity_date", 1)
    gaps = boundaries.select(
        "campaign_id",
        start.alias("gap_start"),
        end.alias("gap_end"),
        (datediff(end, start) + 1).alias("gap_days"),
        (end == col("last_due")).alias("is_trailing"),
    )
    return gaps.filter(col("gap_days") > 0)


def find_conversions_without_delivery(
    conversions: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Aggregate merged conversions on campaign-days with no delivery rows, adding the last prior delivery date."""
    delivery_dates = delivery.dropna(subset=CAMPAIGN_DAY_KEY).select(
        "campaign_id",
        col("activity_date").alias("conversion_date"),
        col("activity_date").alias("reported_on"),
    )
    daily = (
        conversions.unionByName(delivery_dates, allowMissingColumns=True)
        .groupBy("campaign_id", "conversion_date")
        .agg(
            count_distinct("conversion_event_id").alias("conversion_count"),
            exact_sum("conversion_value").alias("conversion_value"),
            F.max("reported_on").alias("reported_on"),
        )
    )
    last_delivery_date = F.max("reported_on").over(
        Window.partitionBy("campaign_id").orderBy("conversion_date")
    )
    return (
        daily.withColumn("last_delivery_date", last_delivery_date)
        .withColumn(
            "days_since_delivery", datediff("conversion_date", "last_delivery_date")
        )
        .filter(col("reported_on").isNull())
        .drop("reported_on")
    )
