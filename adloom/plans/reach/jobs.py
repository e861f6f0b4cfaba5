"""Reach and frequency reporting jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, trunc

from adloom.functions.columns import require_columns
from adloom.functions.times import WEDNESDAY, start_of_week
from adloom.operators import exposures, reach, sketches
from adloom.operators.enrichment import enrich_line_item
from adloom.operators.ordering import order_report, rank_descending
from adloom.operators.reach import (
    DEFAULT_THRESHOLDS,
    LINE_ITEM_KEY,
    USER_ID_COLUMN,
    DateWindow,
    bucket_name,
)
from adloom.operators.selection import filter_entities, filter_local_dates, local_date
from adloom.plans.defaults import REPORTING_ZONE
from adloom.sources.delimited import write_csv, write_parts
from adloom.sources.partitions import write_partitions
from adloom.sources.scratch import materialize, output_folder
from adloom.sources.tables import Source, load, read_with_matching_schema

# Reporting windows: each week of the flight, a total for the first three weeks, and a full-flight total.
FLIGHT_WINDOWS = (
    DateWindow("Weekly (7/30-8/5)", date(2025, 7, 30), date(2025, 8, 5)),
    DateWindow("Weekly (8/6-8/12)", date(2025, 8, 6), date(2025, 8, 12)),
    DateWindow("Weekly (8/13-8/19)", date(2025, 8, 13), date(2025, 8, 19)),
    DateWindow("Weekly (8/20-8/26)", date(2025, 8, 20), date(2025, 8, 26)),
    DateWindow("Weekly (8/27-9/2)", date(2025, 8, 27), date(2025, 9, 2)),
    DateWindow("Weekly (9/3-9/5)", date(2025, 9, 3), date(2025, 9, 5)),
    DateWindow("Total (7/30-8/19)", date(2025, 7, 30), date(2025, 8, 19)),
    DateWindow("Total (7/30-9/05)", date(2025, 7, 30), date(2025, 9, 5)),
)


def _load_impressions(
    spark: SparkSession,
    source: Source,
    id_columns: Sequence[str] = ("line_item_id", USER_ID_COLUMN),
) -> DataFrame:
    return reach.impressions(load(spark, source, "ad_log"), id_columns)


def build_flight_report(
    log: DataFrame,
    entities: DataFrame,
    windows: Sequence[DateWindow],
    line_items: Sequence[int] | None = None,
    zone: str = REPORTING_ZONE,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute reach and frequency buckets per line item and window. Clients call a line item a campaign group."""
    require_columns(
        log, ["request_time", *LINE_ITEM_KEY, USER_ID_COLUMN, "has_won"], "ad_log"
    )
    if len({window.label for window in windows}) < max(len(windows), 1):
        raise ValueError("give at least one window, and each its own label")
    if line_items is not None:
        log = filter_entities(log, level="line_item_id", ids=line_items)
    user_frequency_df = reach.windowed_user_frequency(
        reach.impressions(log), LINE_ITEM_KEY, windows, zone
    )
    report = reach.cumulative_frequency(
        user_frequency_df, [*LINE_ITEM_KEY, "window_label"], thresholds
    )
    return enrich_line_item(report, entities).select(
        "advertiser_id",
        col("line_item_id").alias("cg_id"),
        col("line_item_name").alias("cg_name"),
        *report.drop(*LINE_ITEM_KEY).columns,
    )


def reach_frequency_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    line_items: Sequence[int] | None = None,
    zone: str = REPORTING_ZONE,
    windows: Sequence[DateWindow] = FLIGHT_WINDOWS,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report users at each frequency threshold (default 1+ to 50+) per line item, by week and flight total.

    Writes a spreadsheet-compatible client export to ``output_dir/reach_frequency.csv``.
    """
    log = load(spark, source, "ad_log", allow_missing=True)
    entities = load(spark, source, "ad_entities")
    report = materialize(
        build_flight_report(log, entities, windows, line_items, zone, thresholds)
    )
    renamed_df = report.withColumnsRenamed(
        {bucket_name(k): f"{k}+" for k in thresholds}
    )
    window_order = array_position(
        lit([window.label for window in windows]), col("window_label")
    )
    sorted_df = order_report(
        renamed_df,
        "avg_imp_per_user",
        ["cg_id"],
        sections=["advertiser_id", window_order],
    )
    write_csv(
        sorted_df, f"{output_folder(spark, output_dir)}/reach_frequency.csv", bom=True
    )
    return report


def line_item_reach_summary(
    spark: SparkSession, source: Source, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Rank each account's line items by average frequency, with reach, impressions and delivery dates."""
    totals = materialize(
        reach.reach_frequency(
            _load_impressions(spark, source, ["line_item_id"]), LINE_ITEM_KEY, zone
        )
    )
    ranked_df = rank_descending(
        totals, ["advertiser_id"], "frequency", "line_item_id", "frequency_rank"
    )
    enriched_df = enrich_line_item(ranked_df, load(spark, source, "ad_entities"))
    return enriched_df.select(
        *LINE_ITEM_KEY, "line_item_name", *ranked_df.drop(*LINE_ITEM_KEY).columns
    )


def campaign_activity_summary(
    spark: SparkSession, source: Source, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Summarize each campaign's reach, impressions and first and last delivery dates, to spot-check flight dates."""
    return reach.reach_frequency(
        _load_impressions(spark, source, ["campaign_id"]),
        ["advertiser_id", "campaign_id"],
        zone,
    )


def frequency_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count users by exact impression frequency for each line item."""
    return reach.users_by_frequency(
        reach.user_frequency(_load_impressions(spark, source), LINE_ITEM_KEY),
        LINE_ITEM_KEY,
    )


def exact_frequency_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    zone: str = REPORTING_ZONE,
    first_weekday: int = WEDNESDAY,
) -> DataFrame:
    """Count users by exact impression frequency for each line item and week.

    Writes CSV part files to ``output_dir/exact_frequency`` with one column per observed frequency. The
    returned DataFrame is sparse: it stores only the nonzero entries, as two arrays.
    """
    week_start = start_of_week(local_date(zone), first_weekday).alias("week_start")
    user_frequency_df = reach.user_frequency(
        _load_impressions(spark, source), [*LINE_ITEM_KEY, week_start]
    )
    histogram = materialize(
        reach.exact_frequency(user_frequency_df, [*LINE_ITEM_KEY, "week_start"])
    )
    pivoted_df = reach.pivot_exact_frequency(
        histogram.orderBy(*LINE_ITEM_KEY, "week_start")
    )
    write_parts(pivoted_df, f"{output_folder(spark, output_dir)}/exact_frequency")
    return histogram


def window_exact_frequency(
    spark: SparkSession,
    source: Source,
    zone: str = REPORTING_ZONE,
    windows: Sequence[DateWindow] = FLIGHT_WINDOWS,
) -> DataFrame:
    """Count users by exact impression frequency per line item, for each week and flight total."""
    user_frequency_df = reach.windowed_user_frequency(
        _load_impressions(spark, source), LINE_ITEM_KEY, windows, zone
    )
    return reach.exact_frequency(user_frequency_df, [*LINE_ITEM_KEY, "window_label"])


def trailing_week_frequency(
    spark: SparkSession,
    source: Source,
    end: date | None = None,
    days: int = 7,
    zone: str = REPORTING_ZONE,
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report users at each frequency threshold per line item over the last ``days`` complete days."""
    user_frequency_df = reach.trailing_user_frequency(
        _load_impressions(spark, source), LINE_ITEM_KEY, days, zone, end
    )
    report = reach.cumulative_frequency(
        user_frequency_df, [*LINE_ITEM_KEY, "window_end"], thresholds
    )
    bucket_columns = [bucket_name(k) for k in thresholds]
    return report.withColumn("users_at_least", array(*bucket_columns)).drop(
        *bucket_columns
    )


def cumulative_reach_curve(
    spark: SparkSession, source: Source, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Compute each line item's cumulative deduplicated reach and frequency by day."""
    return reach.reach_curve(_load_impressions(spark, source), LINE_ITEM_KEY, zone)


def rolling_weekly_reach(
    spark: SparkSession,
    source: Source,
    days: int = 7,
    thresholds: Sequence[int] = (5, 10, 20),
    zone: str = REPORTING_ZONE,
) -> DataFrame:
    """Compute each line item's reach and high-frequency users over a rolling week, to track audience saturation."""
    return reach.rolling_reach(
        _load_impressions(spark, source), LINE_ITEM_KEY, days, thresholds, zone
    )


def hierarchy_reach_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute deduplicated reach, frequency and cost per user at every level from account to creative."""
    return reach.reach_by_level(_load_impressions(spark, source, [USER_ID_COLUMN]))


def line_item_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the audience overlap for each pair of line items in an account."""
    return reach.audience_overlap(_load_impressions(spark, source))


def overexposed_users(spark: SparkSession, source: Source, cap: int = 20) -> DataFrame:
    """List users with more than ``cap`` impressions of a line item, and the spend on the excess impressions."""
    return exposures.find_overexposed_users(_load_impressions(spark, source), cap)


def frequency_cap_savings(
    spark: SparkSession, source: Source, caps: Sequence[int] = (3, 5, 10, 20, 50)
) -> DataFrame:
    """Compute the impressions and spend that each frequency cap would have saved per line item."""
    return exposures.compute_frequency_cap_savings(
        _load_impressions(spark, source), caps
    )


def ad_fatigue_curve(
    spark: SparkSession, source: Source, max_exposure_number: int = 50
) -> DataFrame:
    """Compute click and conversion rates by exposure number (a user's nth impression of a line item)."""
    return exposures.compute_fatigue_curve(
        load(spark, source, "ad_log"), max_exposure_number
    )


def approx_window_reach(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    refresh_from: date | None = None,
    zone: str = REPORTING_ZONE,
) -> DataFrame:
    """Estimate weekly, monthly and total line item reach from compact daily sketches.

    Sketches are persisted in ``output_dir/daily_reach``. If ``refresh_from`` is set, the log is read only from
    that local date onward. Use ``sketches.estimate_reach_between`` on the same table for any other date range.
    """
    impressions = filter_local_dates(
        _load_impressions(spark, source), refresh_from, None, zone
    )
    daily_sketches = sketches.daily_reach_sketches(impressions, LINE_ITEM_KEY, zone)
    path = f"{output_folder(spark, output_dir)}/daily_reach"
    write_partitions(daily_sketches, path, ["local_date"])
    periods = {
        "week": start_of_week("local_date", WEDNESDAY),
        "month": trunc("local_date", "month"),
        "total": lit(None),
    }
    return sketches.estimate_reach_by_period(
        read_with_matching_schema(daily_sketches, path), LINE_ITEM_KEY, periods
    )


def approx_inventory_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the audience union and intersection for each pair of inventory types in an account."""
    impressions = _load_impressions(spark, source, [USER_ID_COLUMN])
    return sketches.estimate_segment_overlap(
        impressions, ["advertiser_id"], "supply_inventory_type", "inventory"
    )


def approx_frequency_quantiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of impressions per user in each account, to help set frequency caps."""
    return sketches.frequency_quantiles(
        _load_impressions(spark, source, [USER_ID_COLUMN]),
        ["advertiser_id"],
        percentiles,
    )


def approx_heavy_users(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter user IDs, such as bots and zeroed device IDs, with more than ``share`` of all impressions."""
    return sketches.find_heavy_hitters(
        _load_impressions(spark, source, [USER_ID_COLUMN]), share
    )
